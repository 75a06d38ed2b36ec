"""Find traffic hotspots using spherical k-means in two table scans.

The first scan aggregates positions into one-degree cells. K-means iterates over these cells, so extra iterations
do not rescan the table. The second scan assigns every position to its nearest centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    desc,
    explode,
    first,
    lit,
    row_number,
    sequence,
    when,
)

from skytally.functions.arrays import ecef_to_lat_lon, vector_norms, to_ecef_positions
from skytally.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    has_valid_coordinates,
    unit_vector,
    zone_columns,
)
from skytally.models.evaluation import order_deterministically, with_features
from skytally.workspace import materialize_and_measure

_ZONE_KEYS = ["zone_lat", "zone_lon"]
_MAX_CELLS = 181 * 361
_SPLITS_PER_MEAN_CELL = 10
_BASELINE_ZONE_DEGREES = 10
_HOTSPOT_STATS_SCHEMA = "latitude double, longitude double, reports bigint, cost double"


def find_hotspots(positions: DataFrame, count: int = 12, seed: int = 0) -> DataFrame:
    """Return up to `count` centres, busiest first, with their `reports` count and sum of squared distances.

    K-means can converge to a local minimum, so the second scan also evaluates the centres of the busiest ten-degree
    zones as a baseline. The set with the lower cost is returned.
    """
    points = positions.where(has_valid_coordinates()).select("latitude", "longitude")
    means = (avg(component).alias(axis) for axis, component in unit_vector().items())
    cells = points.groupBy(*zone_columns(1)).agg(F.count("*").alias("reports"), *means)
    cells, metrics = materialize_and_measure(
        order_deterministically(cells, _ZONE_KEYS, _MAX_CELLS), mean=avg("reports")
    )
    if metrics["mean"] is None:
        return positions.sparkSession.createDataFrame(
            [], f"cluster bigint, {_HOTSPOT_STATS_SCHEMA}"
        )

    proposals = {
        "learned": _fit_k_means(cells, metrics["mean"], count, seed),
        "plain": _get_busiest_zone_centres(cells, count),
    }
    coordinates = (first(name).alias(name) for name in points.columns)
    clusters, costs = materialize_and_measure(
        points.mapInPandas(
            partial(_aggregate_by_centre, proposals),
            f"proposal string, centre bigint, {_HOTSPOT_STATS_SCHEMA}",
        )
        .groupBy("proposal", "centre")
        .agg(
            *coordinates, F.sum("reports").alias("reports"), F.sum("cost").alias("cost")
        ),
        **{
            name: F.sum(when(col("proposal") == name, col("cost")))
            for name in proposals
        },
    )
    best_clusters = clusters.where(
        (col("proposal") == min(costs, key=costs.get)) & (col("reports") > 0)
    )
    # An unpartitioned window is safe here because there are at most `count` rows.
    traffic_rank = (
        row_number().over(Window.orderBy(desc("reports"), "centre")).cast("bigint")
    )
    return best_clusters.select(
        traffic_rank.alias("cluster"), "latitude", "longitude", "reports", "cost"
    )


def _get_busiest_zone_centres(cells: DataFrame, count: int) -> np.ndarray:
    corners = cells.withColumnsRenamed(
        {"zone_lat": "latitude", "zone_lon": "longitude"}
    )
    zones = corners.groupBy(*zone_columns(_BASELINE_ZONE_DEGREES)).agg(
        F.sum("reports").alias("reports")
    )
    top_zones = zones.orderBy(desc("reports"), *_ZONE_KEYS).limit(count)
    centres = top_zones.select(
        *(col(name) + _BASELINE_ZONE_DEGREES / 2 for name in _ZONE_KEYS)
    ).toDF("latitude", "longitude")
    return np.array(centres.select(*unit_vector().values()).collect())


def _fit_k_means(
    cells: DataFrame, mean_reports: float, count: int, seed: int
) -> np.ndarray:
    """Fit weighted k-means using cosine distance, which is half the squared Euclidean distance for unit vectors."""
    # MLlib ignores weights when sampling initial centres, so split busy cells into several rows.
    num_splits = ceil(_SPLITS_PER_MEAN_CELL * col("reports") / mean_reports)
    weighted = cells.select(
        *AXES,
        (col("reports") / num_splits).alias("weight"),
        explode(sequence(lit(1), num_splits)),
    )
    k_means = KMeans(
        k=count, distanceMeasure="cosine", weightCol="weight", tol=1e-6, seed=seed
    )
    return np.array(
        k_means.fit(with_features(weighted, map(col, AXES))).clusterCenters()
    )


def _aggregate_by_centre(
    proposals: dict[str, np.ndarray], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Aggregate each batch of points by nearest centre, yielding one row per proposal and centre."""
    for batch in batches:
        points = to_ecef_positions(batch) / EARTH_RADIUS_M
        for name, vectors in proposals.items():
            centres = vectors / vector_norms(vectors)[:, None]
            nearest = np.einsum("pa,ca->pc", points, centres).argmax(axis=1)
            latitude, longitude = ecef_to_lat_lon(centres)
            yield pd.DataFrame(
                {
                    "proposal": name,
                    "centre": np.arange(len(centres)),
                    "latitude": latitude,
                    "longitude": longitude,
                    "reports": np.bincount(nearest, minlength=len(centres)),
                    "cost": np.bincount(
                        nearest,
                        vector_norms(points - centres[nearest]) ** 2,
                        len(centres),
                    ),
                }
            )
