"""Detect anomalous flights by comparing their altitudes and speeds with those of similar flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    grouping,
    hypot,
    inline,
    least,
    lit,
    log2,
    percentile_approx,
    sign,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)

from skytally.operators import fleet
from skytally.operators.lookup import Lookup
from skytally.operators.profiles import FLIGHT_KEYS, FlightProfiles, stage_index
from skytally.workspace import materialize_in_small_tasks

# Number of equal stages per flight. Each report is compared with the baseline for its stage.
STAGES = 20

# Peer grouping keys, from coarsest to finest. Flights with an unobserved takeoff or landing have different
# profiles, so they are always grouped separately.
_COARSE_PEER_KEYS = ["takeoff_seen", "landing_seen", "stage", "measure"]
_FINE_PEER_KEYS = ["category_key", "length_class"]

# Minimum spread, in m and m/s. Smaller deviations are never anomalous, however low the variance among peers.
_MIN_SPREAD = {"altitude": 150.0, "speed": 5.0}

# Clipping limit beyond any real altitude, in metres. Prevents overflow when invalid values are squared.
_MAX_ABS_VALUE = 1e9

_IQR_IN_SIGMAS = 1.349
_QUARTILE_ACCURACY = 1000


def score_flights(
    profiles: FlightProfiles, aircraft_refs: DataFrame, prior_peers: float = 3.0
) -> DataFrame:
    """Return each flight's anomaly `score`, with the measure and progress of its largest deviation from its peers.

    Each report's altitude and speed are standardised using the peer median and spread for that stage. Medians and
    quartiles are robust to the outliers themselves. Peers are flights of the same category and length class. Their
    statistics are shrunk towards the parent group, which has the weight of `prior_peers` flights.

    The score is the root mean square over all reports: about 1 for a typical flight, and null for one without any
    measurement or movement.
    """
    flights = fleet.with_aircraft_details(
        profiles.flights, fleet.build_aircraft_lookup(aircraft_refs, ["category"])
    )
    peer_keys = {
        "category_key": xxhash64("category"),
        "length_class": floor(log2(col("length_km") + 1)),
    }
    flights = flights.drop("origin", "destination").withColumns(peer_keys)
    stages = materialize_in_small_tasks(
        flights.join(_compute_stage_stats(profiles.reports), "flight", "left")
    )

    baseline, spread = col("norm"), col("spread")
    sum_of_squares = (
        col("reports") * (col("variance") + (col("mean") - baseline) ** 2) / spread**2
    )
    z_score = (
        expr("if(highest - norm > norm - lowest, highest, lowest) - norm") / spread
    )
    progress = (col("stage") + 0.5) / STAGES
    deviation = struct(
        F.abs(z_score), "measure", progress.alias("progress"), z_score.alias("sigmas")
    )
    return (
        Lookup(
            _compute_peer_baselines(stages.filter("reports > 0"), prior_peers),
            _COARSE_PEER_KEYS + _FINE_PEER_KEYS,
        )
        .join(stages)
        .groupBy(*FLIGHT_KEYS, "arrived", "category", "length_km")
        .agg(
            F.max("peers").alias("peers"),
            sqrt(F.sum(sum_of_squares) / F.sum("reports")).alias("score"),
            *(
                F.max(deviation)[name].alias(f"worst_{name}")
                for name in ("measure", "progress", "sigmas")
            ),
        )
    )


def _compute_stage_stats(reports: DataFrame) -> DataFrame:
    """Compute statistics per flight, stage and measure that are sufficient to score against any baseline."""

    def build_stats_struct(measure: str) -> Column:
        clipped = sign(measure) * least(F.abs(measure), lit(_MAX_ABS_VALUE))
        aggregates = {
            "reports": count,
            "mean": avg,
            "variance": var_pop,
            "lowest": F.min,
            "highest": F.max,
        }
        return struct(
            lit(measure).alias("measure"),
            *(agg_fn(clipped).alias(name) for name, agg_fn in aggregates.items()),
        )

    # Repartition before aggregating: a stage's few readings are smaller than its statistics, and the downstream
    # join reuses the partitioning by flight.
    return (
        reports.filter("progress IS NOT NULL")
        .select("flight", stage_index("progress", STAGES).alias("stage"), *_MIN_SPREAD)
        .repartition("flight")
        .groupBy("flight", "stage")
        .agg(array(*map(build_stats_struct, _MIN_SPREAD)).alias("measures"))
        .select("flight", "stage", inline("measures"))
        .filter("reports > 0")
    )


def _compute_peer_baselines(stages: DataFrame, prior_peers: float) -> DataFrame:
    """Compute the `norm`, `spread` and number of `peers` per finest-grained peer group, stage and measure."""
    q1, median, q3 = (
        percentile_approx("mean", [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)[i]
        for i in range(3)
    )
    # The spread combines between-flight variation with within-flight variation, such as a climb or descent.
    within_flight_stddev = sqrt(percentile_approx("variance", 0.5, _QUARTILE_ACCURACY))
    spread = hypot((q3 - q1) / _IQR_IN_SIGMAS, within_flight_stddev)
    levels = [
        _COARSE_PEER_KEYS + _FINE_PEER_KEYS[:depth]
        for depth in range(len(_FINE_PEER_KEYS) + 1)
    ]
    groups = stages.groupingSets(levels, *levels[-1]).agg(
        sum(1 - grouping(name) for name in _FINE_PEER_KEYS).alias("depth"),
        (count("*") - 1).alias("peers"),
        median.alias("norm"),
        spread.alias("spread"),
    )
    weight = col("peers") / (col("peers") + prior_peers)
    for depth, parent_keys in enumerate(levels[:-1]):
        for name in ("norm", "spread"):
            prior = F.max(when(col("depth") == depth, col(name))).over(
                Window.partitionBy(*parent_keys)
            )
            smoothed = weight * col(name) + (1 - weight) * prior
            groups = groups.withColumn(
                name, when(col("depth") == depth + 1, smoothed).otherwise(col(name))
            )
    min_spread = coalesce(
        *(
            when(col("measure") == measure, value)
            for measure, value in _MIN_SPREAD.items()
        )
    )
    return (
        groups.filter(col("depth") == len(_FINE_PEER_KEYS))
        .drop("depth")
        .withColumn("spread", greatest("spread", min_spread))
    )
