"""Motion-based track association for reports whose ICAO address and callsign do not identify one aircraft."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from skytally.functions.clock import HOUR, period_index
from skytally.operators.fixes import (
    PredecessorSearch,
    build_fix_struct,
    has_known_position,
)
from skytally.operators.graph import with_component
from skytally.operators.lookup import Lookup
from skytally.operators.ranking import get_top_n_per_key
from skytally.operators.sequences import span_bounds
from skytally.operators.tracks import CONTACT_GAP_SECONDS
from skytally.workspace import materialize_with_size

# Deduplication columns: a stale report repeats all of these values.
_REPORT_COLUMNS = [
    "icao24",
    "callsign",
    "squawk",
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
    "true_track",
]

# Each pass allows a longer time gap and searches farther, but only among unmatched fixes. A snapshot that combines
# two polls can contain an aircraft twice, so the later passes allow matches within a snapshot.
_SEARCH_PASSES = (
    PredecessorSearch(40, same_snapshot=False),
    PredecessorSearch(180),
    PredecessorSearch(CONTACT_GAP_SECONDS),
)
_PARENT_TRACK_SEARCH = PredecessorSearch(180, same_snapshot=False)

# A fix can be matched at most once on each side of a pair.
_PAIR_COLUMNS = ["earlier", "later"]


def link_reports_into_tracks(reports: DataFrame) -> DataFrame:
    """Add a `track_id` shared by reports that form a continuous trajectory.

    In each pass, every fix without a predecessor selects its lowest-cost candidate among fixes without a successor.
    If several select the same candidate, the lowest-cost match is kept. Connected components provide the track IDs.
    """
    reports = reports.withColumn(
        "node", xxhash64(*_REPORT_COLUMNS, period_index("ingestion_time", HOUR))
    )
    fixes = (
        reports.filter(has_known_position())
        .groupBy("node", *_REPORT_COLUMNS)
        .agg(*span_bounds("ingestion_time"))
    )
    fixes = fixes.select(
        "icao24",
        "node",
        col("node").alias("owner"),
        build_fix_struct("first_seen", "last_seen"),
    )
    fixes, metrics = materialize_with_size(fixes, loose=count("*"))
    unmatched = fixes.withColumn("side", explode(lit(_PAIR_COLUMNS)))
    edge_dfs = []
    endpoints = inline(
        array(
            *(
                struct(lit(side).alias("side"), col(side).alias("node"))
                for side in _PAIR_COLUMNS
            )
        )
    )
    for search in _SEARCH_PASSES:
        candidates = search.likeliest(
            unmatched.filter("side = 'later'"),
            unmatched.filter("side = 'earlier'"),
            metrics["loose"],
        )
        best_matches = get_top_n_per_key(
            candidates, ["earlier"], ["cost", "later"], 1
        ).select("earlier", endpoints)
        joined, metrics = materialize_with_size(
            unmatched.join(best_matches.hint("merge"), ["side", "node"], "left"),
            loose=count_if(col("earlier").isNull() & (col("side") == "earlier")),
        )
        edge_dfs.append(
            joined.filter("earlier != node").select("earlier", "node", "fix.first_seen")
        )
        unmatched = joined.filter("earlier IS NULL").drop("earlier")
    # Sort by time so that long segments of each track share a partition and can be merged locally.
    sorted_edges = (
        reduce(DataFrame.unionByName, edge_dfs).orderBy("first_seen").drop("first_seen")
    )
    return (
        with_component(reports, sorted_edges)
        .withColumnRenamed("component", "track_id")
        .drop("node")
    )


def merge_track_fragments(
    fragments: DataFrame, named_tracks: DataFrame, report_count: int
) -> DataFrame:
    """Return all `report_count` reports, with each fragment merged into its parent track if it has one.

    A track is the parent if it is the best match for both the first and last report of the fragment, and the two
    overlap in at most one snapshot, which a double poll can explain.
    """
    tracks = named_tracks.unionByName(fragments)
    fix = build_fix_struct("ingestion_time", "ingestion_time")
    fixes = tracks.filter(has_known_position()).select(
        "icao24",
        xxhash64(*tracks.columns).alias("node"),
        col("track_id").alias("owner"),
        fix,
    )
    endpoints = (
        fragments.filter(has_known_position())
        .groupBy("icao24", col("track_id").alias("owner"))
        .agg(array(F.min(fix), F.max(fix)).alias("tips"))
        .select("icao24", "owner", posexplode("tips").alias("tip", "fix"))
        .withColumn("node", struct("owner", "tip"))
    )
    parent_candidates = Lookup(
        _PARENT_TRACK_SEARCH.likeliest(endpoints, fixes, report_count)
        .groupBy(
            col("later.owner").alias("track_id"), col("earlier_owner").alias("host")
        )
        .count()
        .filter("count = 2")
        .drop("count"),
        ["track_id"],
        count=count("*"),
    )
    if not parent_candidates.measured["count"]:
        return tracks
    track_snapshots = tracks.selectExpr(
        "track_id AS host", "ingestion_time", "ingestion_time AS together"
    )
    merge_edges = (
        parent_candidates.join(fragments.select("track_id", "ingestion_time"), "inner")
        .join(track_snapshots.hint("merge"), ["host", "ingestion_time"], "left")
        .groupBy("track_id", "host")
        .agg(F.min("together").eqNullSafe(F.max("together")).alias("fits"))
        .filter("fits")
    )
    merged = with_component(
        tracks.withColumnRenamed("track_id", "node"), merge_edges.drop("fits")
    )
    return merged.withColumnRenamed("component", "track_id").drop("node")
