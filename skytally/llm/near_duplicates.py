"""Cluster near-duplicate texts using LSH banding of DartMinHash signatures.

Bucket sizes are not capped, and candidate pairs are never materialised as rows. Each text is assigned a hub from its
buckets and compared with that hub and a bounded block of the hub's other texts, which connects a duplicate cluster of
any size in linear time. Texts that still share buckets with another cluster go through an exact prefix filter, which
prunes those that only share boilerplate. The few remaining candidates are compared block against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from skytally.llm.batches import (
    group_slices,
    limit_arrow_batch_size,
    run_indices,
    slice_by_bytes,
    align_batches_to_groups,
)
from skytally.llm.columns import digest, text_or_empty
from skytally.llm.darts import Shingling, band_keys
from skytally.operators.graph import label_local_components, with_component
from skytally.operators.lookup import Lookup
from skytally.operators.tiles import TILE_KEYS, in_tiles
from skytally.workspace import materialize, materialize_and_coalesce

# Target number of texts per block. Blocks get fewer texts if their total weight would exceed `_BLOCK_WEIGHT`.
_BLOCK_TEXTS = 128
_BLOCK_WEIGHT = 200_000

# DartMinHash is fastest on arrays that fit in the CPU cache.
_SLICE_BYTES = 2**18

# Relative tolerance on bounds, so rounding errors do not drop pairs that lie exactly on the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are candidates if their signatures match in at least `min_bands` of `bands` bands of `band_rows` hashes.
    The defaults miss one pair in 80,000 at a similarity of 0.8, and one in 20 million at 0.85. A lower threshold
    needs fewer rows per band.
    """

    threshold: float = 0.8
    shingling: Shingling = Shingling()
    bands: int = 32
    band_rows: int = 4
    min_bands: int = 3
    seed: int = 0


def duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `class_id`, the smallest id in its cluster, and `kept`, true for that id.

    Clusters are connected components. Edges connect identical texts, and candidates whose weighted Jaccard
    similarity, computed on all shingles of both texts, is greater than or equal to the threshold.

    Null text is treated as empty. A text without words matches only its exact duplicates. Duplicate rows count once,
    rows with a null `doc_id` are dropped, other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("node"), text_or_empty().alias("text")
    )
    signatures = materialize(_compute_signatures(texts, similarity))
    by_digest = signatures.groupBy("digest").agg(
        F.min("node").alias("original"), F.max("node").alias("last")
    )
    signatures = Lookup(
        by_digest.filter("original < last").drop("last"), ["digest"]
    ).join(signatures)
    originals = signatures.filter("original IS NULL OR original = node")

    members = materialize(_find_bucket_members(originals, similarity))
    assignments = materialize_and_coalesce(_assign_hubs(members, similarity))
    block_nodes = assignments.select(
        col("block").alias("group"), explode(array("node", "hub")).alias("node")
    )
    edges = _links_within(
        block_nodes.filter("group IS NOT NULL").distinct(), texts, similarity
    )
    if (
        unresolved := _find_unresolved_texts(
            members, with_component(assignments, edges), similarity
        )
    ).measured["count"]:
        tiles = _build_remaining_tiles(unresolved.join(texts, "inner"), similarity)
        edges = materialize_and_coalesce(
            edges.unionByName(_links_within(tiles, texts, similarity))
        )

    doc_nodes = signatures.select(
        col("node").alias("doc_id"), coalesce("original", "node").alias("node")
    )
    clusters = (
        with_component(doc_nodes, edges)
        .groupBy("doc_id")
        .agg(F.min("component").alias("class_id"))
    )
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows whose `doc_id` is null or the smallest in its cluster, preserving all columns."""
    duplicate_ids = (
        duplicate_classes(documents, similarity).filter("NOT kept").select("doc_id")
    )
    return Lookup(duplicate_ids, ["doc_id"]).join(documents, "anti")


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's `digest`, total `weight` and LSH `buckets`. Texts without words have no buckets."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, keys = [], []
            for rows in slice_by_bytes(batch["text"], most_bytes=_SLICE_BYTES):
                shingle_sets = similarity.shingling(batch["text"][rows])
                signatures = shingle_sets.signatures(
                    similarity.bands * similarity.band_rows, similarity.seed
                )
                weights.append(shingle_sets.totals())
                keys.append(
                    band_keys(signatures, similarity.bands)[weights[-1] > 0].reshape(-1)
                )
            weight = np.concatenate(weights)
            offsets = (
                np.cumsum(np.append(False, weight > 0), dtype=np.int32)
                * similarity.bands
            )
            buckets = pa.ListArray.from_arrays(offsets, np.concatenate(keys))
            yield batch.drop_columns("text").append_column(
                "weight", pa.array(weight)
            ).append_column("buckets", buckets)

    schema = "node bigint, digest binary, weight double, buckets array<bigint>"
    return texts.withColumn("digest", digest(col("text"))).mapInArrow(
        hash_batches, schema
    )


def _find_bucket_members(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the shared buckets of texts with at least `min_bands` of them. `centrality` sums their sizes per text."""
    entries = signatures.select("node", "weight", explode("buckets").alias("bucket"))
    shared_buckets = Lookup(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        ["bucket"],
    )
    node_window = Window.partitionBy("node")
    return (
        shared_buckets.join(entries, "inner")
        .withColumns(
            {
                "bands": count("*").over(node_window),
                "centrality": F.sum("size").over(node_window),
            }
        )
        .filter(col("bands") >= similarity.min_bands)
        .select("node", "weight", "bucket", "centrality")
    )


def _assign_hubs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each text a `hub` and a `block`. The block is null if the text is its own hub and no other text's.

    A bucket's hub is its most central text. Each text is assigned the most frequent hub among its buckets, or itself
    if that hub occurs fewer than `min_bands` times.
    """
    hubs = Lookup(
        members.groupBy("bucket").agg(F.max(struct("centrality", "node")).alias("hub")),
        ["bucket"],
    )
    best_hub = F.max(
        when(col("count") >= similarity.min_bands, struct("count", "hub"))
    )["hub"]["node"]
    assignments = materialize_and_coalesce(
        hubs.join(members, "inner")
        .repartition("node")
        .groupBy("node", "weight", "hub")
        .count()
        .groupBy("node")
        .agg(F.max("weight").alias("weight"), coalesce(best_hub, "node").alias("hub"))
    )
    num_blocks = ceil(
        greatest(count("*") / _BLOCK_TEXTS, F.sum("weight") / _BLOCK_WEIGHT)
    )
    block_counts = assignments.groupBy("hub").agg(
        when(bool_or(col("node") != col("hub")), num_blocks).alias("blocks")
    )
    block = when(col("blocks") > 0, xxhash64("hub", pmod(xxhash64("node"), "blocks")))
    return (
        Lookup(block_counts.filter("blocks > 0"), ["hub"])
        .join(assignments)
        .select("node", "hub", block.alias("block"))
    )


def _links_within(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting similar texts within each bounded `group`. Only texts in a group are shuffled."""
    groups = Lookup(groups, ["node"], count=count("*"))
    if not groups.measured["count"]:
        return groups.table.select("node", col("node").alias("root"))

    def compare_within_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, ["group"]):
            node = batch["node"].to_numpy()
            root = node.copy()
            for rows in group_slices(batch, ["group"]):
                adjacency = (
                    similarity.shingling(batch["text"][rows]).similarities()
                    >= similarity.threshold
                )
                root[rows] = node[rows][
                    label_local_components(
                        np.array(np.nonzero(adjacency)), len(adjacency)
                    )
                ]
            yield pa.record_batch({"node": node, "root": root}).filter(node != root)

    grouped_texts = (
        groups.join(texts, "inner")
        .repartition("group")
        .distinct()
        .sortWithinPartitions("group", "node")
    )
    return materialize_and_coalesce(
        grouped_texts.mapInArrow(compare_within_groups, "node bigint, root bigint")
    )


def _find_unresolved_texts(
    members: DataFrame, assignments: DataFrame, similarity: SimilarityConfig
) -> Lookup:
    """Find texts with at least `min_bands` buckets that span both multiple clusters and multiple blocks."""
    members = Lookup(assignments, ["node"]).join(
        members.select("node", "bucket"), "inner"
    )
    block = coalesce("block", xxhash64("node"))
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min(block) < F.max(block)
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(is_unresolved.alias("contested"))
        .filter("contested")
        .select("bucket")
    )
    bucket_counts = (
        Lookup(unresolved_buckets, ["bucket"])
        .join(members, "semi")
        .groupBy("node", "component", "hub")
        .count()
    )
    return Lookup(
        bucket_counts.filter(col("count") >= similarity.min_bands).drop("count"),
        ["node"],
        count=count("*"),
    )


def _build_remaining_tiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build comparison groups such that any two similar texts from different clusters share a group.

    Each prefix shingle of a text is checked against one summary per hub. If the weight bounds allow a match with that
    hub's texts, the text is grouped under the pair of hubs, as is any matching text from the other hub.
    """
    prefixes = materialize_and_coalesce(_select_prefix_shingles(texts, similarity))
    summaries = prefixes.groupBy("shingle", col("hub").alias("other_hub")).agg(
        F.min("weight").alias("lightest"),
        F.max("reach").alias("farthest"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only_class"
        ),
    )
    is_candidate = expr(
        "lightest <= reach AND weight <= farthest AND NOT component <=> only_class"
    )
    hub_pair_key = xxhash64(
        least("hub", "other_hub"), greatest("hub", "other_hub")
    ).alias("meeting")
    candidates = (
        Lookup(summaries, ["shingle"])
        .join(prefixes, "inner", is_candidate)
        .select(hub_pair_key, "node", "component")
    )
    tiles = in_tiles(
        materialize_and_coalesce(candidates.distinct()),
        ["meeting"],
        "component",
        xxhash64("node"),
        _BLOCK_TEXTS,
    )
    return tiles.select(xxhash64("meeting", *TILE_KEYS).alias("group"), "node")


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select each text's shingles that could be the rarest one shared with a near duplicate in another cluster.

    If a shingle is the rarest shared one, only it and more frequent shingles can overlap. This gives an upper bound,
    `reach`, on the other text's weight. See Xiao et al., "Efficient similarity joins for near duplicate detection"
    (2008).
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], most_bytes=_SLICE_BYTES):
                shingle_sets = similarity.shingling(batch["text"][rows])
                text_indices = run_indices(np.diff(shingle_sets.offsets))
                keys = {
                    name: batch[name][rows].take(text_indices)
                    for name in ("node", "component", "hub")
                }
                values = {
                    "weight": shingle_sets.totals()[text_indices],
                    "shingle": shingle_sets.elements.view(np.int64),
                    "share": shingle_sets.weights,
                }
                yield pa.record_batch(keys | values)

    schema = "node bigint, component bigint, hub bigint, weight double, shingle bigint, share double"
    shingles = materialize(texts.mapInArrow(explode_shingles, schema))
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("texts"),
        (F.min("component") < F.max("component")).alias("contested"),
    )
    cross_cluster_shingles = Lookup(
        shingle_stats.filter("contested").drop("contested"), ["shingle"]
    )
    frequency_window = Window.partitionBy("node", "weight").orderBy(
        desc("texts"), "shingle"
    )
    max_overlap = F.sum("share").over(frequency_window) * (1 + _ROUNDING_TOLERANCE)
    return (
        cross_cluster_shingles.join(shingles, "inner")
        .withColumn(
            "reach", max_overlap * (1 + 1 / similarity.threshold) - col("weight")
        )
        .filter(col("reach") >= col("weight") * similarity.threshold)
        .select("shingle", "node", "component", "hub", "weight", "reach")
    )
