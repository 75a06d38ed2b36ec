"""Near-duplicate detection for embeddings: bucket vectors by spherical cap, then verify candidates within each cap.

Links are counted and reduced to local components within each task, so pairs are never materialized as rows.
Oversized caps are split into tiles of bounded size. Vectors within half the threshold angle of a common centroid
form a clique and need no pairwise comparison, so a very large group of near duplicates takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from skytally.llm.batches import group_slices, run_indices, align_batches_to_groups
from skytally.llm.cap_filters import ProductCodes
from skytally.llm.columns import digest, evaluate_once
from skytally.operators.graph import label_local_components, with_component
from skytally.operators.lookup import Lookup
from skytally.operators.tiles import TILE_KEYS, in_tiles
from skytally.workspace import materialize, materialize_and_coalesce

_TILE_KEYS = ["space", "cap", *TILE_KEYS]

# Prevents floating-point rounding from admitting a pair below the threshold into a clique.
_CLIQUE_MARGIN = 1e-9


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    block_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links`, `component_id` (the smallest id in the component) and `kept`
    (true for that id).

    Two vectors are linked if they have the same `label` and dimension and the double-precision cosine similarity
    of their `embedding` is at least `threshold`. There are no false positives. A pair exactly at the threshold is
    found with probability `recall`, more similar pairs with higher probability, and exact duplicates always. Each
    task compares two blocks of about `block_rows` vectors at a time.

    A vector has no links if it or its label is null, or if it is empty, all zeros, or contains a null or non-finite
    value. Rows sharing a `vec_id` are deduplicated by keeping the maximum (label, embedding), and rows with a null
    `vec_id` are dropped. Other columns are ignored, and an empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    vectors = _group_exact_duplicates(materialize(_build_unit_vectors(embeddings)))
    distinct_vectors = vectors.filter("unit IS NOT NULL AND node = vec_id").select(
        "node", "copies", "space", "unit"
    )

    max_counts = (
        distinct_vectors.groupBy("space", size("unit").alias("dimension"))
        .count()
        .groupBy("dimension")
        .max("count")
    )
    codes = {
        dim: ProductCodes.design(dim, count, threshold, recall, seed)
        for dim, count in max_counts.collect()
    }
    candidates = materialize(
        distinct_vectors.join(_find_shared_caps(distinct_vectors, codes), "node")
    )
    candidates = materialize(_with_cliques(candidates, threshold, block_rows))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_links_within_tiles(batch, threshold)
            for batch in align_batches_to_groups(batches, _TILE_KEYS)
        )

    tiles = (
        _tiles(candidates, block_rows)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    tile_links = tiles.mapInArrow(
        compare_tiles, "node bigint, links bigint, root bigint"
    )
    links = materialize_and_coalesce(
        tile_links.unionByName(_build_clique_links(candidates))
    )
    link_counts = Lookup(
        links.groupBy("node").agg(F.sum("links").alias("n_links")), ["node"]
    )
    components = with_component(
        link_counts.join(vectors.select("vec_id", "node", "copies")),
        links.select("node", "root"),
    )
    return components.select(
        "vec_id",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        col("component").alias("component_id"),
        (col("vec_id") == col("component")).alias("kept"),
    )


def _dot_product(one: Column, other: Column) -> Column:
    return aggregate(
        zip_with(one, other, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return evaluate_once(
        divisor,
        lambda scalar: transform(vector, lambda value: try_divide(value, scalar)),
    )


def _l2_normalise(vector: Column) -> Column:
    """Scale a vector to unit length, first dividing by its largest magnitude so squares cannot overflow or underflow."""
    scaled = _divide_vector(vector, greatest(array_max(vector), -array_min(vector)))
    return evaluate_once(
        scaled,
        lambda values: _divide_vector(values, sqrt(_dot_product(values, values))),
    )


def _build_unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per id with its blocking key (`space`) and, if valid, its `unit` vector and `fingerprint`."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return (
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .select("vec_id", "row", "row.*")
        .select(
            "vec_id",
            xxhash64("label", array_size("embedding")).alias("space"),
            when(is_valid, _l2_normalise(vector)).alias("unit"),
            when(is_valid, digest(to_json("row"))).alias("fingerprint"),
        )
    )


def _group_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Add `node`, the smallest id with the same label and vector, and `copies`, the size of that group."""
    groups = vectors.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    duplicates = groups.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    ).filter("copies > 1")
    defaults = {
        "node": coalesce("node", "vec_id"),
        "copies": coalesce("copies", lit(1)),
    }
    return Lookup(duplicates, ["fingerprint"]).join(vectors).withColumns(defaults)


def _find_shared_caps(
    vectors: DataFrame, codes: Mapping[int, ProductCodes]
) -> DataFrame:
    """For each node that shares a cap, return its sorted shared `caps` and the largest one with its size (`fullest`)."""

    def assign_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["unit"]).to_numpy()
            for dimension in np.unique(dimensions).tolist():
                subset = batch.filter(dimensions == dimension)
                rows, caps = codes[dimension].decode(
                    subset["unit"].flatten().to_numpy().reshape(-1, dimension)
                )
                yield pa.record_batch(
                    {
                        "node": subset["node"].take(rows),
                        "cap": caps ^ subset["space"].to_numpy()[rows],
                    }
                )

    assignments = materialize(
        vectors.select("node", "space", "unit").mapInArrow(
            assign_caps, "node bigint, cap bigint"
        )
    )
    shared_caps = Lookup(
        assignments.groupBy("cap").agg(F.count("*").alias("size")).filter("size > 1"),
        ["cap"],
    )
    return (
        shared_caps.join(assignments, "inner")
        .groupBy("node")
        .agg(
            sort_array(collect_list("cap")).alias("caps"),
            F.max(struct("size", "cap")).alias("fullest"),
        )
    )


def _with_cliques(vectors: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Add `clique`: the vector's largest cap, if it exceeds `block_rows` and the vector is near the group's centroid."""
    vectors = vectors.withColumn(
        "crowd", when(col("fullest.size") > block_rows, col("fullest.cap"))
    )
    vector_sums = (
        vectors.filter("crowd IS NOT NULL")
        .select("crowd", posexplode("unit").alias("place", "value"))
        .groupBy("crowd", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("crowd")
        .agg(sort_array(collect_list(struct("place", "value")))["value"].alias("total"))
    )
    centroids = Lookup(
        vector_sums.select("crowd", _l2_normalise(col("total")).alias("centre")),
        ["crowd"],
    )
    is_close = (
        _dot_product(col("unit"), col("centre"))
        >= math.cos(math.acos(threshold) / 2) + _CLIQUE_MARGIN
    )
    clique = when(is_close, col("crowd")).alias("clique")
    return centroids.join(vectors).select(
        "node", "copies", "space", "unit", "caps", clique
    )


def _build_clique_links(vectors: DataFrame) -> DataFrame:
    """Return the link count and root of each clique member, given that it links to all other members."""
    members = vectors.filter("clique IS NOT NULL").select("node", "copies", "clique")
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    link_count = (col("size") - col("copies")).alias("links")
    return (
        Lookup(cliques, ["clique"])
        .join(members, "inner")
        .select("node", link_count, "root")
    )


def _tiles(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to its tiles in each of its caps, listing its preceding caps in `earlier`."""
    assignments = vectors.select("*", posexplode("caps").alias("place", "cap"))
    return (
        in_tiles(assignments, ["cap"], "clique", xxhash64("node"), block_rows)
        .withColumn("group", coalesce("clique", xxhash64("node")))
        .withColumn("earlier", F.slice("caps", 1, col("place")))
        .select(*_TILE_KEYS, "block", "node", "copies", "group", "unit", "earlier")
    )


def _find_links_within_tiles(rows: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return the link count and local component root of each linked vector in each tile.

    A pair is counted only in the first cap that contains both vectors, so summing over tiles counts each link once.
    """
    node, copies, group, block, low, high = (
        rows[name].to_numpy()
        for name in ("node", "copies", "group", "block", "low", "high")
    )
    (unit_values, unit_offsets), (caps, cap_offsets) = (
        (rows[name].values.to_numpy(), rows[name].offsets.to_numpy())
        for name in ("unit", "earlier")
    )
    results = [np.empty((3, 0), np.int64)]
    for tile in group_slices(rows, _TILE_KEYS):
        start, end = tile.start, tile.stop
        vectors = unit_values[unit_offsets[start] : unit_offsets[end]].reshape(
            end - start, -1
        )
        adjacency = np.triu(vectors @ vectors.T >= threshold, 1) & (
            group[tile, None] != group[tile]
        )
        if low[start] != high[start]:
            adjacency &= block[tile, None] != block[tile]
        if adjacency.any():
            adjacency &= ~_overlap_matrix(
                caps[cap_offsets[start] : cap_offsets[end]],
                np.diff(cap_offsets[start : end + 1]),
            )
        if adjacency.any():
            link_counts = (adjacency | adjacency.T) @ copies[tile]
            roots = node[tile][
                label_local_components(np.array(np.nonzero(adjacency)), end - start)
            ]
            results.append(
                np.stack([node[tile], link_counts, roots])[:, link_counts > 0]
            )
    return pa.record_batch(
        list(np.concatenate(results, axis=1)), ["node", "links", "root"]
    )


def _overlap_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which lists share a value, given their flattened `values` and `lengths`."""
    distinct, inverse = np.unique(values, return_inverse=True)
    membership = np.zeros((len(lengths), len(distinct)), np.float32)
    membership[run_indices(lengths), inverse] = 1
    return membership @ membership.T > 0
