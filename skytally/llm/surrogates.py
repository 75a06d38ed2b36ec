"""Pseudonymise personal data with realistic surrogates, using only built-in DataFrame functions.

Unlike masking, this keeps the text natural. Within a corpus, each entity always maps to the same surrogate, distinct
entities map to distinct surrogates, and no surrogate collides with an entity detected in the corpus.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from skytally.llm.columns import digest, unwrap_rows, wrap_rows
from skytally.llm.entities import build_mention_pattern, extract_mentions
from skytally.llm.surrogate_values import generate_candidate, format_surrogate
from skytally.operators.lookup import Lookup
from skytally.workspace import materialize, materialize_and_measure

_ENTITY_KEYS = ["kind", "identity"]
_ATTEMPTS_PER_PASS = 4


def replace_entities(documents: DataFrame, secret: str) -> DataFrame:
    """Replace entities in `text` with surrogates, adding `n_entities` (mentions replaced) and their `entity_kinds`.

    Covers names, dates of birth, street, email and IP addresses, phone, card, account and social security numbers,
    and access secrets. The result is deterministic for a given corpus and `secret`. The secret is embedded in the
    query plan, so plans and event logs must be treated as equally sensitive.

    Only mentions are shuffled, unless the replacements are too large to broadcast, in which case texts are too. All
    rows are returned and only `text` is inspected: null, empty and entity-free texts are unchanged, and identical
    texts stay identical. Other columns pass through, but existing `n_entities` and `entity_kinds` are overwritten.
    """
    mentions = materialize(
        extract_mentions(
            documents.select(digest(col("text")).alias("text_key"), "text"), "text_key"
        )
    )
    surrogate_lookup = Lookup(
        assign_surrogates(
            mentions.filter("kind IS NOT NULL").select(*_ENTITY_KEYS).distinct(), secret
        ),
        _ENTITY_KEYS,
    )
    replacement = concat(
        "prefix", format_surrogate(col("kind"), col("value"), col("surrogate"))
    )
    edit = struct(
        "number",
        "kind",
        when(col("kind").isNull(), col("mention")).otherwise(replacement).alias("text"),
    )
    replacements_by_text = (
        surrogate_lookup.join(mentions)
        .select("text_key", edit.alias("edit"))
        .groupBy("text_key")
        .agg(sort_array(collect_set("edit")).alias("edits"))
        .select(
            "text_key",
            col("edits.text").alias("replacements"),
            array_compact("edits.kind").alias("kinds"),
        )
    )
    text = col("row.text")
    kinds = coalesce("kinds", array())
    rewritten = (
        Lookup(replacements_by_text, ["text_key"])
        .join(wrap_rows(documents, text_key=digest(col("text"))))
        .withColumns(
            {
                "text": when(
                    size(kinds) > 0, _apply_replacements(text, col("replacements"))
                ).otherwise(text),
                "n_entities": size(kinds).cast("bigint"),
                "entity_kinds": sort_array(array_distinct(kinds)),
            }
        )
    )
    return unwrap_rows(rewritten, "text", "n_entities", "entity_kinds")


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `identity`) pair.

    Each pass generates a few candidates per unassigned entity. Candidates that collide with a real entity or an
    assigned surrogate are rejected. Other collisions are resolved by earliest attempt, then smallest identity. Nearly
    all entities are assigned in the first pass. If a format runs out of values, later attempts relax it.
    """
    pending = entities = materialize(entities)
    reserved = entities.select("kind", col("identity").alias("surrogate"))
    assigned = None
    for first_attempt in count(0, _ATTEMPTS_PER_PASS):
        attempts = explode(
            sequence(lit(first_attempt), lit(first_attempt + _ATTEMPTS_PER_PASS - 1))
        )
        candidates = pending.withColumn("attempt", attempts).withColumn(
            "surrogate",
            generate_candidate(secret, col("kind"), col("identity"), col("attempt")),
        )
        unique_candidates = (
            candidates.unionByName(
                reserved.withColumn("attempt", lit(-1)), allowMissingColumns=True
            )
            .groupBy("kind", "surrogate")
            .agg(F.min(struct("attempt", "identity")).alias("claim"))
            .filter("claim.attempt >= 0")
            .select(
                "kind",
                "claim.identity",
                struct("claim.attempt", "surrogate").alias("prize"),
            )
        )
        pass_result, metrics = materialize_and_measure(
            unique_candidates.unionByName(pending, allowMissingColumns=True)
            .groupBy(*_ENTITY_KEYS)
            .agg(F.min("prize")["surrogate"].alias("surrogate")),
            waiting=count_if(col("surrogate").isNull()),
        )
        newly_assigned = pass_result.filter("surrogate IS NOT NULL")
        assigned = (
            newly_assigned if assigned is None else assigned.unionByName(newly_assigned)
        )
        if not metrics["waiting"]:
            return assigned
        pending = pass_result.filter("surrogate IS NULL").select(*_ENTITY_KEYS)
        reserved = reserved.unionByName(newly_assigned.select("kind", "surrogate"))


def _apply_replacements(text: Column, replacements: Column) -> Column:
    """Split `text` on its mentions and interleave the remaining segments with `replacements`."""
    segments = split(text, build_mention_pattern(text))
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )
