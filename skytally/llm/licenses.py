"""Detect licence notices using only built-in DataFrame functions.

A logistic regression classifies each paragraph as a licence family or as unknown. A prediction is confirmed only if
the paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exp,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skytally.llm.columns import evaluate_once
from skytally.llm.license_model import (
    SEPARATORS,
    STOP_WORDS,
    UNKNOWN,
    LicenseModel,
    standard_model,
)
from skytally.llm.license_templates import PROPRIETARY

# Split at a blank line or after a line that ends a sentence, so a line-wrapped notice stays in one paragraph.
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*+\n\s*+|(?<=[.!?][ \t\r]{0,4}\n))"

_PARAGRAPH_KEYS = ["doc_id", "paragraph", "paragraph_hash"]
_TEMPLATE_SCHEMA = (
    "family string, templates array<struct<template string, pairs array<string>>>"
)

# Scores are summed as integer multiples of this unit, so the result does not depend on row order.
_SCORE_UNIT = 1e-4


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel | None = None,
    min_probability: float = 0.5,
    min_similarity: float = 0.65,
) -> DataFrame:
    """Return one row per `doc_id` with its confirmed `families` and the `family` of its best notice, or "unknown".

    `paragraph`, `probability`, `template` and `similarity` describe the best notice and are null if there is none.
    Notices are ranked with proprietary ones last, then by highest probability, then by earliest paragraph.

    Null or empty text is classified as unknown. Rows with the same `doc_id`, including null, are scanned as one
    document. Other columns are ignored, and empty input returns no rows.
    """
    notices = classify_paragraphs(documents, model).filter(
        (col("probability") >= min_probability) & (col("similarity") >= min_similarity)
    )
    notice = struct(
        "family", "paragraph", "probability", "template", "similarity"
    ).alias("notice")
    rank_key = struct(
        col("family") != PROPRIETARY, "probability", -col("paragraph"), notice
    )
    best_notices = notices.groupBy("doc_id").agg(
        F.max(rank_key)["notice"].alias("best"),
        sort_array(collect_set("family")).alias("families"),
    )
    return (
        documents.select("doc_id")
        .unionByName(best_notices, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("best").alias("best"),
            coalesce(F.max("families"), array()).alias("families"),
        )
        .select("doc_id", "best.*", "families")
        .fillna(UNKNOWN, "family")
    )


def classify_paragraphs(
    documents: DataFrame, model: LicenseModel | None = None
) -> DataFrame:
    """Predict the `family` of each paragraph (zero-indexed), with its `probability` and `unknown_probability`.

    `template` is that family's best-matching template, and `similarity` is the fraction of its bigrams found in the
    paragraph. Paragraphs with no template bigrams can never be confirmed and are dropped. Both broadcast tables
    contain only model data, so their size is independent of the corpus.
    """
    model, spark = model or standard_model(), documents.sparkSession
    weights = [
        {"gram": ngram, "weights": [round(weight / _SCORE_UNIT) for weight in row]}
        for ngram, row in model.weights.items()
    ]
    templates = [
        {
            "family": family,
            "templates": [
                {"template": text, "pairs": bigrams}
                for text, bigrams in group.items()
                if bigrams
            ],
        }
        for family, group in model.templates.items()
    ]
    logits = array(
        *(
            F.sum(col("weights")[i]) * _SCORE_UNIT + bias
            for i, bias in enumerate(model.bias)
        )
    )
    classified = (
        _extract_ngrams(documents, model.weights.keys())
        .join(
            broadcast(
                _create_literal_table(
                    spark, weights, "gram string, weights array<bigint>"
                )
            ),
            "gram",
        )
        .groupBy(*_PARAGRAPH_KEYS)
        .agg(
            logits.alias("scores"),
            collect_list(when(col("gram").contains(" "), col("gram"))).alias("pairs"),
        )
        .withColumn("chances", _softmax(col("scores")))
        .withColumn("probability", array_max("chances"))
        .withColumn(
            "family",
            lit(model.classes)[
                array_position("chances", col("probability")).cast("int") - 1
            ],
        )
    )
    return (
        classified.join(
            broadcast(_create_literal_table(spark, templates, _TEMPLATE_SCHEMA)),
            "family",
            "left",
        )
        .withColumn("closest", array_max(transform("templates", _template_similarity)))
        .select(
            "doc_id",
            "paragraph",
            "family",
            "probability",
            col("chances")[0].alias("unknown_probability"),
            "closest.template",
            "closest.similarity",
        )
    )


def _extract_ngrams(documents: DataFrame, vocabulary: Collection[str]) -> DataFrame:
    """Return one row per distinct in-vocabulary unigram and bigram of each paragraph."""
    known_unigrams, known_bigrams = (
        [ngram for ngram in vocabulary if (" " in ngram) == is_bigram]
        for is_bigram in (False, True)
    )

    def filter_known(values: Column, known: Sequence[str]) -> Column:
        return array_distinct(F.filter(values, lambda value: value.isin(known)))

    def extract_bigrams(words: Column) -> Column:
        return filter_known(
            transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1))),
            known_bigrams,
        )

    def build_ngrams(words: Column, unigrams: Column) -> Column:
        bigrams = evaluate_once(
            F.filter(words, lambda word: ~word.isin(*STOP_WORDS)), extract_bigrams
        )
        combined = evaluate_once(
            bigrams,
            lambda matches: when(F.size(matches) > 0, concat(unigrams, matches)),
        )
        return when(F.size(unigrams) > 1, combined)

    tokens = split(replace(lower("text"), lit("licenc"), lit("licens")), SEPARATORS)
    ngrams = evaluate_once(
        tokens,
        lambda words: evaluate_once(
            filter_known(words, known_unigrams),
            lambda unigrams: build_ngrams(words, unigrams),
        ),
    )
    return (
        documents.select(
            "doc_id",
            posexplode(split("text", PARAGRAPH_BREAK)).alias("paragraph", "text"),
        )
        .select(
            "doc_id", "paragraph", explode(array_compact(array(ngrams))).alias("grams")
        )
        # All later steps reuse this shuffle. Without `distinct`, a duplicate row would double its scores.
        .repartition("doc_id")
        .distinct()
        .select(
            "doc_id", "paragraph", xxhash64("grams").alias("paragraph_hash"), "grams"
        )
        .select(*_PARAGRAPH_KEYS, explode("grams").alias("gram"))
    )


def _softmax(logits: Column) -> Column:
    exp_logits = evaluate_once(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )

    def normalise(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            sum_expr, lambda total: transform(values, lambda x: x / total)
        )

    return evaluate_once(exp_logits, normalise)


def _template_similarity(template: Column) -> Column:
    """Score a template by the fraction of its bigrams in the paragraph's `pairs`. Longer templates win ties."""
    size = F.size(template["pairs"])
    similarity = F.size(array_intersect(template["pairs"], "pairs")) / size
    return struct(
        similarity.alias("similarity"),
        size.alias("size"),
        template["template"].alias("template"),
    )


def _create_literal_table(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Embed a small table in the query plan as a literal, so executors can read it without a Python worker."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
