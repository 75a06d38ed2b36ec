"""Quality filtering with adaptive thresholds per language and source, using only built-in DataFrame functions.

No single threshold suits long German words, short English ones and symbol-heavy forums. Text metrics are
computed once and summarized in quantile sketches per language and source. A document fails if it lies far outside
the interquartile range (IQR) of its own group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    create_map,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from skytally.llm import quantiles
from skytally.llm.columns import evaluate_once, text_or_empty
from skytally.operators.lookup import Lookup
from skytally.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_QUARTILES = {"lower": 0.25, "upper": 0.75}
_START_BITS = 30


@dataclass(frozen=True)
class QualityRule:
    """A quality signal, defined as a SQL expression over the metrics, and the bounds that apply to it.

    `least_spread` is a floor on the IQR. Most signals are zero in nearly all documents of a clean source, so
    without it a single symbol would be enough to reject a text.
    """

    name: str
    signal: str
    least_spread: float
    low: bool = False
    high: bool = True


RULES = (
    QualityRule("length", "log1p(n_words)", 0.7, low=True, high=False),
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.7, low=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.03),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.08),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
    QualityRule("repeats", "try_divide(n_repeat_words, n_words)", 0.05),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return each document's metrics and pass/fail result, using thresholds derived from the input itself.

    The output has one row per input row, so duplicates are counted and returned once per occurrence. A null or empty
    text has no words and fails the base rules. A null language or source forms its own group. A signal equal to
    its threshold passes. Columns other than `doc_id`, `text`, `lang` and `source` are ignored, and empty input
    returns no rows.
    """
    metrics = materialize(compute_metrics(documents))
    return apply_rules(
        metrics,
        compute_thresholds(
            build_signal_sketches(metrics, rules), rules, iqr_multiplier
        ),
        rules,
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Drop documents whose `doc_id` is rejected by `assess_quality`, preserving all columns."""
    rejected_ids = (
        assess_quality(documents, rules, iqr_multiplier)
        .filter("NOT kept")
        .select("doc_id")
    )
    return Lookup(rejected_ids, ["doc_id"]).join(documents, "anti")


def compute_metrics(documents: DataFrame) -> DataFrame:
    """Compute counts over each full text, and set `base_failed` if it is too short or repetitive for any source.

    `n_lines` counts non-blank lines, `n_dup_lines` those that duplicate an earlier line, and `n_repeat_words` the
    words covered by 5-grams that occur more than once in the text.
    """
    tokenized = documents.select(
        "doc_id", "lang", "source", text_or_empty().alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return tokenized.select(
        "doc_id",
        "lang",
        "source",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    ).withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )


def build_signal_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `rule`. Sketch tables can be merged with a union."""
    signals = array(
        *(
            struct(lit(rule.name).alias("rule"), _signal_column(rule).alias("signal"))
            for rule in rules
        )
    )
    return quantiles.build_sketch(
        metrics.select("lang", "source", inline(signals)),
        ["lang", "source", "rule"],
        "signal",
    )


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    prior_weight: float = 30.0,
) -> DataFrame:
    """Compute `low` and `high` per `lang`, `source` and `rule`, at `iqr_multiplier` IQRs beyond the quartiles.

    A source's quartiles are shrunk toward those of its language, which count as `prior_weight` documents. Small
    sources rely mostly on their language and large ones on their own data, with no discontinuity in between.
    """
    source_quartiles = quantiles.estimate_quantiles(
        sketches, ["lang", "source", "rule"], **_QUARTILES
    ).withColumn("group", _null_safe_join_key("lang"))
    language_quartiles = quantiles.estimate_quantiles(
        sketches, ["lang", "rule"], **_QUARTILES
    ).select(
        _null_safe_join_key("lang").alias("group"),
        "rule",
        struct(*_QUARTILES).alias("language"),
    )
    source_weight = col("count") / (col("count") + prior_weight)
    q1, q3 = (
        source_weight * col(name) + (1 - source_weight) * col("language")[name]
        for name in _QUARTILES
    )

    def get_rule_setting(name: str) -> Column:
        entries = (
            lit(item) for rule in rules for item in (rule.name, getattr(rule, name))
        )
        return create_map(*entries)[col("rule")]

    margin = iqr_multiplier * greatest(q3 - q1, get_rule_setting("least_spread"))
    low = when(get_rule_setting("low"), q1 - margin)
    high = when(get_rule_setting("high"), q3 + margin)
    joined = Lookup(language_quartiles, ["group", "rule"]).join(
        source_quartiles, "inner"
    )
    return joined.select("lang", "source", "rule", low.alias("low"), high.alias("high"))


def apply_rules(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add `failed_rules` and `kept`. Groups without thresholds are checked against the base rules only."""
    group_key = _null_safe_join_key("lang", "source")
    thresholds_by_group = thresholds.groupBy(group_key.alias("group")).agg(
        map_from_entries(collect_list(struct("rule", struct("low", "high")))).alias(
            "limits"
        )
    )

    def check_rule(rule: QualityRule) -> Column:
        bounds = try_element_at("limits", lit(rule.name))
        return when(
            (_signal_column(rule) < bounds["low"])
            | (_signal_column(rule) > bounds["high"]),
            rule.name,
        )

    return (
        Lookup(thresholds_by_group, ["group"])
        .join(metrics.withColumn("group", group_key))
        .withColumn("failed_rules", array_compact(array(*map(check_rule, rules))))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("group", "limits")
    )


def _signal_column(rule: QualityRule) -> Column:
    return expr(rule.signal).cast("double")


def _null_safe_join_key(*columns: str) -> Column:
    """Build a join key that treats nulls as equal."""
    return to_json(struct(*columns))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Candidate duplicates are found by sorting n-gram hashes, with each start index packed into the low bits. Only
    the candidates are then compared as text.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(values: Column, start: Column) -> list[Column]:
        return [get(values, start + offset) for offset in range(REPEAT_WINDOW)]

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            starts,
            lambda start: shiftleft(
                xxhash64(*get_ngram(word_hashes, start)), _START_BITS
            )
            + start,
        )

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(words, start)).alias("text"), start.alias("start")
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        new_word_counts = transform(
            sorted_starts,
            lambda start, i: least(
                start - get(sorted_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    entries = evaluate_once(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    candidates = _filter_duplicate_keys(
        entries, lambda entry: shiftright(entry, _START_BITS)
    )
    repeated_ngrams = _filter_duplicate_keys(
        transform(candidates, resolve_ngram), lambda entry: entry["text"]
    )
    return when(
        size(words) > REPEAT_WINDOW,
        evaluate_once(sort_array(repeated_ngrams["start"]), count_covered_words),
    ).otherwise(0)


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the array elements whose key occurs more than once. Elements must sort by their key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return evaluate_once(sort_array(values), keep_duplicates)
