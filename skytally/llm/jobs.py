"""Jobs that run each corpus operator with its production settings over the full tables in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet` (doc_id, toxic)
and `embeddings.parquet` (vec_id, embedding, label). Jobs expressible in SQL have a reference query in `sql/`.
"""

from __future__ import annotations

import logging
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from skytally.llm import quality, toxicity
from skytally.llm.columns import text_or_empty
from skytally.llm.embedding_duplicates import link_embeddings
from skytally.llm.licenses import scan_licenses
from skytally.llm.near_duplicates import duplicate_classes
from skytally.llm.packing import pack
from skytally.llm.repeated_lines import drop_repeated_lines
from skytally.llm.segmentation import sample_segmentations
from skytally.llm.sharding import shard_table
from skytally.llm.surrogates import replace_entities
from skytally.sources.store import read_table

log = logging.getLogger("skytally")

NUM_SHARDS = 24
END_OF_DOCUMENT = 0
BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
LINE_DEDUP_OPTIONS = {"min_length": 40, "min_documents": 5, "keep_in": "last"}

SECRET_ENV_VAR = "SKYTALLY_SURROGATE_SECRET"
_PUBLIC_SECRET = "skytally"

# Storage overhead per document in bytes, in addition to its text.
_ID_BYTES = 8


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence family that each document declares, with the supporting evidence."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates."""
    return replace_entities(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_surrogate_secret(),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels of `held_out` documents are reserved for model evaluation."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.with_scores(documents, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 24 uniformly shuffled shards with equal row counts."""
    return shard_table(spark, f"{data_dir}/documents.parquet", NUM_SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + _ID_BYTES).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in sequences of 256, 512 and 1,024 tokens, with a checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component, linking same-label pairs at cosine similarity >= 0.93."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its language and source limits."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return verdicts.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct segmentations per document for consistency training, and decode each back to text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), model_path, samples=2
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more documents, returning line counts and the remaining text's SHA-256."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        **LINE_DEDUP_OPTIONS,
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents in `data_dir`, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return the pieces with their token ids and an `ids_crc32` checksum."""
    pieces = pack(
        documents,
        resolve_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return pieces.select(
        *pieces.columns[:3], crc32("ids").alias("ids_crc32"), *pieces.columns[3:]
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_surrogate_secret() -> str:
    """Return SKYTALLY_SURROGATE_SECRET, falling back to a public default if it is not set.

    With the public default, anyone can check a guessed value against its surrogate.
    """
    if secret := os.environ.get(SECRET_ENV_VAR):
        return secret
    log.warning(
        "%s is not set, so surrogates are keyed with a public value", SECRET_ENV_VAR
    )
    return _PUBLIC_SECRET


def statement(name: str) -> str:
    """Load the named DuckDB reference query, which defines a job's expected output independently of the Spark code."""
    return (resources.files("skytally.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
