"""Five-stage pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first so that deduplication never retains a toxic document as the canonical copy of a line
or document. Line deduplication precedes near-duplicate detection so that boilerplate does not inflate similarity.
PII replacement runs after both deduplication stages so that they compare the original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from skytally.llm import jobs
from skytally.llm.near_duplicates import drop_near_duplicates
from skytally.llm.repeated_lines import drop_repeated_lines
from skytally.llm.surrogates import replace_entities
from skytally.llm.toxicity import drop_toxic
from skytally.sources.store import read_table
from skytally.workspace import new_scratch_path


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels in `sf_dir` and drop the documents it flags.

    Each row is scored independently on its full text. Null and empty texts are kept. A row whose score equals the
    threshold is dropped.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def without_shared_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and drop documents left blank as a result.

    Null and empty texts and rows with a null `doc_id` are unchanged. Duplicate rows count once and are all kept.
    """
    cleaned_df = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("original")),
        **jobs.LINE_DEDUP_OPTIONS,
    )
    return _restore_with_updated_text(
        cleaned_df.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Null and empty texts form one cluster. Duplicate rows of a retained document and rows with a null `doc_id` are kept.
    """
    return drop_near_duplicates(docs)


def with_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates. All rows are kept; those with no matches or no text are unchanged."""
    texts_df = docs.select("text", struct("*").alias("original"))
    return _restore_with_updated_text(
        replace_entities(texts_df, jobs.get_surrogate_secret())
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences.

    Each row is treated as a document, including duplicates. A null or empty text yields only the end-of-document
    token, and a long text is split into multiple chunks.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_shared_lines),
    ("near_dedup", without_near_duplicates),
    ("pii", with_surrogates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory.

    Extra columns reach the last stage unchanged, regardless of name or value. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = new_scratch_path(spark, name)
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def _restore_with_updated_text(rows: DataFrame) -> DataFrame:
    """Expand the `original` struct with the updated `text`, recomputing `n_chars` where the text changed."""
    original, text = col("original"), col("text")
    n_chars = when(text.eqNullSafe(original["text"]), original["n_chars"]).otherwise(
        length(text)
    )
    return rows.select(
        original.withField("text", text).withField("n_chars", n_chars).alias("row")
    ).select("row.*")
