"""Message sources and sinks. Every source yields `message_id`, `received_at` and the payload as `json_value`.

A source is specified as a single string:

    kafka://host:9092,host:9093/topic    a Kafka topic
    landing:PATH                         a landing directory where a poller writes one file per response
    PATH                                 a directory of Parquet files with the three columns
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower, shiftleft, substring_index

from skytally.schemas import MESSAGES, to_ddl
from skytally.sources.append_table import AppendTable

_CONNECTOR = "kafka"
_KAFKA_PREFIX = "kafka://"
_LANDING_PREFIX = "landing:"
_PARTITION_BITS = 16


def stream_messages(
    spark: SparkSession, source: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a source as a stream of messages. `options` are passed to Spark's reader and override the defaults."""
    options = dict(options or {})
    if source.startswith(_KAFKA_PREFIX):
        return kafka_records_to_messages(
            spark.readStream.format(_CONNECTOR)
            .options(**(build_kafka_options(source) | options))
            .load()
        )
    reader = spark.readStream.options(**options)
    if source.startswith(_LANDING_PREFIX):
        return reader.text(source.removeprefix(_LANDING_PREFIX), wholetext=True).select(
            _derive_file_id().alias("message_id"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("json_value"),
        )
    # Parquet uses the same physical type for strings and binary, so this schema reads both kinds of payload.
    return reader.schema(to_ddl(MESSAGES)).parquet(source)


def build_kafka_options(source: str) -> dict[str, str]:
    """Build Kafka reader options that start a new query at the latest offsets and tolerate expired records."""
    servers, topic = _parse_kafka_url(source)
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique and increase with the offset within each partition."""
    return records_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("json_value"),
    )


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory as one row per file, with `file_id`, `file_type`, `received_at` and `content`."""
    return spark.read.text(folder, wholetext=True).select(
        _derive_file_id().alias("file_id"),
        lower(substring_index("_metadata.file_name", ".", -1)).alias("file_type"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("content"),
    )


def spread(messages_df: DataFrame) -> DataFrame:
    """Rebalance a batch that has fewer partitions than cores, e.g. one from a single-partition topic."""
    if (
        messages_df.rdd.getNumPartitions()
        >= messages_df.sparkSession.sparkContext.defaultParallelism
    ):
        return messages_df
    return messages_df.hint("rebalance")


def decode_and_repartition(
    messages_df: DataFrame, decode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Decode messages, rebalancing before and after if the batch has too few partitions.

    The second rebalance avoids skew, since a single message may contain most of the rows.
    """
    rebalanced_df = spread(messages_df)
    return (
        decode(messages_df)
        if rebalanced_df is messages_df
        else decode(rebalanced_df).hint("rebalance")
    )


def publish(records_df: DataFrame, destination: str) -> None:
    """Write `key` and `value` records to a Kafka topic, or append them to a directory used in place of one.

    Kafka writes are at-least-once because retried tasks resend their records. Directory writes are exactly-once.
    """
    if destination.startswith(_KAFKA_PREFIX):
        servers, topic = _parse_kafka_url(destination)
        records_df.write.format(_CONNECTOR).option(
            "kafka.bootstrap.servers", servers
        ).save(mode="append", topic=topic)
    else:
        AppendTable(records_df.sparkSession, destination).append(records_df)


def read_published(spark: SparkSession, destination: str) -> DataFrame:
    """Read all `key` and `value` records that `publish` has written to a destination."""
    if not destination.startswith(_KAFKA_PREFIX):
        return AppendTable(spark, destination).read()
    options = build_kafka_options(destination) | {"startingOffsets": "earliest"}
    records_df = spark.read.format(_CONNECTOR).options(**options).load()
    return records_df.select(col("key").cast("string"), col("value").cast("string"))


def _parse_kafka_url(source: str) -> tuple[str, str]:
    servers, _, topic = source.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not topic:
        raise ValueError(f"a topic is written kafka://SERVERS/TOPIC, not {source}")
    return servers, topic


def _derive_file_id() -> Column:
    """Extract a file name's numeric suffix, e.g. 1042 from `answer-1042.json`, falling back to a hash of its path."""
    suffix_expr = r"regexp_extract(_metadata.file_name, r'(\d+)(\.[A-Za-z]+)*$', 1)"
    return expr(
        f"coalesce(try_cast({suffix_expr} AS bigint), xxhash64(_metadata.file_path))"
    )
