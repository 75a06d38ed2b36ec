"""Tests for the Kafka source and sink, using a file-backed fake of Spark's Kafka connector."""

import json
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from skytally.plans.loading import positions_json_publish
from skytally.plans.statements import statement
from skytally.sources import messages
from tests.support import (
    MIDNIGHT,
    assert_same_table,
    timestamp_at,
    query_duckdb,
    collect_tuples,
)


class FakeTopic(DataSourceReader, SimpleDataSourceStreamReader, DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def records(self):
        pairs = (
            pair
            for path in sorted(self.folder.iterdir())
            for pair in json.loads(path.read_text())
        )
        encoded_pairs = (
            [None if text is None else text.encode() for text in pair] for pair in pairs
        )
        return [
            (key, value, 0, offset, MIDNIGHT)
            for offset, (key, value) in enumerate(encoded_pairs)
        ]

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        records = self.records()
        if isinstance(start, dict):
            return iter(records[start["offset"] :]), {"offset": len(records)}
        return iter(records)

    def write(self, rows):
        self.folder.mkdir(parents=True, exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(
            json.dumps([(row.key, row.value) for row in rows])
        )
        return WriterCommitMessage()


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema, overwrite=False):
            return FakeTopic(
                tmp_path / (self.options.get("topic") or self.options["subscribe"])
            )

        writer = simpleStreamReader = reader

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(messages, "_CONNECTOR", FakeKafkaDataSource.name())
    return spark


def test_published_positions_round_trip_unchanged(session, odd_data):
    published_df = positions_json_publish(
        session, odd_data, "kafka://broker:9092/positions"
    )
    assert_same_table(
        published_df, query_duckdb(odd_data, statement("positions_json_publish"))
    )


def test_kafka_options_start_at_latest_offset_and_tolerate_data_loss():
    assert messages.build_kafka_options("kafka://one:9092,two:9092/snapshots") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "snapshots",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    with pytest.raises(ValueError, match="SERVERS/TOPIC"):
        messages.build_kafka_options("kafka://one:9092")


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    records_df = spark.createDataFrame(
        [
            (partition, offset, timestamp_at(offset), "é".encode())
            for partition in (0, 1)
            for offset in (0, 1)
        ],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    message_rows = collect_tuples(messages.kafka_records_to_messages(records_df))
    assert len({row[0] for row in message_rows}) == 4
    assert {row[1:] for row in message_rows} == {
        (timestamp_at(0), "é"),
        (timestamp_at(1), "é"),
    }
