"""File-based streaming sources for tests."""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import TABLES, to_ddl
from tests.support import make_arrow_table, timestamp_at


class Feed:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "position_messages"
    ):
        self.spark = spark
        self.folder = folder
        self.table = table
        folder.mkdir(parents=True)

    def send(self, rows: Iterable[dict]) -> None:
        batch_id = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"batch-{batch_id}.parquet",
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(TABLES[self.table]))
        return reader.option("maxFilesPerTrigger", 1).parquet(str(self.folder))


def make_message(message_id: int, payload: dict, seconds: float = 0) -> dict:
    return {
        "message_id": message_id,
        "received_at": timestamp_at(seconds),
        "json_value": json.dumps(payload),
    }


def make_snapshot(*addresses: str, reported: int = 1741996800) -> dict:
    states = [
        [
            address,
            "VQA101  ",
            "Veldoria",
            reported,
            reported,
            7.5,
            45.5,
            900.0,
            False,
            80.0,
        ]
        for address in addresses
    ]
    return {"time": reported, "states": states}


def make_airport_item(
    api_id: str, version: int = 0, runways: Iterable[str] = ()
) -> dict:
    return {
        "_id": api_id,
        "__v": version,
        "runways": [{"_id": runway} for runway in runways],
    }


def fail_once(
    monkeypatch,
    cls: type,
    method_name: str,
    predicate=lambda *args: True,
    after_it_ran: bool = True,
) -> None:
    """Patch a method to raise on the first call whose arguments satisfy `predicate`."""
    original = getattr(cls, method_name)

    def failing_method(*args, **kwargs):
        if not predicate(*args):
            return original(*args, **kwargs)
        monkeypatch.setattr(cls, method_name, original)
        if after_it_ran:
            original(*args, **kwargs)
        raise OSError("failure made up for the test")

    monkeypatch.setattr(cls, method_name, failing_method)
