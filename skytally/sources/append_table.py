"""Append tables for load jobs, stored as standard partitioned Parquet that any reader can open:

    positions/ingestion_date=2025-03-14/ingestion_hour=23/batch=load-3f9c.../part-....parquet

Each batch is written to a hidden staging directory, committed with a manifest file, and then moved into place.
The next writer completes any commit interrupted by a crash, so a batch is neither lost nor duplicated.
Writers share no files, so no locking is needed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from skytally.functions.clock import HOUR
from skytally.schemas import column_types, to_ddl, create_empty_df
from skytally.sources.delivery import (
    ConcurrentModificationError,
    Delivery,
    TargetUnreachable,
)
from skytally.sources.folder import Folder
from skytally.sources.partitioning import HourlyPartitioning
from skytally.workspace import observe_metrics

_DEFINITION_FILE = "_table.json"
_STAGED = "_staged"
_DELIVERIES = "_deliveries"
_RETIRED = "_retired"
_COMMIT_FILE = "_commit.json"


class AppendTable:
    """A directory-backed table, optionally partitioned by date and hour. Writes return the number of rows written.

    Maintenance runs per date partition. An unpartitioned table has the single placeholder date "".
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: HourlyPartitioning | None = None
    ):
        self.spark = spark
        self.name = path
        self.layout = layout
        self._folder = Folder(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> AppendTable | None:
        """Open the table at `path` with its stored partitioning, or return None if it does not exist."""
        folder = Folder(spark, path)
        if not folder.exists(_DEFINITION_FILE):
            return None
        layout = json.loads(folder.read_text(_DEFINITION_FILE))["layout"]
        return cls(spark, path, HourlyPartitioning(**layout) if layout else None)

    def check(self) -> None:
        """Fail fast if the table directory is not writable."""
        if not self._folder.is_writable():
            raise TargetUnreachable(f"cannot write to {self.name}")

    def create(self, schema: StructType) -> None:
        """Save the schema and partitioning so the table is readable while empty. An existing table must match."""
        definition = json.dumps(
            {
                "columns": column_types(schema),
                "layout": self.layout and asdict(self.layout),
            }
        )
        if not self._folder.exists(_DEFINITION_FILE):
            if self._folder.names() and not self._folder.exists(_DEFINITION_FILE):
                raise ValueError(
                    f"{self.name} holds something other than a table to append to"
                )
            self._folder.publish_text(_DEFINITION_FILE, definition)
        if self._folder.read_text(_DEFINITION_FILE) != definition:
            raise ValueError(
                f"{self.name} has other columns or partitions than the rows written to it"
            )

    def is_empty(self) -> bool:
        """Return True if no rows have been written yet."""
        self.finish_interrupted()
        return not self._folder.names()

    def next_delivery(self, writer_id: str) -> Delivery:
        """Return the writer's next uncommitted delivery."""
        self.finish_interrupted()
        return Delivery(
            writer_id,
            max(map(int, self._folder.names(f"{_DELIVERIES}/{writer_id}")), default=-1)
            + 1,
        )

    def has_taken(self, delivery: Delivery) -> bool:
        """Return True if the delivery has already been committed."""
        return delivery.number < self.next_delivery(delivery.writer).number

    def dates(self, unless_tagged: tuple[str, ...] = ()) -> list[str]:
        """List dates in order, excluding those unchanged since a `rewrite` with a tag prefix in `unless_tagged`."""
        dates = (
            [_parse_partition_value(name) for name in self._folder.names()]
            if self.layout
            else [""]
        )
        if not unless_tagged:
            return dates
        return [
            date
            for date in dates
            if not all(
                _parse_partition_value(batch_dir).startswith(unless_tagged)
                for batch_dir in self._batches([date])
            )
        ]

    def read(
        self, dates: Iterable[str] | None = None, with_labels: bool = False
    ) -> DataFrame:
        """Read the whole table or the given dates. Set `with_labels` to include the partition columns."""
        dirs = (
            [""]
            if dates is None
            else list(filter(self._folder.exists, map(self._date_folder, dates)))
        )
        return self._scan(dirs, with_labels)

    def read_spans(self, time_ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Read the hour partitions overlapping any range of epoch seconds. Others are pruned before file listing."""
        return self._scan(self._hours_within(time_ranges))

    def read_since(self, epoch_seconds: int) -> DataFrame:
        """Read the hour partition containing `epoch_seconds` and all later ones."""
        date, hour = self.layout.partition_at(epoch_seconds)
        is_in_range = (col(self.layout.date) > date) | (col(self.layout.hour) >= hour)
        dates_to_read = [
            partition_date for partition_date in self.dates() if partition_date >= date
        ]
        return (
            self.read(dates_to_read, with_labels=True)
            .filter(is_in_range)
            .drop(*self.layout.labels())
        )

    def read_newest(self, lookback_seconds: int) -> DataFrame:
        """Read the latest hour partition plus enough earlier non-empty ones to cover `lookback_seconds`."""
        max_hours, hours = 1 - -lookback_seconds // HOUR, []
        for date in reversed(self.dates()):
            hours += (
                hour
                for hour in reversed(self._hours(date))
                if len(hours) < max_hours and self._folder.names(hour)
            )
            if len(hours) == max_hours:
                break
        return self._scan(hours)

    def append(
        self, df: DataFrame, delivery: Delivery | None = None, gather: bool = False
    ) -> int:
        """Append rows unless `delivery` is already committed. `gather` first rebalances by the partition columns."""
        if delivery is not None and self.has_taken(delivery):
            return 0
        return self._write(df, "load", [], delivery, gather)

    def rewrite(
        self,
        dates: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        tag: str = "rewritten",
    ) -> int:
        """Rewrite the given dates by applying `transform` to their rows. Concurrent appends are preserved.

        New batches are added before old ones are removed, so a concurrent reader may see duplicates but misses no rows.
        Old batches are moved to a hidden directory and never deleted; `unused_paths` lists them.
        """
        self.finish_interrupted()
        replaced = self._batches(dates)
        return self._write(
            transform(self._scan(replaced)), tag, replaced, None, gather=True
        )

    def finish_interrupted(self) -> None:
        """Recover batches that were committed but not yet moved into place."""
        for batch_id in self._folder.names(_STAGED):
            if self._folder.exists(f"{_STAGED}/{batch_id}/{_COMMIT_FILE}"):
                self._finish(batch_id)

    def unused_paths(self) -> list[str]:
        """List the paths with no live data: replaced batches, failed writes and in-progress writes."""
        relative_paths = (
            f"{parent}/{name}"
            for parent in (_RETIRED, _STAGED)
            for name in self._folder.names(parent)
        )
        return list(map(self._folder.child, relative_paths))

    def _date_folder(self, date: str) -> str:
        return f"{self.layout.date}={date}" if self.layout else ""

    def _hours(self, date: str) -> list[str]:
        parent = self._date_folder(date)
        return [
            f"{parent}/{name}"
            for name in sorted(
                self._folder.names(parent),
                key=lambda name: int(_parse_partition_value(name)),
            )
        ]

    def _hours_within(self, time_ranges: Sequence[tuple[int, int]]) -> list[str]:
        bounds = [
            (self.layout.partition_at(start), self.layout.partition_at(end))
            for start, end in time_ranges
        ]
        return [
            hour
            for date in self.dates()
            if any(start[0] <= date <= end[0] for start, end in bounds)
            for hour in self._hours(date)
            if any(
                start <= (date, int(_parse_partition_value(hour))) <= end
                for start, end in bounds
            )
        ]

    def _batches(self, dates: Iterable[str]) -> list[str]:
        if self.layout is None:
            return [name for _ in dates for name in self._folder.names()]
        return [
            f"{hour}/{name}"
            for date in dates
            for hour in self._hours(date)
            for name in self._folder.names(hour)
        ]

    def _scan(self, dirs: Sequence[str], with_labels: bool = False) -> DataFrame:
        if not self._folder.exists(_DEFINITION_FILE):
            raise FileNotFoundError(f"there is no table at {self.name}")
        columns = json.loads(self._folder.read_text(_DEFINITION_FILE))["columns"]
        partition_cols = (
            {self.layout.date: "date", self.layout.hour: "int"} if self.layout else {}
        )
        if dirs:
            reader = self.spark.read.schema(to_ddl(columns | partition_cols)).option(
                "basePath", self.name
            )
            df = reader.parquet(*map(self._folder.child, dirs))
        else:
            df = create_empty_df(self.spark, columns | partition_cols)
        return df.select(
            *(
                col(f"`{name}`")
                for name in (columns | partition_cols if with_labels else columns)
            )
        )

    def _write(
        self,
        df: DataFrame,
        tag: str,
        replaced: list[str],
        delivery: Delivery | None,
        gather: bool,
    ) -> int:
        self.create(df.schema)
        partition_cols = self.layout.labels() if self.layout else {}
        df = df.withColumns(partition_cols)
        if gather:
            df = df.hint("rebalance", *partition_cols)
        if gather and self.layout:
            df = df.sortWithinPartitions(*partition_cols, self.layout.time)
        staging_dir = self._folder.new_name(f"{_STAGED}/{tag}")
        df, observation = observe_metrics(df, count=count("*"))
        try:
            df.write.partitionBy(*partition_cols).parquet(
                self._folder.child(f"{staging_dir}/rows")
            )
        finally:
            # Check for conflicts on failure too: a concurrent job moving the same batches can cause a read error.
            if not all(map(self._folder.exists, replaced)):
                self._folder.discard(staging_dir)
                raise ConcurrentModificationError(
                    f"{self.name} was changed by another job; run this one again"
                )
        row_count = observation.get["count"]
        prefixes = [""] if row_count else []
        for _ in partition_cols:
            prefixes = [
                f"{prefix}{name}/"
                for prefix in prefixes
                for name in self._folder.names(f"{staging_dir}/rows/{prefix}")
            ]
        manifest = {
            "parts": prefixes,
            "replaced": replaced,
            "delivery": delivery and asdict(delivery),
        }
        self._folder.publish_text(f"{staging_dir}/{_COMMIT_FILE}", json.dumps(manifest))
        self._finish(staging_dir.partition("/")[2])
        return row_count

    def _finish(self, batch_id: str) -> None:
        """Finalize a committed batch. Every step is idempotent and safe for another job to run concurrently."""
        staging_dir = f"{_STAGED}/{batch_id}"
        if (
            manifest_json := self._folder.read_text_if_present(
                f"{staging_dir}/{_COMMIT_FILE}"
            )
        ) is None:
            return
        manifest = json.loads(manifest_json)
        for prefix in manifest["parts"]:
            self._folder.move(
                f"{staging_dir}/rows/{prefix}", f"{prefix}batch={batch_id}"
            )
        for batch_dir in manifest["replaced"]:
            self._folder.move(batch_dir, f"{_RETIRED}/{batch_id}/{batch_dir}")
        if manifest["delivery"]:
            marker_dir = f"{_DELIVERIES}/{manifest['delivery']['writer']}"
            number = manifest["delivery"]["number"]
            self._folder.publish_text(f"{marker_dir}/{number}", "")
            self._folder.discard(f"{marker_dir}/{number - 1}")
        if not self._folder.discard(staging_dir):
            self._folder.move(
                f"{staging_dir}/{_COMMIT_FILE}", f"{staging_dir}/_finished.json"
            )


def _parse_partition_value(path: str) -> str:
    return path.rpartition("=")[2]
