"""Versioned Parquet tables with atomic commits, so concurrent readers never see a partial write.

Overwriting a Parquet directory loses rows if the job fails midway. Instead, Spark writes each change to a new
subdirectory, and a small manifest lists the subdirectories in the current version:

    live_indicators/_versions/000000000007.json
    live_indicators/write-3f9c.../period_of_86400s=20161/part-....parquet

Append-only tables need no manifest; see `append_table`.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from skytally.functions.clock import HOUR
from skytally.schemas import column_types, to_ddl, create_empty_df
from skytally.sources.delivery import (
    ConcurrentModificationError,
    Delivery,
    TargetUnreachable,
)
from skytally.sources.folder import Folder
from skytally.sources.partitioning import Partitioning
from skytally.workspace import cached, observe_metrics

Transform = Callable[[DataFrame], DataFrame]

_VERSIONS_DIR = "_versions"


@dataclass
class _Version:
    """The manifest of a table version. `deliveries` maps each writer to its last committed batch number."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    folders: list[str] = field(default_factory=list)
    deliveries: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> _Version:
        values = json.loads(text)
        partitioning = values.pop("partitioning")
        return cls(
            partitioning=Partitioning(**partitioning) if partitioning else None,
            **values,
        )

    @property
    def file_name(self) -> str:
        return f"{_VERSIONS_DIR}/{self.number:012d}.json"

    def holds(self, delivery: Delivery | None) -> bool:
        return (
            delivery is not None
            and self.deliveries.get(delivery.writer, -1) >= delivery.number
        )

    def folders_of(self, partitions: Iterable[str] | None) -> list[str]:
        selected = None if partitions is None else set(partitions)
        return [
            folder
            for folder in self.folders
            if selected is None or _parse_partition_value(folder) in selected
        ]


class ParquetTable:
    """A versioned Parquet table. Writes return the number of rows written and skip already committed deliveries.

    Partitions are identified by their values as strings. An unpartitioned table has a single partition, "".

    Replaced files are retained for `keep_seconds`, after which this instance deletes the ones it wrote.
    Files left by earlier runs are not deleted, only reported by `unused_paths`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        keep_seconds: float = HOUR,
    ):
        self.spark = spark
        self.name = path
        self.partitioning = partitioning
        self._folder = Folder(spark, path)
        self._keep_seconds = keep_seconds
        self._replaced: deque[tuple[float, str]] = deque()
        self._published: int | None = None

    def check(self) -> None:
        """Fail fast if the table directory is not writable."""
        if not self._folder.is_writable():
            raise TargetUnreachable(f"cannot write to {self.name}")

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return bool(self._folder.names(_VERSIONS_DIR))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_Version(), column_types(schema), [], [], None)

    def next_delivery(self, writer_id: str) -> Delivery:
        """Return the next uncommitted delivery for a writer."""
        return Delivery(writer_id, self._current().deliveries.get(writer_id, -1) + 1)

    def partitions(self) -> list[str]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(
            set(map(_parse_partition_value, self._current().folders)),
            key=lambda value: (len(value), value),
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the values of the existing partitions that the rows of `df` belong to."""
        existing_partitions = self.partitions()
        if not existing_partitions or self.partitioning is None:
            return existing_partitions
        return sorted(self._labels_of(df).intersection(existing_partitions))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.name}")
        return self._scan(version, version.folders_of(partitions))

    def append(
        self, df: DataFrame, delivery: Delivery | None = None, gather: bool = False
    ) -> int:
        """Append `df`. Set `gather` to rebalance by partition first, which avoids many small files."""
        version = self._current()
        if version.holds(delivery):
            return 0
        return self._write(version, df, replaced=[], delivery=delivery, gather=gather)

    def replace(self, df: DataFrame, gather: bool = False) -> int:
        """Overwrite the table with `df`.

        If `df` is derived from this table, use `rewrite` instead to avoid losing concurrent appends.
        """
        version = self._current()
        return self._write(version, df, replaced=version.folders, gather=gather)

    def rewrite(
        self,
        partitions: Iterable[str],
        transform: Transform,
        delivery: Delivery | None = None,
    ) -> int:
        """Overwrite the given partitions with the result of applying `transform` to their rows."""
        version = self._current()
        if version.holds(delivery):
            return 0
        folders = version.folders_of(partitions)
        df = transform(self._scan(version, folders))
        return self._write(
            version, df, replaced=folders, delivery=delivery, gather=True
        )

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, delivery: Delivery | None = None
    ) -> int:
        """Replace the existing rows `old_df` with the distinct rows `new_df`, rewriting only changed partitions."""
        signed_df = old_df.withColumn("_gain", lit(-1)).unionByName(
            new_df.withColumn("_gain", lit(1))
        )
        with cached(
            signed_df.groupBy(*old_df.columns)
            .agg(F.sum("_gain").alias("_gain"))
            .filter("_gain != 0")
        ) as changes_df:
            changed_partitions = self._labels_of(changes_df)
            added_df = changes_df.filter("_gain > 0").drop("_gain")

            def apply_changes(existing_df: DataFrame) -> DataFrame:
                return anti_join_on_keys(
                    existing_df, changes_df, old_df.columns
                ).unionByName(added_df)

            return (
                self.rewrite(changed_partitions, apply_changes, delivery)
                if changed_partitions
                else 0
            )

    def upsert(self, df: DataFrame, keys: list[str]) -> int:
        """Upsert `df` on `keys`. The keys must determine each row's partition."""
        if not self.partitions():
            return self.append(df, gather=True)
        # Shuffle first: Spark 4.1 cannot cache a batch that comes directly from a sorted streaming aggregate.
        with cached(df.repartition(xxhash64(*keys))) as df:
            partitions = self.partitions_of(df)
            return self.rewrite(
                partitions,
                lambda existing_df: anti_join_on_keys(
                    existing_df, df, keys
                ).unionByName(df),
            )

    def unused_paths(self) -> list[str]:
        """Return unreferenced paths: replaced subdirectories, failed or in-progress writes, and old manifests."""
        active_write_ids = {
            _parse_write_id(folder) for folder in self._current().folders
        }
        unused = (
            name
            for name in self._folder.names()
            if name.startswith("write-") and name not in active_write_ids
        )
        old_manifests = (
            f"{_VERSIONS_DIR}/{name}" for name in self._folder.names(_VERSIONS_DIR)[:-1]
        )
        return [self._folder.child(name) for name in (*unused, *old_manifests)]

    def _labels_of(self, df: DataFrame) -> set[str]:
        return {
            value
            for (value,) in df.select(self.partitioning.label().cast("string"))
            .distinct()
            .collect()
        }

    def _current(self) -> _Version:
        manifests = self._folder.names(_VERSIONS_DIR)
        return (
            _Version.from_json(
                self._folder.read_text(f"{_VERSIONS_DIR}/{manifests[-1]}")
            )
            if manifests
            else _Version()
        )

    def _scan(self, version: _Version, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, version.columns)
        return self.spark.read.schema(to_ddl(version.columns)).parquet(
            *map(self._folder.child, folders)
        )

    def _write(
        self,
        version: _Version,
        df: DataFrame,
        replaced: list[str],
        delivery: Delivery | None = None,
        gather: bool = False,
    ) -> int:
        """Write `df` to a new subdirectory and commit it in place of the `replaced` subdirectories."""
        columns = column_types(df.schema)
        has_retained_rows = len(version.folders) > len(replaced)
        if has_retained_rows and (columns, self.partitioning) != (
            version.columns,
            version.partitioning,
        ):
            raise ValueError(
                f"{self.name} has other columns or partitions than the rows written to it"
            )
        partition_columns = []
        if self.partitioning:
            partition_columns = [self.partitioning.name]
            df = df.withColumn(self.partitioning.name, self.partitioning.label())
        if gather:
            df = df.hint("rebalance", *partition_columns)
        if gather and self.partitioning:
            df = df.sortWithinPartitions(*partition_columns, self.partitioning.column)

        write_id = self._folder.new_name("write")
        df, metrics = observe_metrics(df, count=F.count("*"))
        df.write.partitionBy(*partition_columns).parquet(self._folder.child(write_id))
        count = metrics.get["count"]
        if not count:
            self._folder.discard(write_id)
            added = []
        elif self.partitioning:
            added = [
                f"{write_id}/{partition}" for partition in self._folder.names(write_id)
            ]
        else:
            added = [write_id]
        self._publish(version, columns, added, replaced, delivery)
        return count

    def _publish(
        self,
        base_version: _Version,
        columns: dict[str, str],
        added: list[str],
        replaced: list[str],
        delivery: Delivery | None,
    ) -> None:
        """Commit the manifest that follows `base_version`, failing if another job committed first.

        Without atomic put-if-absent, as on most object stores, two jobs could both appear to commit the same version.
        On those file systems, a job fails if another writer has committed since its own last commit.
        """
        removed = set(replaced)
        new_version = _Version(
            number=base_version.number + 1,
            columns=columns,
            partitioning=self.partitioning,
            folders=[folder for folder in base_version.folders if folder not in removed]
            + added,
            deliveries=base_version.deliveries
            | ({delivery.writer: delivery.number} if delivery else {}),
        )
        if (
            self._published not in (None, base_version.number)
            and not self._folder.has_exclusive_names()
        ):
            raise ConcurrentModificationError(
                f"another job writes {self.name}, and this file system allows only one"
            )
        is_unchanged = self._current().number == base_version.number
        if not (
            is_unchanged
            and self._folder.publish_text(
                new_version.file_name, json.dumps(asdict(new_version))
            )
        ):
            raise ConcurrentModificationError(
                f"{self.name} was changed by another job; run this one again"
            )
        self._published = new_version.number
        self._expire(
            [
                base_version.file_name,
                *(
                    set(map(_parse_write_id, removed))
                    - set(map(_parse_write_id, new_version.folders))
                ),
            ]
        )

    def _expire(self, names: list[str]) -> None:
        now = time.monotonic()
        self._replaced.extend((now + self._keep_seconds, name) for name in names)
        while self._replaced and self._replaced[0][0] <= now:
            self._folder.discard(self._replaced.popleft()[1])


def anti_join_on_keys(df: DataFrame, other_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of `df` with no match in `other_df`, using null-safe equality on `keys`."""
    other_keys_df = other_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return df.join(
        other_keys_df,
        [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys],
        "anti",
    )


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]
