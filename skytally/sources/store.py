"""A store is a set of named tables, backed by a folder or by a database at a `jdbc:` URL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import TABLES, to_ddl
from skytally.sources.append_table import AppendTable
from skytally.sources.database import DatabaseSettings, DatabaseTable
from skytally.sources.folder import Folder
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.messages import read_delivered_files
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.partitioning import (
    BY_INGESTION_HOUR,
    HourlyPartitioning,
    Partitioning,
)
from skytally.workspace import new_scratch_path, run_concurrently

Table = AppendTable | ParquetTable | KeyedTable | DatabaseTable

# Bounds the work that a failed batch has to repeat when stored history is replayed as a stream.
REPLAY_BYTES_PER_CORE = 512 * 2**20

# Partition columns for parallel JDBC reads of the large tables.
_SPLIT_COLUMNS = {
    "positions": "ingestion_time",
    "airports": "longitude",
    "runways": "true_heading",
}


class FolderStore:
    """Tables under one folder: job-managed `NAME/` directories, or plain `NAME.parquet` files or folders.

    `aircraft_files/` and `contact_files/` may also hold the raw CSV and JSON files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> ParquetTable:
        """Return a handle to a table that jobs overwrite or rewrite. The table need not exist yet."""
        return ParquetTable(self.spark, self.folder.child(name), partitioning)

    def append_table(
        self, name: str, layout: HourlyPartitioning | None = None
    ) -> AppendTable:
        """Return a handle to a table that jobs append to. The table need not exist yet."""
        return AppendTable(self.spark, self.folder.child(name), layout)

    def keyed_table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> KeyedTable:
        """Return a handle to a table for sparse upserts by key. The table need not exist yet."""
        return KeyedTable(self.spark, self.folder.child(name), partitioning)

    def written_table(self, name: str) -> AppendTable | KeyedTable | None:
        """Open a job-managed table, if any. An overwrite-only table opens as a keyed table with no pending changes."""
        if not self.folder.exists(name):
            return None
        if append_table := AppendTable.open(self.spark, self.folder.child(name)):
            return append_table
        keyed_table = self.keyed_table(name)
        return keyed_table if keyed_table.exists() else None

    def has(self, name: str) -> bool:
        """Return whether `read` would find a table with this name."""
        return (
            bool(self.written_table(name))
            or self._is_delivered(name)
            or self.folder.exists(f"{name}.parquet")
        )

    def read(self, name: str, matching: Mapping[str, str] | None = None) -> DataFrame:
        """Read a table. A job-managed table takes precedence over plain Parquet of the same name.

        `matching` is a hint for databases. Spark pushes the caller's filter down to a Parquet scan without it.
        """
        if table := self.written_table(name):
            return table.read()
        if self._is_delivered(name):
            return read_delivered_files(self.spark, self.folder.child(name)).select(
                *TABLES[name]
            )
        self._require(f"{name}.parquet")
        reader = (
            self.spark.read.schema(to_ddl(TABLES[name]))
            if name in TABLES
            else self.spark.read
        )
        return reader.parquet(self.folder.child(f"{name}.parquet"))

    def recent_positions(
        self, seconds: int, matching: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read at least the latest `seconds` of positions, pruning older partitions of an hourly table."""
        table = self._loaded_positions()
        return table.read_newest(seconds) if table else self.read("positions")

    def positions_since(self, start_second: int) -> DataFrame:
        """Read at least the positions from an epoch second onward, pruning earlier partitions of an hourly table."""
        table = self._loaded_positions()
        return table.read_since(start_second) if table else self.read("positions")

    def replay(self, name: str) -> DataFrame:
        """Read the plain table `NAME.parquet` as a file stream."""
        self._require(f"{name}.parquet")
        batch_bytes = REPLAY_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(to_ddl(TABLES[name])).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # A glob pattern lets the path name a single file, which the file source otherwise rejects.
        return reader.parquet(self.folder.child(f"{{{name}.parquet}}"))

    def _loaded_positions(self) -> AppendTable | None:
        table = AppendTable.open(self.spark, self.folder.child("positions"))
        return table if table and table.layout == BY_INGESTION_HOUR else None

    def _is_delivered(self, name: str) -> bool:
        return "content" in TABLES.get(name, ()) and self.folder.exists(name)

    def _require(self, entry: str) -> None:
        if not self.folder.exists(entry):
            raise FileNotFoundError(f"there is no {entry} in {self.folder.path}")


class DatabaseStore:
    """Tables in one database, which manages their partitioning."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self.spark = spark
        self.settings = settings

    def table(
        self, name: str, partitioning: Partitioning | HourlyPartitioning | None = None
    ) -> DatabaseTable:
        """Return a handle to a table, which need not exist yet. `partitioning` is ignored."""
        return DatabaseTable(self.spark, self.settings, name)

    append_table = keyed_table = table

    def has(self, name: str) -> bool:
        """Return whether the table exists in the database."""
        return self.table(name).exists()

    def read(self, name: str, matching: Mapping[str, str] | None = None) -> DataFrame:
        """Read a table, or at least the rows `matching` the given values. Large tables use parallel connections."""
        table = self.table(name)
        table.check()
        return table.read(_SPLIT_COLUMNS.get(name), matching=matching)

    def recent_positions(
        self, seconds: int, matching: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read the latest positions of the whole table, or at least those `matching`, filtering in the database."""
        return self.table("positions").read_latest("ingestion_time", seconds, matching)

    def positions_since(self, start_second: int) -> DataFrame:
        """Return all positions, since Spark pushes the caller's time filter down to the database."""
        return self.read("positions")


Store = FolderStore | DatabaseStore


def open_store(spark: SparkSession, location: str | None) -> Store:
    """Open the store at a path or JDBC URL. Defaults to a new store in the shared scratch folder."""
    if location is not None and location.startswith("jdbc:"):
        return DatabaseStore(spark, DatabaseSettings.from_environment(location))
    return open_folder(spark, location)


def open_folder(spark: SparkSession, location: str | None) -> FolderStore:
    """Like `open_store`, for jobs that need a folder because they rewrite partitions or save models."""
    if location is not None and location.startswith("jdbc:"):
        raise ValueError("this job works on a folder, not on a database")
    return FolderStore(spark, location or new_scratch_path(spark, "results"))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table from the store at `location`."""
    return open_store(spark, location).read(name)


def read_recent_positions(
    spark: SparkSession, location: str, seconds: int = 0
) -> DataFrame:
    """Read at least the latest snapshot and the `seconds` before it, pruning as much as the store allows."""
    return open_store(spark, location).recent_positions(seconds)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read several tables from the store at `location`, in the order given."""
    store = open_store(spark, location)
    return [store.read(name) for name in names]


def overwrite_tables(store: Store, **tables: DataFrame) -> dict[str, int]:
    """Overwrite several tables concurrently and return their row counts."""
    return run_concurrently(
        store.spark,
        {name: partial(store.table(name).replace, df) for name, df in tables.items()},
    )


def save_table(
    df: DataFrame,
    output: str | None,
    name: str,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Overwrite a table in the store at `output` with `df`, and read it back."""
    table = open_store(df.sparkSession, output).table(name, partitioning)
    table.replace(df)
    return table.read()
