"""Merge-on-read tables with one row per key, where upsert cost scales with batch size rather than table size."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skytally.operators.ranking import get_max_row_per_key
from skytally.sources.folder import Folder
from skytally.sources.parquet_table import ParquetTable, anti_join_on_keys
from skytally.sources.partitioning import Partitioning

_KEYS_FILE = "_keys.json"
_BY_CHANGE = Partitioning("change", column="_change", expression="_change")


class KeyedTable:
    """A base table plus a change log that is compacted into it every `merge_every` upserts.

    Keys are hash-partitioned, so a typical batch touches every partition. Merging it immediately would rewrite the
    whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        merge_every: int = 30,
    ):
        self.name = path
        self._folder = Folder(spark, path)
        self._settled = ParquetTable(spark, path, partitioning)
        self._changes = ParquetTable(spark, f"{path}/changes", _BY_CHANGE)
        self._merge_every = merge_every

    def check(self) -> None:
        """Fail fast if the table directory is not writable."""
        self._settled.check()

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._settled.exists()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._settled.create(schema)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        if not self._folder.exists(_KEYS_FILE) or not self._changes.partitions():
            return self._settled.read()
        keys = json.loads(self._folder.read_text(_KEYS_FILE))
        # List the changes before the base table. After a concurrent compaction they appear in both, which is harmless.
        changes_df = self._latest_changes(keys)
        return anti_join_on_keys(self._settled.read(), changes_df, keys).unionByName(
            changes_df
        )

    def upsert(self, df: DataFrame, keys: list[str]) -> int:
        """Upsert `df` on `keys` and return the number of rows upserted."""
        if not self._settled.partitions():
            return self._settled.append(df, gather=True)
        if not self._folder.exists(_KEYS_FILE):
            self._folder.publish_text(_KEYS_FILE, json.dumps(keys))
        sequence_number = len(self._changes.partitions()) + 1
        count = self._changes.append(
            df.withColumn("_change", lit(sequence_number)), gather=True
        )
        if count and sequence_number >= self._merge_every:
            self._settled.upsert(self._latest_changes(keys), keys)
            self._changes.replace(self._changes.read([]))
        return count

    def unused_paths(self) -> list[str]:
        """Return the unreferenced paths of the base table and the change log."""
        return self._settled.unused_paths() + self._changes.unused_paths()

    def _latest_changes(self, keys: list[str]) -> DataFrame:
        return get_max_row_per_key(self._changes.read(), keys, ["_change"]).drop(
            "_change"
        )
