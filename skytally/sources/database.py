"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import hashlib
import logging
import math
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, xxhash64
from pyspark.sql.types import StructType, TimestampType

from skytally.functions.clock import add_seconds
from skytally.sources import database_values
from skytally.sources.delivery import Delivery, TargetUnreachable
from skytally.workspace import cached

log = logging.getLogger(__name__)

_LEDGER_TABLE = "skytally_deliveries"
_LEDGER_COLUMNS = (
    "target_table VARCHAR(200) NOT NULL, writer_id VARCHAR(200) NOT NULL, last_number BIGINT NOT NULL,"
    " PRIMARY KEY (target_table, writer_id)"
)
_MAX_STAGING_ATTEMPTS = 3
_MAX_PARTITION_BOUND = 2**61


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection settings. `connections` limits how many tasks access the database concurrently."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 8

    @classmethod
    def from_environment(cls, url: str) -> DatabaseSettings:
        """Load the settings for a URL from `SKYTALLY_DB_*` variables, keeping secrets off the command line."""
        return cls(
            url,
            os.environ.get("SKYTALLY_DB_USER"),
            os.environ.get("SKYTALLY_DB_PASSWORD"),
            os.environ.get("SKYTALLY_DB_CLASS"),
            int(os.environ.get("SKYTALLY_DB_CONNECTIONS", cls.connections)),
        )

    def spark_options(self) -> dict[str, str]:
        """Return the connection options for Spark's JDBC data source."""
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {key: value for key, value in options.items() if value is not None}


class _Connection:
    """A JDBC connection wrapper for statements that Spark's JDBC data source cannot execute."""

    def __init__(self, jdbc_connection):
        self._jdbc = jdbc_connection

    def update(self, sql: str, *params: str) -> int:
        with closing(self._prepare(sql, params)) as statement:
            return statement.executeLargeUpdate()

    def finds_row(self, sql: str, *params: str) -> bool:
        with closing(self._prepare(sql, params)) as statement:
            return statement.executeQuery().next()

    def has_table(self, name: str) -> bool:
        try:
            self.finds_row(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def quoted(self, column: str) -> str:
        quote = self._jdbc.getMetaData().getIdentifierQuoteString()
        return f"{quote}{column}{quote}"

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._jdbc.setAutoCommit(False)
        try:
            yield
            self._jdbc.commit()
        except BaseException:
            self._jdbc.rollback()
            raise
        finally:
            self._jdbc.setAutoCommit(True)

    def close(self) -> None:
        self._jdbc.close()

    def _prepare(self, sql: str, params: tuple[str, ...]):
        statement = self._jdbc.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setString(index, value)
        return statement


class StagingMismatchError(RuntimeError):
    """The staged row count does not match the batch, e.g. because a task was retried after it committed."""


class DatabaseTable:
    """A database table with atomic, exactly-once writes.

    Executors write a batch to a staging table in parallel. A single transaction then copies it to the target table
    and records the delivery in a ledger table, so the target needs no metadata columns.
    """

    def __init__(self, spark: SparkSession, settings: DatabaseSettings, name: str):
        self.spark = spark
        self.settings = settings
        self.name = name

    def check(self) -> None:
        """Fail fast if the database does not accept a connection."""
        with self._connect():
            pass

    def exists(self) -> bool:
        """Return whether the table exists."""
        with self._connect() as connection:
            return connection.has_table(self.name)

    def create(self, schema: StructType) -> None:
        """Create the target and ledger tables if they do not exist."""
        with self._connect() as connection:
            if not connection.has_table(self.name):
                null_columns = (
                    lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
                empty_df = self.spark.range(0).select(*null_columns)
                encoded_df = database_values.encode_overflow_values(
                    empty_df, database_values.get_overflow_columns(self.settings.url)
                )
                self._save(
                    encoded_df, self.name, "ignore", database_values.IDENTIFIER_COLUMNS
                )
            if not connection.has_table(_LEDGER_TABLE):
                try:
                    connection.update(
                        f"CREATE TABLE {_LEDGER_TABLE} ({_LEDGER_COLUMNS})"
                    )
                except Py4JJavaError:
                    if not connection.has_table(_LEDGER_TABLE):
                        raise

    def has_taken(self, delivery: Delivery) -> bool:
        """Return whether a delivery has already been committed to the table."""
        with self._connect() as connection:
            return connection.has_table(_LEDGER_TABLE) and connection.finds_row(
                f"SELECT 1 FROM {_LEDGER_TABLE}"
                f" WHERE target_table = ? AND writer_id = ? AND last_number >= {delivery.number:d}",
                self.name,
                delivery.writer,
            )

    def append(self, df: DataFrame, delivery: Delivery | None = None) -> int:
        """Append `df` and return the number of rows written. An already committed delivery is skipped."""
        if delivery is not None and self.has_taken(delivery):
            return 0
        return self._write(df, delivery)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        return self._write(df, replace_by=[])

    def upsert(self, df: DataFrame, keys: list[str]) -> int:
        """Upsert `df` on `keys`. Key values must not be null."""
        return self._write(
            df.repartition(self.settings.connections, xxhash64(*keys)), replace_by=keys
        )

    def read(
        self,
        partition_column: str | None = None,
        num_partitions: int | None = None,
        matching: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally in parallel range partitions of a numeric or timestamp column.

        The `matching` identifier filters are pushed down to the database, which may compare less strictly than Spark.
        """
        if partition_column is None:
            return database_values.decode_overflow_values(
                self._load(self.name), matching
            )
        df = self._in_ranges(
            partition_column,
            self._extremes(partition_column),
            num_partitions or self.settings.connections,
        )
        return database_values.decode_overflow_values(df, matching)

    def read_latest(
        self, time_column: str, seconds: int, matching: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read rows within `seconds` of the latest timestamp. The filter is pushed down to avoid fetching the rest."""
        (max_micros,) = self._extremes(time_column).select(unix_micros("high")).first()
        end = timestamp_micros(lit(max_micros))
        start = add_seconds(end, -seconds)
        bounds_df = self.spark.range(1, numPartitions=1).select(
            start.alias("low"), end.alias("high")
        )
        df = self._in_ranges(time_column, bounds_df, self.settings.connections).filter(
            col(time_column) >= start
        )
        return database_values.decode_overflow_values(df, matching)

    def _extremes(self, name: str) -> DataFrame:
        with self._connect() as connection:
            column = connection.quoted(name)
        return self._load(
            f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.name}) extremes"
        )

    def _in_ranges(
        self, column: str, bounds_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Read the table in range partitions of `column`.

        The bounds only balance the partitions: the outer ranges are unbounded and the first includes nulls.
        """
        low, high = bounds_df.select(
            col("low").cast("string"), col("high").cast("string")
        ).first()
        if low == high:
            return self._load(self.name)
        if not isinstance(bounds_df.schema[0].dataType, TimestampType):
            low = _to_integer_bound(low)
            high = _to_integer_bound(high) + 1
        return self._load(
            self.name,
            partitionColumn=column,
            lowerBound=low,
            upperBound=high,
            numPartitions=num_partitions,
        )

    def _write(
        self,
        df: DataFrame,
        delivery: Delivery | None = None,
        replace_by: list[str] | None = None,
    ) -> int:
        """Write `df`, replacing rows that match on `replace_by`. An empty list overwrites the table; None appends."""
        self.create(df.schema)
        df = database_values.encode_overflow_values(df, self._load(self.name).columns)
        # Each writer reuses its staging table, so a table orphaned by a crash is cleaned up after a restart.
        staging_key = f"{self.name}/{delivery.writer if delivery else uuid.uuid4()}"
        staging_table = (
            f"skytally_staged_{hashlib.sha256(staging_key.encode()).hexdigest()[:16]}"
        )
        with cached(df):
            expected_count = df.count()
            for attempt in range(1, _MAX_STAGING_ATTEMPTS + 1):
                self._save(df, staging_table, "overwrite", replace_by or ())
                try:
                    self._publish(
                        staging_table,
                        dict(df.dtypes),
                        expected_count,
                        delivery,
                        replace_by,
                    )
                    break
                except StagingMismatchError as error:
                    if attempt == _MAX_STAGING_ATTEMPTS:
                        raise
                    log.warning("%s; staging the batch again", error)
        return expected_count

    def _publish(
        self,
        staging_table: str,
        dtypes: Mapping[str, str],
        expected_count: int,
        delivery: Delivery | None,
        replace_by: list[str] | None,
    ) -> None:
        """Commit the staged rows to the target table in one transaction, rolling back on a row count mismatch."""
        with self._connect() as connection:
            columns = ", ".join(map(connection.quoted, dtypes))
            with connection.transaction():
                if delivery is not None:
                    self._note(connection, delivery)
                if replace_by is not None:
                    self._delete_replaced(
                        connection,
                        staging_table,
                        {key: dtypes[key] for key in replace_by},
                    )
                count = connection.update(
                    f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                )
                if count != expected_count:
                    raise StagingMismatchError(
                        f"{count} rows were staged for {self.name} instead of {expected_count}"
                    )
            connection.update(f"DROP TABLE {staging_table}")

    def _delete_replaced(
        self, connection: _Connection, staging_table: str, key_types: Mapping[str, str]
    ) -> None:
        def build_condition(key: str, template: str = "{}") -> str:
            return " = ".join(
                template.format(f"{table}.{connection.quoted(key)}")
                for table in (staging_table, self.name)
            )

        # Many databases ignore trailing spaces in string comparisons, so append a character to make them significant.
        string_conditions = (
            build_condition(key, "{{fn CONCAT({}, '.')}}")
            for key, dtype in key_types.items()
            if dtype == "string"
        )
        join_condition = " AND ".join(
            [*map(build_condition, key_types), *string_conditions]
        )
        where_clause = (
            f" WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"
            if key_types
            else ""
        )
        connection.update(f"DELETE FROM {self.name}{where_clause}")

    def _note(self, connection: _Connection, delivery: Delivery) -> None:
        """Record a delivery in the ledger.

        If a concurrent job committed it first, a primary key violation aborts the transaction.
        """
        updated_count = connection.update(
            f"UPDATE {_LEDGER_TABLE} SET last_number = {delivery.number:d}"
            f" WHERE target_table = ? AND writer_id = ? AND last_number < {delivery.number:d}",
            self.name,
            delivery.writer,
        )
        if not updated_count:
            connection.update(
                f"INSERT INTO {_LEDGER_TABLE} VALUES (?, ?, {delivery.number:d})",
                self.name,
                delivery.writer,
            )

    def _load(self, table: str, **options) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self.settings.spark_options())
        return reader.load(dbtable=table, fetchsize=10_000, **options)

    def _save(
        self, df: DataFrame, table: str, mode: str, key_columns: Sequence[str] = ()
    ) -> None:
        writer = df.write.format("jdbc").options(**self.settings.spark_options())
        if column_types := database_values.get_comparable_column_types(df, key_columns):
            writer = writer.option("createTableColumnTypes", column_types)
        writer.save(mode=mode, dbtable=table, numPartitions=self.settings.connections)

    def _connect(self) -> closing[_Connection]:
        jvm, settings = self.spark._jvm, self.settings
        credentials = jvm.java.util.Properties()
        for key, value in (("user", settings.user), ("password", settings.password)):
            if value is not None:
                credentials.setProperty(key, value)
        error_message = f"cannot connect to the {settings.url.split(':')[1]} database that holds {self.name}"
        try:
            if settings.jdbc_class:
                # Classes from --jars and --packages are visible to the session's class loader only.
                driver_class = (
                    jvm.Thread.currentThread()
                    .getContextClassLoader()
                    .loadClass(settings.jdbc_class)
                )
                jdbc_connection = driver_class.newInstance().connect(
                    settings.url, credentials
                )
            else:
                jdbc_connection = jvm.java.sql.DriverManager.getConnection(
                    settings.url, credentials
                )
        except Py4JError as error:
            raise TargetUnreachable(error_message) from error
        if jdbc_connection is None:
            raise TargetUnreachable(
                f"{error_message}: {settings.jdbc_class} does not serve this kind of URL"
            )
        return closing(_Connection(jdbc_connection))


def _to_integer_bound(bound: str) -> int:
    """Convert a partition bound to the integer Spark requires. Databases sort NaN above every number."""
    value = float(bound)
    return (
        _MAX_PARTITION_BOUND
        if math.isnan(value)
        else math.floor(max(-_MAX_PARTITION_BOUND, min(value, _MAX_PARTITION_BOUND)))
    )
