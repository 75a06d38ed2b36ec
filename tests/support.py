"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import TABLES

MIDNIGHT = datetime(2025, 3, 15, tzinfo=UTC)
YESTERDAY, TODAY = "2025-03-14", "2025-03-15"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after MIDNIGHT, which aligns with all time slice and partition boundaries."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_position(
    icao24: str | None, seconds: float, latitude=10.0, longitude=20.0, **overrides
) -> dict:
    """Build a positions row, airborne by default."""
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {
        "icao24": icao24,
        "ingestion_time": timestamp_at(seconds),
        "on_ground": False,
        **coordinates,
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLES[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_positions_df(spark: SparkSession, *rows: tuple[str, float]) -> DataFrame:
    """Build a positions DataFrame from (icao24, seconds) pairs."""
    return make_df(
        spark,
        "positions",
        [make_position(address, seconds) for address, seconds in rows],
    )


def collect_addresses(df: DataFrame) -> str:
    """Return the single-letter icao24 addresses in `df`, sorted and concatenated."""
    return "".join(sorted(address for (address,) in df.select("icao24").collect()))


def write_tables(
    data_dir: Path, excluded_table: str | None = None, **tables: Iterable[dict]
) -> str:
    """Write all tables except `excluded_table` as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES.keys() - {excluded_table}:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def corrupt_input_files(df: DataFrame) -> None:
    """Deliberately corrupt the input files of `df` so that any job reading them fails."""
    for path in df.inputFiles():
        Path(urlparse(path).path).write_text("unreadable")


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(data).columns)))


def get_shuffle_record_counts(df: DataFrame) -> list[int]:
    """Return the number of records written by each shuffle. `df` must be non-empty and already collected."""

    def collect_counts(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = node.children()
        return node_counts + [
            count
            for index in range(children.size())
            for count in collect_counts(children.apply(index))
        ]

    return collect_counts(df._jdf.queryExecution().executedPlan().executedPlan())


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    table = _to_arrow(actual)
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{table.schema} is not {expected.schema}"
    assert_same_rows(collect_tuples(table), collect_tuples(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def great_circle_km(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Compute the great-circle distance in km between two (latitude, longitude) pairs from their chord length."""
    return (
        2
        * 6371
        * math.asin(
            min(1.0, math.dist(unit_vector(*point_a), unit_vector(*point_b)) / 2)
        )
    )


def unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat_rad = math.radians(latitude)
    lon_rad = math.radians(longitude)
    return (
        math.cos(lat_rad) * math.cos(lon_rad),
        math.cos(lat_rad) * math.sin(lon_rad),
        math.sin(lat_rad),
    )


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
