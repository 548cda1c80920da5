"""Helpers for creating, collecting and comparing DataFrames in tests."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shiftledger.schemas import INPUT_SCHEMAS, TIMECARD_ROWS_SCHEMA, to_ddl

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    TIMECARD_ROWS_SCHEMA["cells"]: pa.list_(
        pa.struct({"kind": pa.string(), "text": pa.string(), "seconds": pa.int64()})
    ),
}


def make_timestamp(minutes: float = 0) -> datetime:
    """Return 2024-03-11 12:00 UTC offset by `minutes`."""
    return datetime(2024, 3, 11, 12, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def make_df(spark: SparkSession, rows: Iterable[tuple], **schema: str) -> DataFrame:
    """Create a DataFrame from tuples, with the schema given as `column="TYPE"` keyword arguments."""
    return spark.createDataFrame(
        _make_arrow_table([dict(zip(schema, row)) for row in rows], schema),
        to_ddl(schema),
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts using an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _make_arrow_table(rows, INPUT_SCHEMAS[table_name]),
        to_ddl(INPUT_SCHEMAS[table_name]),
    )


def append_input_files(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given input table in `folder`."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _make_arrow_table(rows, INPUT_SCHEMAS[name]),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting the given columns or SQL expressions."""
    return sort_rows(
        _arrow_to_tuples((df.selectExpr(*columns) if columns else df).toArrow())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement over the input tables in `folder`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order, float rounding error and JSON formatting."""
    actual_table = actual_df.toArrow()
    assert actual_table.column_names == expected_table.column_names
    assert [field.type.id for field in actual_table.schema] == [
        field.type.id for field in expected_table.schema
    ]
    actual_rows, expected_rows = (
        sort_rows(_arrow_to_tuples(_with_canonical_json(table)))
        for table in (actual_table, expected_table)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(value: object, wanted: object) -> bool:
    both_floats = isinstance(value, float) and isinstance(wanted, float)
    return math.isclose(value, wanted) if both_floats else value == wanted


def _with_canonical_json(table: pa.Table) -> pa.Table:
    def canonicalize(text: str | None) -> str | None:
        try:
            return json.dumps(json.loads(text), sort_keys=True)
        except (TypeError, ValueError):
            return text

    if "raw_data" not in table.column_names:
        return table
    canonical_json = pa.array(
        map(canonicalize, table["raw_data"].to_pylist()), pa.string()
    )
    return table.drop_columns("raw_data").append_column("raw_data", canonical_json)


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _make_arrow_table(rows: Iterable[dict], schema: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}),
    )
