"""Run upserts, deletes and lookups against a SQL database from the executors.

Spark's JDBC writer only supports append and overwrite, and fails on the first bad row. This writer works with any
Python DB-API driver whose database supports `INSERT ... ON CONFLICT` and savepoints, such as PostgreSQL or SQLite.
"""

from __future__ import annotations

import json
import sqlite3
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.schemas import to_ddl

DELIVERY_REPORT_SCHEMA = {
    "company_id": "STRING",
    "n_rows": "BIGINT",
    "refused_key": "STRING",
    "refusal": "STRING",
}

_REPORT_ROW_TYPE = pa.struct(
    zip(DELIVERY_REPORT_SCHEMA, [pa.string(), pa.int64(), pa.string(), pa.string()])
)
_ROWS_PER_SAVEPOINT = 100
_STAGING_TABLE = "temp.shiftledger_staged"
# Keep each transaction and its staged rows in memory until commit. The page size only applies to a new file.
_SQLITE_SETTINGS = (
    "PRAGMA page_size = 16384; PRAGMA cache_size = -65536; PRAGMA temp_store = MEMORY"
)


@dataclass(frozen=True)
class Database:
    """Database connection and write settings for the executors.

    Attributes:
        connect: Opens a DB-API connection. It is sent to the executors, so it must be picklable.
        row_errors: Exception types that indicate a rejected row, usually the driver's `IntegrityError`
            and `DataError`. Any other exception fails the task.
        placeholder: The driver's bind parameter placeholder.
        max_connections: Maximum number of tasks writing concurrently.
        rows_per_transaction: Maximum number of rows committed in one transaction.
        stages_rows: Whether to upsert through staging tables. Intended for SQLite, which allows one writer at a
            time: tasks load temporary tables in parallel and hold the write lock only to upsert from them.
    """

    connect: Callable[[], Any]
    row_errors: tuple[type[Exception], ...]
    placeholder: str = "%s"
    max_connections: int = 32
    rows_per_transaction: int = 5000
    stages_rows: bool = False


def sqlite_database(path: str) -> Database:
    """Return a `Database` for a SQLite file, for test runs where all executors are on one machine."""

    def connect() -> sqlite3.Connection:
        connection = sqlite3.connect(path, timeout=600)
        connection.executescript(_SQLITE_SETTINGS)
        return connection

    row_errors = (sqlite3.IntegrityError, sqlite3.DataError)
    return Database(
        connect, row_errors, placeholder="?", max_connections=4, stages_rows=True
    )


@dataclass(frozen=True)
class SqlTable:
    """A database table. A conflict on `keys` updates the existing row unless `keeps_existing` is set."""

    name: str
    columns: Sequence[str]
    keys: Sequence[str]
    keeps_existing: bool = False

    def upsert_statement(self, placeholder: str) -> str:
        """Build the parameterized statement that upserts one row."""
        return self._upsert_from(
            f"VALUES ({', '.join([placeholder] * len(self.columns))})"
        )

    def staged_upsert_statement(self) -> str:
        """Build the statement that upserts a `rowid` range from the staging table."""
        return self._upsert_from(
            f"SELECT * FROM {_STAGING_TABLE} WHERE rowid > ? AND rowid <= ? ORDER BY rowid"
        )

    def of_key(self, placeholder: str) -> str:
        """Build the `FROM ... WHERE ...` clauses that match one row by key."""
        return f"FROM {_quote_identifier(self.name)} WHERE {' AND '.join(f'{_quote_identifier(key)} = {placeholder}' for key in self.keys)}"

    def _upsert_from(self, source: str) -> str:
        columns = [_quote_identifier(name) for name in self.columns]
        keys = [_quote_identifier(name) for name in self.keys]
        updates = ", ".join(
            f"{name} = excluded.{name}" for name in columns if name not in keys
        )
        return (
            f"INSERT INTO {_quote_identifier(self.name)} ({', '.join(columns)}) {source} "
            f"ON CONFLICT ({', '.join(keys)}) DO {'NOTHING' if self.keeps_existing else f'UPDATE SET {updates}'}"
        )


def send_rows(rows: DataFrame, database: Database, table: SqlTable) -> DataFrame:
    """Return a lazy `DELIVERY_REPORT_SCHEMA` report that upserts `rows` into `table` when evaluated.

    `rows` must be unique by key. The report counts accepted rows by `company_id` and lists each rejected row
    with its key and the database error. The upsert is idempotent, so tasks can safely be retried.
    """
    if database.stages_rows:
        return _execute(
            rows,
            database,
            table.staged_upsert_statement(),
            table.columns,
            table.keys,
            is_staged=True,
        )
    return _execute(
        rows,
        database,
        table.upsert_statement(database.placeholder),
        table.columns,
        table.keys,
    )


def delete_rows(rows: DataFrame, database: Database, table: SqlTable) -> DataFrame:
    """Like `send_rows`, but delete the records matching the keys in `rows`. Missing keys are not an error."""
    return _execute(
        rows,
        database,
        f"DELETE {table.of_key(database.placeholder)}",
        table.keys,
        table.keys,
    )


def lookup_column(
    rows: DataFrame, database: Database, table: SqlTable, column: str, alias: str
) -> DataFrame:
    """Look up `column` in `table` by key and add it as the string column `alias`, null for unmatched rows."""
    connect, keys = database.connect, list(table.keys)
    statement = (
        f"SELECT {_quote_identifier(column)} {table.of_key(database.placeholder)}"
    )

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as connection, closing(connection.cursor()) as cursor:
            for batch in batches:
                values = []
                for key in zip(*batch.select(keys).to_pydict().values()):
                    cursor.execute(statement, key)
                    values.append(
                        next((str(value) for (value,) in cursor.fetchall()), None)
                    )
                yield batch.append_column(alias, pa.array(values, pa.string()))

    return rows.repartition(database.max_connections, *keys).mapInArrow(
        lookup_partition, f"{rows.schema.toDDL()}, {alias} STRING"
    )


def _execute(
    rows: DataFrame,
    database: Database,
    statement: str,
    bind_columns: Sequence[str],
    keys: Sequence[str],
    is_staged: bool = False,
) -> DataFrame:
    # Capture only plain values in the task closures, so executors don't need this package installed.
    columns = list(dict.fromkeys([*bind_columns, "company_id"]))
    connect = database.connect
    row_errors = database.row_errors
    transaction_size = database.rows_per_transaction
    staging_columns = ", ".join(f"c{n}" for n in range(len(bind_columns)))
    placeholders = ", ".join("?" * len(bind_columns))

    def prepare_batch(
        connection: Any, values: list[tuple]
    ) -> Callable[[range], object]:
        """Stage `values` if required and return a function that executes the statement for a range of them."""
        cursor = connection.cursor()
        if not is_staged:
            return lambda row_range: cursor.executemany(
                statement, values[row_range.start : row_range.stop]
            )
        cursor.execute(
            f"CREATE TABLE IF NOT EXISTS {_STAGING_TABLE} ({staging_columns})"
        )
        cursor.execute(f"DELETE FROM {_STAGING_TABLE}")
        cursor.executemany(
            f"INSERT INTO {_STAGING_TABLE} VALUES ({placeholders})", values
        )
        connection.commit()
        return lambda row_range: cursor.execute(
            statement, (row_range.start, row_range.stop)
        )

    def bisect_and_retry(
        retry: Callable[[range], dict[int, str]], row_range: range, reason: str
    ) -> dict[int, str]:
        """Retry each half of a failed `row_range` until the rejected rows are isolated."""
        middle = len(row_range) // 2
        return (
            retry(row_range[:middle]) | retry(row_range[middle:])
            if middle
            else {row_range.start: reason}
        )

    def write_with_savepoint(
        cursor: Any, execute: Callable[[range], object], row_range: range
    ) -> dict[int, str]:
        """Write `row_range` in the open transaction and return the errors for rejected rows, keyed by row index."""
        reason = None
        cursor.execute("SAVEPOINT attempt")
        try:
            execute(row_range)
        except row_errors as row_error:
            reason = str(row_error)
            try:
                cursor.execute("ROLLBACK TO SAVEPOINT attempt")
            except Exception as rollback_error:
                raise row_error from rollback_error
        cursor.execute("RELEASE SAVEPOINT attempt")
        return (
            {}
            if reason is None
            else bisect_and_retry(
                partial(write_with_savepoint, cursor, execute), row_range, reason
            )
        )

    def write_transaction(
        connection: Any, execute: Callable[[range], object], row_range: range
    ) -> dict[int, str]:
        """Commit `row_range` and return its row errors. Split only if the transaction fails, e.g. on a deferred constraint."""
        cursor, rejected = connection.cursor(), {}
        try:
            # Hold an outer savepoint, because SQLite commits whenever the outermost one is released.
            cursor.execute("SAVEPOINT delivery")
            for start in range(0, len(row_range), _ROWS_PER_SAVEPOINT):
                rejected |= write_with_savepoint(
                    cursor, execute, row_range[start : start + _ROWS_PER_SAVEPOINT]
                )
            connection.commit()
            return rejected
        except row_errors as error:
            connection.rollback()
            reason = str(error)
        return bisect_and_retry(
            partial(write_transaction, connection, execute), row_range, reason
        )

    def to_python_list(column: pa.Array) -> list:
        """Convert an Arrow column to a list. NumPy is several times faster for strings, but would alter numbers."""
        return (
            column.to_numpy(zero_copy_only=False).tolist()
            if column.type == pa.string()
            else column.to_pylist()
        )

    def write_batch(connection: Any, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Write one transaction-sized batch and yield its delivery report rows."""
        column_values = {name: to_python_list(batch[name]) for name in columns}
        execute = prepare_batch(
            connection, list(zip(*(column_values[name] for name in bind_columns)))
        )
        accepted_counts = Counter(column_values["company_id"])
        for row_index, reason in write_transaction(
            connection, execute, range(batch.num_rows)
        ).items():
            row = {name: values[row_index] for name, values in column_values.items()}
            accepted_counts[row["company_id"]] -= 1
            yield row["company_id"], 1, json.dumps([row[key] for key in keys]), reason
        yield from (
            (company_id, count, None, None)
            for company_id, count in accepted_counts.items()
            if count
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as connection:
            for batch in batches:
                for start in range(0, batch.num_rows, transaction_size):
                    report = list(
                        write_batch(connection, batch.slice(start, transaction_size))
                    )
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(report, _REPORT_ROW_TYPE)
                    )

    # Cast dates to ISO strings, which every database accepts and no driver converts between time zones.
    date_columns = {
        name for name, sql_type in rows.dtypes if sql_type in ("date", "timestamp_ntz")
    }
    select_exprs = [
        f"string({name}) AS {name}" if name in date_columns else name
        for name in columns
    ]
    # Sort by key so each transaction touches only a few adjacent index pages. Unsorted writes touch more pages as
    # the table grows, up to one per row. Each connection sorts and writes one key range at a time.
    sorted_df = (
        rows.selectExpr(*select_exprs).sort(*keys).coalesce(database.max_connections)
    )
    return sorted_df.mapInArrow(write_partition, to_ddl(DELIVERY_REPORT_SCHEMA))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
