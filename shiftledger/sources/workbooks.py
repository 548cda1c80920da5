"""Read and write landed time-clock workbooks (`<file_id>.xlsx`) and decode them into sheet rows.

A workbook is a compressed archive and is not splittable, so each one is decoded whole. The format limits
a sheet to about a million rows. All downstream processing operates on rows rather than files.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shiftledger.schemas import TIMECARD_ROWS_SCHEMA
from shiftledger.sources import _xlsx
from shiftledger.sources.files import read_files, write_files

# Serialize the decoder with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(_xlsx)

ROWS_PER_BATCH = 4096

_WORKBOOK_FILE = r"r'^(-?\d+)\.xlsx$'"
_CELL = pa.struct({"kind": pa.string(), "text": pa.string(), "seconds": pa.int64()})
_DECODED_ROW = pa.struct(
    {
        "file_id": pa.int64(),
        "row_no": pa.int32(),
        "cells": pa.list_(_CELL),
        "problem": pa.string(),
        "detail": pa.string(),
    }
)
_DECODED_DDL = f"file_id BIGINT, row_no INT, cells {TIMECARD_ROWS_SCHEMA['cells']}, problem STRING, detail STRING"


def land_workbooks(files_df: DataFrame, folder: str) -> None:
    """Write each non-null `workbook` to a landing folder as `<file_id>.xlsx`."""
    non_null_df = files_df.filter("workbook IS NOT NULL")
    write_files(
        non_null_df.selectExpr(
            "concat(file_id, '.xlsx') AS name", "workbook AS content"
        ),
        folder,
    )


def scan_workbooks(
    folder: str, expected_df: DataFrame, if_absent: str = "NULL"
) -> DataFrame:
    """Read the `file_id` and binary `workbook` of each file in `expected_df` from a landing folder.

    Spark cannot distinguish empty files from missing ones, so both get `if_absent`. Pass `X''` if all are known to exist.
    """
    landed_df = (
        read_files(expected_df.sparkSession, folder, "*.xlsx")
        .filter(f"name RLIKE {_WORKBOOK_FILE}")
        .selectExpr(
            f"try_cast(regexp_extract(name, {_WORKBOOK_FILE}, 1) AS BIGINT) AS file_id",
            "content AS workbook",
        )
    )
    ids_df = expected_df.select("file_id")
    missing_df = ids_df.join(
        landed_df.select("file_id"), "file_id", "left_anti"
    ).selectExpr("file_id", f"binary({if_absent})")
    return landed_df.join(ids_df, "file_id", "left_semi").union(missing_df)


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode the active sheet of each `(file_id, workbook)` into rows with `row_no` and `cells`.

    A missing or corrupt file yields a single error row with `problem` (`no_file` or `unreadable`) and
    `detail`. Use `get_sheet_rows` and `get_failed_workbooks` to split the result.
    """

    def decode_file(file_id: int, workbook: bytes | None) -> list[pa.StructArray]:
        """Decode a workbook into compact Arrow batches, buffering them all since corruption may only surface at the end."""
        if workbook is None:
            return [pa.array([(file_id, None, None, "no_file", None)], _DECODED_ROW)]
        try:
            rows = (
                (file_id, row_no, cells, None, None)
                for row_no, cells in _xlsx.iter_active_sheet_rows(workbook)
            )
            return [
                pa.array(row_batch, _DECODED_ROW)
                for row_batch in batched(rows, ROWS_PER_BATCH)
            ]
        except _xlsx.CORRUPT_WORKBOOK_ERRORS as error:
            return [
                pa.array(
                    [
                        (
                            file_id,
                            None,
                            None,
                            "unreadable",
                            f"{type(error).__name__}: {error}",
                        )
                    ],
                    _DECODED_ROW,
                )
            ]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, workbook in zip(batch["file_id"], batch["workbook"]):
                yield from map(
                    pa.RecordBatch.from_struct_array,
                    decode_file(file_id.as_py(), workbook.as_py()),
                )

    return files_df.select("file_id", "workbook").mapInArrow(
        decode_partition, _DECODED_DDL
    )


def get_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the rows of successfully decoded workbooks, using `file_id` as the `report_id`."""
    return decoded_df.filter("problem IS NULL").selectExpr(
        "file_id AS report_id", "row_no", "cells"
    )


def explode_sheet_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with a zero-based `col_no` (column A is 0)."""
    return (
        decoded_df.selectExpr(
            "file_id", "row_no", "posexplode(cells) AS (col_no, cell)"
        )
        .filter("cell IS NOT NULL")
        .selectExpr(
            "file_id",
            "row_no",
            "col_no",
            "cell.kind",
            "cell.text AS cell_text",
            "cell.seconds AS cell_seconds",
        )
    )


def get_failed_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the `problem` and `detail` for each missing or unreadable workbook."""
    return decoded_df.filter("problem IS NOT NULL").select(
        "file_id", "problem", "detail"
    )
