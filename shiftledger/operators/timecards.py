"""Parse timecard sheet rows `(report_id, row_no, cells)` into one row per employee and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, literal, named_columns
from shiftledger.operators.blocks import (
    HEADER_FIELDS,
    ROWS_PER_SLICE,
    attach_block_header,
    extract_labels,
    filter_blocks,
    header_reject_reason,
    segment_blocks,
    explode_days,
)
from shiftledger.operators.legacy_blocks import segment_blocks_by_cursor
from shiftledger.operators.merge import attach_dimension_id
from shiftledger.operators.punches import DAY_VALUES, add_day_values, add_presence_shift
from shiftledger.rules import TIME_CLOCK, HeaderLabels, TimecardRules
from shiftledger.schemas import TECHNICIAN_KEY


def parse_timecards(
    grid: DataFrame,
    rules: TimecardRules = TimecardRules(),
    values: Sequence[str] = tuple(DAY_VALUES),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return day rows with a valid date from accepted blocks, with the header fields, `values` and `shift`.

    `values` may include any of the columns derived by `add_day_values`.
    """
    day_columns = list(dict.fromkeys(["work_date", "entrada", *values]))
    days = explode_days(
        filter_blocks(
            _segment_with_headers(grid, day_columns, rules, rows_per_slice), rules
        )
    )
    valid_days = days.filter("header IS NOT NULL AND work_date IS NOT NULL").selectExpr(
        "*", "header.*"
    )
    return add_presence_shift(valid_days, rules).selectExpr(
        "report_id", "row_no", *HEADER_FIELDS, *values, "shift"
    )


def validate_days(
    grid: DataFrame,
    rules: TimecardRules = TimecardRules(),
    values: Sequence[str] = tuple(DAY_VALUES),
) -> DataFrame:
    """Parse all day rows, adding `date_text` and, for rows that `parse_timecards` drops, a `reject_reason`."""
    day_columns = list(dict.fromkeys(["date_text", "work_date", "entrada", *values]))
    reason_expr = f"coalesce({header_reject_reason('header', rules)}, if(work_date IS NULL, 'bad_date', NULL)) AS reject_reason"
    days = explode_days(_segment_with_headers(grid, day_columns, rules)).selectExpr(
        "*", "header.*", reason_expr
    )
    output_columns = [
        "report_id",
        "row_no",
        *HEADER_FIELDS,
        *values,
        "shift",
        "date_text",
        "reject_reason",
    ]
    return add_presence_shift(days, rules).select(*dict.fromkeys(output_columns))


def rejected_days(grid: DataFrame, rules: TimecardRules = TimecardRules()) -> DataFrame:
    """Return the day rows that `parse_timecards` drops, each with its `reject_reason`."""
    rejected = validate_days(grid, rules, values=()).filter("reject_reason IS NOT NULL")
    return rejected.select(
        "report_id", "row_no", "nome", "departamento", "date_text", "reject_reason"
    )


def list_blocks(
    grid: DataFrame,
    rules: TimecardRules = TimecardRules(),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return one row per block, accepted or rejected, with its position, day count and header fields."""
    return (
        _segment_with_headers(grid, [], rules, rows_per_slice)
        .groupBy("report_id", "block_no", "first_row", "header")
        .agg(*named_columns(n_days="sum(size(days))"))
        .selectExpr("report_id", "block_no", "first_row", "n_days", "header.*")
    )


def list_labels(grid: DataFrame, labels: HeaderLabels = HeaderLabels()) -> DataFrame:
    """Return one row per distinct sheet row and header label found in it, regardless of the row's position."""
    stack_args = ", ".join(
        f"{literal(field)}, labels.{field}" for field in HEADER_FIELDS
    )
    return (
        extract_labels(grid, labels)
        .filter("labels IS NOT NULL")
        .selectExpr(
            "report_id",
            "row_no",
            f"stack({len(HEADER_FIELDS)}, {stack_args}) AS (field_name, label)",
        )
        .filter("label IS NOT NULL")
        .selectExpr(
            "report_id",
            "row_no",
            "field_name",
            "label.col_no",
            "label.value AS field_value",
        )
        .distinct()
    )


def attach_report(days: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the report's `company_id` and `downloaded_at` to each day row, and copy `nome` to `technician_name`."""
    joined = days.join(
        reports.select("report_id", "company_id", "downloaded_at"), "report_id"
    )
    return with_columns(joined, technician_name="nome")


def map_presence(days: DataFrame, technicians: DataFrame) -> DataFrame:
    """Map reported days to presence rows, with the time clock as the source and a null `registered_by`."""
    with_technician_id = attach_dimension_id(
        days, technicians, TECHNICIAN_KEY, "technician_id"
    )
    return with_columns(
        with_technician_id,
        fonte=literal(TIME_CLOCK),
        registered_by="CAST(NULL AS STRING)",
    )


def _segment_with_headers(
    grid: DataFrame,
    columns: Sequence[str],
    rules: TimecardRules,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    segment_fn = segment_blocks_by_cursor if rules.legacy_headers else segment_blocks
    return attach_block_header(
        segment_fn(add_day_values(grid, rules), columns, rules, rows_per_slice)
    )
