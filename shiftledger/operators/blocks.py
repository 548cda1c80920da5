"""Parse a time-clock report into per-employee blocks: labelled header rows followed by consecutive day rows.

Reports are processed in slices of consecutive rows, so a very long report is distributed across many tasks. The
part of a block within one slice is a *segment*; nearly every block is a single segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from shiftledger.functions.cells import find_label, row_contains_any
from shiftledger.functions.sql import (
    with_columns,
    with_columns_once,
    first_true_condition,
    literals,
    named_columns,
)
from shiftledger.operators.ordered import (
    SLICE_COLUMN,
    last_non_null,
    add_running_aggregates,
    slice_by_position,
    total,
)
from shiftledger.rules import HeaderLabels, TimecardRules
from shiftledger.scratch import checkpoint

HEADER_FIELDS = list(asdict(HeaderLabels()))
ROWS_PER_SLICE = 2048


def extract_labels(
    grid: DataFrame, labels: HeaderLabels = HeaderLabels(), where: str = "true"
) -> DataFrame:
    """Add a `labels` struct with `(col_no, value)` or null for each header field.

    The struct itself is null for rows that contain no label or do not match `where`.
    """
    keywords_by_field = asdict(labels)
    fields = ", ".join(
        f"{find_label(keywords)} AS {field}"
        for field, keywords in keywords_by_field.items()
    )
    has_label = row_contains_any(
        [keyword for keywords in keywords_by_field.values() for keyword in keywords]
    )
    return with_columns_once(
        grid, labels=f"if({where} AND {has_label}, struct({fields}), NULL)"
    )


def merge_header_rows(header_rows: str, name_override: str = "NULL") -> str:
    """Return SQL that merges an array of `(row_no, labels)`, in sheet order, into one header struct.

    The name is `name_override` if it is not null, otherwise the first name found, even if empty. The other
    fields use the last matching label, even if it has no value.
    """
    name_expr = f"coalesce({name_override}, get(array_compact({header_rows}.labels.nome.value), 0)) AS nome"
    last_values = [
        f"try_element_at(array_compact({header_rows}.labels.{field}), -1).value AS {field}"
        for field in HEADER_FIELDS
        if field != "nome"
    ]
    return f"struct({', '.join([name_expr, *last_values])})"


def header_reject_reason(header: str, rules: TimecardRules) -> str:
    """Return SQL for the reason a block with this header struct is rejected, or null if it is accepted."""
    is_allowed_department = (
        f"array_contains(array({literals(rules.departments)}), {header}.departamento)"
    )
    return first_true_condition(
        {
            "no_name": f"coalesce({header}.nome, '') = ''",
            "department": f"{is_allowed_department} IS NOT TRUE",
        }
    )


def collect_distinct_rows(where: str, columns: Sequence[str]) -> str:
    """Return a SQL aggregate that collects a slice's rows into a sorted, deduplicated array of `(row_no, *columns)`.

    The array is bounded by the slice size, and duplicates are dropped before the shuffle.
    """
    return f"sort_array(collect_set(if({where}, struct({', '.join(['bigint(row_no) AS row_no', *columns])}), NULL)))"


def segment_blocks(
    rows: DataFrame,
    columns: Sequence[str],
    rules: TimecardRules = TimecardRules(),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return one row per segment: its first `row_no`, its `days` with `columns`, and a `header` if it starts a block.

    `rows` is the output of `mark_day_rows`. Any non-day row ends a block, including a blank or missing row. The
    header is read from the rows directly above the block, looking back no further than the end of the previous block.
    """
    labelled = extract_labels(rows, rules.labels, where="NOT is_day")
    slices = (
        slice_by_position(labelled, "row_no", rows_per_slice, behind=rules.header_rows)
        .groupBy("report_id", SLICE_COLUMN)
        .agg(
            *named_columns(
                days=collect_distinct_rows("is_day", columns),
                found=collect_distinct_rows("labels IS NOT NULL", ["labels"]),
            )
        )
    )
    with_starts = with_columns_once(
        slices, starts=_segment_start_indexes(f"{SLICE_COLUMN} * {rows_per_slice}")
    )
    segments = with_starts.selectExpr(
        "report_id", SLICE_COLUMN, f"inline({_split_into_segments(rules.header_rows)})"
    )
    return with_columns_once(
        segments, header=f"if(continues, NULL, {merge_header_rows('above')})"
    ).drop("continues", "above")


def attach_block_header(segments: DataFrame) -> DataFrame:
    """Forward-fill `block_no`, `first_row` and `header` from the most recent segment that starts a block."""
    block_start = "if(header IS NOT NULL, struct(row_no, header), NULL)"
    aggregates = {
        "blocks_before": total("int(header IS NOT NULL)"),
        "opener": last_non_null(block_start),
    }
    with_aggregates = add_running_aggregates(
        checkpoint(segments), ["report_id"], ["row_no"], **aggregates
    )
    return with_aggregates.selectExpr(
        "report_id",
        "int(blocks_before + int(header IS NOT NULL)) AS block_no",
        "int(if(header IS NOT NULL, row_no, opener.row_no)) AS first_row",
        "coalesce(header, opener.header) AS header",
        "days",
    )


def filter_blocks(
    segments: DataFrame, rules: TimecardRules = TimecardRules()
) -> DataFrame:
    """Keep segments whose `header` has a name and an allowed department."""
    return segments.filter(f"{header_reject_reason('header', rules)} IS NULL")


def explode_days(segments: DataFrame) -> DataFrame:
    """Explode segments into day rows with their `header`, which is null for rows before the block's `first_row`."""
    days = segments.selectExpr("report_id", "first_row", "header", "inline(days)")
    return with_columns(
        days, row_no="int(row_no)", header="if(row_no >= first_row, header, NULL)"
    )


def _segment_start_indexes(slice_start_row: str) -> str:
    """Return SQL for segment start indexes in `days`. Rows before `slice_start_row` belong to the previous slice."""
    return f"""array_compact(transform(days, (day, at) -> CASE
        WHEN day.row_no = {slice_start_row} THEN at
        WHEN day.row_no > {slice_start_row} AND NOT get(days, at - 1).row_no <=> day.row_no - 1 THEN at
    END))"""


def _split_into_segments(max_header_rows: int) -> str:
    """Return SQL that splits `days` at `starts`, with whether each segment `continues` a block and the labels `above` it."""
    first_row = "days[at].row_no"
    previous_day_row = "get(days, at - 1).row_no"
    header_start = f"greatest({first_row} - {max_header_rows}, {previous_day_row} + 1)"
    return f"""transform(starts, (at, piece) -> struct(
        {first_row} AS row_no,
        slice(days, at + 1, coalesce(get(starts, piece + 1), size(days)) - at) AS days,
        {previous_day_row} <=> {first_row} - 1 AS continues,
        filter(found, it -> it.row_no >= {header_start} AND it.row_no < {first_row}) AS above))"""
