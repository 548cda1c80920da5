"""Legacy block segmentation, used to reproduce the output of earlier imports.

A cursor scans the sheet from top to bottom. Only an inline name is read from the current row. The following
rows are searched for labels, up to the first day row. If they form a valid header, the cursor consumes the
day rows that follow; otherwise it skips the searched range. A header can therefore be missed, depending on
all preceding rows.

The scan is sequential, but no task has to process a whole report:

1. The transition at a row depends only on the next few rows, so window functions precompute every *step*.
2. A slice has only a few possible entry states. Each slice is scanned once per entry state.
3. Chaining the exit states of a report's slices determines the actual entry state of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.cells import last_inline_value
from shiftledger.functions.sql import (
    with_columns,
    with_columns_once,
    named_columns,
    prefix_scan,
)
from shiftledger.operators.blocks import (
    ROWS_PER_SLICE,
    collect_distinct_rows,
    extract_labels,
    merge_header_rows,
    header_reject_reason,
    segment_blocks,
)
from shiftledger.operators.ordered import SLICE_COLUMN, in_own_slice, slice_by_position
from shiftledger.rules import TimecardRules
from shiftledger.scratch import checkpoint

# Entry state `2 * n` starts the cursor at offset `n` in a slice; `2 * n + 1` does so inside an accepted block.
_ENTRY_AT_ROW_ONE = 2


def segment_blocks_by_cursor(
    rows: DataFrame,
    columns: Sequence[str],
    rules: TimecardRules = TimecardRules(),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Segment rows like `segment_blocks`, using the headers accepted by the cursor scan.

    If the cursor lands in the middle of a sequence of day rows, the block starts there. A sequence that the
    cursor skips gets an empty header.
    """
    stride = rules.header_rows + 1
    scans = checkpoint(
        _scan_slices(
            _build_cursor_steps(rows, rules, rows_per_slice), stride, rows_per_slice
        )
    )
    accepted_headers = (
        scans.join(
            _resolve_slice_entries(scans, stride, rows_per_slice),
            ["report_id", SLICE_COLUMN],
        )
        .selectExpr("report_id", "inline(walks[entry].accepted)")
        .selectExpr(
            "report_id AS in_report",
            "search_end AS opens_at",
            "header AS accepted_header",
        )
    )
    join_condition = f"""in_report = report_id AND {in_own_slice("opens_at", rows_per_slice)}
        AND opens_at BETWEEN row_no AND row_no + size(days) - 1"""
    segments = segment_blocks(rows.filter("is_day"), columns, rules, rows_per_slice)
    return with_columns(
        segments.join(accepted_headers, F.expr(join_condition), "left"),
        row_no="coalesce(opens_at, row_no)",
        header="coalesce(accepted_header, header)",
    ).select(*segments.columns)


def _build_cursor_steps(
    rows: DataFrame, rules: TimecardRules, rows_per_slice: int
) -> DataFrame:
    """Compute `search_end` and the accepted `header`, if any, for each cursor position.

    Blank and missing rows count as positions if a search from them reaches a day row or a label. From any
    other position the search finds nothing, and the cursor advances by a full stride.
    """
    lookahead = rules.header_rows - 1
    window_spec = f"PARTITION BY report_id, {SLICE_COLUMN} ORDER BY row_no"
    inline_name = (
        f"if(labels.nome IS NOT NULL, {last_inline_value(rules.labels.nome)}, NULL)"
    )
    labelled = with_columns(extract_labels(rows, rules.labels), inline_name=inline_name)
    day_and_label_rows = (
        slice_by_position(labelled, "row_no", rows_per_slice, ahead=lookahead)
        .groupBy("report_id", SLICE_COLUMN)
        .agg(
            *named_columns(
                marked=collect_distinct_rows(
                    "is_day OR labels IS NOT NULL", ["is_day", "labels", "inline_name"]
                )
            )
        )
        .selectExpr("report_id", SLICE_COLUMN, "inline(marked)")
    )
    positions = (
        with_columns(
            day_and_label_rows,
            first_place=f"greatest(row_no - {lookahead}, lag(row_no) OVER ({window_spec}) + 1)",
        )
        .selectExpr("*", "explode(sequence(first_place, row_no)) AS place")
        .selectExpr(
            "report_id",
            SLICE_COLUMN,
            *(
                f"if(place = row_no, {name}, NULL) AS {name}"
                for name in ("is_day", "labels", "inline_name")
            ),
            "place AS row_no",
        )
    )
    lookahead_window = (
        f"OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND {lookahead} FOLLOWING)"
    )
    search_results = with_columns(
        positions,
        search_end=f"coalesce(min(if(is_day, row_no, NULL)) {lookahead_window}, row_no + {lookahead + 1})",
        found=f"collect_list(if(labels IS NOT NULL, struct(row_no, labels), NULL)) {lookahead_window}",
    ).filter(in_own_slice("row_no", rows_per_slice))
    search_results = with_columns_once(
        search_results, found="filter(found, it -> it.row_no <= search_end)"
    )
    candidates = with_columns_once(
        search_results,
        header=f"if(size(found) > 0, {merge_header_rows('found', 'inline_name')}, NULL)",
    )
    return with_columns(
        candidates,
        header=f"if({header_reject_reason('header', rules)} IS NULL, header, NULL)",
    )


def _scan_slices(steps: DataFrame, stride: int, rows_per_slice: int) -> DataFrame:
    """Scan each slice from every entry state. `walks[entry]` holds the exit state and the accepted steps."""

    def build_cursor_state(
        row_no: str, in_block: str, accepted: str = "cursor.accepted"
    ) -> str:
        return f"named_struct('row_no', {row_no}, 'in_block', {in_block}, 'accepted', {accepted})"

    initial_state = build_cursor_state(
        f"{SLICE_COLUMN} * {rows_per_slice} + entry DIV 2",
        "entry % 2 = 1",
        accepted="slice(steps, 1, 0)",
    )
    transition = f"""CASE
        WHEN step.row_no < cursor.row_no OR (step.row_no - cursor.row_no) % {stride} != 0 THEN cursor
        WHEN step.row_no = cursor.row_no AND cursor.in_block AND step.is_day THEN {build_cursor_state("step.row_no + 1", "true")}
        WHEN step.header IS NULL THEN {build_cursor_state("step.search_end + 1", "false")}
        ELSE {build_cursor_state("step.search_end", "true", "array_append(cursor.accepted, step)")}
    END"""
    scans_expr = f"""transform(sequence(0, {2 * stride - 1}), entry -> CASE
        WHEN {SLICE_COLUMN} > 0 OR entry = {_ENTRY_AT_ROW_ONE} THEN aggregate(steps, {initial_state}, (cursor, step) -> {transition})
    END)"""
    return (
        steps.filter(f"{SLICE_COLUMN} >= 0")
        .groupBy("report_id", SLICE_COLUMN)
        .agg(
            *named_columns(
                steps="sort_array(collect_list(struct(row_no, is_day, search_end, header)))"
            )
        )
        .selectExpr("report_id", SLICE_COLUMN, f"{scans_expr} AS walks")
    )


def _resolve_slice_entries(
    scans: DataFrame, stride: int, rows_per_slice: int
) -> DataFrame:
    """Resolve the actual `entry` state of each slice for a cursor that starts at row 1.

    Each slice maps the previous slice's entry states to its own, and a prefix scan composes these mappings.
    The array collected per report holds only a few numbers per slice, and the INT row numbers bound the
    slice count.
    """
    exit_states = "transform(walks, walk -> struct(walk.row_no, walk.in_block))"
    initial_states = "array(struct(1L AS row_no, false AS in_block))"
    incoming_states = f"coalesce(lag(exits) OVER (PARTITION BY report_id ORDER BY {SLICE_COLUMN}), {initial_states})"
    offset = f"(cursor.row_no - {SLICE_COLUMN} * {rows_per_slice})"
    entry_state = (
        f"int(2 * pmod({offset}, {stride}) + int({offset} >= 0 AND cursor.in_block))"
    )
    resolved_entries = prefix_scan(
        "parts.entries", "coalesce(transform({1}, earlier -> {0}[earlier]), {0})"
    )
    return (
        scans.selectExpr("report_id", SLICE_COLUMN, f"{exit_states} AS exits")
        .selectExpr("report_id", SLICE_COLUMN, f"{incoming_states} AS arrivals")
        .selectExpr(
            "report_id",
            SLICE_COLUMN,
            f"transform(arrivals, cursor -> {entry_state}) AS entries",
        )
        .groupBy("report_id")
        .agg(
            *named_columns(
                parts=f"sort_array(collect_list(struct({SLICE_COLUMN}, entries)))"
            )
        )
        .selectExpr(
            "report_id",
            f"inline(arrays_zip(parts.{SLICE_COLUMN}, flatten({resolved_entries}))) AS ({SLICE_COLUMN}, entry)",
        )
    )
