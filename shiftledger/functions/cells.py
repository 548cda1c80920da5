"""Spreadsheet cell accessors. Each row is a `cells` array of `(kind, text, seconds)` structs; empty cells are null."""

from __future__ import annotations

import re
from collections.abc import Sequence

from shiftledger.functions.sql import literal
from shiftledger.functions.text import strip


def text_at(index: int) -> str:
    """Return the value of the text cell at `index`, or null if the cell is missing or has another type."""
    return f"if(get(cells, {index}).kind = 'text', get(cells, {index}).text, NULL)"


def seconds_at(index: int) -> str:
    """Return the duration cell at `index` in seconds, or null if the cell is missing or has another type."""
    return (
        f"if(get(cells, {index}).kind = 'duration', get(cells, {index}).seconds, NULL)"
    )


def row_contains_any(keywords: Sequence[str]) -> str:
    """Check whether the row contains any of `keywords`. This is a cheap prefilter that excludes most rows."""
    pattern = "|".join(re.escape(keyword) for keyword in keywords)
    return f"array_join(cells.text, ' ') RLIKE {literal(pattern)}"


def find_label(labels: Sequence[str]) -> str:
    """Return `(col_no, value)` for the first text cell containing any of `labels`, or null if none matches.

    The value is the text after the cell's first colon, or the next cell's text if there is no colon.
    """
    has_label = " OR ".join(
        f"contains(cell.text, {literal(label)})" for label in labels
    )
    value = strip(
        f"coalesce({_after_colon('cell.text')}, {_non_empty_cell_text('get(cells, col_no + 1)')})"
    )
    return f"""get(array_compact(transform(
        cells,
        (cell, col_no) -> if(cell.kind = 'text' AND ({has_label}), struct(col_no, {value} AS value), NULL)
    )), 0)"""


def last_inline_value(labels: Sequence[str]) -> str:
    """Return the last non-empty value among `label: value` text cells that start with any of `labels`."""
    starts_with_label = " OR ".join(
        f"startswith({strip('cell.text')}, {literal(label)})" for label in labels
    )
    value = f"if(cell.kind = 'text' AND ({starts_with_label}), {strip(_after_colon('cell.text'))}, NULL)"
    return f"try_element_at(filter(transform(cells, cell -> {value}), value -> value != ''), -1)"


def _after_colon(text: str) -> str:
    return f"if(contains({text}, ':'), substr({text}, instr({text}, ':') + 1), NULL)"


def _non_empty_cell_text(cell: str) -> str:
    """Return the cell's text, or null if the cell is a duration, empty, zero or false."""
    is_blank = f"""{cell}.kind = 'duration'
        OR {cell}.text = ''
        OR ({cell}.kind = 'number' AND try_cast({cell}.text AS DOUBLE) = 0)
        OR ({cell}.kind = 'bool' AND {cell}.text = 'False')"""
    return f"if({is_blank}, NULL, {cell}.text)"
