"""SQL expression builders for locating regex matches and replacing text spans.

Offsets are 0-based code point positions, end-exclusive. Each expression runs in O(n log n) in the text length.
"""

from __future__ import annotations

from shiftledger.functions.sql import let, literal, prefix_scan


def find_match_spans(text: str, pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping matches as (`value`, `start`, `end`). Matches must be non-empty."""
    match = "named_struct('value', _value, 'start', _ends[_n] - length(_value), 'end', _ends[_n])"
    match_spans = let(
        f"transform(_found, (_value, _n) -> {match})",
        _gaps=f"split({text}, {literal(pattern)}, -1)",
        _lengths="transform(_found, (_value, _n) -> length(_gaps[_n]) + length(_value))",
        _ends=prefix_scan("_lengths"),
    )
    return let(
        f"if(size(_found) > 0, {match_spans}, array())",
        _found=f"regexp_extract_all({text}, {literal(pattern)}, 0)",
    )


def drop_covered_spans(spans: str, covering_spans: str) -> str:
    """Build SQL that drops the `spans` fully contained in any of `covering_spans` and sorts the rest by start.

    `spans` must be disjoint, and both arrays must have the same type.
    """

    def add_sort_key(span_array: str, is_candidate: str) -> str:
        return f"transform({span_array}, s -> struct(s.start, {is_candidate} AS is_wanted, s AS span))"

    return let(
        "transform(filter(_all, (s, _n) -> s.is_wanted AND s.span.end > _covered[_n]), s -> s.span)",
        _all=f"sort_array(concat({add_sort_key(covering_spans, 'false')}, {add_sort_key(spans, 'true')}))",
        _ends="array_prepend(transform(_all, s -> s.span.end), 0)",
        _covered=prefix_scan("_ends", "greatest({}, {})"),
    )


def replace_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each span of `text` with its `replacement`. Spans nested in another are ignored."""

    def slice_text(start: str, end: str) -> str:
        # Unlike UTF-8, UTF-32 allows constant-time indexing. The decoder strips a leading BOM, so prepend one.
        return f"decode(concat(X'0000FEFF', substring(_wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    gap_and_replacement = (
        f"concat({slice_text('_done[_n]', '_span.start')}, _span.replacement)"
    )
    segments = f"transform(_spans, (_span, _n) -> if(_span.end > _done[_n], {gap_and_replacement}, ''))"
    replaced = let(
        f"concat_ws('', {segments}, {slice_text('element_at(_done, -1)', f'length({text})')})",
        _wide=f"encode({text}, 'UTF-32')",
        _spans=f"sort_array(transform({spans}, s -> struct(s.start, -s.end AS longest_first, s.end, s.replacement)))",
        _ends="array_prepend(_spans.end, 0)",
        _done=prefix_scan("_ends", "greatest({}, {})"),
    )
    return f"if(size({spans}) > 0, {replaced}, {text})"
