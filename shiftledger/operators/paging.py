"""Sync windows, pagination and record extraction for the procedure feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shiftledger.functions.json_text import (
    READ_OPTIONS,
    element_texts,
    parse_object,
    parsed_type,
    reduce_to_parser_limits,
)
from shiftledger.functions.sql import (
    with_columns,
    with_columns_once,
    first_true_condition,
    let,
    named_columns,
)
from shiftledger.operators.lookup import join_lookup
from shiftledger.operators.ordered import (
    add_position,
    last_non_null,
    running_min,
    add_running_aggregates,
    slice_by_position,
    total,
)
from shiftledger.scratch import checkpoint

DEFAULT_PAGE_LENGTH = 500
FEED_LOOKAHEAD_DAYS = 2
PAGE_KEY = ["pull_id", "page_no"]

_ENVELOPE_SCHEMA = "total: BIGINT, data: ARRAY<STRING>"
_PAGES_PER_SLICE = 65_536


def in_sync_window(date_expr: str, as_of: str, lookahead_days: int) -> str:
    """Return a SQL predicate for `date_expr` being in the sync window: month to `as_of`, plus `lookahead_days`."""
    return f"{date_expr} BETWEEN trunc({as_of}, 'MONTH') AND date_add({as_of}, {lookahead_days})"


def filter_sync_window(
    df: DataFrame,
    date_column: str,
    as_of: date,
    lookahead_days: int = FEED_LOOKAHEAD_DAYS,
) -> DataFrame:
    """Return the rows in the sync window of a run on `as_of`."""
    return df.filter(in_sync_window(date_column, f"DATE '{as_of}'", lookahead_days))


def page_by_date(
    df: DataFrame,
    date_column: str,
    tiebreak_column: str,
    page_length: int = DEFAULT_PAGE_LENGTH,
) -> DataFrame:
    """Add one-based `page_no`, zero-based `pos` and the tenant's `total`, by date descending with nulls last."""
    with_sort_key = with_columns(
        df, _age=f"coalesce(-unix_date({date_column}), {2**31 - 1})"
    )
    return add_position(
        with_sort_key, ["company_id"], ["_age", tiebreak_column]
    ).selectExpr(
        *df.columns,
        f"int(place DIV {page_length} + 1) AS page_no",
        f"int(place % {page_length}) AS pos",
        "group_size AS total",
    )


def read_envelopes(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page, with `is_object`, the declared `total` and `n_records`."""
    # If a page is well-formed but `total` or `data` has an unexpected type, keep the field that matches the schema.
    is_well_formed = f"{parse_object('readable', 'total: STRING')} IS NOT NULL"
    partial_envelope = let(
        f"if({is_well_formed}, from_json(readable, '{parsed_type(_ENVELOPE_SCHEMA)}', {READ_OPTIONS}), NULL)",
        readable=f"coalesce({reduce_to_parser_limits('body')}, body)",
    )
    return (
        with_columns_once(
            pages,
            envelope=f"coalesce({parse_object('body', _ENVELOPE_SCHEMA)}, {partial_envelope})",
        )
        .selectExpr(
            *PAGE_KEY,
            "envelope IS NOT NULL AS is_object",
            "coalesce(envelope.total, 0) AS total",
            "bigint(coalesce(array_size(envelope.data), 0)) AS n_records",
        )
        .distinct()
    )


def find_reachable_pages(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Apply `truncate_at_last_page` to landed pages, checkpointing so their bodies are read only once."""
    return truncate_at_last_page(checkpoint(read_envelopes(pages)), pulls)


def truncate_at_last_page(
    envelopes: DataFrame, pulls: DataFrame, pages_per_slice: int = _PAGES_PER_SLICE
) -> DataFrame:
    """Return the pages of each pull that are reachable by paginating from page 1.

    Pagination stops at the first page that is missing, malformed, empty or short, or that reaches the total
    declared by page 1. That page, if it exists, has a `stop_reason`. `records_before` counts the records on
    the pull's earlier pages.
    """
    page_lengths = pulls.selectExpr(
        "pull_id", f"coalesce(page_length, {DEFAULT_PAGE_LENGTH}) AS page_length"
    )
    page_stats = add_running_aggregates(
        slice_by_position(envelopes.filter("page_no >= 1"), "page_no", pages_per_slice),
        ["pull_id"],
        ["page_no"],
        objects_before=total("int(is_object)"),
        records_before=total("n_records"),
        shortest_before=running_min("n_records"),
        first_total=last_non_null("if(page_no = 1, total, NULL)"),
    )
    no_prior_stop = """objects_before = page_no - 1
        AND shortest_before >= greatest(page_length, 1) AND records_before < first_total"""
    reachable_pages = page_stats.join(page_lengths, "pull_id").filter(
        f"page_no = 1 OR {no_prior_stop}"
    )
    stop_reason = first_true_condition(
        {
            "not_object": "NOT is_object",
            "empty_page": "n_records = 0",
            "total_reached": "records_before + n_records >= coalesce(first_total, total)",
            "short_page": "n_records < page_length",
        }
    )
    return reachable_pages.selectExpr(
        *PAGE_KEY,
        "n_records",
        "records_before",
        "coalesce(first_total, if(is_object, total, NULL)) AS declared_total",
        f"{stop_reason} AS stop_reason",
    )


def explode_page_records(pages: DataFrame, reachable_pages: DataFrame) -> DataFrame:
    """Explode reachable pages into records, each with its `pos` in the page, `arrival_no` in the pull and `raw_data`.

    `raw_data` is the element's text exactly as received. Duplicate records and non-object elements are
    kept. Other columns of `reachable_pages` are passed through.
    """
    bodies = (
        pages.dropDuplicates(PAGE_KEY)
        .hint("merge")
        .join(reachable_pages.filter("n_records > 0"), PAGE_KEY)
    )
    records = bodies.selectExpr(
        *reachable_pages.columns,
        f"posexplode({element_texts('body', 'data')}) AS (pos, raw_data)",
    )
    return with_columns(records, arrival_no="records_before + pos + 1")


def pull_progress(envelopes: DataFrame, pulls: DataFrame) -> DataFrame:
    """Report each pull's collected record count, declared total and pagination stop reason."""
    landed_counts = envelopes.groupBy("pull_id").agg(
        *named_columns(pages_landed="count(*)")
    )
    read_stats = (
        truncate_at_last_page(envelopes, pulls)
        .groupBy("pull_id")
        .agg(
            *named_columns(
                pages_read="count_if(n_records > 0)",
                records_collected="sum(n_records)",
                declared_total="max(declared_total)",
                stop_reason="max(stop_reason)",
            )
        )
    )
    return (
        pulls.join(landed_counts, "pull_id", "left")
        .join(read_stats, "pull_id", "left")
        .selectExpr(
            "pull_id",
            "coalesce(pages_landed, 0) AS pages_landed",
            "coalesce(pages_read, 0) AS pages_read",
            "coalesce(records_collected, 0) AS records_collected",
            "declared_total",
            "coalesce(stop_reason, 'missing_page') AS stop_reason",
            "fetch_error IS NULL AND coalesce(records_collected >= declared_total, false) AS is_complete",
        )
    )


def unread_pages(envelopes: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the landed pages whose records no pull collects, with the reason they were not read."""
    last_pages = (
        truncate_at_last_page(envelopes, pulls)
        .groupBy("pull_id")
        .agg(*named_columns(last_page="max(page_no)", stop_reason="max(stop_reason)"))
    )
    known_pulls = pulls.selectExpr("pull_id", "true AS is_known").join(
        last_pages, "pull_id", "left"
    )
    reason = (
        "if(is_known, coalesce(stop_reason, 'missing_page'), 'unknown_pull') AS reason"
    )
    return (
        join_lookup(envelopes, known_pulls, ["pull_id"])
        .filter("n_records > 0 AND (page_no BETWEEN 1 AND last_page) IS NOT TRUE")
        .selectExpr(*PAGE_KEY, "n_records", reason)
    )
