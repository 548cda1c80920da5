"""Plan the date ranges to fetch from the procedure feed and the time clock."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from shiftledger.functions.sql import literal, literals, named_columns
from shiftledger.operators.paging import FEED_LOOKAHEAD_DAYS
from shiftledger.rules import LOCAL_ZONE, PROCEDURE_FEED, TIME_CLOCK


def local_today() -> date:
    """Return today's date in the hospitals' time zone."""
    return datetime.now(ZoneInfo(LOCAL_ZONE)).date()


def plan_fetch_windows(
    companies: DataFrame,
    procedures: DataFrame,
    presence: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return the `current` window for `as_of` (default: today) and any `catch_up` months, per tenant and source.

    A regular run fetches only its own month, so procedures still open or days still missing a punch at month end
    would never be updated without a backfill. Each window includes counts of its stored and unfinished rows.
    """
    today = f"DATE '{as_of or local_today()}'"
    feed_source = literal(PROCEDURE_FEED)
    clock_source = literal(TIME_CLOCK)
    month_start = f"trunc({today}, 'MONTH')"
    window_end = f"{today} + if(source_name = {feed_source}, {FEED_LOOKAHEAD_DAYS}, 0)"
    is_open = "status IN ('Agendado', 'Em andamento')"
    is_missing_punch = f"fonte = {clock_source} AND status = 'presente' AND (entrada IS NULL OR saida IS NULL)"
    stored = procedures.selectExpr(
        "company_id",
        f"{feed_source} AS source_name",
        "procedure_date AS day",
        f"{is_open} AS is_unfinished",
    ).union(
        presence.selectExpr("company_id", clock_source, "work_date", is_missing_punch)
    )
    sources_expr = (
        f"explode(array({literals([PROCEDURE_FEED, TIME_CLOCK])})) AS source_name"
    )
    return (
        stored.filter(f"day <= {window_end}")
        .unionByName(
            companies.selectExpr("company_id", sources_expr), allowMissingColumns=True
        )
        .groupBy(
            "company_id",
            "source_name",
            *named_columns(from_date=f"least(trunc(day, 'MONTH'), {month_start})"),
        )
        .agg(
            *named_columns(
                n_stored="count(day)", n_unfinished="count_if(is_unfinished)"
            )
        )
        .filter(f"from_date = {month_start} OR n_unfinished > 0")
        .join(companies, "company_id", "left_semi")
        .selectExpr(
            *["company_id", "source_name", "from_date"],
            f"if(from_date = {month_start}, {window_end}, last_day(from_date)) AS to_date",
            f"if(from_date = {month_start}, 'current', 'catch_up') AS window_kind",
            *["n_stored", "n_unfinished"],
        )
    )
