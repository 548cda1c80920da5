"""Payroll and working-time reports on the presence table.

A technician has one row per date and shift, so per-technician window partitions are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.clock import (
    clock_span,
    parse_stored_clock,
    wall_minute,
    wall_timestamp,
)
from shiftledger.functions.sql import (
    with_columns,
    with_columns_once,
    literal,
    literals,
    named_columns,
)
from shiftledger.operators.subtotals import compute_subtotals

STATUSES = ("presente", "folga", "falta", "ferias", "afastado", "ausente")

# Resolves the status of a date with multiple rows, highest precedence first. Days off are excluded.
_STATUS_PRECEDENCE = ("presente", "falta", "afastado", "ferias", "ausente")
_TECHNICIAN_DATE_WINDOW = "PARTITION BY technician_id ORDER BY work_date"


def monthly_timesheet(presence: DataFrame, technicians: DataFrame) -> DataFrame:
    """Aggregate days by status, night and incomplete shifts, worked minutes and overtime per technician and month."""

    def count_days_with_status(status: str) -> str:
        """Build a distinct-date count using a day-of-month bitmask, which avoids expanding rows for each status."""
        return f"bigint(bit_count(bit_or(if(status = {literal(status)}, shiftleft(1L, day(work_date)), 0))))"

    agg_exprs = {
        **{f"days_{status}": count_days_with_status(status) for status in STATUSES},
        "night_shifts": "count_if(status = 'presente' AND shift = 'noite')",
        "incomplete_shifts": "count_if(status = 'presente' AND (entrada IS NULL OR saida IS NULL))",
        "worked_min": "coalesce(sum(horas_trabalhadas_min), 0)",
        "overtime_min": "coalesce(sum(extra_min), 0)",
    }
    return (
        presence.groupBy(
            "company_id",
            "technician_id",
            *named_columns(month_start="trunc(work_date, 'MONTH')"),
        )
        .agg(*named_columns(**agg_exprs))
        .join(
            technicians.select("technician_id", "technician_name"),
            "technician_id",
            "left",
        )
        .select(
            "company_id", "technician_id", "month_start", "technician_name", *agg_exprs
        )
    )


def absence_rollup(presence: DataFrame) -> DataFrame:
    """Roll up missed shifts and overtime by tenant, month, department and shift, with a subtotal at each level."""
    levels = ["company_id", "month_start", "departamento", "shift"]
    agg_exprs = {
        "n_rows": "count(*)",
        "n_presente": "count_if(status = 'presente')",
        "n_falta": "count_if(status = 'falta')",
        "overtime_min": "coalesce(sum(extra_min), 0)",
    }
    # Pre-aggregate per technician, because the rollup duplicates each input row once per level.
    with_month = with_columns(presence, month_start="trunc(work_date, 'MONTH')")
    per_technician = with_month.groupBy(*levels, "technician_id").agg(
        *named_columns(**agg_exprs)
    )
    totals = compute_subtotals(
        per_technician,
        levels[:1],
        levels[1:],
        n_technicians="count(DISTINCT technician_id)",
        **{name: f"sum({name})" for name in agg_exprs},
    )
    return totals.selectExpr(
        "detail_level",
        *levels,
        "n_rows",
        "n_technicians",
        "n_presente",
        "n_falta",
        "try_divide(n_falta, n_presente + n_falta) AS absence_rate",
        "overtime_min",
    )


def absence_spells(presence: DataFrame) -> DataFrame:
    """Group consecutive absences of the same type into spells. Days off and missing dates neither end nor extend a spell."""
    status_array = f"array({literals(_STATUS_PRECEDENCE)})"
    daily_status = (
        presence.filter(f"status IN ({literals(_STATUS_PRECEDENCE)})")
        .repartition("technician_id")
        .groupBy("technician_id", "work_date")
        .agg(
            *named_columns(
                status=f"element_at({status_array}, int(min(array_position({status_array}, status))))"
            )
        )
    )
    with_spell_starts = with_columns(
        daily_status,
        first_date=f"if(status <=> lag(status) OVER ({_TECHNICIAN_DATE_WINDOW}), NULL, work_date)",
        returned_on=f"min(if(status = 'presente', work_date, NULL)) OVER ({_TECHNICIAN_DATE_WINDOW} DESC)",
    )
    return (
        with_columns(
            with_spell_starts,
            first_date=f"max(first_date) OVER ({_TECHNICIAN_DATE_WINDOW})",
        )
        .filter("status != 'presente'")
        .groupBy("technician_id", "first_date", "status", "returned_on")
        .agg(*named_columns(last_date="max(work_date)", n_days="count(*)"))
        .select(
            "technician_id",
            "first_date",
            "last_date",
            "status",
            "n_days",
            "returned_on",
        )
    )


def presence_gaps(presence: DataFrame) -> DataFrame:
    """Find date ranges with no presence rows between each technician's first and last date."""
    return (
        with_columns(
            presence, previous_date=f"lag(work_date) OVER ({_TECHNICIAN_DATE_WINDOW})"
        )
        .selectExpr(
            "technician_id",
            "previous_date + 1 AS gap_start",
            "work_date - 1 AS gap_end",
            "bigint(datediff(work_date, previous_date) - 1) AS n_days",
        )
        .filter("n_days > 0")
    )


def short_rests(presence: DataFrame, min_rest_min: int = 660) -> DataFrame:
    """Find shifts starting less than `min_rest_min` minutes after the latest end of the technician's earlier shifts."""
    complete_shifts = with_columns_once(
        presence.filter("status = 'presente'"),
        entry=parse_stored_clock("entrada"),
        leave=parse_stored_clock("saida"),
    ).filter("entry IS NOT NULL AND leave IS NOT NULL")
    start_expr = wall_minute("work_date", "entry")
    shifts = with_columns(
        complete_shifts,
        start_min=start_expr,
        end_min=f"{start_expr} + {clock_span('entry', 'leave')}",
    )
    previous_end_expr = """max(end_min) OVER (
        PARTITION BY technician_id ORDER BY start_min, shift ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        with_columns(shifts, rested_since=previous_end_expr)
        .selectExpr(
            "technician_id",
            "work_date",
            "shift",
            f"{wall_timestamp('start_min')} AS started_at",
            f"{wall_timestamp('rested_since')} AS previous_end",
            "start_min - rested_since AS rest_min",
        )
        .filter(f"rest_min < {min_rest_min}")
    )


def rolling_weekly_totals(presence: DataFrame) -> DataFrame:
    """Compute trailing seven-day totals of worked minutes, overtime and days present per technician and date."""
    daily_aggs = named_columns(
        worked="sum(horas_trabalhadas_min)",
        extra="sum(extra_min)",
        present="max(int(status = 'presente'))",
    )
    daily_totals = (
        presence.repartition("technician_id")
        .groupBy("technician_id", "work_date")
        .agg(*daily_aggs)
    )
    week_window = (
        f"OVER ({_TECHNICIAN_DATE_WINDOW} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    )
    return daily_totals.selectExpr(
        "technician_id",
        "work_date",
        f"coalesce(sum(worked) {week_window}, 0) AS worked_min_7d",
        f"coalesce(sum(extra) {week_window}, 0) AS overtime_min_7d",
        f"sum(present) {week_window} AS days_present_7d",
    )
