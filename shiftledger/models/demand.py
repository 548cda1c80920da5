"""Forecast next week's daily procedure counts for each hospital."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shiftledger.functions.sql import (
    with_columns,
    with_columns_once,
    named_columns,
    prefix_scan,
)
from shiftledger.models.linear import LinearModel, fit
from shiftledger.scratch import checkpoint

_SERIES_KEY = ["company_id", "hospital_name"]

# Exponential decay factor: each past week has `_DECAY` times the weight of the following week.
_DECAY = 0.8


def forecast_demand(procedures: DataFrame, cutoff: date) -> DataFrame:
    """Return `n_forecast` and `n_actual` for the seven days from `cutoff`, for each hospital with prior procedures.

    Chronic patients return on fixed weekdays, so per-hospital weekday counts are predictive, but they are
    noisy for small hospitals. A regression across all hospitals blends them with the hospital's weekly
    volume distributed by the global day-of-week seasonality.
    """
    filtered = procedures.filter(
        f"hospital_name != '' AND procedure_date < DATE '{cutoff}' + 7"
    )
    weekday_counts = (
        f"array({', '.join(f'count_if(pmod(day, 7) = {n})' for n in range(7))})"
    )
    weekly = checkpoint(
        with_columns(filtered, day=f"datediff(procedure_date, DATE '{cutoff}')")
        .groupBy(*_SERIES_KEY, *named_columns(week="floor(day / 7)"))
        .agg(*named_columns(days=weekday_counts))
    )
    total_count = "sum(aggregate(days, 0L, (n, on_day) -> n + on_day))"
    weekday_shares = ", ".join(
        f"coalesce(sum(days[{n}]) / {total_count}, 0)" for n in range(7)
    )
    seasonality = weekly.filter("week < 0").selectExpr(f"array({weekday_shares})")
    series = weekly.groupBy(*_SERIES_KEY).agg(
        *named_columns(weeks="sort_array(collect_list(struct(week, days)))")
    )
    daily_features = _build_daily_features(
        series.withColumn("pattern", seasonality.scalar())
    )

    features = ["last_week", "same_weekday", "by_pattern"]
    fallback = LinearModel(0.0, {"same_weekday": 0.5, "by_pattern": 0.5})
    model = fit(
        daily_features.filter("week < 0"), features, "n_actual", "gaussian", fallback
    )
    return daily_features.filter("week = 0").selectExpr(
        *_SERIES_KEY,
        f"DATE '{cutoff}' + weekday AS forecast_date",
        "n_actual",
        f"greatest({model.score()}, 0) AS n_forecast",
    )


def _build_daily_features(series: DataFrame) -> DataFrame:
    """Return one row per series and day after its first week, with features computed from all earlier weeks.

    The `weeks` array in `series` holds only weeks with procedures. `week` 0 starts at the cutoff, and `weekday` is
    the offset from the first day of the week.
    """
    decayed_sum = f"zip_with({{0}}.days, {{1}}.days, (own, past) -> own + past * power({_DECAY}, {{0}}.week - {{1}}.week))"
    scan_step = f"if({{1}} IS NULL, {{0}}, named_struct('week', {{0}}.week, 'days', {decayed_sum}))"
    running_sums = prefix_scan(
        "CAST(weeks AS ARRAY<STRUCT<week: BIGINT, days: ARRAY<DOUBLE>>>)", scan_step
    )
    spans = """transform(weeks, (busy, n) -> struct(
        weeks[0].week AS opened, busy, sums[n].days AS sums, get(weeks, n + 1) AS next_busy))"""
    weeks = (
        with_columns_once(series, sums=running_sums)
        .selectExpr(*_SERIES_KEY, "pattern", f"inline({spans})")
        .filter("busy.week < 0")
        .selectExpr(
            "*", "explode(sequence(busy.week + 1, coalesce(next_busy.week, 0))) AS week"
        )
    )
    normalizer = f"power({_DECAY}, week - 1 - busy.week) * (1 - {_DECAY}D) / (1 - power({_DECAY}, week - opened))"
    return with_columns(
        weeks.selectExpr("*", "explode(sequence(0, 6)) AS weekday"),
        n_actual="if(week = next_busy.week, next_busy.days[weekday], 0)",
        last_week="if(week = busy.week + 1, busy.days[weekday], 0)",
        same_weekday=f"sums[weekday] * ({normalizer})",
        by_pattern=f"aggregate(sums, 0D, (total, on_day) -> total + on_day) * ({normalizer}) * pattern[weekday]",
    )
