"""Operational reports on the procedure table: timings, load, volumes and patients."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.clock import (
    MINUTES_PER_DAY,
    clock_span,
    parse_typed_clock,
    wall_minute,
    wall_timestamp,
)
from shiftledger.functions.sketches import distinct_sketch
from shiftledger.functions.sql import with_columns, with_columns_once, named_columns
from shiftledger.functions.text import name_key
from shiftledger.operators.subtotals import compute_subtotals
from shiftledger.rules import FIRST_DAY_HOUR
from shiftledger.scratch import checkpoint

TIMINGS = [
    "started_at",
    "ended_at",
    "duration_min",
    "delay_min",
    "wait_min",
    "shift_date",
]

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def add_timings(procedures: DataFrame) -> DataFrame:
    """Parse the time strings and add the `TIMINGS` columns, plus `start_min` and `end_min` in wall-clock minutes.

    An end time before the start time falls on the next day. `shift_date` is the date on which the shift began,
    so a start before `FIRST_DAY_HOUR` belongs to the previous day.
    """
    parsed = with_columns_once(procedures, _start=parse_typed_clock("start_time"))
    with_timings = with_columns(
        parsed,
        start_min=wall_minute("procedure_date", "_start"),
        duration_min=clock_span("_start", parse_typed_clock("end_time")),
        delay_min=f"_start - {parse_typed_clock('estimated_start')}",
        shift_date=f"if(_start < {FIRST_DAY_HOUR * 60}, procedure_date - 1, procedure_date)",
    )
    wait_seconds = (
        f"CAST({wall_timestamp('start_min')} - prescription_date AS DECIMAL(20, 6))"
    )
    return with_columns(
        with_timings,
        end_min="start_min + duration_min",
        started_at=wall_timestamp("start_min"),
        ended_at=wall_timestamp("start_min + duration_min"),
        wait_min=f"bigint(floor({wait_seconds} / 60))",
    ).drop("_start")


def peak_load(procedures: DataFrame) -> DataFrame:
    """Compute peak concurrency, when it was first reached and total procedure minutes per hospital and day.

    Start and end events are pre-aggregated per minute, so each running-total partition has at most 1,441 rows.
    """
    partition_cols = ["company_id", "hospital_name", "day"]
    days_expr = f"sequence(floor(start_min / {MINUTES_PER_DAY}), floor((end_min - 1) / {MINUTES_PER_DAY}))"
    start_event = (
        f"struct(greatest(start_min, day * {MINUTES_PER_DAY}) AS minute, 1 AS step)"
    )
    end_event = (
        f"struct(least(end_min, (day + 1) * {MINUTES_PER_DAY}) AS minute, -1 AS step)"
    )
    deltas = (
        add_timings(procedures)
        .filter("end_min > start_min")
        .selectExpr(
            "company_id",
            "hospital_name",
            "start_min",
            "end_min",
            f"explode({days_expr}) AS day",
        )
        .selectExpr(*partition_cols, f"inline(array({start_event}, {end_event}))")
        .groupBy(*partition_cols, "minute")
        .agg(*named_columns(step="sum(step)"))
    )
    return (
        with_columns(
            deltas,
            running=f"sum(step) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY minute)",
        )
        .groupBy(*partition_cols)
        .agg(
            *named_columns(
                peak="max(struct(running, -minute, minute))",
                procedure_min="-sum(step * minute)",
            )
        )
        .selectExpr(
            "company_id",
            "hospital_name",
            "date_from_unix_date(int(day)) AS load_date",
            "peak.running AS peak_procedures",
            f"{wall_timestamp('peak.minute')} AS peak_at",
            "procedure_min",
        )
    )


def volume_rollup(procedures: DataFrame) -> DataFrame:
    """Roll up monthly procedure counts by hospital, payer agreement and type, with a subtotal at each level."""
    group_cols = ["company_id", "month_start"]
    levels = ["hospital_name", "agreement", "procedure_type"]
    count_exprs = {
        "n_procedures": "count(*)",
        "n_validated": "count_if(validated)",
        "n_new_patient": "count_if(patient_new)",
        "n_suspended": "count_if(suspended_reason != '')",
    }
    # Pre-aggregate per patient, because the rollup duplicates each input row once per level.
    per_patient = (
        with_columns(
            procedures,
            month_start="trunc(procedure_date, 'MONTH')",
            patient="nullif(patient_name, '')",
        )
        .groupBy(*group_cols, *levels, "patient")
        .agg(*named_columns(**count_exprs))
    )
    agg_exprs = {
        **{name: f"sum({name})" for name in count_exprs},
        "n_patients": "count(DISTINCT patient)",
    }
    return compute_subtotals(per_patient, group_cols, levels, **agg_exprs).select(
        "detail_level", *group_cols, *levels, *agg_exprs
    )


def patient_episodes(procedures: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each patient's procedures into episodes of care, splitting on gaps longer than `max_gap_days`."""
    patient_cols = ["company_id", "patient_key"]
    with_patient_key = with_columns(
        procedures.filter("procedure_date IS NOT NULL"),
        patient_key=name_key("patient_name"),
    )
    visits = (
        with_patient_key.filter("patient_key != ''")
        .groupBy(
            *patient_cols,
            "procedure_date",
            *named_columns(hospital="nullif(hospital_name, '')"),
        )
        .agg(*named_columns(n_procedures="count(*)"))
    )
    visits = checkpoint(visits)

    # Sessionize on distinct dates so that a very common placeholder name cannot skew the window partitions.
    date_window = "OVER (PARTITION BY company_id, patient_key ORDER BY procedure_date)"
    visit_dates = with_columns(
        visits.select(*patient_cols, "procedure_date").distinct(),
        gap=f"datediff(procedure_date, lag(procedure_date) {date_window})",
    )
    episode_dates = with_columns(
        visit_dates, episode_no=f"int(count_if(gap > {max_gap_days}) {date_window} + 1)"
    )
    return (
        visits.join(episode_dates, [*patient_cols, "procedure_date"])
        .groupBy(*patient_cols, "episode_no")
        .agg(
            *named_columns(
                first_date="min(procedure_date)",
                last_date="max(procedure_date)",
                n_procedures="sum(n_procedures)",
                n_hospitals="count(DISTINCT hospital)",
                days_since_previous=f"max(if(gap > {max_gap_days}, gap, NULL))",
            )
        )
    )


def active_patients(procedures: DataFrame) -> DataFrame:
    """Estimate distinct patients over the trailing 7 and 30 days, per tenant and day.

    Daily HyperLogLog sketches are built once and merged, which avoids exploding each procedure into 37 windows.
    """
    daily_sketches = (
        procedures.filter("procedure_date IS NOT NULL")
        .groupBy("company_id", "procedure_date")
        .agg(
            *named_columns(
                n_procedures="count(*)",
                patients=distinct_sketch("nullif(patient_name, '')"),
            )
        )
    )
    estimate_exprs = [f"""hll_sketch_estimate(hll_union_agg(patients) OVER (
            PARTITION BY company_id ORDER BY procedure_date RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW
        )) AS patients_{window_days}d""" for window_days in (7, 30)]
    return daily_sketches.selectExpr(
        "company_id", "procedure_date", "n_procedures", *estimate_exprs
    )


def wait_percentiles(procedures: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 wait from prescription to start, by tenant and classification."""
    quantiles_expr = (
        f"percentile_approx(wait_min, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        add_timings(procedures)
        .filter("wait_min >= 0")
        .groupBy("company_id", "classification")
        .agg(*named_columns(n_procedures="count(*)", waits=quantiles_expr))
        .selectExpr(
            "* EXCEPT (waits)",
            "waits[0] AS p50_min",
            "waits[1] AS p90_min",
            "waits[2] AS p99_min",
        )
    )
