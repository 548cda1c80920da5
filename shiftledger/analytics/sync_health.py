"""Sync health metrics computed from the run log.

The log can be heavily skewed toward one tenant, so order-dependent calculations are partitioned into slices.
Rows without a tenant belong to no run series and are excluded from those calculations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from shiftledger.functions.dates import local_date, seconds_between
from shiftledger.functions.sql import (
    with_columns,
    first_true_condition,
    literals,
    named_columns,
)
from shiftledger.operators.ordered import (
    SLICE_COLUMN,
    add_position,
    in_own_slice,
    last_non_null,
    add_running_aggregates,
    slice_by_position,
    slice_by_range,
)
from shiftledger.rules import PROCEDURE_FEED, TIME_CLOCK

GRACE_SECONDS = 300

_SERIES_KEY = ["company_id", "source_name"]
_RUN_ORDER = ["started_at", "log_id"]
_BASELINE_RUNS = 5
_RUNS_PER_SLICE = 4096


def daily_health(run_log: DataFrame) -> DataFrame:
    """Aggregate run counts, failures, record volumes and duration by tenant, source and local date.

    `records_lost` counts records that successful runs fetched but did not report as inserted, updated or unchanged.
    """
    volume_columns = [
        "records_fetched",
        "records_inserted",
        "records_updated",
        "records_unchanged",
    ]
    return run_log.groupBy(
        *_SERIES_KEY, *named_columns(run_date=local_date("started_at"))
    ).agg(
        *named_columns(
            n_runs="count(*)",
            n_failed="count_if(status != 'success')",
            **{name: f"sum({name})" for name in volume_columns},
            records_lost=f"sum(if(status = 'success', {' - '.join(volume_columns)}, 0))",
            change_rate="try_divide(sum(records_inserted + records_updated), sum(records_fetched))",
            mean_seconds=f"avg({seconds_between('started_at', 'finished_at')})",
        )
    )


def missed_runs(run_log: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Return runs whose next run started late or is still overdue at the end of the log, beyond the grace period."""
    runs = slice_by_range(
        run_log.select(*_SERIES_KEY, *_RUN_ORDER, "expected_next_run"),
        _SERIES_KEY,
        _RUN_ORDER,
    )
    with_next_run = add_running_aggregates(
        runs,
        _SERIES_KEY,
        _RUN_ORDER,
        descending=True,
        next_started_at=last_non_null("started_at"),
    )
    delay_seconds = seconds_between(
        "expected_next_run", "coalesce(next_started_at, as_of)"
    )
    return (
        with_next_run.withColumn("as_of", _log_end_time(run_log))
        .filter(f"{delay_seconds} > {grace_seconds}")
        .selectExpr(
            "log_id",
            *_SERIES_KEY,
            "expected_next_run",
            "next_started_at",
            f"floor({delay_seconds}) AS late_seconds",
        )
    )


def outages(run_log: DataFrame) -> DataFrame:
    """Return one row per streak of failed runs, with its first error and the finish time of the next successful run."""
    runs = run_log.selectExpr(
        *_SERIES_KEY, *_RUN_ORDER, "finished_at", "status != 'success' AS failed"
    )
    next_success = last_non_null("if(failed, NULL, struct(log_id, finished_at))")
    sliced_runs = slice_by_range(runs, _SERIES_KEY, _RUN_ORDER)
    with_recovery = add_running_aggregates(
        sliced_runs, _SERIES_KEY, _RUN_ORDER, descending=True, recovery=next_success
    )
    failure_streaks = (
        with_recovery.filter("failed")
        .groupBy(*_SERIES_KEY, "recovery")
        .agg(
            *named_columns(
                log_id="min(struct(started_at, log_id)).log_id", n_failed="count(*)"
            )
        )
    )
    failures = run_log.filter("status != 'success'").select(
        "log_id", "started_at", "error_detail"
    )
    return failure_streaks.join(failures, "log_id").selectExpr(
        "log_id AS first_log_id",
        *_SERIES_KEY,
        "started_at AS began_at",
        "error_detail AS first_error",
        "n_failed",
        "recovery.finished_at AS recovered_at",
    )


def freshness(
    run_log: DataFrame, companies: DataFrame, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Return the data age and sync status for every tenant and source, as of the end of the log."""
    last_runs = run_log.groupBy(*_SERIES_KEY).agg(
        *named_columns(
            last_run="max(struct(finished_at, log_id, status, expected_next_run))",
            last_success_at="max(if(status = 'success', finished_at, NULL))",
        )
    )
    health = first_true_condition(
        {
            "never_ran": "last_run IS NULL",
            "failing": "last_run.status != 'success'",
            "overdue": f"{seconds_between('last_run.expected_next_run', 'as_of')} > {grace_seconds}",
            "ok": "true",
        }
    )
    return (
        companies.selectExpr(
            "company_id",
            f"explode(array({literals([PROCEDURE_FEED, TIME_CLOCK])})) AS source_name",
        )
        .join(last_runs, _SERIES_KEY, "left")
        .withColumn("as_of", _log_end_time(run_log))
        .selectExpr(
            *_SERIES_KEY,
            "last_run.finished_at AS last_run_at",
            "last_success_at",
            f"floor({seconds_between('last_success_at', 'as_of')}) AS age_seconds",
            f"{health} AS health",
        )
    )


def volume_anomalies(
    run_log: DataFrame, runs_per_slice: int = _RUNS_PER_SLICE
) -> DataFrame:
    """Return successful runs that fetched less than half or more than twice the median of the previous five.

    The baseline resets each month because the fetch window does.
    """
    partition_columns = [*_SERIES_KEY, "month"]
    runs = run_log.filter("status = 'success'").selectExpr(
        *_SERIES_KEY,
        f"trunc({local_date('started_at')}, 'MONTH') AS month",
        *_RUN_ORDER,
        "records_fetched",
    )
    numbered_runs = add_position(runs, partition_columns, _RUN_ORDER)
    previous_volumes = f"""collect_list(records_fetched) OVER (
        PARTITION BY {", ".join(partition_columns)}, {SLICE_COLUMN} ORDER BY place
        ROWS BETWEEN {_BASELINE_RUNS} PRECEDING AND 1 PRECEDING)"""
    with_baseline = with_columns(
        slice_by_position(
            numbered_runs, "place", runs_per_slice, behind=_BASELINE_RUNS
        ),
        baseline=f"get(sort_array({previous_volumes}), {_BASELINE_RUNS // 2})",
    ).filter(f"place >= {_BASELINE_RUNS} AND {in_own_slice('place', runs_per_slice)}")
    direction = first_true_condition(
        {
            "low": "2 * records_fetched < baseline",
            "high": "records_fetched > 2 * baseline",
        }
    )
    return with_baseline.selectExpr(
        "log_id",
        *_SERIES_KEY,
        "started_at",
        "records_fetched",
        "baseline",
        f"{direction} AS direction",
    ).filter("direction IS NOT NULL")


def _log_end_time(run_log: DataFrame) -> Column:
    return run_log.selectExpr("max(finished_at)").scalar()
