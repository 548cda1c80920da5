"""Streaming jobs that monitor the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.functions.dates import local_date
from shiftledger.functions.sql import with_columns, literal, named_columns
from shiftledger.operators.intervals import merge_intervals
from shiftledger.operators.merge import distinct_keys, lookup_existing
from shiftledger.rules import PROCEDURE_FEED
from shiftledger.scratch import checkpoint
from shiftledger.sources.store import KeyedTable
from shiftledger.streaming.runtime import write_batches

RUN_HEALTH = {
    "source_name": "STRING",
    "window_start": "TIMESTAMP",
    "n_runs": "BIGINT",
    "n_failed": "BIGINT",
    "records_fetched": "BIGINT",
    "records_changed": "BIGINT",
}
FEED_UPTIME = {
    "company_id": "STRING",
    "period_start": "TIMESTAMP",
    "period_end": "TIMESTAMP",
    "n_runs": "BIGINT",
}


def open_run_health(spark: SparkSession, path: str) -> KeyedTable:
    """Open the target table of `stream_run_health`."""
    return KeyedTable(
        spark,
        path,
        RUN_HEALTH,
        ["source_name", "window_start"],
        local_date("window_start"),
    )


def open_feed_uptime(spark: SparkSession, path: str) -> KeyedTable:
    """Open the target table of `stream_feed_uptime`."""
    return KeyedTable(
        spark,
        path,
        FEED_UPTIME,
        ["company_id", "period_start"],
        local_date("period_start"),
    )


def stream_run_health(
    run_log_df: DataFrame, health_table: KeyedTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Count runs and failures per source across all tenants, in one-hour windows sliding every 15 minutes.

    Old windows stay open for late data. State grows by 96 rows per source per day, regardless of input volume.
    """
    windowed_df = (
        run_log_df.groupBy(
            "source_name", F.window("finished_at", "60 minutes", "15 minutes")
        )
        .agg(
            *named_columns(
                n_runs="count(*)",
                n_failed="count_if(status != 'success')",
                records_fetched="sum(records_fetched)",
                records_changed="sum(records_inserted + records_updated)",
            )
        )
        .selectExpr("*", "window.start AS window_start")
    )
    return write_batches(
        windowed_df,
        health_table,
        checkpoint_dir,
        lambda df, label: health_table.upsert(checkpoint(df), label),
    ).outputMode("update")


def stream_feed_uptime(
    run_log_df: DataFrame,
    uptime_table: KeyedTable,
    checkpoint_dir: str,
    max_gap_min: int = 120,
) -> DataStreamWriter:
    """Sessionize each tenant's successful feed runs into uptime periods with gaps of at most `max_gap_min` minutes.

    A late run can bridge two periods, so each batch is merged with its tenants' existing periods. Spark's session
    windows would give the same result, but they sort all of a tenant's new runs in a single task.
    """

    def update_periods(batch_df: DataFrame, label: str) -> None:
        # Runs in the same `max_gap_min` time bucket always share a period, so pre-aggregate to bound rows per tenant.
        bucket = f"floor(unix_seconds(finished_at) / {max_gap_min * 60})"
        aggs = named_columns(
            period_start="min(finished_at)",
            period_end="max(finished_at)",
            n_runs="count(*)",
        )
        new_df = checkpoint(
            batch_df.groupBy("company_id", *named_columns(stretch=bucket))
            .agg(*aggs)
            .drop("stretch")
        )
        # Spark estimates a checkpoint's size from the underlying compressed files and would broadcast oversized batches.
        tenants_df = distinct_keys(new_df, ["company_id"]).hint("merge")
        existing_df = lookup_existing(
            uptime_table.read_near(new_df), tenants_df, ["company_id"]
        )
        periods_df = existing_df.unionByName(new_df)
        # Use epoch microseconds: timestamp subtraction follows the session time zone and is affected by DST.
        time_cols = ("period_start", "period_end")
        micros_df = with_columns(
            periods_df, **{name: f"unix_micros({name})" for name in time_cols}
        )
        merged_df = merge_intervals(
            micros_df,
            ["company_id"],
            *time_cols,
            max_gap_min * 60_000_000,
            n_runs="sum(n_runs)",
        )
        merged_df = with_columns(
            merged_df, **{name: f"timestamp_micros({name})" for name in time_cols}
        )
        uptime_table.exchange(
            *_diff_rows(existing_df, merged_df.select(*FEED_UPTIME)), label
        )

    success_df = run_log_df.filter(
        f"source_name = {literal(PROCEDURE_FEED)} AND status = 'success'"
    )
    return write_batches(
        success_df.select("company_id", "finished_at"),
        uptime_table,
        checkpoint_dir,
        update_periods,
    )


def _diff_rows(old_df: DataFrame, new_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows only in `old_df` and the rows only in `new_df`, computed in one pass without a join."""
    union_df = with_columns(old_df, is_new="false").unionByName(
        with_columns(new_df, is_new="true")
    )
    flags_df = union_df.groupBy(*old_df.columns).agg(
        *named_columns(in_old="bool_or(NOT is_new)", in_new="bool_or(is_new)")
    )
    diff_df = checkpoint(flags_df.filter("in_old != in_new"))
    return diff_df.filter("in_old").select(*old_df.columns), diff_df.filter(
        "in_new"
    ).select(*old_df.columns)
