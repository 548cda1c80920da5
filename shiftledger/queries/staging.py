"""Change detection, history and profiling queries over the staged feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import feed_history, feed_profile, latest_run
from shiftledger.operators.staging import drop_repeated_records
from shiftledger.plans.warehouse import read_current
from shiftledger.queries.inputs import read_staging
from shiftledger.scratch import new_scratch_path
from shiftledger.sources.tables import write_table


def dedupe_staged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the last valid record per procedure and run, with a sequence number across runs."""
    return feed_history.number_observations(read_staging(spark, data_dir))


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the procedures in each tenant's latest run as new, changed or unchanged. Writes nothing."""
    return latest_run.preview_changes(*_read_staged_and_stored(spark, data_dir))


def latest_run_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged, duplicate and invalid records in each tenant's latest run."""
    return latest_run.count_changes(*_read_staged_and_stored(spark, data_dir))


def merge_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the procedure table after merging only each tenant's latest run."""
    return latest_run.preview_table(*_read_staged_and_stored(spark, data_dir))


def procedure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of all staged procedure versions with their validity intervals."""
    history = feed_history.version_history(read_staging(spark, data_dir))
    return write_table(history, new_scratch_path(spark, "procedure_history"))


def missed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source updates that are never applied to the table because no fingerprinted field changed."""
    return feed_history.missed_edits(*_read_staged_and_stored(spark, data_dir))


def vanished_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored procedure rows that the source no longer returns."""
    return latest_run.vanished_procedures(*_read_staged_and_stored(spark, data_dir))


def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a new staging table with consecutive duplicate records removed."""
    return write_table(
        drop_repeated_records(read_staging(spark, data_dir)),
        new_scratch_path(spark, "staged_records"),
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types observed in each tenant's feed."""
    return feed_profile.schema_drift(read_staging(spark, data_dir))


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's changes between runs and how many of them the fingerprint does not detect."""
    return feed_history.field_change_counts(read_staging(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and elapsed time of each procedure status transition."""
    return feed_history.status_transitions(read_staging(spark, data_dir))


def daily_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's procedures by status as of the end of each day."""
    return feed_history.daily_status_snapshots(read_staging(spark, data_dir))


def late_entry_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag in days between a new procedure's date and its first appearance in the feed."""
    return feed_history.late_entry_lags(*_read_staged_and_stored(spark, data_dir))


def approx_staging_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct staged records, per tenant and in total."""
    return feed_profile.staging_redundancy(
        read_current(spark, data_dir, "staged_records")
    )


def _read_staged_and_stored(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_staging(spark, data_dir), read_current(
        spark, data_dir, "hospital_procedures"
    )
