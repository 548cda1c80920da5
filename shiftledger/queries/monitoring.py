"""Sync health monitoring queries over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import sync_health
from shiftledger.plans.warehouse import read_current


def sync_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, failures, volumes, dropped records and run time by tenant, source and day."""
    return sync_health.daily_health(read_current(spark, data_dir, "import_logs"))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syncs that did not start by the previous run's `expected_next_run`."""
    return sync_health.missed_runs(read_current(spark, data_dir, "import_logs"))


def sync_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into outages, each with its first error and recovery time."""
    return sync_health.outages(read_current(spark, data_dir, "import_logs"))


def tenant_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tenant's data freshness and the health of each of its syncs."""
    run_log = read_current(spark, data_dir, "import_logs")
    return sync_health.freshness(run_log, read_current(spark, data_dir, "companies"))


def fetch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that fetched far fewer or far more records than the preceding runs."""
    return sync_health.volume_anomalies(read_current(spark, data_dir, "import_logs"))
