"""Sync and repair jobs, each run on a fresh copy of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics.staffing import daily_activity
from shiftledger.functions.sql import literal
from shiftledger.operators.tenants import attach_tenant
from shiftledger.parallel import run_concurrently
from shiftledger.plans import presence_sync, procedure_sync, repairs
from shiftledger.plans.publish import get_published_changes
from shiftledger.plans.sync import run_sync
from shiftledger.plans.warehouse import (
    NAMED_PRESENCE_COLUMNS,
    Warehouse,
    open_from_saved,
    read_current,
)
from shiftledger.queries.inputs import (
    presence_warehouse,
    procedure_warehouse,
    read_grid,
    read_staging,
)
from shiftledger.rules import PROCEDURE_FEED, TIME_CLOCK
from shiftledger.schemas import PRESENCE_KEY, PROCEDURES_SCHEMA, STAGED_RECORDS_SCHEMA
from shiftledger.scratch import new_scratch_path
from shiftledger.sources.landing import LandingZone


def sync_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all landed pulls and return the procedure table."""
    return (
        _run_procedure_sync(spark, data_dir)
        .procedures.read()
        .select(*PROCEDURES_SCHEMA)
    )


def sync_procedures_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the procedure sync and return each pull's log entry: status, record counts and expected next run."""
    return (
        _run_procedure_sync(spark, data_dir)
        .run_log.read()
        .selectExpr(
            "run_id AS pull_id",
            "import_id",
            "company_id",
            "source_name",
            "started_at",
            "finished_at",
            "status",
            "records_fetched",
            "records_inserted",
            "records_updated",
            "records_unchanged",
            "records_duplicates",
            "records_errors",
            "error_detail",
            "expected_next_run",
        )
    )


def sync_procedures_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the procedure sync and return the raw staging rows: all fetched records, including invalid ones."""
    return (
        _run_procedure_sync(spark, data_dir)
        .staging.read()
        .select(*STAGED_RECORDS_SCHEMA)
    )


def procedure_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the procedure sync and return each insert and update with its before and after state."""
    return (
        _run_procedure_sync(spark, data_dir)
        .procedure_changes.read()
        .selectExpr(
            "pull_id",
            "external_id",
            "company_id",
            "changed_at",
            "change_type",
            "old_hash",
            "sync_hash AS new_hash",
            "old_status",
            "status AS new_status",
        )
    )


def sync_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all landed workbooks and return the presence table with technician names."""
    return (
        _run_presence_sync(spark, data_dir)
        .named_presence()
        .select(*NAMED_PRESENCE_COLUMNS)
    )


def sync_presence_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the presence sync and return each workbook's log entry: status and inserted and updated row counts."""
    return (
        _run_presence_sync(spark, data_dir)
        .run_log.read()
        .selectExpr(
            "run_id AS file_id",
            "company_id",
            "source_name",
            "started_at",
            "status",
            "records_fetched",
            "records_inserted",
            "records_updated",
            "records_unchanged",
            "records_duplicates",
            "error_detail",
            "expected_next_run",
        )
    )


def sync_presence_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the presence sync and return the rejected day rows with their tenant and rejection reason."""
    return (
        _run_presence_sync(spark, data_dir)
        .rejected_days.read()
        .withColumnRenamed("report_id", "file_id")
    )


def sync_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both syncs and compare procedure counts with technicians present, per tenant and day."""
    warehouse = run_sync(
        spark, data_dir, new_scratch_path(spark, "warehouse"), saved_folder=data_dir
    )
    saved_procedures = read_current(spark, data_dir, "hospital_procedures")
    return daily_activity(
        warehouse.procedures.read(), warehouse.presence.read(), saved_procedures
    )


def resolve_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company ID of each landed pull and workbook, or the reason it could not be resolved."""
    pulls = read_current(spark, data_dir, "feed_pulls").selectExpr(
        f"{literal(PROCEDURE_FEED)} AS source_name", "pull_id AS run_id", "company_slug"
    )
    files = read_current(spark, data_dir, "timecard_files").selectExpr(
        f"{literal(TIME_CLOCK)} AS source_name", "file_id AS run_id", "company_slug"
    )
    resolved_df = attach_tenant(
        pulls.unionByName(files), read_current(spark, data_dir, "companies")
    )
    return resolved_df.selectExpr(
        "source_name", "run_id", "company_id", "tenant_problem AS problem"
    )


def replay_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the procedure table from its saved snapshot by replaying the records staged since then."""
    warehouse = procedure_warehouse(spark, data_dir)
    repairs.replay_staging(read_staging(spark, data_dir), warehouse, "replay")
    return warehouse.procedures.read().select(*PROCEDURES_SCHEMA)


def rehash_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored fingerprints and report those that were missing, stale or could not be recomputed."""
    return repairs.rehash_procedures(procedure_warehouse(spark, data_dir), "rehash")


def backfill_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the presence table from the decoded report archive and return it with each row's merge outcome."""
    warehouse = presence_warehouse(spark, data_dir)
    grid = read_grid(spark, data_dir)
    reports = read_current(spark, data_dir, "timecard_reports")
    presence_sync.merge_reports(grid, reports, warehouse, "backfill")
    inserts = (
        warehouse.reported_days.read()
        .filter("change_type = 'inserted'")
        .select(*PRESENCE_KEY, "change_type")
    )
    outcome = (
        "coalesce(change_type, if(written_by IS NULL, 'kept', 'updated')) AS outcome"
    )
    return (
        warehouse.named_presence()
        .join(inserts, PRESENCE_KEY, "left")
        .selectExpr(*NAMED_PRESENCE_COLUMNS, outcome)
    )


def purge_stale_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the presence rows whose day was reassigned to the other shift by a later report."""
    warehouse = presence_warehouse(spark, data_dir)
    grid = read_grid(spark, data_dir)
    reports = read_current(spark, data_dir, "timecard_reports")
    repairs.purge_stale_shifts(grid, reports, warehouse, "purge")
    return warehouse.removed_presence.read().select(
        *PRESENCE_KEY, "status", "horas_trabalhadas_min", "report_id"
    )


def publish_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes published by a replay, a rehash and a purge. The purge runs after the presence sync."""
    saved_tables = ["hospital_procedures", "technicians", "daily_presence"]
    warehouse = open_from_saved(
        spark, new_scratch_path(spark, "warehouse"), data_dir, saved_tables
    )

    def repair_procedures() -> None:
        repairs.replay_staging(read_staging(spark, data_dir), warehouse, "replay")
        repairs.rehash_procedures(warehouse, "rehash")

    def repair_presence() -> None:
        presence_sync.sync_presence(LandingZone(spark, data_dir), warehouse)
        grid = read_grid(spark, data_dir)
        reports = read_current(spark, data_dir, "timecard_reports")
        repairs.purge_stale_shifts(grid, reports, warehouse, "purge")

    run_concurrently(spark, repair_procedures, repair_presence)
    return reduce(
        DataFrame.union,
        (
            get_published_changes(warehouse, label)
            for label in ("replay", "rehash", "purge")
        ),
    )


def _run_procedure_sync(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = procedure_warehouse(spark, data_dir)
    procedure_sync.sync_procedures(LandingZone(spark, data_dir), warehouse)
    return warehouse


def _run_presence_sync(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = presence_warehouse(spark, data_dir)
    presence_sync.sync_presence(LandingZone(spark, data_dir), warehouse)
    return warehouse
