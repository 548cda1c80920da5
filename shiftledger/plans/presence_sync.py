"""Presence sync: load time-clock workbooks into the technician, daily presence and run log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns
from shiftledger.operators.audit import change_counts
from shiftledger.operators.lookup import join_lookup
from shiftledger.operators.merge import (
    classify_changes,
    keep_last_per_key,
    upsert_dimension,
)
from shiftledger.operators.timecards import attach_report, validate_days, map_presence
from shiftledger.parallel import run_concurrently
from shiftledger.plans.batches import SyncAttempt, Batch, identify_runs
from shiftledger.plans.warehouse import Warehouse
from shiftledger.rules import TIME_CLOCK, TimecardRules
from shiftledger.schemas import PRESENCE_KEY, TECHNICIAN_KEY
from shiftledger.scratch import checkpoint
from shiftledger.sources.landing import LandingZone
from shiftledger.sources.store import OWNER_COLUMN
from shiftledger.sources.workbooks import (
    decode_workbooks,
    get_failed_workbooks,
    get_sheet_rows,
)

_REPORT_DAY_KEY = ["report_id", "nome", "work_date", "shift"]


def sync_presence(
    landing: LandingZone,
    warehouse: Warehouse,
    rules: TimecardRules = TimecardRules(),
    files: DataFrame | None = None,
) -> None:
    """Load unprocessed workbooks from the landing zone into the warehouse, limited to `files` if given.

    Technicians are looked up or created by tenant and exact name. For each technician, date and shift, the
    latest report by `downloaded_at` and then `file_id` wins, even if an older one arrives late. Nothing is
    deleted, and every excluded day row is written to `rejected_days`.

    Files that are missing, unreadable or have an unresolved tenant are logged and skipped. Table read or write
    failures are logged and raised; a retry resumes from the last completed write.
    """
    with SyncAttempt(
        TIME_CLOCK, warehouse.timeclock_runs, warehouse.run_log
    ) as attempt:
        files = landing.timecard_files() if files is None else files
        deliveries = files.selectExpr(
            "file_id AS run_id",
            "company_slug",
            "downloaded_at AS started_at",
            "downloaded_at AS finished_at",
            "string(NULL) AS error_detail",
        )
        runs = identify_runs(deliveries, landing.companies(), TIME_CLOCK)
        for batch in attempt.batches(runs):
            _apply_batch(
                attempt, batch, _decode_batch(batch, files, landing), warehouse, rules
            )


def merge_reports(
    grid: DataFrame,
    reports: DataFrame,
    warehouse: Warehouse,
    label: str,
    rules: TimecardRules = TimecardRules(),
) -> None:
    """Merge decoded reports into the technician and presence tables. Where reports overlap, the latest wins.

    Used by the sync, and also to backfill a warehouse from archived reports.
    """
    if not (warehouse.reported_days.has(label) and warehouse.rejected_days.has(label)):
        validated = checkpoint(attach_report(validate_days(grid, rules), reports))
        run_concurrently(
            grid.sparkSession,
            lambda: _append_reported_days(
                _last_row_per_day(validated), warehouse, label
            ),
            lambda: warehouse.rejected_days.append(
                _find_excluded_rows(validated), label
            ),
        )
    warehouse.presence.upsert(
        warehouse.reported_days.read_appended(label).filter("is_newest"), label
    )


def _decode_batch(batch: Batch, files: DataFrame, landing: LandingZone) -> DataFrame:
    expected_ids = batch.runs.filter("error_detail IS NULL").selectExpr(
        "run_id AS file_id"
    )
    landed_files = batch.narrow(files, "file_id")
    if (
        batch.is_resumed
        and not expected_ids.join(landed_files, "file_id", "left_anti").isEmpty()
    ):
        raise FileNotFoundError(
            f"Batch {batch.label} cannot be finished without the workbooks it began with."
        )
    workbooks = landing.workbooks(
        landed_files.join(expected_ids, "file_id", "left_semi")
    )
    return checkpoint(decode_workbooks(batch.narrow(workbooks, "file_id")))


def _apply_batch(
    attempt: SyncAttempt,
    batch: Batch,
    decoded: DataFrame,
    warehouse: Warehouse,
    rules: TimecardRules,
) -> None:
    decode_errors = (
        get_failed_workbooks(decoded)
        .selectExpr("file_id AS run_id", "problem")
        .distinct()
    )
    attempt.runs = with_columns(
        batch.runs.join(decode_errors, "run_id", "left"),
        error_detail="coalesce(error_detail, problem)",
    )
    reports = batch.runs.selectExpr(
        "run_id AS report_id", "company_id", "started_at AS downloaded_at"
    )
    merge_reports(get_sheet_rows(decoded), reports, warehouse, batch.label, rules)
    reported_days = with_columns(
        warehouse.reported_days.read_appended(batch.label), run_id="written_by"
    )
    attempt.finish(change_counts(reported_days, ["run_id"]))


def _last_row_per_day(validated: DataFrame) -> DataFrame:
    """Deduplicate valid rows by report, name, date and shift, keeping the last. `n_copies` is the row count per key."""
    return keep_last_per_key(
        validated.filter("reject_reason IS NULL"),
        _REPORT_DAY_KEY,
        ["row_no"],
        n_copies="count(*)",
    )


def _find_excluded_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows and the duplicates `superseded_by` a later row of the same report."""
    duplicate_keys = _last_row_per_day(
        validated.select(*_REPORT_DAY_KEY, "row_no", "reject_reason")
    ).filter("n_copies > 1")
    last_rows = duplicate_keys.selectExpr(*_REPORT_DAY_KEY, "row_no AS superseded_by")
    duplicate_rows = join_lookup(
        validated.filter("reject_reason IS NULL"), last_rows, _REPORT_DAY_KEY, "inner"
    )
    superseded = with_columns(
        duplicate_rows.filter("row_no < superseded_by"), reject_reason="'superseded'"
    )
    return superseded.unionByName(
        validated.filter("reject_reason IS NOT NULL"), allowMissingColumns=True
    )


def _append_reported_days(days: DataFrame, warehouse: Warehouse, label: str) -> None:
    days = with_columns(
        days,
        written_at="downloaded_at",
        written_by="report_id",
        **{OWNER_COLUMN: "company_id"},
    )
    technicians = upsert_dimension(
        warehouse.technicians.read(), days, TECHNICIAN_KEY, "technician_id"
    )
    warehouse.technicians.append(technicians.filter("is_new"), label)
    incoming = map_presence(days, warehouse.technicians.read())
    warehouse.reported_days.append(
        _classify(incoming, warehouse.presence.read_near(days)), label
    )


def _classify(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `change_type` and `is_newest`, which is true if no later report, incoming or stored, has the same key."""
    order_columns = ["written_at", "written_by"]
    next_report = f"lead(written_by) OVER (PARTITION BY {', '.join(PRESENCE_KEY)} ORDER BY {', '.join(order_columns)})"
    is_outdated = (
        "struct(written_at, written_by) < struct(stored_written_at, stored_written_by)"
    )
    classified = classify_changes(
        incoming, stored, PRESENCE_KEY, order=order_columns, remember=order_columns
    )
    return with_columns(
        classified, is_newest=f"{next_report} IS NULL AND NOT {is_outdated}"
    )
