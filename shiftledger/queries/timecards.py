"""Queries for each stage of time-clock report parsing: cells, labels, blocks and day rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import timecard_audit
from shiftledger.functions.sql import named_columns
from shiftledger.operators import timecards
from shiftledger.operators.merge import upsert_dimension
from shiftledger.operators.punches import DAY_VALUES, add_day_values
from shiftledger.plans.warehouse import read_current
from shiftledger.queries.inputs import read_grid
from shiftledger.rules import TimecardRules
from shiftledger.schemas import TECHNICIAN_KEY
from shiftledger.scratch import checkpoint, new_scratch_path
from shiftledger.sources import workbooks
from shiftledger.sources.landing import LandingZone
from shiftledger.sources.tables import write_table


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the workbooks as files, scan them and return their typed cells.

    Unreadable files and their failure reasons are written to a table next to the landing directory.
    """
    base_dir = new_scratch_path(spark, "workbooks")
    downloads = read_current(spark, data_dir, "timecard_files").filter(
        "workbook IS NOT NULL"
    )
    workbooks.land_workbooks(downloads, f"{base_dir}/landed")
    decoded_df = checkpoint(
        workbooks.decode_workbooks(
            workbooks.scan_workbooks(f"{base_dir}/landed", downloads, "X''")
        )
    )
    write_table(workbooks.get_failed_workbooks(decoded_df), f"{base_dir}/unreadable")
    return workbooks.explode_sheet_cells(decoded_df)


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing or corrupt workbook downloads with their failure reasons."""
    landing = LandingZone(spark, data_dir)
    return workbooks.get_failed_workbooks(
        workbooks.decode_workbooks(landing.workbooks(landing.timecard_files()))
    )


def timecard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the names, employee numbers, job titles and departments identified by header labels."""
    return timecards.list_labels(read_current(spark, data_dir, "timecard_rows"))


def timecard_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's employee blocks with their headers."""
    return timecards.list_blocks(read_grid(spark, data_dir))


def timecard_day_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status, clock times, worked minutes and overtime for each dated day row, across all departments."""
    day_rows = add_day_values(read_grid(spark, data_dir)).filter(
        "work_date IS NOT NULL"
    )
    return day_rows.select("report_id", "row_no", *DAY_VALUES).distinct()


def parse_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report into one row per technician and day."""
    return timecards.parse_timecards(read_grid(spark, data_dir))


def parse_timecards_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day rows using the legacy top-down header search."""
    return timecards.parse_timecards(
        read_grid(spark, data_dir), TimecardRules(legacy_headers=True)
    )


def timecard_parser_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day rows that the current header search adds, drops or reassigns compared with the legacy one."""
    return timecard_audit.parser_differences(read_grid(spark, data_dir))


def timecard_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parser's rejected day rows and their rejection reasons to a quarantine table and return it."""
    return write_table(
        timecards.rejected_days(read_grid(spark, data_dir)),
        new_scratch_path(spark, "timecard_quarantine"),
    )


def upsert_technicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reported names into the technician table and return it with each one's count of reported dates."""
    day_rows = timecards.parse_timecards(
        read_grid(spark, data_dir), values=["work_date"]
    )
    date_counts = checkpoint(
        timecards.attach_report(
            day_rows, read_current(spark, data_dir, "timecard_reports")
        )
        .groupBy(*TECHNICIAN_KEY)
        .agg(*named_columns(n_dates="count(DISTINCT work_date)"))
    )
    merged_df = upsert_dimension(
        read_current(spark, data_dir, "technicians"),
        date_counts,
        TECHNICIAN_KEY,
        "technician_id",
    )
    return (
        write_table(merged_df, new_scratch_path(spark, "technicians"))
        .join(date_counts, TECHNICIAN_KEY, "left")
        .selectExpr(
            *TECHNICIAN_KEY,
            "technician_id",
            "is_new",
            "coalesce(n_dates, 0) AS n_dates",
        )
    )


def timecard_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to technicians' day rows between consecutive month-to-date reports."""
    return timecard_audit.corrections(
        read_grid(spark, data_dir), read_current(spark, data_dir, "timecard_reports")
    )


def punch_worked_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worked minutes three ways: by the stored rule, with overnight wrapping and from actual punch pairs."""
    return timecard_audit.punch_minutes(read_grid(spark, data_dir))


def overwritten_manual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered presence rows that the decoded reports would overwrite with different values."""
    tables = ("timecard_rows", "timecard_reports", "technicians", "daily_presence")
    return timecard_audit.overwritten_manual_entries(
        *(read_current(spark, data_dir, name) for name in tables)
    )


def namesake_technicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct employees who share a name and are therefore stored as one technician."""
    return timecard_audit.name_collisions(
        read_grid(spark, data_dir), read_current(spark, data_dir, "timecard_reports")
    )
