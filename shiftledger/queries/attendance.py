"""Payroll and working-time queries over the presence table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import attendance, identities
from shiftledger.plans.warehouse import read_current


def monthly_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each technician's monthly timesheet for payroll."""
    presence = read_current(spark, data_dir, "daily_presence")
    return attendance.monthly_timesheet(
        presence, read_current(spark, data_dir, "technicians")
    )


def absence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate missed shifts and overtime by tenant, month, department and shift, with subtotals."""
    return attendance.absence_rollup(read_current(spark, data_dir, "daily_presence"))


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive absence, leave and vacation days into periods. Days off do not end a period."""
    return attendance.absence_spells(read_current(spark, data_dir, "daily_presence"))


def presence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each technician's daily presence records."""
    return attendance.presence_gaps(read_current(spark, data_dir, "daily_presence"))


def short_rests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts that started less than 11 hours after the technician's previous shift ended."""
    return attendance.short_rests(read_current(spark, data_dir, "daily_presence"))


def rolling_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technician's worked time, overtime and days present over a rolling 7-day window."""
    return attendance.rolling_weekly_totals(
        read_current(spark, data_dir, "daily_presence")
    )


def technician_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify technician rows that refer to the same person under a different spelling or name."""
    technicians = read_current(spark, data_dir, "technicians")
    return identities.technician_identities(
        technicians, read_current(spark, data_dir, "daily_presence")
    )
