"""Operations and staffing queries over the procedure table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import caseload, identities, staffing
from shiftledger.plans.warehouse import read_current
from shiftledger.schemas import PROCEDURE_KEY


def procedure_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start, end, duration, delay and wait time of each procedure."""
    procedures = read_current(spark, data_dir, "hospital_procedures")
    return caseload.add_timings(procedures).select(*PROCEDURE_KEY, *caseload.TIMINGS)


def hospital_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent procedures per hospital and day."""
    return caseload.peak_load(read_current(spark, data_dir, "hospital_procedures"))


def procedure_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly procedure volume by hospital, payer agreement and type, with subtotals."""
    return caseload.volume_rollup(read_current(spark, data_dir, "hospital_procedures"))


def patient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's procedures into episodes of care."""
    return caseload.patient_episodes(
        read_current(spark, data_dir, "hospital_procedures")
    )


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per tenant and day over trailing 7-day and 30-day windows."""
    return caseload.active_patients(
        read_current(spark, data_dir, "hospital_procedures")
    )


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the wait time from prescription to procedure start."""
    return caseload.wait_percentiles(
        read_current(spark, data_dir, "hospital_procedures")
    )


def technician_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the names in each procedure's technician slots to the time clock's technician table."""
    procedures = read_current(spark, data_dir, "hospital_procedures")
    return staffing.assignments(
        procedures, read_current(spark, data_dir, "technicians")
    )


def match_technician_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled names in the technician slots to known technicians."""
    procedures = read_current(spark, data_dir, "hospital_procedures")
    return identities.suggest_technicians(
        procedures, read_current(spark, data_dir, "technicians")
    )


def technician_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technician's monthly procedure count and busy time."""
    return staffing.workload(read_current(spark, data_dir, "hospital_procedures"))


def assignments_without_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technicians assigned to a procedure but not recorded as present by the time clock that day."""
    procedures = read_current(spark, data_dir, "hospital_procedures")
    technicians = read_current(spark, data_dir, "technicians")
    presence = read_current(spark, data_dir, "daily_presence")
    return staffing.assignments_without_presence(procedures, technicians, presence)


def shift_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare procedure counts with present and absent technician counts by tenant, day and shift."""
    procedures = read_current(spark, data_dir, "hospital_procedures")
    return staffing.shift_staffing(
        procedures, read_current(spark, data_dir, "daily_presence")
    )


def technician_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technicians with overlapping assignments at two different hospitals."""
    return staffing.double_bookings(
        read_current(spark, data_dir, "hospital_procedures")
    )


def crew_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each tenant's technicians into pools (connected components) that share no procedures."""
    procedures = read_current(spark, data_dir, "hospital_procedures")
    return identities.crew_pools(
        procedures, read_current(spark, data_dir, "technicians")
    )
