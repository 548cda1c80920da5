"""Predictions for planning, from models trained on the rows before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.models import demand, duration, missed_shift, punch_habits, suspension
from shiftledger.plans.warehouse import read_current


def predict_suspension(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 19)
) -> DataFrame:
    """Predict the suspension risk of each procedure on or after `cutoff`."""
    return suspension.predict_suspension(
        read_current(spark, data_dir, "hospital_procedures"), cutoff
    )


def predict_procedure_duration(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 19)
) -> DataFrame:
    """Predict the duration in minutes of each procedure on or after `cutoff`."""
    return duration.predict_duration(
        read_current(spark, data_dir, "hospital_procedures"), cutoff
    )


def predict_missed_shift(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 19)
) -> DataFrame:
    """Predict the no-show risk of each shift scheduled on or after `cutoff`."""
    return missed_shift.predict_missed_shift(
        read_current(spark, data_dir, "daily_presence"), cutoff
    )


def forecast_procedure_demand(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 4)
) -> DataFrame:
    """Forecast each hospital's procedure counts for the seven days starting at `cutoff`."""
    return demand.forecast_demand(
        read_current(spark, data_dir, "hospital_procedures"), cutoff
    )


def unusual_punch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with anomalous clock times or overtime for each technician, ranked for payroll review."""
    return punch_habits.detect_unusual_days(
        read_current(spark, data_dir, "daily_presence")
    )
