"""Input readers and warehouse setup shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.plans.warehouse import Warehouse, open_from_saved, read_current
from shiftledger.scratch import new_scratch_path
from shiftledger.sources.tables import repartition_if_small


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged records, repartitioning small inputs so that parsing uses all cores."""
    return repartition_if_small(
        read_current(spark, data_dir, "staged_records"), "staging_id"
    )


def read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded timecard rows, repartitioning small inputs so that parsing uses all cores."""
    return repartition_if_small(
        read_current(spark, data_dir, "timecard_rows"), "report_id", "row_no"
    )


def procedure_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the saved procedure table, if it exists."""
    return open_from_saved(
        spark, new_scratch_path(spark, "warehouse"), data_dir, ["hospital_procedures"]
    )


def presence_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the saved technician and presence tables, if they exist."""
    return open_from_saved(
        spark,
        new_scratch_path(spark, "warehouse"),
        data_dir,
        ["technicians", "daily_presence"],
    )
