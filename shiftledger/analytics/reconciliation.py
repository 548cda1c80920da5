"""Reconcile the output tables against the run log, per tenant. Run these checks after a recovery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shiftledger.functions.sql import named_columns
from shiftledger.schemas import PROCEDURE_KEY


def procedure_totals(
    procedures: DataFrame,
    baseline: DataFrame,
    staging: DataFrame,
    quarantine: DataFrame,
    log: DataFrame,
) -> DataFrame:
    """Count rows in each procedure sync table. `changed_rows` are new or have a different sync hash than in `baseline`."""
    joined = procedures.join(
        baseline.selectExpr(*PROCEDURE_KEY, "struct(sync_hash) AS saved"),
        PROCEDURE_KEY,
        "left",
    )
    return _join_tenant_totals(
        _aggregate_by_tenant(
            joined,
            procedure_rows="count(*)",
            changed_rows="count_if(NOT saved <=> struct(sync_hash))",
        ),
        _aggregate_by_tenant(staging, staged_rows="count(*)"),
        _aggregate_by_tenant(quarantine, rejected_rows="count(*)"),
        _aggregate_log_totals(log),
    )


def presence_totals(
    technicians: DataFrame, presence: DataFrame, log: DataFrame
) -> DataFrame:
    """Count rows in each presence sync table. `orphan_rows` have no matching technician."""
    known_technicians = technicians.selectExpr("technician_id", "true AS is_known")
    return _join_tenant_totals(
        _aggregate_by_tenant(technicians, technician_rows="count(*)"),
        _aggregate_by_tenant(
            presence.join(known_technicians, "technician_id", "left"),
            presence_rows="count(*)",
            orphan_rows="count_if(is_known IS NULL)",
            worked_min="sum(horas_trabalhadas_min)",
        ),
        _aggregate_log_totals(log),
    )


def _aggregate_log_totals(log: DataFrame) -> DataFrame:
    return _aggregate_by_tenant(
        log,
        log_rows="count(*)",
        records_inserted="sum(records_inserted)",
        records_updated="sum(records_updated)",
    )


def _aggregate_by_tenant(df: DataFrame, **agg_exprs: str) -> DataFrame:
    return (
        df.filter("company_id IS NOT NULL")
        .groupBy("company_id")
        .agg(*named_columns(**agg_exprs))
    )


def _join_tenant_totals(*totals: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right, "company_id", "full"), totals
    ).fillna(0)
