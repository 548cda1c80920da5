"""Predict the risk that a technician misses a scheduled shift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.models.linear import LinearModel, fit, log_odds, smoothed_rate
from shiftledger.schemas import PRESENCE_KEY
from shiftledger.scratch import checkpoint

# Smoothing priors: the miss rate assumed for a tenant without history, then the number of shifts at which a
# tenant's or a technician's observed rate has the same weight as its prior.
_PRIOR_MISS_RATE = "0.05D"
_PRIOR_TENANT_SHIFTS = 200
_PRIOR_OWN_SHIFTS = 8


def predict_missed_shift(presence: DataFrame, cutoff: date) -> DataFrame:
    """Return the `risk` of each shift on or after `cutoff`, using a logistic regression trained on earlier shifts.

    Features use only the weekday and the technician's and tenant's attendance up to the previous day,
    which prevents target leakage.
    """
    shifts = presence.filter("status IN ('presente', 'falta')").selectExpr(
        *PRESENCE_KEY, "company_id", "status = 'falta' AS was_missed"
    )
    tenant_rate = smoothed_rate(
        "tenant_missed", "tenant_shifts", _PRIOR_MISS_RATE, _PRIOR_TENANT_SHIFTS
    )
    technician_rate = smoothed_rate(
        "own_missed", "own_shifts", tenant_rate, _PRIOR_OWN_SHIFTS
    )
    features = {
        "own_odds": f"round({log_odds(technician_rate)}, 2)",
        "missed_last": "int(missed_last IS TRUE)",
        "is_weekend": "int(weekday(work_date) >= 5)",
    }
    features_df = checkpoint(
        _add_attendance_history(shifts).select(
            *PRESENCE_KEY, "was_missed", *named_columns(**features)
        )
    )
    training_df = features_df.filter(f"work_date < DATE '{cutoff}'")
    model = fit(
        training_df,
        list(features),
        "was_missed",
        "binomial",
        LinearModel(0.0, {"own_odds": 1.0}),
    )
    return features_df.filter(f"work_date >= DATE '{cutoff}'").selectExpr(
        *PRESENCE_KEY, "was_missed", f"{model.probability()} AS risk"
    )


def _add_attendance_history(shifts: DataFrame) -> DataFrame:
    """Add running counts of scheduled and missed shifts per technician and tenant, excluding the current date."""

    def prior_dates_window(key: str) -> str:
        return f"OVER (PARTITION BY {key} ORDER BY work_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    technician_window = prior_dates_window("technician_id")
    tenant_window = prior_dates_window("company_id")
    tenant_history = (
        shifts.groupBy("company_id", "work_date")
        .agg(*named_columns(n_shifts="count(*)", n_missed="count_if(was_missed)"))
        .selectExpr(
            "company_id",
            "work_date",
            f"sum(n_shifts) {tenant_window} AS tenant_shifts",
            f"sum(n_missed) {tenant_window} AS tenant_missed",
        )
    )
    return with_columns(
        shifts,
        own_shifts=f"count(*) {technician_window}",
        own_missed=f"count_if(was_missed) {technician_window}",
        missed_last=f"(max(struct(work_date, was_missed)) {technician_window}).was_missed",
    ).join(tenant_history, ["company_id", "work_date"])
