"""Predict the risk that a booked procedure is suspended."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shiftledger.functions.clock import parse_typed_clock
from shiftledger.functions.sql import named_columns
from shiftledger.models.linear import LinearModel, fit, log_odds, smoothed_rate
from shiftledger.operators.lookup import join_lookup
from shiftledger.schemas import PROCEDURE_KEY
from shiftledger.scratch import checkpoint, materialize

# Categorical features known at booking time and comparable across tenants. Together they form a booking's *profile*.
FACTORS = {
    "kind": "procedure_type",
    "ward": "localization",
    "access": "access_type",
    "acuity": "classification",
    "new_patient": "string(patient_new)",
    "planned_hour": f"string({parse_typed_clock('estimated_start')} DIV 60)",
}

_WAS_SUSPENDED = "CASE WHEN status = 'Suspenso' THEN true WHEN status IN ('Realizado', 'Interrompido') THEN false END"
_PRIOR_BOOKINGS = 30
_PRIOR_SUSPENSIONS = 12


def predict_suspension(procedures: DataFrame, cutoff: date) -> DataFrame:
    """Return the suspension `risk` of each procedure on or after `cutoff`, trained on earlier outcomes.

    Each factor is target-encoded as an offset from the overall log odds of suspension and fed to a logistic
    regression. The odds are then scaled by each hospital's smoothed ratio of observed to expected suspensions.
    """
    hospital_key = ["company_id", "hospital_name"]
    bookings = procedures.selectExpr(
        *PROCEDURE_KEY,
        "hospital_name",
        f"procedure_date < DATE '{cutoff}' AS is_past",
        f"{_WAS_SUSPENDED} AS was_suspended",
        f"array({', '.join(FACTORS.values())}) AS profile",
    ).filter("NOT is_past OR (is_past AND was_suspended IS NOT NULL)")
    history_counts = named_columns(
        booked="count_if(is_past)", suspended="count_if(is_past AND was_suspended)"
    )
    profiles = materialize(
        _add_log_odds_features(
            checkpoint(bookings.groupBy("profile").agg(*history_counts))
        )
    )
    outcomes = profiles.selectExpr(
        "*", "stack(2, true, suspended, false, booked - suspended) AS (outcome, n_rows)"
    )
    model = fit(
        outcomes,
        list(FACTORS),
        "outcome",
        "binomial",
        LinearModel(0.0, {"base_odds": 1.0}),
        weight="n_rows",
    )
    scored = bookings.join(
        profiles.selectExpr("profile", f"{model.probability()} AS usual_risk"),
        "profile",
    )

    # Sum decimals rather than doubles so the result does not depend on row order.
    expected = "double(sum(CAST(usual_risk AS DECIMAL(7, 6))))"
    hospital_ratios = (
        scored.filter("is_past")
        .groupBy(*hospital_key)
        .agg(
            *named_columns(
                ratio=f"(count_if(was_suspended) + {_PRIOR_SUSPENSIONS}) / ({expected} + {_PRIOR_SUSPENSIONS})"
            )
        )
    )
    scaled_risk = "usual_risk * coalesce(ratio, 1)"
    return join_lookup(
        scored.filter("NOT is_past"), hospital_ratios, hospital_key
    ).selectExpr(
        *PROCEDURE_KEY,
        "was_suspended",
        f"{scaled_risk} / ({scaled_risk} + 1 - usual_risk) AS risk",
    )


def _add_log_odds_features(profiles: DataFrame) -> DataFrame:
    """Add the overall log odds as `base_odds`, and one column per factor with its value's log-odds offset."""
    # Wrap each value in a struct to make the join null-safe.
    factor_values = profiles.selectExpr(
        "*", "posexplode(transform(profile, value -> struct(value))) AS (factor, value)"
    )
    value_counts = factor_values.groupBy("factor", "value").agg(
        *named_columns(hits="sum(suspended)", trials="sum(booked)")
    )
    base_rate = profiles.selectExpr(
        smoothed_rate("sum(suspended)", "sum(booked)", "0.5D", 1)
    ).scalar()
    log_odds_offset = f"{log_odds(smoothed_rate('hits', 'trials', 'base_rate', _PRIOR_BOOKINGS))} - {log_odds('base_rate')}"
    return (
        factor_values.join(
            value_counts.withColumn("base_rate", base_rate), ["factor", "value"]
        )
        .groupBy(*profiles.columns)
        .agg(
            *named_columns(
                base_odds=f"max({log_odds('base_rate')})",
                **{
                    name: f"max(if(factor = {index}, {log_odds_offset}, NULL))"
                    for index, name in enumerate(FACTORS)
                },
            )
        )
    )
