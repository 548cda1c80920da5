"""Predict the duration of booked procedures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shiftledger.analytics.caseload import add_timings
from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.operators.lookup import join_lookup
from shiftledger.schemas import PROCEDURE_KEY
from shiftledger.scratch import materialize

# (grouping columns, prior weight) pairs, from coarsest to finest. The prior weight is the sample size at
# which a group's median has the same weight as the estimate from the coarser groups.
PEER_GROUPS = (
    (("procedure_type",), 0.2),
    (("procedure_type", "classification"), 2),
    (("procedure_type", "classification", "company_id", "hospital_name"), 60),
)

# Typical session length, used as a fallback when there is no history.
_DEFAULT_DURATION_MIN = 240


def predict_duration(procedures: DataFrame, cutoff: date) -> DataFrame:
    """Return `predicted_min` for each procedure on or after `cutoff`, trained on those completed before it.

    The estimate is a blend of medians, which minimise absolute error and are robust to mistyped times. A
    duration has only 1,440 possible values, so a small histogram gives the exact median for a group of any size.
    """
    with_durations = with_columns(
        add_timings(procedures),
        actual_min="if(status = 'Realizado', duration_min, NULL)",
    )
    history = with_durations.filter(
        f"procedure_date < DATE '{cutoff}' AND actual_min IS NOT NULL"
    )
    histograms = materialize(history.groupBy(*PEER_GROUPS[-1][0], "actual_min").count())
    median = "percentile(actual_min, 0.5, count)"
    global_median = histograms.selectExpr(
        f"coalesce({median}, {_DEFAULT_DURATION_MIN})"
    )

    # Estimate per finest group so procedures are joined only once, and never on the low-cardinality type alone.
    bookings = with_columns(
        with_durations.filter(f"procedure_date >= DATE '{cutoff}'"),
        peers=_group_key(PEER_GROUPS[-1][0]),
    )
    estimates = (
        bookings.select(*PEER_GROUPS[-1][0])
        .distinct()
        .withColumn("predicted_min", global_median.scalar())
    )
    for columns, prior_weight in PEER_GROUPS:
        medians = histograms.groupBy(*named_columns(peers=_group_key(columns))).agg(
            *named_columns(median=median, n_peers="sum(count)")
        )
        joined = join_lookup(
            with_columns(estimates, peers=_group_key(columns)), medians, ["peers"]
        )
        weighted_average = f"(n_peers * median + {prior_weight}D * predicted_min) / (n_peers + {prior_weight}D)"
        estimates = with_columns(
            joined, predicted_min=f"coalesce({weighted_average}, predicted_min)"
        ).drop("median", "n_peers")
    predictions = join_lookup(
        bookings, estimates.select("peers", "predicted_min"), ["peers"]
    )
    return predictions.select(*PROCEDURE_KEY, "actual_min", "predicted_min")


def _group_key(columns: Sequence[str]) -> str:
    """Return SQL for a null-safe composite join key: an array of the column values."""
    return f"array({', '.join(columns)})"
