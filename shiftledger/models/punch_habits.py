"""Detect days on which a technician's punches deviate from their own baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.clock import (
    MINUTES_PER_DAY,
    clock_offset,
    format_clock,
    parse_stored_clock,
)
from shiftledger.functions.sql import with_columns, with_columns_once, literal
from shiftledger.operators.ordered import add_position
from shiftledger.schemas import PRESENCE_KEY
from shiftledger.scratch import checkpoint

# Lower bound on each metric's spread, in minutes. Without it, a five-minute deviation would be flagged for a
# very punctual technician, as would any overtime for one who usually has none.
MIN_SPREAD = {"entry": 20, "exit": 40, "overtime": 60}

# Quantile of the absolute deviations used as a baseline's spread.
_USUAL_SHARE = 0.8


def detect_unusual_days(
    presence: DataFrame, min_days: int = 5, threshold: float = 4.0
) -> DataFrame:
    """Return worked days whose entry, exit or overtime is at least `threshold` spreads from the technician's baseline.

    A baseline is a median and a spread over at least `min_days` days. Both are robust to rare outliers, while
    frequent overtime widens the spread. Each shift a technician works that often has its own baseline; other
    shifts fall back to their most frequent one. `score` is the largest scaled deviation, `reason` names its
    metric, and `review_rank` ranks each tenant's days by descending score.
    """
    days = with_columns_once(
        presence.filter("status = 'presente'"),
        entry=parse_stored_clock("entrada"),
        exit=parse_stored_clock("saida"),
        overtime="coalesce(extra_min, 0)",
    ).repartition("technician_id")
    days = with_columns(
        days, shift_days="count(*) OVER (PARTITION BY technician_id, shift)"
    )
    main_shift = (
        "(max(struct(shift_days, shift)) OVER (PARTITION BY technician_id)).shift"
    )
    days = _add_baselines(
        with_columns(days, habit=f"if(shift_days >= {min_days}, shift, {main_shift})")
    )

    deviation_scores = ", ".join(
        f"""struct(abs({name}_departure) / greatest({name}_spread, {min_spread}) AS score,
            {literal(name)} AS reason)"""
        for name, min_spread in MIN_SPREAD.items()
    )
    anomalies = checkpoint(
        with_columns(days, largest=f"greatest({deviation_scores})")
        .filter(f"n_usual_days >= {min_days} AND largest.score >= {threshold}")
        .selectExpr(
            "company_id",
            *PRESENCE_KEY,
            "entrada",
            "saida",
            "extra_min",
            f"{format_clock('usual_entry')} AS usual_entrada",
            f"{format_clock('usual_exit')} AS usual_saida",
            "usual_overtime AS usual_extra_min",
            "n_usual_days",
            "largest.reason",
            "round(largest.score, 3) AS score",
        )
    )
    ranked = add_position(
        with_columns(anomalies, calm="-score"), ["company_id"], ["calm", *PRESENCE_KEY]
    )
    return ranked.selectExpr(*anomalies.columns, "place + 1 AS review_rank")


def _add_baselines(days: DataFrame) -> DataFrame:
    """Add each metric's median (`usual_<name>`), the day's deviation (`<name>_departure`) and `<name>_spread`."""
    baseline_window = "OVER (PARTITION BY technician_id, habit)"
    clock_columns = ("entry", "exit")
    # Measure times relative to the most frequent hour, so the median of 23:55 and 00:05 is midnight.
    days = with_columns(
        days,
        n_usual_days=f"count(*) {baseline_window}",
        **{
            f"{name}_hour": f"mode({name} - {name} % 60, true) {baseline_window}"
            for name in clock_columns
        },
    )
    median_times = {
        f"usual_{name}": f"""pmod(
            {name}_hour + bigint(median({clock_offset(f"{name}_hour", name)}) {baseline_window}), {MINUTES_PER_DAY})"""
        for name in clock_columns
    }
    days = with_columns(
        days,
        **median_times,
        usual_overtime=f"bigint(median(overtime) {baseline_window})",
    )
    days = with_columns(
        days,
        **{
            f"{name}_departure": clock_offset(f"usual_{name}", name)
            for name in clock_columns
        },
        overtime_departure="overtime - usual_overtime",
    )
    spreads = {
        name: f"percentile(abs({name}_departure), {_USUAL_SHARE}) {baseline_window}"
        for name in MIN_SPREAD
    }
    return with_columns(
        days, **{f"{name}_spread": spread for name, spread in spreads.items()}
    )
