"""Staffing reports: technician assignments to procedures, compared with the time clock.

The feed has only free-text names, so the two sources are joined on a *name key*: a name normalized for case,
accents and whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftledger.analytics.caseload import add_timings
from shiftledger.functions.clock import wall_timestamp
from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.functions.text import name_key
from shiftledger.operators.intervals import (
    merge_intervals,
    find_cross_location_overlaps,
)
from shiftledger.operators.lookup import join_lookup
from shiftledger.rules import TECHNICIAN_SLOTS
from shiftledger.schemas import PROCEDURE_KEY
from shiftledger.scratch import checkpoint

NAME_JOIN_KEYS = ["company_id", "name_key"]


def add_technician_name_key(technicians: DataFrame) -> DataFrame:
    """Add each technician's `name_key`."""
    return with_columns(technicians, name_key=name_key("technician_name"))


def add_slot_keys(procedures: DataFrame) -> DataFrame:
    """Add `slot_keys`, the name keys of the eight technician slots in order, null where a slot is empty."""
    key_exprs = ", ".join(
        f"if({slot} != '', {name_key(slot)}, NULL)" for slot in TECHNICIAN_SLOTS
    )
    return with_columns(procedures, slot_keys=f"array({key_exprs})")


def unpivot_slots(procedures: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot technician slots to one row per procedure and distinct name key, keeping its first slot and `columns`."""
    slot_name = f"elt(place + 1, {', '.join(TECHNICIAN_SLOTS)})"
    return (
        add_slot_keys(procedures)
        .selectExpr("*", "posexplode(slot_keys) AS (place, name_key)")
        .filter("name_key != '' AND array_position(slot_keys, name_key) = place + 1")
        .selectExpr(
            *PROCEDURE_KEY,
            "name_key",
            "place + 1 AS slot_no",
            f"{slot_name} AS slot_name",
            *columns,
        )
    )


def assignments(procedures: DataFrame, technicians: DataFrame) -> DataFrame:
    """Resolve each name on a procedure to a `technician_id`, or null if there is no match.

    When technicians share a name key, an exact match on the slot's spelling is preferred, then the lowest id.
    """
    by_name_key = (
        add_technician_name_key(technicians)
        .groupBy(*NAME_JOIN_KEYS)
        .agg(*named_columns(least_id="min(technician_id)"))
    )
    by_exact_name = technicians.groupBy(
        "company_id", *named_columns(slot_name="technician_name")
    ).agg(*named_columns(exact_id="min(technician_id)"))
    joined = join_lookup(unpivot_slots(procedures), by_name_key, NAME_JOIN_KEYS)
    return join_lookup(joined, by_exact_name, ["company_id", "slot_name"]).selectExpr(
        *PROCEDURE_KEY,
        "name_key",
        "slot_no",
        "slot_name",
        "coalesce(exact_id, least_id) AS technician_id",
    )


def workload(procedures: DataFrame) -> DataFrame:
    """Aggregate procedure counts and busy minutes per name key and month. Busy minutes count overlapping time once."""
    group_cols = [*NAME_JOIN_KEYS, "month_start"]
    with_month = with_columns(
        procedures.filter("procedure_date IS NOT NULL"),
        month_start="trunc(procedure_date, 'MONTH')",
    )
    assigned = checkpoint(
        unpivot_slots(
            add_timings(with_month),
            ["month_start", "hospital_name", "start_min", "end_min"],
        )
    )
    counts = assigned.groupBy(*group_cols).agg(
        *named_columns(
            n_procedures="count(*)",
            n_as_first="count_if(slot_no = 1)",
            n_hospitals="count(DISTINCT nullif(hospital_name, ''))",
            procedure_min="coalesce(sum(end_min - start_min), 0)",
        )
    )
    # Keep the longest interval per start minute to bound each window partition by the minutes in a month.
    intervals = (
        assigned.filter("end_min IS NOT NULL")
        .groupBy(*group_cols, "start_min")
        .agg(*named_columns(end_min="max(end_min)"))
    )
    busy_minutes = (
        merge_intervals(intervals, group_cols, "start_min", "end_min")
        .groupBy(*group_cols)
        .agg(*named_columns(busy_min="sum(end_min - start_min)"))
    )
    return with_columns(
        counts.join(busy_minutes, group_cols, "left"), busy_min="coalesce(busy_min, 0)"
    )


def assignments_without_presence(
    procedures: DataFrame, technicians: DataFrame, presence: DataFrame
) -> DataFrame:
    """Find assignments where the time clock shows no matching technician present on the shift date, with the reason."""
    keyed_technicians = add_technician_name_key(technicians)
    # Force a sort-merge join: presence compresses so well that Spark would underestimate its size and broadcast it.
    daily_presence = (
        presence.selectExpr("technician_id", "work_date AS shift_date", "status")
        .join(keyed_technicians.hint("merge"), "technician_id")
        .groupBy(*NAME_JOIN_KEYS, "shift_date")
        .agg(
            *named_columns(
                was_present="bool_or(status = 'presente')", least_status="min(status)"
            )
        )
    )
    known_names = keyed_technicians.selectExpr(
        *NAME_JOIN_KEYS, "true AS is_known"
    ).distinct()
    reason = "if(is_known, coalesce(least_status, 'no_record'), 'unknown_technician') AS reason"
    assigned = unpivot_slots(
        add_timings(procedures.filter("procedure_date IS NOT NULL")), ["shift_date"]
    )
    absent = join_lookup(
        assigned, daily_presence, [*NAME_JOIN_KEYS, "shift_date"]
    ).filter("was_present IS NOT TRUE")
    return join_lookup(absent, known_names, NAME_JOIN_KEYS).selectExpr(
        *PROCEDURE_KEY, "name_key", "slot_name", "shift_date", reason
    )


def shift_staffing(procedures: DataFrame, presence: DataFrame) -> DataFrame:
    """Compare procedure counts with present and absent technicians per tenant, date and shift."""

    def build_group_cols(date_col: str, shift_col: str) -> list:
        return [
            "company_id",
            *named_columns(
                work_date=date_col,
                shift=f"if({shift_col} IN ('dia', 'noite'), {shift_col}, 'other')",
            ),
        ]

    demand = (
        add_timings(procedures.filter("procedure_date IS NOT NULL"))
        .groupBy(*build_group_cols("shift_date", "work_shift"))
        .agg(*named_columns(n_procedures="count(*)", n_started="count(start_min)"))
    )
    staff = (
        presence.groupBy(*build_group_cols("work_date", "shift"), "technician_id")
        .agg(
            *named_columns(
                present="bool_or(status = 'presente')",
                missing="bool_or(status = 'falta')",
            )
        )
        .groupBy("company_id", "work_date", "shift")
        .agg(
            *named_columns(n_present="count_if(present)", n_missing="count_if(missing)")
        )
    )
    joined = demand.join(staff, ["company_id", "work_date", "shift"], "full").fillna(0)
    return with_columns(
        joined, started_per_technician="try_divide(n_started, n_present)"
    )


def daily_activity(
    procedures: DataFrame, presence: DataFrame, previous_procedures: DataFrame
) -> DataFrame:
    """Aggregate total procedures, procedures new since `previous_procedures`, and attendance per tenant and date."""
    existing_keys = previous_procedures.selectExpr(*PROCEDURE_KEY, "true AS was_known")
    demand = (
        procedures.filter("procedure_date IS NOT NULL")
        .join(existing_keys, PROCEDURE_KEY, "left")
        .groupBy("company_id", *named_columns(work_date="procedure_date"))
        .agg(
            *named_columns(
                n_procedures="count(*)", n_new_procedures="count_if(was_known IS NULL)"
            )
        )
    )
    staff = presence.groupBy("company_id", "work_date").agg(
        *named_columns(
            n_present="count(DISTINCT if(status = 'presente', technician_id, NULL))",
            worked_min="sum(horas_trabalhadas_min)",
            overtime_min="sum(extra_min)",
        )
    )
    return demand.join(staff, ["company_id", "work_date"], "full").fillna(0)


def double_bookings(procedures: DataFrame) -> DataFrame:
    """Find pairs of overlapping procedures at different hospitals that are assigned to the same name key."""
    valid_procedures = add_timings(procedures.filter("hospital_name != ''")).filter(
        "end_min > start_min"
    )
    assigned = unpivot_slots(
        valid_procedures, ["hospital_name", "start_min", "end_min"]
    ).drop("slot_no", "slot_name")
    return find_cross_location_overlaps(
        checkpoint(assigned), NAME_JOIN_KEYS, "hospital_name", "external_id"
    ).selectExpr(
        *NAME_JOIN_KEYS,
        "first_id",
        "second_id",
        f"{wall_timestamp('overlap_start')} AS overlap_start",
        "overlap_end - overlap_start AS overlap_min",
    )
