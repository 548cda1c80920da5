"""Entity resolution for technician names and records, and clustering of technicians who work together."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.analytics.staffing import (
    NAME_JOIN_KEYS,
    assignments,
    add_technician_name_key,
    unpivot_slots,
)
from shiftledger.functions.sql import named_columns
from shiftledger.operators.components import connected_components
from shiftledger.operators.fuzzy import join_within_two_edits
from shiftledger.operators.lookup import join_lookup
from shiftledger.schemas import PROCEDURE_KEY, TECHNICIANS_SCHEMA
from shiftledger.scratch import checkpoint


def suggest_technicians(procedures: DataFrame, technicians: DataFrame) -> DataFrame:
    """Suggest the closest technician within edit distance 2, if any, for each unmatched name on a procedure."""
    known_names = (
        add_technician_name_key(technicians)
        .groupBy(*NAME_JOIN_KEYS)
        .agg(
            *named_columns(
                technician_id="min(technician_id)",
                technician_name="min_by(technician_name, technician_id)",
            )
        )
    )
    assigned_names = (
        unpivot_slots(procedures)
        .groupBy(*NAME_JOIN_KEYS)
        .agg(*named_columns(n_assignments="count(*)"))
    )
    unmatched_names = checkpoint(
        assigned_names.join(known_names, NAME_JOIN_KEYS, "left_anti")
    )
    best_matches = (
        join_within_two_edits(unmatched_names, known_names, ["company_id"], "name_key")
        .join(
            known_names.withColumnRenamed("name_key", "near_name_key"),
            ["company_id", "near_name_key"],
        )
        .groupBy(*NAME_JOIN_KEYS)
        .agg(
            *named_columns(
                best="min(struct(edit_distance, technician_id, technician_name))"
            )
        )
    )
    return unmatched_names.join(best_matches, NAME_JOIN_KEYS, "left").selectExpr(
        *NAME_JOIN_KEYS,
        "n_assignments",
        "best.technician_id",
        "best.technician_name",
        "best.edit_distance",
    )


def technician_identities(technicians: DataFrame, presence: DataFrame) -> DataFrame:
    """Group each tenant's technician rows into connected components linked by name key or employee number."""
    names = add_technician_name_key(technicians).selectExpr(
        "company_id", "technician_id", "'name' AS kind", "name_key AS mark"
    )
    employee_numbers = (
        presence.selectExpr("technician_id", "'number' AS kind", "matricula AS mark")
        .distinct()
        .join(technicians.select("technician_id", "company_id"), "technician_id")
    )
    identifiers = names.unionByName(employee_numbers).filter("mark != ''")
    # Linking each technician to the lowest id sharing an identifier yields the same components as linking all pairs.
    join_keys = ["company_id", "kind", "mark"]
    min_ids = identifiers.groupBy(*join_keys).agg(
        *named_columns(a="min(technician_id)")
    )
    edges = join_lookup(identifiers, min_ids, join_keys).selectExpr(
        "company_id", "a", "technician_id AS b"
    )
    return connected_components(technicians, edges, "technician_id").selectExpr(
        *TECHNICIANS_SCHEMA,
        "component_id AS identity_id",
        "component_size AS identity_size",
    )


def crew_pools(procedures: DataFrame, technicians: DataFrame) -> DataFrame:
    """Group each tenant's technicians into connected components linked by shared procedures, and count their partners."""
    crews = (
        assignments(procedures, technicians)
        .filter("technician_id IS NOT NULL")
        .groupBy(*PROCEDURE_KEY)
        .agg(*named_columns(crew="collect_list(technician_id)"))
    )
    # A procedure has eight slots, so each crew explodes to at most 28 pairs.
    edges = checkpoint(
        crews.selectExpr("company_id", "crew", "explode(crew) AS a")
        .selectExpr("company_id", "a", "explode(crew) AS b")
        .filter("a < b")
        .distinct()
    )
    partner_counts = (
        edges.selectExpr("explode(array(a, b)) AS technician_id")
        .groupBy("technician_id")
        .count()
    )
    return (
        connected_components(
            technicians.select("technician_id", "company_id"), edges, "technician_id"
        )
        .join(partner_counts, "technician_id", "left")
        .selectExpr(
            "technician_id",
            "company_id",
            "component_id AS pool_id",
            "component_size AS pool_size",
            "coalesce(count, 0) AS n_partners",
        )
    )
