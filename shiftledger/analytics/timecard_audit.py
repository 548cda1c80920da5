"""Data quality checks for the time-clock reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from shiftledger.functions.clock import clock_span
from shiftledger.functions.sql import (
    with_columns,
    first_true_condition,
    literal,
    named_columns,
)
from shiftledger.operators.lookup import join_lookup
from shiftledger.operators.merge import keep_last_per_key
from shiftledger.operators.punches import PUNCH_CELLS, add_worked_minutes
from shiftledger.operators.timecards import attach_report, map_presence, parse_timecards
from shiftledger.rules import TimecardRules
from shiftledger.schemas import PRESENCE_KEY
from shiftledger.scratch import checkpoint

_CORRECTABLE_COLUMNS = ["status", "entrada", "saida", "extra_min", "shift"]
_MANUAL_ENTRY_COLUMNS = ["status", "entrada", "saida"]
_PUNCH_PAIRS = [("in1", "out1"), ("in2", "out2"), ("in3", "out3")]


def corrections(
    grid: DataFrame, reports: DataFrame, rules: TimecardRules = TimecardRules()
) -> DataFrame:
    """Return one row per field that changed since the previous report covering the same technician and work date."""
    day_rows = parse_timecards(grid, rules).select(
        "report_id", "nome", "work_date", "row_no", *_CORRECTABLE_COLUMNS
    )
    latest_rows = keep_last_per_key(
        day_rows, ["report_id", "nome", "work_date"], ["row_no"]
    )
    previous_values = f"""lag(struct(report_id, {", ".join(_CORRECTABLE_COLUMNS)}))
        OVER (PARTITION BY company_id, nome, work_date ORDER BY downloaded_at, report_id)"""
    change_structs = ", ".join(
        f"struct({literal(name)} AS field_name, string(before.{name}) AS old_value, string({name}) AS new_value)"
        for name in _CORRECTABLE_COLUMNS
    )
    return (
        with_columns(attach_report(latest_rows, reports), before=previous_values)
        .filter("before IS NOT NULL")
        .selectExpr(
            "*",
            "before.report_id AS previous_report_id",
            f"inline(array({change_structs}))",
        )
        .filter("NOT old_value <=> new_value")
        .select(
            "report_id",
            "nome",
            "work_date",
            "field_name",
            "company_id",
            "previous_report_id",
            "old_value",
            "new_value",
        )
    )


def punch_minutes(grid: DataFrame, rules: TimecardRules = TimecardRules()) -> DataFrame:
    """Compute worked minutes three ways: as stored, with overnight wraparound, and from the actual punch pairs."""
    value_columns = [
        "work_date",
        "status",
        "horas_trabalhadas_min",
        "last_exit",
        *PUNCH_CELLS,
    ]
    present_rows = parse_timecards(grid, rules, value_columns).filter(
        "status = 'presente'"
    )
    durations = [
        clock_span(clock_in, clock_out) for clock_in, clock_out in _PUNCH_PAIRS
    ]
    total_minutes = " + ".join(f"coalesce({duration}, 0)" for duration in durations)
    open_pairs = " + ".join(
        f"int(({clock_in} IS NULL) != ({clock_out} IS NULL))"
        for clock_in, clock_out in _PUNCH_PAIRS
    )
    return add_worked_minutes(
        present_rows, replace(rules, wrap_overnight=True), "wrapped_min"
    ).selectExpr(
        "report_id",
        "row_no",
        "nome",
        "work_date",
        "horas_trabalhadas_min",
        "wrapped_min",
        f"if(coalesce({', '.join(durations)}) IS NOT NULL, {total_minutes}, NULL) AS punched_min",
        f"{open_pairs} AS open_pairs",
    )


def parser_differences(
    grid: DataFrame, rules: TimecardRules = TimecardRules()
) -> DataFrame:
    """Return the day rows where current and legacy header detection give different results.

    `difference` is `gained` if only the current parser returns the row, `lost` if only the legacy parser
    does, and `reassigned` if they assign it to different headers.
    """
    current, legacy = (
        parse_timecards(
            grid, replace(rules, legacy_headers=is_legacy), ["work_date"]
        ).selectExpr(
            "report_id",
            "row_no",
            "work_date",
            f"struct(nome, matricula, departamento) AS {alias}",
        )
        for alias, is_legacy in (("current", False), ("legacy", True))
    )
    difference = first_true_condition(
        {"gained": "legacy IS NULL", "lost": "current IS NULL", "reassigned": "true"}
    )
    return (
        current.join(legacy, ["report_id", "row_no", "work_date"], "full")
        .filter("NOT current <=> legacy")
        .selectExpr(
            "report_id",
            "row_no",
            "work_date",
            f"{difference} AS difference",
            "current.*",
            *(
                f"legacy.{field} AS legacy_{field}"
                for field in ("nome", "matricula", "departamento")
            ),
        )
    )


def overwritten_manual_entries(
    grid: DataFrame,
    reports: DataFrame,
    technicians: DataFrame,
    presence: DataFrame,
    rules: TimecardRules = TimecardRules(),
) -> DataFrame:
    """Return the manual entries whose status or times would change if the reports were merged."""
    day_rows = map_presence(
        attach_report(parse_timecards(grid, rules), reports), technicians
    ).drop("registered_by")
    manual_rows = presence.filter("fonte = 'manual'").selectExpr(
        *PRESENCE_KEY,
        "registered_by",
        *(f"{name} AS manual_{name}" for name in _MANUAL_ENTRY_COLUMNS),
    )
    latest_rows = keep_last_per_key(
        day_rows.join(manual_rows, PRESENCE_KEY),
        PRESENCE_KEY,
        ["downloaded_at", "report_id", "row_no"],
    )
    has_changes = " OR ".join(
        f"NOT {name} <=> manual_{name}" for name in _MANUAL_ENTRY_COLUMNS
    )
    return latest_rows.filter(has_changes).select(
        *manual_rows.columns, "report_id", *_MANUAL_ENTRY_COLUMNS
    )


def name_collisions(
    grid: DataFrame, reports: DataFrame, rules: TimecardRules = TimecardRules()
) -> DataFrame:
    """Return names that map to multiple employee numbers within a single report.

    Technicians are keyed by name, so these employees are stored as one and overwrite each other's day rows.
    """
    report_name_key = ["report_id", "nome"]
    company_name_key = ["company_id", "nome"]
    is_shared_agg = named_columns(is_shared="min(matricula) != max(matricula)")
    with_employee_number = parse_timecards(grid, rules, ["work_date"]).filter(
        "matricula != ''"
    )
    day_rows = checkpoint(
        with_employee_number.select(*report_name_key, "matricula", "work_date", "shift")
    )
    collisions = (
        day_rows.groupBy(*report_name_key).agg(*is_shared_agg).filter("is_shared")
    )
    colliding_rows = checkpoint(
        attach_report(
            join_lookup(day_rows, collisions, report_name_key, "left_semi"), reports
        )
    )

    collision_summary = colliding_rows.groupBy(*company_name_key).agg(
        *named_columns(
            n_reports="count(DISTINCT report_id)",
            matriculas="sort_array(collect_set(matricula))",
        )
    )
    overwrite_counts = (
        colliding_rows.groupBy(*company_name_key, "report_id", "work_date", "shift")
        .agg(*is_shared_agg)
        .groupBy(*company_name_key)
        .agg(
            *named_columns(
                n_overwritten="count(DISTINCT if(is_shared, struct(work_date, shift), NULL))"
            )
        )
    )
    return collision_summary.join(overwrite_counts, company_name_key)
