"""Jobs that restore or correct the stored tables. To resume a job, call it again with the same label.

Repairs first write to the same change tables as the syncs, so `publish_changes` publishes their changes too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.fields import parse_fields
from shiftledger.functions.sql import (
    with_columns,
    with_columns_once,
    first_true_condition,
    literal,
    named_columns,
)
from shiftledger.operators.merge import keep_last_per_key
from shiftledger.operators.records import (
    add_fingerprint,
    map_procedures,
    validate_procedures,
    split_rejects,
)
from shiftledger.operators.staging import deduplicate_per_run, replay_observations
from shiftledger.operators.timecards import attach_report, parse_timecards
from shiftledger.plans.warehouse import Warehouse
from shiftledger.rules import TIME_CLOCK, FeedRules, TimecardRules
from shiftledger.schemas import PROCEDURE_KEY, STAGED_RECORDS_SCHEMA, TECHNICIAN_KEY
from shiftledger.scratch import checkpoint, working_tables
from shiftledger.sources.store import OWNER_COLUMN
from shiftledger.sources.tables import repartition_if_small


def replay_staging(
    staged: DataFrame, warehouse: Warehouse, label: str, rules: FeedRules = FeedRules()
) -> None:
    """Update the procedure table by replaying the records staged since it was saved, without refetching.

    The winning record for each key is chosen from ids and fingerprints alone. Only those records are fully mapped.
    """
    if not warehouse.procedure_changes.has(label):
        staged = staged.select(*STAGED_RECORDS_SCHEMA)
        validated = validate_procedures(staged, ["external_id", "sync_hash"], rules)
        validated = checkpoint(
            with_columns(
                validated, raw_data="if(reject_reason IS NULL, NULL, raw_data)"
            )
        )
        valid, rejects = split_rejects(validated)
        warehouse.quarantine.append(rejects, label)

        stored = warehouse.procedures.read_near(valid)
        previous_state = stored.selectExpr(
            *PROCEDURE_KEY,
            "sync_hash AS old_hash",
            "status AS old_status",
            "true AS existed",
        )
        changes = replay_observations(deduplicate_per_run(valid), stored).filter(
            "written IS NOT NULL"
        )
        changes = changes.join(previous_state, PROCEDURE_KEY, "left").selectExpr(
            "written.staging_id",
            "old_hash",
            "old_status",
            "if(existed, 'updated', 'inserted') AS change_type",
        )
        with working_tables(staged.sparkSession) as materialize:
            _publish(
                map_procedures(
                    staged.join(materialize(changes), "staging_id"), rules=rules
                ),
                warehouse,
                label,
            )
    warehouse.apply_procedure_changes(label)


def rehash_procedures(
    warehouse: Warehouse, label: str, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Recompute each procedure's fingerprint from its stored raw record, and return the discrepancies found.

    Run this after changing the watched fields, or the next sync reports every procedure as changed. Only the
    partitions with a repaired row are rewritten.
    """
    stored = warehouse.procedures.read(before=label)
    records = repartition_if_small(stored, *PROCEDURE_KEY).withColumnRenamed(
        "sync_hash", "old_hash"
    )
    parsed = parse_fields(records, rules.watched_fields)
    finding_expr = first_true_condition(
        {
            "no_raw_data": "sync_hash IS NULL",
            "missing": "old_hash IS NULL",
            "outdated": "old_hash != sync_hash",
        }
    )
    hashed = add_fingerprint(parsed, rules.watched_fields).select(
        *stored.columns, "old_hash"
    )
    checked = with_columns(
        with_columns_once(hashed, sync_hash="sync_hash"), finding=finding_expr
    )
    findings = checkpoint(
        checked.filter("finding IS NOT NULL").select(
            *stored.columns, "finding", "old_hash"
        )
    )
    repaired = with_columns(
        findings.filter("sync_hash IS NOT NULL"),
        old_status="status",
        change_type="'updated'",
    )
    _publish(repaired, warehouse, label, pull_id="written_by")
    warehouse.apply_procedure_changes(label)
    return findings.selectExpr(
        *PROCEDURE_KEY, "finding", "old_hash", "sync_hash AS new_hash"
    )


def purge_stale_shifts(
    grid: DataFrame,
    reports: DataFrame,
    warehouse: Warehouse,
    label: str,
    rules: TimecardRules = TimecardRules(),
) -> None:
    """Move time-clock rows to `removed_presence` if their shift is absent from the latest report for that day.

    The shift is part of the key, so a correction that changes it leaves a stale row. Manual rows, days that
    no report covers, and rows from a workbook downloaded after that latest report are always retained.
    """
    reported_shifts = (
        parse_timecards(grid, rules, ["work_date"])
        .groupBy("report_id", "nome", "work_date")
        .agg(
            *named_columns(
                has_dia="bool_or(shift = 'dia')", has_noite="bool_or(shift = 'noite')"
            )
        )
    )
    latest_shifts = keep_last_per_key(
        attach_report(reported_shifts, reports),
        [*TECHNICIAN_KEY, "work_date"],
        ["downloaded_at", "report_id"],
    )
    with_technician_id = latest_shifts.join(
        warehouse.technicians.read(), TECHNICIAN_KEY
    ).drop("company_id")
    stale = (
        warehouse.presence.read_near(
            with_columns(reports, **{OWNER_COLUMN: "company_id"})
        )
        .filter(f"fonte = {literal(TIME_CLOCK)}")
        .join(with_technician_id, ["technician_id", "work_date"])
        .filter("NOT (shift = 'dia' AND has_dia OR shift = 'noite' AND has_noite)")
        .filter("written_at IS NULL OR written_at <= downloaded_at")
    )
    warehouse.removed_presence.append(stale, label)
    warehouse.presence.delete(warehouse.removed_presence.read_appended(label), label)


def _publish(
    changes: DataFrame, warehouse: Warehouse, label: str, pull_id: str = "NULL"
) -> None:
    with_metadata = with_columns(
        changes,
        pull_id=pull_id,
        changed_at="current_timestamp()",
        is_last_in_batch="true",
    )
    warehouse.procedure_changes.append(with_metadata, label)
