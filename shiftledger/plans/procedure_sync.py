"""Procedure sync: load landed pages into the staging, quarantine, change, procedure and run log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.operators.audit import change_counts
from shiftledger.operators.merge import classify_changes, lookup_existing
from shiftledger.operators.ordered import PRECEDING_ROWS_FRAME
from shiftledger.operators.records import (
    map_procedures,
    validate_procedures,
    split_rejects,
)
from shiftledger.operators.staging import deduplicate_per_run, stage_raw
from shiftledger.plans.batches import (
    SyncAttempt,
    Batch,
    get_run_id_range,
    identify_runs,
)
from shiftledger.plans.warehouse import Warehouse
from shiftledger.rules import PROCEDURE_FEED, FeedRules
from shiftledger.schemas import PROCEDURE_KEY
from shiftledger.scratch import checkpoint
from shiftledger.sources.landing import LandingZone
from shiftledger.sources.store import AppendTable

_MERGE_DECISION_COLUMNS = ["external_id", "sync_hash", "status"]
_PULL_ORDER = ["staged_at", "pull_id"]
_PARTITION_BY_PROCEDURE = "PARTITION BY company_id, external_id"
_PULL_ORDER_WINDOW_SPEC = f"{_PARTITION_BY_PROCEDURE} ORDER BY staged_at, pull_id"


def sync_procedures(
    landing: LandingZone,
    warehouse: Warehouse,
    rules: FeedRules = FeedRules(),
    pulls: DataFrame | None = None,
) -> None:
    """Load unprocessed pulls from the landing zone into the warehouse, limited to `pulls` if given.

    The result is equivalent to applying the pulls sequentially, by `started_at` and then `pull_id`: new procedures
    are inserted, those with a changed fingerprint are replaced, and nothing is deleted. The number of Spark jobs
    is fixed regardless of the number of pulls and tenants. The same ordering holds for late-arriving pulls, even
    if a newer pull has already been applied.

    Pulls that are incomplete or have an unresolved tenant are logged and skipped. Read or write failures are
    logged and raised; a retry resumes from the last completed write.
    """
    with SyncAttempt(PROCEDURE_FEED, warehouse.feed_runs, warehouse.run_log) as attempt:
        pull_markers = landing.pulls() if pulls is None else pulls
        deliveries = pull_markers.withColumnsRenamed(
            {"pull_id": "run_id", "fetch_error": "error_detail"}
        )
        runs = identify_runs(deliveries, landing.companies(), PROCEDURE_FEED)
        for batch in attempt.batches(runs):
            _stage_batch(batch, landing, warehouse.staging, rules)
            attempt.finish(_merge_batch(batch, warehouse, rules))


def _stage_batch(
    batch: Batch, landing: LandingZone, staging: AppendTable, rules: FeedRules
) -> None:
    """Stage every record with its merge decision columns, so that most records are never parsed again."""
    if staging.has(batch.label):
        return
    successful_pulls = batch.runs.filter("error_detail IS NULL").withColumnRenamed(
        "run_id", "pull_id"
    )
    records = stage_raw(
        successful_pulls,
        batch.narrow(landing.pages(), "pull_id"),
        _last_staging_id(staging),
    )
    staging.append(
        validate_procedures(records, _MERGE_DECISION_COLUMNS, rules), batch.label
    )


def _last_staging_id(staging: AppendTable) -> int:
    for label in reversed(staging.labels()):
        if (
            last_id := staging.read_appended(label)
            .selectExpr("max(staging_id)")
            .first()[0]
        ):
            return last_id
    return 0


def _merge_batch(batch: Batch, warehouse: Warehouse, rules: FeedRules) -> DataFrame:
    """Quarantine the batch's invalid records, publish and merge its changes, and return the counts per pull."""
    label = batch.label
    valid, rejects = split_rejects(warehouse.staging.read_appended(label))
    warehouse.quarantine.append(rejects, label)

    records = _with_out_of_order_records(valid, batch, warehouse)
    procedures = warehouse.procedures
    stored = (
        procedures.read(before=label)
        if procedures.has(label)
        else procedures.read_near(valid)
    )
    classified = checkpoint(_classify(records, stored))
    warehouse.procedure_changes.append(_changed_rows(classified, records, rules), label)
    warehouse.apply_procedure_changes(label)
    return change_counts(
        classified.filter("is_new"), ["pull_id"], rejects
    ).withColumnRenamed("pull_id", "run_id")


def _with_out_of_order_records(
    valid: DataFrame, batch: Batch, warehouse: Warehouse
) -> DataFrame:
    """Union the batch's records, flagged `is_new`, with those for the same procedures in newer, already applied pulls."""
    records = with_columns(valid, is_new="true")
    if warehouse.feed_runs.labels() == [batch.label]:
        return records
    successful_pulls = batch.runs.filter("error_detail IS NULL")
    earliest_per_tenant = successful_pulls.groupBy("company_id").agg(
        *named_columns(earliest="min(struct(started_at, run_id))")
    )
    newer_pulls = (
        warehouse.feed_runs.read()
        .join(earliest_per_tenant, "company_id")
        .filter("error_detail IS NULL AND struct(started_at, run_id) > earliest")
        .join(batch.runs, "run_id", "left_anti")
    )
    first_id, last_id = get_run_id_range(newer_pulls)
    if first_id is None:
        return records
    staged, _ = split_rejects(
        warehouse.staging.read().filter(f"pull_id BETWEEN {first_id} AND {last_id}")
    )
    newer_records = lookup_existing(
        staged, newer_pulls.selectExpr("run_id AS pull_id"), ["pull_id"]
    )
    return records.unionByName(
        with_columns(
            lookup_existing(newer_records, valid, PROCEDURE_KEY), is_new="false"
        )
    )


def _classify(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Determine the change type and previous state for the last record of each procedure in each pull.

    If a stored row was written by one of the newer, already applied pulls, it does not represent the state before the
    first record, so that record counts as a change. A record that was already applied, or arrived after a newer one,
    takes effect only if it becomes the source of the row and was not its source before.
    """
    deduplicated = deduplicate_per_run(records.drop("raw_data", "processed"))
    stored_columns = ["status", "written_by"]
    classified = classify_changes(
        deduplicated, stored, PROCEDURE_KEY, "sync_hash", _PULL_ORDER, stored_columns
    )
    is_stored_pull_replayed = (
        f"bool_or(pull_id <=> stored_written_by) OVER ({_PARTITION_BY_PROCEDURE})"
    )
    last_applied = f"max(if(is_new, NULL, struct(staged_at, pull_id))) OVER ({_PARTITION_BY_PROCEDURE})"
    flagged = with_columns(
        classified,
        writes=f"change_type != 'unchanged' OR {is_stored_pull_replayed} AND row_number() OVER ({_PULL_ORDER_WINDOW_SPEC}) = 1",
        is_current=f"coalesce(struct(staged_at, pull_id) > {last_applied}, true)",
    )
    previous_status = f"last(if(writes, struct(status), NULL), true) OVER ({_PULL_ORDER_WINDOW_SPEC} {PRECEDING_ROWS_FRAME})"
    last_writer = f"max(if(writes, struct(staged_at, pull_id), NULL)) OVER ({_PARTITION_BY_PROCEDURE})"
    resolved = with_columns(
        flagged,
        old_status=f"coalesce({previous_status}, struct(stored_status AS status)).status",
        is_last_in_batch=f"struct(staged_at, pull_id) <=> {last_writer} AND NOT pull_id <=> stored_written_by",
    )
    should_apply = "is_last_in_batch OR writes AND is_current"
    return with_columns(
        resolved,
        change_type=f"if({should_apply}, replace(change_type, 'unchanged', 'updated'), 'unchanged')",
    )


def _changed_rows(
    classified: DataFrame, staged: DataFrame, rules: FeedRules
) -> DataFrame:
    """Build the full row for each insert or update. Only these records need all columns mapped."""
    changed = with_columns(
        classified.filter("change_type != 'unchanged'"), changed_at="staged_at"
    ).drop(*_MERGE_DECISION_COLUMNS)
    # Force a sort-merge join: raw text compresses so well that Spark would underestimate its size and broadcast it.
    raw_payloads = staged.select("staging_id", "raw_data").hint("merge")
    return map_procedures(changed.join(raw_payloads, "staging_id"), rules=rules)
