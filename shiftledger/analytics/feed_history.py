"""Feed history reports on the raw staging table: versions, edits, status transitions and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.dates import local_date, seconds_between
from shiftledger.functions.sql import with_columns, literal, literals, named_columns
from shiftledger.operators.merge import lookup_existing
from shiftledger.operators.records import MAPPED_COLUMNS, map_procedures
from shiftledger.operators.staging import (
    OVER_OBSERVATIONS,
    RUN_KEY,
    STAGING_ORDER,
    find_edits,
    find_observations,
    join_staged,
    replay_observations,
)
from shiftledger.rules import FeedRules
from shiftledger.schemas import PROCEDURE_KEY
from shiftledger.scratch import checkpoint

# A procedure's descriptive columns, excluding its identifier and sync hash.
CONTENT_COLUMNS = [
    name for name in MAPPED_COLUMNS if name not in ("external_id", "sync_hash")
]
VERSION_COLUMNS = [
    "sync_hash",
    "status",
    "technician1",
    "bed",
    "start_time",
    "end_time",
]


def number_observations(staged: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Return every observation with its sync hash and its per-procedure sequence number, `sighting_no`."""
    return find_observations(staged, ["sync_hash"], rules).selectExpr(
        *RUN_KEY,
        "external_id",
        "staging_id",
        "staged_at",
        "sync_hash",
        "n_copies",
        f"bigint(row_number() {OVER_OBSERVATIONS}) AS sighting_no",
    )


def version_history(staged: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Build each procedure's SCD Type 2 history. Consecutive observations with the same sync hash form one version."""
    observations = with_columns(
        find_observations(staged, VERSION_COLUMNS, rules),
        opens_version=f"NOT sync_hash <=> lag(sync_hash) {OVER_OBSERVATIONS}",
        sighting_no=f"row_number() {OVER_OBSERVATIONS}",
        all_sightings="count(*) OVER (PARTITION BY company_id, external_id)",
    )
    return observations.filter("opens_version").selectExpr(
        *PROCEDURE_KEY,
        f"bigint(row_number() {OVER_OBSERVATIONS}) AS version_no",
        "staged_at AS valid_from",
        f"lead(staged_at) {OVER_OBSERVATIONS} AS valid_to",
        f"lead(staged_at) {OVER_OBSERVATIONS} IS NULL AS is_current",
        f"coalesce(lead(sighting_no) {OVER_OBSERVATIONS}, all_sightings + 1) - sighting_no AS n_sightings",
        *VERSION_COLUMNS,
    )


def missed_edits(
    staged: DataFrame, stored: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Find fields where a procedure's row, after replaying all staged runs, differs from its latest observation.

    These edits changed none of the hashed fields, so change detection missed them.
    """
    stale_procedures = checkpoint(
        replay_observations(find_observations(staged, ["sync_hash"], rules), stored)
        .selectExpr(
            *PROCEDURE_KEY,
            "written.staging_id AS written_id",
            "last_seen.staging_id AS last_id",
        )
        .filter("NOT written_id <=> last_id")
    )
    # Fetch both the latest observation and the last written one in a single scan of staging.
    lookup_ids = stale_procedures.selectExpr(
        "stack(2, last_id, true, written_id, false) AS (staging_id, is_last)"
    )
    mapped = map_procedures(
        join_staged(lookup_ids, staged), ["external_id", *CONTENT_COLUMNS], rules
    )
    values_expr = f"array({', '.join(f'string({name})' for name in CONTENT_COLUMNS)})"
    staged_values = checkpoint(
        mapped.selectExpr(
            *PROCEDURE_KEY, "staging_id", "is_last", f"{values_expr} AS texts"
        )
    )

    source_values = staged_values.filter("is_last").selectExpr(
        *PROCEDURE_KEY, "staging_id", "texts AS source_value"
    )
    upserted = staged_values.filter("NOT is_last").selectExpr(
        *PROCEDURE_KEY, "texts AS table_value"
    )
    unchanged = lookup_existing(
        stored, stale_procedures.filter("written_id IS NULL"), PROCEDURE_KEY
    )
    table_values = upserted.unionByName(
        unchanged.selectExpr(*PROCEDURE_KEY, f"{values_expr} AS table_value")
    )
    return (
        with_columns(
            table_values.join(source_values, PROCEDURE_KEY),
            field_name=f"array({literals(CONTENT_COLUMNS)})",
        )
        .selectExpr(
            *PROCEDURE_KEY,
            "inline(arrays_zip(field_name, table_value, source_value))",
            "staging_id",
        )
        .filter("NOT table_value <=> source_value")
    )


def field_change_counts(staged: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Count changes between observations per tenant and field, and how many of them left the sync hash unchanged."""
    edits = map_procedures(join_staged(find_edits(staged, rules), staged), rules=rules)
    with_previous = with_columns(
        edits,
        before=f"lag(struct(sync_hash, {', '.join(CONTENT_COLUMNS)})) {OVER_OBSERVATIONS}",
    )
    changed_fields = ", ".join(
        f"if({name} <=> before.{name}, NULL, {literal(name)})"
        for name in CONTENT_COLUMNS
    )
    return (
        with_previous.filter("before IS NOT NULL")
        .selectExpr(
            "*",
            "sync_hash = before.sync_hash AS is_silent",
            f"explode(array({changed_fields})) AS field_name",
        )
        .filter("field_name IS NOT NULL")
        .groupBy("company_id", "field_name")
        .agg(
            *named_columns(
                n_changes="count(*)",
                n_silent="count_if(is_silent)",
                n_procedures="count(DISTINCT external_id)",
            )
        )
    )


def status_transitions(staged: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Count status transitions per tenant, with the mean time spent in the previous status."""
    observations = with_columns(
        find_observations(staged, ["status"], rules),
        before=f"lag(struct(status)) {OVER_OBSERVATIONS}",
    )
    status_changes = with_columns(
        observations.filter("before IS NULL OR NOT before.status <=> status"),
        since=f"lag(staged_at) {OVER_OBSERVATIONS}",
    )
    return (
        status_changes.filter("since IS NOT NULL")
        .groupBy(
            "company_id",
            *named_columns(from_status="before.status", to_status="status"),
        )
        .agg(
            *named_columns(
                n_transitions="count(*)",
                n_procedures="count(DISTINCT external_id)",
                mean_seconds=f"avg({seconds_between('since', 'staged_at')})",
            )
        )
    )


def daily_status_snapshots(
    staged: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Count procedures by feed status as of the end of each day on which a tenant staged records.

    To avoid exploding procedures across all days, each change emits a +1 delta for its new status and a -1
    delta for its old status. Only the running totals are forward-filled to the snapshot dates.
    """
    observations = with_columns(
        find_observations(staged, ["status", "validated"], rules),
        day=local_date("staged_at"),
        before=f"lag(struct(status, validated, -1 AS step)) {OVER_OBSERVATIONS}",
    )
    daily_deltas = (
        observations.selectExpr(
            "company_id",
            "day",
            "inline(array(struct(status, validated, 1 AS step), before))",
        )
        .filter("step IS NOT NULL")
        .groupBy("company_id", "status", "day")
        .agg(
            *named_columns(
                procedures="sum(step)", validated="sum(if(validated, step, 0))"
            )
        )
    )
    day_window = "OVER (PARTITION BY company_id, status ORDER BY day)"
    running_totals = with_columns(
        daily_deltas,
        n_procedures=f"sum(procedures) {day_window}",
        n_validated=f"sum(validated) {day_window}",
        next_step=f"lead(day) {day_window}",
    )
    snapshot_dates = staged.groupBy("company_id").agg(
        *named_columns(dates=f"collect_set({local_date('staged_at')})")
    )
    effective_dates_expr = (
        "filter(dates, it -> it >= day AND (next_step IS NULL OR it < next_step))"
    )
    return (
        running_totals.filter("n_procedures > 0")
        .join(snapshot_dates, "company_id")
        .selectExpr(
            "company_id",
            f"explode({effective_dates_expr}) AS snapshot_date",
            "status",
            "n_procedures",
            "n_validated",
        )
    )


def late_entry_lags(
    staged: DataFrame, stored: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Count new procedures per tenant by days from procedure date to first observation (negative if booked ahead)."""
    new_observations = find_observations(staged, ["procedure_date"], rules).join(
        stored, PROCEDURE_KEY, "left_anti"
    )
    lag_expr = f"datediff({local_date('staged_at')}, procedure_date)"
    lag_counts = (
        new_observations.groupBy(*PROCEDURE_KEY)
        .agg(
            *named_columns(
                lag_days=f"min_by({lag_expr}, struct({', '.join(STAGING_ORDER)}))"
            )
        )
        .filter("lag_days IS NOT NULL")
        .groupBy("company_id", "lag_days")
        .agg(*named_columns(n_procedures="count(*)"))
    )
    share_expr = """sum(n_procedures) OVER (PARTITION BY company_id ORDER BY lag_days)
        / sum(n_procedures) OVER (PARTITION BY company_id)"""
    return with_columns(lag_counts, cumulative_share=share_expr)
