"""Stage every fetched record unmodified, and derive observations from the staging table.

An *observation* is the last valid record of one procedure in one run. A procedure has at most one per run, so
a window over its observations stays small even if its records make up much of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.operators.merge import (
    classify_changes,
    keep_last_per_key,
    lookup_existing,
)
from shiftledger.operators.ordered import (
    SLICE_COLUMN,
    add_running_aggregates,
    slice_by_range,
    total,
)
from shiftledger.operators.paging import explode_page_records, find_reachable_pages
from shiftledger.operators.records import add_external_id, map_procedures
from shiftledger.rules import FeedRules
from shiftledger.schemas import PROCEDURE_KEY
from shiftledger.scratch import checkpoint, materialize

RUN_KEY = ["company_id", "import_id"]
STAGING_ORDER = ["staged_at", "staging_id"]
OBSERVATION_WINDOW_SPEC = (
    "PARTITION BY company_id, external_id ORDER BY staged_at, staging_id"
)
OVER_OBSERVATIONS = f"OVER ({OBSERVATION_WINDOW_SPEC})"

# Compare records by digest to keep the raw text out of shuffles and sorts.
_TEXT_DIGEST = "unhex(sha2(raw_data, 256))"


def stage_raw(runs: DataFrame, pages: DataFrame, last_staging_id: int = 0) -> DataFrame:
    """Build a staging row for every record fetched by `runs`, including duplicate and invalid records.

    `staging_id` is assigned sequentially after `last_staging_id`, in pull order and then in arrival order
    within each pull.
    """
    pages = lookup_existing(pages, runs, ["pull_id"])
    run_metadata = runs.selectExpr(
        "pull_id", *RUN_KEY, "started_at", f"{last_staging_id}L AS last_id"
    )
    reachable_pages = checkpoint(
        find_reachable_pages(pages, runs).join(run_metadata, "pull_id")
    )
    batch_keys = ["last_id"]
    order = ["started_at", "pull_id", "page_no"]
    page_offsets = add_running_aggregates(
        slice_by_range(reachable_pages, batch_keys, order),
        batch_keys,
        order,
        staged_before=total("n_records"),
    )
    return explode_page_records(pages, page_offsets).selectExpr(
        "last_id + staged_before + pos + 1 AS staging_id",
        *RUN_KEY,
        "started_at AS staged_at",
        "raw_data",
        "false AS processed",
        "pull_id",
    )


def join_staged(df: DataFrame, staged: DataFrame) -> DataFrame:
    """Join `df` back to the staged records on `staging_id`, shuffling the raw text only if `df` is large."""
    return staged.join(materialize(df), "staging_id")


def deduplicate_per_run(mapped: DataFrame) -> DataFrame:
    """Deduplicate valid, mapped records into observations. `n_copies` is the record count of each."""
    return keep_last_per_key(
        mapped, [*RUN_KEY, "external_id"], ["staging_id"], n_copies="count(*)"
    )


def find_observations(
    staged: DataFrame, columns: Sequence[str], rules: FeedRules = FeedRules()
) -> DataFrame:
    """Return the observations in a staging table, with the requested procedure `columns` and no raw text."""
    mapped = map_procedures(staged, ["external_id", *columns], rules)
    return deduplicate_per_run(
        mapped.selectExpr(*RUN_KEY, *STAGING_ORDER, "external_id", *columns)
    )


def find_edits(staged: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Return the `staging_id` of each procedure's first observation and of each whose raw text changed."""
    hashed = with_columns(
        map_procedures(staged, ["external_id"], rules), digest=_TEXT_DIGEST
    )
    observations = deduplicate_per_run(
        hashed.select(*RUN_KEY, *STAGING_ORDER, "external_id", "digest")
    )
    flagged = with_columns(
        observations, is_repeat=f"digest <=> lag(digest) {OVER_OBSERVATIONS}"
    )
    return flagged.filter("NOT is_repeat").select("staging_id")


def get_latest_runs(staged: DataFrame) -> DataFrame:
    """Return the `import_id` of each tenant's last staged record, with that run's start time as `began_at`."""
    runs = staged.groupBy(*RUN_KEY).agg(
        *named_columns(
            began_at="min(staged_at)", _end=f"max(struct({', '.join(STAGING_ORDER)}))"
        )
    )
    return keep_last_per_key(runs, ["company_id"], ["_end"]).drop("_end")


def replay_observations(
    observations: DataFrame, target: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the net effect of applying each procedure's observations to `target` in order.

    Returns one row per observed procedure. `written` holds the `staging_id` and `columns` of the last
    observation that changed its fingerprint, and is null if the target row is unchanged. `last_seen` holds
    the `staged_at` and `staging_id` of its last observation.
    """
    classified = classify_changes(
        observations, target, PROCEDURE_KEY, "sync_hash", order=STAGING_ORDER
    )
    sort_key = f"struct({', '.join(STAGING_ORDER)})"
    payload = f"struct({', '.join(['staging_id', *columns])})"
    return classified.groupBy(*PROCEDURE_KEY).agg(
        *named_columns(
            written=f"max_by({payload}, {sort_key}) FILTER (WHERE change_type != 'unchanged')",
            last_seen=f"max({sort_key})",
        )
    )


def drop_repeated_records(staged: DataFrame) -> DataFrame:
    """Drop staged records whose raw text duplicates the previous record of the same procedure.

    `n_copies` counts a retained record and its consecutive duplicates, and `last_staged_at` is when the last
    of them was staged.
    """
    digests = add_external_id(staged).selectExpr(
        *PROCEDURE_KEY,
        *STAGING_ORDER,
        f"if(external_id IS NOT NULL, {_TEXT_DIGEST}, NULL) AS digest",
    )
    sliced = slice_by_range(checkpoint(digests), PROCEDURE_KEY, STAGING_ORDER)
    islands = _merge_consecutive_duplicates(
        with_columns(sliced, n_copies="1L", last_staged_at="staged_at"),
        SLICE_COLUMN,
        "true",
    )

    # Only the first and last island (group of consecutive duplicates) of a slice can cross a slice boundary.
    # These share one window partition per procedure, while each interior island gets its own partition.
    previous_id = f"lag(staging_id) {_procedure_window(SLICE_COLUMN)}"
    next_id = f"lead(staging_id) {_procedure_window(SLICE_COLUMN)}"
    flagged = with_columns(
        islands,
        opens_slice=f"{previous_id} IS NULL",
        inner_id=f"if({previous_id} IS NULL OR {next_id} IS NULL, NULL, staging_id)",
    )
    deduplicated = _merge_consecutive_duplicates(flagged, "inner_id", "opens_slice")
    return join_staged(
        deduplicated.select("staging_id", "external_id", "n_copies", "last_staged_at"),
        staged,
    )


def _procedure_window(partition_column: str) -> str:
    return f"OVER (PARTITION BY company_id, external_id, {partition_column} ORDER BY staged_at, staging_id)"


def _merge_consecutive_duplicates(
    islands: DataFrame, partition_column: str, merge_condition: str
) -> DataFrame:
    """Merge adjacent islands with equal digests, per procedure and `partition_column`, where `merge_condition` holds."""
    window = _procedure_window(partition_column)
    with_start_ids = with_columns(
        islands,
        head=f"if({merge_condition} AND digest = lag(digest) {window}, NULL, staging_id)",
    )
    return (
        with_columns(with_start_ids, head=f"last(head, true) {window}")
        .groupBy(*PROCEDURE_KEY, partition_column, "head", "digest")
        .agg(
            *named_columns(
                staged_at="min(staged_at)",
                n_copies="sum(n_copies)",
                last_staged_at="max(last_staged_at)",
            )
        )
        .withColumnRenamed("head", "staging_id")
    )
