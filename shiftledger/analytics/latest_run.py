"""Compare each tenant's latest staged run with the stored table to preview changes and find missing procedures."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.dates import local_date
from shiftledger.functions.sql import with_columns
from shiftledger.operators.audit import change_counts
from shiftledger.operators.lookup import join_lookup
from shiftledger.operators.merge import (
    classify_changes,
    distinct_keys,
    keep_last_per_key,
    lookup_existing,
    merge_changed,
)
from shiftledger.operators.paging import FEED_LOOKAHEAD_DAYS, in_sync_window
from shiftledger.operators.records import (
    add_external_id,
    map_procedures,
    validate_procedures,
)
from shiftledger.operators.staging import (
    RUN_KEY,
    find_observations,
    join_staged,
    deduplicate_per_run,
    get_latest_runs,
    replay_observations,
)
from shiftledger.rules import FeedRules
from shiftledger.schemas import PROCEDURE_KEY
from shiftledger.scratch import checkpoint


def preview_changes(
    staged: DataFrame, stored: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Dry-run the latest run and return the change type for each of its procedures."""
    observations = find_observations(
        _get_latest_run_records(staged), ["status", "sync_hash"], rules
    )
    return classify_changes(
        observations, stored, PROCEDURE_KEY, "sync_hash", remember=["status"]
    ).selectExpr(
        *PROCEDURE_KEY,
        "import_id",
        "change_type",
        "status",
        "sync_hash",
        "stored_status",
        "old_hash AS stored_hash",
    )


def count_changes(
    staged: DataFrame, stored: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Dry-run the latest run and return the counts it would log."""
    validated = validate_procedures(
        _get_latest_run_records(staged), ["external_id", "sync_hash"], rules
    )
    # Give each invalid record a unique deduplication key so that one pass counts both valid and invalid records.
    keyed = with_columns(
        validated.drop("raw_data"),
        invalid_id="if(reject_reason IS NULL, NULL, staging_id)",
    )
    deduplicated = keep_last_per_key(
        keyed,
        [*RUN_KEY, "external_id", "invalid_id"],
        ["staging_id"],
        n_copies="count(*)",
    )
    classified = classify_changes(deduplicated, stored, PROCEDURE_KEY, "sync_hash")
    return change_counts(
        with_columns(
            classified, change_type="if(invalid_id IS NULL, change_type, 'error')"
        ),
        RUN_KEY,
    )


def preview_table(
    staged: DataFrame, stored: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Return the procedure table as it would be after merging only the latest run.

    Do not use this to catch up: a run may be incomplete or cover only some hospitals, so a replay is required.
    """
    observations = deduplicate_per_run(
        map_procedures(_get_latest_run_records(staged), rules=rules)
    )
    return merge_changed(stored, checkpoint(observations), PROCEDURE_KEY, "sync_hash")


def vanished_procedures(
    staged: DataFrame, stored: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Find procedures missing from the latest run whose date, after all staged runs, falls within its sync window.

    The merge never deletes, so these remain in the table after being deleted at the source. Missing procedures
    are identified by id alone, and only their records are replayed.
    """
    latest_runs = checkpoint(get_latest_runs(staged))
    staged_keys = checkpoint(
        add_external_id(staged).select(*RUN_KEY, "external_id", "staging_id")
    )
    latest_run_keys = distinct_keys(
        lookup_existing(staged_keys, latest_runs, RUN_KEY), PROCEDURE_KEY
    )
    missing_ids = join_lookup(
        staged_keys, latest_run_keys, PROCEDURE_KEY, "left_anti"
    ).select("staging_id")
    missing_rows = stored.join(latest_run_keys, PROCEDURE_KEY, "left_anti")

    output_cols = ["procedure_date", "status"]
    observations = find_observations(
        join_staged(missing_ids, staged), ["sync_hash", *output_cols], rules
    )
    replayed = missing_rows.join(
        replay_observations(observations, stored, output_cols), PROCEDURE_KEY, "full"
    ).selectExpr(
        *PROCEDURE_KEY,
        *(
            f"if(written IS NULL, {name}, written.{name}) AS {name}"
            for name in output_cols
        ),
        "last_seen.staged_at AS last_seen_at",
    )
    return (
        replayed.join(latest_runs, "company_id")
        .filter(
            in_sync_window(
                "procedure_date", local_date("began_at"), FEED_LOOKAHEAD_DAYS
            )
        )
        .select(*PROCEDURE_KEY, *output_cols, "import_id", "last_seen_at")
    )


def _get_latest_run_records(staged: DataFrame) -> DataFrame:
    return lookup_existing(staged, get_latest_runs(staged), RUN_KEY)
