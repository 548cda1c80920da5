"""Build rows for the run log shared by both sync jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.dates import local_hour
from shiftledger.functions.sql import with_columns, literal, named_columns
from shiftledger.rules import FIRST_DAY_HOUR, LAST_DAY_HOUR, LOCAL_ZONE, PROCEDURE_FEED
from shiftledger.schemas import IMPORT_LOGS_SCHEMA

RUN_LOG_SCHEMA = {
    **IMPORT_LOGS_SCHEMA,
    "run_id": "BIGINT",
    "import_id": "STRING",
    "records_duplicates": "BIGINT",
    "records_errors": "BIGINT",
    "will_retry": "BOOLEAN",
}
COUNT_COLUMNS = [name for name in RUN_LOG_SCHEMA if name.startswith("records_")]

# Minutes between runs of the procedure feed.
DAY_INTERVAL_MIN = 15
NIGHT_INTERVAL_MIN = 60

_ID_BUCKETS = 256


def change_counts(
    changes: DataFrame, group_keys: list[str], rejects: DataFrame | None = None
) -> DataFrame:
    """Return the `COUNT_COLUMNS` for each run, where `records_fetched` is the sum of the other counts.

    `changes` has one row per run and key, with its `change_type` and its number of source rows in `n_copies`.
    """
    outcomes = changes.select(*group_keys, "change_type", "n_copies")
    if rejects is not None:
        outcomes = outcomes.unionByName(
            rejects.selectExpr(*group_keys, "'error' AS change_type", "1L AS n_copies")
        )
    return outcomes.groupBy(*group_keys).agg(
        *named_columns(
            records_fetched="sum(n_copies)",
            records_inserted="count_if(change_type = 'inserted')",
            records_updated="count_if(change_type = 'updated')",
            records_unchanged="count_if(change_type = 'unchanged')",
            records_duplicates="sum(n_copies - 1)",
            records_errors="count_if(change_type = 'error')",
        )
    )


def add_expected_next_run(run_log: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Add `expected_next_run`. The feed runs more often during the day shift; time-clock runs get null."""
    is_day_shift = f"{local_hour('finished_at', time_zone)} BETWEEN {FIRST_DAY_HOUR} AND {LAST_DAY_HOUR}"
    next_run = f"finished_at + if({is_day_shift}, {DAY_INTERVAL_MIN}, {NIGHT_INTERVAL_MIN}) * INTERVAL 1 MINUTE"
    return with_columns(
        run_log,
        expected_next_run=f"if(source_name = {literal(PROCEDURE_FEED)}, {next_run}, NULL)",
    )


def build_run_log_rows(
    runs: DataFrame,
    source_name: str,
    run_log: DataFrame,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build one `RUN_LOG_SCHEMA` row per run. An `error_detail` marks a failure; missing `counts` default to zero.

    `runs` must also have `run_id`, `import_id`, `company_id`, `started_at`, `finished_at` and `will_retry`.

    New IDs exceed every ID in `run_log` and increase monotonically per tenant. Feed IDs are odd and time-clock IDs
    are even, so the two sync jobs can run concurrently.
    """
    if counts is None:
        runs_with_counts = with_columns(runs, **dict.fromkeys(COUNT_COLUMNS, "0L"))
    else:
        runs_with_counts = runs.join(counts, "run_id", "left").fillna(0, COUNT_COLUMNS)
    bucket = f"pmod(xxhash64(company_id), {_ID_BUCKETS})"
    row_number = (
        f"row_number() OVER (PARTITION BY {bucket} ORDER BY started_at, run_id)"
    )
    log_rows = with_columns(
        runs_with_counts.withColumn(
            "last_id", run_log.selectExpr("coalesce(max(log_id), 0)").scalar()
        ),
        log_id=f"2 * (last_id DIV 2 + {_ID_BUCKETS}L * {row_number} + {bucket}) + {int(source_name == PROCEDURE_FEED)}",
        source_name=literal(source_name),
        status="if(error_detail IS NULL, 'success', 'error')",
    )
    return add_expected_next_run(log_rows).selectExpr(*RUN_LOG_SCHEMA)
