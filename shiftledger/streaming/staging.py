"""Incrementally maintained views of the staging stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.functions.dates import local_date
from shiftledger.functions.sql import with_columns
from shiftledger.operators.merge import (
    classify_changes,
    keep_last_per_key,
    lookup_existing,
)
from shiftledger.operators.records import map_procedures
from shiftledger.rules import FeedRules
from shiftledger.schemas import PROCEDURE_KEY
from shiftledger.scratch import checkpoint
from shiftledger.sources.store import AppendTable, KeyedTable
from shiftledger.streaming.runtime import write_batches

LATEST_STATUS = {
    "company_id": "STRING",
    "external_id": "STRING",
    "staging_id": "BIGINT",
    "status": "STRING",
    "doctor": "STRING",
    "validated": "BOOLEAN",
    "first_seen_at": "TIMESTAMP",
    "last_seen_at": "TIMESTAMP",
    "n_records": "BIGINT",
}
NEW_VERSIONS = {
    "company_id": "STRING",
    "external_id": "STRING",
    "sync_hash": "STRING",
    "is_new_procedure": "BOOLEAN",
}


def open_latest_status(spark: SparkSession, path: str) -> KeyedTable:
    """Open the target table of `stream_latest_status`."""
    return KeyedTable(
        spark, path, LATEST_STATUS, PROCEDURE_KEY, local_date("first_seen_at")
    )


def open_new_versions(spark: SparkSession, path: str) -> AppendTable:
    """Open the target table of `stream_new_versions`."""
    return AppendTable(spark, path, NEW_VERSIONS, by_tenant=True)


def stream_latest_status(
    staged_df: DataFrame,
    status_table: KeyedTable,
    checkpoint_dir: str,
    rules: FeedRules = FeedRules(),
) -> DataStreamWriter:
    """Upsert each procedure's latest status, including changes that do not affect `sync_hash`.

    The target table holds the streaming state. Procedures never expire, so a state store would duplicate the table.
    """
    status_cols = ["status", "doctor", "validated"]

    def aggregate_latest_status(df: DataFrame) -> DataFrame:
        order_cols = ["last_seen_at", "staging_id"]
        return keep_last_per_key(
            df,
            PROCEDURE_KEY,
            order_cols,
            first_seen_at="min(first_seen_at)",
            n_records="sum(n_records)",
        )

    def upsert_status(batch_df: DataFrame, label: str) -> None:
        updates_df = checkpoint(aggregate_latest_status(batch_df))
        existing_df = lookup_existing(
            status_table.read_near(updates_df), updates_df, PROCEDURE_KEY
        )
        status_table.upsert(
            checkpoint(aggregate_latest_status(existing_df.unionByName(updates_df))),
            label,
        )

    status_df = map_procedures(
        staged_df, ["external_id", *status_cols], rules
    ).selectExpr(
        *PROCEDURE_KEY,
        "staging_id",
        *status_cols,
        "staged_at AS first_seen_at",
        "staged_at AS last_seen_at",
        "1L AS n_records",
    )
    return write_batches(status_df, status_table, checkpoint_dir, upsert_status)


def stream_new_versions(
    staged_df: DataFrame,
    procedures_table: KeyedTable,
    versions_table: AppendTable,
    checkpoint_dir: str,
    rules: FeedRules = FeedRules(),
) -> DataStreamWriter:
    """Append one row for each procedure version not already in `procedures_table` or `versions_table`.

    Batches are deduplicated against the target table. A streaming `dropDuplicates` would retain every version
    indefinitely and shuffle all duplicates of a hot key to one task. Reads of both tables are pruned to the
    batch's tenants.
    """
    version_key = [*PROCEDURE_KEY, "sync_hash"]

    def append_new_versions(batch_df: DataFrame, label: str) -> None:
        batch_df = checkpoint(batch_df.distinct())
        unseen_df = batch_df.join(
            versions_table.read_near(batch_df), version_key, "left_anti"
        )
        classified_df = classify_changes(
            unseen_df, procedures_table.read_near(batch_df), PROCEDURE_KEY, "sync_hash"
        )
        changed_df = classified_df.filter("change_type != 'unchanged'")
        versions_table.append(
            with_columns(changed_df, is_new_procedure="change_type = 'inserted'"), label
        )

    versions_df = map_procedures(staged_df, ["external_id", "sync_hash"], rules).select(
        *version_key
    )
    return write_batches(
        versions_df, versions_table, checkpoint_dir, append_new_versions
    )
