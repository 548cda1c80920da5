"""Table maintenance: compact small files and expire superseded versions."""

from __future__ import annotations

import time
from datetime import timedelta
from functools import partial

from shiftledger.parallel import run_concurrently
from shiftledger.plans.batches import find_unfinished_batches
from shiftledger.plans.warehouse import Warehouse
from shiftledger.sources.files import file_sizes
from shiftledger.sources.store import SMALL_FILE_BYTES, Table

DEFAULT_RETENTION = timedelta(days=1)


def maintain_tables(
    warehouse: Warehouse,
    retention: timedelta = DEFAULT_RETENTION,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> list[str]:
    """Compact every table, and expire the folders that have been superseded for longer than `retention`.

    Table contents and the history of applied writes are preserved, even if this job is interrupted. It must not run
    concurrently with a sync or repair, and `retention` should exceed the longest-running read.

    Only folders written through this `warehouse` instance are deleted, as in a long-running process that syncs
    repeatedly. Expired folders from other processes are skipped and returned for the storage owner to delete.
    """
    for runs_table in (warehouse.feed_runs, warehouse.timeclock_runs):
        if unfinished := find_unfinished_batches(runs_table, warehouse.run_log):
            raise RuntimeError(
                f"Run the sync first, to complete the unfinished batch {unfinished[0]}."
            )
    tables = vars(warehouse).values()
    run_concurrently(
        warehouse.run_log.spark,
        *(partial(table.compact, small_file_bytes) for table in tables),
    )
    cutoff_time = time.time() - retention.total_seconds()
    skipped_paths = []
    for table in tables:
        for folder in table.superseded_folders(cutoff_time):
            if not table.own_folders.remove(table.spark, folder):
                skipped_paths.append(f"{table.path}/{folder}")
    return skipped_paths


def data_file_sizes(table: Table) -> list[int]:
    """Return the size in bytes of each of the table's data files, including superseded ones."""
    return [
        size
        for dir_glob in ("*", "*/part=*")
        for size in file_sizes(table.spark, f"{table.path}/{dir_glob}/*.parquet")
    ]
