"""Scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shiftledger.sources.files import ManagedFolders
from shiftledger.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_made_by_this_process = ManagedFolders()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A session on a single machine may leave it unset and gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        shared_dir = _temporary_folder()
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return _made_by_this_process.new(get_shared_folder(spark), f"{prefix}-")


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's `new_scratch_path` directories, invalidating any DataFrames that read from them."""
    _made_by_this_process.remove_all(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which, unlike `checkpoint`, gives Spark its actual size for join planning.

    A small result can then be broadcast, which avoids shuffling the other side of the join.
    """
    return write_table(df, new_scratch_path(df.sparkSession, "materialized"))


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, one bucket per shuffle partition, so joins on `key` do not shuffle it."""
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(get_shuffle_partitions(spark), key)
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, "bucketed")
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits.

    Any result needed afterwards must be written or checkpointed inside the `with` block.
    """
    temp_dirs = ManagedFolders()
    try:
        yield lambda df: write_table(
            df, temp_dirs.new(get_shared_folder(spark), "working-")
        )
    finally:
        temp_dirs.remove_all(spark)


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shiftledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
