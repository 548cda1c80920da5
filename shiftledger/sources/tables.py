"""Read input tables stored in one folder as `<name>.parquet`, and write one-off result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.schemas import INPUT_SCHEMAS, to_ddl

_MIN_SPLIT_BYTES = 4 << 20


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in `folder`, which may be a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its schema from `INPUT_SCHEMAS`."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        table_path(folder, name)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that is too small to give each core a split, ahead of expensive per-row work.

    Large tables already have enough splits and are not shuffled. Passing `keys` avoids the round-robin sort.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_bytes = (
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    return (
        df.repartition(parallelism, *keys)
        if int(str(file_bytes)) < parallelism * _MIN_SPLIT_BYTES
        else df
    )
