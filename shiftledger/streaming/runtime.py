"""Shared streaming helpers for reading file sources and writing micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.schemas import Schema, to_ddl
from shiftledger.sources.store import Table


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from `path`. Set `maxBytesPerTrigger` to rate-limit a large backlog."""
    return spark.readStream.load(
        path, "parquet", to_ddl(schema), recursiveFileLookup=True, **options
    )


def write_batches(
    stream_df: DataFrame,
    table: Table,
    checkpoint_dir: str,
    write_fn: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Call `write_fn` with each micro-batch and the label to use when committing it to `table`.

    A replayed batch gets the same label, which makes writes idempotent. A stream with a new checkpoint would
    reprocess all input, so it fails if the table contains another writer's commits.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_name = f"stream-{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if not all(label.startswith(stream_name) for label in table.labels()):
            raise RuntimeError(
                f"{table.path} was not written with the checkpoint {checkpoint_dir}."
            )
        write_fn(batch_df, f"{stream_name}-{batch_id}")

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
