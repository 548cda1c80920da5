"""Utilities for passing rows to vectorised Python code in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20

TextFunction = Callable[[pa.Array], Mapping[str, object]]


def normalize_text_column(column: str = "text") -> Column:
    """Return the column aliased as `text`, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def map_texts(
    df: DataFrame,
    transform_factory: Callable[[], TextFunction],
    schema: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Map each row to its `key` and the `schema` columns computed from its text, without a shuffle.

    Each non-empty task calls `transform_factory` once to get a function that computes those columns from batches
    of about 1 MB of whole texts. No other input columns are read, so their names cannot collide with the output.
    """
    input_df = df.select(key, normalize_text_column(text))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in split_batches_by_bytes(batches):
            transform = transform or transform_factory()
            yield pa.record_batch({key: batch[key], **transform(batch["text"])})

    return input_df.mapInArrow(
        transform_batches, f"{input_df.select(key).schema.toDDL()}, {schema}"
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about `target_bytes` of `text`."""
    for batch in batches:
        for start, end in size_balanced_ranges(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def size_balanced_ranges(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose `sizes` each sum to about `target_size`."""
    return equal_value_ranges(np.cumsum(sizes, dtype=np.int64) // target_size)


def equal_value_ranges(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
