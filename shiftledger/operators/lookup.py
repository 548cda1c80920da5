"""Lookup joins on potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    A lookup built by grouping on `join_keys` would reuse its partitioning, sending all rows of a hot key to
    one task. Adding a hash of the keys to the join condition forces the required shuffle of the lookup.
    """
    key_hash = f"xxhash64({', '.join(join_keys)}) AS _key_hash"
    joined = df.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), ["_key_hash", *join_keys], how
    )
    return joined.drop("_key_hash")
