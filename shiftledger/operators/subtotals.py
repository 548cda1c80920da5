"""Aggregates with subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftledger.functions.sql import named_columns


def compute_subtotals(
    df: DataFrame,
    group_keys: Sequence[str],
    rollup_keys: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Compute `aggregates` grouped by `group_keys` plus each prefix of `rollup_keys`.

    `detail_level` is the prefix length, which distinguishes a subtotal from a group whose key is null.
    """
    grouping_sets = [
        [*group_keys, *rollup_keys[:depth]] for depth in range(len(rollup_keys) + 1)
    ]
    detail_level = f"{len(rollup_keys)} - bit_count(grouping_id())"
    return df.groupingSets(grouping_sets, *group_keys, *rollup_keys).agg(
        *named_columns(detail_level=detail_level, **aggregates)
    )
