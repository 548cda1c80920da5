"""Running aggregates and row numbering for groups that may be too large for one task.

Each window partition is processed by one task, so a tenant with a third of all rows would cause a straggler.
This module splits each group into *slices*: consecutive ranges numbered in `SLICE_COLUMN`. Windows run within
a slice, and one summary row per slice is enough to propagate their results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.scratch import checkpoint

SLICE_COLUMN = "_slice"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class RunningAggregate(NamedTuple):
    """SQL templates to aggregate `value` over a range of rows and combine that with the preceding rows' result."""

    value: str
    aggregate: str
    combine: str
    needs_order: bool = False


def total(value: str) -> RunningAggregate:
    """Define a running sum of `value`, which is 0 for an empty frame."""
    return RunningAggregate(value, "sum({})", "coalesce({}, 0) + coalesce({}, 0)")


def running_min(value: str) -> RunningAggregate:
    """Define a running minimum of `value`, which is null for an empty frame."""
    return RunningAggregate(value, "min({})", "least({}, {})")


def last_non_null(value: str) -> RunningAggregate:
    """Define a running aggregate that returns the last non-null `value`."""
    return RunningAggregate(
        value, "last({}, true)", "coalesce({}, {})", needs_order=True
    )


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `SLICE_COLUMN` by range partitioning, which gives evenly sized slices for any skew or ordering.

    Range boundaries are sampled, so the result is checkpointed. This keeps each row in the same slice on
    later reads and on retries after an executor loss.
    """
    return checkpoint(
        with_columns(
            df.repartitionByRange(*keys, *order),
            **{SLICE_COLUMN: "spark_partition_id()"},
        )
    )


def slice_by_position(
    df: DataFrame, position: str, slice_size: int, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Add `SLICE_COLUMN` from an integer `position`, with `slice_size` positions per slice.

    To support windows that look up to `behind` positions back or `ahead` positions forward, rows near a
    boundary are replicated to the adjacent slice. Use `in_own_slice` to filter out these copies.
    """
    first_slice = f"floor((bigint({position}) - {ahead}) / {slice_size})"
    last_slice = f"floor((bigint({position}) + {behind}) / {slice_size})"
    return df.selectExpr(
        "*", f"explode(sequence({first_slice}, {last_slice})) AS {SLICE_COLUMN}"
    )


def in_own_slice(position: str, slice_size: int) -> str:
    """Return a SQL predicate that excludes the copies made by `slice_by_position`."""
    return f"floor({position} / {slice_size}) = {SLICE_COLUMN}"


def add_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of `aggregates`, computed over the preceding rows in each row's group.

    Args:
        sliced: Rows whose `SLICE_COLUMN` is non-decreasing when sorted by `order`.
        keys: The grouping columns. Rows with a null in any of them are dropped.
        order: The sort columns within a group. There must be no ties.
        descending: Reverse the order to aggregate over the following rows instead.
        aggregates: Output column names mapped to a `total`, `running_min` or `last_non_null` aggregate.
    """
    direction, last_by = ("DESC", "min_by") if descending else ("ASC", "max_by")

    def build_window(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        ordering = ", ".join(f"{column} {direction}" for column in order_by)
        return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {ordering} {PRECEDING_ROWS_FRAME})"

    def aggregate_slice(agg: RunningAggregate) -> str:
        if not agg.needs_order:
            return agg.aggregate.format(agg.value)
        return f"{last_by}({agg.value}, if(({agg.value}) IS NOT NULL, struct({', '.join(order)}), NULL))"

    cross_slice_window = build_window(keys, [SLICE_COLUMN])
    slice_window = build_window([*keys, SLICE_COLUMN], order)
    summaries = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *named_columns(
            **{name: aggregate_slice(agg) for name, agg in aggregates.items()}
        )
    )
    carryover = summaries.selectExpr(
        *keys,
        SLICE_COLUMN,
        *(
            f"{agg.aggregate.format(name)} {cross_slice_window} AS _carried_{name}"
            for name, agg in aggregates.items()
        ),
    )
    partials = with_columns(
        sliced,
        **{
            name: f"{agg.aggregate.format(agg.value)} {slice_window}"
            for name, agg in aggregates.items()
        },
    )
    combine_exprs = {
        name: agg.combine.format(name, f"_carried_{name}")
        for name, agg in aggregates.items()
    }
    return with_columns(
        partials.join(carryover, [*keys, SLICE_COLUMN]), **combine_exprs
    ).drop(*(f"_carried_{name}" for name in aggregates))


def add_position(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `place`, the zero-based position of each row in its group, and `group_size`."""
    sliced = slice_by_range(df, keys, order)
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    slice_offsets = with_columns(
        sliced.groupBy(*keys, SLICE_COLUMN).count(),
        _first_place=f"sum(count) OVER ({partition_clause} ORDER BY {SLICE_COLUMN}) - count",
        group_size=f"sum(count) OVER ({partition_clause})",
    ).drop("count")
    position = f"_first_place + row_number() OVER ({partition_clause}, {SLICE_COLUMN} ORDER BY {', '.join(order)}) - 1"
    return with_columns(
        sliced.join(slice_offsets, [*keys, SLICE_COLUMN]), place=position
    ).drop(SLICE_COLUMN, "_first_place")
