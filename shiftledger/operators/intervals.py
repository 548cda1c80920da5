"""Merge time intervals and detect overlaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.operators.lookup import join_lookup
from shiftledger.operators.ordered import PRECEDING_ROWS_FRAME

_BUCKET_MIN = 240


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int = 0,
    **aggregates: str,
) -> DataFrame:
    """Merge each key's numeric intervals that overlap or are at most `max_gap` apart, computing `aggregates`.

    All intervals for a key go through one window partition, so reduce them to a bounded number first.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start}, {end}"
    previous_max_end = f"max({end}) OVER ({window_spec} {PRECEDING_ROWS_FRAME})"
    with_starts = with_columns(
        intervals,
        _merged_start=f"if({start} - {previous_max_end} <= {max_gap}, NULL, {start})",
    )
    return (
        with_columns(
            with_starts, _merged_start=f"max(_merged_start) OVER ({window_spec})"
        )
        .groupBy(*keys, "_merged_start")
        .agg(*named_columns(**{end: f"max({end})"}, **aggregates))
        .withColumnRenamed("_merged_start", start)
    )


def find_cross_location_overlaps(
    intervals: DataFrame, keys: Sequence[str], location_column: str, id_column: str
) -> DataFrame:
    """Return pairs of intervals with the same key that overlap by at least a minute at different locations.

    `intervals` are half-open ranges `[start_min, end_min)` in wall-clock minutes, and are scanned several times.
    Each pair appears once, as `first_id < second_id`, with its `overlap_start` and `overlap_end`.

    Two intervals overlap if the later one starts within the earlier one. Each interval first uses four-hour buckets
    to look up the start minutes at other locations that fall within its range, then equi-joins on those
    minutes. The cost scales with the output size, regardless of the number of locations and intervals.
    """
    valid_intervals = intervals.filter("end_min > start_min").selectExpr(
        *keys,
        f"{location_column} AS place",
        f"{id_column} AS id",
        "start_min",
        "end_min",
    )
    later_intervals = valid_intervals.selectExpr(
        *keys,
        "place AS later_place",
        "id AS later_id",
        "start_min AS overlap_start",
        "end_min AS later_end",
    )
    starts = later_intervals.select(*keys, "overlap_start", "later_place").distinct()
    single_location = "if(count(*) = 1, min(later_place), NULL)"
    starts_by_bucket = (
        starts.groupBy(*keys, "overlap_start")
        .agg(*named_columns(only_place=single_location))
        .groupBy(*keys, *named_columns(bucket=f"floor(overlap_start / {_BUCKET_MIN})"))
        .agg(
            *named_columns(
                minutes="collect_list(struct(overlap_start AS minute, only_place))"
            )
        )
    )
    covered_buckets = f"sequence(floor(start_min / {_BUCKET_MIN}), floor((end_min - 1) / {_BUCKET_MIN}))"
    is_overlap = (
        "it.minute >= start_min AND it.minute < end_min AND NOT it.only_place <=> place"
    )
    return (
        join_lookup(
            valid_intervals.selectExpr("*", f"explode({covered_buckets}) AS bucket"),
            starts_by_bucket,
            [*keys, "bucket"],
            "inner",
        )
        .selectExpr(
            *valid_intervals.columns,
            f"explode(filter(minutes, it -> {is_overlap}).minute) AS overlap_start",
        )
        .join(starts, [*keys, "overlap_start"])
        .filter("place != later_place")
        .join(later_intervals, [*keys, "later_place", "overlap_start"])
        .filter("start_min < overlap_start OR id < later_id")
        .selectExpr(
            *keys,
            "least(id, later_id) AS first_id",
            "greatest(id, later_id) AS second_id",
            "overlap_start",
            "least(end_min, later_end) AS overlap_end",
        )
    )
