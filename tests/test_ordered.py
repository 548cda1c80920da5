import random
from itertools import groupby
from statistics import median

import pytest

from shiftledger.analytics.sync_health import volume_anomalies
from shiftledger.operators.ordered import (
    SLICE_COLUMN,
    last_non_null,
    running_min,
    add_running_aggregates,
    slice_by_position,
    slice_by_range,
    total,
)
from shiftledger.operators.staging import drop_repeated_records
from tests.support.feed import make_staged_row
from tests.support.frames import make_df, make_input_df, make_timestamp, collect_sorted

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = rng.choices(["hot", "warm", "cold"], weights=[20, 3, 1], k=300)
    return [
        (key, position, rng.choice([None, None, None, rng.randint(-9, 9)]))
        for position, key in enumerate(keys)
    ]


def compute_expected_running_aggregates(rows):
    values_by_key = {}
    for key, position, value in rows:
        preceding = values_by_key.setdefault(key, [])
        yield position, sum(preceding), min(preceding, default=None), (
            preceding[-1] if preceding else None
        )
        if value is not None:
            preceding.append(value)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by_range", [False, True])
def test_running_aggregates_span_slices(spark, skewed, by_range, descending):
    df = make_df(spark, skewed, key="STRING", place="INT", value="INT")
    sliced_df = (
        slice_by_range(df, ["key"], ["place"])
        if by_range
        else slice_by_position(df, "place", 7)
    )
    aggregated_df = add_running_aggregates(
        sliced_df,
        ["key"],
        ["place"],
        descending,
        a=total("value"),
        b=running_min("value"),
        c=last_non_null("value"),
    )
    expected = sorted(
        compute_expected_running_aggregates(reversed(skewed) if descending else skewed)
    )
    assert collect_sorted(aggregated_df, "place", "a", "b", "c") == expected


def test_skewed_key_is_distributed_evenly_across_slices(spark, skewed):
    sliced_df = slice_by_range(
        make_df(spark, skewed, key="STRING", place="INT", value="INT"),
        ["key"],
        ["place"],
    )
    assert (
        max(size for _, size in collect_sorted(sliced_df.groupBy(SLICE_COLUMN).count()))
        < len(skewed) / 5
    )


def test_consecutive_duplicates_are_dropped_across_slices(spark):
    rng = random.Random(2)
    payloads = ['{"id": 1}', '{"id":1}', '{"id": "1", "bed": 2}']
    repeat_counts = [rng.choice([1, 1, 2, 3, 60]) for _ in range(30)]
    ordered_payloads = [
        payload for count in repeat_counts for payload in [rng.choice(payloads)] * count
    ]
    rows = [
        make_staged_row(1000 - run, payload, run)
        for run, payload in enumerate(ordered_payloads)
    ]
    non_object_rows = [make_staged_row(staging_id, "[]") for staging_id in (1, 2)]

    consecutive_groups = [
        list(group) for _, group in groupby(rows, key=lambda row: row["raw_data"])
    ]
    expected = [
        (group[0]["staging_id"], len(group), group[-1]["staged_at"])
        for group in [*consecutive_groups, *zip(non_object_rows)]
    ]
    deduplicated_df = drop_repeated_records(
        make_input_df(spark, "staged_records", rows + non_object_rows)
    )
    assert collect_sorted(
        deduplicated_df, "staging_id", "n_copies", "last_staged_at"
    ) == sorted(expected)


def test_rolling_median_baselines_span_slices(spark):
    volumes = random.Random(3).choices([0, 5, 10, 20, 21], k=60)
    base_run = {
        "company_id": "a",
        "source_name": "timeclock",
        "status": "success",
        "started_at": make_timestamp(),
    }
    log_rows = [
        {**base_run, "log_id": log_id, "records_fetched": volume}
        for log_id, volume in enumerate(volumes)
    ]
    baselines = {
        log_id: median(volumes[log_id - 5 : log_id])
        for log_id in range(5, len(volumes))
    }
    expected = [
        (log_id, baseline)
        for log_id, baseline in baselines.items()
        if not baseline / 2 <= volumes[log_id] <= baseline * 2
    ]
    anomalies_df = volume_anomalies(
        make_input_df(spark, "import_logs", log_rows), runs_per_slice=3
    )
    assert collect_sorted(anomalies_df, "log_id", "baseline") == expected
