import pytest

from shiftledger.operators.audit import add_expected_next_run
from shiftledger.operators.merge import (
    classify_changes,
    merge_changed,
    upsert,
    upsert_dimension,
)
from shiftledger.operators.tenants import attach_tenant
from tests.support.feed import COMPANIES
from tests.support.frames import make_df, make_input_df, make_timestamp, collect_sorted

SCHEMA = {"id": "INT", "digest": "STRING", "note": "STRING"}


@pytest.fixture
def stored(spark):
    return make_df(
        spark,
        [(1, "a", "old"), (2, "a", "old"), (3, None, "old"), (4, "a", "old")],
        **SCHEMA
    )


@pytest.fixture
def incoming(spark):
    return make_df(
        spark,
        [(1, "a", "new"), (2, "b", "new"), (3, "a", "new"), (5, "a", "new")],
        **SCHEMA
    )


def test_row_is_unchanged_only_when_hash_matches(stored, incoming):
    classified_df = classify_changes(incoming, stored, ["id"], "digest")
    assert dict(collect_sorted(classified_df, "id", "change_type")) == {
        1: "unchanged",
        2: "updated",
        3: "updated",
        5: "inserted",
    }


def test_all_matched_rows_are_updated_without_hash_column(stored, incoming):
    classified_df = classify_changes(incoming, stored, ["id"])
    assert dict(collect_sorted(classified_df, "id", "change_type")) == {
        1: "updated",
        2: "updated",
        3: "updated",
        5: "inserted",
    }


def test_changes_are_classified_against_previous_run(spark, stored):
    runs_df = make_df(
        spark,
        [(1, "b", "1"), (1, "b", "2"), (1, "a", "3"), (9, "a", "1"), (9, "a", "2")],
        **SCHEMA
    )
    classified_df = classify_changes(runs_df, stored, ["id"], "digest", order=["note"])
    changes = [
        change
        for _, _, change in collect_sorted(classified_df, "id", "note", "change_type")
    ]
    assert changes == ["updated", "unchanged", "updated", "inserted", "unchanged"]


def test_merge_and_upsert_preserve_existing_keys(stored, incoming):
    merged = dict(
        collect_sorted(merge_changed(stored, incoming, ["id"], "digest"), "id", "note")
    )
    assert merged == {1: "old", 2: "new", 3: "new", 4: "old", 5: "new"}
    assert dict(
        collect_sorted(upsert(stored, incoming, ["id"]), "id", "note")
    ) == merged | {1: "new"}


def test_upsert_dimension_preserves_ids_and_deduplicates_names(spark):
    existing_df = make_df(
        spark, [("kept", "a", "Ana")], id="STRING", tenant="STRING", name="STRING"
    )
    names_df = make_df(
        spark,
        [("a", "Ana"), ("a", "ANA"), ("a", "ANA"), ("aA", "NA")],
        tenant="STRING",
        name="STRING",
    )
    merged_df = upsert_dimension(existing_df, names_df, ["tenant", "name"], "id")
    rerun_df = upsert_dimension(
        merged_df.drop("is_new"), names_df, ["tenant", "name"], "id"
    )
    assert collect_sorted(merged_df.filter("is_new"), "name") == [("ANA",), ("NA",)]
    assert collect_sorted(merged_df.filter("NOT is_new"), "id", "name") == [
        ("kept", "Ana")
    ]
    assert len(set(collect_sorted(merged_df, "id"))) == 3
    assert collect_sorted(rerun_df, "id", "is_new") == collect_sorted(
        merged_df, "id", "false"
    )


def test_slug_must_match_exactly_one_company(spark):
    slugs_df = make_df(
        spark,
        zip(["north-clinic", "North-Clinic", "twins", None]),
        company_slug="STRING",
    )
    assert collect_sorted(
        attach_tenant(slugs_df, make_input_df(spark, "companies", COMPANIES))
    ) == [
        (None, None, "unknown_slug"),
        ("North-Clinic", None, "unknown_slug"),
        ("north-clinic", "north", None),
        ("twins", None, "ambiguous_slug"),
    ]


def test_feed_sync_interval_is_shorter_during_daytime(spark):
    # In local time these are 06:59, 07:00, 18:59 and 19:00.
    interval_by_minute = {-121: 60, -120: 15, 599: 15, 600: 60}
    rows = [
        (make_timestamp(minute), "procedure_feed") for minute in interval_by_minute
    ] + [(make_timestamp(700), "timeclock")]
    log_df = add_expected_next_run(
        make_df(spark, rows, finished_at="TIMESTAMP", source_name="STRING")
    )
    next_run_times = [row[-1] for row in collect_sorted(log_df)]
    assert next_run_times == [
        *(
            make_timestamp(minute + interval)
            for minute, interval in interval_by_minute.items()
        ),
        None,
    ]
