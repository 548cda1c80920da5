import json
from datetime import date

import pytest

from shiftledger.operators.paging import (
    explode_page_records,
    truncate_at_last_page,
    filter_sync_window,
    page_by_date,
    pull_progress,
    read_envelopes,
)
from shiftledger.operators.staging import stage_raw
from shiftledger.sources.feed_pages import land_pages, scan_pages
from tests.support.feed import make_pull_marker
from tests.support.frames import make_df, make_input_df, collect_sorted
from tests.support.plans import recorded_plans

ABSENT, BROKEN = "absent", "broken"

# (total on page 1, page sizes, expected record count, expected stop reason), with a requested page size of 2.
PAGINATION_CASES = [
    (5, [2, 2, 1], 5, "total_reached"),
    (3, [2, 2, 2], 4, "total_reached"),
    (9, [2, 1, 2], 3, "short_page"),
    (9, [3, 3, 1], 7, "short_page"),
    (9, [2, 0, 2], 2, "empty_page"),
    (9, [2, BROKEN, 2], 2, "not_object"),
    (9, [2, ABSENT, 2], 2, "missing_page"),
    (9, [2, 2, 2, 2], 8, "missing_page"),
    (9, [ABSENT, 2], 0, "missing_page"),
    (9, [], 0, "missing_page"),
    (None, [2, 2], 2, "total_reached"),
]


def make_feed_pages_df(spark, bodies):
    rows = [
        {"pull_id": 1, "page_no": page_no, "body": body}
        for page_no, body in enumerate(bodies, start=1)
    ]
    return make_input_df(spark, "feed_pages", rows)


@pytest.fixture(scope="module")
def landed(spark):
    def make_page_body(total, size):
        return (
            "<html>"
            if size == BROKEN
            else json.dumps({"total": total, "data": [{}] * size})
        )

    rows = [
        {
            "pull_id": pull_id,
            "page_no": page_no,
            "body": make_page_body(total if page_no == 1 else 1, size),
        }
        for pull_id, (total, sizes, _, _) in enumerate(PAGINATION_CASES)
        for page_no, size in enumerate([2, *sizes])
        if size != ABSENT
    ]
    pulls_df = make_input_df(
        spark,
        "feed_pulls",
        [make_pull_marker(pull_id, 0) for pull_id in range(len(PAGINATION_CASES))],
    )
    return make_input_df(spark, "feed_pages", rows + rows[::-2]), pulls_df


def test_read_envelopes_handles_valid_and_malformed_pages(spark):
    # Most of these bodies are intentionally malformed.
    expected = {
        '{"total": 3,\n "data": [{}, 1, null]}': (True, 3, 3),
        '{"total": "3", "data": [{}]}': (True, 0, 1),
        '{"total": 3.0, "data": {"a": 1}}': (True, 0, 0),
        '{"data": "[1]", "total": 4}': (True, 4, 0),
        '{"total": 99999999999999999999, "data": [[]]}': (True, 0, 1),
        '{"Total": 3, "Data": [{}]}': (True, 0, 0),
        **dict.fromkeys([None, "", "[]", '[{"total": 1}]', "<html>"], (False, 0, 0)),
        **dict.fromkeys(['{"total": 3, "data": [{}', "{} {}"], (False, 0, 0)),
        **dict.fromkeys(
            ['{"total":1}],"x":[2', '{"total":1}],"closed":true}', "{},{}"],
            (False, 0, 0),
        ),
    }
    actual = collect_sorted(read_envelopes(make_feed_pages_df(spark, expected)))
    assert [row[2:] for row in actual] == list(expected.values())


def test_pull_progress_reports_record_count_and_stop_reason(landed):
    pages_df, pulls_df = landed
    progress_df = pull_progress(read_envelopes(pages_df), pulls_df)
    expected = [
        (pull_id, record_count, reason)
        for pull_id, (_, _, record_count, reason) in enumerate(PAGINATION_CASES)
    ]
    assert (
        collect_sorted(progress_df, "pull_id", "records_collected", "stop_reason")
        == expected
    )


def test_records_are_numbered_across_pages_and_slices(landed):
    pages_df, pulls_df = landed
    records_df = explode_page_records(
        pages_df,
        truncate_at_last_page(read_envelopes(pages_df), pulls_df, pages_per_slice=2),
    )
    expected = [
        (pull_id, i + 1)
        for pull_id, (_, _, record_count, _) in enumerate(PAGINATION_CASES)
        for i in range(record_count)
    ]
    assert collect_sorted(records_df, "pull_id", "arrival_no") == expected


@pytest.mark.parametrize(
    "data",
    [[{"id": 1}, '{"id": 2}'], ["text", "", None, 0, "0", [], True, {"id": 'a"b'}]],
)
def test_explode_preserves_json_types_and_values(spark, data):
    pages_df = make_feed_pages_df(spark, [json.dumps({"total": 1, "data": data})])
    included_pages_df = truncate_at_last_page(
        read_envelopes(pages_df),
        make_input_df(spark, "feed_pulls", [make_pull_marker(1, 0)]),
    )
    assert [
        json.loads(text)
        for _, text in collect_sorted(
            explode_page_records(pages_df, included_pages_df), "pos", "raw_data"
        )
    ] == data


def test_explode_preserves_raw_element_text(spark):
    elements = [
        "1e400",
        "12345678901234567890.123456789",
        r'"\ud83d,]"',
        r'{"a": "\\", "b": [{"c": [[1, 2], {}]}, 3]}',
    ]
    elements += ["[ ]", '{ "data" : [1,2] }', r'"\"}é"', "-0"]
    body = (
        ' {"data": [9], "x": {"data": [8, 7]}, "d\\u0061ta" :\n[ '
        + " ,\r\n".join(elements)
        + '\t] , "y": [6, 5]}\n'
    )
    pages_df = make_feed_pages_df(spark, [body])
    included_pages_df = truncate_at_last_page(
        read_envelopes(pages_df),
        make_input_df(spark, "feed_pulls", [make_pull_marker(1, 0)]),
    )
    assert collect_sorted(
        explode_page_records(pages_df, included_pages_df), "pos", "raw_data"
    ) == list(enumerate(elements))


def test_explode_splits_object_arrays_regardless_of_page_layout(spark):
    shallow_objects = [r'{"a": "]}\",{", "b": {"c": 1}}', '{ "data" : [1,2] }', "{}"]
    nested_object = '{"a": [{"b": [{}]}]}'
    layouts = [
        ('{"total":3,"data":[%s]}', shallow_objects),
        (
            ' { "x" : {"data": [8]} , "y" : [1, "]"] , "d\\u0061ta" : [ %s\n] , "z" : -1.5e+3 }\n',
            shallow_objects,
        ),
        ('{"data": [{"id": 9}], "data": [%s]}', shallow_objects),
        ('{"data": [%s], "x": [[[{"id": 9}, {"id": 8}]]]}', shallow_objects),
        ('{"data": [%s]}', [*shallow_objects, nested_object, *shallow_objects]),
        ('{"data": [%s]}', [*shallow_objects, "null"]),
    ]
    pages_df = make_feed_pages_df(
        spark, [layout % " ,\n".join(elements) for layout, elements in layouts]
    )
    included_pages_df = pages_df.selectExpr(
        "pull_id", "page_no", "1 AS n_records", "0 AS records_before"
    ).distinct()
    actual = collect_sorted(
        explode_page_records(pages_df, included_pages_df),
        "pull_id",
        "page_no",
        "pos",
        "raw_data",
    )
    assert [row[-1] for row in actual] == [
        element for _, elements in layouts for element in elements
    ]


def test_staging_filters_pages_by_pull_before_parsing(spark):
    page_rows = [
        {"pull_id": n, "page_no": 1, "body": f'{{"total": 1, "data": [{{"id": {n}}}]}}'}
        for n in (1, 2, 3)
    ]
    pulls_df = make_input_df(
        spark, "feed_pulls", [make_pull_marker(1, 0), make_pull_marker(3, 30)]
    )
    runs_df = pulls_df.selectExpr(
        "*", "'north' AS company_id", "string(pull_id) AS import_id"
    )
    with recorded_plans() as plans:
        staged_df = stage_raw(
            runs_df, make_input_df(spark, "feed_pages", page_rows).repartition(2)
        )
    assert "LeftSemi" in plans[0].rpartition("from_json")[2]
    assert collect_sorted(staged_df, "staging_id", "raw_data") == [
        (1, '{"id": 1}'),
        (2, '{"id": 3}'),
    ]


def test_landed_pages_round_trip_unchanged(spark, tmp_path):
    bodies = ['{"total": 1,\r\n"data": ["é"]}', None, ""]
    land_pages(make_feed_pages_df(spark, bodies), str(tmp_path))
    (tmp_path / "today").mkdir()
    (tmp_path / "today" / "pull-2-page-1.json").write_text(
        '{\n"data": "ç"}', encoding="utf-8"
    )
    (tmp_path / "today" / "pull-2-page-2.json").write_text(" ")
    (tmp_path / "today" / "pull-2-page-3.json").touch()
    expected = [
        (1, 1, bodies[0]),
        (1, 2, None),
        (1, 3, ""),
        (2, 1, '{\n"data": "ç"}'),
        (2, 2, " "),
    ]
    assert collect_sorted(scan_pages(spark, str(tmp_path))) == expected


def test_sync_window_extends_into_next_month(spark):
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 2),
        date(2024, 2, 3),
        None,
    ]
    filtered_df = filter_sync_window(
        make_df(spark, zip(days), day="DATE"), "day", date(2024, 1, 31)
    )
    assert collect_sorted(filtered_df) == [(days[1],), (days[2],)]


def test_page_by_date_sorts_descending_with_nulls_last(spark):
    rows = [
        ("a", "9", date(2024, 1, 1)),
        ("a", "10", date(2024, 1, 1)),
        ("a", "1", None),
        ("a", "5", date(2024, 1, 2)),
    ]
    paged_df = page_by_date(
        make_df(spark, rows, company_id="STRING", id="STRING", day="DATE"),
        "day",
        "id",
        page_length=3,
    )
    expected = [(1, 0, "5", 4), (1, 1, "10", 4), (1, 2, "9", 4), (2, 0, "1", 4)]
    assert collect_sorted(paged_df, "page_no", "pos", "id", "total") == expected
