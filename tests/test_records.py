import json
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from shiftledger.analytics.feed_profile import schema_drift
from shiftledger.functions.fields import (
    as_text,
    copied,
    is_truthy,
    parse_fields,
    unwrap_named,
)
from shiftledger.operators.records import map_procedures, validate_procedures
from shiftledger.rules import FeedRules
from tests.support.feed import compute_expected_fingerprint, make_staged_row
from tests.support.frames import make_input_df, collect_sorted


def staging(spark, records):
    return make_input_df(
        spark,
        "staged_records",
        [make_staged_row(index, record) for index, record in enumerate(records)],
    )


def collect_validation_results(spark, records, *columns, rules=FeedRules()):
    validated_df = validate_procedures(staging(spark, records), columns, rules)
    return [
        row[1:]
        for row in collect_sorted(validated_df, "staging_id", *columns, "reject_reason")
    ]


def test_field_conversions_distinguish_missing_keys_nulls_and_quoted_literals(spark):
    expected = {
        "{}": ("", "", False),
        '{"V": 1}': ("", "", False),
        '{"other": {"v": null}}': ("", "", False),
        '{"v": null}': (None, "None", False),
        '{"v": "null"}': ("null", "null", True),
        '{"v": ""}': ("", "", False),
        '{"v": " "}': (" ", " ", True),
        '{"v": 0}': ("0", "0", False),
        '{"v": 0, "other": "0"}': ("0", "0", False),
        '{"v": "0"}': ("0", "0", True),
        '{"v": "\\u0030"}': ("0", "0", True),
        '{"v": 0.00}': ("0.0", "0.0", False),
        '{"v": "N"}': ("N", "N", True),
        '{"v": true}': ("true", "True", True),
        '{"v": "true"}': ("true", "true", True),
        '{"v": false}': ("false", "False", False),
        '{"v": "false"}': ("false", "false", True),
        '{"v": [ ]}': ("[]", "[]", False),
        '{"v": "[]"}': ("[]", "[]", True),
        '{"v": {}}': ("{}", "{}", False),
        '{"v": [0]}': ("[0]", "[0]", True),
        '{"v": 123456789012345678901234}': (
            "123456789012345678901234",
            "123456789012345678901234",
            True,
        ),
        '{"v": "first", "v": null}': (None, "None", False),
        '{"v": null, "v": "last"}': ("last", "last", True),
    }
    parsed_df = parse_fields(staging(spark, expected), ["v"])
    actual = collect_sorted(
        parsed_df, "raw_data", copied("v"), as_text("v"), is_truthy("v")
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_unwrap_named_extracts_name_from_objects(spark):
    expected = {
        '{"v": {"name": "Agudo"}}': "Agudo",
        '{"v": {"name": "a", "name": "b"}}': "b",
        '{"v": {"name": 3}}': "3",
        '{"v": {"name": null}}': None,
        '{"v": {"code": 1}}': "",
        '{"v": "Agudo"}': "Agudo",
        '{"v": "{\\"name\\":1}"}': '{"name":1}',
        '{"v": null}': None,
        "{}": "",
    }
    assert (
        dict(
            collect_sorted(
                parse_fields(staging(spark, expected), ["v"]),
                "raw_data",
                unwrap_named("v"),
            )
        )
        == expected
    )


def test_record_must_be_single_well_formed_json_object(spark):
    # These inputs are intentionally invalid.
    invalid_records = [
        None,
        "",
        " ",
        "null",
        "0",
        '""',
        '"{}"',
        "[]",
        "[{}]",
        "{",
        '{"id": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    nonstandard_json = [
        "{'id': 1}",
        '{"id": NaN}',
        '{"id": 01}',
        '{"id": 1,}',
        '{"note": "a\nb"}',
        '{"id": "\\x"}',
    ]
    assert set(
        collect_validation_results(spark, invalid_records + nonstandard_json)
    ) == {("not_object",)}
    assert set(
        collect_validation_results(
            spark, ["{}", ' \n{"id":\n1}\t', '{"x": {"a": 1, "a": 2}}']
        )
    ) == {(None,)}


def test_procedure_date_parsing(spark):
    valid_result = (date(2024, 3, 5), None)
    expected = {
        **dict.fromkeys(
            ["05/03/2024", "5/3/2024", "\xa005/03/2024\t", "2024-03-05", "2024-3-5"],
            valid_result,
        ),
        **dict.fromkeys(["", None, False], (None, None)),
        **dict.fromkeys(
            [
                "31/02/2024",
                "03/2024",
                "2024",
                2024,
                "05/03/24",
                "05/03/2024 08:30",
                " ",
                "0",
                "01/01/0000",
                "٥/3/2024",
            ],
            (None, "bad_date"),
        ),
        "29/02/2024": (date(2024, 2, 29), None),
    }
    assert collect_validation_results(
        spark, [{"date": text} for text in expected], "procedure_date"
    ) == list(expected.values())


def test_prescription_date_parsing(spark):
    expected = {
        **dict.fromkeys(
            [
                "05/03/2024 08:30",
                " 5/3/2024 8:30 ",
                "2024-03-05T08:30",
                "2024-03-05 08:30:00",
            ],
            (datetime(2024, 3, 5, 8, 30), None),
        ),
        "05/03/2024": (datetime(2024, 3, 5), None),
        "05/03/2024 23:59:59": (datetime(2024, 3, 5, 23, 59, 59), None),
        "10/03/2024 02:30": (datetime(2024, 3, 10, 2, 30), None),
        **dict.fromkeys(
            ["", None, "03/2024", "03/2024 1/2", "on 05/03/2024"], (None, None)
        ),
        **dict.fromkeys(
            ["ontem", "05/03/2024T08:30", "05/03/2024  8:30"],
            (None, "bad_prescription_date"),
        ),
        **dict.fromkeys(
            ["05/03/2024 24:00", "05/03/2024 8:3", "2024-03-05 08:30Z"],
            (None, "bad_prescription_date"),
        ),
    }
    records = [{"prescription_date": text} for text in expected]
    assert collect_validation_results(spark, records, "prescription_date") == list(
        expected.values()
    )


def test_work_shift_falls_back_to_start_then_estimated_start(spark):
    cases = [
        ({"work_shift": "tarde", "start": "22:00"}, "tarde"),
        *(({"start": start}, "dia") for start in ["07:00", "18:59", " +08 :00", 9]),
        *(
            ({"start": start}, "noite")
            for start in ["06:59", "19:00", "25:00", "-8", "9" * 30]
        ),
        ({"work_shift": 0, "start": "", "estimated_start": "20:00"}, "noite"),
        ({"start": "8h", "estimated_start": "08:00"}, None),
        ({}, ""),
        ({"work_shift": None}, None),
        ({"work_shift": 0}, "0"),
    ]
    assert collect_validation_results(
        spark, [record for record, _ in cases], "work_shift"
    ) == [(shift, None) for _, shift in cases]


def test_known_fingerprints(spark):
    records = [{}, {"doctor": "unwatched"}, {"bed": None}, {"bed": 12}, {"bed": "12"}]
    empty_hash, unwatched_hash, null_hash, number_hash, string_hash = (
        row[0] for row in collect_validation_results(spark, records, "sync_hash")
    )
    assert empty_hash == unwatched_hash == "43c85af6966823ae1c6735698e06bb9a"
    assert null_hash == "c04a88552a8b6f730f70d9a5435a2bda"
    assert number_hash == string_hash


_VALUES = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.text()
    | st.text('"\\/,: u\b\t\n\f\r\x00\x7fÉ🛏')
)
_RECORDS = st.dictionaries(
    st.sampled_from(FeedRules.watched_fields), _VALUES, min_size=1
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(records=st.lists(_RECORDS, min_size=20, max_size=20), escaped=st.booleans())
def test_fingerprints_match_stdlib_implementation(spark, records, escaped):
    records = [*records, {"bed": "".join(map(chr, range(0x250))) + "🛏" * 3000}]
    json_records = [json.dumps(record, ensure_ascii=escaped) for record in records]
    assert collect_validation_results(spark, json_records, "sync_hash") == [
        (compute_expected_fingerprint(record), None) for record in records
    ]


def test_watched_fields_and_missing_id_rejection_are_configurable(spark):
    rules = FeedRules(watched_fields=("doctor",), reject_missing_ids=True)
    records = [{"id": 0, "doctor": "A"}, {"id": 0, "doctor": "B"}, {"id": None}, {}]
    first, second, null_id, missing_id = collect_validation_results(
        spark, records, "sync_hash", rules=rules
    )
    assert first[0] != second[0]
    assert [first[1], null_id[1], missing_id[1]] == [None, "no_id", "no_id"]


def test_map_procedures_produces_typed_columns_and_preserves_raw_data(spark):
    record = {
        "id": 1001,
        "new_patient": 1,
        "classification": {"name": "Agudo"},
        "proc": "HD",
        "extra": [1],
    }
    mapped_df = map_procedures(staging(spark, [record, {"date": "never"}]))
    columns = [
        "external_id",
        "patient_new",
        "validated",
        "classification",
        "procedure_type",
        "doctor",
        "raw_data",
    ]
    assert collect_sorted(mapped_df, *columns) == [
        ("1001", True, False, "Agudo", "HD", "", json.dumps(record))
    ]


def test_schema_drift_ignores_json_syntax_inside_strings(spark):
    record = '{"id": "x", "id": -1.5e3, "a\\": 1": "\\": [", "b2" : ["c", {"d": 1, "d": 2}], "bed": "true", "e": {}}'
    field_types = dict(
        collect_sorted(
            schema_drift(staging(spark, [record, "[]"])), "field_name", "json_type"
        )
    )
    present_field_types = {
        name: json_type
        for name, json_type in field_types.items()
        if json_type != "missing"
    }
    assert present_field_types == {
        "id": "number",
        'a": 1': "string",
        "b2": "array",
        "bed": "string",
        "e": "object",
    }
    assert len(field_types) == 33


def test_malformed_json_cannot_bypass_validation_by_closing_parser_wrapper(spark):
    # These records are intentionally malformed.
    long_key = f'"{"k" * 60_000}'
    open_brackets = "[" * 1500
    malformed = [
        '{"id":1}],"x":[2',
        '{"id":1}],"closed":true}',
        '{"id":1}]}',
        '{"id":1},{"id":2}',
        '{"id":"',
    ]
    malformed += [
        f'{{{long_key}\\x": 1}}',
        f'{{{long_key}": 1}} 2',
        f'{{"id": 1, "x": {open_brackets},{"]" * 1500}}}',
        open_brackets,
    ]
    assert collect_validation_results(spark, malformed) == [("not_object",)] * len(
        malformed
    )


def test_fingerprint_preserves_unpaired_surrogates(spark):
    beds = [
        r"\ud83d",
        r"a\uDE00é",
        r"\ud83d\ude00",
        r"\ude00\ud83d😀",
        r"\\ud83d",
        r"\\\ud83dABCD",
        r"\ud7ff",
        "?",
    ]
    records = [f'{{"bed": "{bed}", "start": true, "end": null}}' for bed in beds]
    assert collect_validation_results(spark, records, "sync_hash") == [
        (compute_expected_fingerprint(json.loads(record)), None) for record in records
    ]


def test_schema_drift_profiles_keys_of_any_length(spark):
    record = (
        f'{{"{"k" * 60_000}": {"[" * 1500}{"]" * 1500}, "\\u00e9\\"": 1e400, "": ""}}'
    )
    unknown_fields = collect_sorted(
        schema_drift(staging(spark, [record])).filter("NOT is_known"),
        "field_name",
        "json_type",
    )
    assert unknown_fields == [("", "string"), ("k" * 60_000, "array"), ('é"', "number")]
