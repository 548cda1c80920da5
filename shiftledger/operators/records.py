"""Transform raw procedure records into typed, validated and fingerprinted rows.

`validate_procedures` and `map_procedures` are the entry points. The individual steps they call expect the
output of `parse_fields`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shiftledger.functions.dates import (
    is_partial_date,
    parse_date,
    parse_local_timestamp,
)
from shiftledger.functions.fields import (
    IS_OBJECT,
    as_exact_text,
    as_text,
    copied,
    is_truthy,
    parse_fields,
    parse_surrogates,
    raw_field_text,
    unwrap_named,
)
from shiftledger.functions.json_text import escape_unprintable, object_text
from shiftledger.functions.sql import (
    with_columns,
    with_columns_once,
    first_true_condition,
)
from shiftledger.functions.text import strip
from shiftledger.rules import FIRST_DAY_HOUR, LAST_DAY_HOUR, TECHNICIAN_SLOTS, FeedRules
from shiftledger.schemas import PROCEDURES_SCHEMA


class FieldMapping(NamedTuple):
    """A column's source JSON key and the rule that extracts its value."""

    key: str
    rule: Callable[[str], str]


FIELDS = {
    "external_id": FieldMapping("id", as_text),
    "external_sheet": FieldMapping("sheet", as_text),
    "hospital_name": FieldMapping("hospital", copied),
    "doctor": FieldMapping("doctor", copied),
    **{slot: FieldMapping(slot, copied) for slot in TECHNICIAN_SLOTS},
    "patient_name": FieldMapping("patient", copied),
    "patient_new": FieldMapping("new_patient", is_truthy),
    "classification": FieldMapping("classification", unwrap_named),
    "procedure_type": FieldMapping("proc", copied),
    "localization": FieldMapping("localization", copied),
    "bed": FieldMapping("bed", as_text),
    "access_type": FieldMapping("access", copied),
    "start_time": FieldMapping("start", copied),
    "end_time": FieldMapping("end", copied),
    "estimated_start": FieldMapping("estimated_start", copied),
    "status": FieldMapping("situation", copied),
    "suspended_reason": FieldMapping("suspended_reason", copied),
    "interrupted": FieldMapping("interrupted", copied),
    "agreement": FieldMapping("agreement", copied),
    "validated": FieldMapping("validated", is_truthy),
}
DATE_KEYS = ("date", "prescription_date")
SHIFT_KEYS = ("work_shift", "start", "estimated_start")
KNOWN_KEYS = tuple(
    dict.fromkeys([*(field.key for field in FIELDS.values()), *DATE_KEYS, *SHIFT_KEYS])
)

# Procedure table columns that are derived from the raw record.
MAPPED_COLUMNS = tuple(
    name for name in PROCEDURES_SCHEMA if name not in ("company_id", "raw_data")
)


def parse_objects(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the records whose `raw_data` is a JSON object, with `keys` parsed for the steps below."""
    return parse_fields(records, keys).filter(IS_OBJECT)


def extract_fields(parsed: DataFrame, fields: Mapping[str, FieldMapping]) -> DataFrame:
    """Add one column for each of `fields`."""
    return with_columns(
        parsed, **{name: field.rule(field.key) for name, field in fields.items()}
    )


def add_external_id(records: DataFrame) -> DataFrame:
    """Add `external_id` to every raw record, valid or not; null if the record is not a JSON object."""
    external_id = f"if({IS_OBJECT}, {as_text('id')}, NULL) AS external_id"
    return parse_fields(records, ["id"]).selectExpr(*records.columns, external_id)


def normalize_dates(parsed: DataFrame) -> DataFrame:
    """Add `procedure_date`, and `date_ok`, which is false if a date is present but cannot be parsed."""
    is_present = is_truthy("date")
    raw_text = raw_field_text("date")
    with_date = with_columns_once(
        parsed, procedure_date=f"if({is_present}, {parse_date(raw_text)}, NULL)"
    )
    return with_columns(
        with_date, date_ok=f"procedure_date IS NOT NULL OR NOT {is_present}"
    )


def normalize_timestamps(parsed: DataFrame) -> DataFrame:
    """Add `prescription_date` and `prescription_ok`. A partial date such as 03/2024 becomes null but is valid."""
    is_present = is_truthy("prescription_date")
    raw_text = raw_field_text("prescription_date")
    with_timestamp = with_columns_once(
        parsed,
        prescription_date=f"if({is_present}, {parse_local_timestamp(raw_text)}, NULL)",
    )
    is_valid = f"prescription_date IS NOT NULL OR NOT {is_present} OR {is_partial_date(raw_text)}"
    return with_columns(with_timestamp, prescription_ok=is_valid)


def add_procedure_shift(parsed: DataFrame) -> DataFrame:
    """Add `work_shift`, and `shift_source`, the key it was derived from.

    A shift provided by the feed takes precedence. Otherwise it is derived from the hour of the actual start,
    falling back to the estimated start. A time without an integer hour gives null.
    """
    start_time = f"if({is_truthy('start')}, {raw_field_text('start')}, {raw_field_text('estimated_start')})"
    with_shift_source = with_columns(
        parsed,
        shift_source=first_true_condition({key: is_truthy(key) for key in SHIFT_KEYS}),
        _hour=strip(f"substring_index({start_time}, ':', 1)"),
    )
    shift = rf"""CASE
        WHEN shift_source IS NULL OR shift_source = 'work_shift' THEN {copied("work_shift")}
        WHEN _hour RLIKE r'^[+-]?\d+\z'
        THEN if(try_cast(_hour AS INT) BETWEEN {FIRST_DAY_HOUR} AND {LAST_DAY_HOUR}, 'dia', 'noite')
    END"""
    return with_columns(with_shift_source, work_shift=shift).drop("_hour")


def add_fingerprint(
    parsed: DataFrame, watched_fields: Sequence[str] = FeedRules.watched_fields
) -> DataFrame:
    """Add `sync_hash`, the MD5 of the watched fields as canonical JSON; null if the record is not an object."""
    watched_json = object_text({key: as_exact_text(key) for key in watched_fields})
    serialized = with_columns_once(
        parse_surrogates(parsed, watched_fields),
        sync_hash=f"if({IS_OBJECT}, {watched_json}, NULL)",
    )
    return with_columns(serialized, sync_hash=f"md5({escape_unprintable('sync_hash')})")


def validate_procedures(
    records: DataFrame,
    columns: Sequence[str] = MAPPED_COLUMNS,
    rules: FeedRules = FeedRules(),
) -> DataFrame:
    """Add the requested procedure `columns` and a `reject_reason` that is null for valid records.

    Only the keys needed for `columns` and for validation are parsed, so request only the columns you need.
    """
    fields = {name: FIELDS[name] for name in columns if name in FIELDS}
    keys = [*DATE_KEYS, *(field.key for field in fields.values())]
    reject_conditions = {
        "not_object": f"NOT {IS_OBJECT}",
        "bad_date": "NOT date_ok",
        "bad_prescription_date": "NOT prescription_ok",
    }
    if rules.reject_missing_ids:
        keys.append("id")
        reject_conditions["no_id"] = f"coalesce({raw_field_text('id')}, '') = ''"
    if "work_shift" in columns:
        keys += SHIFT_KEYS
    if "sync_hash" in columns:
        keys += rules.watched_fields

    parsed = normalize_timestamps(normalize_dates(parse_fields(records, keys)))
    if "work_shift" in columns:
        parsed = add_procedure_shift(parsed)
    if "sync_hash" in columns:
        parsed = add_fingerprint(parsed, rules.watched_fields)
    reject_reason = f"{first_true_condition(reject_conditions)} AS reject_reason"
    return extract_fields(parsed, fields).selectExpr(
        *records.columns, *columns, reject_reason
    )


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) based on `reject_reason`."""
    valid = validated.filter("reject_reason IS NULL").drop("reject_reason")
    return valid, validated.filter("reject_reason IS NOT NULL")


def map_procedures(
    records: DataFrame,
    columns: Sequence[str] = MAPPED_COLUMNS,
    rules: FeedRules = FeedRules(),
) -> DataFrame:
    """Return the valid records with the requested procedure `columns` added."""
    valid, _ = split_rejects(validate_procedures(records, columns, rules))
    return valid
