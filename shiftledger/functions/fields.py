"""Accessors for the loosely typed JSON fields in the `raw_data` column.

The feed mixes numbers, booleans and strings in the same field, and a missing key is distinct from null.
`parse_fields` parses each record once; the accessors take a key and apply a specific coercion rule to its value.

Values are parsed as strings, which costs half as much as parsing and casting variants. Strings cannot distinguish
a missing key from null, or `false` from `"false"`, so ambiguous fields are reparsed as variants.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from shiftledger.functions.json_text import (
    SURROGATE_MARKER,
    READ_OPTIONS,
    mark_surrogates,
    may_hold_string,
    parse_object,
    reduce_to_parser_limits,
)
from shiftledger.functions.sql import with_columns, literal, literals

IS_OBJECT = "(_record IS NOT NULL)"

_JSON_TEXT = "coalesce(_reduced, raw_data)"

# Spark's string representations of false, zero and empty containers.
_FALSY_LITERALS = literals(["false", "0", "0.0", "-0.0", "[]", "{}"])


def parse_fields(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Parse the record's top-level `keys` into internal columns. Duplicate keys resolve to the last value."""
    record = parse_object(_JSON_TEXT, _string_fields_ddl(keys))
    parse_expr = f"transform(array({reduce_to_parser_limits('raw_data')}), _reduced -> struct(_reduced, {record}))"
    return df.drop("_reduced", "_record").selectExpr(
        "*", f"inline({parse_expr}) AS (_reduced, _record)"
    )


def parse_surrogates(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reparse `keys` for `as_exact_text` in the few records where an unpaired surrogate may have become `?`."""
    schema = literal(f"STRUCT<{_string_fields_ddl(keys)}>")
    may_have_surrogate = " OR ".join(
        f"contains({raw_field_text(key)}, '?')" for key in keys
    )
    marked_record = (
        f"from_json({mark_surrogates(_JSON_TEXT)}, {schema}, {READ_OPTIONS})"
    )
    return with_columns(
        parsed_df, _marked=f"if({may_have_surrogate}, {marked_record}, NULL)"
    )


def raw_field_text(key: str) -> str:
    """Return the value as a string, or null if the value is null or the key is missing."""
    return f"_record.`{key}`"


def copied(key: str) -> str:
    """Return the source value, preserving explicit nulls and defaulting to `''` if the key is missing."""
    return (
        f"coalesce({raw_field_text(key)}, if({_parse_variant(key)} IS NULL, '', NULL))"
    )


def as_text(key: str) -> str:
    """Return the value as a non-null string. Null becomes `'None'`, and booleans become `'True'` or `'False'`."""
    text = raw_field_text(key)
    python_literal = f"map('null', 'None', 'true', 'True', 'false', 'False')[to_json({_parse_variant(key)})]"
    return f"if({text} NOT IN ('true', 'false'), {text}, coalesce({python_literal}, {text}, ''))"


def as_exact_text(key: str) -> str:
    """Like `as_text`, but replace surrogates with markers so that unpaired surrogates can also be hashed."""
    return f"if(contains(_marked.`{key}`, '{SURROGATE_MARKER}'), _marked.`{key}`, {as_text(key)})"


def is_truthy(key: str) -> str:
    """Return false for a missing key, null, false, zero, `''`, `[]` or `{}`. The strings `'N'` and `'0'` are truthy."""
    text = raw_field_text(key)
    is_string = _is_string(key, start=f"""concat({text}, '"')""")
    return f"if({text} IN ({_FALSY_LITERALS}), {is_string}, coalesce({text}, '') != '')"


def unwrap_named(key: str) -> str:
    """Like `copied`, but extract the `name` field if the value is an object."""
    text = raw_field_text(key)
    is_object = f"""startswith({text}, '{{') AND NOT {_is_string(key, start="'{'")}"""
    fallback = f"if({_parse_variant('name', text)} IS NULL, '', NULL)"
    name = (
        f"coalesce(from_json({text}, 'name STRING', {READ_OPTIONS}).name, {fallback})"
    )
    return f"if({is_object}, {name}, {copied(key)})"


def _string_fields_ddl(keys: Iterable[str]) -> str:
    return ", ".join(f"`{key}`: STRING" for key in dict.fromkeys(keys))


def _parse_variant(key: str, text: str = _JSON_TEXT) -> str:
    return f"from_json({text}, '`{key}` VARIANT', {READ_OPTIONS}).`{key}`"


def _is_string(key: str, start: str) -> str:
    return f"({may_hold_string('raw_data', start)} AND schema_of_variant({_parse_variant(key)}) <=> 'STRING')"
