"""Strict JSON parsing and canonical JSON serialization."""

from __future__ import annotations

import json
import secrets
from collections.abc import Mapping

from shiftledger.functions.sql import let, literal, prefix_scan

# Parser options that accept only standard JSON and raise Spark's configurable size limits to the maximum.
READ_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_malformed',
    'maxNestingDepth', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}')"""

# Sentinel generated randomly in each process so that it does not collide with input data.
SURROGATE_MARKER = f"_{secrets.token_hex(8)}"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PLAIN = r'[^"\[\]{}]*+'
_FLAT_CONTAINER = rf"[\[{{]{_PLAIN}(?:{_STRING}{_PLAIN})*+[\]}}]"
_SHALLOW_OBJECT = rf"\{{{_PLAIN}(?:(?:{_STRING}|{_FLAT_CONTAINER}){_PLAIN})*+\}}"
_WHITE_SPACE = r"' \t\n\r'"
_MAX_KEY_LENGTH = 8000
_MAX_NESTING_DEPTH = 100

# Control characters that have a two-character JSON escape sequence.
_SHORT_ESCAPES = {"\b": r"\b", "\t": r"\t", "\n": r"\n", "\f": r"\f", "\r": r"\r"}


def parse_object(text: str, fields_ddl: str) -> str:
    """Parse `text` into a struct. Return null unless it is exactly one well-formed JSON object matching `fields_ddl`.

    `from_json` stops after the first value and returns partial results on error. To validate the whole input, it
    is wrapped in a two-element array with a trailing sentinel, which the parser reaches only if the input is valid.
    """
    wrapped_json = f"""concat('{{"{SURROGATE_MARKER}":[', {text}, ',{{"{SURROGATE_MARKER}":true}}]}}')"""
    wrapper_schema = literal(
        f"{SURROGATE_MARKER} ARRAY<{parsed_type(fields_ddl)}>, _malformed STRING"
    )
    is_valid = f"_frame._malformed IS NULL AND size(_frame.{SURROGATE_MARKER}) = 2 AND get(_frame.{SURROGATE_MARKER}, 1).{SURROGATE_MARKER}"
    return let(
        f"if({is_valid}, _frame.{SURROGATE_MARKER}[0], NULL)",
        _frame=f"from_json({wrapped_json}, {wrapper_schema}, {READ_OPTIONS})",
    )


def parsed_type(fields_ddl: str) -> str:
    """Return the DDL type of the struct produced by `parse_object`."""
    return f"STRUCT<{fields_ddl}, {SURROGATE_MARKER}: BOOLEAN>"


def reduce_to_parser_limits(text: str) -> str:
    """Prune a well-formed JSON object that exceeds Spark's parser limits. Return null for any other input.

    Regardless of options, Spark cannot read keys over 50,000 characters or return values nested over 1,000 levels
    deep. Very long keys and deeply nested containers are therefore emptied. No rule depends on either.
    """
    valid_character = r'[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}'
    long_key_or_string = (
        rf'(")(?:{valid_character}){{{_MAX_KEY_LENGTH},}}+(")(?=\s*+:)|({_STRING}?)'
    )
    shallow_tokens = f"filter(_tokens, (_token, _n) -> least(_depths[_n], get(_depths, _n - 1)) <= {_MAX_NESTING_DEPTH})"
    pruned_json = _with_tokens("_short", f"concat_ws('', {shallow_tokens})")
    validated_json = let(
        f"if({parse_object('_short', f'{SURROGATE_MARKER}_: INT')} IS NOT NULL, {pruned_json}, NULL)",
        _short=f"regexp_replace({text}, {literal(long_key_or_string)}, '$1$2$3')",
    )
    return f"if(octet_length({text}) > 2000 AND json_object_keys({text}) IS NULL, {validated_json}, NULL)"


def member_texts(text: str, element_separator: str = "','") -> str:
    """Extract the raw text of each `"key": value` member from a well-formed object of any size and depth."""
    delimiter = f"""CASE
        WHEN _n = 0 OR _depths[_n] = 0 THEN ''
        WHEN _depths[_n] <= 2 AND endswith(_token, ',') THEN if(_depths[_n] = 1, chr(1), {element_separator})
    END"""
    delimited_tokens = f"transform(_tokens, (_token, _n) -> coalesce({_drop_last_byte('_token')} || {delimiter}, _token))"
    members = f"filter(split(concat_ws('', {delimited_tokens}), chr(1)), _member -> contains(_member, ':'))"
    return _with_tokens(text, members)


def member_key(member: str) -> str:
    """Extract the decoded key from a member returned by `member_texts`."""
    decoded_key = f"from_json('[' || _key || ']', 'ARRAY<STRING>', {READ_OPTIONS})[0]"
    quoted_key = f"regexp_substr({member}, {literal(_STRING)})"
    return let(
        rf"""if(contains(_key, '\\'), {decoded_key}, btrim(_key, '"'))""",
        _key=quoted_key,
    )


def member_type(member: str) -> str:
    """Infer the JSON value type of a member returned by `member_texts`."""
    first_character = (
        f"regexp_extract({member}, {literal(rf'{_STRING}\s*+:\s*+(.)')}, 1)"
    )
    types = """'"', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean', 'n', 'null'"""
    return f"coalesce(map({types})[{first_character}], 'number')"


def element_texts(text: str, key: str) -> str:
    """Extract the raw text of each array element under `key` in a well-formed object. The array must not be empty."""
    key_pattern = "".join(rf"(?:{char}|(?i:\\u{ord(char):04x}))" for char in key)
    return f"coalesce({_extract_shallow_objects(text, key_pattern)}, {_extract_array_elements(text, key_pattern)})"


def mark_surrogates(text: str) -> str:
    """Replace the `\\u` prefix of each escaped surrogate in JSON `text` with `SURROGATE_MARKER`.

    Spark strings cannot hold unpaired surrogates. The marker preserves them through parsing for `escape_unprintable`.
    """
    return rf"regexp_replace(replace({text}, r'\\', r'\u005c'), r'\\u(?=[dD][89a-fA-F])', '{SURROGATE_MARKER}')"


def may_hold_string(text: str, prefix: str) -> str:
    """Cheaply check whether a string in JSON `text` may start with `prefix`. No false negatives, even if escaped."""
    return (
        rf"""(contains({text}, concat('"', {prefix})) OR {text} RLIKE r'\\u00[2-7]')"""
    )


def object_text(values: Mapping[str, str]) -> str:
    """Serialize non-null strings as a JSON object with sorted keys and a space after each separator.

    After `escape_unprintable`, the output is byte-identical to Python's `json.dumps(values, sort_keys=True)`.
    `to_json` differs in its spacing and in the case of its escape sequences.
    """
    parts, prefix = [], "{"
    for key in sorted(values):
        parts += [
            literal(f'{prefix}{json.dumps(key)}: "'),
            _escape_delimiters(values[key]),
        ]
        prefix = '", '
    return f"""concat({", ".join(parts)}, '"}}')"""


def escape_unprintable(text: str) -> str:
    """JSON-escape every character in `text` that is not printable ASCII."""
    short_escapes = " ".join(
        f"WHEN {ord(char)} THEN {literal(escape)}"
        for char, escape in _SHORT_ESCAPES.items()
    )
    bmp_escape = r"concat(r'\u', lpad(hex(ascii(piece)), 4, '0'))"
    surrogate_pair_escape = (
        r"regexp_replace(hex(encode(piece, 'UTF-16BE')), '(....)', r'\\u$1')"
    )
    unicode_escape = f"translate(if(octet_length(piece) < 4, {bmp_escape}, {surrogate_pair_escape}), 'ABCDEF', 'abcdef')"
    # Match consecutive printable characters as one chunk, so a typical record needs only a few iterations.
    escaped = f"""array_join(transform(
        regexp_extract_all({text}, '[ -~]+|[^ -~]', 0),
        piece -> CASE
            WHEN piece >= chr(127) THEN {unicode_escape}
            WHEN piece >= ' ' THEN piece
            ELSE CASE ascii(piece) {short_escapes} ELSE {unicode_escape} END
        END), '')"""
    lowercase_hex = "translate(left(_part, 4), 'ABCDEF', 'abcdef') || substr(_part, 5)"
    restore_surrogate = rf"(_part, _n) -> if(_n = 0, _part, r'\u' || {lowercase_hex})"
    restored = f"concat_ws('', transform(split(_escaped, '{SURROGATE_MARKER}'), {restore_surrogate}))"
    return let(
        f"if(contains(_escaped, '{SURROGATE_MARKER}'), {restored}, _escaped)",
        _escaped=escaped,
    )


def _extract_shallow_objects(text: str, key_pattern: str) -> str:
    """Single-pass fast path for `element_texts`. Return null on a duplicate key, deep nesting or a non-object element.

    Each match is anchored to the end of the previous one. Only the match at the end of the input captures no element.
    """
    other_member = rf'(?!"{key_pattern}"){_STRING}\s*+:\s*+(?:{_STRING}|{_SHALLOW_OBJECT}|{_FLAT_CONTAINER}|[\w.+-]++)\s*+'
    prefix_pattern = (
        rf'\A\s*+\{{\s*+(?:{other_member},\s*+)*+"{key_pattern}"\s*+:\s*+\['
    )
    suffix_pattern = rf"\s*+\]\s*+(?:,\s*+{other_member})*+\}}\s*+\z"
    element_pattern = (
        rf"\G(?:(?:{prefix_pattern}|\s*+,)\s*+({_SHALLOW_OBJECT})|{suffix_pattern})"
    )
    elements_or_null = (
        "if(try_element_at(_found, -1) = '', slice(_found, 1, size(_found) - 1), NULL)"
    )
    return let(
        elements_or_null,
        _found=f"regexp_extract_all({text}, {literal(element_pattern)}, 1)",
    )


def _extract_array_elements(text: str, key_pattern: str) -> str:
    has_key = f"""_member RLIKE {literal(rf'^\s*+"{key_pattern}"')}"""
    member = f"try_element_at(filter({member_texts(text, 'chr(2)')}, _member -> {has_key}), -1)"
    array_body = _drop_last_byte(
        f"btrim(string(substr(binary(_listed), instr(_listed, '[') + 1)), {_WHITE_SPACE})"
    )
    return let(
        f"transform(split({array_body}, chr(2)), _element -> btrim(_element, {_WHITE_SPACE}))",
        _listed=member,
    )


def _with_tokens(text: str, body: str) -> str:
    """Tokenize a well-formed object and evaluate `body` with `_tokens` and `_depths` bound.

    Tokens end at brackets and commas, and `_depths` holds the nesting depth after each token. A nested object with
    at most one level of containers is a single token, so a page yields one token per record.
    """
    token_pattern = (
        rf'\A\s*+\{{|\G(?:{_STRING}|[^"\[\]{{}},]++|{_SHALLOW_OBJECT})*+[\[\]{{}},]'
    )
    depth_delta = "if(endswith(_token, ','), 0, if(endswith(_token, '[') OR endswith(_token, '{'), 1, -1))"
    return let(
        body,
        _tokens=f"regexp_extract_all({text}, {literal(token_pattern)}, 0)",
        _steps=f"transform(_tokens, _token -> {depth_delta})",
        _depths=prefix_scan("_steps"),
    )


def _drop_last_byte(text: str) -> str:
    return let(
        "string(substr(_bytes, 1, length(_bytes) - 1))", _bytes=f"binary({text})"
    )


def _escape_delimiters(text: str) -> str:
    return rf"""replace(replace({text}, '\\', '\\\\'), '"', '\\"')"""
