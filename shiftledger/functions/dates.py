"""Date and timestamp expressions. All results are independent of the session time zone."""

from __future__ import annotations

from shiftledger.functions.sql import literal
from shiftledger.functions.text import strip
from shiftledger.rules import LOCAL_ZONE

_STANDARD_DATE = r"\d\d/\d\d/(?!0000)\d{4}"
_STANDARD_TIME = r" \d\d:\d\d"
_DAY_FIRST_DATE = r"^(\d\d?)/(\d\d?)/(\d{4})(?= |\z)"
_ISO_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_OPTIONAL_TIME = r"([ T]\d\d?:\d\d(:\d\d)?)?"


def parse_date(text: str) -> str:
    """Trim and parse a day/month/year or year-month-day string as a date. Return null if invalid."""
    return _parse_datetime(text, _STANDARD_DATE, _ISO_DATE, "DATE")


def parse_local_timestamp(text: str) -> str:
    """Parse a date as in `parse_date`, followed by an optional H:MM or H:MM:SS. The time defaults to midnight."""
    return _parse_datetime(
        text,
        _STANDARD_DATE + _STANDARD_TIME,
        _ISO_DATE + _OPTIONAL_TIME,
        "TIMESTAMP_NTZ",
    )


def is_partial_date(text: str) -> str:
    """Check whether a string contains slashes but has too few components for a date, such as month/year."""
    return f"(contains({text}, '/') AND NOT {strip(text)} RLIKE '^[^ /]*/[^ /]*/')"


def local_date(timestamp: str, time_zone: str = LOCAL_ZONE) -> str:
    """Return the calendar date of a timestamp in `time_zone`."""
    return f"date_from_unix_date(CAST(floor({_wall_seconds(timestamp, time_zone)} / 86400) AS INT))"


def local_hour(timestamp: str, time_zone: str = LOCAL_ZONE) -> str:
    """Return the hour (0 to 23) of a timestamp in `time_zone`."""
    return f"(pmod({_wall_seconds(timestamp, time_zone)}, 86400) DIV 3600)"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds between two timestamps, including fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"


def _parse_datetime(
    text: str, standard_pattern: str, iso_pattern: str, sql_type: str
) -> str:
    # Require a full match before casting, since Spark also accepts a bare year, a time zone or trailing text.
    standard_regex, iso_regex = (
        literal(rf"^{pattern}\z") for pattern in (standard_pattern, iso_pattern)
    )
    # Fast path: the standard format is fixed-width, so it parses in half the time of the regex fallback.
    fast_path = f"concat(substr({text}, 7, 4), '-', substr({text}, 4, 2), '-', left({text}, 2), substr({text}, 11))"
    year_first = (
        f"regexp_replace({strip(text)}, {literal(_DAY_FIRST_DATE)}, '$3-$2-$1')"
    )
    return f"try_cast(if({text} RLIKE {standard_regex}, {fast_path}, regexp_extract({year_first}, {iso_regex}, 0)) AS {sql_type})"


def _wall_seconds(timestamp: str, time_zone: str) -> str:
    return f"unix_seconds(from_utc_timestamp({timestamp}, {literal(time_zone)}))"
