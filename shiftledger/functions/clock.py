"""Wall-clock arithmetic.

A *clock time* is the number of minutes since midnight, 0 to 1439. A *wall minute* is the number of minutes since
1970-01-01 in local time, which turns intervals that cross midnight into plain integer ranges.
"""

from __future__ import annotations

from shiftledger.functions.text import strip

MINUTES_PER_DAY = 1440


def parse_typed_clock(text: str) -> str:
    """Trim and parse a manually entered H:MM or H:MM:SS string as a clock time. Return null if invalid."""
    return _parse_clock(strip(text), r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?")


def parse_stored_clock(text: str) -> str:
    """Parse a strict HH:MM string as a clock time. Return null if invalid."""
    return _parse_clock(text, r"([01]\d|2[0-3]):[0-5]\d")


def clock_of_duration(seconds: str) -> str:
    """Convert seconds since midnight to a clock time, wrapping at 24 hours. Return null if negative."""
    return f"if({seconds} >= 0, {seconds} DIV 60 % {MINUTES_PER_DAY}, NULL)"


def format_clock(clock_time: str) -> str:
    """Format a clock time as HH:MM."""
    return f"concat(lpad(string({clock_time} DIV 60), 2, '0'), ':', lpad(string({clock_time} % 60), 2, '0'))"


def clock_span(start: str, end: str) -> str:
    """Return the minutes from `start` to `end`, wrapping at midnight: 19:00 to 07:00 is 720."""
    return f"pmod({end} - {start}, {MINUTES_PER_DAY})"


def clock_offset(base_time: str, clock_time: str) -> str:
    """Return the shortest signed offset in minutes from `base_time` to `clock_time`: 23:50 to 00:10 is 20."""
    half_day = MINUTES_PER_DAY // 2
    return f"(pmod({clock_time} - {base_time} + {half_day}, {MINUTES_PER_DAY}) - {half_day})"


def wall_minute(date: str, clock_time: str) -> str:
    """Combine a date and a clock time into a wall minute."""
    return f"(bigint(unix_date({date})) * {MINUTES_PER_DAY} + {clock_time})"


def wall_timestamp(minute: str) -> str:
    """Convert a wall minute to a TIMESTAMP_NTZ."""
    return f"(TIMESTAMP_NTZ '1970-01-01' + ({minute}) * INTERVAL 1 MINUTE)"


def _parse_clock(text: str, pattern: str) -> str:
    hour = f"bigint(substring_index({text}, ':', 1))"
    minute = f"bigint(right(substring_index({text}, ':', 2), 2))"
    return rf"if({text} RLIKE r'^{pattern}\z', {hour} * 60 + {minute}, NULL)"
