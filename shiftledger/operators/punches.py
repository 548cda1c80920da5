"""Derive status, clock times, worked minutes and overtime from the day rows of a time-clock report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.functions.cells import seconds_at, text_at
from shiftledger.functions.clock import clock_of_duration, clock_span, format_clock
from shiftledger.functions.dates import parse_date
from shiftledger.functions.sql import with_columns, first_true_condition, literals
from shiftledger.functions.text import strip
from shiftledger.rules import TimecardRules

# Zero-based cell indexes in a day row. Cell 0 is the date; cell 7 (regular hours) is unused.
PUNCH_CELLS = {"in1": 1, "out1": 2, "in2": 3, "out2": 4, "in3": 5, "out3": 6}
OVERTIME_CELLS = {"overtime_50": 8, "overtime_100": 9, "overtime_night": 10}

# Maps each status to the markers that the time clock prints in place of the first punch.
STATUS_MARKS = {
    "folga": ("FOLGA",),
    "falta": ("FALTA",),
    "ferias": ("FÉRIAS", "FERIAS"),
    "afastado": ("INSS", "AFASTADO"),
}

DAY_VALUES = [
    "work_date",
    "status",
    "entrada",
    "saida",
    "horas_trabalhadas_min",
    "extra_min",
]


def mark_day_rows(grid: DataFrame) -> DataFrame:
    """Add `is_day`, true where the first cell is text starting with a dd/mm/yyyy pattern.

    Day rows also get that prefix as `date_text`, and a `work_date` if it is a valid date.
    """
    with_date_text = with_columns(grid, date_text=f"left({strip(text_at(0))}, 10)")
    flagged = with_columns(
        with_date_text, is_day=r"coalesce(date_text RLIKE r'^\d\d/\d\d/\d{4}', false)"
    )
    return with_columns(
        flagged,
        date_text="if(is_day, date_text, NULL)",
        work_date=f"if(is_day, {parse_date('date_text')}, NULL)",
    )


def project_punches(df: DataFrame) -> DataFrame:
    """Add `<cell>_seconds` for each punch and overtime cell, and `mark`, the status text in the first punch cell."""
    durations = {
        f"{name}_seconds": seconds_at(index)
        for name, index in (PUNCH_CELLS | OVERTIME_CELLS).items()
    }
    return with_columns(
        df, **durations, mark=f"upper({strip(text_at(PUNCH_CELLS['in1']))})"
    )


def add_presence_status(df: DataFrame) -> DataFrame:
    """Add `status` from a known marker, falling back to `presente` if there is a first punch, else `ausente`."""
    status_conditions = {
        status: f"mark IN ({literals(markers)})"
        for status, markers in STATUS_MARKS.items()
    }
    return with_columns(
        df,
        status=first_true_condition(
            {
                **status_conditions,
                "presente": "in1_seconds IS NOT NULL",
                "ausente": "true",
            }
        ),
    )


def add_clock_time(df: DataFrame) -> DataFrame:
    """Add the clock time of each punch (`in1` to `out3`) and `entrada`, which is `in1` formatted as HH:MM."""
    with_clock_times = with_columns(
        df, **{name: clock_of_duration(f"{name}_seconds") for name in PUNCH_CELLS}
    )
    return with_columns(with_clock_times, entrada=format_clock("in1"))


def add_last_exit(df: DataFrame) -> DataFrame:
    """Add `last_exit`, the rightmost clock-out regardless of its time, and `saida`, the same value as HH:MM."""
    return with_columns(
        with_columns(df, last_exit="coalesce(out3, out2, out1)"),
        saida=format_clock("last_exit"),
    )


def add_worked_minutes(
    df: DataFrame,
    rules: TimecardRules = TimecardRules(),
    output_column: str = "horas_trabalhadas_min",
) -> DataFrame:
    """Add the minutes from first clock-in to last clock-out, minus the fixed break; null if either is missing."""
    elapsed = (
        clock_span("in1", "last_exit") if rules.wrap_overnight else "(last_exit - in1)"
    )
    return with_columns(
        df,
        **{
            output_column: f"if({elapsed} IS NOT NULL, greatest({elapsed} - {rules.break_min}, 0), NULL)"
        },
    )


def add_overtime_minutes(df: DataFrame) -> DataFrame:
    """Add `extra_min`, the sum of the overtime cells in whole minutes; null if there is no overtime."""
    minutes = " + ".join(
        f"greatest({name}_seconds DIV 60, 0)" for name in OVERTIME_CELLS
    )
    return with_columns(df, extra_min=f"nullif({minutes}, 0)")


def add_presence_shift(
    df: DataFrame, rules: TimecardRules = TimecardRules()
) -> DataFrame:
    """Add `shift`: `noite` for an evening clock-in or a night department, otherwise `dia`."""
    is_night = f"entrada >= '{rules.night_entry_hour:02d}:00' OR contains(departamento, 'Noite')"
    return with_columns(df, shift=f"if({is_night}, 'noite', 'dia')")


def add_day_values(
    grid: DataFrame, rules: TimecardRules = TimecardRules()
) -> DataFrame:
    """Flag the day rows and add the `DAY_VALUES` columns, along with the punches they are derived from."""
    punches = add_last_exit(add_clock_time(project_punches(mark_day_rows(grid))))
    return add_overtime_minutes(add_worked_minutes(add_presence_status(punches), rules))
