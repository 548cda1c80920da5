"""Business rules configurable per deployment. The defaults are the values used to build the stored tables."""

from __future__ import annotations

from dataclasses import dataclass

# Dates, time strings and TIMESTAMP_NTZ columns are wall-clock values in this time zone.
LOCAL_ZONE = "America/Sao_Paulo"

# Source names as recorded in the run log.
PROCEDURE_FEED = "procedure_feed"
TIME_CLOCK = "timeclock"

# The hospitals' day shift runs from 07:00 to 18:59.
FIRST_DAY_HOUR = 7
LAST_DAY_HOUR = 18

TECHNICIAN_SLOTS = tuple(f"technician{slot}" for slot in range(1, 9))


@dataclass(frozen=True)
class FeedRules:
    """Rules for parsing the procedure feed.

    Attributes:
        watched_fields: Record keys included in the fingerprint. Change detection ignores updates
            to any other key.
        reject_missing_ids: Quarantine records without an ID instead of storing them all under the
            IDs `''` and `'None'`.
    """

    watched_fields: tuple[str, ...] = (
        "bed",
        "end",
        "localization",
        "situation",
        "start",
        *TECHNICIAN_SLOTS,
    )
    reject_missing_ids: bool = False


@dataclass(frozen=True)
class HeaderLabels:
    """Labels that identify each field in an employee's header rows. A cell matches if it contains any of them."""

    nome: tuple[str, ...] = ("Nome",)
    matricula: tuple[str, ...] = ("Identificador", "Matrícula")
    funcao: tuple[str, ...] = ("Fun",)
    departamento: tuple[str, ...] = ("Departamento",)


@dataclass(frozen=True)
class TimecardRules:
    """Rules for parsing time-clock reports.

    Attributes:
        departments: Departments whose attendance is kept, matched exactly.
        labels: Labels used to identify header fields.
        header_rows: Number of rows above an employee's first day row to search for the header.
        legacy_headers: Search for headers from the top of the sheet, as earlier imports did. This
            misses some headers, so use it only to reproduce the output of those imports.
        break_min: Minutes deducted from every worked day, regardless of the actual break length.
        wrap_overnight: Count a shift that ends after midnight in full. Otherwise it counts as zero.
        night_entry_hour: A clock-in at or after this hour is classified as a night shift.
    """

    departments: tuple[str, ...] = (
        "Téc. Enfermagem R1 Dia",
        "Téc. Enfermagem R1 Noite",
        "Téc. Enfermagem R2 Dia",
        "Téc. Enfermagem R2 Noite",
    )
    labels: HeaderLabels = HeaderLabels()
    header_rows: int = 10
    legacy_headers: bool = False
    break_min: int = 60
    wrap_overnight: bool = False
    night_entry_hour: int = 18
