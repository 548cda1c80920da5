"""Parse the active sheet of an XLSX workbook according to the Office Open XML standard (ECMA-376)."""

from __future__ import annotations

import functools
import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

Cell = tuple[str, str | None, int | None]

# Exceptions a corrupt workbook can raise at any stage, from opening the archive to parsing a cell value.
CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ParseError,
    LookupError,
    ValueError,
    ArithmeticError,
)

# Built-in ECMA-376 number format IDs for dates, times and durations.
_BUILT_IN_KINDS = {
    **dict.fromkeys(["14", "15", "16", "17", "22"], "datetime"),
    **dict.fromkeys(["18", "19", "20", "21", "45", "47"], "time"),
    "46": "duration",
}
_SECONDS_PER_DAY = 86_400


class _Lookups(NamedTuple):
    """Workbook-level data needed to parse cells: shared strings, value kinds by style and the date system."""

    strings: list[str]
    kinds: dict[str, str]
    counts_from_1904: bool


def iter_active_sheet_rows(content: bytes) -> Iterator[tuple[int, list[Cell | None]]]:
    """Yield the row number and `(kind, text, seconds)` cells of each non-empty row in the active sheet."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        workbook = fromstring(archive.read(workbook_path))
        part_paths = _read_relationships(archive, workbook_path)
        shared_strings, styles = (
            (
                fromstring(archive.read(part_paths[rel_type]))
                if rel_type in part_paths
                else Element(rel_type)
            )
            for rel_type in ("sharedStrings", "styles")
        )
        lookups = _Lookups(
            [_parse_string_item(item) for item in shared_strings.iterfind("{*}si")],
            _style_kinds(styles),
            any(
                settings.get("date1904") in ("1", "true")
                for settings in workbook.iterfind("{*}workbookPr")
            ),
        )
        view = workbook.find("{*}bookViews/{*}workbookView")
        sheet = workbook.findall("{*}sheets/{*}sheet")[
            0 if view is None else int(view.get("activeTab", 0))
        ]
        rel_id = {_local_name(name): value for name, value in sheet.items()}["id"]

        row_no = 0
        for _, element in iterparse(archive.open(part_paths[rel_id])):
            if element.tag.endswith("}row"):
                row_no = int(element.get("r", row_no + 1))
                if cells := _parse_row_cells(element, lookups):
                    yield row_no, cells
                element.clear()


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _style_kinds(styles: Element) -> dict[str, str]:
    """Map each cell style index to the value kind implied by its number format."""
    formats = styles.iterfind("{*}numFmts/{*}numFmt")
    kinds = _BUILT_IN_KINDS | {
        fmt.get("numFmtId"): _format_kind(fmt.get("formatCode", "")) for fmt in formats
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index): kinds.get(style.get("numFmtId"), "number")
        for index, style in cell_styles
    }


def _format_kind(code: str) -> str:
    symbols = re.sub(r'"[^"]*"|[\\_*].', "", code).lower().split(";")[0]
    if re.search(r"\[(h+|m+|s+)\]", symbols):
        return "duration"
    letters = set(re.sub(r"\[[^]]*\]", "", symbols))
    if letters & {"h", "s"} and not letters & {"d", "y"}:
        return "time"
    return "datetime" if letters & {"d", "m", "y"} else "number"


def _parse_row_cells(row: Element, lookups: _Lookups) -> list[Cell | None]:
    namespace = row.tag.removesuffix("row")
    cells, col_no = {}, -1
    for element in row.findall(f"{namespace}c"):
        cell_ref = element.get("r")
        col_no = (
            _column_index(cell_ref.rstrip("0123456789")) if cell_ref else col_no + 1
        )
        if cell := _parse_cell(element, namespace, lookups):
            cells[col_no] = cell
    return [cells.get(col_no) for col_no in range(max(cells, default=-1) + 1)]


def _parse_cell(element: Element, namespace: str, lookups: _Lookups) -> Cell | None:
    cell_type = element.get("t", "n")
    value = element.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        item = element.find(f"{namespace}is")
        return None if item is None else ("text", _parse_string_item(item), None)
    if not value:
        return None
    if cell_type == "n":
        return _number(
            float(value),
            lookups.kinds.get(element.get("s", "0"), "number"),
            lookups.counts_from_1904,
        )
    if cell_type == "b":
        return "bool", str(value in ("1", "true")), None
    if cell_type == "d":
        return (
            "datetime",
            datetime.fromisoformat(value)
            .replace(tzinfo=None)
            .isoformat(" ", "seconds"),
            None,
        )
    return "text", lookups.strings[int(value)] if cell_type == "s" else value, None


def _number(days: float, kind: str, uses_1904_epoch: bool) -> Cell:
    if kind == "number":
        return kind, format(Decimal(repr(days + 0.0)).normalize(), "f"), None
    # Fractional days carry floating-point error, so truncating would often shift a time into the previous minute.
    seconds = round(days * _SECONDS_PER_DAY)
    if kind == "duration":
        return kind, None, seconds
    if kind == "time":
        return (
            kind,
            (datetime.min + timedelta(seconds=seconds % _SECONDS_PER_DAY))
            .time()
            .isoformat(),
            None,
        )
    # The 1900 date system wrongly treats 1900 as a leap year: serial day 60 is the nonexistent 29 February.
    epoch = (
        datetime(1904, 1, 1)
        if uses_1904_epoch
        else datetime(1899, 12, 31 if 0 < days < 60 else 30)
    )
    try:
        return kind, (epoch + timedelta(seconds=seconds)).isoformat(" "), None
    except OverflowError:
        return _number(days, "number", uses_1904_epoch)


def _parse_string_item(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic runs."""
    text_tag = item.tag.removesuffix(_local_name(item.tag)) + "t"
    return "".join(
        node.text or ""
        for child in item
        if not child.tag.endswith("rPh")
        for node in child.iter(text_tag)
    )


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _column_index(letters: str) -> int:
    if not 1 <= len(letters) <= 3:
        raise ValueError(f"no such column: {letters}")
    return (
        functools.reduce(
            lambda index, letter: index * 26 + ord(letter) - ord("A") + 1, letters, 0
        )
        - 1
    )
