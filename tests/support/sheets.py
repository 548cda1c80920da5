"""Builders for synthetic timecard sheets, as decoded rows and as XLSX workbooks.

A sheet is a list of rows of Python values: text, a number, a bool, a `timedelta` for a duration, or None.
"""

from __future__ import annotations

import io
from datetime import timedelta
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from tests.support.frames import make_timestamp

DAY_TEAM = "Téc. Enfermagem R1 Dia"
NIGHT_TEAM = "Téc. Enfermagem R2 Noite"

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_time(hours: float, minutes: float = 0, seconds: float = 0) -> timedelta:
    """Return the cell value for a punch time or an overtime duration."""
    return timedelta(hours=hours, minutes=minutes, seconds=seconds)


def block(name: str, day_rows: list[list], department: str = DAY_TEAM) -> list[list]:
    """Build the header, day and totals rows for one employee."""
    return [[f"Nome: {name}"], [f"Departamento: {department}"], *day_rows, ["Totais"]]


def make_timecard_rows(report_id: int, sheet: list[list | None]) -> list[dict]:
    """Convert a sheet to decoded timecard rows, skipping rows that are None."""
    return [
        {
            "report_id": report_id,
            "row_no": row_no,
            "cells": [_make_decoded_cell(value) for value in row],
        }
        for row_no, row in enumerate(sheet, start=1)
        if row is not None
    ]


def make_download_row(
    file_id: int,
    minute: float,
    content: list[list] | bytes | None,
    slug: str = "north-clinic",
) -> dict:
    """Build a `timecard_files` row. A sheet is encoded as a workbook; other content is used unchanged."""
    content = (
        build_workbook(_build_sheet_xml(content))
        if isinstance(content, list)
        else content
    )
    return {
        "file_id": file_id,
        "company_slug": slug,
        "downloaded_at": make_timestamp(minute),
        "workbook": content,
    }


def build_workbook(
    *sheets: str,
    settings: str = "",
    strings: str = "",
    formats: tuple[int | str, ...] = (0, 46),
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Style `n` uses the built-in or custom format `formats[n]`."""
    sheet_indices = range(len(sheets))
    formats_xml = "".join(
        f"<numFmt numFmtId='{200 + n}' formatCode='{code}'/>"
        for n, code in enumerate(formats)
    )
    styles_xml = "".join(
        f"<xf numFmtId='{code if isinstance(code, int) else 200 + n}'/>"
        for n, code in enumerate(formats)
    )
    sheets_xml = "".join(
        f"<sheet name='S{n}' sheetId='{n + 1}' r:id='sheets/{n}.xml'/>"
        for n in sheet_indices
    )
    sheet_targets = {f"sheets/{n}.xml": "worksheet" for n in sheet_indices}
    parts = {
        "_rels/.rels": _build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            {
                "/xl/styles.xml": "styles",
                "strings.xml": "sharedStrings",
                **sheet_targets,
            }
        ),
        "xl/workbook.xml": f"<workbook {_SPREADSHEET_XMLNS} xmlns:r='{_RELATIONSHIPS_NS}'>{settings}<sheets>{sheets_xml}</sheets></workbook>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "xl/strings.xml": f"<sst {_SPREADSHEET_XMLNS}>{strings}</sst>",
        **{
            f"xl/sheets/{n}.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{sheets[n]}</sheetData></worksheet>"
            for n in sheet_indices
        },
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _build_relationships_xml(types_by_target: dict[str, str]) -> str:
    relationships = "".join(
        f"<Relationship Id='{target}' Type='{_RELATIONSHIPS_NS}/{rel_type}' Target='{target}'/>"
        for target, rel_type in types_by_target.items()
    )
    return f"<Relationships>{relationships}</Relationships>"


def _build_sheet_xml(sheet: list[list]) -> str:
    def build_cell_xml(value: object) -> str:
        match value:
            case None:
                return "<c/>"
            case str():
                return f"<c t='inlineStr'><is><t>{escape(value)}</t></is></c>"
            case bool():
                return f"<c t='b'><v>{int(value)}</v></c>"
            case timedelta():
                return f"<c s='1'><v>{value / timedelta(days=1):.15g}</v></c>"
            case _:
                return f"<c><v>{value}</v></c>"

    return "".join(
        f"<row r='{n}'>{''.join(map(build_cell_xml, row))}</row>"
        for n, row in enumerate(sheet, start=1)
        if row
    )


def _make_decoded_cell(value: object) -> dict | None:
    if value is None:
        return None
    if isinstance(value, timedelta):
        return {"kind": "duration", "text": None, "seconds": int(value.total_seconds())}
    return {
        "kind": {str: "text", bool: "bool"}.get(type(value), "number"),
        "text": str(value),
        "seconds": None,
    }
