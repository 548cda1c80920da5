"""Schemas and keys of the input tables. Each schema is an ordered mapping of column names to SQL types."""

from __future__ import annotations

from collections.abc import Mapping

from shiftledger.rules import TECHNICIAN_SLOTS

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


COMPANIES_SCHEMA = {"company_id": "STRING", "slug": "STRING"}

FEED_PULLS_SCHEMA = {
    "pull_id": "BIGINT",
    "company_slug": "STRING",
    "started_at": "TIMESTAMP",
    "finished_at": "TIMESTAMP",
    "page_length": "INT",
    "fetch_error": "STRING",
}

FEED_PAGES_SCHEMA = {"pull_id": "BIGINT", "page_no": "INT", "body": "STRING"}

STAGED_RECORDS_SCHEMA = {
    "staging_id": "BIGINT",
    "company_id": "STRING",
    "import_id": "STRING",
    "staged_at": "TIMESTAMP",
    "raw_data": "STRING",
    "processed": "BOOLEAN",
}

PROCEDURE_KEY = ["company_id", "external_id"]
PROCEDURES_SCHEMA = {
    "company_id": "STRING",
    "external_id": "STRING",
    "external_sheet": "STRING",
    "hospital_name": "STRING",
    "doctor": "STRING",
    **dict.fromkeys(TECHNICIAN_SLOTS, "STRING"),
    "patient_name": "STRING",
    "patient_new": "BOOLEAN",
    "procedure_date": "DATE",
    "prescription_date": "TIMESTAMP_NTZ",
    "classification": "STRING",
    "procedure_type": "STRING",
    "localization": "STRING",
    "bed": "STRING",
    "access_type": "STRING",
    "work_shift": "STRING",
    "start_time": "STRING",
    "end_time": "STRING",
    "estimated_start": "STRING",
    "status": "STRING",
    "suspended_reason": "STRING",
    "interrupted": "STRING",
    "agreement": "STRING",
    "validated": "BOOLEAN",
    "sync_hash": "STRING",
    "raw_data": "STRING",
}

TIMECARD_FILES_SCHEMA = {
    "file_id": "BIGINT",
    "company_slug": "STRING",
    "downloaded_at": "TIMESTAMP",
    "workbook": "BINARY",
}

TIMECARD_REPORTS_SCHEMA = {
    "report_id": "BIGINT",
    "company_id": "STRING",
    "downloaded_at": "TIMESTAMP",
}

TIMECARD_ROWS_SCHEMA = {
    "report_id": "BIGINT",
    "row_no": "INT",
    "cells": "ARRAY<STRUCT<kind: STRING, text: STRING, seconds: BIGINT>>",
}

TECHNICIAN_KEY = ["company_id", "technician_name"]
TECHNICIANS_SCHEMA = {
    "technician_id": "STRING",
    "company_id": "STRING",
    "technician_name": "STRING",
}

PRESENCE_KEY = ["technician_id", "work_date", "shift"]
PRESENCE_SCHEMA = {
    "technician_id": "STRING",
    "company_id": "STRING",
    "work_date": "DATE",
    "shift": "STRING",
    "status": "STRING",
    "entrada": "STRING",
    "saida": "STRING",
    "horas_trabalhadas_min": "BIGINT",
    "extra_min": "BIGINT",
    "matricula": "STRING",
    "departamento": "STRING",
    "fonte": "STRING",
    "registered_by": "STRING",
}

IMPORT_LOGS_SCHEMA = {
    "log_id": "BIGINT",
    "company_id": "STRING",
    "source_name": "STRING",
    "started_at": "TIMESTAMP",
    "finished_at": "TIMESTAMP",
    "status": "STRING",
    "records_fetched": "BIGINT",
    "records_inserted": "BIGINT",
    "records_updated": "BIGINT",
    "records_unchanged": "BIGINT",
    "error_detail": "STRING",
    "expected_next_run": "TIMESTAMP",
}

INPUT_SCHEMAS = {
    "companies": COMPANIES_SCHEMA,
    "feed_pulls": FEED_PULLS_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
    "staged_records": STAGED_RECORDS_SCHEMA,
    "hospital_procedures": PROCEDURES_SCHEMA,
    "timecard_files": TIMECARD_FILES_SCHEMA,
    "timecard_reports": TIMECARD_REPORTS_SCHEMA,
    "timecard_rows": TIMECARD_ROWS_SCHEMA,
    "technicians": TECHNICIANS_SCHEMA,
    "daily_presence": PRESENCE_SCHEMA,
    "import_logs": IMPORT_LOGS_SCHEMA,
}
