"""Builders for synthetic procedure feed data."""

from __future__ import annotations

import hashlib
import json
from itertools import batched

from shiftledger.rules import FeedRules
from tests.support.frames import make_timestamp

COMPANIES = [
    {"company_id": "north", "slug": "north-clinic"},
    {"company_id": "south", "slug": "south-clinic"},
    {"company_id": "twin-1", "slug": "twins"},
    {"company_id": "twin-2", "slug": "twins"},
]


def make_pull_marker(
    pull_id: int,
    start_minute: float,
    slug: str | None = "north-clinic",
    **overrides: object,
) -> dict:
    """Build the marker row for a feed pull with a page size of two."""
    timestamps = {
        "started_at": make_timestamp(start_minute),
        "finished_at": make_timestamp(start_minute + 1),
    }
    return {
        "pull_id": pull_id,
        "company_slug": slug,
        "page_length": 2,
        **timestamps,
        **overrides,
    }


def pages(pull_id: int, records: list) -> list[dict]:
    """Paginate `records` into feed page rows with a page size of two."""
    return [
        {
            "pull_id": pull_id,
            "page_no": page_no,
            "body": json.dumps({"total": len(records), "data": data}),
        }
        for page_no, data in enumerate(batched(records, 2), start=1)
    ]


def make_staged_row(
    staging_id: int, record: object, run: int = 0, company_id: str = "north"
) -> dict:
    """Build a staging row, serializing a dict as JSON and storing text unchanged. Runs are 15 minutes apart."""
    return {
        "staging_id": staging_id,
        "company_id": company_id,
        "import_id": f"run-{run}",
        "staged_at": make_timestamp(15 * run),
        "raw_data": json.dumps(record) if isinstance(record, dict) else record,
        "processed": False,
    }


def compute_expected_fingerprint(record: dict) -> str:
    """Compute the expected MD5 fingerprint of a record's watched fields using the standard library."""
    watched_values = dict.fromkeys(sorted(FeedRules.watched_fields), "")
    watched_values.update(
        (key, f"{value}") for key, value in record.items() if key in watched_values
    )
    return hashlib.md5(json.dumps(watched_values).encode("ascii")).hexdigest()
