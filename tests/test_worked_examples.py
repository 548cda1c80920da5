"""Test reports on a small synthetic dataset against manually calculated results."""

from datetime import date

import pytest

from shiftledger.queries import catalog
from tests.support.feed import (
    COMPANIES,
    compute_expected_fingerprint,
    pages,
    make_pull_marker,
    make_staged_row,
)
from tests.support.frames import (
    append_input_files,
    sort_rows,
    make_timestamp,
    collect_sorted,
)
from tests.support.sheets import (
    DAY_TEAM,
    make_time,
    block,
    make_download_row,
    make_timecard_rows,
)


def march_date(day):
    return date(2024, 3, day)


def make_presence_row(
    technician_id, work_date, status="presente", shift="dia", **extra_fields
):
    key = {"technician_id": technician_id, "work_date": work_date, "shift": shift}
    return {"company_id": "north", **key, "status": status, **extra_fields}


def make_procedure_row(external_id, procedure_date, *technician_names, **extra_fields):
    fields = {
        f"technician{slot}": name for slot, name in enumerate(technician_names, start=1)
    } | extra_fields
    return {
        "company_id": "north",
        "external_id": external_id,
        "procedure_date": procedure_date,
        "hospital_name": "A",
    } | fields


def make_feed_record(record_id, situation, **extra_fields):
    return {
        "id": record_id,
        "situation": situation,
        "date": "09/03/2024",
        **extra_fields,
    }


def make_log_row(log_id, company_id, source_name, minute, status="success", due=None):
    timestamps = {
        "started_at": make_timestamp(minute),
        "finished_at": make_timestamp(minute),
        "expected_next_run": due and make_timestamp(due),
    }
    return {
        "log_id": log_id,
        "company_id": company_id,
        "source_name": source_name,
        "status": status,
        **timestamps,
    }


def make_block_with_employee_number(name, employee_number, day_rows):
    return [
        [f"Nome: {name}"],
        [f"Matrícula: {employee_number}"],
        *block(name, day_rows)[1:],
    ]


RUNS_PER_DAY = 96
FIRST_REPORT = [
    *block(
        "Ana Lima",
        [
            ["01/03/2024", make_time(19), make_time(23), make_time(24), make_time(7)],
            ["05/03/2024", "FALTA"],
        ],
    ),
    *make_block_with_employee_number("Bia", 7, [["01/03/2024", "FOLGA"]]),
    *make_block_with_employee_number(
        "Bia", 10, [["01/03/2024", "FOLGA"], ["02/03/2024", "FOLGA"]]
    ),
]
# The department is in the first row, where the legacy header search does not look for it.
SECOND_REPORT = [
    [f"Departamento: {DAY_TEAM}"],
    ["Nome: Ana Lima"],
    ["05/03/2024", make_time(7), make_time(12), make_time(13)],
]
SECOND_REPORT.append(["32/03/2024"])

INPUT_TABLES = {
    "companies": COMPANIES[:2],
    "technicians": [
        {
            "technician_id": name[:3].lower(),
            "company_id": "north",
            "technician_name": name,
        }
        for name in ("Ana Lima", "Bia", "Caio Reis", "Davi Melo")
    ],
    "daily_presence": [
        make_presence_row(
            "ana",
            date(2024, 2, 28),
            entrada="07:00",
            fonte="timeclock",
            horas_trabalhadas_min=100,
        ),
        make_presence_row(
            "ana",
            march_date(1),
            entrada="07:00",
            saida="19:00",
            horas_trabalhadas_min=660,
            extra_min=30,
        )
        | {"fonte": "timeclock"},
        make_presence_row("ana", march_date(1), shift="noite", entrada="19:00"),
        make_presence_row(
            "ana", march_date(5), "falta", fonte="manual", registered_by="clerk"
        ),
        make_presence_row("bia", march_date(1), "folga"),
    ],
    "hospital_procedures": [
        make_procedure_row(
            "1",
            march_date(1),
            "ANA  LIMA",
            "Bia",
            work_shift="dia",
            start_time="08:00",
            patient_name="P",
        )
        | {
            "validated": True,
            "status": "Agendado",
            "sync_hash": compute_expected_fingerprint(make_feed_record(1, "Agendado")),
        },
        make_procedure_row(
            "2",
            march_date(2),
            "Bia",
            "Caio Reis",
            "Ana Lina",
            work_shift="noite",
            start_time="03:00",
        )
        | {
            "patient_name": "P",
            "status": "Agendado",
            "sync_hash": compute_expected_fingerprint(make_feed_record(2, "Agendado")),
        }
        | {"doctor": "stored"},
        make_procedure_row(
            "9",
            date(2024, 1, 9),
            "Ana Lina",
            "Nobody Known",
            hospital_name="B",
            status="Em andamento",
        ),
    ],
    "staged_records": [
        make_staged_row(1, make_feed_record(1, "Agendado")),
        make_staged_row(2, make_feed_record(2, "Agendado", doctor="old")),
        make_staged_row(3, make_feed_record(3, "Agendado", date="12/03/2024")),
        make_staged_row(4, make_feed_record(1, "Agendado"), run=1),
        make_staged_row(5, make_feed_record(1, "Suspenso"), run=RUNS_PER_DAY),
        make_staged_row(
            6, make_feed_record("1", "Realizado", validated=True), run=RUNS_PER_DAY
        ),
        make_staged_row(
            7, make_feed_record(1, "Cancelado", date="31/02/2024"), run=RUNS_PER_DAY
        ),
        make_staged_row(
            8, make_feed_record(2, "Agendado", doctor="new"), run=RUNS_PER_DAY
        ),
        make_staged_row(9, make_feed_record(4, "Agendado"), run=RUNS_PER_DAY),
    ],
    "timecard_reports": [
        {"report_id": n, "company_id": "north", "downloaded_at": make_timestamp(-n)}
        for n in (8, 7)
    ],
    "timecard_rows": make_timecard_rows(8, FIRST_REPORT)
    + make_timecard_rows(7, SECOND_REPORT),
    "timecard_files": [
        make_download_row(1, 0, SECOND_REPORT),
        make_download_row(2, 0, b""),
        make_download_row(3, 0, None),
    ],
    "feed_pulls": [make_pull_marker(1, 0)],
    "feed_pages": pages(1, [make_feed_record(n, "Agendado") for n in range(5, 10)])[::2]
    + pages(2, [{}]),
    "import_logs": [
        make_log_row(1, "north", "procedure_feed", 0, due=15),
        make_log_row(2, "north", "timeclock", 10),
        make_log_row(3, "north", "timeclock", 30, "error"),
        make_log_row(4, "south", "procedure_feed", 10, due=25),
    ],
}

# Maps each query name to the columns to compare and the expected rows.
EXPECTED_RESULTS = {
    "monthly_timesheet": (
        "technician_name, month(month_start), days_presente, days_falta, night_shifts, incomplete_shifts, worked_min",
        [
            ("Ana Lima", 2, 1, 0, 0, 1, 100),
            ("Ana Lima", 3, 1, 1, 1, 1, 660),
            ("Bia", 3, 0, 0, 0, 0, 0),
        ],
    ),
    "absence_rollup": (
        "detail_level, month(month_start), shift, n_rows, n_technicians, absence_rate, overtime_min",
        [
            (0, None, None, 5, 2, 0.25, 30),
            (3, 2, "dia", 1, 1, 0, 0),
            (3, 3, "dia", 3, 2, 0.5, 30),
        ]
        + [(3, 3, "noite", 1, 1, 0, 0)]
        + [
            row
            for level in (1, 2)
            for row in [(level, 2, None, 1, 1, 0, 0), (level, 3, None, 4, 2, 1 / 3, 30)]
        ],
    ),
    "presence_gaps": (
        "technician_id, gap_start, gap_end, n_days",
        [
            ("ana", date(2024, 2, 29), date(2024, 2, 29), 1),
            ("ana", march_date(2), march_date(4), 3),
        ],
    ),
    "rolling_overtime": (
        "technician_id, day(work_date), worked_min_7d, overtime_min_7d, days_present_7d",
        [
            ("ana", 28, 100, 0, 1),
            ("ana", 1, 760, 30, 2),
            ("ana", 5, 760, 30, 2),
            ("bia", 1, 0, 0, 0),
        ],
    ),
    "procedure_volume_rollup": (
        "detail_level, month(month_start), hospital_name, n_procedures, n_validated, n_patients",
        [(level, 3, "A" if level else None, 2, 1, 1) for level in range(4)]
        + [(level, 1, "B" if level else None, 1, 0, 0) for level in range(4)],
    ),
    "shift_staffing": (
        "day(work_date), shift, n_procedures, n_started, n_present, n_missing, started_per_technician",
        [
            (9, "other", 1, 0, 0, 0, None),
            (28, "dia", 0, 0, 1, 0, 0),
            (1, "dia", 1, 1, 1, 0, 1),
        ]
        + [(1, "noite", 1, 1, 1, 0, 1), (5, "dia", 0, 0, 0, 1, None)],
    ),
    "assignments_without_presence": (
        "external_id, slot_name, day(shift_date), reason",
        [
            ("1", "Bia", 1, "folga"),
            ("2", "Bia", 1, "folga"),
            ("2", "Caio Reis", 1, "no_record"),
        ]
        + [("2", "Ana Lina", 1, "unknown_technician")]
        + [
            ("9", name, 9, "unknown_technician")
            for name in ("Ana Lina", "Nobody Known")
        ],
    ),
    "match_technician_names": (
        "name_key, n_assignments, technician_id, edit_distance",
        [("ana lina", 2, "ana", 1), ("nobody known", 1, None, None)],
    ),
    "crew_pools": (
        "technician_id, pool_id, pool_size, n_partners",
        [
            ("ana", "ana", 3, 1),
            ("bia", "ana", 3, 2),
            ("cai", "ana", 3, 1),
            ("dav", "dav", 1, 0),
        ],
    ),
    "tenant_freshness": (
        "company_id, source_name, age_seconds, health",
        [
            ("north", "procedure_feed", 1800, "overdue"),
            ("north", "timeclock", 1200, "failing"),
        ]
        + [
            ("south", "procedure_feed", 1200, "ok"),
            ("south", "timeclock", None, "never_ran"),
        ],
    ),
    "field_change_counts": (
        "field_name, n_changes, n_silent, n_procedures",
        [("status", 1, 0, 1), ("validated", 1, 0, 1), ("doctor", 1, 1, 1)],
    ),
    "status_transitions": (
        "from_status, to_status, n_transitions, mean_seconds",
        [("Agendado", "Realizado", 1, 86_400)],
    ),
    "daily_status_snapshots": (
        "day(snapshot_date), status, n_procedures, n_validated",
        [(11, "Agendado", 3, 0), (12, "Agendado", 3, 0), (12, "Realizado", 1, 1)],
    ),
    "late_entry_lags": (
        "lag_days, n_procedures, cumulative_share",
        [(-1, 1, 0.5), (3, 1, 1)],
    ),
    "dedupe_staged_runs": (
        "external_id, staging_id, n_copies, sighting_no",
        [("1", 1, 1, 1), ("1", 4, 1, 2), ("1", 6, 2, 3), ("2", 2, 1, 1), ("2", 8, 1, 2)]
        + [("3", 3, 1, 1), ("4", 9, 1, 1)],
    ),
    "classify_changes": (
        "external_id, change_type, status, stored_status",
        [
            ("1", "updated", "Realizado", "Agendado"),
            ("2", "unchanged", "Agendado", "Agendado"),
        ]
        + [("4", "inserted", "Agendado", None)],
    ),
    "latest_run_change_counts": (
        "records_fetched, records_inserted, records_updated, records_unchanged, records_duplicates, records_errors",
        [(5, 1, 1, 1, 1, 1)],
    ),
    "merge_latest_runs": (
        "external_id, status, doctor",
        [
            ("1", "Realizado", ""),
            ("2", "Agendado", "stored"),
            ("4", "Agendado", ""),
            ("9", "Em andamento", None),
        ],
    ),
    "timecard_corrections": (
        "report_id, previous_report_id, day(work_date), field_name, old_value, new_value",
        [(7, 8, 5, "status", "falta", "presente"), (7, 8, 5, "entrada", None, "07:00")]
        + [(7, 8, 5, "saida", None, "12:00")],
    ),
    "punch_worked_minutes": (
        "report_id, horas_trabalhadas_min, wrapped_min, punched_min, open_pairs",
        [(8, 0, 660, 660, 0), (7, 240, 240, 300, 1)],
    ),
    "namesake_technicians": (
        "nome, n_reports, matriculas, n_overwritten",
        [("Bia", 1, ["10", "7"], 1)],
    ),
    "timecard_parser_differences": (
        "report_id, row_no, difference, nome",
        [(7, 3, "gained", "Ana Lima")],
    ),
    "overwritten_manual_entries": (
        "technician_id, day(work_date), registered_by, manual_status, report_id, status",
        [("ana", 5, "clerk", "falta", 7, "presente")],
    ),
    "unread_pages": (
        "pull_id, page_no, n_records, reason",
        [(1, 3, 1, "missing_page"), (2, 1, 1, "unknown_pull")],
    ),
    "read_workbooks": (
        "file_id, row_no, col_no, cell_text, cell_seconds DIV 3600",
        [
            (1, 1, 0, f"Departamento: {DAY_TEAM}", None),
            (1, 2, 0, "Nome: Ana Lima", None),
            (1, 3, 0, "05/03/2024", None),
        ]
        + [
            (1, 3, 1, None, 7),
            (1, 3, 2, None, 12),
            (1, 3, 3, None, 13),
            (1, 4, 0, "32/03/2024", None),
        ],
    ),
    "unreadable_workbooks": ("file_id, problem", [(2, "unreadable"), (3, "no_file")]),
    "sync_both_sources": (
        "month(work_date), day(work_date), n_procedures, n_new_procedures, n_present, worked_min",
        [
            (1, 9, 1, 0, 0, 0),
            (2, 28, 0, 0, 1, 100),
            (3, 1, 1, 0, 1, 660),
            (3, 2, 1, 0, 0, 0),
            (3, 5, 0, 0, 1, 240),
        ]
        + [(3, 9, 2, 2, 0, 0)],
    ),
    "publish_repairs": (
        "repair, record_key, day(work_date), shift, change_type, old_hash, new_hash",
        [
            (
                "replay",
                "1",
                None,
                None,
                "updated",
                *(
                    compute_expected_fingerprint(make_feed_record(1, s))
                    for s in ("Agendado", "Realizado")
                ),
            )
        ]
        + [
            (
                "replay",
                key,
                None,
                None,
                "inserted",
                None,
                compute_expected_fingerprint(make_feed_record(1, "Agendado")),
            )
            for key in "34"
        ]
        + [("purge", "Ana Lima", 1, "dia", "deleted", None, None)],
    ),
    "sync_presence_rejects": (
        "file_id, row_no, company_id, nome, date_text, reject_reason",
        [(1, 4, "north", "Ana Lima", "32/03/2024", "bad_date")],
    ),
    "plan_fetch_windows": (
        "company_id, source_name, month(from_date), day(to_date), window_kind, n_stored, n_unfinished",
        [
            ("north", "procedure_feed", 3, 12, "current", 2, 2),
            ("north", "procedure_feed", 1, 31, "catch_up", 1, 1),
        ]
        + [
            ("north", "timeclock", 3, 10, "current", 4, 0),
            ("north", "timeclock", 2, 29, "catch_up", 1, 1),
        ]
        + [
            ("south", "procedure_feed", 3, 12, "current", 0, 0),
            ("south", "timeclock", 3, 10, "current", 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return append_input_files(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, data_dir, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert collect_sorted(
        catalog()[name](spark, data_dir), *columns.split(", ")
    ) == sort_rows(expected)
