"""Small synthetic input tables, sampled from low-cardinality values so that ties, duplicates and nulls are common."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

from shiftledger.rules import TECHNICIAN_SLOTS
from tests.support.feed import (
    COMPANIES,
    compute_expected_fingerprint,
    pages,
    make_pull_marker,
)
from tests.support.frames import append_input_files, make_timestamp
from tests.support.sheets import (
    DAY_TEAM,
    NIGHT_TEAM,
    make_time,
    make_download_row,
    make_timecard_rows,
)

_TENANTS = ["north", "north", "south", "unlisted"]
_SLUGS = ["north-clinic", "north-clinic", "south-clinic", "twins", None]
_NAMES = [
    "José Lima",
    "JOSE\xa0 LIMA",
    "Jose Lim",
    "Jsoe Lima",
    "Bia",
    "bia ",
    "Bi",
    "Caio Reis",
    " ",
]
_CLOCK_TIMES = [
    "00:00",
    "06:59",
    "07:00",
    " 7:00\t",
    "12:00:59",
    "19:00",
    "23:59",
    "24:00",
    "07:00\n",
    "9h",
    "",
    None,
]
_DATES = [
    date(2024, 2, 12) + timedelta(days=days)
    for days in (0, 7, 15, 16, 17, 18, 19, 21, 28, 30)
]
_TEXTS = ["A", "a", "B", "", None]

_RECORD_VALUES = {
    "id": [1, "1", "01", 2, 3, 4, None],
    "situation": ["Agendado", "Agendado", "None", None],
    "doctor": _TEXTS,
    "validated": [True, 0, "0", []],
    "date": [
        "11/03/2024",
        "11/03/2024",
        "2024-3-13",
        "14/03/2024",
        "29/02/2024",
        "30/02/2024",
        "",
    ],
    "prescription_date": [
        "10/03/2024 2:30",
        "2024-03-10",
        "03/2024",
        None,
        None,
        None,
        "ontem",
    ],
    "classification": ["Agudo", {"name": "Agudo"}, {"name": None}, {}],
    "estimated_start": _CLOCK_TIMES,
}
_PROCEDURE_VALUES = {
    **dict.fromkeys(
        [*TECHNICIAN_SLOTS[:3], TECHNICIAN_SLOTS[-1], "patient_name"],
        [*_NAMES, *[""] * 9, None],
    ),
    **dict.fromkeys(["start_time", "end_time", "estimated_start"], _CLOCK_TIMES),
    **dict.fromkeys(
        [
            "hospital_name",
            "agreement",
            "procedure_type",
            "suspended_reason",
            "classification",
        ],
        _TEXTS,
    ),
    **dict.fromkeys(["patient_new", "validated"], [True, False, None]),
    "procedure_date": [*_DATES, None],
    "prescription_date": [
        datetime(2024, 3, 1, 7, 0, 30),
        datetime(2024, 3, 10, 2, 30),
        None,
    ],
    "work_shift": ["dia", "noite", "Dia", None],
    "status": ["Agendado", "Realizado", "Suspenso", None],
    "sync_hash": [
        compute_expected_fingerprint({"situation": "Agendado"}),
        compute_expected_fingerprint({"situation": None}),
        None,
    ],
    "raw_data": ['{"situation": "Agendado"}', "[]", None],
}
_PRESENCE_VALUES = {
    **dict.fromkeys(
        ["entrada", "saida"], [*_CLOCK_TIMES, *["07:00", "08:00", "19:00", "20:00"] * 4]
    ),
    **dict.fromkeys(["horas_trabalhadas_min", "extra_min"], [0, 30, None]),
    "company_id": _TENANTS,
    "status": [
        "presente",
        "presente",
        "presente",
        "falta",
        "folga",
        "ferias",
        "afastado",
        "ausente",
        "Presente",
    ],
    "matricula": [*[None, ""] * 30, "1", "01"],
    "departamento": _TEXTS,
    "fonte": ["timeclock", "timeclock", "manual", None],
}
_LOG_VALUES = {
    **dict.fromkeys(
        ["started_at", "finished_at"],
        [make_timestamp(m) for m in (-14941, -14940, -541, 0, 5, 5.01, 125, 900)],
    ),
    **dict.fromkeys(
        ["records_fetched", "records_inserted", "records_updated", "records_unchanged"],
        [0, 1, 2, 4, 5],
    ),
    "company_id": _TENANTS,
    "source_name": ["procedure_feed", "procedure_feed", "timeclock", "other"],
    "status": ["success", "success", "success", "error", "Success"],
    "error_detail": _TEXTS,
    "expected_next_run": [make_timestamp(0), make_timestamp(895), None],
}
_PUNCHES = [
    make_time(0),
    make_time(7),
    make_time(7),
    make_time(18),
    make_time(31),
    make_time(-1),
    make_time(0, 0, 59),
    "FOLGA",
    "07:00",
    7,
    None,
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Generate all input tables from `seed` and write them to `folder`."""
    rng = random.Random(seed)

    def sample_fields(choices_by_field: dict[str, list]) -> dict:
        return {name: rng.choice(choices) for name, choices in choices_by_field.items()}

    def generate_record() -> object:
        payload = {
            key: value
            for key, value in sample_fields(_RECORD_VALUES).items()
            if rng.random() < 0.9
        }
        return rng.choice([payload] * 8 + [{"id": 1}] * 3 + [None, "text"])

    def generate_sheet() -> list[list]:
        rows = []
        for _ in range(5):
            rows += [
                ["Totais"],
                ["Nome", rng.choice(_NAMES[3:]), "Matrícula", rng.choice([1, 2, 0])],
            ]
            rows += [
                ["Departamento", rng.choice([DAY_TEAM, DAY_TEAM, NIGHT_TEAM, "Outro"])]
            ]
            rows += [[]] * rng.choice([0, 0, 0, 8])
            rows += [
                [f"{day:%d/%m/%Y}", *rng.choices(_PUNCHES, k=10)]
                for day in rng.choices(_DATES[:4], k=4)
            ]
        return rows

    company_ids = sorted(set(_TENANTS))
    staff = [pair for pair in product(company_ids, _NAMES) if rng.random() < 0.6]
    technicians = [
        {"technician_id": f"t{n}", "company_id": tenant, "technician_name": name}
        for n, (tenant, name) in enumerate(staff)
    ]
    return append_input_files(
        folder,
        companies=COMPANIES,
        technicians=technicians,
        feed_pulls=[
            make_pull_marker(n, rng.choice([0, 15, 600]), rng.choice(_SLUGS))
            for n in range(1, 20)
        ],
        feed_pages=[
            page
            for pull_id in range(19)
            for page in pages(pull_id, [generate_record() for _ in range(9)])
            for _copy in range(rng.choice([0, *[1] * 8, 2]))
        ],
        staged_records=[
            {
                "staging_id": n,
                "import_id": f"run-{(run := rng.randrange(12))}",
                "company_id": rng.choice(_TENANTS),
                "staged_at": make_timestamp(
                    720 * (run // 2) - 541 + rng.choice([0, 0, 1.5])
                ),
                "raw_data": json.dumps(generate_record()),
                "processed": False,
            }
            for n in range(300)
        ],
        hospital_procedures=[
            {
                "company_id": tenant,
                "external_id": str(n),
                **sample_fields(_PROCEDURE_VALUES),
            }
            for tenant, n in product(company_ids, range(2, 90))
        ],
        timecard_files=[
            make_download_row(
                n, rng.choice([0, 15]), generate_sheet(), rng.choice(_SLUGS)
            )
            for n in range(8)
        ],
        timecard_reports=[
            {
                "report_id": n,
                "company_id": rng.choice(_TENANTS),
                "downloaded_at": make_timestamp(rng.choice([0, 15])),
            }
            for n in range(1, 14)
        ],
        timecard_rows=[
            row
            for n in range(13)
            for row in make_timecard_rows(n, generate_sheet()) * rng.choice([1, 2])
        ],
        daily_presence=[
            {
                "technician_id": f"t{n}",
                "work_date": day,
                "shift": shift,
                **sample_fields(_PRESENCE_VALUES),
            }
            for n, day, shift in product(
                range(1, len(staff) + 1), _DATES, ["dia", "noite", "tarde"]
            )
            if rng.random() < 0.6
        ],
        import_logs=[{"log_id": n, **sample_fields(_LOG_VALUES)} for n in range(400)],
    )
