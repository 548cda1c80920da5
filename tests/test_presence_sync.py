from datetime import date

import pytest

from shiftledger.analytics.reconciliation import presence_totals
from shiftledger.plans.presence_sync import sync_presence
from shiftledger.plans.repairs import purge_stale_shifts
from shiftledger.plans.warehouse import open_warehouse
from shiftledger.schemas import TIMECARD_FILES_SCHEMA
from shiftledger.sources.landing import LandingZone
from shiftledger.streaming.runtime import run_available_now, read_parquet_stream
from shiftledger.streaming.syncs import stream_presence
from tests.support.faults import SimulatedCrash, inject_write_failure
from tests.support.feed import COMPANIES
from tests.support.frames import (
    append_input_files,
    make_input_df,
    make_timestamp,
    collect_sorted,
)
from tests.support.sheets import make_time, block, make_download_row, make_timecard_rows

FIRST_REPORT = block(
    "Ana", [["01/03/2024", make_time(7), make_time(19)], ["02/03/2024", make_time(19)]]
)
CORRECTED_REPORT = [
    *block(
        "Ana",
        [["01/03/2024", make_time(8), make_time(19)], ["02/03/2024", make_time(7)]],
    ),
    *block(
        "Bia",
        [["01/03/2024", "FALTA"], ["01/03/2024", "FOLGA"], ["31/02/2024", "FOLGA"]],
    ),
]
EARLY_DOWNLOADS = [
    make_download_row(9, 0, FIRST_REPORT),
    make_download_row(2, 0, None),
    make_download_row(3, 0, FIRST_REPORT, slug="twins"),
]
LATE_DOWNLOADS = [
    make_download_row(1, 60, CORRECTED_REPORT),
    make_download_row(4, 60, b"<html>"),
    make_download_row(5, 60, FIRST_REPORT, "south-clinic"),
]

MANUAL_ROW = {
    "technician_id": "ana",
    "company_id": "north",
    "shift": "dia",
    "status": "falta",
    "fonte": "manual",
    "registered_by": "clerk",
}


@pytest.fixture
def warehouse(spark, tmp_path):
    technicians = [
        {"technician_id": "ana", "company_id": "north", "technician_name": "Ana"}
    ]
    presence = [
        {**MANUAL_ROW, "work_date": day}
        for day in (date(2024, 2, 20), date(2024, 3, 1))
    ]
    return open_warehouse(
        spark,
        str(tmp_path / "warehouse"),
        technicians=make_input_df(spark, "technicians", technicians),
        presence=make_input_df(spark, "daily_presence", presence),
    )


@pytest.fixture
def land(spark, tmp_path):
    append_input_files(tmp_path, companies=COMPANIES)
    return lambda files: LandingZone(
        spark, append_input_files(tmp_path, timecard_files=files)
    )


def assert_latest_reports_applied(warehouse):
    columns = [
        "company_id",
        "technician_name",
        "day(work_date)",
        "shift",
        "status",
        "entrada",
        "registered_by",
    ]
    assert collect_sorted(warehouse.named_presence(), *columns, "written_by") == [
        ("north", "Ana", 1, "dia", "presente", "08:00", None, 1),
        ("north", "Ana", 2, "dia", "presente", "07:00", None, 1),
        ("north", "Ana", 2, "noite", "presente", "19:00", None, 9),
        ("north", "Ana", 20, "dia", "falta", None, "clerk", None),
        ("north", "Bia", 1, "dia", "folga", None, None, 1),
        ("south", "Ana", 1, "dia", "presente", "07:00", None, 5),
        ("south", "Ana", 2, "noite", "presente", "19:00", None, 5),
    ]
    last_row_index = len(CORRECTED_REPORT) - 1
    assert collect_sorted(warehouse.rejected_days.read().drop("departamento")) == [
        (
            1,
            last_row_index - 2,
            "north",
            "Bia",
            "01/03/2024",
            "superseded",
            last_row_index - 1,
        ),
        (1, last_row_index, "north", "Bia", "31/02/2024", "bad_date", None),
    ]
    ids = collect_sorted(warehouse.technicians.read(), "technician_id")
    assert len(ids) == len(set(ids)) == 3 and ("ana",) in ids
    assert collect_sorted(warehouse.run_log.read(), "run_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (9,),
    ]


def assert_logged_in_order(warehouse):
    count_columns = [
        f"records_{name}" for name in ("fetched", "inserted", "updated", "duplicates")
    ]
    assert collect_sorted(
        warehouse.run_log.read(), "run_id", *count_columns, "error_detail"
    ) == [
        (1, 4, 2, 1, 1, None),
        (2, 0, 0, 0, 0, "no_file"),
        (3, 0, 0, 0, 0, "ambiguous_slug"),
        (4, 0, 0, 0, 0, "unreadable"),
        (5, 2, 2, 0, 0, None),
        (9, 2, 1, 1, 0, None),
    ]


def test_workbooks_are_applied_in_download_order(warehouse, land):
    sync_presence(land(EARLY_DOWNLOADS + LATE_DOWNLOADS), warehouse)
    assert_latest_reports_applied(warehouse)
    assert_logged_in_order(warehouse)


def test_sync_recovers_from_crash_at_each_write(warehouse, land):
    sync_presence(land(EARLY_DOWNLOADS), warehouse)
    landing = land(LATE_DOWNLOADS)
    for table in [
        "timeclock_runs",
        "technicians",
        "reported_days",
        "presence",
        "run_log",
    ]:
        with pytest.raises(SimulatedCrash):
            sync_presence(
                landing, inject_write_failure(warehouse, table, SimulatedCrash())
            )
    sync_presence(landing, warehouse)
    sync_presence(landing, warehouse)
    assert_latest_reports_applied(warehouse)
    assert_logged_in_order(warehouse)
    totals_df = presence_totals(
        warehouse.technicians.read(),
        warehouse.presence.read(),
        warehouse.run_log.read(),
    )
    assert collect_sorted(totals_df) == [
        ("north", 2, 5, 0, 600, 4, 3, 2),
        ("south", 1, 2, 0, 660, 1, 2, 0),
    ]


def test_resuming_incomplete_batch_fails_when_files_are_missing(warehouse, land):
    landing = land(EARLY_DOWNLOADS)
    with pytest.raises(SimulatedCrash):
        sync_presence(
            landing, inject_write_failure(warehouse, "technicians", SimulatedCrash())
        )
    with pytest.raises(FileNotFoundError):
        sync_presence(
            landing, warehouse, files=landing.timecard_files().filter("file_id != 9")
        )
    assert collect_sorted(warehouse.run_log.read(), "run_id", "status") == [
        (2, "error"),
        (3, "error"),
        (9, "error"),
    ]


def test_late_arriving_report_does_not_overwrite_newer_report(
    spark, tmp_path, warehouse, land
):
    for downloads in (LATE_DOWNLOADS, EARLY_DOWNLOADS):
        landing = land(downloads)
        files_stream = read_parquet_stream(
            spark, f"{landing.folder}/timecard_files.parquet", TIMECARD_FILES_SCHEMA
        )
        run_available_now(
            stream_presence(
                files_stream, landing, warehouse, str(tmp_path / "progress")
            )
        )
    assert_latest_reports_applied(warehouse)


def test_purge_removes_only_timeclock_rows_whose_shift_changed(spark, tmp_path):
    existing_rows = [
        {
            **MANUAL_ROW,
            "work_date": date(2024, 3, day),
            "shift": "noite",
            "fonte": source,
        }
        for day, source in [(1, "manual"), (2, "timeclock"), (3, "timeclock")]
    ]
    warehouse = open_warehouse(
        spark,
        str(tmp_path),
        technicians=make_input_df(
            spark, "technicians", [{**MANUAL_ROW, "technician_name": "Ana"}]
        ),
        presence=make_input_df(spark, "daily_presence", existing_rows),
    )
    report = {"report_id": 7, "company_id": "north", "downloaded_at": make_timestamp()}
    reports_df = make_input_df(spark, "timecard_reports", [report])
    purge_stale_shifts(
        make_input_df(spark, "timecard_rows", make_timecard_rows(7, CORRECTED_REPORT)),
        reports_df,
        warehouse,
        "purge",
    )
    assert collect_sorted(warehouse.presence.read(), "day(work_date)") == [(1,), (3,)]
    assert collect_sorted(
        warehouse.removed_presence.read(), "day(work_date)", "report_id"
    ) == [(2, 7)]


def test_purge_from_old_archive_preserves_rows_from_newer_workbook(
    spark, warehouse, land
):
    sync_presence(land([make_download_row(1, 60, CORRECTED_REPORT)]), warehouse)
    timecard_rows_df = make_input_df(
        spark, "timecard_rows", make_timecard_rows(7, FIRST_REPORT)
    )
    for minute, expected_removed in [(59, []), (60, [(2, "dia")])]:
        report = {
            "report_id": 7,
            "company_id": "north",
            "downloaded_at": make_timestamp(minute),
        }
        purge_stale_shifts(
            timecard_rows_df,
            make_input_df(spark, "timecard_reports", [report]),
            warehouse,
            f"purge-{minute}",
        )
        assert (
            collect_sorted(warehouse.removed_presence.read(), "day(work_date)", "shift")
            == expected_removed
        )
