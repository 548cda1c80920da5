"""Example-based tests for edge cases in the report rules."""

import re
from datetime import date, datetime

from shiftledger.analytics import (
    attendance,
    caseload,
    feed_history,
    identities,
    latest_run,
    staffing,
    sync_health,
)
from shiftledger.sources.tables import read_table
from tests.support.feed import compute_expected_fingerprint, make_staged_row
from tests.support.frames import (
    append_input_files,
    make_input_df,
    make_timestamp,
    collect_sorted,
)
from tests.support.plans import get_physical_plan


def march_date(day, hour=None, minute=0):
    return date(2024, 3, day) if hour is None else datetime(2024, 3, day, hour, minute)


def procedures(spark, *rows):
    defaults = {
        "company_id": "north",
        "procedure_date": march_date(1),
        "hospital_name": "A",
        "technician1": "Ana",
    }
    procedure_rows = [
        {**defaults, "external_id": str(n), **row} for n, row in enumerate(rows)
    ]
    return make_input_df(spark, "hospital_procedures", procedure_rows)


def make_time_range(start, end, **extra_fields):
    return {"start_time": start, "end_time": end, **extra_fields}


def presence(spark, *rows):
    defaults = {
        "technician_id": "t0",
        "company_id": "north",
        "shift": "dia",
        "status": "presente",
    }
    presence_rows = [
        {**defaults, "work_date": march_date(day), **row}
        for day, row in enumerate(rows, start=1)
        if row is not None
    ]
    return make_input_df(spark, "daily_presence", presence_rows)


def technicians(spark, *names):
    rows = [
        {"technician_id": f"t{n}", "company_id": "north", "technician_name": name}
        for n, name in enumerate(names)
    ]
    return make_input_df(spark, "technicians", rows)


def stage_one_record_per_run(spark, *records):
    return make_input_df(
        spark,
        "staged_records",
        [make_staged_row(run, record, run) for run, record in enumerate(records)],
    )


def run_log(spark, *minutes_and_statuses):
    rows = [
        {
            "log_id": n,
            "company_id": "north",
            "source_name": "procedure_feed",
            "started_at": make_timestamp(minute),
            "finished_at": make_timestamp(minute + 1),
            "expected_next_run": make_timestamp(minute + 15),
            "status": status,
            "error_detail": f"error {n}",
        }
        for n, (minute, status) in enumerate(minutes_and_statuses)
    ]
    return make_input_df(spark, "import_logs", rows)


def test_timings_wrap_at_midnight_and_assign_early_morning_to_previous_day(spark):
    overnight_row = make_time_range(
        "23:30:59",
        " 1:00",
        estimated_start="23:45",
        prescription_date=datetime(2024, 3, 1, 23, 30, 1),
    )
    timings_df = caseload.add_timings(
        procedures(spark, overnight_row, make_time_range("06:59", "24:00"))
    )
    assert collect_sorted(timings_df, *caseload.TIMINGS) == [
        (march_date(1, 6, 59), None, None, None, None, date(2024, 2, 29)),
        (march_date(1, 23, 30), march_date(2, 1), 90, -15, -1, march_date(1)),
    ]


def test_back_to_back_procedures_do_not_increase_peak_load(spark):
    procedures_df = procedures(
        spark,
        make_time_range("20:00", "22:00"),
        make_time_range("22:00", "01:00"),
        make_time_range("23:00", "00:00"),
    )
    assert [row[2:] for row in collect_sorted(caseload.peak_load(procedures_df))] == [
        (march_date(1), 2, march_date(1, 23), 300),
        (march_date(2), 1, march_date(2, 0), 60),
    ]


def test_episode_ends_after_gap_of_more_than_seven_days(spark):
    visits = [("Zé", 1), ("ZE ", 8), ("Zé", 16), (" ", 17)]
    procedures_df = procedures(
        spark,
        *(
            {"patient_name": name, "procedure_date": march_date(day)}
            for name, day in visits
        ),
    )
    episodes = collect_sorted(
        caseload.patient_episodes(procedures_df),
        "episode_no",
        "n_procedures",
        "days_since_previous",
    )
    assert episodes == [(1, 2, None), (2, 1, 8)]


def test_overlapping_procedures_count_once_as_busy_time(spark):
    procedures_df = procedures(
        spark,
        make_time_range("08:00", "12:00"),
        make_time_range("09:00", "10:00", technician2="ANA"),
    )
    assert collect_sorted(
        staffing.workload(procedures_df), "n_procedures", "procedure_min", "busy_min"
    ) == [(2, 300, 240)]


def test_assignments_prefer_exact_match_when_name_keys_collide(spark):
    procedures_df = procedures(
        spark, *({"technician1": name} for name in ("ANA", "ana", "Anna"))
    )
    assignments_df = staffing.assignments(
        procedures_df, technicians(spark, "Ana", "ANA")
    )
    assert dict(collect_sorted(assignments_df, "slot_name", "technician_id")) == {
        "ANA": "t1",
        "ana": "t0",
        "Anna": None,
    }


def test_daily_activity_includes_dates_from_either_source(spark):
    current_df = procedures(
        spark, {}, {}, {"procedure_date": march_date(3)}, {"procedure_date": None}
    )
    double_shift = {"work_date": march_date(1), "shift": "noite", "extra_min": 5}
    presence_df = presence(
        spark, {"horas_trabalhadas_min": 600}, {"status": "falta"}, double_shift
    )
    assert [
        row[1:]
        for row in collect_sorted(
            staffing.daily_activity(current_df, presence_df, procedures(spark, {}))
        )
    ] == [
        (march_date(1), 2, 1, 1, 600, 5),
        (march_date(2), 0, 0, 0, 0, 0),
        (march_date(3), 1, 1, 0, 0, 0),
    ]


def test_identities_link_transitively_by_name_and_employee_number(spark):
    presence_df = presence(
        spark,
        *(
            {"technician_id": f"t{n}", "matricula": number}
            for n, number in enumerate("-77 ")
        ),
    )
    identities_df = identities.technician_identities(
        technicians(spark, "Ana", "ANA", "Ana Reis", "Bia"), presence_df
    )
    assert dict(collect_sorted(identities_df, "technician_id", "identity_id")) == {
        "t0": "t0",
        "t1": "t0",
        "t2": "t0",
        "t3": "t3",
    }


def test_days_off_and_missing_days_do_not_end_absence_spell(spark):
    statuses = ["falta", "folga", None, "falta", "ferias", "presente", "falta"]
    spells_df = attendance.absence_spells(
        presence(spark, *(status and {"status": status} for status in statuses))
    )
    assert [row[1:] for row in collect_sorted(spells_df)] == [
        (march_date(1), march_date(4), "falta", 2, march_date(6)),
        (march_date(5), march_date(5), "ferias", 1, march_date(6)),
        (march_date(7), march_date(7), "falta", 1, None),
    ]


def test_short_rests_flags_only_rests_under_eleven_hours(spark):
    shifts = [("19:00", "07:00"), ("18:00", "07:01"), ("18:00", "23:00")]
    short_rests_df = attendance.short_rests(
        presence(spark, *({"entrada": start, "saida": end} for start, end in shifts))
    )
    assert collect_sorted(short_rests_df, "work_date", "rest_min") == [
        (march_date(3), 659)
    ]


def test_outage_lasts_until_next_successful_run(spark):
    log_df = run_log(
        spark, (0, "error"), (900, "timeout"), (915, "success"), (930, "error")
    )
    outages = collect_sorted(
        sync_health.outages(log_df), "first_error", "n_failed", "recovered_at"
    )
    assert outages == [("error 0", 2, make_timestamp(916)), ("error 3", 1, None)]


def test_run_is_missed_only_after_grace_period(spark):
    log_df = run_log(spark, (0, "success"), (20, "error"), (40.01, "success"))
    assert collect_sorted(
        sync_health.missed_runs(log_df), "log_id", "late_seconds"
    ) == [(1, 300)]


def test_reverting_to_earlier_fingerprint_creates_new_version(spark):
    staged_df = stage_one_record_per_run(
        spark, *({"id": 1, "bed": bed} for bed in (1, "1", 2, 1))
    )
    assert collect_sorted(
        feed_history.version_history(staged_df),
        "version_no",
        "bed",
        "n_sightings",
        "valid_to",
    ) == [
        (1, "1", 2, make_timestamp(30)),
        (2, "2", 1, make_timestamp(45)),
        (3, "1", 1, None),
    ]


def test_reports_edits_to_unhashed_fields_and_stored_procedures_missing_from_feed(
    spark,
):
    staged_df = stage_one_record_per_run(
        spark,
        {"id": 9, "doctor": "A"},
        {"id": 9, "doctor": "B"},
        {"id": 1, "date": "?"},
    )
    stored_df = procedures(
        spark,
        {"sync_hash": compute_expected_fingerprint({})},
        {},
        {"procedure_date": march_date(14)},
    )
    assert collect_sorted(feed_history.missed_edits(staged_df, stored_df)) == [
        ("north", "9", "doctor", "A", "B", 1)
    ]
    assert collect_sorted(
        latest_run.vanished_procedures(staged_df, stored_df), "external_id"
    ) == [("0",)]


def test_presence_is_not_broadcast_even_if_smaller_on_disk_than_technicians(
    spark, tmp_path
):
    names = ["Ana", "ÁNA", "Bia", *(f"Other {n}" for n in range(2000))]
    technician_rows = [
        {"technician_id": name, "company_id": "north", "technician_name": name}
        for name in names
    ]
    statuses = {"Ana": "folga", "ÁNA": "falta", "Bia": "presente"}
    presence_rows = [
        {"technician_id": name, "work_date": march_date(1), "status": status}
        for name, status in statuses.items()
    ]
    input_dir = append_input_files(
        tmp_path, technicians=technician_rows, daily_presence=presence_rows
    )
    absent_df = staffing.assignments_without_presence(
        procedures(
            spark,
            {"technician2": "Bia", "technician3": "Other 1", "technician4": "Zoe"},
        ),
        read_table(spark, input_dir, "technicians"),
        read_table(spark, input_dir, "daily_presence"),
    )
    assert not re.search(
        r"BroadcastExchange\nInput .*status", get_physical_plan(absent_df)
    )
    expected_reasons = {
        "Ana": "falta",
        "Other 1": "no_record",
        "Zoe": "unknown_technician",
    }
    assert collect_sorted(absent_df, "slot_name", "reason") == list(
        expected_reasons.items()
    )
