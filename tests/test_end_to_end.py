"""End-to-end tests from the CLI to the application database, using small synthetic inputs."""

from contextlib import closing

import pytest

from shiftledger.cli import main
from shiftledger.plans.publish import (
    APPLICATION_TABLES,
    delivery_counts,
    publish_changes,
)
from shiftledger.plans.warehouse import open_warehouse, read_current
from shiftledger.queries import catalog
from shiftledger.sources.database import sqlite_database
from shiftledger.sources.files import ManagedFolders
from tests.support.feed import COMPANIES, pages, make_pull_marker, make_staged_row
from tests.support.frames import append_input_files, make_timestamp, collect_sorted
from tests.support.sheets import make_time, block, make_download_row, make_timecard_rows


@pytest.fixture(scope="module")
def command(spark):
    """Yield a function that runs a CLI command in the test Spark session."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("shiftledger.cli.build_session", lambda master, settings: spark)
        patch.setattr("shiftledger.scratch._made_by_this_process", ManagedFolders())
        yield lambda *args: main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def folder(command, tmp_path_factory):
    """Return the warehouse path after one sync of a landing directory with standalone page and workbook files."""
    landing_dir, seed_dir, warehouse_dir = (
        tmp_path_factory.mktemp(name) for name in ("landing", "saved", "warehouse")
    )
    downloads = [make_download_row(file_id, 0, None) for file_id in (1, 2)]
    append_input_files(
        landing_dir,
        companies=COMPANIES,
        feed_pulls=[make_pull_marker(1, 0)],
        timecard_files=downloads,
    )
    raw_files = {
        "feed_pages/pull-1-page-1.json": b'{"total": 2, "data": [{"id": 1, "date": "01/03/2024"}, {}]}',
        "timecard_files/1.xlsx": make_download_row(
            1, 0, block("Ana", [["01/03/2024", make_time(19), make_time(7)]])
        )["workbook"],
    }
    for name, content in raw_files.items():
        (landing_dir / name).parent.mkdir()
        (landing_dir / name).write_bytes(content)
    earlier_run = {
        "log_id": 1,
        "company_id": "north",
        "source_name": "timeclock",
        "status": "success",
    }
    append_input_files(
        seed_dir, import_logs=[{**earlier_run, "started_at": make_timestamp(-60)}]
    )
    command(
        "sync",
        "--landing",
        landing_dir,
        "--warehouse",
        warehouse_dir,
        "--start-from",
        seed_dir,
        "--wrap-overnight",
    )
    return warehouse_dir


def test_both_sources_share_a_queryable_run_log(spark, command, folder, tmp_path):
    command(
        "query", "sync_health_daily", "--data", folder, "--output", tmp_path / "health"
    )
    output_df = spark.read.parquet(str(tmp_path / "health"))
    health = collect_sorted(
        output_df, "source_name", "n_runs", "n_failed", "records_inserted"
    )
    assert health == [("procedure_feed", 1, 0, 2), ("timeclock", 3, 1, 1)]


def test_publish_is_idempotent_and_counts_rejected_rows(spark, folder, tmp_path):
    warehouse = open_warehouse(spark, str(folder))
    database = sqlite_database(str(tmp_path / "application.db"))
    with closing(database.connect()) as connection:
        for table in APPLICATION_TABLES:
            constraints = (
                f"UNIQUE ({', '.join(table.keys)}), CHECK ({table.keys[1]} != '')"
            )
            connection.execute(
                f"CREATE TABLE {table.name} ({', '.join(table.columns)}, {constraints})"
            )
        publish_changes(warehouse, database)
        publish_changes(warehouse, database)
        procedures_sql = "SELECT external_id, procedure_date FROM hospital_procedures"
        assert list(connection.execute(procedures_sql)) == [("1", "2024-03-01")]
        presence_sql = "SELECT technician_name, horas_trabalhadas_min FROM daily_presence NATURAL JOIN technicians"
        assert list(connection.execute(presence_sql)) == [("Ana", 660)]
    counts = collect_sorted(
        delivery_counts(warehouse.deliveries.read()),
        "table_name",
        "records_written",
        "records_errors",
    )
    assert counts == [
        ("daily_presence", 1, 0),
        ("hospital_procedures", 1, 1),
        ("technicians", 1, 0),
    ]


def test_publish_preserves_database_ids_and_propagates_repairs(
    spark, command, tmp_path
):
    original_sheet, revised_sheet = (
        block("Ana", [["01/03/2024", make_time(hour)], ["02/03/2024", "FOLGA"]])
        for hour in (19, 7)
    )
    data_dir = append_input_files(
        tmp_path / "data",
        companies=COMPANIES,
        feed_pulls=[make_pull_marker(1, 0)],
        feed_pages=pages(
            1, [{"id": 1, "situation": "Agendado"}, {"id": 2, "doctor": "Rui"}]
        ),
        timecard_files=[make_download_row(1, 0, original_sheet)],
        staged_records=[
            make_staged_row(1, {"id": 1, "situation": "Realizado"}),
            make_staged_row(2, {"id": 3}),
        ],
        timecard_reports=[
            {"report_id": 7, "company_id": "north", "downloaded_at": make_timestamp(60)}
        ],
        timecard_rows=make_timecard_rows(7, revised_sheet),
    )
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    warehouse = open_warehouse(spark, str(warehouse_args[1]))
    database = sqlite_database(str(tmp_path / "application.db"))
    with closing(database.connect()) as connection:
        for table in APPLICATION_TABLES:
            columns, keys = ", ".join(table.columns), ", ".join(table.keys)
            connection.execute(
                f"CREATE TABLE {table.name} ({columns}, UNIQUE ({keys}))"
            )
        connection.execute(
            "INSERT INTO technicians VALUES ('their-id', 'north', 'Ana')"
        )
        connection.commit()
        command("sync", "--landing", data_dir, *warehouse_args)
        publish_changes(warehouse, database)
        command("repair", "replay", "--data", data_dir, *warehouse_args)
        command("repair", "rehash", "--watch", "doctor", *warehouse_args)
        command("repair", "purge", "--data", data_dir, *warehouse_args)
        command("maintain", *warehouse_args)
        publish_changes(warehouse, database)

        columns = ["external_id", "status", "sync_hash", "raw_data"]
        published_rows = sorted(
            connection.execute(f"SELECT {', '.join(columns)} FROM hospital_procedures")
        )
        assert published_rows == collect_sorted(warehouse.procedures.read(), *columns)
        assert [row[:2] for row in published_rows] == [
            ("1", "Realizado"),
            ("2", ""),
            ("3", ""),
        ]
        presence_rows = list(
            connection.execute("SELECT technician_id, work_date FROM daily_presence")
        )
        assert (
            presence_rows == [("their-id", "2024-03-02")]
            and warehouse.presence.read().count() == 1
        )


def test_query_accepts_as_of_and_rejects_unsupported_cutoff(
    spark, command, folder, tmp_path
):
    for as_of, n_rows in [("2024-03-20", 2), ("2024-04-01", 0)]:
        command(
            "query",
            "filter_sync_window",
            "--data",
            folder,
            "--as-of",
            as_of,
            "--output",
            tmp_path / as_of,
        )
        assert spark.read.parquet(str(tmp_path / as_of)).count() == n_rows
    with pytest.raises(SystemExit, match="takes no cutoff"):
        command(
            "query", "filter_sync_window", "--data", folder, "--cutoff", "2024-03-20"
        )


def test_replay_rebuilds_warehouse_from_external_staging(
    spark, command, folder, tmp_path
):
    def read_sync_hashes(warehouse_dir):
        return collect_sorted(
            read_current(spark, str(warehouse_dir), "hospital_procedures"),
            "external_id",
            "sync_hash",
        )

    command(
        "repair", "replay", "--data", folder, "--warehouse", tmp_path, "--watch", "date"
    )
    assert set(read_sync_hashes(tmp_path)).isdisjoint(read_sync_hashes(folder))
    command("repair", "rehash", "--warehouse", tmp_path)
    assert read_sync_hashes(tmp_path) == read_sync_hashes(folder)


def test_missing_start_from_directory_raises(command, tmp_path):
    with pytest.raises(FileNotFoundError):
        command(
            "sync",
            "--landing",
            tmp_path,
            "--warehouse",
            tmp_path,
            "--start-from",
            tmp_path / "nowhere",
        )


def test_list_prints_every_query_with_description(command, capsys):
    command("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog())
