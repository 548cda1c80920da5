from datetime import timedelta
from pathlib import Path

import pytest

from shiftledger.plans.maintenance import data_file_sizes, maintain_tables
from shiftledger.plans.procedure_sync import sync_procedures
from shiftledger.plans.warehouse import open_warehouse
from shiftledger.sources import store
from shiftledger.sources.landing import LandingZone
from tests.support.faults import SimulatedCrash, inject_write_failure
from tests.support.feed import COMPANIES, pages, make_pull_marker
from tests.support.frames import append_input_files, collect_sorted


def land_pull(spark, landing_dir, pull_id, slug="north-clinic"):
    records = [
        {"id": 1, "situation": f"state {pull_id}"},
        {"id": 100 + pull_id, "date": f"01/0{pull_id}/2024"},
    ]
    marker = make_pull_marker(pull_id, pull_id, slug)
    return LandingZone(
        spark,
        append_input_files(
            landing_dir, feed_pages=pages(pull_id, records), feed_pulls=[marker]
        ),
    )


def snapshot_warehouse(warehouse):
    tables = (warehouse.procedures, warehouse.staging, warehouse.run_log)
    return [(table.labels(), collect_sorted(table.read())) for table in tables]


def test_maintenance_preserves_rows_and_deletes_only_files_written_by_this_job(
    spark, tmp_path, monkeypatch
):
    warehouse_dir = tmp_path / "warehouse"
    append_input_files(tmp_path, companies=COMPANIES)
    sync_procedures(
        land_pull(spark, tmp_path, 1), open_warehouse(spark, str(warehouse_dir))
    )
    other_job_paths = set(warehouse_dir.rglob("*"))
    warehouse = open_warehouse(spark, str(warehouse_dir))
    sync_procedures(land_pull(spark, tmp_path, 2, "south-clinic"), warehouse)
    with pytest.raises(SimulatedCrash):
        sync_procedures(
            landing := land_pull(spark, tmp_path, 3),
            inject_write_failure(warehouse, "run_log", SimulatedCrash()),
        )
    with pytest.raises(RuntimeError, match="unfinished"):
        maintain_tables(warehouse)
    sync_procedures(landing, warehouse)
    snapshot_before = snapshot_warehouse(warehouse)
    n_files = len(data_file_sizes(warehouse.staging))

    def simulate_crash(*args):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store, "_save", simulate_crash)
        maintain_tables(warehouse)
    assert snapshot_warehouse(warehouse) == snapshot_before

    all_files = set(warehouse_dir.rglob("*"))
    assert maintain_tables(warehouse, retention=timedelta(hours=1)) == []
    assert all_files < set(warehouse_dir.rglob("*"))
    skipped_dirs = {
        Path(path) for path in maintain_tables(warehouse, retention=timedelta(0))
    }
    assert skipped_dirs and skipped_dirs <= other_job_paths <= set(
        warehouse_dir.rglob("*")
    )
    assert len(data_file_sizes(warehouse.staging)) < n_files

    all_files = set(warehouse_dir.rglob("*"))
    maintain_tables(warehouse, retention=timedelta(0))
    sync_procedures(landing, warehouse)
    assert set(warehouse_dir.rglob("*")) == all_files
    for path in (
        path for expired_dir in skipped_dirs for path in expired_dir.rglob("*.parquet")
    ):
        path.write_bytes(b"Made unreadable on purpose.")
    assert snapshot_warehouse(warehouse) == snapshot_before

    sync_procedures(land_pull(spark, tmp_path, 4), warehouse)
    stored = collect_sorted(
        warehouse.procedures.read().filter("company_id = 'north'"),
        "int(external_id)",
        "written_by",
    )
    assert stored == [(1, 4), (101, 1), (103, 3), (104, 4)]
    assert collect_sorted(warehouse.staging.read(), "staging_id") == [
        (n,) for n in range(1, 9)
    ]
