import pytest
from pyspark.errors import StreamingQueryException

from shiftledger.plans.warehouse import open_warehouse
from shiftledger.schemas import INPUT_SCHEMAS
from shiftledger.streaming.run_log import (
    open_feed_uptime,
    open_run_health,
    stream_feed_uptime,
    stream_run_health,
)
from shiftledger.streaming.runtime import run_available_now, read_parquet_stream
from shiftledger.streaming.staging import (
    open_new_versions,
    open_latest_status,
    stream_latest_status,
    stream_new_versions,
)
from tests.support.feed import compute_expected_fingerprint, make_staged_row
from tests.support.frames import (
    append_input_files,
    make_input_df,
    make_timestamp,
    collect_sorted,
)
from tests.support.plans import recorded_plans


def run_with_restart(spark, base_dir, table_name, job, first_batch, second_batch):
    """Run a streaming job on two batches, simulating a crash just before the first batch's checkpoint commit."""
    checkpoint = base_dir / "progress"

    def run_batch(rows):
        append_input_files(base_dir, **{table_name: rows})
        run_available_now(
            job(
                read_parquet_stream(
                    spark, f"{base_dir}/{table_name}.parquet", INPUT_SCHEMAS[table_name]
                ),
                str(checkpoint),
            )
        )

    run_batch(first_batch)
    for commit_file in (checkpoint / "commits").iterdir():
        commit_file.unlink()
    run_batch(second_batch)


def make_feed_run(minute, status="success", company_id="north"):
    defaults = {
        "source_name": "procedure_feed",
        "records_fetched": 10,
        "records_inserted": 1,
        "records_updated": 2,
    }
    return {
        **defaults,
        "company_id": company_id,
        "finished_at": make_timestamp(minute),
        "status": status,
    }


def test_late_record_is_counted_but_does_not_overwrite_newer_record(spark, tmp_path):
    status_table = open_latest_status(spark, str(tmp_path / "board"))
    run_with_restart(
        spark,
        tmp_path,
        "staged_records",
        lambda staged_df, checkpoint: stream_latest_status(
            staged_df, status_table, checkpoint
        ),
        [
            make_staged_row(1, {"id": 1, "doctor": "new"}, run=5),
            make_staged_row(2, {"id": 2, "doctor": "old"}, run=5),
        ],
        [
            make_staged_row(3, {"id": 1, "doctor": "old"}, run=-2000),
            make_staged_row(4, {"id": 2, "doctor": "new"}, run=5),
            make_staged_row(5, "[]"),
        ],
    )
    assert collect_sorted(
        status_table.read(),
        "external_id",
        "doctor",
        "first_seen_at",
        "last_seen_at",
        "n_records",
    ) == [
        ("1", "new", make_timestamp(-30_000), make_timestamp(75), 2),
        ("2", "new", make_timestamp(75), make_timestamp(75), 2),
    ]


def test_each_new_version_is_emitted_exactly_once(spark, tmp_path):
    scheduled = {"id": 1, "situation": "Agendado"}
    completed = {"id": 1, "situation": "Realizado"}
    row = {
        "company_id": "north",
        "external_id": "1",
        "sync_hash": compute_expected_fingerprint(scheduled),
    }
    initial_df = make_input_df(spark, "hospital_procedures", [row])
    procedures_table = open_warehouse(
        spark, str(tmp_path), procedures=initial_df
    ).procedures
    versions_table = open_new_versions(spark, str(tmp_path / "versions"))
    run_with_restart(
        spark,
        tmp_path,
        "staged_records",
        lambda staged_df, checkpoint: stream_new_versions(
            staged_df, procedures_table, versions_table, checkpoint
        ),
        [
            make_staged_row(1, scheduled),
            make_staged_row(2, completed),
            make_staged_row(3, completed),
        ],
        [
            make_staged_row(4, scheduled),
            make_staged_row(5, completed),
            make_staged_row(6, scheduled, company_id="south"),
        ],
    )
    expected = [
        ("north", "1", compute_expected_fingerprint(completed), False),
        ("south", "1", compute_expected_fingerprint(scheduled), True),
    ]
    assert collect_sorted(versions_table.read()) == expected


def test_late_run_is_counted_in_all_four_sliding_windows(spark, tmp_path):
    health_table = open_run_health(spark, str(tmp_path / "health"))
    run_with_restart(
        spark,
        tmp_path,
        "import_logs",
        lambda log_df, checkpoint: stream_run_health(log_df, health_table, checkpoint),
        [make_feed_run(15), make_feed_run(9000)],
        [make_feed_run(14, "error")],
    )
    windows = collect_sorted(
        health_table.read(), "window_start", "n_runs", "n_failed", "records_changed"
    )
    shared_windows = [(make_timestamp(minute), 2, 1, 6) for minute in (-30, -15, 0)]
    assert windows[:5] == [
        (make_timestamp(-45), 1, 1, 3),
        *shared_windows,
        (make_timestamp(15), 1, 0, 3),
    ]
    assert len(windows) == 9


def test_late_run_can_merge_two_uptime_periods(spark, tmp_path):
    uptime_table = open_feed_uptime(spark, str(tmp_path / "uptime"))
    run_with_restart(
        spark,
        tmp_path,
        "import_logs",
        lambda log_df, checkpoint: stream_feed_uptime(log_df, uptime_table, checkpoint),
        [
            make_feed_run(0),
            make_feed_run(240),
            make_feed_run(360.5),
            make_feed_run(0, company_id="south"),
        ],
        [make_feed_run(120), make_feed_run(120), make_feed_run(300, "error")],
    )
    assert collect_sorted(uptime_table.read()) == [
        ("north", make_timestamp(0), make_timestamp(240), 4),
        ("north", make_timestamp(360.5), make_timestamp(360.5), 1),
        ("south", make_timestamp(0), make_timestamp(0), 1),
    ]


def test_uptime_periods_are_merged_without_broadcast(spark, tmp_path):
    uptime_table = open_feed_uptime(spark, str(tmp_path / "uptime"))
    with recorded_plans() as plans:
        run_with_restart(
            spark,
            tmp_path,
            "import_logs",
            lambda log_df, checkpoint: stream_feed_uptime(
                log_df, uptime_table, checkpoint
            ),
            [make_feed_run(100), make_feed_run(1000)],
            [make_feed_run(0)],
        )
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert collect_sorted(uptime_table.read()) == [
        ("north", make_timestamp(0), make_timestamp(100), 2),
        ("north", make_timestamp(1000), make_timestamp(1000), 1),
    ]


def test_existing_table_rejects_new_checkpoint_to_prevent_double_counting(
    spark, tmp_path
):
    uptime_table = open_feed_uptime(spark, str(tmp_path / "uptime"))
    input_dir = append_input_files(tmp_path, import_logs=[make_feed_run(0)])
    log_df = read_parquet_stream(
        spark, f"{input_dir}/import_logs.parquet", INPUT_SCHEMAS["import_logs"]
    )
    run_available_now(
        stream_feed_uptime(log_df, uptime_table, str(tmp_path / "progress"))
    )
    with pytest.raises(
        StreamingQueryException, match="was not written with the checkpoint"
    ):
        run_available_now(
            stream_feed_uptime(log_df, uptime_table, str(tmp_path / "other-progress"))
        )
    assert collect_sorted(uptime_table.read(), "n_runs") == [(1,)]
