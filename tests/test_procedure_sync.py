import random
from collections import Counter
from itertools import batched, product

import pytest
from pyspark.errors import AnalysisException

from shiftledger.analytics.reconciliation import procedure_totals
from shiftledger.analytics.sync_health import freshness, outages
from shiftledger.plans.procedure_sync import sync_procedures
from shiftledger.plans.repairs import rehash_procedures, replay_staging
from shiftledger.plans.warehouse import open_warehouse
from shiftledger.schemas import FEED_PULLS_SCHEMA, PROCEDURES_SCHEMA
from shiftledger.sources.landing import LandingZone
from shiftledger.streaming.runtime import run_available_now, read_parquet_stream
from shiftledger.streaming.syncs import stream_procedures
from tests.support.faults import SimulatedCrash, inject_write_failure
from tests.support.feed import (
    COMPANIES,
    compute_expected_fingerprint,
    pages,
    make_pull_marker,
)
from tests.support.frames import append_input_files, make_input_df, collect_sorted
from tests.support.plans import recorded_plans

OUTCOMES = ["inserted", "updated", "unchanged", "duplicates", "errors"]

# Listed in processing order, which differs from pull ID order. The last three pulls fail.
PULLS = [
    make_pull_marker(5, 0),
    make_pull_marker(2, 15, "south-clinic"),
    make_pull_marker(3, 30),
    make_pull_marker(4, 30),
    make_pull_marker(1, 45),
    make_pull_marker(6, 60, fetch_error="timed out"),
    make_pull_marker(7, 60, "twins"),
    make_pull_marker(8, 60, None),
]


def make_pull_records(pull_id):
    """Generate procedures whose status (hashed) flips back and forth and whose doctor (not hashed) identifies the record."""
    rng = random.Random(pull_id)
    records = [
        {
            "id": rng.randrange(6),
            "situation": rng.choice("AB"),
            "doctor": f"{pull_id}.{n}",
            "date": day,
        }
        for n, day in enumerate(
            rng.choices(["01/02/2024", "01/03/2024", None, "31/02/2024"], k=8)
        )
    ]
    return [*records, "not a record"]


def land_pulls(spark, base_dir, pulls):
    all_pages = [
        page
        for marker in pulls
        for page in pages(marker["pull_id"], make_pull_records(marker["pull_id"]))
    ]
    companies = [] if (base_dir / "landing").exists() else COMPANIES
    return LandingZone(
        spark,
        append_input_files(
            base_dir / "landing",
            companies=companies,
            feed_pages=all_pages,
            feed_pulls=pulls,
        ),
    )


def simulate_sequential_sync(pulls):
    """Return the expected procedure rows and run log after applying the pulls sequentially."""
    table, log = {}, []
    for marker in pulls:
        tenant = {"north-clinic": "north", "south-clinic": "south"}.get(
            marker["company_slug"]
        )
        records = (
            make_pull_records(marker["pull_id"])
            if tenant and "fetch_error" not in marker
            else []
        )
        valid_records = [
            record
            for record in records
            if isinstance(record, dict) and record["date"] != "31/02/2024"
        ]
        latest_by_key = {
            (tenant, str(record["id"])): record for record in valid_records
        }
        changed_keys = {
            key
            for key in latest_by_key
            if key not in table
            or table[key][0] != compute_expected_fingerprint(latest_by_key[key])
        }
        counts = Counter(
            "updated" if key in table else "inserted" for key in changed_keys
        )
        counts.update(
            unchanged=len(latest_by_key) - len(changed_keys),
            duplicates=len(valid_records) - len(latest_by_key),
        )
        counts.update(errors=len(records) - len(valid_records))
        table |= {
            key: (
                compute_expected_fingerprint(latest_by_key[key]),
                latest_by_key[key]["doctor"],
                marker["pull_id"],
            )
            for key in changed_keys
        }
        log.append(
            (
                marker["pull_id"],
                len(records),
                *(counts[outcome] for outcome in OUTCOMES),
            )
        )
    return sorted((*key, *row) for key, row in table.items()), sorted(log)


def collect_stored_rows(warehouse):
    return collect_sorted(
        warehouse.procedures.read(),
        "company_id",
        "external_id",
        "sync_hash",
        "doctor",
        "written_by",
    )


def assert_all_pulls_applied_once(warehouse):
    expected_rows, expected_log = simulate_sequential_sync(PULLS)
    assert collect_stored_rows(warehouse) == expected_rows
    assert (
        collect_sorted(
            warehouse.run_log.read(),
            "run_id",
            *(f"records_{name}" for name in ["fetched", *OUTCOMES]),
        )
        == expected_log
    )
    _, fetched, inserted, updated, _, _, errors = map(sum, zip(*expected_log))
    assert collect_sorted(warehouse.staging.read(), "staging_id", "processed") == [
        (n + 1, False) for n in range(fetched)
    ]
    assert warehouse.quarantine.read().count() == errors
    assert warehouse.procedure_changes.read().count() == inserted + updated


@pytest.fixture(scope="module")
def synced(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("synced")
    landing = land_pulls(spark, base_dir, PULLS)
    warehouse = open_warehouse(spark, str(base_dir / "warehouse"))
    sync_procedures(landing, warehouse)
    return base_dir, landing, warehouse


def test_batch_sync_matches_sequential_sync(synced):
    _, _, warehouse = synced
    assert_all_pulls_applied_once(warehouse)


def test_failed_pulls_are_logged_with_their_cause(synced):
    _, _, warehouse = synced
    failed_runs = collect_sorted(
        warehouse.run_log.read().filter("status = 'error'"),
        "run_id",
        "company_id",
        "error_detail",
    )
    assert failed_runs == [
        (6, "north", "timed out"),
        (7, None, "ambiguous_slug"),
        (8, None, "unknown_slug"),
    ]


def test_table_counts_reconcile_with_run_log(synced):
    _, _, warehouse = synced
    initial_df = warehouse.procedures.read(before="procedure_feed-1")
    append_only_dfs = (
        table.read()
        for table in (warehouse.staging, warehouse.quarantine, warehouse.run_log)
    )
    totals_df = procedure_totals(
        warehouse.procedures.read(), initial_df, *append_only_dfs
    )
    all_inserted_expr = (
        "procedure_rows = records_inserted AND procedure_rows = changed_rows"
    )
    assert collect_sorted(
        totals_df, "company_id", "staged_rows", all_inserted_expr
    ) == [("north", 36, True), ("south", 9, True)]


def test_sync_without_new_pulls_writes_nothing(synced):
    base_dir, landing, warehouse = synced
    files_before = set(base_dir.rglob("*"))
    sync_procedures(landing, warehouse)
    assert set(base_dir.rglob("*")) == files_before


def test_replay_staging_restores_procedures_and_quarantine(spark, synced, tmp_path):
    _, _, warehouse = synced
    restored = open_warehouse(spark, str(tmp_path))
    replay_staging(warehouse.staging.read(), restored, "restore")
    assert collect_sorted(
        restored.procedures.read(), *PROCEDURES_SCHEMA
    ) == collect_sorted(warehouse.procedures.read(), *PROCEDURES_SCHEMA)
    assert collect_sorted(restored.quarantine.read()) == collect_sorted(
        warehouse.quarantine.read()
    )


def test_sync_recovers_from_crash_at_each_write(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    sync_procedures(land_pulls(spark, tmp_path, PULLS[:2]), warehouse)
    landing = land_pulls(spark, tmp_path, PULLS[2:])
    for table in [
        "feed_runs",
        "staging",
        "quarantine",
        "procedure_changes",
        "procedures",
        "run_log",
    ]:
        assert collect_stored_rows(warehouse) == simulate_sequential_sync(PULLS[:2])[0]
        with pytest.raises(SimulatedCrash):
            sync_procedures(
                landing, inject_write_failure(warehouse, table, SimulatedCrash())
            )
    sync_procedures(landing, warehouse)
    assert_all_pulls_applied_once(warehouse)


def test_streaming_sync_matches_batch_after_redelivery(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    for pulls, checkpoint in [
        (PULLS[:3], "progress"),
        (PULLS[3:], "progress"),
        ([], "progress-lost"),
    ]:
        landing = land_pulls(spark, tmp_path, pulls)
        markers_stream = read_parquet_stream(
            spark, f"{landing.folder}/feed_pulls.parquet", FEED_PULLS_SCHEMA
        )
        run_available_now(
            stream_procedures(
                markers_stream, landing, warehouse, str(tmp_path / checkpoint)
            )
        )
    assert_all_pulls_applied_once(warehouse)


@pytest.mark.parametrize(
    "landings", [[[1, 2], [4, 6, 7, 8], [3], [5]], [[4], [5, 1], [2, 3, 6, 7, 8]]]
)
def test_procedures_table_is_independent_of_arrival_order(spark, tmp_path, landings):
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    landed_ids = set()
    for pull_ids in landings:
        landed_ids.update(pull_ids)
        sync_procedures(
            land_pulls(
                spark,
                tmp_path,
                [marker for marker in PULLS if marker["pull_id"] in pull_ids],
            ),
            warehouse,
        )
        expected_rows, expected_log = simulate_sequential_sync(
            [marker for marker in PULLS if marker["pull_id"] in landed_ids]
        )
        assert collect_stored_rows(warehouse) == expected_rows
    outcome_sum_expr = " + ".join(f"records_{name}" for name in OUTCOMES)
    assert collect_sorted(warehouse.run_log.read(), "run_id", outcome_sum_expr) == [
        row[:2] for row in expected_log
    ]


def test_late_arriving_pull_determines_source_record_for_unchanged_fingerprint(
    spark, tmp_path
):
    def land_pull(pull_id, statuses):
        records = [
            {"id": n, "situation": status, "doctor": f"pull {pull_id}"}
            for n, status in enumerate(statuses)
        ]
        marker = make_pull_marker(pull_id, pull_id)
        return LandingZone(
            spark,
            append_input_files(
                tmp_path, feed_pages=pages(pull_id, records), feed_pulls=[marker]
            ),
        )

    existing_rows = [
        {
            "company_id": "north",
            "external_id": n,
            "sync_hash": compute_expected_fingerprint({"situation": "A"}),
        }
        for n in "0123"
    ]
    warehouse = open_warehouse(
        spark,
        str(tmp_path / "w"),
        procedures=make_input_df(spark, "hospital_procedures", existing_rows),
    )
    append_input_files(tmp_path, companies=COMPANIES)
    sync_procedures(land_pull(2, "AABB"), warehouse)
    sync_procedures(land_pull(1, "ABAB"), warehouse)
    actual = collect_sorted(
        warehouse.procedures.read(), "external_id", "status", "doctor"
    )
    assert actual == [
        ("0", None, None),
        ("1", "A", "pull 2"),
        ("2", "B", "pull 2"),
        ("3", "B", "pull 1"),
    ]


def test_sync_stores_records_exceeding_parser_limits_and_subsequent_pages(
    spark, tmp_path
):
    nested_array = "[" * 1500 + "]" * 1500
    extra_fields = [
        f'"{"k" * 60_000}": 1',
        f'"sheet": {"9" * 2000}',
        f'"extra": {nested_array}',
        f'"bed": {nested_array}',
    ]
    extra_fields += ['"n": 1e400', '"n": 0']
    records = [f'{{"id": {n}, {field}}}' for n, field in enumerate(extra_fields)]
    bodies = [f'{{"total": 6, "data": [{a}, {b}]}}' for a, b in batched(records, 2)]
    page_rows = [
        {"pull_id": 1, "page_no": page_no, "body": body}
        for page_no, body in enumerate(bodies, start=1)
    ]
    landing = LandingZone(
        spark,
        append_input_files(
            tmp_path,
            companies=COMPANIES,
            feed_pages=page_rows,
            feed_pulls=[make_pull_marker(1, 0)],
        ),
    )
    sync_procedures(
        landing, warehouse := open_warehouse(spark, str(tmp_path / "warehouse"))
    )
    actual = collect_sorted(
        warehouse.procedures.read(),
        "int(external_id)",
        "raw_data",
        "length(external_sheet)",
    )
    assert actual == [(n, record, 2000 * (n == 1)) for n, record in enumerate(records)]


@pytest.mark.parametrize("table", ["feed_runs", "procedures"])
def test_monitoring_reports_write_failure_per_tenant_until_next_sync(
    spark, tmp_path, table
):
    landing = land_pulls(spark, tmp_path, PULLS)
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(OSError):
        sync_procedures(
            landing, inject_write_failure(warehouse, table, OSError("disk full"))
        )
    run_log_df = warehouse.run_log.read()
    actual = collect_sorted(
        outages(run_log_df), "company_id", "first_error", "n_failed", "recovered_at"
    )
    assert actual == [
        ("north", "OSError: disk full", 5, None),
        ("south", "OSError: disk full", 1, None),
    ]
    failing_df = freshness(run_log_df, landing.companies()).filter("health = 'failing'")
    assert collect_sorted(failing_df, "company_id", "source_name") == [
        ("north", "procedure_feed"),
        ("south", "procedure_feed"),
    ]

    sync_procedures(landing, warehouse)
    run_log_df = warehouse.run_log.read()
    assert collect_stored_rows(warehouse) == simulate_sequential_sync(PULLS)[0]
    assert collect_sorted(run_log_df, "status", "run_id") == [
        *product(["error"], range(1, 9)),
        *product(["success"], range(1, 6)),
    ]
    assert collect_sorted(
        outages(run_log_df).filter("company_id = 'south'"), "recovered_at IS NOT NULL"
    ) == [(True,)]
    assert collect_sorted(run_log_df, "count(DISTINCT log_id)") == [(13,)]


def test_failure_before_reading_pulls_is_logged_without_tenant(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(AnalysisException):
        sync_procedures(LandingZone(spark, str(tmp_path / "nowhere")), warehouse)
    log_rows = collect_sorted(
        warehouse.run_log.read(),
        "source_name",
        "run_id",
        "status",
        "contains(error_detail, 'nowhere')",
    )
    assert log_rows == [("procedure_feed", None, "error", True)]


def test_rehash_repairs_only_rows_with_raw_data(spark, tmp_path):
    rows = [
        ("sound", compute_expected_fingerprint({}), "{}"),
        ("null", None, "{}"),
        ("old", "x", "{}"),
        ("lost", "x", None),
    ]
    existing_rows = [
        dict(zip(["external_id", "sync_hash", "raw_data"], row), company_id="north")
        for row in rows
    ]
    existing_df = make_input_df(spark, "hospital_procedures", existing_rows)
    warehouse = open_warehouse(spark, str(tmp_path), procedures=existing_df)
    actual = collect_sorted(
        rehash_procedures(warehouse, "first"), "external_id", "finding"
    )
    assert actual == [("lost", "no_raw_data"), ("null", "missing"), ("old", "outdated")]
    assert collect_sorted(
        rehash_procedures(warehouse, "second"), "external_id", "old_hash"
    ) == [("lost", "x")]
    assert not list(tmp_path.glob("hospital_procedures/*.second.*/part=*"))


def test_rehash_computes_each_fingerprint_once(spark, tmp_path):
    existing_rows = [
        {"company_id": "north", "external_id": "1", "sync_hash": "x", "raw_data": "{}"}
    ]
    warehouse = open_warehouse(
        spark,
        str(tmp_path),
        procedures=make_input_df(spark, "hospital_procedures", existing_rows),
    )
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        with recorded_plans() as plans:
            findings_df = rehash_procedures(warehouse, "rehash")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert sum(plan.count("md5(") for plan in plans) == 1
    assert collect_sorted(findings_df, "finding", "new_hash") == [
        ("outdated", compute_expected_fingerprint({}))
    ]
