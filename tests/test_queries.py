"""Compare each query with its reference SQL and check its physical plan."""

import re

import pytest

from shiftledger.functions.json_text import SURROGATE_MARKER
from shiftledger.plans.sync import run_sync
from shiftledger.plans.warehouse import NAMED_PRESENCE_COLUMNS
from shiftledger.queries import catalog, feed, sql
from shiftledger.sources.tables import read_table
from shiftledger.sources.workbooks import decode_workbooks, get_sheet_rows
from tests.support.awkward import write_edge_case_tables
from tests.support.frames import assert_same_table, run_sql
from tests.support.plans import UNSCALABLE_OPERATORS, get_physical_plan, recorded_plans


@pytest.fixture(scope="module")
def data_dir(request, tables_root, tmp_path_factory):
    """Return the path to generated edge-case tables, or to the sample dataset selected with `--tables`."""
    if sample_name := request.config.getoption("tables"):
        return f"{tables_root}/{sample_name}"
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.mark.parametrize("name", sql.statement_names())
def test_query_matches_reference_sql(spark, data_dir, name):
    with recorded_plans() as plans:
        result_df = catalog()[name](spark, data_dir)
        expected = run_sql(sql.load_statement(name), data_dir)
    assert not UNSCALABLE_OPERATORS.search(
        "".join([*plans, get_physical_plan(result_df)])
    )
    assert expected.num_rows > 0
    assert_same_table(result_df, expected)


@pytest.mark.parametrize(
    ("name", "column", "most"),
    [("feed_records", "body", 2), ("parse_timecards", "cells", 1)],
)
def test_expensive_columns_are_not_scanned_redundantly(
    spark, data_dir, name, column, most
):
    with recorded_plans() as plans:
        catalog()[name](spark, data_dir).write.format("noop").mode("append").save()
    assert (
        len(re.findall(rf"FileScan parquet \[[^\]]*{column}#", "".join(plans))) == most
    )


@pytest.mark.parametrize("name", ["classify_changes", "latest_run_change_counts"])
def test_dry_run_writes_nothing(spark, data_dir, name):
    with recorded_plans() as plans:
        catalog()[name](spark, data_dir).count()
    assert plans == []


def test_workbook_sync_matches_backfill_from_sheet_rows(spark, tables_root, tmp_path):
    sample_dir = f"{tables_root}/sf0.01"
    warehouse = run_sync(
        spark,
        sample_dir,
        str(tmp_path / "warehouse"),
        sources=["timeclock"],
        saved_folder=sample_dir,
    )
    successful_runs_df = warehouse.run_log.read().filter(
        "run_id IS NOT NULL AND status = 'success'"
    )
    backfill_inputs = {
        "timecard_rows": get_sheet_rows(
            decode_workbooks(read_table(spark, sample_dir, "timecard_files"))
        ),
        "timecard_reports": successful_runs_df.selectExpr(
            "run_id AS report_id", "company_id", "started_at AS downloaded_at"
        ),
        **{
            name: read_table(spark, sample_dir, name)
            for name in ("technicians", "daily_presence")
        },
    }
    for name, df in backfill_inputs.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = run_sql(
        sql.load_statement("backfill_presence"), str(tmp_path)
    ).drop_columns("outcome")
    assert_same_table(
        warehouse.named_presence().select(*NAMED_PRESENCE_COLUMNS), expected
    )


def test_sync_window_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_physical_plan(feed.filter_sync_window(spark, data_dir))
    assert "GreaterThanOrEqual(procedure_date,2024-02-01)" in plan
    assert "raw_data" not in plan


def test_validation_does_not_reparse_records(spark, data_dir):
    assert (
        get_physical_plan(feed.map_procedures(spark, data_dir)).count(
            f'{{"{SURROGATE_MARKER}":[, coalesce('
        )
        == 1
    )
