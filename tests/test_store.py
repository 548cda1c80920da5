from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from shiftledger.scratch import new_scratch_path, get_shared_folder, working_tables
from shiftledger.sources.files import ManagedFolders
from shiftledger.sources.store import AppendTable, KeyedTable
from tests.support.frames import make_df, collect_sorted

SCHEMA = {"id": "INT", "day": "DATE"}
TENANT_SCHEMA = {"company_id": "STRING", **SCHEMA}
JANUARY, FEBRUARY, MARCH = (date(2024, month, 5) for month in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    initial_df = make_df(spark, [(1, JANUARY), (2, FEBRUARY)], **SCHEMA)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "day", initial=initial_df)
    table.upsert(make_df(spark, [(3, None)], **SCHEMA), "first")
    return table


def test_append_is_idempotent_per_label(spark, tmp_path):
    log_table = AppendTable(spark, str(tmp_path / "log"), SCHEMA)
    assert collect_sorted(log_table.read()) == []
    for row_id, label in enumerate(["a", "b", "a"]):
        log_table.append(make_df(spark, [(row_id, None)], **SCHEMA), label)
    assert log_table.labels() == ["a", "b"]
    assert collect_sorted(log_table.read(), "id") == [(0,), (1,)]
    assert collect_sorted(log_table.read_appended("b"), "id") == [(1,)]


def test_upsert_rewrites_only_affected_partitions_even_if_one_is_emptied(spark, table):
    table.upsert(make_df(spark, [(2, MARCH)], **SCHEMA), "move")
    assert collect_sorted(table.read()) == [(1, JANUARY), (2, MARCH), (3, None)]
    assert collect_sorted(
        table.read().filter("contains(_metadata.file_path, '.move.')")
    ) == [(2, MARCH)]
    assert collect_sorted(table.read(before="move")) == [
        (1, JANUARY),
        (2, FEBRUARY),
        (3, None),
    ]
    table.compact()
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "part=0of1_2024-02-01"
    ]


def make_tenant_df(spark, num_rows, tenant="concat('tenant-', id % 40)"):
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"{tenant} AS company_id", "id", f"DATE '{MARCH}' AS day"
    )


def test_single_tenant_upsert_does_not_read_or_rewrite_other_buckets(spark, tmp_path):
    def open_table(buckets):
        return KeyedTable(
            spark, str(tmp_path), TENANT_SCHEMA, ["company_id", "id"], "day", buckets
        )

    open_table(buckets=4).upsert(make_tenant_df(spark, 400), "load")
    table = open_table(buckets=99)
    updates_df = make_tenant_df(spark, 1).selectExpr(
        "company_id", "id", "day + 1 AS day"
    )
    [tenant_file] = (
        Path(uri.removeprefix("file://"))
        for uri in table.read_near(updates_df).inputFiles()
    )
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if path != tenant_file
    }
    for path in other_files:
        path.write_bytes(b"Made unreadable on purpose.")
    table.upsert(updates_df, "change")
    for path, content in other_files.items():
        path.write_bytes(content)
    assert len(other_files) == 3 and [
        path.name for path in tmp_path.glob("*.change.*/part=*")
    ] == [tenant_file.parent.name]
    assert collect_sorted(
        table.read(), "count(*)", f"count_if(day > DATE '{MARCH}')"
    ) == [(400, 1)]


def test_skewed_tenant_is_written_by_multiple_tasks_then_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TENANT_SCHEMA, ["company_id", "id"], "day")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        table.upsert(make_tenant_df(spark, 20_000, tenant="'hot'"), "load")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(table.read().inputFiles()) == 4
    table.compact()
    assert (len(table.read().inputFiles()), table.read().count(), table.labels()) == (
        1,
        20_000,
        ["load"],
    )


@pytest.mark.parametrize("by_tenant", [False, True])
def test_compaction_preserves_append_labels(spark, tmp_path, by_tenant):
    log_table = AppendTable(spark, str(tmp_path), TENANT_SCHEMA, by_tenant)
    for labels in (["a", "b"], ["c-1", "a"]):
        for label in labels:
            log_table.append(make_tenant_df(spark, 5, tenant=f"'{label}'"), label)
        log_table.compact()
    folders = set(tmp_path.iterdir())
    log_table.compact()
    assert (
        set(tmp_path.iterdir()) == folders and len(log_table.superseded_folders()) == 4
    )
    assert (
        log_table.labels(),
        len(log_table.read().inputFiles()),
        log_table.read().count(),
    ) == (["a", "b", "c-1"], 1, 15)
    assert collect_sorted(log_table.read_appended("b"), "company_id") == [("b",)] * 5
    assert log_table.read_near(make_tenant_df(spark, 1, tenant="'c-1'")).count() == (
        5 if by_tenant else 15
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert not Path(path.removeprefix("file://")).parent.exists()


def test_unmanaged_folder_is_never_removed(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folders = ManagedFolders()
    managed_name = Path(folders.new(str(tmp_path), "own-")).name
    assert not folders.remove(spark, "theirs") and not folders.remove(
        spark, f"{managed_name}/../theirs"
    )
    assert (tmp_path / "theirs").exists()


def test_delete_and_replace(spark, table):
    table.delete(make_df(spark, [(1, JANUARY)], **SCHEMA), "delete")
    assert collect_sorted(table.read()) == [(2, FEBRUARY), (3, None)]
    table.replace(make_df(spark, [(9, MARCH)], **SCHEMA), "replace")
    assert collect_sorted(table.read()) == [(9, MARCH)]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = (
        make_df(spark, [(1, MARCH)], **SCHEMA)
        .repartition(2)
        .selectExpr("int(raise_error('lost')) AS id", "day")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "second")
    assert not table.has("second")
    assert collect_sorted(table.read()) == [(1, JANUARY), (2, FEBRUARY), (3, None)]


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            make_df(spark, [], **SCHEMA), "../elsewhere"
        )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
