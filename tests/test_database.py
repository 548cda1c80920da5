from contextlib import closing
from dataclasses import replace

import pytest

from shiftledger.sources.database import (
    SqlTable,
    delete_rows,
    send_rows,
    sqlite_database,
)
from tests.support.frames import make_df, collect_sorted

SCHEMA = {"company_id": "STRING", "id": "INT", "bed": "STRING"}
BEDS_TABLE = SqlTable("beds", list(SCHEMA), ["id"])


@pytest.fixture
def database(tmp_path):
    database = sqlite_database(str(tmp_path / "application.db"))
    with closing(database.connect()) as connection, connection:
        connection.execute(
            "CREATE TABLE beds (company_id, id PRIMARY KEY, bed NOT NULL)"
        )
        connection.execute(
            "INSERT INTO beds VALUES ('north', 0, 'old'), ('north', 7, 'old'), ('north', 99, 'old')"
        )
    return database


def test_rejected_rows_do_not_block_valid_rows(spark, database):
    rows = [("north", n, None if n in (7, 20) else "new") for n in range(50)]
    report_df = send_rows(make_df(spark, rows, **SCHEMA), database, BEDS_TABLE)
    for _attempt in range(2):
        outcomes = collect_sorted(report_df, "refused_key", "n_rows")
        assert [key for key, _ in outcomes if key] == ["[20]", "[7]"]
        assert sum(count for _, count in outcomes) == 50
    with closing(database.connect()) as connection:
        stored = dict(connection.execute("SELECT id, bed FROM beds"))
    assert stored == {n: "new" for n in range(50) if n != 20} | {7: "old", 99: "old"}


def test_keeps_existing_skips_conflicting_rows(spark, database):
    df = make_df(spark, [("north", 0, "new"), ("north", 1, "new")], **SCHEMA)
    send_rows(df, database, replace(BEDS_TABLE, keeps_existing=True)).count()
    with closing(database.connect()) as connection:
        assert dict(connection.execute("SELECT id, bed FROM beds WHERE id < 2")) == {
            0: "old",
            1: "new",
        }


def test_missing_table_fails_the_job(spark, database):
    with pytest.raises(Exception, match="no such table"):
        send_rows(
            make_df(spark, [("north", 1, "new")], **SCHEMA),
            database,
            replace(BEDS_TABLE, name="wards"),
        ).count()


@pytest.mark.parametrize(
    "send, event", [(send_rows, "UPDATE"), (delete_rows, "DELETE")]
)
def test_upserts_and_deletes_run_in_key_order(
    spark, database, many_slices, send, event
):
    rows = [("north", 100 + n * 37 % 500, "new") for n in range(500)]
    with closing(database.connect()) as connection, connection:
        connection.executemany("INSERT INTO beds VALUES (?, ?, ?)", rows)
        connection.execute("CREATE TABLE seen (id)")
        connection.execute(
            f"CREATE TRIGGER note AFTER {event} ON beds BEGIN INSERT INTO seen VALUES (old.id); END"
        )
    send(
        make_df(spark, rows, **SCHEMA), replace(database, max_connections=1), BEDS_TABLE
    ).count()
    with closing(database.connect()) as connection:
        assert [
            key for (key,) in connection.execute("SELECT id FROM seen ORDER BY rowid")
        ] == list(range(100, 600))


def test_rejected_rows_do_not_cause_extra_commits(spark, database, tmp_path):
    def read_commit_count():
        """Read the file change counter from the SQLite database header."""
        return int.from_bytes((tmp_path / "application.db").read_bytes()[24:28])

    rows = [("north", n, "new" if n % 33 else None) for n in range(100, 1100)]
    commits_before = read_commit_count()
    report_df = send_rows(
        make_df(spark, rows, **SCHEMA), replace(database, max_connections=1), BEDS_TABLE
    )
    assert collect_sorted(report_df, "count(refusal)", "sum(n_rows)") == [(30, 1000)]
    assert read_commit_count() == commits_before + 1
    with closing(database.connect()) as connection:
        assert sorted(connection.execute("SELECT * FROM beds WHERE id >= 100")) == [
            row for row in rows if row[2]
        ]


@pytest.mark.parametrize(
    "rule, bad_bed",
    [
        ("REFERENCES beds DEFERRABLE INITIALLY DEFERRED", 1),
        ("NOT NULL ON CONFLICT ROLLBACK", None),
    ],
)
def test_invalid_rows_are_isolated_after_transaction_failure(
    spark, database, rule, bad_bed
):
    original_connect = database.connect

    def connect():
        connection = original_connect()
        connection.execute("PRAGMA foreign_keys = ON")
        return connection

    rows = [("north", n, {20: -1, 150: bad_bed}.get(n, 7)) for n in range(300)]
    stays_df = make_df(spark, rows, **{**SCHEMA, "bed": "INT"})
    with closing(database.connect()) as connection:
        connection.execute(
            f"CREATE TABLE stays (company_id, id PRIMARY KEY, bed {rule} CHECK (bed >= 0))"
        )
        report_df = send_rows(
            stays_df,
            replace(database, connect=connect, max_connections=1),
            replace(BEDS_TABLE, name="stays"),
        )
        assert collect_sorted(report_df, "refused_key", "n_rows") == [
            (None, 298),
            ("[150]", 1),
            ("[20]", 1),
        ]
        assert sorted(connection.execute("SELECT * FROM stays")) == [
            row for row in rows if row[2] == 7
        ]


def test_nulls_and_large_integers_round_trip(spark, database):
    rows = [("São João", 1, 2**53 + 1), (None, 2, None), ("", 3, 0)]
    with closing(database.connect()) as connection:
        connection.execute("CREATE TABLE stays (company_id, id PRIMARY KEY, bed)")
        send_rows(
            make_df(spark, rows, **{**SCHEMA, "bed": "BIGINT"}),
            database,
            replace(BEDS_TABLE, name="stays"),
        ).count()
        assert list(connection.execute("SELECT * FROM stays ORDER BY id")) == rows


@pytest.mark.parametrize("stages_rows", [False, True])
def test_each_transaction_writes_its_batch_once(spark, database, stages_rows):
    rows = [
        ("north", n, None if n in (100, 349, 350, 699) else f"bed {n}")
        for n in range(100, 700)
    ]
    database = replace(
        database, max_connections=1, rows_per_transaction=250, stages_rows=stages_rows
    )
    with closing(database.connect()) as connection:
        connection.execute("CREATE TABLE seen (id, bed)")
        connection.execute(
            "CREATE TRIGGER n BEFORE INSERT ON beds BEGIN INSERT INTO seen SELECT new.id, new.bed; END"
        )
        outcomes = collect_sorted(
            send_rows(make_df(spark, rows, **SCHEMA), database, BEDS_TABLE),
            "refused_key",
            "n_rows",
        )
        assert outcomes == [
            (None, 99),
            (None, 248),
            (None, 249),
            *((f"[{n}]", 1) for _, n, bed in rows if not bed),
        ]
        assert sorted(connection.execute("SELECT * FROM seen")) == [
            (n, bed) for _, n, bed in rows if bed
        ]
