"""Warehouse tables maintained by the syncs under a single root folder."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators.audit import RUN_LOG_SCHEMA
from shiftledger.schemas import (
    INPUT_SCHEMAS,
    PRESENCE_SCHEMA,
    PRESENCE_KEY,
    PROCEDURE_KEY,
    PROCEDURES_SCHEMA,
    STAGED_RECORDS_SCHEMA,
    TECHNICIANS_SCHEMA,
    Schema,
)
from shiftledger.sources.database import DELIVERY_REPORT_SCHEMA
from shiftledger.sources.files import exists
from shiftledger.sources.store import OWNER_COLUMN, AppendTable, KeyedTable
from shiftledger.sources.tables import read_table, table_path

NAMED_PRESENCE_COLUMNS = list(
    dict.fromkeys(
        ["company_id", "technician_name", "work_date", "shift", *PRESENCE_SCHEMA]
    )
)

_RUNS_SCHEMA = {
    "run_id": "BIGINT",
    "import_id": "STRING",
    "company_id": "STRING",
    "started_at": "TIMESTAMP",
    "finished_at": "TIMESTAMP",
    "error_detail": "STRING",
}
_STAGING_SCHEMA = {
    **STAGED_RECORDS_SCHEMA,
    "pull_id": "BIGINT",
    "external_id": "STRING",
    "sync_hash": "STRING",
    "status": "STRING",
    "reject_reason": "STRING",
}
QUARANTINE_SCHEMA = {
    "staging_id": "BIGINT",
    "company_id": "STRING",
    "import_id": "STRING",
    "reject_reason": "STRING",
    "raw_data": "STRING",
}
_CHANGES_SCHEMA = {
    **PROCEDURES_SCHEMA,
    "pull_id": "BIGINT",
    "changed_at": "TIMESTAMP",
    "change_type": "STRING",
    "old_hash": "STRING",
    "old_status": "STRING",
    "is_last_in_batch": "BOOLEAN",
}
_STORED_PROCEDURES_SCHEMA = {**PROCEDURES_SCHEMA, "written_by": "BIGINT"}
_STORED_PRESENCE_SCHEMA = {
    **PRESENCE_SCHEMA,
    OWNER_COLUMN: "STRING",
    "written_by": "BIGINT",
    "written_at": "TIMESTAMP",
}
_REPORTED_DAYS_SCHEMA = {
    **_STORED_PRESENCE_SCHEMA,
    "n_copies": "BIGINT",
    "change_type": "STRING",
    "is_newest": "BOOLEAN",
}
REJECTED_DAYS_SCHEMA = {
    "report_id": "BIGINT",
    "row_no": "INT",
    "company_id": "STRING",
    "nome": "STRING",
    "departamento": "STRING",
    "date_text": "STRING",
    "reject_reason": "STRING",
    "superseded_by": "INT",
}

# Maps each input table stored in the warehouse to its `Warehouse` attribute.
_INPUT_TO_WAREHOUSE_TABLE = {
    "staged_records": "staging",
    "hospital_procedures": "procedures",
    "technicians": "technicians",
    "daily_presence": "presence",
    "import_logs": "run_log",
}
SAVED_TABLES = ("hospital_procedures", "technicians", "daily_presence", "import_logs")


@dataclass(frozen=True)
class Warehouse:
    """The output tables of both syncs.

    Attributes:
        feed_runs: The pulls registered by the procedure sync.
        staging: Every raw record fetched, with its id, fingerprint, status and reject reason.
        quarantine: The invalid records, with their reject reason.
        procedure_changes: Change log of procedure inserts and updates by syncs and repairs, for downstream replicas.
        procedures: The current procedures. `written_by` is the pull that last wrote a row.
        timeclock_runs: The workbooks registered by the presence sync.
        technicians: Append-only dimension with one row per tenant and exact name.
        reported_days: Every day row of every report, and whether it became the current one.
        rejected_days: The excluded day rows, with their reject reason.
        presence: The current attendance. `written_by` and `written_at` identify a row's source workbook.
        removed_presence: The presence rows purged as stale, with the report that superseded them.
        run_log: One row per pull or workbook, plus one for each failed attempt to apply it.
        deliveries: Reports of the rows accepted and rejected by the application's database.
    """

    feed_runs: AppendTable
    staging: AppendTable
    quarantine: AppendTable
    procedure_changes: AppendTable
    procedures: KeyedTable
    timeclock_runs: AppendTable
    technicians: AppendTable
    reported_days: AppendTable
    rejected_days: AppendTable
    presence: KeyedTable
    removed_presence: AppendTable
    run_log: AppendTable
    deliveries: AppendTable

    def apply_procedure_changes(self, label: str) -> None:
        """Upsert the changes published under `label` into the procedure table."""
        final_rows = self.procedure_changes.read_appended(label).filter(
            "is_last_in_batch"
        )
        self.procedures.upsert(
            final_rows.withColumnRenamed("pull_id", "written_by"), label
        )

    def named_presence(self) -> DataFrame:
        """Return the presence rows of known technicians, joined with each technician's tenant and name."""
        return (
            self.presence.read()
            .drop("company_id")
            .join(self.technicians.read(), "technician_id")
        )


def open_warehouse(
    spark: SparkSession,
    folder: str,
    *,
    procedures: DataFrame | None = None,
    technicians: DataFrame | None = None,
    presence: DataFrame | None = None,
    run_log: DataFrame | None = None,
    buckets: int | None = None,
) -> Warehouse:
    """Open the warehouse in `folder`, which does not have to exist yet.

    A table that has never been written is initialized from its DataFrame argument, or starts empty. Keep passing
    these until the first sync has finished. A new warehouse distributes its tenants across `buckets`, and a sync
    reads and rewrites only the buckets of the tenants it processes.
    """

    def open_keyed(
        name: str,
        schema: Schema,
        keys: Sequence[str],
        date_column: str,
        initial: DataFrame | None,
    ) -> KeyedTable:
        return KeyedTable(
            spark,
            f"{folder}/{name}",
            schema,
            keys,
            date_column,
            buckets,
            initial=initial,
        )

    return Warehouse(
        feed_runs=AppendTable(
            spark, f"{folder}/feed_runs", {**_RUNS_SCHEMA, "page_length": "INT"}
        ),
        staging=AppendTable(spark, f"{folder}/staged_records", _STAGING_SCHEMA),
        quarantine=AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA),
        procedure_changes=AppendTable(
            spark, f"{folder}/procedure_changes", _CHANGES_SCHEMA
        ),
        procedures=open_keyed(
            "hospital_procedures",
            _STORED_PROCEDURES_SCHEMA,
            PROCEDURE_KEY,
            "procedure_date",
            procedures,
        ),
        timeclock_runs=AppendTable(spark, f"{folder}/timeclock_runs", _RUNS_SCHEMA),
        technicians=AppendTable(
            spark, f"{folder}/technicians", TECHNICIANS_SCHEMA, initial=technicians
        ),
        reported_days=AppendTable(
            spark, f"{folder}/reported_days", _REPORTED_DAYS_SCHEMA
        ),
        rejected_days=AppendTable(
            spark, f"{folder}/rejected_days", REJECTED_DAYS_SCHEMA
        ),
        presence=open_keyed(
            "daily_presence",
            _STORED_PRESENCE_SCHEMA,
            PRESENCE_KEY,
            "work_date",
            _with_owner(presence, technicians),
        ),
        removed_presence=AppendTable(
            spark,
            f"{folder}/removed_presence",
            {**_STORED_PRESENCE_SCHEMA, "report_id": "BIGINT"},
        ),
        run_log=AppendTable(
            spark, f"{folder}/import_logs", RUN_LOG_SCHEMA, initial=run_log
        ),
        deliveries=AppendTable(
            spark,
            f"{folder}/deliveries",
            {"table_name": "STRING", **DELIVERY_REPORT_SCHEMA},
        ),
    )


def open_from_saved(
    spark: SparkSession,
    folder: str,
    saved_folder: str | None,
    table_names: Collection[str] = SAVED_TABLES,
    buckets: int | None = None,
) -> Warehouse:
    """Open the warehouse in `folder`, initializing it from any of `table_names` found in `saved_folder`."""
    if saved_folder is None:
        return open_warehouse(spark, folder, buckets=buckets)
    if not exists(spark, saved_folder):
        raise FileNotFoundError(f"There is no folder {saved_folder} to start from.")
    initial_tables = {
        _INPUT_TO_WAREHOUSE_TABLE[name]: read_current(spark, saved_folder, name)
        for name in table_names
        if exists(spark, table_path(saved_folder, name))
        or exists(spark, f"{saved_folder}/{name}")
    }
    return open_warehouse(spark, folder, **initial_tables, buckets=buckets)


def read_current(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current state of an input table if `folder` is a warehouse; otherwise read `<name>.parquet`."""
    if name in _INPUT_TO_WAREHOUSE_TABLE and exists(spark, f"{folder}/{name}"):
        return (
            getattr(open_warehouse(spark, folder), _INPUT_TO_WAREHOUSE_TABLE[name])
            .read()
            .select(*INPUT_SCHEMAS[name])
        )
    return read_table(spark, folder, name)


def _with_owner(
    presence: DataFrame | None, technicians: DataFrame | None
) -> DataFrame | None:
    """Add the technician's tenant as the owner column, so each row is stored in the bucket that the syncs read.

    A saved row's own `company_id` may differ from its technician's.
    """
    if presence is None or technicians is None:
        return presence
    return presence.join(
        technicians.selectExpr("technician_id", f"company_id AS {OWNER_COLUMN}"),
        "technician_id",
        "left",
    )
