"""Publish warehouse changes to the application's SQL database."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, literal, named_columns
from shiftledger.operators.merge import lookup_existing
from shiftledger.plans.warehouse import Warehouse
from shiftledger.schemas import (
    PRESENCE_SCHEMA,
    PRESENCE_KEY,
    PROCEDURE_KEY,
    PROCEDURES_SCHEMA,
    TECHNICIAN_KEY,
    TECHNICIANS_SCHEMA,
)
from shiftledger.scratch import checkpoint
from shiftledger.sources.database import (
    Database,
    SqlTable,
    delete_rows,
    lookup_column,
    send_rows,
)
from shiftledger.sources.store import INITIAL_LABEL

PROCEDURE_TABLE = SqlTable(
    "hospital_procedures", list(PROCEDURES_SCHEMA), PROCEDURE_KEY
)
TECHNICIAN_TABLE = SqlTable(
    "technicians", list(TECHNICIANS_SCHEMA), TECHNICIAN_KEY, keeps_existing=True
)
PRESENCE_TABLE = SqlTable("daily_presence", list(PRESENCE_SCHEMA), PRESENCE_KEY)
APPLICATION_TABLES = (PROCEDURE_TABLE, TECHNICIAN_TABLE, PRESENCE_TABLE)


def publish_changes(warehouse: Warehouse, database: Database) -> None:
    """Publish the inserts, updates and deletes of each sync and repair once, in the order they were applied.

    Technicians are published before presence. A technician already in the database keeps their existing id, and
    presence rows are sent with that id. Rejected rows do not fail the job: they are recorded in
    `warehouse.deliveries`, along with the counts of accepted rows.
    """
    delivered_labels = set(warehouse.deliveries.labels())

    def publish_pending(
        table: SqlTable, labels: Iterable[str], send_fn: Callable[[str], DataFrame]
    ) -> None:
        for label in labels:
            if (
                label != INITIAL_LABEL
                and f"{label}-{table.name}" not in delivered_labels
            ):
                report = with_columns(send_fn(label), table_name=literal(table.name))
                warehouse.deliveries.append(report, f"{label}-{table.name}")

    def send_procedures(label: str) -> DataFrame:
        changed = warehouse.procedure_changes.read_appended(label).filter(
            "is_last_in_batch"
        )
        return send_rows(changed, database, PROCEDURE_TABLE)

    def send_technicians(label: str) -> DataFrame:
        return send_rows(
            warehouse.technicians.read_appended(label), database, TECHNICIAN_TABLE
        )

    publish_pending(PROCEDURE_TABLE, warehouse.procedures.labels(), send_procedures)
    presence_labels = warehouse.presence.labels()
    publish_pending(TECHNICIAN_TABLE, warehouse.technicians.labels(), send_technicians)
    publish_pending(
        PRESENCE_TABLE,
        presence_labels,
        lambda label: _send_presence(warehouse, database, label),
    )


def get_published_changes(warehouse: Warehouse, label: str) -> DataFrame:
    """Return one row for each procedure written and each presence row deleted by the repair with this label."""
    written = warehouse.procedure_changes.read_appended(label).selectExpr(
        "company_id",
        "external_id AS record_key",
        "change_type",
        "old_hash",
        "sync_hash AS new_hash",
    )
    removed = warehouse.removed_presence.read_appended(label).drop("company_id")
    removed = removed.join(warehouse.technicians.read(), "technician_id").selectExpr(
        "company_id",
        "technician_name AS record_key",
        "work_date",
        "shift",
        "'deleted' AS change_type",
    )
    return removed.unionByName(written, allowMissingColumns=True).selectExpr(
        f"{literal(label)} AS repair", "*"
    )


def delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Count the rows sent, written and rejected per table and tenant, with a sample rejection reason."""
    return deliveries.groupBy("table_name", "company_id").agg(
        *named_columns(
            records_sent="sum(n_rows)",
            records_written="sum(if(refusal IS NULL, n_rows, 0))",
            records_errors="count(refusal)",
            error_detail="min(refusal)",
        )
    )


def _send_presence(warehouse: Warehouse, database: Database, label: str) -> DataFrame:
    if warehouse.removed_presence.has(label):
        send_fn = delete_rows
        rows = warehouse.removed_presence.read_appended(label)
    else:
        send_fn = send_rows
        rows = warehouse.reported_days.read_appended(label).filter("is_newest")
    referenced_technicians = lookup_existing(
        warehouse.technicians.read(), rows, ["technician_id"]
    )
    id_mapping = checkpoint(
        lookup_column(
            referenced_technicians,
            database,
            TECHNICIAN_TABLE,
            "technician_id",
            "their_id",
        )
    )
    rows = rows.join(
        id_mapping.select("technician_id", "their_id"), "technician_id", "left"
    )
    unmatched_report = rows.filter("their_id IS NULL").selectExpr(
        "company_id",
        "1L AS n_rows",
        "to_json(array(technician_id, string(work_date), shift)) AS refused_key",
        "'The database does not have this technician.' AS refusal",
    )
    matched_rows = with_columns(
        rows.filter("their_id IS NOT NULL"), technician_id="their_id"
    )
    return send_fn(matched_rows, database, PRESENCE_TABLE).unionByName(unmatched_report)
