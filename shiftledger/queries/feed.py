"""Queries for each stage of procedure feed ingestion: pages, records, fields and fingerprints."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import fetch_windows
from shiftledger.functions.sql import literal
from shiftledger.operators import paging, records
from shiftledger.plans.warehouse import QUARANTINE_SCHEMA, read_current
from shiftledger.queries.inputs import read_staging
from shiftledger.rules import PROCEDURE_FEED, TIME_CLOCK, FeedRules
from shiftledger.schemas import PROCEDURE_KEY, PROCEDURES_SCHEMA
from shiftledger.scratch import checkpoint, new_scratch_path
from shiftledger.sources.feed_pages import land_pages, scan_pages
from shiftledger.sources.landing import LandingZone
from shiftledger.sources.tables import write_table


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed pages as files, scan them and return an envelope for each, including malformed pages."""
    landing_dir = new_scratch_path(spark, "feed_pages")
    land_pages(LandingZone(spark, data_dir).pages(), landing_dir)
    return paging.read_envelopes(scan_pages(spark, landing_dir))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's records with their arrival order, up to the page where pagination stops."""
    pages = LandingZone(spark, data_dir).pages()
    reachable_pages = paging.find_reachable_pages(
        pages, read_current(spark, data_dir, "feed_pulls")
    )
    records_df = records.add_external_id(
        paging.explode_page_records(pages, reachable_pages)
    )
    return records_df.select(
        "pull_id", "page_no", "pos", "arrival_no", "external_id", "raw_data"
    )


def pull_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pull's fetched record count with its declared total and report why pagination stopped."""
    envelopes = paging.read_envelopes(LandingZone(spark, data_dir).pages())
    return paging.pull_progress(
        checkpoint(envelopes), read_current(spark, data_dir, "feed_pulls")
    )


def unread_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed pages whose records are not ingested because pagination stopped at an earlier page."""
    envelopes = paging.read_envelopes(LandingZone(spark, data_dir).pages())
    return paging.unread_pages(
        checkpoint(envelopes), read_current(spark, data_dir, "feed_pulls")
    )


def coerce_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the most loosely typed fields of each staged JSON object to typed columns."""
    columns = [
        "external_id",
        "bed",
        "hospital_name",
        "interrupted",
        "patient_new",
        "validated",
        "classification",
    ]
    fields = {name: records.FIELDS[name] for name in columns}
    parsed_df = records.parse_objects(
        read_staging(spark, data_dir), [field.key for field in fields.values()]
    )
    return records.extract_fields(parsed_df, fields).select("staging_id", *columns)


def normalize_procedure_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the procedure and prescription dates of each staged JSON object, with a validity flag for each."""
    parsed_df = records.parse_objects(read_staging(spark, data_dir), records.DATE_KEYS)
    normalized_df = records.normalize_timestamps(records.normalize_dates(parsed_df))
    return normalized_df.select(
        "staging_id",
        "procedure_date",
        "date_ok",
        "prescription_date",
        "prescription_ok",
    )


def derive_procedure_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day or night shift of each staged JSON object and the key it was derived from."""
    parsed_df = records.parse_objects(read_staging(spark, data_dir), records.SHIFT_KEYS)
    return records.add_procedure_shift(parsed_df).select(
        "staging_id", "work_shift", "shift_source"
    )


def procedure_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fingerprint (change-detection hash) of each staged JSON object."""
    parsed_df = records.parse_objects(
        read_staging(spark, data_dir), FeedRules.watched_fields
    )
    return records.add_fingerprint(parsed_df).select("staging_id", "sync_hash")


def procedure_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid staged records and their rejection reasons to a quarantine table and return it."""
    _, rejects = records.split_rejects(
        records.validate_procedures(read_staging(spark, data_dir), columns=())
    )
    return write_table(
        rejects.select(*QUARANTINE_SCHEMA), new_scratch_path(spark, "quarantine")
    )


def map_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map valid staged records to the procedure table schema."""
    return records.map_procedures(read_staging(spark, data_dir)).selectExpr(
        "staging_id", *PROCEDURES_SCHEMA
    )


def filter_sync_window(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 2, 28)
) -> DataFrame:
    """Return the stored procedure and presence rows within the sync window of a run on `as_of`."""
    procedures = read_current(spark, data_dir, "hospital_procedures").selectExpr(
        f"{literal(PROCEDURE_FEED)} AS source_name",
        "company_id",
        "external_id AS record_id",
        "procedure_date AS record_date",
        "coalesce(work_shift, '') AS shift",
        "status",
    )
    presence = read_current(spark, data_dir, "daily_presence").selectExpr(
        f"{literal(TIME_CLOCK)} AS source_name",
        "company_id",
        "technician_id AS record_id",
        "work_date AS record_date",
        "shift",
        "status",
    )
    return paging.filter_sync_window(procedures, "record_date", as_of).unionByName(
        paging.filter_sync_window(presence, "record_date", as_of, lookahead_days=0)
    )


def plan_fetch_windows(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 10)
) -> DataFrame:
    """Return the date ranges to fetch on `as_of`: the regular window plus past months with unfinished rows."""
    tables = (
        read_current(spark, data_dir, name)
        for name in ("companies", "hospital_procedures", "daily_presence")
    )
    return fetch_windows.plan_fetch_windows(*tables, as_of)


def page_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each tenant's procedures deterministically, 500 per page, newest first."""
    procedures = read_current(spark, data_dir, "hospital_procedures").select(
        *PROCEDURE_KEY, "procedure_date"
    )
    return paging.page_by_date(procedures, "procedure_date", "external_id")
