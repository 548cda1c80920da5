"""Command-line interface. Run `python -m shiftledger --help` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from shiftledger.analytics.fetch_windows import local_today
from shiftledger.plans import repairs
from shiftledger.plans.maintenance import maintain_tables
from shiftledger.plans.presence_sync import merge_reports
from shiftledger.plans.sync import SOURCES, run_sync
from shiftledger.plans.warehouse import (
    Warehouse,
    open_from_saved,
    open_warehouse,
    read_current,
)
from shiftledger.queries import catalog
from shiftledger.rules import PROCEDURE_FEED, FeedRules, TimecardRules
from shiftledger.schemas import FEED_PULLS_SCHEMA, TIMECARD_FILES_SCHEMA
from shiftledger.scratch import cleanup_scratch
from shiftledger.session import build_session
from shiftledger.sources.landing import LandingZone
from shiftledger.sources.tables import table_path
from shiftledger.streaming.runtime import run_available_now, read_parquet_stream
from shiftledger.streaming.syncs import stream_presence, stream_procedures

# Maps each repair job to its help text and required input tables.
_REPAIR_JOBS = {
    "rehash": ("recompute the stored fingerprints", None),
    "replay": ("apply staged records to the procedures", "staged_records"),
    "backfill": (
        "merge decoded reports into the presence table",
        "timecard_reports and timecard_rows",
    ),
    "purge": (
        "remove presence rows whose day moved to the other shift",
        "timecard_reports and timecard_rows",
    ),
}

# Date parameters accepted by some queries, with their help text.
_DATE_OPTIONS = {"as_of": "the day of the run", "cutoff": "the first day to predict"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("shiftledger").setLevel(logging.INFO)
        spark = build_session(args.master, dict(args.conf))
        try:
            args.run(spark, args)
        finally:
            cleanup_scratch(spark)


def _handle_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    run_sync(
        spark,
        args.landing,
        args.warehouse,
        sources=[args.source] if args.source else SOURCES,
        saved_folder=args.start_from,
        buckets=args.buckets,
        feed_rules=_build_feed_rules(args),
        timecard_rules=_build_timecard_rules(args),
    )


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    landing = LandingZone(spark, args.landing)
    warehouse = _open_warehouse_from_args(spark, args)
    if args.source == PROCEDURE_FEED:
        pulls = read_parquet_stream(
            spark, table_path(args.landing, "feed_pulls"), FEED_PULLS_SCHEMA
        )
        writer = stream_procedures(
            pulls, landing, warehouse, args.checkpoint, _build_feed_rules(args)
        )
    else:
        files = read_parquet_stream(
            spark, table_path(args.landing, "timecard_files"), TIMECARD_FILES_SCHEMA
        )
        writer = stream_presence(
            files, landing, warehouse, args.checkpoint, _build_timecard_rules(args)
        )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _handle_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _open_warehouse_from_args(spark, args)
    label = args.label or f"{args.job}-{uuid.uuid4().hex}"
    if args.job == "rehash":
        repairs.rehash_procedures(warehouse, label, _build_feed_rules(args))
    elif args.job == "replay":
        repairs.replay_staging(
            read_current(spark, args.data, "staged_records"),
            warehouse,
            label,
            _build_feed_rules(args),
        )
    else:
        grid, reports = (
            read_current(spark, args.data, name)
            for name in ("timecard_rows", "timecard_reports")
        )
        job = merge_reports if args.job == "backfill" else repairs.purge_stale_shifts
        job(grid, reports, warehouse, label, _build_timecard_rules(args))


def _handle_maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in maintain_tables(
        open_warehouse(spark, args.warehouse), timedelta(hours=args.keep_hours)
    ):
        print(folder)


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = catalog()[args.name]
    query_params = inspect.signature(query).parameters
    if unsupported_options := [
        name
        for name in _DATE_OPTIONS
        if getattr(args, name) and name not in query_params
    ]:
        raise SystemExit(
            f"The query {args.name} takes no {' and no '.join(unsupported_options)}."
        )
    date_kwargs = {
        name: getattr(args, name) or local_today()
        for name in _DATE_OPTIONS
        if name in query_params
    }
    result = query(spark, args.data, **date_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _open_warehouse_from_args(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    return open_from_saved(spark, args.warehouse, args.start_from, buckets=args.buckets)


def _build_feed_rules(args: argparse.Namespace) -> FeedRules:
    return FeedRules((*FeedRules.watched_fields, *args.watch), args.reject_missing_ids)


def _build_timecard_rules(args: argparse.Namespace) -> TimecardRules:
    departments = tuple(args.department or TimecardRules.departments)
    return TimecardRules(
        departments,
        legacy_headers=args.legacy_headers,
        wrap_overnight=args.wrap_overnight,
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shiftledger", description="Sync hospital procedures and attendance."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    write_options = argparse.ArgumentParser(add_help=False)
    write_options.add_argument(
        "--warehouse", required=True, help="folder of the tables to keep"
    )
    write_options.add_argument(
        "--start-from", help="folder of saved tables that a new warehouse starts from"
    )
    write_options.add_argument(
        "--buckets", type=int, help="how many tenant buckets a new warehouse gets"
    )
    write_options.add_argument(
        "--watch",
        action="append",
        default=[],
        help="another key to fingerprint; may be repeated",
    )
    write_options.add_argument(
        "--reject-missing-ids",
        action="store_true",
        help="quarantine records without an id",
    )
    write_options.add_argument(
        "--department", action="append", help="a department to keep; may be repeated"
    )
    write_options.add_argument(
        "--wrap-overnight",
        action="store_true",
        help="count shifts across midnight in full",
    )
    write_options.add_argument(
        "--legacy-headers",
        action="store_true",
        help="find headers as earlier imports did",
    )
    sync_options = argparse.ArgumentParser(add_help=False, parents=[write_options])
    sync_options.add_argument(
        "--landing", required=True, help="folder into which the fetchers deliver"
    )

    sync = commands.add_parser(
        "sync", parents=[sync_options], help="apply all that has newly landed"
    )
    sync.add_argument("--source", choices=SOURCES, help="by default both")
    sync.set_defaults(run=_handle_sync)

    stream = commands.add_parser(
        "stream",
        parents=[sync_options],
        help="apply one source's deliveries as they land",
    )
    stream.add_argument("--source", choices=SOURCES, required=True)
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    stream.add_argument(
        "--every",
        help="keep running, at an interval such as '1 minute'; by default stop when idle",
    )
    stream.set_defaults(run=_handle_stream)

    jobs = commands.add_parser(
        "repair", help="restore or correct a table"
    ).add_subparsers(dest="job", required=True)
    for name, (help_text, input_tables) in _REPAIR_JOBS.items():
        repair = jobs.add_parser(name, parents=[write_options], help=help_text)
        repair.add_argument(
            "--label",
            help="a name for this repair; give the same one to resume it after a stop",
        )
        if input_tables:
            repair.add_argument(
                "--data", required=True, help=f"folder that holds {input_tables}"
            )
        repair.set_defaults(run=_handle_repair)

    maintain = commands.add_parser(
        "maintain", help="merge small files, and print the folders that may be deleted"
    )
    maintain.add_argument("--warehouse", required=True, help="folder of the tables")
    maintain.add_argument(
        "--keep-hours",
        type=float,
        default=24,
        help="how long readers may need a superseded copy",
    )
    maintain.set_defaults(run=_handle_maintain)

    query = commands.add_parser("query", help="run a named query")
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument(
        "--data", required=True, help="folder of the input tables, or a warehouse"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default show its first rows",
    )
    for name, help_text in _DATE_OPTIONS.items():
        query.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat,
            help=f"{help_text}; by default today",
        )
    query.set_defaults(run=_handle_query)

    commands.add_parser("list", help="list the named queries")
    return parser
