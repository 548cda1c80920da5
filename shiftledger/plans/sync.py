"""Entry point for running the procedure sync, the presence sync or both."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import SparkSession

from shiftledger.parallel import run_concurrently
from shiftledger.plans.presence_sync import sync_presence
from shiftledger.plans.procedure_sync import sync_procedures
from shiftledger.plans.warehouse import Warehouse, open_from_saved
from shiftledger.rules import PROCEDURE_FEED, TIME_CLOCK, FeedRules, TimecardRules
from shiftledger.sources.landing import LandingZone

SOURCES = (PROCEDURE_FEED, TIME_CLOCK)


def run_sync(
    spark: SparkSession,
    landing_folder: str,
    warehouse_folder: str,
    *,
    sources: Collection[str] = SOURCES,
    saved_folder: str | None = None,
    buckets: int | None = None,
    feed_rules: FeedRules = FeedRules(),
    timecard_rules: TimecardRules = TimecardRules(),
) -> Warehouse:
    """Incrementally load new data from `landing_folder` into the tables in `warehouse_folder`.

    The two sources share only the run log, so they run concurrently, and one finishes even if the other
    fails. Missing tables are initialized from their copy in `saved_folder`, or start empty if there is none.
    """
    if unknown := set(sources) - set(SOURCES):
        raise ValueError(f"Unknown sources {sorted(unknown)}; choose from {SOURCES}")
    landing = LandingZone(spark, landing_folder)
    warehouse = open_from_saved(spark, warehouse_folder, saved_folder, buckets=buckets)
    syncs = {
        PROCEDURE_FEED: partial(sync_procedures, landing, warehouse, feed_rules),
        TIME_CLOCK: partial(sync_presence, landing, warehouse, timecard_rules),
    }
    run_concurrently(
        spark, *(sync for source, sync in syncs.items() if source in sources)
    )
    return warehouse
