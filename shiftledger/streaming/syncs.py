"""Streaming versions of the procedure and presence syncs.

Each sync tracks its processed runs in the warehouse, so replaying a micro-batch is a no-op, and streaming
and batch runs can alternate on the same warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shiftledger.plans.presence_sync import sync_presence
from shiftledger.plans.procedure_sync import sync_procedures
from shiftledger.plans.warehouse import Warehouse
from shiftledger.rules import FeedRules, TimecardRules
from shiftledger.sources.landing import LandingZone


def stream_procedures(
    pulls_df: DataFrame,
    landing: LandingZone,
    warehouse: Warehouse,
    checkpoint_dir: str,
    rules: FeedRules = FeedRules(),
) -> DataStreamWriter:
    """Sync each pull when its marker arrives. All of its pages must already be in `landing`."""
    return pulls_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(
        lambda batch_df, _: sync_procedures(landing, warehouse, rules, batch_df)
    )


def stream_presence(
    files_df: DataFrame,
    landing: LandingZone,
    warehouse: Warehouse,
    checkpoint_dir: str,
    rules: TimecardRules = TimecardRules(),
) -> DataStreamWriter:
    """Sync workbooks as they arrive, in any order. A late-arriving older report never overwrites a newer one."""
    return files_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(
        lambda batch_df, _: sync_presence(landing, warehouse, rules, batch_df)
    )
