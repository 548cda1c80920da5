"""Batch tracking that lets a sync process each delivery exactly once, even if it is interrupted.

A *run* is one pull or workbook, and a *batch* is all the runs that were new when a sync started. A batch
writes its run list first and its run log rows last, and tags every write with its label. A batch with a
run list but no log rows is therefore unfinished, and the next sync resumes it before starting another.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.sql import with_columns, literal
from shiftledger.functions.text import stable_uuid
from shiftledger.operators.audit import build_run_log_rows
from shiftledger.operators.tenants import attach_tenant
from shiftledger.sources.store import AppendTable

_logger = logging.getLogger(__name__)


class Batch(NamedTuple):
    """A batch's label, its persisted runs, their minimum and maximum ids, and whether it is being resumed."""

    label: str
    runs: DataFrame
    first_id: int
    last_id: int
    is_resumed: bool

    def narrow(self, df: DataFrame, id_column: str) -> DataFrame:
        """Filter `df` to this batch's id range, so the scan can skip files that hold only other batches."""
        return df.filter(f"{id_column} BETWEEN {self.first_id} AND {self.last_id}")


def identify_runs(
    deliveries: DataFrame, companies: DataFrame, source_name: str
) -> DataFrame:
    """Add `company_id` and `import_id` to each delivery. An unresolved slug sets `error_detail` if it is null."""
    return with_columns(
        attach_tenant(deliveries, companies),
        import_id=stable_uuid(literal(source_name), "run_id"),
        error_detail="coalesce(error_detail, tenant_problem)",
    )


def find_unfinished_batches(taken: AppendTable, run_log: AppendTable) -> list[str]:
    """Return the labels of batches that were started but have no run log rows."""
    logged_labels = set(run_log.labels())
    return [label for label in taken.labels() if label not in logged_labels]


def get_run_id_range(runs: DataFrame) -> tuple[int | None, int | None]:
    """Return the minimum and maximum `run_id`."""
    return tuple(runs.selectExpr("min(run_id)", "max(run_id)").first())


class SyncAttempt:
    """Context manager for one sync attempt. Exceptions are logged for every affected tenant and then propagate.

    Attributes:
        runs: The runs in progress. The sync updates this when it detects non-retryable errors in some of them.
    """

    def __init__(
        self, source_name: str, taken: AppendTable, run_log: AppendTable
    ) -> None:
        self._source_name = source_name
        self._taken = taken
        self._run_log = run_log
        self._label = source_name
        self._started_at = datetime.now(timezone.utc)
        self.runs: DataFrame | None = None

    def batches(self, runs: DataFrame) -> Iterator[Batch]:
        """Yield any unfinished batches, then a new batch if some of `runs` are not yet registered."""
        for label in find_unfinished_batches(self._taken, self._run_log):
            _logger.info("Resuming the unfinished batch %s", label)
            self._label, self.runs = label, self._taken.read_appended(label)
            yield Batch(label, self.runs, *get_run_id_range(self.runs), is_resumed=True)

        if labels := self._taken.labels():
            runs = runs.join(self._taken.read().select("run_id"), "run_id", "left_anti")
        first_id, last_id = get_run_id_range(runs)
        if first_id is None:
            _logger.info("Nothing new has landed from %s", self._source_name)
            return
        self._label, self.runs = (
            f"{self._source_name}-{len(labels) + 1}",
            runs.dropDuplicates(["run_id"]),
        )
        _logger.info(
            "Starting batch %s, with runs from %d to %d", self._label, first_id, last_id
        )
        self._taken.append(self.runs, self._label)
        self.runs = self._taken.read_appended(self._label)
        yield Batch(self._label, self.runs, first_id, last_id, is_resumed=False)

    def finish(self, counts: DataFrame) -> None:
        """Complete the current batch by writing its runs and their `counts` to the run log."""
        self._log(self._unsettled_runs(), self._label, counts)
        self.runs = None

    def __enter__(self) -> SyncAttempt:
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if not isinstance(error, Exception):
            return
        try:
            runs = self._job_as_run() if self.runs is None else self._unsettled_runs()
            error_message = F.lit(
                f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
            )
            failed_runs = with_columns(runs, will_retry="error_detail IS NULL")
            failed_runs = failed_runs.withColumn(
                "error_detail", F.coalesce("error_detail", error_message)
            )
            self._log(failed_runs, f"{self._label}-failure-{uuid.uuid4().hex}")
        except Exception:
            _logger.exception(
                "The failure of the %s sync could not be written to the run log",
                self._source_name,
            )

    def _unsettled_runs(self) -> DataFrame:
        """Return the current runs, excluding those whose non-retryable error a failed attempt already logged."""
        runs = with_columns(self.runs, will_retry="false")
        if not any(
            label.startswith(f"{self._label}-failure-")
            for label in self._run_log.labels()
        ):
            return runs
        return runs.join(
            self._run_log.read().filter("NOT will_retry"), "import_id", "left_anti"
        )

    def _job_as_run(self) -> DataFrame:
        """Build a placeholder run for a sync that failed before identifying any run or tenant."""
        return self._run_log.spark.range(1).select(
            F.lit(None).cast("long").alias("run_id"),
            F.lit(str(uuid.uuid4())).alias("import_id"),
            F.lit(None).cast("string").alias("company_id"),
            F.lit(self._started_at).alias("started_at"),
            F.current_timestamp().alias("finished_at"),
            F.lit(None).cast("string").alias("error_detail"),
        )

    def _log(
        self, runs: DataFrame, label: str, counts: DataFrame | None = None
    ) -> None:
        self._run_log.append(
            build_run_log_rows(runs, self._source_name, self._run_log.read(), counts),
            label,
        )
