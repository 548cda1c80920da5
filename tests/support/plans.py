"""Helpers for capturing a job's physical plans, including those that end in a write or a checkpoint."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql.classic.dataframe import DataFrame

# Physical operators that compare all row pairs or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or checkpointed inside the `with` block."""
    plans = []
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            DataFrame, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        yield plans
