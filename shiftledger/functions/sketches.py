"""Mergeable sketches for approximating counts that are expensive to compute exactly."""

from __future__ import annotations

# 2**14 buckets give a standard error of 0.8% and use at most 16 KB, far less at low cardinality.
_LOG2_BUCKETS = 14


def distinct_sketch(value: str) -> str:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return f"hll_sketch_agg({value}, {_LOG2_BUCKETS})"
