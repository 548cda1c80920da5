"""Helpers for composing SQL expressions and applying them to a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Format `values` as comma-separated string literals for `IN (...)` or `array(...)`."""
    return ", ".join(literal(value) for value in values)


def first_true_condition(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the name of the first true condition, or null if none matches."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} END"


def let(body: str, **bindings: str) -> str:
    """Bind variables in `body`, evaluating each once. Catalyst would otherwise inline a column at every use in a lambda."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine_template: str = "{0} + coalesce({1}, 0)") -> str:
    """Compute the running totals of an array in O(n log n).

    In `combine_template`, `{0}` is the current total and `{1}` is the preceding one, null at the start of the array.
    """
    steps = f"sequence(0, int(log2(greatest(size({values}), 1))))"
    combined = combine_template.format(
        "_total", "get(_totals, _i - shiftleft(1, _step))"
    )
    return f"aggregate({steps}, {values}, (_totals, _step) -> transform(_totals, (_total, _i) -> {combined}))"


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are resolved against the input `df`, not against each other."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Like `with_columns`, for expensive expressions that must be evaluated only once per row.

    Predicate pushdown inlines projected expressions into filters, so filtering on a parsed column reparses
    the text for every reference. Wrapping the columns in a generator stops Catalyst from inlining them.
    """
    projected_df = with_columns(df, **expressions)
    quoted_names = ", ".join(f"`{name}`" for name in expressions)
    return projected_df.selectExpr(
        f"* EXCEPT ({quoted_names})", f"inline(array(struct({quoted_names})))"
    )
