"""Change detection and merges by key, for table formats without MERGE support. Keys must not be null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, first_true_condition, named_columns
from shiftledger.functions.text import stable_uuid
from shiftledger.operators.lookup import join_lookup


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in `df`."""
    return df.select(*keys).distinct()


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row per key by `order`, with `aggregates` computed over all rows of that key.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    payload = ", ".join(
        name for name in df.columns if name not in keys and name not in aggregates
    )
    last_row = f"max_by(struct({payload}), struct({', '.join(order)}))"
    return (
        df.groupBy(*keys)
        .agg(*named_columns(_last=last_row, **aggregates))
        .selectExpr(*keys, "_last.*", *aggregates)
    )


def lookup_existing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `target` whose key exists in `source`."""
    return target.join(source.select(*keys), list(keys), "left_semi")


def classify_changes(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    hash_column: str | None = None,
    order: Sequence[str] = (),
    remember: Sequence[str] = (),
) -> DataFrame:
    """Add a `change_type` to each source row: `inserted`, `updated` or `unchanged`.

    Args:
        source: The incoming rows. At most one per key, or one per key and run if `order` is given.
        target: The stored table.
        keys: The columns that identify a row.
        hash_column: A matched row is unchanged if this column is equal; the value it was compared with is
            added as `old_hash`. If omitted, every matched row is classified as updated.
        order: The columns that order the runs in `source`. Each row is then compared with the state the
            earlier runs would have produced, so any number of runs is handled in one pass. Each window
            partition holds at most one row per run, even for a hot key.
        remember: Columns of the matching `target` row to add as `stored_<name>`.
    """
    # Wrap the hash in a struct to distinguish a null hash from a missing row.
    hash_struct = f"struct({hash_column or 'string(NULL)'} AS hash)"
    existing = target.selectExpr(
        *keys,
        f"{hash_struct} AS _old",
        *(f"{name} AS stored_{name}" for name in remember),
    )
    joined = source.join(existing, list(keys), "left")
    if order:
        previous_hash = f"lag({hash_struct}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
        joined = with_columns(joined, _old=f"coalesce({previous_hash}, _old)")
    if hash_column is None:
        return with_columns(
            joined, change_type="if(_old IS NULL, 'inserted', 'updated')"
        ).drop("_old")
    change_conditions = {
        "inserted": "_old IS NULL",
        "unchanged": f"_old.hash = {hash_column}",
        "updated": "true",
    }
    return with_columns(
        joined,
        change_type=first_true_condition(change_conditions),
        old_hash="_old.hash",
    ).drop("_old")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with new source rows inserted and matching rows replaced in full."""
    unmatched_target = target.join(source.select(*keys), list(keys), "left_anti")
    return source.selectExpr(*target.columns).unionByName(unmatched_target)


def merge_changed(
    target: DataFrame, source: DataFrame, keys: Sequence[str], hash_column: str
) -> DataFrame:
    """Upsert new and changed rows, leaving target rows with a matching hash untouched."""
    classified = classify_changes(source, target, keys, hash_column)
    return upsert(target, classified.filter("change_type != 'unchanged'"), keys)


def upsert_dimension(
    dimension: DataFrame, source: DataFrame, natural_keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add a dimension row, flagged `is_new`, for each natural key not yet in the dimension.

    New surrogate keys are hashes of the natural key, so they are stable across recomputation.
    """
    new_keys = distinct_keys(source, natural_keys).join(
        dimension, list(natural_keys), "left_anti"
    )
    new_rows = with_columns(
        new_keys, **{id_column: stable_uuid(*natural_keys)}, is_new="true"
    )
    return with_columns(dimension, is_new="false").unionByName(new_rows)


def attach_dimension_id(
    df: DataFrame, dimension: DataFrame, natural_keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add the surrogate key for each row's natural key. Run `upsert_dimension` first so every key matches."""
    id_lookup = dimension.groupBy(*natural_keys).agg(
        *named_columns(**{id_column: f"min({id_column})"})
    )
    return join_lookup(df, id_lookup, natural_keys, "inner")
