"""A fuzzy join that finds every pair of strings within edit distance two, without a cross join.

Both sides are expanded into signatures (blocking keys) such that any two strings within two edits share one.
The edit distance is then computed only for pairs that share a signature.

- A short string gets one signature for each way of deleting up to two characters. Only similar strings
  share such a signature, even among thousands of names with a common prefix.
- A long string would have too many deletion variants, so it is split into three segments. Two edits must leave
  one segment intact and shifted by at most two positions.
- When many strings on both sides share a segment, that segment and the group's common prefix and suffix are
  removed, which loses no matches. Signatures are then generated for the remainder in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.operators.lookup import join_lookup
from shiftledger.scratch import checkpoint, materialize

MAX_EDITS = 2

_MAX_SHORT_TEXT_LENGTH = 48
_MAX_SHORT_REMAINDER_LENGTH = 16
_NUM_SEGMENTS = MAX_EDITS + 1
_LARGE_GROUP_THRESHOLD = 16


def join_within_two_edits(
    left: DataFrame, right: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return distinct pairs with equal `keys` and within two edits, as `column`, `near_<column>` and `edit_distance`.

    An edit inserts, deletes or replaces one code point.
    """
    with_distance = with_columns(
        candidate_pairs(left, right, keys, column),
        edit_distance=f"levenshtein(text, near, {MAX_EDITS})",
    )
    matches = with_distance.filter("edit_distance >= 0").distinct()
    return matches.withColumnsRenamed({"text": column, "near": f"near_{column}"})


def candidate_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return `keys`, `text` and `near` for each candidate pair that shares a signature."""
    columns = [*keys, f"{column} AS text"]
    combined = left.selectExpr(*columns, "true AS is_left").union(
        right.selectExpr(*columns, "false")
    )
    texts = checkpoint(with_columns(combined.distinct(), signature="0L", rest="text"))
    join_keys = [*keys, "signature"]
    signature_dfs = []
    max_short_length = _MAX_SHORT_TEXT_LENGTH
    while True:
        is_short = f"length(rest) <= {max_short_length} + if(is_left, {MAX_EDITS}, 0)"
        signature_dfs.append(
            with_columns(
                texts.filter(is_short),
                signature=f"explode(array_distinct({_deletion_signatures()}))",
            )
        )
        segments = texts.selectExpr(
            *keys, "text", "is_left", f"inline({_segment_signatures(max_short_length)})"
        )
        smaller_side_count = named_columns(
            fewer="least(count_if(is_left), count_if(NOT is_left))"
        )
        hot_keys = (
            segments.groupBy(join_keys)
            .agg(*smaller_side_count)
            .filter(f"fewer > {_LARGE_GROUP_THRESHOLD}")
        )
        if hot_keys.isEmpty():
            break
        hot_keys = materialize(hot_keys)
        signature_dfs.append(segments.join(hot_keys, join_keys, "left_anti"))
        hot_key_rows = checkpoint(
            segments.join(hot_keys, join_keys, "left_semi").distinct()
        )
        texts = materialize(_strip_common_affixes(hot_key_rows, join_keys))
        max_short_length = _MAX_SHORT_REMAINDER_LENGTH

    signatures = reduce(DataFrame.unionByName, signature_dfs, segments)
    left_signatures = signatures.filter("is_left").select(*keys, "signature", "text")
    right_signatures = signatures.filter("NOT is_left").selectExpr(
        *keys, "signature", "text AS near"
    )
    return left_signatures.join(right_signatures, join_keys).drop("signature")


def _deletion_signatures() -> str:
    """Return SQL for the signatures of `rest` with characters `i` and `j` deleted. Positions past the end are no-ops."""
    remainder = (
        "concat(left(rest, i - 1), substr(rest, i + 1, j - i - 1), substr(rest, j + 1))"
    )
    return f"""flatten(transform(
        sequence(1, length(rest) + 1),
        i -> transform(sequence(i + 1, length(rest) + 2), j -> xxhash64(signature, {remainder}))))"""


def _segment_signatures(max_short_length: int) -> str:
    """Return SQL for the `signature` of each segment of a long `rest`, and `rest` with that segment removed.

    Right-side strings are split by their own length. Left-side strings are split for every length and offset
    that a match could have.
    """
    segment_length = f"int(cut_for DIV {_NUM_SEGMENTS})"
    start = f"greatest(piece * {segment_length} + shift, 0)"
    segment_struct = f"""struct(
        xxhash64(signature, cut_for, piece, substr(rest, {start} + 1, {segment_length})) AS signature,
        left(rest, {start}) || substr(rest, {start} + {segment_length} + 1) AS rest)"""
    tolerance = f"if(is_left, {MAX_EDITS}, 0)"
    return f"""flatten(transform(
        filter(sequence(length(rest) - {tolerance}, length(rest) + {tolerance}), cut_for -> cut_for > {max_short_length}),
        cut_for -> flatten(transform(
            sequence(-{tolerance}, {tolerance}), shift -> transform(sequence(0, {_NUM_SEGMENTS - 1}), piece -> {segment_struct})))))"""


def _strip_common_affixes(texts: DataFrame, group_keys: list[str]) -> DataFrame:
    """Strip each group's common prefix and suffix from `rest`, found by comparing the lexicographic min and max."""

    def common_prefix_length(text: str) -> str:
        char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (a, b) -> a <=> b)"
        return f"least(int(array_position(array_append({char_matches}, false), false)) - 1, min(length(rest)))"

    prefix_length = common_prefix_length("rest")
    suffix_length = common_prefix_length("reverse(rest)")
    affix_lengths = texts.groupBy(group_keys).agg(
        *named_columns(
            head=prefix_length,
            tail=f"least({suffix_length}, min(length(rest)) - {prefix_length})",
        )
    )
    stripped = with_columns(
        join_lookup(texts, affix_lengths, group_keys),
        rest="substr(rest, head + 1, length(rest) - head - tail)",
    )
    return stripped.drop("head", "tail")
