"""Exact Jaccard similarity links within families of candidate sets, for families of any size.

A small family is verified by a single task. A large one gets a *centre*: the shingles found in most of a sample of
its sets. Jaccard distance obeys the triangle inequality, so the sets within half the maximum distance of the centre,
the *core*, form a clique whose links are counted without pairwise comparison. The remaining pairs are verified in
tiles of bounded size, using only each set's symmetric difference from the centre.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, with_columns_once, named_columns
from shiftledger.llm.batches import (
    equal_value_ranges,
    sizes_to_offsets,
    rebatch_by_group,
)
from shiftledger.llm.linking import (
    LINK_COUNTS_SCHEMA,
    Materializer,
    count_clique_links,
    count_links,
)
from shiftledger.operators.lookup import join_lookup

_CENTRE_SAMPLE_SIZE = 24
_TILE_SHINGLES = 400_000
_COLUMNS_PER_CHUNK = 4096


def count_family_links(
    sets_df: DataFrame, threshold: float, tile_size: int, materializer: Materializer
) -> DataFrame:
    """Count the links within each family, returning rows that match `LINK_COUNTS_SCHEMA`.

    `sets_df` must have the columns `family`, `item`, `n_copies`, `shingles` (distinct) and `size` (the shingle count).
    """
    sets_df = materializer(sets_df)
    centred_df = with_columns(
        join_lookup(sets_df, _compute_centres(sets_df, tile_size), ["family"]),
        centre="coalesce(centre, array())",
    )
    centred_df = with_columns_once(
        centred_df,
        difference="concat(array_except(shingles, centre), array_except(centre, shingles))",
    )
    distance_expr = "2 * size(difference) / (size + size(centre) + size(difference))"
    in_core_expr = f"{distance_expr} < {(1 - threshold) / 2}D - 1e-12 AS in_core"
    members_df = materializer(
        centred_df.selectExpr(
            "family", "item", "n_copies", "size", "difference", in_core_expr
        )
    )

    sorted_df = (
        _assign_cells(members_df, tile_size)
        .repartition("cell")
        .sortWithinPartitions("cell", "side")
    )
    verified_df = sorted_df.mapInArrow(
        partial(_verify_cell_pairs, threshold=threshold), LINK_COUNTS_SCHEMA
    )
    return verified_df.union(count_clique_links(members_df.filter("in_core"), "family"))


def _compute_centres(sets_df: DataFrame, tile_size: int) -> DataFrame:
    """Compute each large family's `centre` by majority vote over sampled sets. The choice does not affect the links."""
    large_families_df = (
        sets_df.groupBy("family")
        .agg(*named_columns(n_sets="count(*)"))
        .filter(f"n_sets > {tile_size}")
    )
    return (
        join_lookup(sets_df, large_families_df, ["family"], "inner")
        .filter(f"pmod(xxhash64(item, family), n_sets) < {_CENTRE_SAMPLE_SIZE}")
        .selectExpr(
            "family", "count(*) OVER (PARTITION BY family) AS n_voters", "shingles"
        )
        .selectExpr("family", "n_voters", "explode(shingles) AS shingle")
        .groupBy("family", "n_voters", "shingle")
        .count()
        .filter("2 * count > n_voters")
        .groupBy("family")
        .agg(*named_columns(centre="collect_list(shingle)"))
    )


def _assign_cells(members_df: DataFrame, tile_size: int) -> DataFrame:
    """Assign members to cells so that each pair with a member outside the core is compared in exactly one cell.

    A cell holds either one tile (`side` 0) or two (`side` -1 and 1). Core tiles have negative indices.
    """

    def build_tile_count_expr(condition: str) -> str:
        n_sets = f"count_if({condition})"
        n_shingles = f"sum(if({condition}, size(difference), 0))"
        return f"int(ceil(greatest({n_sets} / {tile_size}, least({n_shingles} / {_TILE_SHINGLES}, {n_sets}))))"

    grids_df = members_df.groupBy("family").agg(
        *named_columns(
            n_inner=build_tile_count_expr("in_core"),
            n_outer=build_tile_count_expr("NOT in_core"),
        )
    )
    tiled_df = with_columns(
        join_lookup(members_df, grids_df.filter("n_outer > 0"), ["family"], "inner"),
        tile="if(in_core, -1 - pmod(xxhash64(item), n_inner), pmod(xxhash64(item), n_outer))",
    )
    return tiled_df.selectExpr(
        "*", "explode(sequence(if(in_core, 0, -n_inner), n_outer - 1)) AS other"
    ).selectExpr(
        "concat_ws(':', family, least(tile, other), greatest(tile, other)) AS cell",
        "int(sign(tile - other)) AS side",
        *["item", "n_copies", "size", "difference"],
    )


def _verify_cell_pairs(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "cell"):
        sides = batch["side"].to_numpy()
        sizes = batch["size"].to_numpy()
        differences = batch["difference"].to_numpy(zero_copy_only=False)
        diff_sizes = batch["difference"].value_lengths().to_numpy()
        items = batch["item"].to_numpy()
        n_copies = batch["n_copies"].to_numpy()
        link_counts = []
        for start, end in equal_value_ranges(
            batch["cell"].to_numpy(zero_copy_only=False)
        ):
            cell = slice(start, end)
            left = slice(0, np.count_nonzero(sides[cell] <= 0))
            right = slice(np.count_nonzero(sides[cell] < 0), end - start)
            overlap_sizes = _intersection_sizes(differences[cell], left, right)
            symmetric_diff_sizes = (
                diff_sizes[cell][left, None]
                + diff_sizes[cell][right]
                - 2 * overlap_sizes
            )
            size_sums = sizes[cell][left, None] + sizes[cell][right]
            a, b = np.nonzero(
                (size_sums - symmetric_diff_sizes) / (size_sums + symmetric_diff_sizes)
                >= threshold
            )
            b += right.start
            link_counts.append(
                count_links(items[cell], n_copies[cell], a[a < b], b[a < b])
            )
        yield pa.concat_batches(link_counts)


def _intersection_sizes(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each set in `sets[left]` with every other set in `sets[right]`.

    Computed as a product of indicator matrices, with columns only for elements shared by at least one such pair.
    """
    rows = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    dict_encoded = pa.array(np.concatenate(list(sets))).dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    offsets = sizes_to_offsets([len(elements) for elements in sets])
    is_shared = np.bincount(codes) > 1
    for side in (left, right):
        is_shared &= (
            np.bincount(
                codes[offsets[side.start] : offsets[side.stop]],
                minlength=len(is_shared),
            )
            > 0
        )
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    counts = np.zeros((len(sets[left]), len(sets[right])), np.int64)
    n_columns = int(is_shared.sum())
    for chunk_start in range(0, n_columns, _COLUMNS_PER_CHUNK):
        matrix = np.zeros(
            (len(sets), min(_COLUMNS_PER_CHUNK, n_columns - chunk_start)), np.float32
        )
        in_chunk = (columns >= chunk_start) & (
            columns < chunk_start + _COLUMNS_PER_CHUNK
        )
        matrix[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        counts += (matrix[left] @ matrix[right].T).astype(np.int64)
    return counts
