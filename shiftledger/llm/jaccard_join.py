"""Jaccard self-join on word n-grams using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, ICDE 2018).

1. Identical shingle sets are deduplicated into one *item*.
2. Each *run* buckets the items by a sampled token, then recursively splits large buckets on further tokens. Similar
   sets tend to follow the same path, while documents that only share boilerplate are separated.
3. Small buckets are searched by brute force on MinHash sketches. The connected components of the candidate pairs
   are called *families*. A large bucket of mostly similar members becomes a family without further splitting.
4. Each family is verified on the full shingle sets. Each text is fetched once, however many runs matched it.

The target recall determines the number of runs. Runs are independent, so each level processes all of them together.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.llm.batches import (
    map_texts,
    sizes_to_offsets,
    rebatch_by_group,
    normalize_text_column,
)
from shiftledger.llm.families import count_family_links
from shiftledger.llm.linking import (
    Materializer,
    assign_clusters,
    connected_components,
    find_local_roots,
)
from shiftledger.llm.shingles import min_hashes, shingle_sets
from shiftledger.operators.lookup import join_lookup
from shiftledger.scratch import materialize, working_tables

_SKETCH_TOKENS = 256
_UNRELATED_SIMILARITY = (
    0.4  # Paths are deep enough to separate sets at or below this similarity.
)
_DENSITY_THRESHOLD = 0.75  # Splitting barely shrinks a bucket whose mean similarity is this fraction of the threshold.
_DENSITY_TOKENS = 48


@dataclass(frozen=True)
class ChosenPathOptions:
    """Similarity criteria and search parameters for the Chosen Path join.

    Attributes:
        n: Number of words per shingle. Words are split on ASCII whitespace and compared exactly.
        threshold: Minimum Jaccard similarity for two documents to be linked.
        recall: Minimum probability of finding a pair exactly at the threshold. Recall is higher above it.
        bucket_size: Buckets up to this size are searched by brute force.
        tile_size: Larger families are verified in tiles of about this size, with one task per pair of tiles.
        seed: Random seed for token sampling.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = 1024
    tile_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
            )

    def depth(self, n_docs: int) -> int:
        """Return the maximum number of times a bucket is split after the initial split."""
        return math.ceil(
            math.log(max(n_docs / self.bucket_size, 1), 1 / _UNRELATED_SIMILARITY)
        )

    def min_agreeing(self) -> int:
        """Return how many sketch tokens a pair must share, using at most 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement()), (1 - self.recall) / 10)
        )

    def runs(self, depth: int) -> int:
        """Return the fewest runs that meet the target recall, even if all of a pair's buckets are split to `depth`."""
        match_fraction = np.linspace(0, 1, _SKETCH_TOKENS + 1)
        two_branch_prob = 1 / self.threshold - 1
        survival_prob = np.ones_like(match_fraction)
        for _ in range(depth):
            branch_miss_prob = 1 - match_fraction * survival_prob
            survival_prob = (
                1
                - (1 - two_branch_prob) * branch_miss_prob
                - two_branch_prob * branch_miss_prob**2
            )
        survival_prob[: self.min_agreeing()] = 0
        runs, miss_prob = 0, self._agreement()
        while miss_prob.sum() > 1 - self.recall:
            runs = runs + 1
            miss_prob = miss_prob * (1 - self.threshold * survival_prob)
        return runs

    def _agreement(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching sketch tokens for a pair at the threshold."""
        n, p = _SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def cluster_by_jaccard(
    docs: DataFrame, search: ChosenPathOptions = ChosenPathOptions()
) -> DataFrame:
    """Cluster documents by full-text Jaccard similarity. Every link is verified on the full shingle sets.

    Returns:
        One row per integer `doc_id` with `class_id`, the smallest id in its cluster; `n_links`, the number of directly
        linked documents, including exact duplicates; and `kept`, which is true for the smallest id in each cluster.

    Null or blank texts never match, and texts shorter than a shingle only match texts with the same words. The
    threshold is inclusive. Rows with a null id are dropped. Rows sharing an id count as one document, represented
    by one of their texts, chosen by hash. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        docs["doc_id"].cast("long").alias("id"), normalize_text_column()
    ).filter("id IS NOT NULL")
    depth = search.depth(texts.count())
    signature_fn = partial(_compute_signatures, search=search, runs=search.runs(depth))
    with working_tables(docs.sparkSession) as materializer:
        signatures = materializer(
            map_texts(
                texts,
                lambda: signature_fn,
                "fingerprint BINARY, size BIGINT, paths ARRAY<BIGINT>, sketch BINARY",
                "id",
            )
        )
        members = materializer(_group_exact_duplicates(signatures))
        items = members.filter("id = item AND fingerprint IS NOT NULL")
        item_signatures = materializer(
            signatures.dropDuplicates(["id", "fingerprint"]).join(
                items, ["id", "fingerprint"], "left_semi"
            )
        )
        candidate_links = _find_candidate_links(
            item_signatures, depth, search, materializer
        )
        family_members = materializer(
            items.join(
                connected_components(candidate_links, materializer), "item"
            ).withColumnRenamed("root", "family")
        )
        link_counts = count_family_links(
            _with_shingles(family_members, texts, search.n),
            search.threshold,
            search.tile_size,
            materializer,
        )
        clusters = assign_clusters(members, link_counts, materializer)
        return materialize(
            clusters.selectExpr(
                "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathOptions = ChosenPathOptions()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest `doc_id` in each cluster from `cluster_by_jaccard`."""
    representative_ids = (
        cluster_by_jaccard(docs, search).filter("kept").select("doc_id")
    )
    return docs.dropDuplicates(["doc_id"]).join(
        representative_ids, docs["doc_id"] == representative_ids["doc_id"], "left_semi"
    )


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles) if len(shingles) else None


def _compute_signatures(
    texts: pa.Array, search: ChosenPathOptions, runs: int
) -> dict[str, object]:
    """Compute each shingle set's initial token per run, and a sketch of one-byte tokens for splitting and filtering."""
    sets = shingle_sets(texts, search.n)
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty_sets = [shingles for shingles in sets if len(shingles)]
    seeds = (search.seed << 20) + np.arange(runs + _SKETCH_TOKENS)
    paths = min_hashes(non_empty_sets, seeds[:runs], np.uint64).astype(np.int64)
    sketches = iter(
        min_hashes(non_empty_sets, seeds[runs:], np.uint32).astype(np.uint8)
    )
    return {
        "fingerprint": pa.array(map(_fingerprint, sets), pa.binary()),
        "size": sizes,
        "paths": pa.ListArray.from_arrays(
            sizes_to_offsets((sizes > 0) * runs), paths.ravel()
        ),
        "sketch": pa.array(
            [next(sketches).tobytes() if size else None for size in sizes], pa.binary()
        ),
    }


def _group_exact_duplicates(signatures: DataFrame) -> DataFrame:
    docs = (
        signatures.groupBy("id")
        .agg(*named_columns(chosen="max(struct(fingerprint, size))"))
        .select("id", "chosen.*")
    )
    duplicate_groups = docs.groupBy("fingerprint").agg(
        *named_columns(item="min(id)", n_copies="count(*)")
    )
    members = join_lookup(docs, duplicate_groups, ["fingerprint"])
    return with_columns(
        members, item="coalesce(item, id)", n_copies="coalesce(n_copies, 1)"
    )


def _find_candidate_links(
    signatures: DataFrame,
    depth: int,
    search: ChosenPathOptions,
    materializer: Materializer,
) -> DataFrame:
    """Return the links connecting each family. Large buckets that are dense or at the last level become families."""
    sketches = signatures.select("id", "size", "sketch")
    is_large = f"n_members > {search.bucket_size}"
    members = signatures.selectExpr("id", "explode(paths) AS path")
    small_buckets = []
    family_links = []
    for level in range(depth + 1):
        buckets = materializer(_drop_singleton_buckets(members))
        small_buckets.append(buckets.filter(f"NOT {is_large}").select("id", "path"))
        if buckets.filter(is_large).isEmpty():
            break
        large_buckets = materializer(buckets.filter(is_large).join(sketches, "id"))
        terminal_buckets = materializer(
            _estimate_bucket_densities(large_buckets).filter(
                f"density >= {0 if level == depth else _DENSITY_THRESHOLD * search.threshold}"
            )
        )
        family_links.append(
            large_buckets.join(terminal_buckets, "path", "left_semi").select(
                "id", "least_id"
            )
        )
        members = _split_buckets(
            large_buckets.join(terminal_buckets, "path", "left_anti"), search
        )

    leaves = reduce(DataFrame.union, small_buckets).join(sketches, "id")
    sorted_leaves = leaves.repartition("path").sortWithinPartitions("path", "size")
    brute_force = partial(
        _brute_force_buckets,
        threshold=search.threshold,
        min_agreeing=search.min_agreeing(),
    )
    return materializer(
        reduce(
            DataFrame.union,
            family_links,
            sorted_leaves.mapInArrow(brute_force, "item LONG, root LONG"),
        ).distinct()
    )


def _estimate_bucket_densities(members: DataFrame) -> DataFrame:
    """Estimate each bucket's mean pairwise similarity in a single pass, using one bit per sketch token.

    Different tokens have independent signs, so the squared mean sign estimates the fraction of matching pairs.
    """
    square_exprs = [
        f"pow(avg(if(substring(sketch, {1 + i}, 1) < X'80', 1, -1)), 2)"
        for i in range(_DENSITY_TOKENS)
    ]
    density_expr = f"aggregate(array({', '.join(square_exprs)}), 0D, (total, square) -> total + square) / {_DENSITY_TOKENS}"
    return members.groupBy("path").agg(*named_columns(density=density_expr))


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add the bucket's size and minimum id to the remaining rows."""
    buckets = (
        members.groupBy("path")
        .agg(*named_columns(n_members="count(*)", least_id="min(id)"))
        .filter("n_members > 1")
    )
    return join_lookup(members, buckets, ["path"], "inner")


def _split_buckets(members: DataFrame, search: ChosenPathOptions) -> DataFrame:
    """Branch each path on 1 / threshold sampled tokens on average, so a similar pair is expected to share a branch."""
    n_branches_expr = f"1 + int(pmod(xxhash64(path), 1000000) < {1000000 * (1 / search.threshold - 1)})"
    token_expr = (
        f"substring(sketch, 1 + int(pmod(xxhash64(path, branch), {_SKETCH_TOKENS})), 1)"
    )
    branches = members.selectExpr(
        "id", "path", "sketch", f"explode(sequence(1, {n_branches_expr})) AS branch"
    )
    return branches.selectExpr("id", f"xxhash64(path, branch, {token_expr}) AS path")


def _brute_force_buckets(
    batches: Iterable[pa.RecordBatch], threshold: float, min_agreeing: int
) -> Iterator[pa.RecordBatch]:
    """Compare bucket members pairwise at increasing row offsets, vectorized across all buckets.

    Members are sorted by size, so a row is pruned once the size ratio falls below the threshold. Pairs that are
    already connected are skipped, and only a spanning forest is returned.
    """
    for batch in rebatch_by_group(batches, "path"):
        ids, nodes = np.unique(batch["id"].to_numpy(), return_inverse=True)
        paths = batch["path"].to_numpy()
        sizes = batch["size"].to_numpy()
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint8
        ).reshape(len(batch), -1)
        roots = np.arange(len(ids))
        active = np.arange(len(batch))
        offset = 0
        while len(active):
            offset += 1
            active = active[active + offset < len(batch)]
            active = active[
                (paths[active] == paths[active + offset])
                & (sizes[active] / sizes[active + offset] >= threshold)
            ]
            unconnected = active[roots[nodes[active]] != roots[nodes[active + offset]]]
            n_agreeing = np.bitwise_count(
                (sketches[unconnected] == sketches[unconnected + offset]).view(
                    np.uint64
                )
            ).sum(axis=1)
            if len(matches := unconnected[n_agreeing >= min_agreeing]):
                roots = find_local_roots(
                    len(ids), roots[nodes[matches]], roots[nodes[matches + offset]]
                )[roots]
        yield pa.record_batch({"item": ids, "root": ids[roots]}).filter(
            ids != ids[roots]
        )


def _with_shingles(items: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """Add a `shingles` column computed from each item's representative text."""

    def compute_shingles(batch: pa.Array) -> dict[str, pa.Array]:
        sets = shingle_sets(batch, n)
        shingle_lists = pa.array(
            [shingles.astype(np.int64) for shingles in sets], pa.list_(pa.int64())
        )
        return {
            "found": pa.array(map(_fingerprint, sets), pa.binary()),
            "shingles": shingle_lists,
        }

    member_expr = f"struct({', '.join(items.columns)}) AS member"
    item_texts = items.join(texts.hint("merge"), "id").selectExpr(member_expr, "text")
    item_shingles = map_texts(
        item_texts,
        lambda: compute_shingles,
        "found BINARY, shingles ARRAY<BIGINT>",
        key="member",
    )
    return (
        item_shingles.filter("found = member.fingerprint")
        .select("member.*", "shingles")
        .dropDuplicates(["id"])
    )
