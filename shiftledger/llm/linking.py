"""Build clusters from the links found within tasks, without emitting a row per link.

A group of m near-duplicates has up to m * m / 2 links, so each task emits one summary row per linked item instead:
its link count within the task and the smallest item reachable through those links. Counts and clusters stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.functions.sql import named_columns
from shiftledger.operators.lookup import join_lookup

LINK_COUNTS_SCHEMA = "item BIGINT, n_links BIGINT, root BIGINT"

Materializer = Callable[[DataFrame], DataFrame]


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between `src` and `dst`."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unconnected = roots[src] != roots[dst]
        src = roots[src[unconnected]]
        dst = roots[dst[unconnected]]
    return roots


def count_links(
    items: np.ndarray, n_copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Summarize the links between `items[src]` and `items[dst]` as `LINK_COUNTS_SCHEMA` rows.

    A link to an item counts once for each of its copies.
    """
    return count_links_in_chunks(items, n_copies, [(src, dst)])


def count_links_in_chunks(
    items: np.ndarray,
    n_copies: np.ndarray,
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Count links like `count_links`, but in chunks so they need not all fit in memory."""
    n_links = np.zeros(len(items))
    roots = np.arange(len(items))
    for src, dst in chunks:
        n_links += np.bincount(src, n_copies[dst], len(items)) + np.bincount(
            dst, n_copies[src], len(items)
        )
        roots = find_local_roots(len(items), roots[src], roots[dst])[roots]
    min_items = items.copy()
    np.minimum.at(min_items, roots, items)
    link_counts = pa.record_batch(
        {"item": items, "n_links": n_links.astype(np.int64), "root": min_items[roots]}
    )
    return link_counts.filter(n_links > 0)


def count_clique_links(items: DataFrame, group_col: str) -> DataFrame:
    """Build `LINK_COUNTS_SCHEMA` rows from `item` and `n_copies`, assuming all pairs within a group are linked."""
    cliques = items.groupBy(group_col).agg(
        *named_columns(n_in_clique="sum(n_copies)", root="min(item)")
    )
    clique_members = join_lookup(
        items.select(group_col, "item", "n_copies"), cliques, [group_col]
    )
    return clique_members.selectExpr(
        "item", "n_in_clique - n_copies AS n_links", "root"
    )


def assign_clusters(
    members: DataFrame, link_counts: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each member's `id`, `n_links` and `class_id`, the smallest id in its cluster.

    Args:
        members: Rows of `id`, the `item` representing it and its exact duplicates, and their count `n_copies`.
        link_counts: Output of `count_links`, with every link reported exactly once.
        materializer: Writes a DataFrame to a working table.
    """
    link_counts = materializer(link_counts)
    total_counts = link_counts.groupBy("item").agg(
        *named_columns(n_links="sum(n_links)")
    )
    linked_items = total_counts.join(
        connected_components(link_counts, materializer), "item", "left"
    )
    return join_lookup(members, linked_items, ["item"]).selectExpr(
        "id",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        "coalesce(root, item) AS class_id",
    )


def connected_components(links: DataFrame, materializer: Materializer) -> DataFrame:
    """Given (`item`, `root`) edges, return each node as `item` with the smallest id in its component as `root`.

    Edges point from the larger id to the smaller. Each iteration attaches both endpoints' minimum parents to the
    smaller of the two, merging trees and halving their depth until only stars remain (Liu and Tarjan, SOSA 2019).
    """
    edges = links.filter("item != root").selectExpr(
        "greatest(item, root) AS item", "least(item, root) AS root"
    )
    while True:
        item_parents = edges.groupBy("item").agg(*named_columns(of_item="min(root)"))
        root_parents = item_parents.selectExpr("item AS root", "of_item AS of_root")
        edges_with_parents = join_lookup(
            edges.join(item_parents, "item").distinct(), root_parents, ["root"]
        )
        edges_with_parents = materializer(
            edges_with_parents.selectExpr(
                "item", "root", "of_item", "coalesce(of_root, root) AS of_root"
            )
        )
        if edges_with_parents.filter("of_item != root OR of_root != root").isEmpty():
            return edges_with_parents.selectExpr(
                "explode(array(item, root)) AS item", "root"
            ).distinct()
        updated_edges = edges_with_parents.selectExpr(
            "explode(array(item, of_item, of_root)) AS item",
            "least(of_item, of_root) AS root",
        )
        edges = updated_edges.filter("item != root")
