"""Connected components of a graph whose edges never cross tenants."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.operators.lookup import join_lookup
from shiftledger.scratch import checkpoint

MAX_LINKS_PER_TASK = 1_000_000


def connected_components(
    nodes: DataFrame,
    links: DataFrame,
    id_column: str,
    max_links_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Add `component_id` (the minimum node ID in the component) and `component_size` to `nodes`.

    `links` holds undirected edges `(company_id, a, b)` between string IDs present in `nodes`.

    A tenant with at most `max_links_per_task` links is solved in one task. While any tenant has more, the graph is
    contracted with joins: each node merges into its minimum-hash neighbour, which removes a constant
    fraction of the nodes per iteration, even on a long chain (Bögeholz, Brand and Todor, ICDE 2020).
    """
    links = checkpoint(_distinct_links(links))
    contractions = []
    while (
        not links.groupBy("company_id")
        .count()
        .filter(f"count > {max_links_per_task}")
        .isEmpty()
    ):
        contractions.append(
            checkpoint(_min_hash_neighbours(links, seed=len(contractions)))
        )
        links = checkpoint(
            _distinct_links(
                _relabel(_relabel(links, "a", contractions[-1]), "b", contractions[-1])
            )
        )

    labels = _union_find_per_tenant(links)
    for contraction in reversed(contractions):
        labels = checkpoint(_relabel(contraction, "label", labels))
    labelled = checkpoint(
        _relabel(with_columns(nodes, _component=id_column), "_component", labels)
    )
    components = labelled.groupBy("_component").agg(
        *named_columns(component_id=f"min({id_column})", component_size="count(*)")
    )
    return join_lookup(labelled, components, ["_component"]).drop("_component")


def _distinct_links(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .selectExpr("company_id", "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Map each linked `node` to a `label`: the ID with the minimum hash among the node and its neighbours."""
    endpoints = links.selectExpr(
        "explode(array(a, b)) AS node",
        f"least(struct(xxhash64({seed}, a) AS rank, a AS id), struct(xxhash64({seed}, b) AS rank, b AS id)) AS end",
    )
    return endpoints.groupBy("node").agg(*named_columns(label="min(end).id"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each ID in `column` with its label, leaving unmatched IDs unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS _label")
    return with_columns(
        df.join(lookup, column, "left"), **{column: f"coalesce(_label, {column})"}
    ).drop("_label")


def _union_find_per_tenant(links: DataFrame) -> DataFrame:
    def union_find(tenant_links):
        parent = {}

        def find_root(node: str) -> str:
            while (parent_node := parent.setdefault(node, node)) != node:
                parent[node] = parent[parent_node]
                node = parent_node
            return node

        for a, b in zip(tenant_links["a"].to_pylist(), tenant_links["b"].to_pylist()):
            parent[find_root(b)] = find_root(a)
        node_ids = list(parent)
        return pa.table(
            {"node": node_ids, "label": [find_root(node) for node in node_ids]}
        )

    return links.groupBy("company_id").applyInArrow(
        union_find, "node STRING, label STRING"
    )
