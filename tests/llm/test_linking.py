import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shiftledger.llm.batches import rebatch_by_group
from shiftledger.llm.linking import connected_components, find_local_roots
from shiftledger.scratch import working_tables
from tests.llm.support import find_connected_components
from tests.support.frames import make_df, sort_rows, collect_sorted


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_root_is_smallest_node_in_component(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(find_local_roots(20, src, dst))) == find_connected_components(
        range(20), edges
    )


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_group_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert [key for batch in rebatched for key in batch] == sorted(keys)
    assert all(rebatched) and sum(len(set(batch)) for batch in rebatched) == len(
        set(keys)
    )


def test_chain_and_star_graphs_converge_in_few_iterations(spark):
    rng, materialized_dfs = random.Random(0), []
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [(i, i + 1) for i in range(-30, 30)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, i) for i in range(200, 300)]
    with working_tables(spark) as materialize:
        result_df = connected_components(
            make_df(spark, edges * 2, item="BIGINT", root="BIGINT"),
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
        assert collect_sorted(result_df) == sort_rows(
            find_connected_components(
                {node for edge in edges for node in edge}, edges
            ).items()
        )
    assert len(materialized_dfs) <= 12
