"""Near-duplicate detection for embeddings, using an inverted file index with product quantisation (IVF-PQ).

1. Identical vectors are deduplicated into one *item*. Each item is a *member* of one inverted list, stored as the
   PQ code of its residual.
2. Each item also probes its nearest lists as a *query*, rounded to one byte per component. Lookup tables give its
   distance to each code, and both items of any pair that may be within the threshold are shortlisted.
3. Full vectors are fetched only for shortlisted items and reranked by exact cosine similarity.

Shortlisting allows for quantisation and rounding error, so by the triangle inequality neither loses a link. Recall
depends only on the number of probes, which is calibrated to reach the target recall on the ground-truth links of a
set of queries. Those links are found by brute force against all rows.

An oversized list is partitioned into cells. Its *core*, the members within half the maximum angle of its centroid, is
a clique whose links are counted without pairwise comparison, so cost is linear in the size of a near-duplicate group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.llm import vector_cells
from shiftledger.llm.batches import equal_value_ranges, rebatch_by_group
from shiftledger.llm.linking import (
    LINK_COUNTS_SCHEMA,
    Materializer,
    assign_clusters,
    count_clique_links,
)
from shiftledger.llm.quantizer import Quantizer, train_quantizer
from shiftledger.operators.lookup import join_lookup
from shiftledger.scratch import materialize, working_tables

_IS_VALID_VECTOR = (
    "forall(vector, x -> abs(x) < double('infinity')) AND exists(vector, x -> x != 0)"
)
_FINGERPRINT = "struct(xxhash64(vector) AS high, xxhash64(size(vector), vector) AS low, size(vector) AS length)"
_ITEM_COLUMNS = ["item", "fingerprint"]
_SAMPLE_PER_LIST = 16
_QUERIES_PER_MEMBER = 8


@dataclass(frozen=True)
class IndexOptions:
    """Options for training the index. Every row is indexed, regardless of the training sample.

    Attributes:
        recall: Target recall, on both the queries' ground-truth links and simulated pairs at the threshold.
        max_sample: Maximum number of vectors, sampled by hash, collected to train the lists and codebooks. The
            number of lists is about the square root of the row count, capped at a sixteenth of this value.
        subspace_width: Number of vector components encoded by each byte of a PQ code.
        tile_size: A list is split across tasks if its member count exceeds both this and twice the average, or it
            has eight times as many queries. Other lists are not split, so each query is sent to them only once.
        max_tile_components: A list is also split if its members' total component count exceeds this, to bound memory.
        seed: Random seed for the sample, the queries and the initial centroids.
        max_queries: Maximum number of sampled vectors compared with every row to measure recall.
    """

    recall: float = 0.99
    max_sample: int = 65_536
    subspace_width: int = 4
    tile_size: int = 512
    max_tile_components: int = 1 << 21
    seed: int = 0
    max_queries: int = 4096

    def members_per_cell(self, mean_list_size: int, length: int) -> int:
        """Return the approximate maximum number of members of dimension `length` that a task holds at a time."""
        return max(
            1,
            min(
                max(self.tile_size, 2 * mean_list_size),
                self.max_tile_components // length,
            ),
        )


def cluster_embeddings(
    df: DataFrame, threshold: float = 0.9, options: IndexOptions = IndexOptions()
) -> DataFrame:
    """Cluster rows by linking those whose `embedding` cosine similarity is at least `threshold`, in double precision.

    Returns:
        One row per integer `vec_id`, with `n_links`, the number of other vectors directly linked to it;
        `component_id`, the minimum id in its connected component; and `kept`, which is true for that minimum id.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Each dimension
    gets its own index, so vectors of different dimensions never link. The threshold is inclusive. Rows with a null
    id are dropped, and rows with the same id are deduplicated to one of their valid vectors, chosen by hash. Empty
    input returns no rows, and other columns are ignored.
    """
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector_expr = "embedding" if is_float32 else "CAST(embedding AS ARRAY<DOUBLE>)"
    vectors_df = df.selectExpr(
        "bigint(vec_id) AS id", f"{vector_expr} AS vector"
    ).filter("id IS NOT NULL")
    vectors_df = with_columns(
        vectors_df, fingerprint=f"if({_IS_VALID_VECTOR}, {_FINGERPRINT}, NULL)"
    )
    with working_tables(df.sparkSession) as materializer:
        fingerprints_df = materializer(
            vectors_df.groupBy("id").agg(*named_columns(fingerprint="max(fingerprint)"))
        )
        items_df = materializer(
            fingerprints_df.dropna()
            .groupBy("fingerprint")
            .agg(*named_columns(item="min(id)", n_copies="count(*)"))
        )
        members_df = join_lookup(fingerprints_df, items_df, ["fingerprint"])
        members_df = with_columns(
            members_df, item="nvl(item, id)", n_copies="nvl(n_copies, 1)"
        )
        link_count_dfs = [
            items_df.selectExpr("item", "0L AS n_links", "item AS root").limit(0)
        ]
        for length, n_items in (
            items_df.groupBy("fingerprint.length").count().filter("count > 1").collect()
        ):
            length_filter = f"fingerprint.length = {length}"
            valid_df = vectors_df.withColumnRenamed("id", "item").filter(length_filter)
            link_count_dfs.append(
                _search_neighbors(
                    valid_df,
                    items_df.filter(length_filter),
                    n_items,
                    threshold,
                    options,
                    materializer,
                )
            )
        clusters_df = assign_clusters(
            members_df, reduce(DataFrame.union, link_count_dfs), materializer
        )
        output_columns = [
            "id AS vec_id",
            "n_links",
            "class_id AS component_id",
            "id = class_id AS kept",
        ]
        return materialize(clusters_df.selectExpr(*output_columns))


def _search_neighbors(
    vectors_df: DataFrame,
    items_df: DataFrame,
    n_items: int,
    threshold: float,
    options: IndexOptions,
    materializer: Materializer,
) -> DataFrame:
    """Return link counts for `n_items` items of the same dimension, reading their vectors from `vectors_df`."""
    quantizer, n_probes = _fit_index(vectors_df, items_df, n_items, threshold, options)
    quantizer_bc = vectors_df.sparkSession.sparkContext.broadcast(tuple(quantizer))

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries = vector_cells.build_index_entries(
                batch["vector"], Quantizer(*quantizer_bc.value), n_probes, threshold
            )
            yield pa.record_batch(
                {name: batch[name] for name in _ITEM_COLUMNS} | entries
            )

    index_df = vectors_df.mapInArrow(
        index_batches,
        f"{vectors_df.select(_ITEM_COLUMNS).schema.toDDL()}, {vector_cells.INDEX_ENTRIES_SCHEMA}",
    )
    index_df = materializer(
        index_df.dropDuplicates(_ITEM_COLUMNS).join(items_df, _ITEM_COLUMNS)
    )
    n_lists, length = quantizer.centroids.shape
    assignments_df = _assign_to_lists(
        index_df,
        options.tile_size,
        options.members_per_cell(n_items // n_lists, length),
    )

    def shortlist_cell(cell: pa.RecordBatch) -> pa.RecordBatch:
        return vector_cells.shortlist_candidates(
            cell, Quantizer(*quantizer_bc.value), threshold
        )

    shortlist_df = materializer(
        _map_cells(
            _assign_cells(assignments_df), shortlist_cell, vector_cells.SHORTLIST_SCHEMA
        )
    )
    metadata_df = materializer(
        index_df.select(*_ITEM_COLUMNS, "n_copies", "lists").join(
            shortlist_df, "item", "left_semi"
        )
    )
    candidates_df = (
        vectors_df.join(metadata_df, _ITEM_COLUMNS)
        .dropDuplicates(["item"])
        .drop("fingerprint")
        .join(shortlist_df, "item")
    )
    reranked_df = _map_cells(
        candidates_df,
        lambda cell: vector_cells.rerank(cell, threshold),
        LINK_COUNTS_SCHEMA,
    )
    return reranked_df.union(
        count_clique_links(assignments_df.filter("is_member AND in_core"), "list_no")
    )


def _fit_index(
    vectors_df: DataFrame,
    items_df: DataFrame,
    n_items: int,
    threshold: float,
    options: IndexOptions,
) -> tuple[Quantizer, int]:
    """Train a quantiser on a bounded sample and return it with the number of probes needed for the target recall."""
    sample_keys_df = (
        items_df.orderBy(F.xxhash64(F.lit(options.seed), "item"), "item")
        .select(_ITEM_COLUMNS)
        .limit(options.max_sample)
    )
    sample_table = (
        vectors_df.join(F.broadcast(sample_keys_df), _ITEM_COLUMNS)
        .dropDuplicates(["item"])
        .toArrow()
        .sort_by("item")
    )
    sample = vector_cells.normalize_vectors(sample_table["vector"].combine_chunks())
    rng = np.random.default_rng(options.seed)
    n_lists = max(1, min(math.isqrt(n_items), len(sample) // _SAMPLE_PER_LIST))
    n_subspaces = math.ceil(sample.shape[1] / options.subspace_width)
    quantizer = train_quantizer(
        sample,
        n_lists,
        n_subspaces,
        rng,
        least_gap=vector_cells.cosine_to_distance(threshold) / 2,
    )
    min_probes = quantizer.least_probes(sample, threshold, options.recall, rng)
    query_indices = rng.permutation(len(sample))[: options.max_queries]
    query_hashes = (
        sample_table["fingerprint"]
        .combine_chunks()
        .field("high")
        .to_numpy()[query_indices]
    )
    calibrated_probes = _calibrate_probes(
        vectors_df,
        sample[query_indices].astype(np.float32),
        query_hashes,
        quantizer,
        threshold,
        options.recall,
    )
    return quantizer, max(min_probes, calibrated_probes)


def _calibrate_probes(
    vectors_df: DataFrame,
    queries: np.ndarray,
    query_hashes: np.ndarray,
    quantizer: Quantizer,
    threshold: float,
    recall: float,
) -> int:
    """Return the minimum probe count that reaches `recall` on ground-truth links between `queries` and `vectors_df`.

    The target must also be met when each near-duplicate group is weighted equally. Otherwise the many easy links
    in one large group would mask missed isolated pairs.
    """
    calibration_bc = vectors_df.sparkSession.sparkContext.broadcast(
        (queries, query_hashes, tuple(quantizer))
    )

    def compute_ground_truth(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        *query_args, quantizer_fields = calibration_bc.value
        return vector_cells.count_ground_truth_links(
            batches, *query_args, Quantizer(*quantizer_fields), threshold
        )

    links_df = vectors_df.selectExpr("fingerprint.high AS hash", "vector").mapInArrow(
        compute_ground_truth, vector_cells.TRUE_LINKS_SCHEMA
    )
    links_df = links_df.groupBy("query", "n_probes").agg(
        *named_columns(n_links="sum(n_links)")
    )
    links_df = links_df.withColumn(
        "degree", F.sum("n_links").over(Window.partitionBy("query"))
    )
    weight_columns = named_columns(
        by_link="double(sum(n_links))", by_group="sum(n_links / degree / (degree + 1))"
    )
    # Safe to collect: there is at most one row per list, and the sample size bounds the number of lists.
    probe_histogram = sorted(
        links_df.groupBy("n_probes").agg(*weight_columns).collect()
    )
    if not probe_histogram:
        return 1
    probe_counts, *weightings = np.array(probe_histogram).T
    return int(
        max(
            np.quantile(probe_counts, recall, weights=weights, method="inverted_cdf")
            for weights in weightings
        )
    )


def _map_cells(
    df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "cell"):
            cells = (
                batch.slice(start, end - start)
                for start, end in equal_value_ranges(batch["cell"].to_numpy())
            )
            yield pa.concat_batches(map(transform, cells))

    return (
        df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(transform_batches, schema)
    )


def _assign_to_lists(
    index_df: DataFrame, min_core_size: int, cell_size: int
) -> DataFrame:
    """Assign each item to its own list as a member and to its probed lists as a query, adding each list's grid size."""
    assignments_df = with_columns(
        index_df.selectExpr(
            "*", "posexplode(array_prepend(lists, lists[0])) AS (probe, list_no)"
        ),
        is_member="probe = 0",
        is_central="is_central AND probe <= 1",
    )
    n_central = "count_if(is_member AND is_central)"
    n_core = f"if({n_central} > {min_core_size}, {n_central}, 0)"
    grids_df = assignments_df.groupBy("list_no").agg(
        *named_columns(
            n_rows=f"ceil((count_if(is_member) - {n_core}) / {cell_size})",
            n_columns=f"ceil((count_if(NOT is_member) - {n_core}) / {_QUERIES_PER_MEMBER * cell_size})",
            n_core_tiles=f"ceil({n_core} / {cell_size})",
        )
    )
    # Safe to broadcast: there is one grid per list, and the sample size bounds the number of lists.
    return with_columns(
        assignments_df.join(F.broadcast(grids_df), "list_no"),
        in_core="is_central AND n_core_tiles > 0",
    )


def _assign_cells(assignments_df: DataFrame) -> DataFrame:
    """Replicate each member across one row of its list's grid, and each query across one column.

    Core rows and columns have negative indices and are never paired with each other.
    """

    def build_tile_expr(n_tiles: str) -> str:
        return f"if(in_core, -1 - pmod(xxhash64(item), n_core_tiles), pmod(xxhash64(item), {n_tiles}))"

    first_tile = "if(in_core, 0, -n_core_tiles)"
    last_tile = "if(is_member, n_columns, n_rows) - 1"
    replicated_df = assignments_df.filter(f"{first_tile} <= {last_tile}").selectExpr(
        "*", f"explode(sequence({first_tile}, {last_tile})) AS other"
    )
    cell_coords = f"if(is_member, array({build_tile_expr('n_rows')}, other), array(other, {build_tile_expr('n_columns')}))"
    return replicated_df.selectExpr(
        f"xxhash64(list_no, {cell_coords}) AS cell",
        *["is_member", "item", "rounded"],
        "if(is_member, lists, slice(lists, 1, 1)) AS lists",
        *(f"if(is_member, {name}, NULL) AS {name}" for name in ("code", "error")),
    )
