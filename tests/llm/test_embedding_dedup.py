import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shiftledger.llm import quantizer as quantizing
from shiftledger.llm import queries, vector_cells
from shiftledger.llm.embedding_dedup import IndexOptions, cluster_embeddings
from shiftledger.llm.quantizer import train_quantizer
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support.frames import sort_rows, collect_sorted


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(base_vectors, cosine, rng, scale=1.0):
    orthogonal = rng.standard_normal(base_vectors.shape) * scale
    orthogonal = normalize_vectors(
        orthogonal
        - base_vectors * (orthogonal * base_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * base_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return sort_rows(
        (i, int(adjacency[i].sum()), roots[i], roots[i] == i) for i in roots
    )


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.standard_normal((1500, 64)))
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(base_vectors[:1000], 0.9001, rng),
            rotate_vectors(base_vectors[1000:], 0.8999, rng),
        ]
    )
    n_links = dict(
        collect_sorted(
            cluster_embeddings(make_embeddings_df(spark, enumerate(vectors.tolist()))),
            "vec_id",
            "n_links",
        )
    )
    assert len(n_links) == 3000 and max(n_links.values()) == 1
    assert sum(n_links[i] for i in range(1000)) >= 970
    assert not any(n_links[i] for i in range(1000, 1500))


@pytest.mark.parametrize("n_differing", [256, 6])
def test_recall_holds_with_non_uniform_variance(spark, tmp_path, n_differing):
    rng = np.random.default_rng(6)
    scale = np.arange(1, 257) ** -0.5
    base_vectors = normalize_vectors(rng.standard_normal((2500, 256)) * scale)
    neighbors = rotate_vectors(
        base_vectors, 0.905, rng, scale * (np.arange(256) < n_differing)
    )
    vectors = np.concatenate([base_vectors, neighbors])
    pq.write_table(
        pa.table({"vec_id": np.arange(5000), "embedding": list(vectors)}),
        tmp_path / "vectors.parquet",
    )
    embeddings_df = spark.read.parquet(str(tmp_path))
    actual = collect_sorted(cluster_embeddings(embeddings_df))
    expected = brute_force_dedup(vectors)
    assert all(
        row[0] == exact[0] and row[1] <= exact[1]
        for row, exact in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.985 * sum(row[1] for row in expected)


@pytest.mark.parametrize("max_tile_components", [8 * 18, 1 << 21])
def test_dense_clusters_across_lists_and_tiles_count_each_link_once(
    spark, max_tile_components
):
    rng = np.random.default_rng(1)
    centroids = normalize_vectors(rng.standard_normal((3, 18)))
    cluster_specs = [(0, 300, 0.95), (1, 200, 0.999), (1, 40, 0.91)]
    clusters = [
        rotate_vectors(np.tile(centroids[i], (count, 1)), cosine, rng)
        for i, count, cosine in cluster_specs
    ]
    vectors = np.concatenate(
        [
            *clusters,
            np.tile(clusters[0][0], (200, 1)),
            rng.standard_normal((100, 18)) * 7,
        ]
    )
    vectors = rng.permutation(vectors)
    options = IndexOptions(
        recall=1.0, tile_size=8, max_sample=64, max_tile_components=max_tile_components
    )
    result_df = cluster_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), 0.9, options
    )
    assert collect_sorted(result_df) == brute_force_dedup(vectors)


def test_finds_all_links_when_a_third_of_rows_are_near_duplicates(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((6000, 32)))
    vectors = np.concatenate(
        [
            rotate_vectors(np.tile(base_vectors[0], (3000, 1)), 0.995, rng),
            base_vectors[1:],
        ]
    )
    result_df = cluster_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert collect_sorted(result_df.groupBy("n_links", "kept").count()) == [
        (0, True, 5999),
        (2999, False, 2999),
        (2999, True, 1),
    ]


def test_code_distances_are_within_quantization_error():
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.standard_normal((2000, 30)))
    quantizer = train_quantizer(vectors, 8, 8, rng)
    members = vectors[quantizer.nearest_lists(vectors, 1)[:, 0] == 3]
    codes, errors = quantizer.encode(members, np.full(len(members), 3))
    exact_distances = np.linalg.norm(members[:, None] - vectors[:50], axis=2)
    assert codes.shape == (len(members), 8) and errors.mean() < 0.4
    assert (
        np.abs(
            np.sqrt(quantizer.code_distances(vectors[:50], 3, codes)) - exact_distances
        )
        <= errors[:, None] + 1e-4
    ).all()


@pytest.mark.parametrize("length", [1, 3, 64, 70_000])
def test_int8_quantization_error_is_within_bounds(length):
    rng = np.random.default_rng(4)
    skewed_vector = np.concatenate([[1.0], np.full(length - 1, 0.0039)])
    vectors = normalize_vectors(
        np.vstack(
            [
                rng.standard_normal((20, length)),
                rng.standard_cauchy((20, length)),
                skewed_vector,
            ]
        )
    )
    dequantized, error_bounds = vector_cells.from_bytes(
        vector_cells.quantize_to_int8(vectors)
    )
    assert (np.linalg.norm(dequantized - vectors, axis=1) <= error_bounds).all()


def test_chunked_cell_scan_shortlists_and_links_only_near_duplicates(monkeypatch):
    rng = np.random.default_rng(5)
    base_vectors = normalize_vectors(rng.standard_normal((400, 32)))
    neighbors = rotate_vectors(base_vectors[:30], 0.900001, rng)
    vectors = np.concatenate(
        [base_vectors, neighbors, rotate_vectors(neighbors, 0.900001, rng)]
    )
    quantizer = train_quantizer(vectors, 1, 8, rng)
    n = len(vectors)
    monkeypatch.setattr(quantizing, "_SCORES_AT_ONCE", 2000)
    batch = {
        "cell": [0] * n,
        "item": np.arange(n),
        "n_copies": [1] * n,
        "vector": pa.array(vectors.tolist()),
    }
    batch = pa.record_batch(
        batch | vector_cells.build_index_entries(batch["vector"], quantizer, 1, 0.9)
    )
    cell = pa.concat_batches(
        [
            batch.append_column("is_member", pa.array([is_member] * n))
            for is_member in (True, False)
        ]
    )
    expected = [row[:3] for row in brute_force_dedup(vectors) if row[1]]
    assert set(
        vector_cells.shortlist_candidates(cell, quantizer, 0.9)["item"].to_pylist()
    ) == {row[0] for row in expected}
    reranked = vector_cells.rerank(cell, 0.9).to_pydict()
    n_links = np.bincount(reranked["item"], reranked["n_links"]).astype(int).tolist()
    roots = find_connected_components(
        set(reranked["item"]), list(zip(reranked["item"], reranked["root"]))
    )
    assert sort_rows(
        (item, n_links[item], root) for item, root in roots.items()
    ) == sort_rows(expected)


def test_uses_one_vector_per_duplicate_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, 0.0, 1.0]), (1, None)]
    rows += [(2, [9.0, 1.0]), (3, [1.0, 9.0]), (4, [0.0, 1.0, 9.0])]
    actual = collect_sorted(
        cluster_embeddings(make_embeddings_df(spark, rows)), "vec_id", "n_links"
    )
    assert actual[0] == (1, 1) and sorted(n_links for _, n_links in actual[1:]) == [
        0,
        0,
        1,
    ]


def test_invalid_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (10, [3.0, 4.0]),
        (10, [3.0, 4.0]),
        (11, [3e300, 4e300]),
        (12, [3e-300, 4e-300]),
        (None, [3.0, 4.0]),
    ]
    rows += [
        (13, [-3.0, -4.0]),
        (14, [3.0, 4.0, 0.0]),
        (15, [6.0, 8.0, 0.0]),
        (16, [1.0]),
        *enumerate(invalid),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "id", "vector", "kept", "n_links"
    )
    linked = [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (14, 1, 14, True),
        (15, 1, 14, False),
    ]
    assert collect_sorted(cluster_embeddings(embeddings_df)) == sort_rows(
        linked + [(i, 0, i, True) for i in [*range(9), 13, 16]]
    )
    assert collect_sorted(cluster_embeddings(embeddings_df.limit(0))) == []


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0])]
    )
    assert collect_sorted(cluster_embeddings(embeddings_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_query_matches_brute_force_on_sample_data(spark, tables_root):
    table = (
        queries.read_corpus_table(spark, f"{tables_root}/sf0.01", "embeddings")
        .toArrow()
        .sort_by("vec_id")
    )
    expected = brute_force_dedup(np.array(table["embedding"].to_pylist()))
    assert (
        collect_sorted(
            queries.near_duplicate_embeddings(spark, f"{tables_root}/sf0.01")
        )
        == expected
    )
