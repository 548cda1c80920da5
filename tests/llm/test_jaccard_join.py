import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm import queries
from shiftledger.llm.jaccard_join import (
    ChosenPathOptions,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from shiftledger.llm.shingles import min_hashes, shingle_sets
from tests.llm.support import (
    documents,
    find_connected_components,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support.frames import sort_rows, collect_sorted


def brute_force_dedup(texts):
    shingles = {}
    for i, text in texts.items():
        words = text.split()
        shingles[i] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return sort_rows(
        (i, root, degrees[i], i == root)
        for i, root in find_connected_components(texts, edges).items()
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def test_links_match_brute_force_with_bucket_splitting_and_tiling(spark):
    rng = random.Random(0)
    shared_prefix = generate_text(1, 60)
    words = generate_text(2, 400).split()
    texts = [
        apply_random_edits(generate_text(3, 150), rng.randrange(4), rng)
        for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_text(seed, rng.randint(5, 60))}"
        for seed in range(100, 220)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 96, 8)]
    texts += [generate_text(4, 30)] * 100 + [
        generate_text(seed, 40) for seed in range(300, 340)
    ]
    rng.shuffle(texts)
    result_df = cluster_by_jaccard(
        documents(spark, texts), ChosenPathOptions(bucket_size=30, tile_size=25)
    )
    assert collect_sorted(result_df) == brute_force_dedup(dict(enumerate(texts)))


def test_large_near_duplicate_cluster_has_exact_link_counts(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 40)} ', id) AS text"
    )
    assert collect_sorted(
        cluster_by_jaccard(docs_df).groupBy("class_id", "n_links").count()
    ) == [(0, 19_999, 20_000)]


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed in range(200):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    actual = collect_sorted(
        cluster_by_jaccard(documents(spark, texts)), "doc_id", "n_links"
    )
    assert actual == sort_rows((i, 1 - i // 2 % 2) for i in range(400))


def test_minhash_collision_rate_approximates_jaccard_similarity():
    words = generate_text(1, 1004).split()
    shingles = shingle_sets(pa.array([" ".join(words), " ".join(words[:804])]), 5)
    for dtype in (np.uint32, np.uint64):
        a, b = min_hashes(shingles, np.arange(20_000), dtype)
        assert (a == b).mean() == pytest.approx(0.8, abs=0.01)


def test_higher_recall_or_depth_requires_more_runs():
    options = ChosenPathOptions()
    assert (
        ChosenPathOptions(recall=0.9).runs(4)
        < options.runs(4)
        < options.runs(options.depth(10**11))
        < 200
    )
    assert ChosenPathOptions(threshold=1).runs(5) == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathOptions(recall=1)


def test_clustering_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(450_000)))
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "a b"),
        (6, "a\tb "),
        (7, "a b c"),
        (None, "a b"),
    ]
    rows += [
        (8, long_text),
        (8, long_text),
        (9, long_text + " end"),
        (-1, "a b"),
        (-1, None),
    ]
    docs_df = with_conflicting_columns(
        make_text_df(spark, rows), "id", "kept", "class_id", "item", "size"
    )
    singletons = [(i, i, 0, True) for i in (1, 2, 3, 4, 7)]
    linked = [
        (-1, -1, 2, True),
        (5, -1, 2, False),
        (6, -1, 2, False),
        (8, 8, 1, True),
        (9, 8, 1, False),
    ]
    assert collect_sorted(cluster_by_jaccard(docs_df)) == sort_rows(singletons + linked)


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 80)
    rows = [(2, text), (1, f"{text} more"), (1, f"{text} more"), (3, None)]
    docs_df = with_conflicting_columns(make_text_df(spark, rows), "kept")
    assert collect_sorted(drop_near_duplicates(docs_df)) == [
        (1, f"{text} more", "theirs"),
        (3, None, "theirs"),
    ]
    assert collect_sorted(drop_near_duplicates(docs_df.limit(0))) == []


def test_query_matches_brute_force_on_sample_data(spark, tables_root):
    texts = dict(
        collect_sorted(
            queries.read_corpus_table(spark, f"{tables_root}/sf0.01"), "doc_id", "text"
        )
    )
    assert collect_sorted(
        queries.near_duplicate_texts(spark, f"{tables_root}/sf0.01")
    ) == brute_force_dedup(texts)
