import math
import random
from collections import Counter
from dataclasses import replace
from itertools import cycle

import pytest

from shiftledger.llm import queries
from shiftledger.llm.mixing import (
    MixOptions,
    mix_blocks,
    mix_documents,
    plan_mix,
    count_sampled_tokens,
)
from tests.llm.support import with_conflicting_columns
from tests.support.frames import make_df, sort_rows, collect_sorted

SMALL_MIX = replace(queries.TRAINING_MIX, block_size=16, shard_blocks=100)


def make_corpus_df(spark, rows):
    return make_df(spark, rows, doc_id="BIGINT", source="STRING", text="STRING")


def make_numbered_words(doc_id, n_words):
    return " ".join(f"{doc_id}:{position}" for position in range(n_words))


def compute_expected_targets(sizes):
    """Allocate the token budget by weight, capping each source and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped:
            targets[name], budget = 2 * sizes[name], budget - 2 * sizes[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_meets_targets(result_df):
    sizes = Counter()
    sampled_counts = Counter()
    targets = {}
    for row in (rows := result_df.toArrow().to_pylist()):
        sizes[row["source"]] += row["size"]
        sampled_counts[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert targets == pytest.approx(compute_expected_targets(sizes))
    assert all(
        sampled_counts[source] == math.floor(target)
        for source, target in targets.items()
    )
    for row in rows:
        epochs = row["target"] / max(row["source_size"], 1)
        assert row["source_size"] == sizes[row["source"]]
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
            <= 2 * row["size"]
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "b", "Z", "é", "", "😀", "～", None], [40, 20, 12, 9, 8, 3, 4, 9], k=400
    )
    return [
        (i, source, make_numbered_words(i, rng.randrange(80)))
        for i, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def taken(spark, rows):
    return count_sampled_tokens(
        plan_mix(make_corpus_df(spark, rows), SMALL_MIX)
    ).cache()


def test_sources_meet_targets_regardless_of_row_order(spark, rows, taken):
    assert_meets_targets(taken)
    assert collect_sorted(
        count_sampled_tokens(
            plan_mix(make_corpus_df(spark, rows[::-1]).repartition(5), SMALL_MIX)
        )
    ) == collect_sorted(taken)


def test_blocks_fill_every_slot_and_match_planned_token_counts(spark, rows, taken):
    blocks = mix_blocks(make_corpus_df(spark, rows), SMALL_MIX).toArrow().to_pylist()
    assert sorted(100 * block["shard"] + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    assert max(len(block["tokens"]) for block in blocks) == 16
    assert (
        max(
            Counter(
                block["source"] for block in blocks if len(block["tokens"]) < 16
            ).values()
        )
        <= 2
    )

    token_counts = Counter()
    for block in blocks:
        tokens = [tuple(map(int, token.split(":"))) for token in block["tokens"]]
        token_counts.update(doc_id for doc_id, _ in tokens)
        assert {rows[doc_id][1] for doc_id, _ in tokens} == {block["source"]}
        assert all(
            curr == (prev[0], prev[1] + 1) or curr[1] == 0
            for prev, curr in zip(tokens, tokens[1:])
        )
    assert sort_rows(token_counts.items()) == collect_sorted(
        taken.filter("taken > 0"), "doc_id", "taken"
    )

    hot_per_shard = Counter(
        block["shard"] for block in blocks if block["source"] == "hot"
    )
    full_shard_counts = [hot_per_shard[shard] for shard in range(len(blocks) // 100)]
    assert len(set(full_shard_counts)) > 3 and all(
        abs(n - 100 * hot_per_shard.total() / len(blocks)) < 25
        for n in full_shard_counts
    )


def test_mixed_documents_match_planned_token_counts(spark, rows, taken):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows), "size", "row", "spans", "epoch", "document"
    )
    mixed_df = mix_documents(docs_df, SMALL_MIX)
    token_counts = Counter()
    assert mixed_df.columns == docs_df.columns
    for doc_id, source, text, *extra_values in collect_sorted(mixed_df):
        token_counts[doc_id] += len(text.split())
        assert text.split() == [
            word for word in rows[doc_id][2].split() if word in text.split()
        ]
        assert source == rows[doc_id][1] and set(extra_values) == {"theirs"}
    assert sort_rows(token_counts.items()) == collect_sorted(
        taken.filter("taken > 0"), "doc_id", "taken"
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (i, source, make_numbered_words(i, 100))
            for i, source in enumerate(["it's", "other", None])
        ],
    )
    mix_plan = plan_mix(
        docs_df,
        MixOptions({"it's": 3, None: 1}, budget=1.0, max_epochs=1.25, block_size=8),
    )
    assert collect_sorted(
        count_sampled_tokens(mix_plan), "doc_id", "target", "taken"
    ) == [(0, 125.0, 125), (1, 0.0, 0), (2, 125.0, 125)]


def test_token_counts_for_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        (3, "b", "x\xa0y z"),
        (3, "b", "x\xa0y z"),
        (None, None, "p q r"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*rows, (3, "c", "w " * 300_000)]),
        "size",
        "taken",
        "target",
    )
    result_df = count_sampled_tokens(plan_mix(docs_df, queries.TRAINING_MIX)).cache()
    assert collect_sorted(result_df, "doc_id", "size") == sort_rows(
        [(1, 0), (2, 0), (3, 2), (None, 3), (3, 300_000)]
    )
    assert_meets_targets(result_df)
    assert collect_sorted(mix_documents(docs_df.limit(0), queries.TRAINING_MIX)) == []


def test_query_meets_targets_on_sample_data(spark, tables_root):
    assert_meets_targets(queries.source_mix(spark, f"{tables_root}/sf0.001"))
