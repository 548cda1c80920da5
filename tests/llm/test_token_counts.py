import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftledger.llm import queries
from shiftledger.llm.token_counts import TokenCounter, count_tokens, scan_state_maps
from shiftledger.llm.transducer import Transducer, compile_tokenizer
from tests.llm.support import (
    generate_edge_case_texts,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support.frames import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def machine(path):
    return Transducer(compile_tokenizer(path))


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def run_token_counter(transducer, texts, chunk_bytes=128, max_states=10**6):
    return TokenCounter(transducer, chunk_bytes, max_states)(pa.array(texts))[
        "n_tokens"
    ].tolist()


@pytest.mark.parametrize("chunk_bytes", [7, 32, 128])
def test_counts_match_library_regardless_of_chunk_boundaries(
    machine, library_counts, chunk_bytes
):
    texts = generate_edge_case_texts(1500, seed=chunk_bytes)
    assert run_token_counter(machine, texts, chunk_bytes) == library_counts(texts)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text(), min_size=1))
def test_counts_match_library_for_arbitrary_text(machine, library_counts, texts):
    assert run_token_counter(machine, texts) == library_counts(texts)


def test_counts_match_library_for_concatenated_vocabulary_tokens(
    machine, library_counts, path
):
    tokens = Tokenizer.from_file(path).decode_batch(
        [[token_id] for token_id in range(0, 50_256, 3)]
    )
    texts = [a + b.lstrip() for a, b in zip(tokens, reversed(tokens))]
    assert run_token_counter(machine, texts) == library_counts(texts)


def test_counts_match_library_for_long_runs_sensitive_to_start_offset(
    machine, library_counts
):
    texts = [
        "b" + "a" * 200_003,
        "x" + "-" * 90_001,
        " " * 5000 + "x",
        "ab" * 30_001,
        "1" + "0" * 9999,
    ]
    assert run_token_counter(machine, texts) == library_counts(texts)


def test_counts_match_library_when_state_cache_resets_between_windows(
    machine, library_counts
):
    texts = ["short", (generate_text(1, 300) + " 日本語") * 1200, "after"]
    assert run_token_counter(machine, texts, max_states=0) == library_counts(texts)


def test_prefix_scan_matches_sequential_state_map_composition():
    rng = np.random.default_rng(0)
    targets = rng.integers(5, size=(37, 5))
    emitted_counts = rng.integers(9, size=(37, 5))
    scanned_targets, scanned_counts = scan_state_maps(targets, emitted_counts)
    states, totals = np.arange(5), np.zeros(5, int)
    for chunk in range(37):
        states, totals = targets[chunk, states], totals + emitted_counts[chunk, states]
        assert (scanned_targets[chunk] == states).all() and (
            scanned_counts[chunk] == totals
        ).all()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        compile_tokenizer(queries.tokenizer_file("word_bpe_49k.json"))


def test_unreachable_tokens_are_not_counted(path, tmp_path):
    config = json.loads(Tokenizer.from_file(path).to_str())
    byte_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    config["model"]["vocab"] = {
        token: i for i, token in enumerate([*byte_tokens, "bc", "ab", "abc", "abcd"])
    }
    config["model"]["merges"], config["added_tokens"] = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["abc", "d"],
    ], []
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    assert run_token_counter(
        Transducer(compile_tokenizer(str(tmp_path / "tiny.json"))),
        ["ab", "abc", "abcd"],
    ) == [1, 2, 3]


def test_counts_tokens_for_edge_case_rows(spark, path):
    rows = [
        (1, None),
        (2, ""),
        (3, "a<|endoftext|>é"),
        (3, "a<|endoftext|>é"),
        (None, "Hello world"),
    ]
    docs_df = with_conflicting_columns(make_text_df(spark, rows), "n_tokens", "n_bytes")
    expected = [(1, 0, 0), (2, 0, 0), (3, 16, 3), (3, 16, 3), (None, 11, 2)]
    assert collect_sorted(count_tokens(docs_df, path)) == sort_rows(expected)
    assert collect_sorted(count_tokens(docs_df.limit(0), path)) == []


def test_query_counts_tokens_for_every_sample_document(
    spark, tables_root, library_counts
):
    doc_ids, texts = zip(
        *collect_sorted(
            queries.read_corpus_table(spark, f"{tables_root}/sf0.01"), "doc_id", "text"
        )
    )
    expected = [
        (i, len(text.encode()), n, n > 1024)
        for i, text, n in zip(doc_ids, texts, library_counts(texts))
    ]
    assert collect_sorted(
        queries.token_counts(spark, f"{tables_root}/sf0.01")
    ) == sort_rows(expected)
