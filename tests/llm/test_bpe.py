import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftledger.llm import bpe, queries
from shiftledger.llm.pretokens import SPLIT_PATTERN, character_classes, split_pretokens
from tests.llm.support import (
    generate_edge_case_texts,
    documents,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support.frames import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def ranks():
    return queries.multilingual_ranks()


@pytest.fixture(scope="module")
def library_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def classes():
    return character_classes()


def test_split_pretokens_matches_regex(classes):
    texts = [text.replace("\U000323b0", "") for text in generate_edge_case_texts(5000)]
    expected = [
        [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert split_pretokens(pa.array(texts), classes).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_split_and_merge_match_tiktoken_for_any_text(
    classes, ranks, library_ids, texts
):
    for text, words in zip(
        texts, split_pretokens(pa.array(texts), classes).to_pylist(), strict=True
    ):
        assert [
            token for word in words for token in bpe.merge_word(word, ranks)
        ] == library_ids(text)


def test_multi_block_encoding_matches_tiktoken_and_round_trips(
    spark, ranks, library_ids
):
    texts = [
        *generate_edge_case_texts(400),
        generate_text(1, 400) * 400,
        "a" * 20_001,
        "the same words",
        "the same words",
    ]
    encoded_df = bpe.encode(documents(spark, texts), ranks, block_bytes=2000)
    expected = [(i, library_ids(text), text.encode()) for i, text in enumerate(texts)]
    assert collect_sorted(bpe.decode(encoded_df, ranks)) == sort_rows(expected)


def test_word_shared_across_blocks_is_merged_once(ranks, monkeypatch):
    merged_words = []
    monkeypatch.setattr(
        bpe, "merge_word", lambda word, _: merged_words.append(word) or [0]
    )
    word_lists = [
        zstandard.compress(words) for words in (b"one\xfftwo", b"two\xffthree")
    ]
    batches = [
        pa.record_batch({"block": [i], "bucket": [7], "words": [words]})
        for i, words in enumerate(word_lists)
    ]
    assert len(list(bpe._encode_distinct_words(batches, ranks))) == 2
    assert merged_words == [b"one", b"two", b"three"]


def test_encode_handles_null_empty_and_duplicate_rows(spark, ranks, library_ids):
    rows = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "no id")]
    docs_df = with_conflicting_columns(
        make_text_df(spark, rows), "ids", "block", "bucket"
    )
    expected = [(i, library_ids(text or ""), (text or "").encode()) for i, text in rows]
    assert collect_sorted(bpe.decode(bpe.encode(docs_df, ranks), ranks)) == sort_rows(
        expected
    )
    assert collect_sorted(bpe.encode(docs_df.filter("doc_id < 3"), ranks)) == [
        (1, []),
        (2, []),
    ]
    assert collect_sorted(bpe.decode(bpe.encode(docs_df.limit(0), ranks), ranks)) == []


def test_unknown_and_null_ids_decode_to_null(spark, ranks):
    rows = [(1, [ranks[b"a"], 99_999]), (2, [None]), (3, None), (4, [ranks[b"\xc3"]])]
    encoded_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, ids ARRAY<BIGINT>"), "id", "bytes"
    )
    assert collect_sorted(bpe.decode(encoded_df, ranks), "doc_id", "decoded") == [
        (1, None),
        (2, None),
        (3, b""),
        (4, b"\xc3"),
    ]


def test_positions_are_never_shuffled(spark, ranks, capsys):
    bpe.encode(documents(spark, ["a b", "b c"]), ranks).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 and "Bucketed: true" in plan


def test_round_trip_query_hashes_every_sample_document(spark, tables_root, library_ids):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = collect_sorted(
        queries.read_corpus_table(spark, f"{tables_root}/sf0.001"), "doc_id", "text"
    )
    expected = [
        (
            i,
            len(ids := library_ids(text)),
            hash_text(",".join(map(str, ids))),
            hash_text(text),
        )
        for i, text in docs
    ]
    assert collect_sorted(
        queries.bpe_round_trip(spark, f"{tables_root}/sf0.001")
    ) == sort_rows(expected)
