"""Byte-level BPE that encodes each distinct word of a corpus only once.

1. Texts are split into pre-tokens, here called words. One row per occurrence would be several times the size of
   the corpus, so each *block* of documents is dictionary-encoded: it stores its distinct words and the index of
   the word at each position.
2. The distinct words are shuffled by hash bucket, so equal words from all blocks are colocated and encoded once.
   Even the most frequent word is sent only once per block, which avoids skew.
3. The token ids are joined back to their blocks and reassembled in document order.

Decoding joins the ids to a lookup table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.batches import (
    BATCH_BYTES,
    equal_value_ranges,
    size_balanced_ranges,
    sizes_to_offsets,
    split_batches_by_bytes,
    normalize_text_column,
)
from shiftledger.llm.pretokens import character_classes, split_pretokens
from shiftledger.llm.words import hash_strings
from shiftledger.scratch import materialize_bucketed, get_shuffle_partitions

Ranks = Mapping[bytes, int]

_BUCKETS_PER_PARTITION = 4
_WORDS_PER_BATCH = 200_000
_SEPARATOR = b"\xff"  # This byte never occurs in valid UTF-8.


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file into a mapping of token bytes to rank. A token's rank is also its id."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode(docs_df: DataFrame, ranks: Ranks, block_bytes: int = 8 << 20) -> DataFrame:
    """Return `doc_id` and tiktoken-compatible `ids` for each full `text`. Special tokens are treated as plain text.

    Args:
        ranks: The vocabulary, which must contain all 256 single bytes.
        block_bytes: Approximate text size per block. A task holds one block at a time; longer texts are never split.

    Null or empty text produces no ids. Duplicate rows and null document ids are preserved, empty input returns no
    rows, and other columns are ignored. Blocks are materialised to shared storage so that task retries read the
    same blocks, and are bucketed so that their positions are never shuffled.
    """
    spark = docs_df.sparkSession
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    ranks_bc = spark.sparkContext.broadcast(dict(ranks))
    char_classes_bc = spark.sparkContext.broadcast(character_classes())
    id_type = docs_df.select("doc_id").dtypes[0][1]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _explode_blocks(batches, char_classes_bc.value, block_bytes, n_buckets)

    def encode_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_distinct_words(batches, ranks_bc.value)

    pretokenized_df = docs_df.select("doc_id", normalize_text_column()).mapInArrow(
        build_blocks,
        f"doc_ids ARRAY<{id_type}>, n_words BINARY, positions BINARY, lists ARRAY<STRUCT<bucket BIGINT, words BINARY>>",
    )
    blocks_df = materialize_bucketed(
        pretokenized_df.withColumn("block", F.monotonically_increasing_id()), "block"
    )
    encoded_words_df = (
        blocks_df.selectExpr("block", "inline(lists)")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            encode_buckets, "block BIGINT, bucket BIGINT, n_ids BINARY, ids BINARY"
        )
        .groupBy("block")
        .agg(F.expr("sort_array(collect_list(struct(bucket, n_ids, ids))) AS encoded"))
    )
    joined_df = blocks_df.drop("lists").join(
        encoded_words_df.hint("merge"), "block", "left"
    )
    return joined_df.mapInArrow(_reassemble_blocks, f"doc_id {id_type}, ids ARRAY<INT>")


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Return `doc_id`, `ids` and the `decoded` bytes for each row, without a shuffle.

    The token lookup table has one row per vocabulary entry and is broadcast. Null `ids` are treated as empty. If any
    id is null or unknown, `decoded` is null. Duplicate rows and null document ids are preserved.
    """
    vocab = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks.keys(), pa.binary()),
        }
    )
    vocab_df = F.broadcast(encoded_df.sparkSession.createDataFrame(vocab))
    tokens_df = encoded_df.selectExpr(
        "doc_id", "posexplode_outer(CAST(ids AS ARRAY<INT>)) AS (position, id)"
    )
    schema = f"doc_id {tokens_df.dtypes[0][1]}, ids ARRAY<INT>, decoded BINARY"
    return tokens_df.join(vocab_df, "id", "left").mapInArrow(
        _concatenate_document_tokens, schema
    )


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
    if word in ranks:
        return [ranks[word]]
    n_bytes, get_rank = len(word), ranks.get
    token_end = list(range(1, n_bytes + 1))
    prev_start = list(range(-1, n_bytes))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(n_bytes - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, None, start
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < n_bytes
            and (rank := get_rank(word[start : token_end[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, end, token_end[end]))
    return [ranks[word[start:end]] for start, end in enumerate(token_end) if end]


def _explode_blocks(
    batches: Iterable[pa.RecordBatch],
    char_classes: np.ndarray,
    block_bytes: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    doc_ids, words, buffered_bytes = [], [], 0
    for batch in split_batches_by_bytes(batches, min(block_bytes, BATCH_BYTES)):
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        words.append(split_pretokens(batch["text"], char_classes))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _build_block(doc_ids, words, n_buckets)
            doc_ids, words, buffered_bytes = [], [], 0
    if doc_ids:
        yield _build_block(doc_ids, words, n_buckets)


def _build_block(
    doc_ids: list[pa.Array], words: list[pa.ListArray], n_buckets: int
) -> pa.RecordBatch:
    """Build one block row: a dictionary of distinct words sorted by bucket, and each position's index into it."""
    dict_encoded = (
        pa.chunked_array([chunk.flatten() for chunk in words])
        .dictionary_encode()
        .combine_chunks()
    )
    n_words = np.concatenate([chunk.value_lengths() for chunk in words])
    buckets = (hash_strings(dict_encoded.dictionary) % n_buckets).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    buckets, distinct_words = buckets[order], dict_encoded.dictionary.take(
        order
    ).to_numpy(zero_copy_only=False)
    word_lists = [
        (buckets[start], zstandard.compress(_SEPARATOR.join(distinct_words[start:end])))
        for start, end in equal_value_ranges(buckets)
    ]
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(n_words)], pa.concat_arrays(doc_ids)
            ),
            "n_words": [_compress_ints(n_words)],
            "positions": [
                _compress_ints(
                    np.argsort(order).astype(np.int32)[dict_encoded.indices.to_numpy()]
                )
            ],
            "lists": pa.array(
                [word_lists],
                pa.list_(pa.struct({"bucket": pa.int64(), "words": pa.binary()})),
            ),
        }
    )


def _encode_distinct_words(
    batches: Iterable[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    """Encode word lists, sorted by bucket, as token ids. Only one bucket's distinct words are cached at a time."""
    current_bucket, cache = None, {}
    for batch in batches:
        n_ids, ids = [], []
        for bucket, compressed_words in zip(
            batch["bucket"].to_pylist(), batch["words"]
        ):
            if bucket != current_bucket:
                current_bucket, cache = bucket, {}
            words = zstandard.decompress(compressed_words.as_py()).split(_SEPARATOR)
            cache.update(
                {word: merge_word(word, ranks) for word in words if word not in cache}
            )
            encoded = pa.array([cache[word] for word in words], pa.list_(pa.int32()))
            n_ids.append(_compress_ints(encoded.value_lengths().to_numpy()))
            ids.append(_compress_ints(encoded.flatten().to_numpy()))
        yield pa.record_batch(
            {
                "block": batch["block"],
                "bucket": batch["bucket"],
                "n_ids": n_ids,
                "ids": ids,
            }
        )


def _reassemble_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            pa.default_memory_pool().release_unused()
            parts = block["encoded"].as_py() or [
                {"n_ids": _compress_ints([]), "ids": _compress_ints([])}
            ]
            n_ids, ids = (
                np.concatenate([_decompress_ints(part[name]) for part in parts])
                for name in ("n_ids", "ids")
            )
            ids_by_word = pa.ListArray.from_arrays(sizes_to_offsets(n_ids), ids)
            n_words = _decompress_ints(block["n_words"].as_py())
            word_indices = _decompress_ints(block["positions"].as_py())
            word_offsets = sizes_to_offsets(n_words)
            for start, end in size_balanced_ranges(n_words, _WORDS_PER_BATCH):
                ordered_ids = ids_by_word.take(
                    word_indices[word_offsets[start] : word_offsets[end]]
                )
                id_offsets = ordered_ids.offsets.take(
                    word_offsets[start : end + 1] - word_offsets[start]
                )
                doc_ids = block["doc_ids"].values[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "ids": pa.ListArray.from_arrays(id_offsets, ordered_ids.values),
                    }
                )


def _concatenate_document_tokens(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reassemble token rows into documents. Relies on the broadcast join keeping them adjacent and in order."""
    # This task uses two Python workers, and both may still hold memory allocated while processing the blocks.
    pa.default_memory_pool().release_unused()
    pending, n_pending = [], 0
    for batch in batches:
        n_pending += len(batch)
        if n_pending >= _WORDS_PER_BATCH and len(doc_starts := _document_starts(batch)):
            if doc_starts[-1] or pending:
                yield _build_document_batch(
                    pa.concat_batches([*pending, batch.slice(0, doc_starts[-1])])
                )
            pending = []
            n_pending = 0
            batch = batch.slice(doc_starts[-1])
        pending.append(batch)
    if pending:
        yield _build_document_batch(pa.concat_batches(pending))


def _document_starts(tokens: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(tokens["position"].fill_null(0).to_numpy() == 0)


def _build_document_batch(tokens: pa.RecordBatch) -> pa.RecordBatch:
    doc_starts = _document_starts(tokens)
    is_token = tokens["position"].is_valid()
    offsets = sizes_to_offsets(is_token.to_numpy(zero_copy_only=False))[
        np.append(doc_starts, len(tokens))
    ]
    doc_ids = tokens["doc_id"].take(doc_starts)
    tokens = tokens.filter(is_token)
    if not np.array_equal(
        tokens["position"],
        np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets)),
    ):
        raise RuntimeError(
            "The join with the token table changed the order of the tokens."
        )
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens["bytes"]),
        pa.scalar(b"", tokens["bytes"].type),
    )
    ids = pa.ListArray.from_arrays(offsets, tokens["id"])
    return pa.record_batch({"doc_id": doc_ids, "ids": ids, "decoded": decoded})


def _compress_ints(values: Iterable[int]) -> bytes:
    """Compress integers with a byte shuffle followed by Zstandard. Spark's own codec barely compresses them."""
    return zstandard.compress(
        np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<i4")
    )
