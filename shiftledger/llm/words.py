"""Vectorised word tokenization and hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with evenly mixed bits: 2^64 divided by the golden ratio.
ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)


class EncodedTokens(NamedTuple):
    """Dictionary-encoded words or lines in text order, each with its source text index and index into `distinct`."""

    text_no: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> EncodedTokens:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return encode_tokens(pc.ascii_split_whitespace(texts))


def encode_tokens(token_lists: pa.ListArray) -> EncodedTokens:
    """Flatten and dictionary-encode per-text token lists, dropping empty strings."""
    tokens = token_lists.flatten()
    is_non_empty = pc.not_equal(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    return EncodedTokens(
        pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    hash_fn = xxhash.xxh3_64_intdigest
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (hash_fn(string, seed) for string in encoded), np.uint64, len(strings)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a one-to-one mapping from integers to pseudorandom 64-bit values."""
    mixed = values.astype(np.uint64) + ROLLING_BASE
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `numpy.unique` for hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
