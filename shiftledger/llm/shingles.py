"""Word shingle (n-gram) sets and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shiftledger.llm.batches import sizes_to_offsets
from shiftledger.llm.words import (
    ROLLING_BASE,
    hash_strings,
    splitmix64_mix,
    sorted_unique,
    split_words,
)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `n`-word shingles.

    A text with fewer than `n` words has one shingle; a blank text has none.
    """
    words = split_words(texts)
    word_hashes = hash_strings(words.distinct)[words.code]
    hashes = word_hashes.copy()
    for shift in range(1, n):
        rolling_hashes = hashes[:-shift] * ROLLING_BASE + word_hashes[shift:]
        np.copyto(
            hashes[:-shift],
            rolling_hashes,
            where=words.text_no[shift:] == words.text_no[:-shift],
        )
    hashes = splitmix64_mix(hashes)
    offsets = sizes_to_offsets(
        np.bincount(words.text_no, minlength=len(texts))
    ).tolist()
    return [
        sorted_unique(hashes[start:end][: max(end - start - n + 1, 1)])
        for start, end in zip(offsets, offsets[1:])
    ]


def min_hashes(
    sets: Sequence[np.ndarray], seeds: np.ndarray, dtype: type
) -> np.ndarray:
    """Compute one MinHash per non-empty set and seed. The collision probability equals the Jaccard similarity."""
    signatures = np.empty((len(seeds), len(sets)), dtype)
    if len(sets):
        members = np.concatenate(sets).astype(dtype)
        starts = sizes_to_offsets([len(shingles) for shingles in sets])[:-1]
        permuted = np.empty_like(members)
        for row, multiplier in zip(
            signatures, (splitmix64_mix(seeds) | 1).astype(dtype)
        ):
            np.minimum.reduceat(
                np.multiply(members, multiplier, out=permuted), starts, out=row
            )
    return signatures.T
