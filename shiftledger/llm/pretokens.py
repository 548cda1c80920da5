"""Vectorised pre-tokenization of text batches using the byte-level BPE split pattern."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from shiftledger.llm.batches import sizes_to_offsets

# The standard byte-level BPE split pattern, and the contraction suffixes it matches first.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def character_classes() -> np.ndarray:
    """Classify every code point using tiktoken's Unicode tables, which differ from Python's and Java's."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        matcher = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_code_points(bytes(matcher.encode_ordinary(all_chars)).decode())] = (
            char_class
        )
    return classes


def split_pretokens(texts: pa.Array, class_lookup: np.ndarray) -> pa.ListArray:
    """Return the matches of `SPLIT_PATTERN` in each text as UTF-8 bytes."""
    joined = "".join(texts.to_pylist())
    code_points = _code_points(joined + "\0\0")
    text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    classes = class_lookup[code_points]
    continues_text = np.ones(len(code_points), bool)
    continues_text[text_starts] = False

    is_start = ~continues_text
    is_start[1:] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & continues_text[1:]
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(suffix)):
            matches = matches[
                (code_points[matches + i] == suffix[i]) & continues_text[matches + i]
            ]
        is_start[matches + 1], is_start[matches + len(suffix)] = False, True

    starts = np.flatnonzero(is_start[: len(joined) + 1])
    encoded = np.frombuffer(f"{joined}\0".encode(), np.uint8)
    byte_starts = np.flatnonzero(encoded & 0xC0 != 0x80)[starts].astype(np.int32)
    buffers = [None, pa.py_buffer(byte_starts), pa.py_buffer(encoded)]
    pretokens = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), pretokens)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
