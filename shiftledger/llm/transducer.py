"""A byte-level BPE tokenizer implemented as a deterministic transducer that reads bytes and emits token counts.

The transducer composes two state machines: the *splitter* marks pre-token boundaries, and the *merger* counts the
tokens in each pre-token. The merger relies on the fact that a token sequence is the BPE encoding of its bytes if
and only if no merge applies across any two adjacent tokens (Berglund, Martens and van der Merwe, "Constructing a
BPE Tokenization DFA", 2024). A merger state is the set of partially matched candidate tokens, and a transition
emits the number of completed tokens common to all candidates.

The state space is finite but too large to enumerate. The vocabulary is therefore precompiled into tables that
define the transitions, and each transition is computed lazily and cached in a lookup table on first use.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from shiftledger.llm.pretokens import CONTRACTIONS

END_OF_TEXT = 0xFF  # This byte never occurs in valid UTF-8.
START = 0

_END = bytes([END_OF_TEXT])
_CUT, _SPECIAL = 256, 257
_SPLITTER_START = (None, b"", b"")
_MERGER_START = (None, 0, ())
_TABLE_BITS = 22


def compile_tokenizer(path: str) -> dict:
    """Compile a `tokenizers` JSON file into `Transducer` tables, whose size depends only on the vocabulary.

    Raises:
        ValueError: If the tokenizer is not plain byte-level BPE, since the token counts would be incorrect.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = {
        256 + i: byte for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        tuple(part.translate(unicode_to_byte).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return {
        "specials": [token["content"].encode() for token in config["added_tokens"]],
        **_merge_tables(merges),
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    specials = [token["content"] for token in added_tokens]
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any(
            map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            )
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ["single_word", "lstrip", "rstrip"]
        )
        or any(a != b and a in b for a in specials for b in specials)
    ):
        raise ValueError(
            "Only byte-level BPE with the standard split pattern and no further options can be compiled."
        )


def _merge_tables(merges: Sequence[tuple[bytes, bytes]]) -> dict:
    """Build the token trie, the right edge of each token's merge tree, and each merge's forbidden next tokens.

    Token ids are assigned in byte order, so a trie node covers a contiguous id range and a token set is a bitmask.
    """
    merge_by_token = {
        left + right: (rank, left, right) for rank, (left, right) in enumerate(merges)
    }
    tokens = sorted([*merge_by_token, *(bytes([byte]) for byte in range(256))])
    token_ids = {token: i for i, token in enumerate(tokens)}
    if len(merge_by_token) < len(merges) or any(
        len(part) > 1 and merge_by_token.get(part, [rank])[0] >= rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError(
            "Every token must come from exactly one merge of earlier tokens."
        )

    def iter_edge(token: bytes, side: int) -> Iterator[tuple[bytes, float]]:
        """Yield each subtoken along one side of a token's merge tree, with the rank of the merge that consumes it."""
        yield token, math.inf
        while token in merge_by_token:
            rank = merge_by_token[token][0]
            token = merge_by_token[token][side]
            yield token, rank

    tokens_by_left_edge = defaultdict(list)
    first_id = {}
    last_id = {}
    for i, token in enumerate(tokens):
        for part, parent_rank in iter_edge(token, 1):
            tokens_by_left_edge[part].append((parent_rank, i))
        for length in range(1, len(token) + 1):
            first_id.setdefault(token[:length], i)
            last_id[token[:length]] = i

    forbidden_masks = defaultdict(list)
    for rank, (left, right) in enumerate(merges):
        forbidden = sum(
            1 << (i - first_id[right])
            for parent_rank, i in tokens_by_left_edge[right]
            if rank <= parent_rank
        )
        forbidden_masks[token_ids[left] << 8 | right[0]].append(
            (rank, forbidden << (first_id[right] - first_id[right[:1]]))
        )

    node_ids = {prefix: i for i, prefix in enumerate([b"", *first_id])}
    trie = {}
    for prefix, start_id in first_id.items():
        shift = start_id - first_id.get(prefix[:-1], start_id)
        mask = (2 << (last_id[prefix] - start_id)) - 1
        trie[node_ids[prefix[:-1]] << 8 | prefix[-1]] = (
            node_ids[prefix],
            shift,
            mask,
            token_ids.get(prefix),
        )
    right_edges = [
        tuple(
            (token_ids[part], parent_rank) for part, parent_rank in iter_edge(token, 2)
        )
        for token in tokens
    ]
    return {"trie": trie, "right_edges": right_edges, "bars": dict(forbidden_masks)}


class _Splitter:
    """Streaming pre-tokenizer that inserts a boundary after each pre-token and maps each special token to one symbol.

    A state holds the character class of the current run, the pending characters that need lookahead to be assigned
    to a pre-token, and the buffered bytes of an incomplete character or special token.
    """

    def __init__(self, specials: Sequence[bytes]) -> None:
        self._specials = specials
        self._probe = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._transitions = {}

    def step(self, state: tuple, byte: int) -> tuple[tuple, list[int]]:
        if (cached := self._transitions.get((state, byte))) is not None:
            return cached
        run_class, pending, buffer = state
        buffer, output = buffer + bytes([byte]), []
        while buffer:
            width = (
                1
                if buffer[0] < 0xC0 or buffer[:1] == _END
                else 2 + (buffer[0] >= 0xE0) + (buffer[0] >= 0xF0)
            )
            if buffer in self._specials:
                (run_class, pending), buffer = (
                    self._read(run_class, pending, _END, output),
                    b"",
                )
                output.append(_SPECIAL)
            elif len(buffer) < width or any(
                special.startswith(buffer) for special in self._specials
            ):
                break
            else:
                (run_class, pending), buffer = (
                    self._read(run_class, pending, buffer[:width], output),
                    buffer[width:],
                )
        return self._transitions.setdefault(
            (state, byte), ((run_class, pending, buffer), output)
        )

    def _read(
        self, run_class: str | None, pending: bytes, char: bytes, output: list[int]
    ) -> tuple[str | None, bytes]:
        char_class = self._kind(char)
        if run_class == "space":
            if char_class in ("space", None):
                output += pending
            elif pending == b" ":
                output += [_CUT, *pending, *char]
                return char_class, b""
            else:
                output += [_CUT, *pending]
        elif pending:
            if pending + char in CONTRACTIONS:
                output += [*pending, *char, _CUT]
                return None, b""
            if any(
                contraction.startswith(pending + char) for contraction in CONTRACTIONS
            ):
                return None, pending + char
            output += [pending[0], _CUT, *pending[1:]] if pending[1:] else pending
            run_class = "letter" if pending[1:] else "other"
        if char_class != run_class:
            output.append(_CUT)
            if char == b"'":
                return None, char
        if char_class == "space":
            return char_class, char
        output += char if char_class else b""
        return char_class, b""

    def _kind(self, char: bytes) -> str | None:
        """Classify a character using the tokenizer library's Unicode tables, which differ from Python's."""
        if char == _END:
            return None
        examples = {"letter": "a", "number": "1", "other": "!"}
        text = char.decode(errors="replace")
        return next(
            (
                char_class
                for char_class, example in examples.items()
                if len(self._probe(example + text)) == 1
            ),
            "space",
        )


class _Merger:
    """State machine that counts the BPE tokens in the splitter's output.

    A state holds the token ending at the current position, the pending count to emit if the pre-token also ends
    there, and the partially matched candidates. Each candidate has a trie node, a bitmask of the tokens under that
    node that may follow the previous token, and the count of preceding tokens.
    """

    def __init__(self, tables: dict) -> None:
        self._trie = tables["trie"]
        self._right_edges = tables["right_edges"]
        self._bars = tables["bars"]

    def step(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        last_token, n_pending, candidates = state
        if symbol >= _CUT:
            return _MERGER_START, n_pending + (symbol == _SPECIAL)
        next_candidates = []
        for node, allowed, n_preceding in (
            *candidates,
            (0, ~self._barred(last_token, symbol), n_pending),
        ):
            if branch := self._trie.get(node << 8 | symbol):
                child, shift, mask, token = branch
                allowed = allowed >> shift & mask
                if token is not None and allowed & 1:
                    last_token, n_pending, allowed = token, n_preceding + 1, allowed - 1
                if allowed:
                    next_candidates.append((child, allowed, n_preceding))
        n_emitted = min(
            [n_pending, *[n_preceding for _, _, n_preceding in next_candidates]]
        )
        if n_emitted:
            next_candidates = [
                (node, allowed, n_preceding - n_emitted)
                for node, allowed, n_preceding in next_candidates
            ]
        return (last_token, n_pending - n_emitted, tuple(next_candidates)), n_emitted

    def _barred(self, last_token: int | None, byte: int) -> int:
        """Return a bitmask of tokens starting with `byte` that cannot follow `last_token` because a merge applies."""
        forbidden = 0
        for part, parent_rank in (
            () if last_token is None else self._right_edges[last_token]
        ):
            for rank, mask in self._bars.get(part << 8 | byte, ()):
                if rank >= parent_rank:
                    break
                forbidden |= mask
        return forbidden


class Transducer:
    """Composition of the splitter and merger, with integer state ids and a fixed-size transition cache."""

    def __init__(self, tables: dict) -> None:
        self._specials = tables["specials"]
        self._merger = _Merger(tables)
        self._states = [(_SPLITTER_START, _MERGER_START)]
        self.forget(START)

    @property
    def n_states(self) -> int:
        """Number of states currently cached."""
        return len(self._states)

    def forget(self, current_id: int) -> int:
        """Evict all states except `START` and the current state, and return the current state's new id."""
        start = self._states[START]
        current_state = self._states[current_id]
        self._splitter, self._states, self._numbers = (
            _Splitter(self._specials),
            [start],
            {start: START},
        )
        self._keys = np.full(1 << _TABLE_BITS, 0xFFFFFFFF, np.uint32)
        self._targets = np.zeros(1 << _TABLE_BITS, np.uint32)
        self._counts = np.zeros(1 << _TABLE_BITS, np.uint16)
        return self._number(current_state)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process the rows of `chunks` in lockstep from `states`. Return the final states and per-byte token counts."""
        states = states.astype(np.uint32)
        token_counts = np.empty(chunks.shape[::-1], np.uint16)
        for position, column in enumerate(np.ascontiguousarray(chunks.T)):
            keys = states << 8 | column
            slots = (keys * np.uint32(0x9E3779B1) >> (32 - _TABLE_BITS)).astype(np.intp)
            states = self._targets[slots]
            counts = self._counts[slots]
            if len(misses := np.flatnonzero(self._keys[slots] != keys)):
                new_keys, inverse = np.unique(keys[misses], return_inverse=True)
                states[misses], counts[misses] = np.array(
                    [self._transition(key) for key in new_keys.tolist()]
                )[inverse].T
                unique_slots, first_idx = np.unique(slots[misses], return_index=True)
                for table, values in [
                    (self._keys, keys),
                    (self._targets, states),
                    (self._counts, counts),
                ]:
                    table[unique_slots] = values[misses[first_idx]]
            token_counts[position] = counts
        return states, token_counts.T

    def _transition(self, key: int) -> tuple[int, int]:
        splitter_state, merger_state = self._states[key >> 8]
        splitter_state, symbols = self._splitter.step(splitter_state, key & 0xFF)
        total = 0
        for symbol in symbols:
            merger_state, n_emitted = self._merger.step(merger_state, symbol)
            total += n_emitted
        return self._number((splitter_state, merger_state)), total

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id
