"""Exact token counts from a finite-state transducer, without materialising the tokens.

Each task concatenates its texts into one byte stream and splits it into fixed-size chunks, ignoring text and token
boundaries. All chunks are processed in parallel. Each produces a *state map* from possible entry states to the exit
state and the number of tokens emitted. Maps compose associatively, so a parallel prefix scan finds every chunk's
actual entry state and the token count before it (Mytkowicz, Musuvathi and Schulte, ASPLOS 2014).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shiftledger.llm.batches import BATCH_BYTES, map_texts
from shiftledger.llm.transducer import END_OF_TEXT, START, Transducer, compile_tokenizer

_WARMUP_BYTES = 24


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 128,
    max_states: int = 250_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each full `text`, without a shuffle.

    Counts match the `tokenizers` library without added tokens; a special token string in a text counts as one token.

    Args:
        tokenizer_path: Path to a byte-level BPE tokenizer in that library's JSON format. Read on the driver.
        chunk_bytes: Chunk size in bytes. Affects performance only.
        max_states: State cache limit, to bound memory. A task that exceeds it clears the cache before processing
            its next megabyte.

    Null text is treated as empty: 0 bytes and 0 tokens. Texts and words may be of any length. Duplicate rows and
    null ids are kept, empty input gives empty output, and other columns are ignored.
    """
    tables = docs.sparkSession.sparkContext.broadcast(compile_tokenizer(tokenizer_path))
    return map_texts(
        docs,
        lambda: TokenCounter(Transducer(tables.value), chunk_bytes, max_states),
        "n_bytes BIGINT, n_tokens BIGINT",
    )


def scan_state_maps(
    targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the chunks' state maps with an inclusive Hillis-Steele prefix scan, in O(log n) steps.

    From entry state index s, chunk c emits `counts[c, s]` tokens and enters the next chunk at `targets[c, s]`.
    Row c of the result is the composed map for chunks 0 through c.
    """
    targets = targets.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(targets):
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], targets[:-stride], axis=1
        )
        targets[stride:] = np.take_along_axis(
            targets[stride:], targets[:-stride], axis=1
        )
        stride *= 2
    return targets, counts


class TokenCounter:
    """Counts bytes and tokens per text, reusing one transducer across batches."""

    def __init__(
        self, transducer: Transducer, chunk_bytes: int, max_states: int
    ) -> None:
        self._machine = transducer
        self._chunk_bytes = chunk_bytes
        self._max_states = max_states

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        delimiter = bytes([END_OF_TEXT])
        stream = delimiter.join(texts.cast(pa.large_binary()).to_pylist())
        stream += delimiter * (self._chunk_bytes - len(stream) % self._chunk_bytes)
        chunks = np.frombuffer(stream, np.uint8).reshape(-1, self._chunk_bytes)

        state, total, cumulative_counts = START, 0, []
        for window in np.array_split(chunks, max(1, round(len(stream) / BATCH_BYTES))):
            if self._machine.n_states > self._max_states:
                state = self._machine.forget(state)
            state, emitted, token_offsets = self._read(window, state)
            rows, columns = np.nonzero(window == END_OF_TEXT)
            unique_rows, row_inverse = np.unique(rows, return_inverse=True)
            counts_in_chunk = emitted[unique_rows].cumsum(axis=1, dtype=np.int64)[
                row_inverse, columns
            ]
            cumulative_counts.append(total + token_offsets[rows] + counts_in_chunk)
            total += token_offsets[-1]
        return {
            "n_bytes": pc.binary_length(texts).to_numpy().astype(np.int64),
            "n_tokens": np.diff(
                np.concatenate(cumulative_counts)[: len(texts)], prepend=0
            ),
        }

    def _read(
        self, chunks: np.ndarray, state: int
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the final state, tokens emitted per byte, and running totals before each chunk and after the last."""
        entries, exits, emitted = self._state_maps(chunks, state)
        order = np.argsort(entries)
        entries, exits = entries[order], exits[order]
        chunk_idx = entries >> 32
        entry_offsets = np.searchsorted(chunk_idx, np.arange(len(chunks) + 1))
        entry_idx = np.arange(len(entries)) - entry_offsets[chunk_idx]

        targets, counts = np.zeros((2, len(chunks), entry_idx.max() + 1), np.int64)
        targets[chunk_idx, entry_idx] = (
            np.searchsorted(entries, exits) - entry_offsets[chunk_idx + 1]
        )
        counts[chunk_idx, entry_idx] = emitted.sum(axis=1)[order]
        targets, counts = scan_state_maps(targets, counts)

        actual_path = entry_offsets[:-1] + np.concatenate([[0], targets[:-1, 0]])
        return (
            int(exits[actual_path[-1]] & 0xFFFFFFFF),
            emitted[order[actual_path]],
            np.concatenate([[0], counts[:, 0]]),
        )

    def _state_maps(self, chunks: np.ndarray, state: int) -> tuple[np.ndarray, ...]:
        """Run each chunk from every possible entry state. States are packed as `chunk_idx << 32 | state`.

        The transducer converges quickly from any start state, so a warm-up over the bytes preceding a chunk almost
        always predicts its only entry state. If a chunk exits in an unpredicted state, e.g. in a long run of one
        letter, that state is added for all chunks with the same warm-up bytes. This repeats until every exit state
        is an entry state of the next chunk.
        """
        warmups = chunks[:-1, -_WARMUP_BYTES:]
        predicted_states, _ = self._machine.run(np.full(len(warmups), START), warmups)
        entries = visited = np.arange(len(chunks)) << 32 | np.concatenate(
            [[state], predicted_states]
        )
        results = []
        while len(entries):
            chunk_idx = entries >> 32
            exit_states, emitted = self._machine.run(
                entries & 0xFFFFFFFF, chunks[chunk_idx]
            )
            exits = (chunk_idx + 1) << 32 | exit_states
            results.append((entries, exits, emitted))
            unmatched_exits = np.setdiff1d(
                exits[chunk_idx + 1 < len(chunks)], visited
            ).tolist()
            candidate_entries = [
                (
                    np.flatnonzero(
                        (warmups == np.frombuffer(warmup, np.uint8)).all(axis=1)
                    )
                    + 1
                )
                << 32
                | new_state
                for warmup, new_state in {
                    (warmups[(key >> 32) - 1].tobytes(), key & 0xFFFFFFFF)
                    for key in unmatched_exits
                }
            ]
            entries = (
                np.setdiff1d(np.concatenate(candidate_entries), visited)
                if candidate_entries
                else visited[:0]
            )
            visited = np.concatenate([visited, entries])
        return tuple(map(np.concatenate, zip(*results)))
