"""Quality filters based on repetition coverage: the fraction of a text made up of repeated n-grams and lines.

The metrics and their default thresholds follow Rae et al., "Scaling Language Models" (2021), table A1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.batches import map_texts, sizes_to_offsets
from shiftledger.llm.words import (
    ROLLING_BASE,
    EncodedTokens,
    encode_tokens,
    splitmix64_mix,
    split_words,
)

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. A value exactly at a threshold passes.

    Attributes:
        min_words: Base rule: minimum word count.
        max_repeat_percent: Base rule: maximum percentage of words in trigrams that occur more than once.
        max_line_share: Maximum fraction of word characters in lines that duplicate an earlier line.
        max_top_share: For each n, maximum fraction of word characters covered by a single repeated n-gram.
        max_duplicate_share: For each n, maximum fraction of word characters in n-grams that duplicate an earlier one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.20
    max_top_share: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    max_duplicate_share: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def share_limits(self) -> dict[str, float]:
        """Return the threshold for each share metric, keyed by column name."""
        return {
            "dup_line_share": self.max_line_share,
            **{f"top_{n}gram_share": limit for n, limit in self.max_top_share.items()},
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.max_duplicate_share.items()
            },
        }


def measure_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), key: str = "doc_id"
) -> DataFrame:
    """Compute metrics and apply `rules` to each full `text`, without a shuffle. Words are split on ASCII whitespace.

    Returns:
        `key`; the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`; `base_failed`;
        `kept`; `failed_rule`, the first rule that the text fails; and the metrics in `rules.share_limits()`.

    Null or empty text has all metrics 0 and fails `min_words`. Duplicate rows and null keys are kept, empty input
    gives empty output, and other columns are ignored. Runs in O(n log n) in the text length.
    """
    columns = [f"{name} BIGINT" for name in _COUNT_COLUMNS] + [
        "base_failed BOOLEAN",
        "kept BOOLEAN",
        "failed_rule STRING",
    ]
    columns += [f"{name} DOUBLE" for name in rules.share_limits()]
    return map_texts(
        docs, lambda: partial(_evaluate_rules, rules=rules), ", ".join(columns), key
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `measure_quality`, with all columns unchanged and without a shuffle."""
    evaluated = measure_quality(
        docs.select(F.struct("*").alias("row"), "text"), rules, key="row"
    )
    return evaluated.filter("kept").select("row.*")


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> dict[str, object]:
    metrics = _measure_words(texts, rules) | _measure_lines(texts)
    limits = rules.share_limits()
    shares = {
        name: metrics[name] / np.maximum(metrics["word_chars"], 1) for name in limits
    }
    failures = {
        "min_words": metrics["n_words"] < rules.min_words,
        "repeat_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_percent * metrics["n_words"],
        **{name: shares[name] > limit for name, limit in limits.items()},
    }
    failure_matrix = np.stack(list(failures.values()))
    passed = ~failure_matrix.any(axis=0)
    return {
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        "base_failed": failures["min_words"] | failures["repeat_words"],
        "kept": passed,
        "failed_rule": pa.array(list(failures)).take(
            pa.array(failure_matrix.argmax(axis=0), mask=passed)
        ),
        **shares,
    }


def _measure_words(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """Compute word-level counts and the numerator of each n-gram share, in characters."""
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.code]
    symbol_counts = pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy()[
        words.code
    ]
    char_offsets = sizes_to_offsets(word_lengths)
    sum_by_text = partial(_sum_by, length=len(texts))
    metrics = {
        "n_words": sum_by_text(words.text_no),
        "word_chars": sum_by_text(words.text_no, word_lengths),
        "n_symbols": sum_by_text(words.text_no, symbol_counts),
    }
    max_n = max([REPEAT_WINDOW, *rules.max_top_share, *rules.max_duplicate_share])
    for n, starts, is_first in _repeated_ngrams(words, max_n):
        if n == REPEAT_WINDOW:
            begin, end = _trim_overlaps(np.sort(starts), n)
            metrics["n_repeat_words"] = sum_by_text(words.text_no[begin], end - begin)
        if n in rules.max_top_share:
            begin, end = _trim_overlaps(starts, n, restart=is_first)
            coverage = _sum_by(
                np.cumsum(is_first) - 1, char_offsets[end] - char_offsets[begin]
            )
            metrics[f"top_{n}gram_share"] = max_coverage = np.zeros(
                len(texts), np.int64
            )
            np.maximum.at(max_coverage, words.text_no[starts[is_first]], coverage)
        if n in rules.max_duplicate_share:
            begin, end = _trim_overlaps(np.sort(starts[~is_first]), n)
            metrics[f"dup_{n}gram_share"] = sum_by_text(
                words.text_no[begin], char_offsets[end] - char_offsets[begin]
            )
    return metrics


def _repeated_ngrams(
    words: EncodedTokens, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start positions of n-grams repeated within a text, and a mask of first occurrences.

    Occurrences are grouped by n-gram, in text order. The rolling hash is extended only from repeated (n-1)-grams,
    so larger values of n are cheap on typical prose.
    """
    word_hashes = splitmix64_mix(words.code)
    text_ids = np.append(words.text_no, -1)
    starts = np.arange(len(word_hashes))
    hashes = splitmix64_mix(~words.text_no)
    for n in range(1, max_n + 1):
        within_text = text_ids[starts + n - 1] == text_ids[starts]
        starts = starts[within_text]
        hashes = hashes[within_text] * ROLLING_BASE + word_hashes[starts + n - 1]
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        sorted_keys = np.sort(ngram_ids[repeated].astype(np.int64) << 32 | repeated)
        order = sorted_keys & 0xFFFFFFFF
        starts, hashes = starts[order], hashes[order]
        yield n, starts, np.diff(sorted_keys >> 32, prepend=-1) != 0


def _trim_overlaps(
    starts: np.ndarray, n: int, restart: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-word ranges at ascending `starts`, trimming overlap with the previous range except at `restart`."""
    ends = starts + n
    prev_ends = np.where(restart, 0, np.concatenate([[0], ends])[:-1])
    return np.maximum(starts, prev_ends), ends


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the non-blank lines that duplicate an earlier line in each text, and their word characters."""
    lines = encode_tokens(pc.split_pattern(texts, "\n"))
    sorted_keys = np.sort(lines.text_no << 32 | lines.code)
    duplicates = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    words = split_words(lines.distinct.take(duplicates & 0xFFFFFFFF))
    char_counts = _sum_by(
        words.text_no,
        pc.utf8_length(words.distinct).to_numpy()[words.code],
        len(duplicates),
    )
    return {
        "n_dup_lines": _sum_by(duplicates >> 32, char_counts > 0, len(texts)),
        "dup_line_share": _sum_by(duplicates >> 32, char_counts, len(texts)),
    }


def _sum_by(
    group: np.ndarray, values: np.ndarray | None = None, length: int = 0
) -> np.ndarray:
    return np.bincount(group, values, length).astype(np.int64)
