import random
import re
from collections import defaultdict

import pytest

from shiftledger.llm import queries
from shiftledger.llm.quality import QualityRules, drop_low_quality, measure_quality
from tests.llm.support import (
    generate_edge_case_texts,
    documents,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support.frames import sort_rows, collect_sorted


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def compute_expected_quality(text, rules=QualityRules()):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def find_repeated_ngram_positions(n):
        positions_by_ngram = defaultdict(list)
        for i in range(len(words) - n + 1):
            positions_by_ngram[tuple(words[i : i + n])].append(i)
        return [
            positions for positions in positions_by_ngram.values() if len(positions) > 1
        ]

    def get_covered_indices(starts, n):
        return {i for start in starts for i in range(start, start + n)}

    def compute_char_share(selected_words):
        return sum(map(len, selected_words)) / max(sum(map(len, words)), 1)

    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(
            get_covered_indices(
                [
                    start
                    for positions in find_repeated_ngram_positions(3)
                    for start in positions
                ],
                3,
            )
        ),
        "dup_line_share": compute_char_share(split_words(" ".join(duplicate_lines))),
    }
    for n in rules.max_top_share:
        metrics[f"top_{n}gram_share"] = max(
            (
                compute_char_share(words[i] for i in get_covered_indices(positions, n))
                for positions in find_repeated_ngram_positions(n)
            ),
            default=0,
        )
    for n in rules.max_duplicate_share:
        duplicate_starts = [
            start
            for positions in find_repeated_ngram_positions(n)
            for start in positions[1:]
        ]
        metrics[f"dup_{n}gram_share"] = compute_char_share(
            words[i] for i in get_covered_indices(duplicate_starts, n)
        )
    metrics["base_failed"] = len(words) < 50 or 100 * metrics[
        "n_repeat_words"
    ] > 50 * len(words)
    metrics["kept"] = not metrics["base_failed"] and all(
        metrics[name] <= limit for name, limit in rules.share_limits().items()
    )
    return metrics


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, rng.randint(1, 12)) for seed in range(25)] + [
        "#1 | <b>",
        "é😀",
        "",
        " \r",
    ]
    texts = [
        rng.choice(" \n").join(rng.choices(phrases, k=rng.randrange(16)))
        for _ in range(300)
    ]
    texts += [
        *generate_edge_case_texts(200),
        "a " * 70,
        "a b " * 40,
        "a b c",
        "a b c",
        "x\n\n\nx\n \n \nx\r\nx",
    ]
    rows = measure_quality(documents(spark, texts)).toArrow().to_pylist()
    assert len(rows) == len(texts) and {
        row["kept"] for row in rows if not row["base_failed"]
    } == {True, False}
    for row in rows:
        assert (row.pop("failed_rule") is None) == row["kept"]
        assert compute_expected_quality(texts[row.pop("doc_id")]) == pytest.approx(row)


def test_thresholds_are_inclusive_and_first_failed_rule_is_reported(spark):
    phrases = [generate_text(seed, 3) for seed in range(8)]
    half_repeated = " ".join(
        f"{phrase} {generate_text(100 + i, 3)}" for i, phrase in enumerate(phrases * 2)
    )
    passage = generate_text(1, 20)
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated.rpartition(" ")[0],
    ]
    texts += [
        f"{passage} {generate_text(2, 60)} {passage}",
        "\n".join(
            [generate_text(3, 60), *[generate_text(i, 1) * 5 for i in [4, 5] * 3]]
        ),
    ]
    failed_rules = collect_sorted(
        measure_quality(documents(spark, texts)), "doc_id", "failed_rule"
    )
    assert failed_rules == list(
        enumerate(
            [
                "min_words",
                None,
                None,
                "repeat_words",
                "dup_5gram_share",
                "dup_line_share",
            ]
        )
    )


def test_detects_repeated_ngram_at_end_of_long_text(spark):
    text = f"x y z {' '.join(map(str, range(400_000)))} x y z"
    metrics_df = measure_quality(documents(spark, [text]))
    assert collect_sorted(metrics_df, "n_words", "n_repeat_words", "kept") == [
        (400_006, 6, True)
    ]


def test_scores_and_filters_edge_case_rows_preserving_input_columns(spark):
    clean_text = generate_text(1, 60)
    rows = [(1, None), (2, ""), (3, clean_text), (3, clean_text), (None, clean_text)]
    docs_df = with_conflicting_columns(
        make_text_df(spark, rows), "kept", "row", "n_words", "a.b"
    )
    expected = [(i, 60 if text else 0, bool(text)) for i, text in rows]
    assert collect_sorted(
        measure_quality(docs_df), "doc_id", "n_words", "kept"
    ) == sort_rows(expected)
    assert drop_low_quality(docs_df).columns == docs_df.columns
    assert collect_sorted(drop_low_quality(docs_df)) == collect_sorted(
        docs_df.filter("text != ''")
    )
    assert collect_sorted(drop_low_quality(docs_df.limit(0))) == []


def test_keeps_documents_labelled_high_quality(spark, tables_root):
    sample_dir = f"{tables_root}/sf0.01"
    scored_df = queries.quality_rules(spark, sample_dir).join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    [(retention_rate,)] = collect_sorted(
        scored_df.filter("quality = 1 AND NOT base_failed"), "avg(int(kept))"
    )
    assert retention_rate > 0.99
