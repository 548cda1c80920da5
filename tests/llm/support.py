"""Synthetic texts and DataFrames for the corpus tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import make_df

# Text fragments on which tokenizers and splitters are most likely to disagree.
EDGE_CASE_FRAGMENTS = [
    *[
        "'",
        "s",
        "t",
        "r",
        "e",
        "l",
        "ll",
        "v",
        "m",
        "d",
        "S",
        "a",
        "the",
        "ing",
        "1",
        "2024",
        "!",
        "-",
        "=",
        ".",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\u2003",
        "\x1c",
        "\x85",
        "\0",
        "\ufeff",
    ],
    *[
        "é",
        "e\u0301",
        "ß",
        "日本",
        "مرحبا",
        "٣",
        "Ⅷ",
        "😀",
        "\U000323b0",
        "<|endoftext|>",
        "<|endof",
        "<",
    ],
]


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short, possibly empty, random strings from `EDGE_CASE_FRAGMENTS`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(count)
    ]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts from different seeds rarely share a word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(5, 9)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of `texts` with sequential IDs starting at 0."""
    return make_text_df(spark, enumerate(texts))


def make_text_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) rows."""
    return make_df(spark, rows, doc_id="BIGINT", text="STRING").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in names))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def mask_disclosing_terms(
    passage: str, entities: Iterable[str], corpus: Sequence[str]
) -> str:
    """Mask terms in `passage` that disclose any of `entities`, scoring every term-entity pair in an ASCII `corpus`."""

    def count_doc_frequencies(texts: Iterable[str]) -> Counter[str]:
        term_sets = (set(re.findall("[a-z]+", text.lower())) for text in texts)
        return Counter(
            form
            for terms in term_sets
            for form in terms | {f"{term[:3]}…" for term in terms}
        )

    doc_freq = count_doc_frequencies(corpus)
    disclosing_forms = set()
    for entity in entities:
        entity_docs = [text for text in corpus if entity in text]
        entity_prob = len(entity_docs) / len(corpus)
        for form, n_cooccurrences in count_doc_frequencies(entity_docs).items():
            smoothed_count = n_cooccurrences - 0.5 * (
                1 - n_cooccurrences / len(entity_docs)
            )
            if (
                math.log(smoothed_count / doc_freq[form] / entity_prob)
                >= -math.log(entity_prob) / 1.25 - 1e-9
            ):
                disclosing_forms.add(form)

    def mask_term(match: re.Match) -> str:
        term, generalized = match[0], f"{match[0][:3]}…"
        if term.lower() not in disclosing_forms:
            return term
        return (
            "[REDACTED]"
            if len(term) <= 3 or generalized.lower() in disclosing_forms
            else generalized
        )

    return re.sub("[A-Za-z]+", mask_term, passage)
