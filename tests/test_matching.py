"""Test the joins that avoid all-pairs comparison against brute-force reference implementations."""

import random
import unicodedata
from functools import cache
from itertools import combinations, pairwise, product

import pytest

from shiftledger.functions.text import name_key
from shiftledger.operators.components import connected_components
from shiftledger.operators.fuzzy import candidate_pairs, join_within_two_edits
from shiftledger.operators.intervals import find_cross_location_overlaps
from tests.support.frames import make_df, collect_sorted


@cache
def edits(a, b, budget=2):
    """Return the Levenshtein distance if it is at most `budget`, otherwise some value greater than `budget`."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or budget == 0:
        return max(len(a), len(b))
    return 1 + min(
        edits(a[1:], b, budget - 1),
        edits(a, b[1:], budget - 1),
        edits(a[1:], b[1:], budget - 1),
    )


def test_fuzzy_join_finds_all_pairs_within_two_edits(spark):
    rng = random.Random(4)

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:position]
                + rng.choice(["", "a", "ç", "🛏"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    reference_names = {
        "".join(rng.choices("abç", k=length))
        for length in [*range(8), *range(44, 56), 200]
        for _ in range(3)
    }
    input_names = {
        add_typos(text) for text in sorted(reference_names) for _ in range(8)
    }
    left_df = make_df(
        spark, [("a", text) for text in input_names], tenant="STRING", name="STRING"
    )
    right_df = make_df(
        spark,
        [("a", text) for text in reference_names] + [("b", "a")],
        tenant="STRING",
        name="STRING",
    )
    expected = sorted(
        ("a", a, b, edits(a, b))
        for a in input_names
        for b in reference_names
        if edits(a, b) <= 2
    )
    assert (
        collect_sorted(join_within_two_edits(left_df, right_df, ["tenant"], "name"))
        == expected
    )


def test_fuzzy_join_finds_all_matches_among_long_similar_strings(spark):
    rng = random.Random(6)
    template = "maria aparecida {} de oliveira albuquerque dos santos {} e silva"

    def make_variant():
        text = template.format(
            *("".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(2))
        )
        position = rng.randrange(4 * len(text))
        return text[:position] + text[position + 1 :]

    input_names, reference_names = (
        {make_variant() for _ in range(250)} for _ in range(2)
    )
    left_df, right_df = (
        make_df(spark, product("a", names), tenant="STRING", name="STRING")
        for names in (input_names, reference_names)
    )
    expected = sorted(
        ("a", a, b, edits(a, b))
        for a in input_names
        for b in reference_names
        if edits(a, b) <= 2
    )
    assert (
        collect_sorted(join_within_two_edits(left_df, right_df, ["tenant"], "name"))
        == expected
    )


def test_long_shared_prefix_does_not_cause_all_pairs_comparison(spark):
    def make_names_df(salt):
        name_expr = f"repeat('maria ', 9) || left(md5(id || '{salt}'), 9) AS name"
        return spark.range(10_000).selectExpr("'a' AS tenant", name_expr)

    assert (
        candidate_pairs(
            make_names_df("left"), make_names_df("right"), ["tenant"], "name"
        ).count()
        < 10_000
    )


def test_name_keys_ignore_case_accents_and_spacing(spark):
    spellings = [
        "João Conceição",
        " JOAO\xa0\tCONCEIÇÃO\n",
        unicodedata.normalize("NFD", "joão  conceição"),
    ]
    keys = collect_sorted(
        make_df(spark, zip([*spellings, None, " "]), name="STRING"), name_key("name")
    )
    assert keys == [("",)] * 2 + [("joao conceicao",)] * 3


def test_cross_location_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    starts = [rng.randrange(-600, 1800, 30) for _ in range(120)]
    rows = [
        (
            rng.choice("xy"),
            rng.choice("AAAB"),
            n,
            start,
            start + rng.choice([0, 1, 30, 240, 1439]),
        )
        for n, start in enumerate(starts)
    ]
    expected = [
        (left[0], left[2], right[2], max(left[3], right[3]), min(left[4], right[4]))
        for left, right in combinations(rows, 2)
        if left[0] == right[0]
        and left[1] != right[1]
        and max(left[3], right[3]) < min(left[4], right[4])
    ]
    intervals_df = make_df(
        spark,
        rows,
        who="STRING",
        ward="STRING",
        n="INT",
        start_min="BIGINT",
        end_min="BIGINT",
    )
    assert collect_sorted(
        find_cross_location_overlaps(intervals_df, ["who"], "ward", "n")
    ) == sorted(expected)


@pytest.mark.parametrize("max_links_per_task", [20, 1000])
def test_connected_components_handles_long_chains(spark, max_links_per_task):
    chain = [f"c{n:03d}" for n in range(150)]
    star = [f"s{n:03d}" for n in range(40)]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        ("q", "p"),
        ("p", "q"),
    ]
    groups = [chain, star, ["p", "q"], ["alone"]]
    components_df = connected_components(
        make_df(spark, [(node,) for group in groups for node in group], id="STRING"),
        make_df(
            spark,
            [("north", *edge) for edge in edges],
            company_id="STRING",
            a="STRING",
            b="STRING",
        ),
        "id",
        max_links_per_task,
    )
    assert collect_sorted(components_df) == sorted(
        (node, group[0], len(group)) for group in groups for node in group
    )
