"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

from shiftledger.llm import queries
from shiftledger.llm.pii import DisclosureRules, find_personal_data, sanitize
from tests.llm.support import (
    documents,
    generate_text,
    make_text_df,
    with_conflicting_columns,
    mask_disclosing_terms,
)
from tests.support.frames import sort_rows, collect_sorted


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def apply_reference_masking(text):
    masked, last_end = "", 0
    for kind, start, end in sorted(
        find_reference_spans(text), key=lambda span: (span[1], -span[2], span[0])
    ):
        if end > last_end:
            masked = f"{masked}{text[last_end:start]}[{kind.upper()}]"
            last_end = end
    return masked + text[last_end:]


def test_entity_spans_and_masking_match_reference(spark):
    fragments = [
        "a@b.co",
        "x_y",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "10.0.0.1",
    ]
    fragments += ["😀", "é", "\n"]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "99999999999999999999",
        "\ufeff",
        "_",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)]
    # No term can carry twice an entity's information content, so only entities are masked.
    rows = (
        find_personal_data(documents(spark, texts), DisclosureRules(alpha=0.5))
        .toArrow()
        .to_pylist()
    )
    assert (
        len(rows) == len(texts)
        and len({span["kind"] for row in rows for span in row["spans"]}) == 4
    )
    for row in rows:
        assert [
            tuple(span.values())[:3] for span in row["spans"]
        ] == find_reference_spans(texts[row["doc_id"]])
        assert row["sanitized"] == apply_reference_masking(texts[row["doc_id"]])


def make_contact_pages():
    """Build texts where `Zyxwell` and `Marlowe` always co-occur with one email address and `Quay` usually does.

    The prefix `mar` also appears in unrelated words.
    """
    contacts = [
        f"Zyxwell Marlowe of Quay: zm@example.org {generate_text(i, 30)} 😀 ask MARLOWE"
        for i in range(3)
    ]
    filler_texts = [
        f"{generate_text(i, 10)} of the market, ask" for i in range(10, 200)
    ]
    return [
        *contacts,
        "Quay is a word too",
        *["Solitary Author: sa@example.org"] * 5,
        *filler_texts,
    ]


def test_generalises_or_redacts_disclosing_terms_and_preserves_other_text(spark):
    texts = make_contact_pages()
    bodies = [
        mask_disclosing_terms(generate_text(i, 30), ["zm@example.org"], texts)
        for i in range(3)
    ]
    expected = [
        f"[REDACTED] Mar… of [REDACTED]: [EMAIL] {body} 😀 ask MAR…" for body in bodies
    ]
    expected += [
        t.replace("Solitary Author: sa@example.org", "[REDACTED] [REDACTED]: [EMAIL]")
        for t in texts[3:]
    ]
    assert collect_sorted(sanitize(documents(spark, texts))) == sort_rows(
        enumerate(expected)
    )


def test_alpha_one_masks_only_fully_disclosing_terms(spark):
    row = (
        find_personal_data(
            documents(spark, make_contact_pages()), DisclosureRules(alpha=1)
        )
        .filter("doc_id = 0")
        .first()
    )
    text = make_contact_pages()[0]
    expected = [
        ("email", "zm@example.org"),
        ("term", "Zyxwell"),
        ("term", "Marlowe"),
        ("term", "MARLOWE"),
    ]
    assert [(span.kind, text[span.start : span.end]) for span in row.spans] == expected


def test_masks_name_regardless_of_distance_to_entity_or_intervening_text(spark):
    body = generate_text(0, 60)
    email_texts = [f"Zyxwell {body} {i} zm@example.org" for i in range(3)]
    card_texts = [f"4111 1111 1111 1111 exp 12/2{i} holder Quorvane" for i in range(3)]
    filler_texts = [f"{body} exp holder"] * 30
    expected = [f"[REDACTED] {body} {i} [EMAIL]" for i in range(3)]
    expected += [f"[CARD] exp 12/2{i} holder [REDACTED]" for i in range(3)]
    assert collect_sorted(
        sanitize(documents(spark, email_texts + card_texts + filler_texts))
    ) == sort_rows(enumerate(expected + filler_texts))


def test_masks_name_cooccurring_with_email_seen_once(spark):
    filler_texts = ["write to us at home"] * 9
    sanitized_df = sanitize(
        documents(spark, ["write to Zyxwell at zyxwell@example.org", *filler_texts])
    )
    assert collect_sorted(sanitized_df) == sort_rows(
        enumerate(["write to [REDACTED] at [EMAIL]", *filler_texts])
    )


def test_smoothing_preserves_term_cooccurring_once_with_frequent_email(spark):
    docs_df = documents(
        spark,
        ["Zyxwell desk@example.org", *["desk@example.org"] * 9, *["nothing"] * 10],
    )
    assert collect_sorted(sanitize(docs_df))[0] == (0, "Zyxwell [EMAIL]")
    assert collect_sorted(sanitize(docs_df, DisclosureRules(smoothing=0)))[0] == (
        0,
        "[REDACTED] [EMAIL]",
    )


def test_masked_terms_match_brute_force_pair_scoring(spark):
    rng = random.Random(1)
    words = generate_text(1, 1500).split()
    bodies = [
        " ".join(rng.choices(words, [1 / (1 + i) for i in range(1500)], k=40))
        for _ in range(300)
    ]
    addresses = [
        [f"<10.0.0.{int(250 ** rng.random())}>" for _ in range(rng.randrange(4))]
        for _ in bodies
    ]
    pages = rng.choices(list(zip(bodies, addresses)), k=400)
    texts = [body + "".join(ips) for body, ips in pages]
    expected = [
        mask_disclosing_terms(body, ips, texts) + "<[IP]>" * len(ips)
        for body, ips in pages
    ]
    assert collect_sorted(sanitize(documents(spark, texts))) == sort_rows(
        enumerate(expected)
    )


def test_entity_in_every_document_has_no_disclosing_terms(spark):
    texts = [
        f"Write to desk@example.org about {generate_text(seed, 3)}" for seed in range(4)
    ]
    assert set(
        collect_sorted(find_personal_data(documents(spark, texts)), "size(spans)")
    ) == {(1,)}


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "1-" * 100_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é 10.0.0.1 " * 20_000,
    ]
    actual = collect_sorted(
        find_personal_data(documents(spark, texts)),
        "doc_id",
        "size(spans)",
        "length(sanitized)",
    )
    assert actual == [
        (0, 0, 300_000),
        (1, 0, 200_000),
        (2, 0, 300_002),
        (3, 1, 7),
        (4, 40_000, 16 * 20_000),
    ]


def test_preserves_edge_case_rows_and_input_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.co"),
        (3, "a@b.co"),
        (3, "clean"),
        (None, "at 10.0.0.1"),
    ]
    docs_df = with_conflicting_columns(
        make_text_df(spark, rows), "spans", "row", "document", "mentions"
    )
    expected = [
        (
            i,
            text and apply_reference_masking(text).replace("at ", "[REDACTED] "),
            *["theirs"] * 4,
        )
        for i, text in rows
    ]
    assert collect_sorted(sanitize(docs_df)) == sort_rows(expected)
    assert collect_sorted(find_personal_data(docs_df.limit(0))) == []


def test_query_returns_entity_digest_for_every_sample_document(spark, tables_root):
    texts = dict(
        collect_sorted(
            queries.read_corpus_table(spark, f"{tables_root}/sf0.01"), "doc_id", "text"
        )
    )
    rows = collect_sorted(queries.personal_data(spark, f"{tables_root}/sf0.01"))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = find_reference_spans(texts[doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert re.fullmatch(rf"{serialized_spans}(,term:\d+:\d+)*", spans)
