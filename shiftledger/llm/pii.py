"""Finding and masking personal data and the terms that give it away, with built-in functions only.

Patterns find the *protected entities*: email addresses, IP addresses, card numbers and phone numbers. Masking them
is not enough if the rest of a text lets a reader look them up, as a rare surname beside an address does. Following
Sánchez and Batet ("C-sanitized", JASIST 2016), a term t discloses an entity c if

    PMI(c; t) = log(p(c, t) / (p(c) p(t)))  >=  IC(c) / alpha,  where IC(c) = -log p(c).

Probabilities are shares of all documents: those with the entity, with the term, and with both, however far apart.
Every pair is scored, even one that is seen once; `DisclosureRules` says how small counts are smoothed.
In a document that mentions the entity, every occurrence of such a term is generalised to its first letters, or
removed if those disclose as much. A document without protected entities is never changed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.sql import (
    with_columns,
    with_columns_once,
    literal,
    named_columns,
)
from shiftledger.llm.spans import (
    let,
    find_match_spans,
    replace_spans,
    drop_covered_spans,
)
from shiftledger.operators.lookup import join_lookup
from shiftledger.scratch import materialize, working_tables


class _EntityDetector(NamedTuple):
    """A pattern, a cheap test that every text with a match passes, and the check and normal form of match `m`."""

    pattern: str
    may_occur: str
    is_valid: str
    entity: str


_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_LUHN_TERMS = (
    "transform(regexp_extract_all(reverse(m.value), '[0-9]', 0), "
    "(digit, i) -> if(i % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit >= '5')))"
)
_DETECTORS = {
    # Quantifiers are possessive and matches start only where a run does. That finds the same matches as the plain
    # patterns, but in linear time and without recursion.
    "email": _EntityDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        "true",
        "lower(m.value)",
    ),
    "ip": _EntityDetector(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "has_number",
        "forall(split(m.value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
        "m.value",
    ),
    "card": _EntityDetector(
        r"[0-9](?:[\x20-]?[0-9])++",
        "has_number",
        f"length({_DIGITS}) BETWEEN 13 AND 19 AND aggregate({_LUHN_TERMS}, 0, (total, n) -> total + n) % 10 = 0",
        _DIGITS,
    ),
    "phone": _EntityDetector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "contains(text, '+')",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
        _DIGITS,
    ),
}
ENTITY_KINDS = tuple(_DETECTORS)

_LONG_NUMBER = r"[0-9][\x20().0-9-]{6}"
_TERM = r"[\p{L}\p{M}]++"
_TEXT = "coalesce(make_valid_utf8(text), '')"


@dataclass(frozen=True)
class DisclosureRules:
    """When a term counts as disclosing an entity.

    Attributes:
        alpha: A term may carry less than 1 / alpha of an entity's information. At 1, only terms that never occur
            without it are masked.
        smoothing: The part of one document, from 0 to 1, that is taken off the count of those with both, times the
            share of the entity's documents that lack the term. One chance meeting with a common entity thus weighs
            less, while a term that is in all of an entity's documents, even a single one, keeps its full count.
        prefix: The letters that a generalised term keeps.
    """

    alpha: float = 1.25
    smoothing: float = 0.5
    prefix: int = 3


def find_personal_data(
    docs: DataFrame, rules: DisclosureRules = DisclosureRules()
) -> DataFrame:
    """`doc_id`, the `spans` to mask in the whole `text`, and the `sanitized` text.

    A span has `kind`, `start`, `end` and `replacement`. They are ordered by kind, the `ENTITY_KINDS` and then
    `term`, and then by start. Spans of different kinds may overlap, but a term wholly inside an entity has none.

    A null text counts as empty. A term exactly on the threshold is masked. Repeated rows and null ids each give a
    row, an empty table gives none, and other columns are ignored. A text of any length is searched whole.
    """
    found = _add_spans(docs.selectExpr("doc_id", f"{_TEXT} AS text"), rules)
    return found.selectExpr(
        "doc_id", "spans", f"{replace_spans('text', 'spans')} AS sanitized"
    )


def sanitize(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """All rows and columns of `docs`, with `text` sanitised. A text without spans stays as it is, even if null."""
    found = _add_spans(
        docs.select(F.struct("*").alias("row"), "doc_id", F.expr(f"{_TEXT} AS text")),
        rules,
    )
    text = F.expr(f"if(size(spans) > 0, {replace_spans('text', 'spans')}, row.text)")
    return found.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _add_spans(texts: DataFrame, rules: DisclosureRules) -> DataFrame:
    """Add `spans`. Only the documents that may hold an entity are ever shuffled."""
    marked = with_columns_once(texts, has_number=f"text RLIKE {literal(_LONG_NUMBER)}")
    is_suspect = "has_number OR contains(text, '@')"
    suspects = with_columns_once(
        marked.filter(is_suspect),
        digest="unhex(md5(text))",
        mentions=_entity_mentions(),
    )
    with working_tables(texts.sparkSession) as keep:
        mentioning = keep(
            _summarize_distinct_texts(suspects.filter("size(mentions) > 0"))
        )
        n_docs = texts.count()
        entities = keep(_compute_entity_thresholds(mentioning, n_docs, rules))
        masks = materialize(
            _find_disclosing_forms(
                keep(_find_candidate_forms(mentioning, entities, texts, n_docs, rules)),
                n_docs,
                rules,
            )
        )

    entity_span = (
        "struct(m.kind, m.start, m.end, '[' || upper(m.kind) || ']' AS replacement)"
    )
    spans = let(
        f"concat(_protected, if(disclosing IS NULL, array(), {drop_covered_spans(_term_spans(rules), '_protected')}))",
        _protected=f"transform(mentions, m -> {entity_span})",
    )
    masked = with_columns_once(
        suspects.join(masks, "digest", "left"), spans=spans
    ).select(*marked.columns, "spans")
    return masked.unionByName(
        with_columns(marked.filter(f"NOT ({is_suspect})"), spans="array()")
    )


def _entity_mentions() -> str:
    """The valid matches of all kinds, each with the entity that it names."""
    by_kind = []
    for name, kind in _DETECTORS.items():
        valid = (
            f"filter({find_match_spans('text', kind.pattern)}, m -> {kind.is_valid})"
        )
        entity = f"'{name}:' || {kind.entity} AS entity"
        mention = f"struct('{name}' AS kind, m.start, m.end, {entity})"
        by_kind.append(
            f"if({kind.may_occur}, transform({valid}, m -> {mention}), array())"
        )
    return f"concat({', '.join(by_kind)})"


def _generalize_term(term: str, rules: DisclosureRules) -> str:
    return f"left({term}, {rules.prefix}) || '…'"


def _term_forms(text: str, rules: DisclosureRules) -> str:
    """The distinct terms of a text and their generalisations."""
    terms = f"array_distinct(regexp_extract_all({text}, {literal(_TERM)}, 0))"
    general = (
        f"array_distinct(transform(_terms, term -> {_generalize_term('term', rules)}))"
    )
    return let(f"concat(_terms, {general})", _terms=terms)


def _summarize_distinct_texts(docs: DataFrame) -> DataFrame:
    """Each different text with its `n_copies` and the `entities` that it mentions."""
    described = named_columns(
        n_copies="count(*)",
        text="first(text)",
        entities="first(array_distinct(mentions.entity))",
    )
    return docs.groupBy("digest").agg(*described)


def _compute_entity_thresholds(
    mentioning: DataFrame, n_docs: int, rules: DisclosureRules
) -> DataFrame:
    """Each text's `digest` with each `entity`, its `n_entity` documents and the `threshold` for disclosing it.

    The entities that only one text has are disclosed by the same terms, so one row stands for them all. A long
    list of addresses then costs no more than a single address.
    """
    mentioned = mentioning.selectExpr(
        "digest", "n_copies", "explode(entities) AS entity"
    )
    counts = mentioned.groupBy("entity").agg(
        *named_columns(n_entity="sum(n_copies)", n_texts="count(*)")
    )
    # An entity that is in every document carries no information, and nothing can disclose it.
    counted = join_lookup(
        mentioned, counts.filter(f"n_entity < {n_docs}"), ["entity"], "inner"
    )
    threshold = f"ln({n_docs} / n_entity) / {rules.alpha} - 1e-9 AS threshold"
    entity = "if(n_texts = 1, hex(digest), entity) AS entity"
    return counted.selectExpr("digest", entity, "n_entity", threshold).distinct()


def _find_candidate_forms(
    mentioning: DataFrame,
    entities: DataFrame,
    texts: DataFrame,
    n_docs: int,
    rules: DisclosureRules,
) -> DataFrame:
    """Each text's entities, paired with each `form` of the whole text that is rare enough to disclose them.

    A form is a term or a generalisation, found in `n_form` documents. Since PMI(c; t) <= IC(t), leaving out the
    forms whose own information is under the threshold changes no result.
    """
    form = f"explode({_term_forms('lower(text)', rules)}) AS form"
    information = f"ln({n_docs} / n_form)"
    (lowest,) = entities.selectExpr("coalesce(min(threshold), 0)").first()
    counts = (
        texts.selectExpr(form).groupBy("form").agg(*named_columns(n_form="count(*)"))
    )
    rare = counts.filter(F.expr(information) >= lowest)
    forms = join_lookup(
        mentioning.selectExpr("digest", "n_copies", form), rare, ["form"], "inner"
    )
    return forms.join(entities, "digest").filter(f"{information} >= threshold")


def _find_disclosing_forms(
    candidates: DataFrame, n_docs: int, rules: DisclosureRules
) -> DataFrame:
    """For each text's `digest`, its forms that are `disclosing` one of its entities, if there are any."""
    pairs = candidates.groupBy("entity", "form", "n_entity", "n_form", "threshold").agg(
        *named_columns(n_both="sum(n_copies)")
    )
    smoothed = f"(n_both - {rules.smoothing} * (1 - n_both / n_entity))"
    disclosures = pairs.filter(
        f"ln({smoothed} / n_form * {n_docs} / n_entity) >= threshold"
    ).select("entity", "form")
    disclosed = join_lookup(candidates, disclosures, ["entity", "form"], "left_semi")
    return disclosed.groupBy("digest").agg(
        *named_columns(disclosing="collect_set(form)")
    )


def _term_spans(rules: DisclosureRules) -> str:
    """A span for each term that is among `disclosing`. That list is spread over hash slots, since it may be long."""

    def discloses(form: str) -> str:
        return f"array_contains(_slots[pmod(hash({form}), _n_slots)], {form})"

    is_removed = f"length(m.value) <= {rules.prefix} OR {discloses(_generalize_term('lower(m.value)', rules))}"
    replacement = (
        f"if({is_removed}, '[REDACTED]', {_generalize_term('m.value', rules)})"
    )
    found = (
        f"filter({find_match_spans('text', _TERM)}, m -> {discloses('lower(m.value)')})"
    )
    return let(
        f"transform({found}, m -> struct('term' AS kind, m.start, m.end, {replacement} AS replacement))",
        _n_slots="int(sqrt(size(disclosing)))",
        _slots="transform(sequence(0, _n_slots - 1), slot -> filter(disclosing, f -> pmod(hash(f), _n_slots) = slot))",
    )
