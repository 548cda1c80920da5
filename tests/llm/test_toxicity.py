"""The offensive words in these tests are made up."""

import random

import numpy as np
import pytest

from shiftledger.llm import queries, toxicity
from shiftledger.llm.toxicity import TrainingOptions, classify, train_chain
from tests.llm.support import (
    documents,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support.frames import make_df, sort_rows, collect_sorted

CATEGORIES = ["insult", "threat", "toxic"]
INSULTS = ["zorbish", "quaxle", "wuzzock"]
THREATS = ["vexmaul", "yarrend"]
FILLER_WORDS = generate_text(0, 300).split()


def generate_labelled_texts(count, seed):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_insult = rng.random() < 0.2
        is_threat = rng.random() < 0.1
        words = (
            rng.choices(FILLER_WORDS, k=20)
            + rng.choices(INSULTS, k=is_insult)
            + rng.choices(THREATS, k=is_threat)
        )
        rows.append(
            (
                " ".join(rng.sample(words, len(words))),
                int(is_insult),
                int(is_threat),
                int(is_insult or is_threat),
            )
        )
    return rows


def make_documents_and_labels(spark, rows):
    labels = [(i, *row[1:]) for i, row in enumerate(rows)]
    schema = {"doc_id": "BIGINT"} | dict.fromkeys(CATEGORIES, "INT")
    return documents(spark, [row[0] for row in rows]), make_df(spark, labels, **schema)


@pytest.fixture(scope="module")
def chain(spark):
    """Train a classifier chain with a null `toxic` label for every text containing `wuzzock`."""
    rows = [
        (text, insult, threat, None if "wuzzock" in text else toxic)
        for text, insult, threat, toxic in generate_labelled_texts(600, seed=1)
    ]
    return train_chain(*make_documents_and_labels(spark, rows), CATEGORIES)


def test_chain_classifies_unseen_texts_using_upstream_predictions(spark, chain):
    rows = generate_labelled_texts(300, seed=2)
    actual = collect_sorted(
        classify(make_documents_and_labels(spark, rows)[0], chain),
        "doc_id",
        *(f"int(is_{name})" for name in CATEGORIES),
    )
    assert actual == sort_rows((i, *row[1:]) for i, row in enumerate(rows))


def test_downstream_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    fit_calls = []
    original_fit = toxicity._fit_logistic

    def spy_fit(texts, selected_features, upstream_predictions, target, penalty):
        fit_calls.append(
            (
                texts,
                list(upstream_predictions),
                np.isnan(target),
                original_fit(
                    texts, selected_features, upstream_predictions, target, penalty
                ),
            )
        )
        return fit_calls[-1][-1]

    monkeypatch.setattr(toxicity, "_fit_logistic", spy_fit)
    train_chain(
        *make_documents_and_labels(spark, generate_labelled_texts(300, seed=3)),
        CATEGORIES[:2],
        TrainingOptions(max_rows=250),
    )
    [chained_feature] = fit_calls[-1][1]
    fold_predictions = [
        (held_out, model.probabilities(texts, []))
        for texts, upstream_predictions, held_out, model in fit_calls
        if not upstream_predictions
    ]
    assert sum(held_out for held_out, _ in fold_predictions).tolist() == [1] * 250
    for held_out, predictions in fold_predictions:
        assert (chained_feature[held_out] == predictions[held_out]).all() and (
            chained_feature[~held_out] != predictions[~held_out]
        ).all()


def test_learns_toxicity_that_requires_multiple_forms_of_one_stem(spark):
    rng = random.Random(4)
    word_forms = [f"grumbl{a}{b}" for a in "aeiou" for b in "dknrstxz"]
    rows = []
    for n_forms in [0, 1, 2] * 200:
        words = rng.choices(FILLER_WORDS, k=20) + rng.sample(word_forms, n_forms)
        rows.append((" ".join(words), 0, 0, int(n_forms == 2)))
    chain = train_chain(*make_documents_and_labels(spark, rows), ["toxic"])
    unseen_df = documents(
        spark, ["grumblish", "grumblish grumblish", "grumblish grumblement"]
    )
    assert collect_sorted(classify(unseen_df, chain), "doc_id", "is_toxic") == [
        (0, False),
        (1, False),
        (2, True),
    ]


def test_classifies_edge_case_rows(spark, chain):
    rows = [
        (1, None),
        (2, ""),
        (3, "You ZORBISH!"),
        (3, "You ZORBISH!"),
        (None, " ".join(FILLER_WORDS * 1000) + " quaxle"),
    ]
    docs_df = with_conflicting_columns(make_text_df(spark, rows), "is_toxic", "p_toxic")
    assert collect_sorted(classify(docs_df, chain), "doc_id", "is_toxic") == sort_rows(
        (i, bool(text)) for i, text in rows
    )
    assert collect_sorted(classify(docs_df.limit(0), chain)) == []


def test_training_handles_edge_case_rows_and_empty_labels(spark):
    docs_df = with_conflicting_columns(
        make_text_df(spark, [(1, None), (2, "a b"), (2, "a b"), (None, "c")]),
        "labels",
        "fold",
    )
    labels_df = make_df(
        spark,
        [(1, 0), (2, 0), (2, None), (None, 1), (9, 1)],
        doc_id="BIGINT",
        toxic="INT",
    )
    non_toxic_df = classify(
        docs_df,
        train_chain(docs_df, with_conflicting_columns(labels_df, "text"), ["toxic"]),
    )
    assert set(collect_sorted(non_toxic_df, "is_toxic", "p_toxic < 0.1")) == {
        (False, True)
    }
    untrained_predictions_df = classify(
        docs_df, train_chain(docs_df, labels_df.limit(0), ["toxic"])
    )
    assert set(collect_sorted(untrained_predictions_df, "is_toxic", "p_toxic")) == {
        (False, 0.5)
    }


def test_meets_precision_and_recall_thresholds_on_held_out_documents(
    spark, tables_root
):
    docs_df = queries.read_corpus_table(spark, f"{tables_root}/sf0.1")
    labels_df = queries.read_corpus_table(
        spark, f"{tables_root}/sf0.1", "labels"
    ).selectExpr("*", "1 - quality AS spam")
    labelled_df = docs_df.join(labels_df, "doc_id").selectExpr(
        "*", "pmod(xxhash64(text), 4) = 0 AS is_held_out"
    )
    chain = train_chain(
        docs_df, labelled_df.filter("NOT is_held_out"), ["spam", "toxic"]
    )
    predictions_df = classify(labelled_df.filter("is_held_out"), chain).join(
        labels_df, "doc_id"
    )
    true_positives_expr = "count_if(is_toxic AND toxic = 1)"
    [(precision, recall)] = collect_sorted(
        predictions_df,
        f"{true_positives_expr} / count_if(is_toxic)",
        f"{true_positives_expr} / sum(toxic)",
    )
    assert precision > 0.95 and recall > 0.9


def test_query_scores_every_sample_document(spark, tables_root):
    scores = (
        queries.toxicity_scores(spark, f"{tables_root}/sf0.01").toArrow().to_pydict()
    )
    assert (
        len(set(scores["doc_id"]))
        == queries.read_corpus_table(spark, f"{tables_root}/sf0.01").count()
    )
    assert 0.05 < np.mean(scores["is_toxic"]) < 0.2
