"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a sparse logistic regression model whose inputs are the word features of a text and the predicted
probabilities of the preceding categories. Training uses out-of-fold predictions for those probabilities, so later
models weight earlier ones by their performance on unseen data, as at inference time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.sql import with_columns, named_columns
from shiftledger.llm.batches import map_texts, sizes_to_offsets
from shiftledger.llm.words import (
    hash_strings,
    encode_tokens,
    sorted_unique,
    split_words,
)
from shiftledger.scratch import working_tables

_STEM_LENGTH = 5
_MIN_DOC_FREQUENCY = 2
_MIN_CHI_SQUARE = 6.63  # Critical value for p = 0.01 with one degree of freedom.
_STRONG_CHI_SQUARE = 20
_SWEEPS = 40
_SWEEPS_PER_RECHECK = 10
_MAX_STEP = 1.5
_RIDGE = 0.01


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters for training a classifier chain.

    Attributes:
        max_rows: Maximum number of labelled documents to train on, sampled by hash.
        max_features: Maximum number of word and stem features per model. Spark counts all features and selects by
            chi-square separately for each fold. Only the selected features' occurrences in the sample are collected.
        folds: Number of folds for out-of-fold predictions. Identical texts are assigned to the same fold.
        penalty: Minimum L1 penalty. Features with a lower chi-square are penalised more (adaptive lasso).
        seed: Seed for sampling and fold assignment.
    """

    max_rows: int = 30_000
    max_features: int = 1000
    folds: int = 3
    penalty: float = 0.1
    seed: int = 0


class _FeatureOccurrences(NamedTuple):
    """Distinct (text index, feature) pairs for a batch of `n_texts` texts."""

    text_no: np.ndarray
    feature: np.ndarray
    n_texts: int


class LinearModel(NamedTuple):
    """Logistic model with `weights` for hashed `features` and `chain_weights` for the intercept and earlier categories.

    A text is flagged if its probability exceeds `threshold`, which is tuned for F1 on out-of-fold predictions.
    """

    features: np.ndarray
    weights: np.ndarray
    chain_weights: np.ndarray
    threshold: float = 0.5

    def probabilities(
        self, texts: _FeatureOccurrences, earlier: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Predict the probability of this model's category for each text."""
        text_idx, feature_idx = _feature_indices(texts, self.features)
        inputs = np.stack([np.ones(texts.n_texts), *earlier], axis=1)
        return _sigmoid(
            np.bincount(text_idx, self.weights[feature_idx], texts.n_texts)
            + inputs @ self.chain_weights
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    options: TrainingOptions = TrainingOptions(),
) -> dict[str, LinearModel]:
    """Train one model per category, in the given order. `labels` has `doc_id` and a 0/1 column per category.

    Null labels are excluded from training for their category. If a document has several labels, the maximum is used.
    Labels with no matching document are ignored. A category with no labels predicts 0.5 for every text.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.array(*(F.max(labels[name].cast("int")) for name in categories)).alias(
            "labels"
        )
    )
    sampled_labels = doc_labels.orderBy(
        F.xxhash64(F.lit(options.seed), "doc_id"), "doc_id"
    ).limit(options.max_rows)
    fold_expr = f"pmod(xxhash64({options.seed}, text), {options.folds})"
    with working_tables(docs.sparkSession) as persist:
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = labelled_docs.groupBy("doc_id", "labels").agg(
            *named_columns(text="max(text)")
        )
        examples = examples.selectExpr(
            f"struct(doc_id, {fold_expr} AS fold, labels) AS example", "text"
        )
        examples = map_texts(
            examples, lambda: _feature_lists, "features ARRAY<BIGINT>", key="example"
        )
        examples = persist(examples.select("example.*", "features"))
        selected_features = persist(
            _select_features(examples, len(categories), options)
        )
        occurrences = examples.selectExpr("doc_id", "explode(features) AS feature")
        occurrences = occurrences.join(
            F.broadcast(selected_features.select("feature").distinct()), "feature"
        ).toArrow()
        examples, selected_features = (
            examples.drop("features").toArrow().sort_by("doc_id"),
            selected_features.toArrow(),
        )

    occurrences = occurrences.sort_by(
        [("feature", "ascending"), ("doc_id", "ascending")]
    )
    text_idx = pc.index_in(occurrences["doc_id"], examples["doc_id"]).to_numpy()
    texts = _FeatureOccurrences(
        text_idx, occurrences["feature"].to_numpy(), len(examples)
    )
    targets = np.array(examples["labels"].to_pylist(), float).reshape(
        len(examples), len(categories)
    )
    return dict(
        zip(
            categories,
            _fit_chain(
                texts, targets, examples["fold"].to_numpy(), selected_features, options
            ),
        )
    )


def classify(docs: DataFrame, chain: dict[str, LinearModel]) -> DataFrame:
    """Score the full `text` without a shuffle, returning `doc_id` and each `is_<category>` and `p_<category>`.

    A probability equal to the threshold is not flagged. Null or empty texts have no features and get the baseline
    probability. Duplicate rows and null ids are preserved, empty input returns no rows, and other columns are ignored.
    """
    schema = ", ".join(f"`is_{name}` BOOLEAN, `p_{name}` DOUBLE" for name in chain)
    return map_texts(docs, lambda: partial(_classify_batch, chain=chain), schema)


def _classify_batch(
    texts: pa.Array, chain: dict[str, LinearModel]
) -> dict[str, np.ndarray]:
    occurrences = _extract_features(texts)
    chain_probs = []
    columns = {}
    for name, model in chain.items():
        chain_probs.append(model.probabilities(occurrences, chain_probs))
        columns |= {
            f"is_{name}": chain_probs[-1] > model.threshold,
            f"p_{name}": chain_probs[-1],
        }
    return columns


def _extract_features(texts: pa.Array) -> _FeatureOccurrences:
    """Extract hashed features: lowercase words without punctuation, and their prefixes as language-agnostic stems.

    A stem shared by several distinct words in a text adds a separate feature, since a single match may be coincidental.
    """
    tokens = split_words(texts)
    words = encode_tokens(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+")
    )
    words_by_token = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(words.text_no, minlength=len(tokens.distinct))),
        words.code,
    ).take(tokens.code)
    text_idx = tokens.text_no[pc.list_parent_indices(words_by_token).to_numpy()]
    word_keys = sorted_unique(text_idx << 32 | words_by_token.flatten().to_numpy())

    stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LENGTH).dictionary_encode()
    stem_keys = np.sort(
        word_keys & ~0xFFFFFFFF | stems.indices.to_numpy()[word_keys & 0xFFFFFFFF]
    )
    keys_by_kind = [
        word_keys,
        sorted_unique(stem_keys),
        sorted_unique(stem_keys[1:][stem_keys[1:] == stem_keys[:-1]]),
    ]
    vocabs = [words.distinct, stems.dictionary, stems.dictionary]
    pairs = np.concatenate(
        [
            keys + offset
            for keys, offset in zip(
                keys_by_kind, sizes_to_offsets(list(map(len, vocabs)))
            )
        ]
    )
    hashes = np.concatenate(
        [hash_strings(vocab, seed=kind) for kind, vocab in enumerate(vocabs)]
    ).astype(np.int64)
    return _FeatureOccurrences(pairs >> 32, hashes[pairs & 0xFFFFFFFF], len(texts))


def _feature_lists(texts: pa.Array) -> dict[str, pa.Array]:
    occurrences = _extract_features(texts)
    offsets = sizes_to_offsets(np.bincount(occurrences.text_no, minlength=len(texts)))
    return {
        "features": pa.ListArray.from_arrays(
            offsets, occurrences.feature[np.argsort(occurrences.text_no, kind="stable")]
        )
    }


def _select_features(
    examples: DataFrame, n_categories: int, options: TrainingOptions
) -> DataFrame:
    """Select the top positively associated features by chi-square per `category` and `held_out` fold (-1 for none)."""
    models = [
        (category, fold)
        for category in range(n_categories)
        for fold in range(-1, options.folds)
    ]
    count_exprs = {
        f"n{label}_{i}": f"count_if(labels[{category}] = {label} AND fold != {fold})"
        for i, (category, fold) in enumerate(models)
        for label in (0, 1)
    }
    totals = examples.agg(*named_columns(**count_exprs)).first()
    score_exprs = []
    for i, (category, fold) in enumerate(models):
        n_neg = totals[f"n0_{i}"]
        n_pos = totals[f"n1_{i}"]
        doc_freq = f"double(n0_{i} + n1_{i})"
        association = f"greatest(n1_{i} * {n_neg} - n0_{i} * {n_pos}, 0)"
        chi_square = f"try_divide({n_neg + n_pos} * pow({association}, 2), {doc_freq} * ({n_neg + n_pos} - {doc_freq}) * {n_neg} * {n_pos})"
        score_exprs.append(
            f"{category}, {fold}, if(n1_{i} >= {_MIN_DOC_FREQUENCY}, {chi_square}, 0)"
        )
    counts = (
        examples.selectExpr("*", "explode(features) AS feature")
        .groupBy("feature")
        .agg(*named_columns(**count_exprs))
    )
    scores = counts.selectExpr(
        "feature",
        f"stack({len(models)}, {', '.join(score_exprs)}) AS (category, held_out, score)",
    )
    rank_expr = "row_number() OVER (PARTITION BY category, held_out ORDER BY score DESC, feature)"
    return with_columns(
        scores.filter(f"score >= {_MIN_CHI_SQUARE}"), place=rank_expr
    ).filter(f"place <= {options.max_features}")


def _fit_chain(
    texts: _FeatureOccurrences,
    targets: np.ndarray,
    folds: np.ndarray,
    picked: pa.Table,
    options: TrainingOptions,
) -> list[LinearModel]:
    models, chain_probs = [], []

    def fit(category: int, held_out: int) -> LinearModel:
        selected = picked.filter(
            (pc.field("category") == category) & (pc.field("held_out") == held_out)
        ).sort_by("place")
        target = np.where(folds == held_out, np.nan, targets[:, category])
        return _fit_logistic(texts, selected, chain_probs, target, options.penalty)

    for category in range(targets.shape[1]):
        probs_by_fold = [
            fit(category, fold).probabilities(texts, chain_probs)
            for fold in range(options.folds)
        ]
        out_of_fold_probs = np.stack(probs_by_fold)[folds, np.arange(texts.n_texts)]
        models.append(
            fit(category, -1)._replace(
                threshold=_best_threshold(out_of_fold_probs, targets[:, category])
            )
        )
        chain_probs.append(out_of_fold_probs)
    return models


def _best_threshold(probabilities: np.ndarray, target: np.ndarray) -> float:
    def score_threshold(threshold: float) -> tuple[float, float]:
        flagged_labels = target[probabilities > threshold]
        f1 = (
            2
            * (flagged_labels == 1).sum()
            / max((flagged_labels >= 0).sum() + (target == 1).sum(), 1)
        )
        return f1, -abs(threshold - 0.5)

    return max((step / 20 for step in range(2, 19)), key=score_threshold)


def _fit_logistic(
    texts: _FeatureOccurrences,
    picked: pa.Table,
    earlier: Sequence[np.ndarray],
    target: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit a regularised logistic regression by coordinate descent, skipping texts whose `target` is NaN.

    Word weights are constrained to be non-negative, so padding a toxic text with harmless words cannot evade detection.
    """
    features = picked["feature"].to_numpy()
    is_labelled = ~np.isnan(target)
    penalty_weights = (_STRONG_CHI_SQUARE / picked["score"].to_numpy()) ** 2
    text_idx, feature_idx = _feature_indices(texts, features)
    text_idx, feature_idx = (
        text_idx[is_labelled[text_idx]],
        feature_idx[is_labelled[text_idx]],
    )
    end_offsets = np.cumsum(np.bincount(feature_idx, minlength=len(features)))
    rows_by_feature = np.split(
        text_idx[np.argsort(feature_idx, kind="stable")], end_offsets
    )
    train_rows = np.flatnonzero(is_labelled)
    inputs = [
        (train_rows, values[train_rows], 0.0, _RIDGE, -math.inf)
        for values in (np.ones(texts.n_texts), *earlier)
    ]
    inputs += [
        (rows, np.ones(len(rows)), penalty + w**1.5, _RIDGE + w, 0.0)
        for rows, w in zip(rows_by_feature, penalty_weights)
    ]

    weights = np.zeros(len(inputs))
    logits = np.zeros(texts.n_texts)
    for sweep in range(_SWEEPS):
        for j, (rows, values, l1_penalty, l2_penalty, lower_bound) in enumerate(inputs):
            if weights[j] > lower_bound or sweep % _SWEEPS_PER_RECHECK == 0:
                p = _sigmoid(logits[rows])
                gradient = (
                    (p - target[rows]) @ values + l1_penalty + l2_penalty * weights[j]
                )
                newton_step = -gradient / ((p * (1 - p)) @ values**2 + l2_penalty)
                step = max(
                    min(newton_step, _MAX_STEP), -_MAX_STEP, lower_bound - weights[j]
                )
                weights[j] += step
                logits[rows] += step * values
    chain_weights, word_weights = np.split(weights, [1 + len(earlier)])
    return LinearModel(
        features[word_weights > 0], word_weights[word_weights > 0], chain_weights
    )


def _feature_indices(
    texts: _FeatureOccurrences, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the index into `features` for each occurrence of one of those features."""
    feature_idx = (
        pc.index_in(pa.array(texts.feature), pa.array(features))
        .fill_null(-1)
        .to_numpy()
    )
    return texts.text_no[feature_idx >= 0], feature_idx[feature_idx >= 0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
