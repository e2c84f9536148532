"""Quality classifier trained on pairwise preferences and thresholded at a corpus quantile.

In the Bradley-Terry model, each document has a strength, here a weighted sum of its features. The probability that
one document is preferred to another is the sigmoid of their strength difference. Weights are fitted on a bounded
sample, while strengths and their quantile are computed over the full text of every document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, explode

from tidegate.llm.arrays import flatten, nest
from tidegate.llm.examples import bounded_sample, sample_labelled_examples, join_texts
from tidegate.llm.runtime import prepare
from tidegate.llm.text_features import FEATURE_NAMES, extract_features
from tidegate.llm.texts import Texts, clean_text, map_texts

# Strengths are quantized to this step and clipped to this magnitude, which bounds the size of their exact histogram.
_STEP, _STRONGEST = 1 / 1024, 50
_RIDGE_PENALTY = 3.0
# Lower bound on the standard deviation used for scaling, so near-constant features are not over-amplified.
_MIN_SPREAD = 0.05
_NEWTON_STEPS, _CONVERGED = 50, 1e-4
_PAIR_BATCH_SIZE = 8_192
# Only needed to keep the slope finite when the labels are perfectly separable by strength.
_CALIBRATION_RIDGE_PENALTY = 1e-6
_BISECTION_STEPS = 50


class Calibration(NamedTuple):
    """Likelihood ratio of high to low quality at a given strength: ``exp(slope * strength + intercept)``."""

    slope: float
    intercept: float

    def poor_count(self, strengths: np.ndarray, counts: np.ndarray) -> int:
        """Estimate the number of low-quality documents by fitting a two-class mixture to a strength histogram."""
        log_likelihood_ratios = self.slope * strengths + self.intercept
        low, high = 0.0, 1.0
        for _ in range(_BISECTION_STEPS):
            prior = (low + high) / 2
            expected = counts @ _sigmoid(
                math.log(prior / (1 - prior)) - log_likelihood_ratios
            )
            # Add a pseudocount of one high-quality document so that uninformative strengths cause no rejections.
            low, high = (
                (prior, high) if expected > prior * (counts.sum() + 1) else (low, prior)
            )
        return round(expected)


@dataclass(frozen=True, eq=False)
class Ranker:
    """Linear ranking model. Strength 0 is the best decision boundary, or the sample mean if fitted without labels.

    Features are clipped to the range ``seen`` in training, so no text is rejected for its length alone.
    ``calibration`` is set only when the training labels include both classes.
    """

    weights: np.ndarray
    bias: float
    seen: tuple[np.ndarray, np.ndarray]
    calibration: Calibration | None = None

    def add_strength(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``strength`` column based only on the text. Identical texts tie, and null text is treated as empty."""
        prepare(docs.sparkSession)
        return docs.withColumn("strength", self.strength(text_col))

    def strength(self, text_col: Column | str) -> Column:
        """Return a column expression that computes the strength of each text."""

        def compute_strengths(texts: Texts) -> pa.Array:
            raw_strengths = (
                extract_features(texts).clip(*self.seen) * self.weights
            ).sum(axis=1) + self.bias
            return pa.array(
                np.floor(raw_strengths.clip(-_STRONGEST, _STRONGEST) / _STEP) * _STEP
            )

        return map_texts(compute_strengths, clean_text(text_col), "double")


def fit_on_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` distinct (``winner``, ``loser``) id pairs. Unknown ids are ignored."""
    all_pairs = (
        preferences.select(col("winner").cast("long"), col("loser").cast("long"))
        .dropna()
        .distinct()
    )
    pairs = bounded_sample(all_pairs, all_pairs.columns, max_pairs)
    sampled_ids = pairs.select(
        explode(array("winner", "loser")).alias("doc_id")
    ).distinct()
    examples, features = _collect_features(
        join_texts(sampled_ids, docs, id_col, text_col)
    )
    ids = examples["doc_id"].to_numpy()
    pair_ids = np.array(pairs.collect(), np.int64).reshape(-1, 2)
    weights = _fit_weights(
        features, *np.searchsorted(ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]).T
    )
    return Ranker(
        weights,
        -(features @ weights).sum() / max(len(ids), 1),
        _compute_feature_range(features),
    )


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 30_000,
    pair_count: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Ranker:
    """Fit a ranker on ``pair_count`` random positive (1) / negative (0) pairs from up to ``max_examples`` documents.

    If either class is missing, no pairs can be formed and every document gets strength 0.
    """
    examples, features = _collect_features(
        sample_labelled_examples(
            docs, labels, label_col, max_examples, id_col, text_col
        )
    )
    is_positive = examples["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return Ranker(
            np.zeros(len(FEATURE_NAMES)), 0.0, _compute_feature_range(features)
        )
    rng = np.random.default_rng(0)
    weights = _fit_weights(
        features,
        *(
            rng.choice(np.flatnonzero(mask), pair_count)
            for mask in (is_positive, ~is_positive)
        ),
    )
    bias = -_find_min_error_threshold(features @ weights, is_positive)
    return Ranker(
        weights,
        bias,
        _compute_feature_range(features),
        _calibrate(features @ weights + bias, is_positive),
    )


def quantile_threshold(
    ranked: DataFrame,
    reject_share: float | None = None,
    calibration: Calibration | None = None,
) -> float:
    """Return the strength threshold that rejects the bottom ``reject_share`` of documents, or fewer in case of a tie.

    A fixed fraction would reject good documents in a clean corpus. If none is given, the ranker's ``calibration``
    estimates it from all strengths, so borderline documents are kept in a clean corpus and dropped in a noisy one.
    With neither argument, the cutoff is strength 0. The threshold is the midpoint of the two strengths it separates.
    """
    histogram = ranked.groupBy("strength").count().toArrow().sort_by("strength")
    strengths = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    if not len(counts):
        return 0.0
    if reject_share is not None:
        reject_count = round(reject_share * counts.sum(), 6)
    elif calibration is not None:
        reject_count = calibration.poor_count(strengths, counts)
    else:
        reject_count = counts[strengths < 0].sum()
    return float(
        _candidate_thresholds(strengths)[
            np.searchsorted(counts.cumsum(), reject_count, "right")
        ]
    )


def add_predictions(
    ranked: DataFrame, threshold: float, pass_mark: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1, equal to ``pass_mark`` at the threshold) and ``predicted`` (1 at or above it)."""
    odds_against = (1 - pass_mark) / pass_mark * exp(threshold - col("strength"))
    scored = ranked.withColumn("score", 1 / (1 + odds_against))
    return scored.withColumn("predicted", (col("score") >= pass_mark).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return documents at or above :func:`quantile_threshold`, unchanged. Texts are read twice but never shuffled."""
    threshold = quantile_threshold(
        ranker.add_strength(docs.select(text_col), text_col),
        reject_share,
        ranker.calibration,
    )
    return docs.filter(ranker.strength(text_col) >= threshold)


def _collect_features(examples: DataFrame) -> tuple[pa.Table, np.ndarray]:
    """Collect a bounded sample and its feature matrix to the driver, sorted by ``doc_id``."""

    def featurize(texts: Texts) -> pa.Array:
        return nest(
            extract_features(texts).ravel(), np.full(len(texts), len(FEATURE_NAMES))
        )

    prepare(examples.sparkSession)
    featurized = examples.withColumn(
        "features", map_texts(featurize, clean_text("text"), "array<double>")
    )
    table = featurized.drop("text").toArrow().sort_by("doc_id")
    return table, flatten(table["features"])[0].reshape(-1, len(FEATURE_NAMES))


def _compute_feature_range(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    max_values = features.max(axis=0, initial=0)
    return np.minimum(features.min(axis=0, initial=np.inf), max_values), max_values


def _fit_weights(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised logistic loss on pairwise feature differences using Newton's method."""
    weights = np.zeros(features.shape[1])
    if not len(winners):
        return weights
    scale = np.maximum(features.std(axis=0), _MIN_SPREAD)
    # Scale the penalty by pairs per document, since reusing the same documents adds no independent evidence.
    penalty = _RIDGE_PENALTY * max(len(winners) / len(features), 1)
    for _ in range(_NEWTON_STEPS):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for batch in np.array_split(
            np.arange(len(winners)), math.ceil(len(winners) / _PAIR_BATCH_SIZE)
        ):
            differences = (features[winners[batch]] - features[losers[batch]]) / scale
            misrank_probs = np.exp(-np.logaddexp(0, differences @ weights))
            gradient = gradient - misrank_probs @ differences
            hessian += (
                differences.T * (misrank_probs * (1 - misrank_probs)) @ differences
            )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < _CONVERGED:
            break
    return weights / scale


def _calibrate(strengths: np.ndarray, is_positive: np.ndarray) -> Calibration:
    """Fit a logistic regression of labels on strengths and subtract the sample's prior log-odds from the intercept."""
    design_matrix = np.column_stack([strengths, np.ones(len(strengths))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ coefs)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + _CALIBRATION_RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian,
            (probs - is_positive) @ design_matrix + _CALIBRATION_RIDGE_PENALTY * coefs,
        )
        coefs -= step
        if np.abs(step).max() < _CONVERGED:
            break
    return Calibration(
        float(coefs[0]),
        float(coefs[1]) - math.log(is_positive.sum() / (~is_positive).sum()),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _find_min_error_threshold(strengths: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the strength threshold with the fewest misclassifications."""
    unique_strengths, inverse = np.unique(strengths, return_inverse=True)
    error_deltas = np.bincount(inverse, np.where(is_positive, 1, -1))
    return _candidate_thresholds(unique_strengths)[
        np.append(0, error_deltas.cumsum()).argmin()
    ]


def _candidate_thresholds(sorted_strengths: np.ndarray) -> np.ndarray:
    """Return one threshold below each of the ascending strengths, plus one above the last."""
    padded = np.concatenate(
        [sorted_strengths[:1] - 2, sorted_strengths, sorted_strengths[-1:] + 2]
    )
    return (padded[:-1] + padded[1:]) / 2
