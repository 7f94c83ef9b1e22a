"""Document quality scoring with positive-unlabelled (PU) learning, using trusted documents as positives.

Unlabelled text is a mixture of positives (high quality) and negatives. Given the positive fraction (the
*class prior*), the loss on negatives can be estimated as the loss on the mixture minus the positives'
contribution. This estimate is unbiased, but overfitting can drive it below zero, so it is constrained
to be non-negative (Kiryo et al., 2017). The prior is found by best-bin estimation (Garg et al., 2021).

The model is linear in the positive and negative deviations of a text's statistics from those of trusted
texts. The statistics need no vocabulary, so they work for any language with whitespace-separated words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import log
from unicodedata import category

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.documents import annotate_documents, code_points, sample_distinct_texts
from furrow.llm.optimiser import Adam

SAMPLE_SIZE = 10_000

_LOWER, _UPPER, _DIGIT, _SPACE, _PAUSE, _SYMBOL = range(6)
_PUNCTUATION_CHARS = ".,;:'\"()-’“”。，、"
_SENTENCE_ENDS = tuple('.?!"”。')
_SHORT_WORD_LENGTH = 3

_TRAINING_STEPS = 400
_WEIGHT_DECAY = 1e-4
# Lower bound on the spread of each statistic across trusted texts.
_MIN_SPREAD = 0.02


class TextProfiler:
    """Computes document-level text statistics."""

    def __init__(self):
        self._kinds = np.array(
            [_classify_character(chr(code_point)) for code_point in range(0x10000)],
            np.uint8,
        )

    def __call__(self, text: str) -> np.ndarray | None:
        """Return the statistics for ``text``, or None if it has no words."""
        words = text.split()
        if not words:
            return None
        char_class_counts = np.bincount(
            self._kinds.take(code_points(text), mode="clip"), minlength=_SYMBOL + 1
        )
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_counts = Counter(words)
        lines = [line for line in map(str.strip, text.splitlines()) if line]
        return np.array(
            [
                *char_class_counts / len(text),
                log(len(words)),
                log(word_lengths.mean()),
                log(word_lengths.max()),
                np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH) / len(words),
                len(word_counts) / len(words),
                (max(word_counts.values()) - 1) / len(words),
                (len(set(pairwise(words))) + 1) / len(words),
                log(len(words) / len(lines)),
                sum(map(len, set(lines))) / sum(map(len, lines)),
                sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear PU classifier for text quality.

    ``centre`` and ``spread`` describe trusted texts; ``prior`` is the positive fraction of unlabelled texts.
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls, trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
    ) -> QualityModel:
        """Fit the model on matrices of trusted and unlabelled text statistics."""
        p10, centre, p90 = np.quantile(trusted, [0.1, 0.5, 0.9], axis=0)
        spread = np.maximum(p90 - p10, _MIN_SPREAD)
        trusted, unlabelled = (
            _deviation_features(statistics, centre, spread)
            for statistics in (trusted, unlabelled)
        )
        prior = estimate_prior(trusted, unlabelled) if prior is None else prior
        return cls(centre, spread, minimise_risk(trusted, unlabelled, prior), prior)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return _sigmoid(
            _deviation_features(statistics, self.centre, self.spread) @ self.weights
        )


def sample_trusted_documents(
    docs: DataFrame, trusted_ids: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return documents for at most ``sample_size`` trusted ids, broadcasting the ids to avoid shuffling text."""
    sampled_ids = (
        trusted_ids.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_size)
    )
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def train_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    prior: float | None = None,
) -> QualityModel | None:
    """Train on at most ``sample_size`` distinct texts per input, or return None if either has no words.

    ``prior`` is the fraction of high-quality texts in ``unlabelled``, and is estimated if not provided.
    """
    profiler = TextProfiler()

    def sample_statistics(docs: DataFrame) -> np.ndarray:
        sampled_texts = sample_distinct_texts(docs, sample_size)
        profiled = annotate_documents(
            sampled_texts,
            lambda texts: [list(map(profiler, texts))],
            "statistics array<double>",
        )
        training_sample = (
            profiled.filter("statistics IS NOT NULL")
            .drop("text")
            .orderBy("draw")
            .limit(sample_size)
        )
        return np.array([row.statistics for row in training_sample.collect()])

    samples = sample_statistics(trusted), sample_statistics(unlabelled)
    return QualityModel.fit(*samples, prior) if all(map(len, samples)) else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its full text.

    Null texts and texts without words score 0. If ``model`` is None, all other texts score 0.5. Rows are
    scored independently, so identical texts get the same score. Empty input produces empty output.
    """
    profiler = TextProfiler()

    def score_text(text: str) -> float:
        if (statistics := profiler(text)) is None:
            return 0.0
        return 0.5 if model is None else float(model.score(statistics))

    return annotate_documents(
        docs, lambda texts: [list(map(score_text, texts))], "score double"
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows using best-bin estimation.

    A positive-versus-unlabelled classifier scores held-out rows. Above some threshold nearly all rows are
    positive, so the prior is the fraction of unlabelled rows above it divided by the fraction of positive
    rows above it. The threshold is chosen to minimise the upper confidence bound of this ratio.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    scores = [], []
    for fold in (0, 1):
        weights = _fit_logistic_classifier(positive[fold::2], unlabelled[fold::2])
        for class_scores, features in zip(scores, (positive, unlabelled)):
            class_scores.extend(features[1 - fold :: 2] @ weights)
    tail_p, tail_u = (
        1 - np.searchsorted(np.sort(class_scores), scores[0]) / len(class_scores)
        for class_scores in scores
    )
    uncertainty = sum(len(class_scores) ** -0.5 for class_scores in scores)
    best_idx = np.argmin((tail_u + uncertainty) / tail_p)
    return float(np.clip(tail_u[best_idx] / tail_p[best_idx], 0.01, 0.99))


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the logistic loss."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_risk_grad = _logistic_loss_and_gradient(positive, weights, +1)[1]
        loss_p, grad_p = _logistic_loss_and_gradient(positive, weights, -1)
        loss_u, grad_u = _logistic_loss_and_gradient(unlabelled, weights, -1)
        negative_risk_grad = grad_u - prior * grad_p
        # A negative-class risk below zero indicates overfitting, so take a gradient ascent step on that term only.
        return (
            prior * positive_risk_grad + negative_risk_grad
            if loss_u >= prior * loss_p
            else -negative_risk_grad
        )

    return _gradient_descent(compute_gradient, positive.shape[1])


def _fit_logistic_classifier(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    return _gradient_descent(
        lambda w: _logistic_loss_and_gradient(positive, w, +1)[1]
        + _logistic_loss_and_gradient(unlabelled, w, -1)[1],
        positive.shape[1],
    )


def _logistic_loss_and_gradient(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, assigning ``label`` (+1 or -1) to every row."""
    margins = label * (features @ weights)
    return np.logaddexp(0, -margins).mean(), -label * (
        _sigmoid(-margins) @ features
    ) / len(features)


def _gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_features: int
) -> np.ndarray:
    weights = np.zeros(n_features)
    optimiser = Adam([weights], rate=0.1, n_steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        optimiser.step([gradient_fn(weights) + _WEIGHT_DECAY * weights])
        # Keep non-bias weights non-positive so that no deviation from trusted text, however rare, raises a score.
        weights[:-1] = weights[:-1].clip(max=0)
    return weights


def _deviation_features(
    statistics: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Return arcsinh-scaled positive and negative deviations from ``centre``, plus a constant bias feature."""
    deviation = np.arcsinh((statistics - centre) / spread)
    return np.concatenate(
        [
            deviation.clip(min=0),
            (-deviation).clip(min=0),
            np.ones_like(deviation[..., :1]),
        ],
        -1,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _classify_character(character: str) -> int:
    if category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _PAUSE if character in _PUNCTUATION_CHARS else _SYMBOL
