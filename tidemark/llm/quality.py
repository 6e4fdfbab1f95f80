"""A text quality classifier trained by positive-unlabelled (PU) learning.

Training needs only trusted documents and unlabelled web text, with no negative examples. The corpus
is a mixture of both classes, so the loss on negatives is the loss on the corpus minus the
prior-weighted loss on positives. Training minimises this unbiased risk with its negative-class term
clamped at zero (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.llm.fitting import (
    clean_binary_labels,
    stratified_sample,
    minimise_with_adam,
    sigmoid,
)
from tidemark.llm.words import DIGIT, LETTER, SPACE, UPPER, Texts, Words, splitmix64
from tidemark.operators.joins import lookup_join
from tidemark.sources.scratch import materialize

STATISTIC_NAMES = (
    "upper-case share of letters",
    "digit share of bytes",
    "symbol share of bytes",
    "space share of bytes",
    "log of mean word length",
    "share of words of up to three bytes",
    "share of words that start with a letter",
    "share of words that end in two non-letters",
    "share of words equal to the one before",
    "share of words seen earlier in the text",
    "share of word triples seen earlier in the text",
    "share of lines seen earlier in the text",
    "log of words per line",
    "log of words",
)

_LOG_WORDS_INDEX = STATISTIC_NAMES.index("log of words")
# Knots of each statistic's linear spline, in standard deviations from its mean.
_KNOTS = (-4.0, -2.0, -1.0, 0.0, 1.0, 2.0, 4.0)
_MIN_STDDEV = 0.1
_SCORE_BINS = 200
# L2 penalties, which are divided by the square root of the number of positives.
_RANKING_PENALTY, _RISK_PENALTY = 0.05, 0.01


@dataclass(frozen=True)
class QualityModel:
    """An additive model with one linear spline per statistic.

    ``prior`` is the class prior: the fraction of the corpus that is high quality.
    """

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: str = "text") -> Column:
        """Return a quality score from 0 to 1 for each full text, or 0 if null, empty or blank.

        The score depends only on the text, so duplicate rows get the same score.
        """
        return batches.apply_text_udf(
            self._score, "double", batches.clean_text_column(text)
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        has_words = statistics[:, _LOG_WORDS_INDEX] > 0
        return pa.array(self.probabilities(statistics) * has_words)

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return sigmoid(
            (
                _build_spline_basis(statistics, self.centres, self.scales)
                * self.weights
            ).sum(axis=1)
        )


def fit_quality_model(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    sample_size: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model with the trusted documents as positives and all documents as unlabelled data.

    A document is trusted if its integer ``key`` is in ``trusted_df``. Weights are fitted on at most
    ``sample_size`` distinct texts from each of the two sets. Unless given, the prior is estimated
    over all documents. Rows with null keys are unlabelled, blank texts are dropped, and texts are
    deduplicated. With no trusted text the classes cannot be separated, so all scores are 0.5.
    """
    labels_df = trusted_df.select(
        batches.column(key).alias("id"), F.lit(1).alias("label")
    )
    statistics = batches.apply_text_udf(
        _compute_statistics_array, "array<double>", batches.clean_text_column(text)
    )
    features_df = docs_df.select(batches.column(key).cast("long"), statistics).toDF(
        "id", "statistics"
    )
    features_df = lookup_join(
        features_df, clean_binary_labels(labels_df, "label", "id"), ["id"], "left"
    )
    features_df = features_df.groupBy("statistics").agg(
        (F.count("label") > 0).alias("trusted")
    )
    features_df = materialize(features_df, "statistics").filter(
        f"statistics[{_LOG_WORDS_INDEX}] > 0"
    )

    examples_df = features_df.selectExpr(
        "statistics",
        "explode(if(trusted, array(true, false), array(false))) AS positive",
    )
    sample = stratified_sample(
        examples_df, "positive", sample_size, F.xxhash64("statistics")
    )
    sample = sample.toArrow().sort_by("draw")
    positive = _statistics_to_matrix(sample.filter(sample["positive"])["statistics"])
    unlabelled = _statistics_to_matrix(
        sample.filter(pc.invert(sample["positive"]))["statistics"]
    )
    if len(positive) == 0:
        return QualityModel(np.zeros(1), np.ones(1), np.zeros(1), 0.5)

    centres = unlabelled.mean(axis=0)
    scales = np.maximum(unlabelled.std(axis=0), _MIN_STDDEV)
    folds = _assign_fold(positive), _assign_fold(unlabelled)
    positive, unlabelled = _build_spline_basis(
        positive, centres, scales
    ), _build_spline_basis(unlabelled, centres, scales)
    fold_weights = [
        _fit_ranking_weights(positive[folds[0] != fold], unlabelled[folds[1] != fold])
        for fold in (0, 1)
    ]
    if prior is None:
        prior = _estimate_prior(
            features_df, [QualityModel(centres, scales, w, 1) for w in fold_weights]
        )
    weights = _minimise_pu_risk(
        positive, unlabelled, prior, start=sum(fold_weights) / 2
    )
    return QualityModel(centres, scales, weights, prior)


def compute_text_statistics(strings: pa.Array) -> np.ndarray:
    """Compute the :data:`STATISTIC_NAMES` features, one row per text. None needs a word list."""
    texts = Texts.of(strings)
    classes = texts.classes
    byte_counts = np.diff(texts.offsets)
    words = texts.runs(classes & SPACE == 0)
    lines = texts.runs(texts.data != ord("\n"))
    word_lengths = words.ends - words.starts
    is_letter = classes & LETTER > 0
    codes = words.codes.astype(np.uint64) + np.uint64(1)
    previous_codes = words.previous(codes)
    trigram_hashes = (
        splitmix64(splitmix64(words.previous(previous_codes)) ^ previous_codes) ^ codes
    )

    # Additive smoothing keeps the ratios of very short texts away from the extremes.
    word_counts = words.lengths + 2
    byte_counts = byte_counts + 10
    columns = [
        texts.count(classes & UPPER > 0) / (texts.count(is_letter) + 10),
        texts.count(classes & DIGIT > 0) / byte_counts,
        texts.count(classes == 0) / byte_counts,
        texts.count(classes & SPACE > 0) / byte_counts,
        np.log((words.total(word_lengths) + 10) / word_counts),
        words.total(word_lengths <= 3) / word_counts,
        (words.total(is_letter[words.starts]) + 2) / word_counts,
        words.total(~is_letter[words.ends - 1] & ~is_letter[words.ends - 2])
        / word_counts,
        words.total(codes == previous_codes) / word_counts,
        _count_repeats(codes, words) / word_counts,
        _count_repeats(trigram_hashes, words) / word_counts,
        _count_repeats(lines.hashes()[lines.codes], lines) / (lines.lengths + 2),
        np.log(word_counts / (lines.lengths + 1)),
        np.log1p(words.lengths),
    ]
    return np.stack(columns, axis=1)


def _count_repeats(values: np.ndarray, words: Words) -> np.ndarray:
    """Count, per text, the 64-bit values that duplicate an earlier value in that text."""
    row_bits = np.uint64(len(words.lengths).bit_length())
    sorted_keys = np.sort(splitmix64(values) << row_bits | words.rows.astype(np.uint64))
    duplicate_rows = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & (
        np.uint64(1) << row_bits
    ) - np.uint64(1)
    return np.bincount(duplicate_rows.astype(np.int64), minlength=len(words.lengths))


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return batches.matrix_to_list_array(compute_text_statistics(texts))


def _statistics_to_matrix(statistics: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(statistics).to_numpy().reshape(-1, len(STATISTIC_NAMES))


def _build_spline_basis(
    statistics: np.ndarray, centres: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return an intercept column plus one ramp per standardised statistic and knot interval."""
    standardised = (statistics - centres) / scales
    ramps = [
        np.clip(standardised, *bounds) - np.clip(0, *bounds)
        for bounds in pairwise(_KNOTS)
    ]
    return np.hstack([np.ones((len(standardised), 1)), *ramps])


def _assign_fold(statistics: np.ndarray) -> np.ndarray:
    """Assign each text to one of two arbitrary folds by the parity of its word count."""
    return np.rint(np.expm1(statistics[:, _LOG_WORDS_INDEX])).astype(int) % 2


def _fit_ranking_weights(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression, which ranks low-quality text lowest."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_errors = sigmoid(-(positive @ weights))
        unlabelled_errors = sigmoid(unlabelled @ weights)
        return _weighted_mean(unlabelled_errors, unlabelled) - _weighted_mean(
            positive_errors, positive
        )

    penalty = _RANKING_PENALTY / np.sqrt(len(positive) + 1)
    return _run_gradient_descent(gradient, np.zeros(positive.shape[1]), penalty)


def _minimise_pu_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, start: np.ndarray
) -> np.ndarray:
    """Minimise ``prior * P+ + max(0, U- - prior * P-)`` under the sigmoid loss.

    P+ and P- are the mean losses of classifying the positives as positive and as negative, and U-
    is that of classifying the unlabelled texts as negative. An overestimated prior would leave
    false positives unpenalised, so the prior is reduced by its sampling error.
    """
    prior *= 1 - 1 / np.sqrt(len(positive) + 10)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores = sigmoid(positive @ weights)
        unlabelled_scores = sigmoid(unlabelled @ weights)
        positive_gradient = -prior * _weighted_mean(
            positive_scores * (1 - positive_scores), positive
        )
        if unlabelled_scores.mean() < prior * positive_scores.mean():
            return positive_gradient
        return 2 * positive_gradient + _weighted_mean(
            unlabelled_scores * (1 - unlabelled_scores), unlabelled
        )

    return _run_gradient_descent(
        gradient, start, _RISK_PENALTY / np.sqrt(len(positive))
    )


def _weighted_mean(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return weights @ rows / max(len(rows), 1)


def _run_gradient_descent(
    gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, penalty: float
) -> np.ndarray:
    penalties = penalty * (np.arange(len(start)) > 0)
    return minimise_with_adam(
        lambda w: [gradient(w) + penalties * w], [start], steps=300, rate=0.1
    )[0]


def _estimate_prior(features_df: DataFrame, fold_models: list[QualityModel]) -> float:
    """Estimate the class prior by best-bin estimation (Garg et al., NeurIPS 2021).

    The estimate uses a histogram of all scores. Only positives score above a high enough threshold,
    so there the ratio of the corpus's tail fraction to the positives' equals the prior. The
    threshold with the lowest upper confidence bound is used. Scores are out-of-fold: each fold is
    scored by the model fitted on the other.
    """

    def assign_score_bins(statistics: pa.Array) -> pa.Array:
        features = _statistics_to_matrix(statistics)
        scores = np.choose(
            _assign_fold(features),
            [model.probabilities(features) for model in fold_models],
        )
        return pa.array((scores * _SCORE_BINS).astype(np.int64))

    histogram_df = features_df.groupBy(
        F.arrow_udf(assign_score_bins, "long")("statistics").alias("bin")
    ).agg(F.count_if("trusted"), F.count("*"))
    tail_counts = np.array(sorted(histogram_df.collect(), reverse=True))[:, 1:].cumsum(
        axis=0
    )
    positive_tail, corpus_tail = (
        tail_counts[tail_counts[:, 0] > 0] / tail_counts[-1]
    ).T
    margin = np.sqrt(np.log(40) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin((corpus_tail + margin) / positive_tail)
    return float(np.clip(corpus_tail[best_bin] / positive_tail[best_bin], 0.01, 0.99))
