"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht 2007) approximate the Gaussian kernel, reducing training
to a fixed-size linear system. Each partition computes partial sums of the normal equations, so
every labelled document is used and only the sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import (
    CharacterClass,
    batch_udf,
    class_counts,
    split_lines,
    map_batches,
    lengths_to_offsets,
    sanitize_text,
    split_words,
)
from tastefit.sources.scratch import release_materialized, materialize

STATISTICS = (
    "upper_case",
    "digits",
    "pause_marks",
    "punctuation",
    "symbols",
    "word_length",
    "short_words",
    "letterless_words",
    "doubled_words",
    "word_variety",
    "repeated_lines",
)

# Smoothing terms added to ratio denominators, so very short texts cannot produce extreme ratios.
PRIOR_WORDS = 4
PRIOR_CHARACTERS = 24

# Ridge scores fall near the labels 0 and 1. Calibration uses this many bins per unit of score.
CALIBRATION_STEPS = 500
SCORE_RANGE = (-1.0, 2.0)


def document_statistics(text: Column | str) -> Column:
    """Compute ``STATISTICS`` over the full text as an array; all zeros for null or empty text."""
    return batch_udf(_compute_batch_statistics, "array<double>")(sanitize_text(text))


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardized statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, size: int, seed: int
    ) -> FourierFeatures:
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(centre), size // 2)
        )
        return cls(centre, normal_samples / length_scales[:, None])

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        rows = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        angles = (rows - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration knots that map scores to probabilities."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: pa.ListArray) -> pa.Array:
        ridge_scores = self.base_rate + self.features(statistics) @ self.weights
        return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))


def fit_quality_model(
    examples: DataFrame,
    *,
    n_features: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``statistics`` and ``label`` columns, without deduplicating rows.

    Rows whose label is not 0 or 1 are ignored. If only one class is present, every text scores
    that label. With no labels, every text scores 1, so a filter drops nothing without evidence.
    Other columns are ignored.

    Args:
        bandwidth: The width of the kernel, in standard deviations of each statistic.
    """
    # Materialize before filtering on the statistics, or Spark would compute them twice.
    materialized_df = materialize(
        examples.filter("label IN (0, 1)").select("statistics", "label")
    )
    examples = materialized_df.dropna().withColumn(
        "label", F.col("label").cast("double")
    )
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = [
        F.array(*(F.zeroifnull(agg_fn(c)) for c in columns))
        for agg_fn in (F.avg, F.stddev_pop)
    ]
    base_rate, means, stddevs = examples.agg(
        F.nvl(F.avg("label"), F.lit(1.0)), *moments
    ).first()
    # Floor the standard deviation so a near-constant statistic cannot dominate on unseen data.
    length_scales = bandwidth * np.maximum(stddevs, 0.05)
    features = FourierFeatures.draw(np.array(means), length_scales, n_features, seed)

    sums = _build_normal_equations(examples, features, base_rate)
    # Use eigendecomposition: OpenBLAS's threaded LU can hang after a fork to start the JVM.
    inverse = np.linalg.pinv(sums[:, :-1] + penalty * np.eye(len(sums)), hermitian=True)
    weights = inverse @ sums[:, -1]

    score_leave_one_out = partial(
        _leave_one_out_scores, features, base_rate, weights, inverse
    )
    score_bins = (
        map_batches(examples, score_leave_one_out, "score double, label double")
        .groupBy(F.round(F.col("score") * CALIBRATION_STEPS) / CALIBRATION_STEPS)
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    release_materialized(materialized_df)
    return QualityModel(
        features, base_rate, weights, *fit_isotonic(score_bins or [(0.0, 1.0, 1)])
    )


def quality_score(statistics: Column | str, model: QualityModel) -> Column:
    """Return the probability, from 0 to 1, that a text with these statistics has label 1."""
    return batch_udf(model.predict, "double")(statistics)


def fit_isotonic(
    score_bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over distinct ``(score, positives, count)`` bins; return the knots."""
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, count in sorted(score_bins):
        min_score = score
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((min_score, score, positives, count))
    knots = {
        bound: positives / count
        for *bounds, positives, count in pools
        for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, label_mean: float
) -> np.ndarray:
    """Return the feature Gram matrix with ``X.T @ (y - label_mean)`` as an extra last column."""
    size = 2 * features.frequencies.shape[1]

    def compute_partition_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            feature_matrix = features(batch["statistics"])
            sums[:, :-1] += feature_matrix.T @ feature_matrix
            sums[:, -1] += feature_matrix.T @ (batch["label"].to_numpy() - label_mean)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "amount": sums[sums != 0]})

    partial_sums_df = examples.mapInArrow(
        compute_partition_sums, "cell bigint, amount double"
    )
    flat_indices, totals = (
        partial_sums_df.groupBy("cell").sum("amount").toArrow().columns
    )
    sums = np.zeros((size, size + 1))
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return sums


def _leave_one_out_scores(
    features: FourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    inverse: np.ndarray,
    examples: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Compute each example's leave-one-out score using the closed form for ridge regression.

    Calibrating on these scores avoids in-sample bias without a separate holdout set.
    """
    feature_matrix = features(examples["statistics"])
    labels = examples["label"].to_numpy()
    leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
    scores = labels - (labels - base_rate - feature_matrix @ weights) / (1 - leverage)
    yield pa.record_batch({"score": np.clip(scores, *SCORE_RANGE), "label": labels})


def _compute_batch_statistics(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    lines = split_lines(texts)
    char_counts = class_counts(texts)
    n_words = words.per_text()
    n_lines = lines.per_text()
    n_chars = char_counts.sum(axis=1)
    letter_counts = class_counts(words.distinct)[:, : CharacterClass.DIGIT].sum(axis=1)[
        words.codes
    ]

    # The square root stabilizes variance, making a ratio's sampling noise independent of its value.
    def sqrt_char_ratio(*char_classes: CharacterClass) -> np.ndarray:
        return np.sqrt(
            char_counts[:, char_classes].sum(axis=1) / (n_chars + PRIOR_CHARACTERS)
        )

    def sqrt_word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.sqrt(words.per_text(mask) / (n_words + PRIOR_WORDS))

    word_chars = n_chars - char_counts[:, CharacterClass.SPACE]
    values = {
        "upper_case": sqrt_char_ratio(CharacterClass.UPPER),
        "digits": sqrt_char_ratio(CharacterClass.DIGIT),
        "pause_marks": sqrt_char_ratio(CharacterClass.PAUSE),
        "punctuation": sqrt_char_ratio(CharacterClass.PUNCTUATION),
        "symbols": sqrt_char_ratio(CharacterClass.MARKUP, CharacterClass.OTHER),
        "word_length": np.log1p(word_chars / np.maximum(n_words, 1)),
        "short_words": sqrt_word_ratio((letter_counts > 0) & (letter_counts <= 3)),
        "letterless_words": sqrt_word_ratio(letter_counts == 0),
        "doubled_words": sqrt_word_ratio(np.diff(words.within_text(), prepend=-1) == 0),
        "word_variety": np.log1p(words.distinct_per_text())
        / np.log1p(np.maximum(n_words, 1)),
        "repeated_lines": (n_lines - lines.distinct_per_text())
        / np.maximum(n_lines, 1),
    }
    rows = np.column_stack([values[name] for name in STATISTICS])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(len(rows), len(STATISTICS))), rows.ravel()
    )
