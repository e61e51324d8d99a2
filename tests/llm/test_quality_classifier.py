"""Test the quality classifier on held-out data and its components against reference solutions."""

from __future__ import annotations

import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastefit.llm import recipe
from tastefit.llm.quality_classifier import (
    CALIBRATION_STEPS,
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    fit_isotonic,
    quality_score,
)
from tastefit.sources.tables import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    reference_char_class_counts,
    make_clean_rows,
    generate_corrupted_text,
    make_edge_case_rows,
)

LABELLED_ROWS = make_clean_rows(240) + [
    (k, generate_corrupted_text(k, 60 + k % 200, k), "aa") for k in range(500, 620)
]


def scores(docs, model):
    return docs.select(
        "doc_id", quality_score(document_statistics("text"), model)
    ).collect()


def reference_text_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    class_counts = reference_char_class_counts(text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    letter_counts = [sum(reference_char_class_counts(word)[:3]) for word in words]
    char_counts = [
        class_counts[1],
        class_counts[3],
        class_counts[5],
        class_counts[6],
        class_counts[7] + class_counts[8],
    ]
    n_adjacent_repeats = sum(a == b for a, b in pairwise(words))
    word_counts = [
        sum(1 <= n <= 3 for n in letter_counts),
        letter_counts.count(0),
        n_adjacent_repeats,
    ]
    return [
        *(math.sqrt(n / (len(text) + 24)) for n in char_counts),
        math.log(1 + len("".join(words)) / max(len(words), 1)),
        *(math.sqrt(n / (len(words) + 4)) for n in word_counts),
        math.log(1 + len(set(words)), 1 + max(len(words), 1)),
        1 - len(set(lines)) / len(lines) if lines else 0,
    ]


def test_document_statistics_match_reference(docs_of):
    texts = EDGE_CASE_TEXTS + [text for _, text, _ in LABELLED_ROWS[234:248]]
    actual = (
        docs_of(enumerate(texts))
        .select("doc_id", document_statistics("text"))
        .collect()
    )
    for text, (_, statistics) in zip(texts, sorted(actual), strict=True):
        assert statistics == pytest.approx(reference_text_statistics(text or ""))


def test_classifies_held_out_texts_and_scores_edge_cases(docs_of):
    examples = recipe.with_statistics(
        docs_of([row for row in LABELLED_ROWS if row[0] % 7])
    )
    model = fit_quality_model(examples.withColumn("label", F.expr("int(doc_id < 500)")))
    held_out_scores = scores(
        docs_of([row for row in LABELLED_ROWS if row[0] % 7 == 0]), model
    )
    assert [score >= 0.7 for _, score in held_out_scores] == [
        doc_id < 500 for doc_id, _ in held_out_scores
    ]
    edge_case_scores = scores(docs_of(make_edge_case_rows()), model)
    assert len(edge_case_scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in edge_case_scores
    )


def test_distributed_fit_matches_direct_ridge_and_leave_one_out_calibration(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, len(STATISTICS)))
    labels = (points[:, 0] + rng.normal(size=60) > 0).astype(int)
    rows = [
        *zip(points.tolist(), labels.tolist()),
        (points[0].tolist(), None),
        (None, 1),
    ]
    examples = create_local_dataframe(
        spark, rows, "statistics array<double>, label int"
    ).repartition(4)
    model = fit_quality_model(examples, n_features=32, penalty=0.5)

    features = model.features(pa.array(points.tolist()))
    centred_labels = labels - labels.mean()

    def fit_ridge(subset):
        gram = features[subset].T @ features[subset] + 0.5 * np.eye(32)
        return np.linalg.solve(gram, features[subset].T @ centred_labels[subset])

    assert model.weights == pytest.approx(fit_ridge(slice(None)))
    loo_predictions = [
        labels.mean() + features[k] @ fit_ridge(np.arange(60) != k) for k in range(60)
    ]
    steps = np.round(np.array(loo_predictions) * CALIBRATION_STEPS) / CALIBRATION_STEPS
    counts = [
        (step, labels[steps == step].sum(), (steps == step).sum())
        for step in set(steps)
    ]
    knots, probabilities = fit_isotonic(counts)
    assert model.knots == pytest.approx(knots)
    assert model.probabilities == pytest.approx(probabilities)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    feature_map = FourierFeatures.draw(
        np.zeros(3), np.full(3, 2.0), size=20_000, seed=0
    )
    features = feature_map(pa.array(points.tolist()))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_matches_min_max_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 30))

    def positive_rate(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(positive_rate(a, b) for b in range(k, 30)) for a in range(k + 1))
        for k in range(30)
    ]
    fitted = fit_isotonic(list(zip(range(30), positives, counts))[::-1])
    assert np.interp(range(30), *fitted) == pytest.approx(expected)


@pytest.mark.parametrize(("label", "expected"), [(0, 0.0), (1, 1.0), (None, 1.0)])
def test_single_class_or_null_labels_give_constant_score(docs_of, label, expected):
    docs = docs_of(LABELLED_ROWS[::40])
    examples = recipe.with_statistics(docs).withColumn(
        "label", F.lit(label).cast("int")
    )
    assert {score for _, score in scores(docs, fit_quality_model(examples))} == {
        expected
    }


def test_held_out_labels_do_not_leak_into_training(spark, docs_of):
    docs_with_stats = recipe.with_statistics(docs_of(LABELLED_ROWS[::3]))
    labels = spark.range(620).selectExpr("id AS doc_id", "int(id < 500) AS quality")
    flipped_quality = F.expr(
        "IF(crc32(binary(string(doc_id))) % 4 = 2, 1 - quality, quality)"
    )
    baseline_model = recipe.train_quality_model(docs_with_stats, labels)
    flipped_model = recipe.train_quality_model(
        docs_with_stats, labels.union(labels).withColumn("quality", flipped_quality)
    )
    assert flipped_model.weights == pytest.approx(baseline_model.weights, abs=1e-6)
