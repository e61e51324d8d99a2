"""Test the effects model and its tuning against hand-computed values and reference fits."""

from __future__ import annotations

import inspect

import numpy as np
import pytest

from tastefit.functions.numbers import rmse
from tastefit.models.bootstrap import error_interval, bootstrap_gain_interval
from tastefit.models.effects import EffectsModel
from tastefit.models.joint import fit_joint_effects
from tastefit.models.tuning import select_best_lambda, compute_error_curves
from tastefit.operators.holdout import union_with_holdout_flag
from tastefit.session import BROADCAST_BYTES_KEY
from tastefit.sources.scratch import materialize
from tastefit.sources.tables import create_local_dataframe
from tests.samples import random_ratings
from tests.support import (
    SCALE_OUT_CONF,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    settings,
)

TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 20, 2.0),
    (3, 10, 3.0),
    (3, 30, 4.0),
]
TEST = [(1, 30, 5.0), (2, 30, 3.5), (3, 20, 2.0)]


@pytest.mark.parametrize(
    ("lam", "b_i", "b_u", "predictions"),
    [
        (0, [0.5, -1, 0.5], [0.75, -0.25, -0.5], [4.75, 3.75, 2]),
        (3, [0.25, -0.4, 0.125], [0.23, -0.17, -0.075], [3.855, 3.455, 3.025]),
    ],
)
def test_save_and_load_preserve_effects_and_predictions(
    spark, ratings_of, tmp_path, lam, b_i, b_u, predictions
):
    EffectsModel.fit(ratings_of(TRAIN), lam).save(str(tmp_path))
    model = EffectsModel.load(spark, str(tmp_path))
    assert (model.mu, model.lam) == (3.5, lam)
    assert_same_rows(model.movies.select("movie_id", "b_i"), zip((10, 20, 30), b_i))
    assert_same_rows(model.users.select("user_id", "b_u"), enumerate(b_u, 1))
    predicted = model.predict(ratings_of(TEST)).select("user_id", "pred")
    assert_same_rows(predicted, enumerate(predictions, 1))


def test_unseen_user_is_retained_and_makes_rmse_null(ratings_of):
    predicted = EffectsModel.fit(ratings_of(TRAIN)).predict(
        ratings_of([*TEST, (9, 10, 1.0)])
    )
    assert predicted.agg(rmse("rating", "pred")).first()[0] is None
    assert predicted.where("user_id = 9").select("pred", "fallback_pred").first() == (
        None,
        3.75,
    )


def test_small_batch_does_not_shuffle_large_model(spark, ratings_of):
    model = EffectsModel.fit(ratings_of(random_ratings(400)))
    batch = ratings_of([(1, 2), (1, 2), (None, 2), (3, 999)])
    expected = model.predict(batch)
    with settings(spark, {**SCALE_OUT_CONF, BROADCAST_BYTES_KEY: "200"}):
        assert "SortMergeJoin" in get_physical_plan(model.predict(batch))
        assert "SortMergeJoin" not in get_physical_plan(model.predict_batch(batch))
        assert_same_rows(model.predict_batch(batch), expected)


def test_predictions_are_not_clipped(ratings_of):
    model = EffectsModel.fit(ratings_of([(1, 1, 5.0), (2, 1, 1.0), (3, 2, 5.0)]), lam=0)
    assert model.predict(ratings_of([(1, 2)])).first().pred == pytest.approx(7)


def test_error_curves_match_known_values_and_skip_cold_start_rows(ratings_of):
    flagged_ratings = union_with_holdout_flag(
        ratings_of(TRAIN), ratings_of([*TEST, (9, 10, 1.0), (1, 99, 1.0)])
    )
    expected = [
        (0, 3, 1.224745, 0.707107, 0.204124),
        (3, 3, 1.224745, 1.019191, 0.887633),
    ]
    assert_same_rows(
        compute_error_curves(flagged_ratings, [0, 3]), expected, tolerance=1e-6
    )


def test_larger_lambda_grid_adds_no_scans(ratings_of):
    flagged_ratings = materialize(
        union_with_holdout_flag(ratings_of(TRAIN), ratings_of(TEST))
    )
    small_grid_plan, large_grid_plan = (
        get_physical_plan(compute_error_curves(flagged_ratings, range(size)))
        for size in (1, 30)
    )
    assert small_grid_plan.count("FileScan") == large_grid_plan.count("FileScan") == 2


def test_best_lambda_skips_nulls_and_prefers_smaller_on_near_ties(spark):
    points = [(0.0, None), (0.5, 1.0), (1.0, 1 - 1e-12)]
    assert select_best_lambda(
        create_local_dataframe(spark, points, "lam double, rmse double")
    ).first() == (0.5, 1.0)


def test_rejects_negative_lambda(ratings_of):
    with pytest.raises(ValueError, match="negative"):
        EffectsModel.fit(ratings_of(TRAIN), lam=-1)


def solve_joint_effects(rows, lam=3):
    entities = sorted(
        {("user", row[0]) for row in rows} | {("movie", row[1]) for row in rows}
    )
    entity_pairs = [(("user", row[0]), ("movie", row[1])) for row in rows]
    design = np.array(
        [[entity in pair for entity in entities] for pair in entity_pairs], float
    )
    ratings = np.array([row[2] for row in rows])
    normal_matrix = design.T @ design + lam * np.eye(len(entities))
    effects = np.linalg.solve(normal_matrix, design.T @ (ratings - ratings.mean()))
    return [
        (*entity, int(n), ratings.mean(), effect)
        for entity, n, effect in zip(entities, design.sum(0), effects)
    ]


@pytest.mark.parametrize("copies", [0, 3000])
def test_joint_fit_matches_exact_solution_within_error_bound(ratings_of, copies):
    rows = random_ratings(400) + [(1, 1, 5.0, 0)] * copies
    fit = fit_joint_effects(ratings_of(rows))
    assert fit.converged and fit.error_bound < 0.002
    assert_same_rows(fit.effects, solve_joint_effects(rows), tolerance=fit.error_bound)


def test_joint_fit_converges_on_ill_conditioned_chain(ratings_of):
    rows = [
        (i, i + offset, 2.0 + 2 * offset, 0) for i in range(24) for offset in (0, 1)
    ] * 300
    assert (
        inspect.signature(fit_joint_effects).parameters["max_iterations"].default
        is None
    )
    fit = fit_joint_effects(ratings_of(rows))
    assert fit.converged and fit.iterations > 10
    actual, expected = (
        to_sorted_rows(effects) for effects in (fit.effects, solve_joint_effects(rows))
    )
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=0.002
    )


def test_joint_fit_reports_non_convergence_at_max_iterations(
    ratings_of, scaled_out, tmp_path
):
    rows = random_ratings(400)
    fit = fit_joint_effects(ratings_of(rows), tolerance=1e-12, max_iterations=2)
    assert_same_rows(fit.effects, solve_joint_effects(rows), tolerance=fit.error_bound)
    metadata = fit.save(str(tmp_path)).facts
    assert (metadata["converged"], metadata["iterations"]) == (False, 2)


def test_bootstrap_interval_matches_delta_method_and_is_deterministic(small_ratings):
    predictions = EffectsModel.fit(small_ratings).predict(small_ratings)
    errors = predictions.selectExpr(
        "user_id", "pow(rating - pred, 2) AS square"
    ).toPandas()
    mse = errors.square.mean()
    user_deviations = (errors.square - mse).groupby(errors.user_id).sum()
    expected_rmse = np.sqrt(mse)
    standard_error = np.sqrt((user_deviations**2).sum()) / (
        2 * expected_rmse * len(errors)
    )

    interval = error_interval(predictions).first()
    assert (interval.n_scored, interval.rmse) == (
        len(errors),
        pytest.approx(expected_rmse),
    )
    assert interval.low == pytest.approx(
        expected_rmse - 1.96 * standard_error, abs=standard_error / 2
    )
    assert interval.high == pytest.approx(
        expected_rmse + 1.96 * standard_error, abs=standard_error / 2
    )
    assert_same_rows(error_interval(predictions.repartition(3)), [interval])


def test_gain_interval_matches_direct_user_resampling(small_ratings):
    predictions = EffectsModel.fit(small_ratings).predict(small_ratings)
    predictions = predictions.selectExpr(
        "user_id", "rating", "mu + b_i AS baseline", "pred"
    )
    squared_error_exprs = "pow(rating - baseline, 2)", "pow(rating - pred, 2)"
    errors = predictions.selectExpr("user_id", "1", *squared_error_exprs).toPandas()
    user_totals = errors.groupby("user_id").sum().to_numpy()

    def compute_rmse_gain(sample):
        n, baseline_sse, model_sse = sample.sum(axis=0)
        return np.sqrt(baseline_sse / n) - np.sqrt(model_sse / n)

    rng = np.random.default_rng(0)
    gains = [
        compute_rmse_gain(rng.choice(user_totals, len(user_totals)))
        for _ in range(4000)
    ]
    interval = bootstrap_gain_interval(predictions).first()
    assert interval.gain == pytest.approx(compute_rmse_gain(user_totals))
    expected = np.percentile(gains, [2.5, 97.5])
    assert [interval.low, interval.high] == pytest.approx(
        expected, abs=np.std(gains) / 2
    )
