"""Queries that predict held-out ratings and evaluate the errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.functions.numbers import denoised, double_literal, rmse
from tastefit.models import backtest, bootstrap, diagnostics
from tastefit.models.context import context_effect_errors
from tastefit.models.effects import DEFAULT_LAMBDA, EffectsModel, MovieSums
from tastefit.operators.cleaning import (
    PAIR_KEYS,
    RATING_COLUMNS,
    deduplicate_valid_events,
)
from tastefit.plans.comparison import fit_final_model
from tastefit.queries import inputs
from tastefit.session import run_concurrently
from tastefit.sources.scratch import materialize, new_scratch_path


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    split = inputs.get_train_test_split(spark, data_dir)
    return EffectsModel.fit(split.unheld).predict_warm(split.held)


def _score(predictions: DataFrame, pred_expr: str) -> DataFrame:
    return predictions.agg(
        F.count("*").alias("n_scored"), rmse("rating", pred_expr).alias("rmse")
    )


def _score_without_user_effects(
    spark: SparkSession, data_dir: str, pred: str, lam: float = 0
) -> DataFrame:
    split = inputs.get_train_test_split(spark, data_dir)
    sums, checked_split = run_concurrently(
        lambda: MovieSums.of(split.unheld), split.checked
    )
    return _score(sums.attach(checked_split.warm, "b_i", lam=lam), f"({pred})")


def predict_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings with a prediction column for each of the four untuned models."""
    split = inputs.get_train_test_split(spark, data_dir)
    predictions = diagnostics.untuned_predictions(split.unheld, split.held)
    return predictions.select(
        *RATING_COLUMNS, *map(denoised, predictions.drop(*RATING_COLUMNS).columns)
    )


def mean_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the baseline model, which always predicts the training mean."""
    return _score_without_user_effects(spark, data_dir, "mu")


def movie_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the mean plus unregularized movie effects."""
    return _score_without_user_effects(spark, data_dir, "mu + b_i")


def movie_user_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the mean plus unregularized movie and user effects."""
    return _score(predict_test_ratings(spark, data_dir), "pred_movie_user")


def regularized_movie_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the mean plus regularized movie effects (lambda = 3)."""
    return _score_without_user_effects(spark, data_dir, "mu + b_i", DEFAULT_LAMBDA)


def regularized_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the mean plus regularized movie and user effects (lambda = 3)."""
    return _score(_test_predictions(spark, data_dir), "pred")


def predict_regularized_movie_user_model(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each test rating with its prediction (lambda = 3) and the three component terms."""
    return _test_predictions(spark, data_dir).select(
        *RATING_COLUMNS, "mu", "b_i", "b_u", "pred"
    )


def predict_validation_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each validation rating with the final tuned model's prediction."""
    split = inputs.get_validation_split(spark, data_dir)
    model = fit_final_model(split.trial, out or new_scratch_path(spark, "model"))
    return model.predict(split.warm).select(
        *RATING_COLUMNS, double_literal(model.lam).alias("lam"), "pred"
    )


def feed_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and unscored count for feed ratings under each cold-start policy."""
    model = EffectsModel.fit(inputs.ratings(spark, data_dir))
    return diagnostics.errors_by_policy(
        model, deduplicate_valid_events(inputs.read_feed(spark, data_dir))
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, scoring each year with a model fitted on earlier years."""
    return backtest.yearly_backtest(inputs.ratings(spark, data_dir))


def rmse_by_movie_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test RMSE with and without shrinkage, binned by training ratings per movie."""
    split = inputs.get_train_test_split(spark, data_dir)
    return diagnostics.errors_by_support(split.unheld, split.held)


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's 100 largest test errors, with training rating counts."""
    predictions = _test_predictions(spark, data_dir)
    return diagnostics.largest_errors(predictions, inputs.movies(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual test ratings per prediction bin, with raw and clipped RMSE."""
    return diagnostics.calibration(_test_predictions(spark, data_dir))


def genre_time_effect_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE as genre-combination and month effects are added to the model."""
    split = inputs.get_train_test_split(spark, data_dir)
    return context_effect_errors(split.trial, inputs.movies(spark, data_dir))


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for validation RMSE to distinguish gains from noise."""
    split = inputs.get_validation_split(spark, data_dir)
    return bootstrap.error_interval(
        EffectsModel.fit(split.restored).predict(split.warm)
    )


def shrinkage_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reduction in validation RMSE from shrinkage (lambda = 3).

    Includes a paired 95% bootstrap confidence interval.
    """
    split = inputs.get_validation_split(spark, data_dir)
    sums = MovieSums.of(split.restored)
    baseline_predictions = EffectsModel.fit(split.restored, 0, sums).predict(split.warm)
    with_baseline = materialize(
        baseline_predictions.selectExpr(*PAIR_KEYS, "rating", "pred AS baseline")
    )
    regularized_model = EffectsModel.fit(split.restored, sums=sums)
    return bootstrap.bootstrap_gain_interval(regularized_model.predict(with_baseline))
