"""Queries that tune the regularization parameter (lambda) and compare models by holdout RMSE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastefit.models import tuning
from tastefit.plans import comparison
from tastefit.plans.analysis import Settings, compare_runs
from tastefit.queries import inputs
from tastefit.sources.scratch import new_scratch_path
from tastefit.sources.snapshots import publish_snapshot

# The default run, a run with a different seed, and a run with larger holdouts and lambdas.
RUNS = (Settings(), Settings(seed=755), Settings(2, 0.2, 0.25, (5, 10, 20, 40)))


def _compute_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    validation_split, test_split = inputs.get_holdout_splits(spark, data_dir)
    return comparison.held_out_errors(test_split.trial, validation_split.warm)


def _compute_test_error_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.compute_error_curves(
        inputs.get_train_test_split(spark, data_dir).trial
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six models by holdout RMSE, from the global mean to tuned movie and user effects."""
    return comparison.compare_models(_compute_holdout_errors(spark, data_dir))


def compare_analysis_runs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Check the model comparison's sensitivity to the seed, holdout fractions and lambda grid."""
    return compare_runs(spark, data_dir, out or new_scratch_path(spark, "runs"), RUNS)


def tune_lambda(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the three lambda sweeps, save their error curves and return the best result of each."""
    curves = comparison.extract_tuning_curves(_compute_holdout_errors(spark, data_dir))
    snapshot = publish_snapshot(
        out or new_scratch_path(spark, "tuning"), {"curves": curves}
    )
    return comparison.select_best_per_sweep(snapshot["curves"])


def lambda_sweep_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the movie-only model for each lambda."""
    return _compute_test_error_curves(spark, data_dir).selectExpr(
        "lam", "n_scored", "movie_rmse AS rmse"
    )


def lambda_sweep_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the movie and user model for each lambda."""
    return _compute_test_error_curves(spark, data_dir).select("lam", "n_scored", "rmse")


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lambda that minimizes the movie and user model's test RMSE, with that RMSE."""
    return tuning.select_best_lambda(_compute_test_error_curves(spark, data_dir))


def lambda_sweep_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on dev and compute the validation RMSE for each lambda.

    The minimum of this curve is an optimistically biased error estimate.
    """
    curves = tuning.compute_error_curves(
        inputs.get_validation_split(spark, data_dir).trial
    )
    return curves.select("lam", "n_scored", "rmse")


def clean_validation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on test, refit on dev and evaluate on validation to avoid selection bias."""
    validation_split, test_split = inputs.get_holdout_splits(spark, data_dir)
    return comparison.compute_unbiased_score(test_split.trial, validation_split.trial)


def kfold_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-fold cross-validated RMSE for each lambda."""
    return tuning.cross_validated_errors(inputs.ratings(spark, data_dir))


def two_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE for every combination of movie lambda and user lambda."""
    return tuning.compute_error_grid(inputs.get_train_test_split(spark, data_dir).trial)
