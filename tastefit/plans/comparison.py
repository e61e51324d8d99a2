"""Tune the shrinkage, compare the six models, and fit the final one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.functions.numbers import double_literal
from tastefit.models.effects import (
    DEFAULT_LAMBDA,
    EffectsModel,
    MovieSums,
    fit_and_store,
)
from tastefit.models.tuning import (
    LAMBDA_GRID,
    select_best_lambda,
    best_grid_point,
    compute_error_curves,
    nested_error_curves,
)
from tastefit.operators.summaries import build_summary_rows
from tastefit.session import run_concurrently

TUNED_LAMBDA = "tuned"

# Models to compare, in order: (label, evaluation set, error curve column, shrinkage).
MODELS = (
    ("Just the average", "test", "mean_rmse", None),
    ("MovieEffectModel", "test", "movie_rmse", 0.0),
    ("Movie + User Effects Model", "test", "rmse", 0.0),
    ("Regularized Movie Effect Model", "test", "movie_rmse", DEFAULT_LAMBDA),
    ("Regularized Movie + User Effect Model", "test", "rmse", TUNED_LAMBDA),
    ("Regularized Movie + User Effect Model", "validation", "rmse", TUNED_LAMBDA),
)


def held_out_errors(
    dev_trial: DataFrame, validation: DataFrame, lambdas: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Compute the test and validation error curves, labelled by ``eval_set``.

    The lambdas of the untuned models are always evaluated, but only the ``requested`` grid points
    are used for tuning.
    """
    curves = nested_error_curves(dev_trial, validation, [*lambdas, 0.0, DEFAULT_LAMBDA])
    return curves.withColumn("requested", F.col("lam").isin(list(lambdas)))


def extract_tuning_curves(errors: DataFrame) -> DataFrame:
    """Extract sweeps ``movie``, ``movie_user`` and ``validation`` from :func:`held_out_errors`."""
    unpivot_expr = (
        "stack(3, 'movie', 'test', movie_rmse, 'movie_user', 'test', rmse,"
        " 'validation', 'validation', rmse) AS (sweep, scored_on, error)"
    )
    return (
        errors.selectExpr("*", unpivot_expr)
        .filter("requested AND scored_on = eval_set")
        .selectExpr("sweep", "lam", "n_scored", "error AS rmse")
    )


def select_best_per_sweep(curves: DataFrame) -> DataFrame:
    """Return the best ``lam`` and its ``rmse`` for each ``sweep``."""
    best = curves.groupBy("sweep").agg(
        best_grid_point(F.col("rmse"), "lam").alias("best")
    )
    return best.selectExpr("sweep", "best.lam", "best.error AS rmse")


def compare_models(errors: DataFrame) -> DataFrame:
    """Return one row per entry in ``MODELS``, selected from :func:`held_out_errors`.

    Steps 5 and 6 are tuned and evaluated on the same rows, so their errors are slightly optimistic.
    Use :func:`compute_unbiased_score` for an unbiased estimate.
    """
    rows = []
    for step, (method, eval_set, error_col, lam) in enumerate(MODELS, 1):
        condition = F.col("eval_set") == eval_set
        if lam is not None:
            condition &= (
                F.col("requested") if lam == TUNED_LAMBDA else F.col("lam") == lam
            )
        best = best_grid_point(F.when(condition, F.col(error_col)), "lam")
        rows.append(
            {
                "step": step,
                "method": method,
                "eval_set": eval_set,
                "lam": best["lam"] if lam == TUNED_LAMBDA else double_literal(lam),
                "n_scored": F.max(F.when(condition, F.col("n_scored"))),
                "rmse": best["error"],
            }
        )
    return build_summary_rows(errors, rows)


def fit_final_model(
    validation_trial: DataFrame, folder: str, lambdas: Sequence[float] = LAMBDA_GRID
) -> EffectsModel:
    """Fit on the dev set with the lambda that minimizes validation error, and save the model."""
    dev = validation_trial.filter("NOT held")
    sums = MovieSums.of(dev)
    lam = (
        select_best_lambda(compute_error_curves(validation_trial, lambdas, sums))
        .first()
        .lam
    )
    return fit_and_store(dev, folder, DEFAULT_LAMBDA if lam is None else lam, sums)


def compute_unbiased_score(
    test_trial: DataFrame,
    validation_trial: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Tune ``lam`` on test, refit on dev and evaluate on validation, which tuning does not use."""
    best, sums = run_concurrently(
        lambda: select_best_lambda(compute_error_curves(test_trial, lambdas)).first(),
        lambda: MovieSums.of(validation_trial.filter("NOT held")),
    )
    return compute_error_curves(validation_trial, [best.lam or 0.0], sums).select(
        double_literal(best.lam).alias("lam"),
        double_literal(best.rmse).alias("test_rmse"),
        F.when(F.lit(best.lam is not None), F.col("rmse")).alias("validation_rmse"),
        "n_scored",
    )
