"""Bootstrap confidence intervals for RMSE and for RMSE improvement over a baseline.

Users are resampled rather than ratings, because each user's errors are correlated. This is the
Poisson bootstrap: a user's weight in a resample is a Poisson(1) count derived from a hash, so
sampling is with replacement, deterministic and independent of partitioning.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.functions.hashing import DEFAULT_SEED
from tastefit.functions.numbers import root_mean_square
from tastefit.session import get_shuffle_partitions

DEFAULT_RESAMPLES = 400


def error_interval(
    predictions: DataFrame,
    n_resamples: int = DEFAULT_RESAMPLES,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the RMSE of ``pred`` and its percentile interval: ``(n_scored, rmse, low, high)``."""
    errors = _resampled_errors(predictions, ["pred"], n_resamples, seed)
    return _percentile_interval(errors, F.col("pred"), "rmse", confidence)


def bootstrap_gain_interval(
    predictions: DataFrame,
    n_resamples: int = DEFAULT_RESAMPLES,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(n_scored, gain, low, high)`` for the RMSE of ``baseline`` minus that of ``pred``.

    Both models are evaluated on the same resamples, so their shared noise cancels. The gain can be
    significantly above zero even when the models' individual intervals overlap.
    """
    errors = _resampled_errors(predictions, ["baseline", "pred"], n_resamples, seed)
    return _percentile_interval(errors, F.expr("baseline - pred"), "gain", confidence)


def _resampled_errors(
    predictions: DataFrame, pred_cols: list[str], n_resamples: int, seed: int
) -> DataFrame:
    """Return row count ``n`` and each model's RMSE per ``resample``; 0 is the original sample."""
    user_errors = predictions.groupBy("user_id").agg(
        F.count("*").alias("n"),
        *(
            F.expr(f"sum(pow(rating - {pred_col}, 2))").alias(pred_col)
            for pred_col in pred_cols
        ),
    )
    n = F.expr("sum(draws * n)")
    rmse_exprs = (
        root_mean_square(F.expr(f"sum(draws * {pred_col})"), n).alias(pred_col)
        for pred_col in pred_cols
    )
    # Repartition explicitly: Spark sizes partitions by bytes, ignoring the cost of the explode.
    return (
        user_errors.repartition(get_shuffle_partitions(predictions.sparkSession))
        .withColumn("resample", F.expr(f"explode(sequence(0, {n_resamples}))"))
        .withColumn(
            "ticket", F.xxhash64(F.lit(seed), "user_id", "resample") / 2.0**64 + 0.5
        )
        .withColumn(
            "draws",
            F.when(F.expr("resample = 0"), 1).otherwise(
                _poisson_quantile(F.col("ticket"))
            ),
        )
        .groupBy("resample")
        .agg(n.alias("n"), *rmse_exprs)
    )


def _percentile_interval(
    errors: DataFrame, statistic: Column, output_col: str, confidence: float
) -> DataFrame:
    is_original = F.col("resample") == 0
    resampled_statistic = F.when(~is_original, statistic)
    return errors.agg(
        F.max(F.when(is_original, F.col("n"))).alias("n_scored"),
        F.max(F.when(is_original, statistic)).alias(output_col),
        F.percentile(resampled_statistic, (1 - confidence) / 2).alias("low"),
        F.percentile(resampled_statistic, (1 + confidence) / 2).alias("high"),
    ).filter("n_scored > 0")


def _poisson_quantile(probability: Column) -> Column:
    """Evaluate the Poisson(1) inverse CDF, capped at 12 (tail probability below 1e-10)."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(12)))
    count = F.when(probability < cdf[0], 0)
    for value, threshold in enumerate(cdf[1:], 1):
        count = count.when(probability < threshold, value)
    return count.otherwise(len(cdf))
