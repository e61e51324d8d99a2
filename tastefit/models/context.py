"""Genre-combination and rating-month effects, fitted on top of movie and user effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.functions.dates import epoch_seconds_to_date
from tastefit.functions.numbers import root_mean_square
from tastefit.models.effects import DEFAULT_LAMBDA, EffectsModel, regularized_mean
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.genre_codes import GenreCodes
from tastefit.operators.joins import lookup
from tastefit.operators.summaries import build_summary_rows
from tastefit.sources.scratch import materialize

CONTEXTS = ("genres", "month")


def context_effect_errors(
    trial: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return ``(step, last_effect, rmse)`` after adding each effect: movie, user, genres, month.

    The last two effects are constant within a (genres, month) group, so residuals are aggregated
    by group in one pass, and those aggregates are used for both fitting and evaluation.
    """
    model = EffectsModel.fit(trial.filter("NOT held"), lam)
    genre_lookup = GenreCodes.of(
        model.movies.withColumnRenamed("n_i", "n"), movies
    ).movies
    rating_date = epoch_seconds_to_date("rated_at")
    # Missing genres and timestamps each form their own group, so both get a non-null sentinel key.
    month = F.zeroifnull(F.year(rating_date) * 100 + F.month(rating_date)).alias(
        "month"
    )
    prepared_ratings = genre_lookup.start(
        trial.select(*PAIR_KEYS, "rating", "held", month)
    )
    group_stats = materialize(
        genre_lookup.finish(model.predict_warm(prepared_ratings, probe=trial))
        .withColumn("e", F.expr("rating - pred"))
        .groupBy(F.expr("coalesce(genres, -1) AS genres"), "month")
        .agg(
            F.expr("count_if(NOT held) AS n_fit"),
            F.expr("sum(IF(held, 0, e)) AS fit_sum"),
            F.expr("count_if(held) AS n_held"),
            F.expr("sum(IF(held, e, 0)) AS held_sum"),
            F.expr("sum(IF(held, (e + b_u) * (e + b_u), 0)) AS squares_movie"),
            F.expr("sum(IF(held, e * e, 0)) AS squares_user"),
        )
    ).withColumn("shift", F.lit(0.0))
    for context in CONTEXTS:
        effect = regularized_mean(
            F.expr("sum(fit_sum - n_fit * shift)"), F.sum("n_fit"), lam
        )
        effects = (
            group_stats.filter("n_fit > 0").groupBy(context).agg(effect.alias("effect"))
        )
        squared_error_sum = F.expr(
            "squares_user - shift * (2 * held_sum - n_held * shift)"
        )
        group_stats = (
            lookup(group_stats, materialize(effects), context)
            .withColumn("shift", F.expr("shift + coalesce(effect, 0)"))
            .withColumn(f"squares_{context}", squared_error_sum)
            .drop("effect")
        )
    step_metrics = (
        {
            "step": step,
            "last_effect": name,
            "rmse": root_mean_square(F.sum(f"squares_{name}"), F.sum("n_held")),
        }
        for step, name in enumerate(("movie", "user", *CONTEXTS), 1)
    )
    return build_summary_rows(group_stats, step_metrics)
