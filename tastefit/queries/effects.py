"""Queries that fit and report movie and user effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.functions.numbers import denoised, double_literal
from tastefit.models import effects, leaderboards
from tastefit.models.content import predict_movie_effects
from tastefit.models.effects import DEFAULT_LAMBDA, MovieSums
from tastefit.models.joint import fit_joint_effects
from tastefit.plans.comparison import fit_final_model
from tastefit.plans.reports import build_leaderboard_tables
from tastefit.queries import inputs
from tastefit.sources.scratch import new_scratch_path
from tastefit.sources.snapshots import publish_snapshot


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean training rating ``mu``, the simplest baseline model."""
    return inputs.train(spark, data_dir).agg(F.avg("rating").alias("mu"))


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's unregularized effect and the sums needed to apply any lambda."""
    effects_df = MovieSums.of(inputs.ratings(spark, data_dir)).effects()
    return effects_df.select("movie_id", "n_i", *map(denoised, ("s", "b_i", "mu")))


def movie_residual_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum ``s`` and count ``n_i`` of global-mean residuals per training movie."""
    effects_df = MovieSums.of(inputs.train(spark, data_dir)).effects()
    return effects_df.select("movie_id", denoised("s"), "n_i")


def counts_with_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training movie's rating count and unregularized effect."""
    effects_df = MovieSums.of(inputs.train(spark, data_dir)).effects()
    return effects_df.select("movie_id", F.col("n_i").alias("n"), denoised("b_i"))


def rating_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the regularized model's prediction and residual."""
    ratings = inputs.ratings(spark, data_dir)
    predictions = effects.EffectsModel.fit(ratings).predict(ratings)
    return predictions.selectExpr(*ratings.columns, "pred", "rating - pred AS residual")


def regularized_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training movie's regularized effect (lambda = 3)."""
    effects_df = MovieSums.of(inputs.train(spark, data_dir)).effects(DEFAULT_LAMBDA)
    return effects_df.select("movie_id", denoised("b_i"), "n_i")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unregularized user effects after subtracting the global mean and movie effects."""
    ratings = inputs.ratings(spark, data_dir)
    effects_df = effects.user_effects(ratings, MovieSums.of(ratings))
    return effects_df.select("user_id", "n_u", denoised("b_u"))


def regularized_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's effect with both movie and user effects regularized (lambda = 3)."""
    ratings = inputs.ratings(spark, data_dir)
    return effects.user_effects(ratings, MovieSums.of(ratings), DEFAULT_LAMBDA)


def shrinkage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare movie effects before and after shrinkage. Movies with few ratings shrink most."""
    return leaderboards.shrinkage_comparison(
        MovieSums.of(inputs.ratings(spark, data_dir))
    )


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of unregularized movie effects with ten equal-width bins."""
    return leaderboards.movie_effect_histogram(
        MovieSums.of(inputs.ratings(spark, data_dir))
    )


def leaderboard_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the leaderboard and plot tables.

    Returns the top ten training movies before and after shrinkage.
    """
    tables = build_leaderboard_tables(
        inputs.train(spark, data_dir), inputs.movies(spark, data_dir)
    )
    return publish_snapshot(out or new_scratch_path(spark, "leaderboards"), tables)[
        "leaderboards"
    ]


def _top_movies(spark: SparkSession, data_dir: str, lam: float) -> DataFrame:
    sums = MovieSums.of(inputs.train(spark, data_dir))
    return leaderboards.build_leaderboard(sums, inputs.movies(spark, data_dir), lam)


def top_movies_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten training movies by unregularized effect."""
    return _top_movies(spark, data_dir, 0).drop("n")


def top_movies_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten training movies by unregularized effect, with their rating counts."""
    return _top_movies(spark, data_dir, 0)


def top_movies_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten training movies by regularized effect (lambda = 3)."""
    return _top_movies(spark, data_dir, DEFAULT_LAMBDA)


def worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten movies before and after shrinkage.

    Shrinkage replaces rarely rated movies in the ranking with consistently low-rated ones.
    """
    sums = MovieSums.of(inputs.ratings(spark, data_dir))
    return leaderboards.compare_shrinkage_leaderboards(
        sums, inputs.movies(spark, data_dir), worst=True
    )


def genre_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies in each individual genre by regularized effect."""
    sums = MovieSums.of(inputs.ratings(spark, data_dir))
    return leaderboards.build_genre_leaderboards(sums, inputs.movies(spark, data_dir))


def final_model_fit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit the tuned model on the full development set, save it and return the saved effects."""
    split = inputs.get_validation_split(spark, data_dir)
    model = fit_final_model(split.trial, out or new_scratch_path(spark, "model"))
    return model.entities().withColumns(
        {"mu": double_literal(model.mu), "lam": double_literal(model.lam)}
    )


def joint_effects_fit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Jointly fit movie and user effects, save them with the convergence status and return them."""
    fit = fit_joint_effects(inputs.ratings(spark, data_dir))
    return fit.save(out or new_scratch_path(spark, "joint-fit"))["effects"]


def new_movie_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalogue movie's effect from its genres and year, including unrated movies."""
    sums = MovieSums.of(inputs.ratings(spark, data_dir))
    return predict_movie_effects(sums, inputs.movies(spark, data_dir))
