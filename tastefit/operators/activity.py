"""Movie popularity and user activity statistics. All input ratings must be valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.operators.histogram import histogram
from tastefit.operators.joins import lookup
from tastefit.operators.partitioning import KeyPartitionedRows
from tastefit.operators.ranking import top_k_with_ties, running_totals
from tastefit.sources.scratch import materialize

# Minimum number of ratings for a user to count as active.
MIN_ACTIVE_USER_RATINGS = 100

# Default number of most-rated movies to return, before ties.
MOST_RATED_LIMIT = 5


def rating_counts(ratings: DataFrame, key: str) -> DataFrame:
    """Return the rating count ``n`` for each value of ``key``."""
    return ratings.groupBy(key).agg(F.count("*").alias("n"))


def with_titles(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` after ``movie_id`` in a per-movie table; null if missing from ``movies``."""
    other_cols = per_movie.drop("movie_id").columns
    return per_movie.join(movies, "movie_id", "left").select(
        "movie_id", "title", *other_cols
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count ``n`` and distinct movie count ``n_movies``."""
    counts = F.count("*").alias("n"), F.count_distinct("movie_id").alias("n_movies")
    return KeyPartitionedRows.of(ratings, ["user_id"]).apply(
        lambda df: df.groupBy("user_id").agg(*counts)
    )


def get_most_rated_movies(ratings: DataFrame, k: int = MOST_RATED_LIMIT) -> DataFrame:
    """Return the ``k`` most-rated movies, including ties, as ``(movie_id, n, place)``."""
    return top_k_with_ties(rating_counts(ratings, "movie_id"), k)


def popularity_concentration(ratings: DataFrame) -> DataFrame:
    """Rank movies by popularity (``place``) and add the ``cumulative_share`` of ratings."""
    counts = materialize(rating_counts(ratings, "movie_id"))
    ranked = running_totals(
        counts, [F.desc("n"), "movie_id"], place=F.lit(1), reached=F.col("n")
    )
    total = counts.agg(F.sum("n")).scalar()
    return ranked.withColumn("cumulative_share", F.col("reached") / total).drop(
        "reached"
    )


def active_user_means(
    ratings: DataFrame, min_ratings: int = MIN_ACTIVE_USER_RATINGS
) -> DataFrame:
    """Return ``n`` and ``mean_rating`` for each user with at least ``min_ratings`` ratings."""
    return (
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
        .filter(F.col("n") >= min_ratings)
    )


def active_user_ratings(
    ratings: DataFrame, min_ratings: int = MIN_ACTIVE_USER_RATINGS
) -> DataFrame:
    """Return all ratings by users with at least ``min_ratings``, adding the user's count ``n``.

    Uses a lookup join because a window count would put all of a user's ratings in one task.
    """
    active_users = rating_counts(ratings, "user_id").filter(F.col("n") >= min_ratings)
    return lookup(ratings, materialize(active_users), "user_id", "inner")


def count_histogram(counts: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a log-scale histogram of :func:`rating_counts`."""
    return histogram(counts, "n", bins, log_scale=True)


def user_mean_histogram(
    ratings: DataFrame, bins: int = 30, min_ratings: int = MIN_ACTIVE_USER_RATINGS
) -> DataFrame:
    """Compute a histogram of active users' mean ratings."""
    return histogram(active_user_means(ratings, min_ratings), "mean_rating", bins)
