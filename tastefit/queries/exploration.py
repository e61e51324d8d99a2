"""Exploratory queries that profile the ratings before model fitting."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tastefit.operators import (
    activity,
    components,
    core,
    cube,
    matrix_views,
    profiling,
    sketches,
)
from tastefit.operators.cleaning import audit_ratings
from tastefit.operators.joins import lookup
from tastefit.plans.reports import build_exploration_tables
from tastefit.queries import inputs
from tastefit.sources.scratch import new_scratch_path
from tastefit.sources.snapshots import publish_snapshot
from tastefit.sources.tables import read_table


def exploration_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the exploration tables for the development set and return its size and density."""
    tables = build_exploration_tables(
        inputs.dev(spark, data_dir), inputs.movies(spark, data_dir)
    )
    return publish_snapshot(out or new_scratch_path(spark, "exploration"), tables)[
        "summary"
    ]


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, off-scale ratings, duplicates, conflicts and uncatalogued movies."""
    return audit_ratings(
        read_table(spark, data_dir, "ratings"), inputs.movies(spark, data_dir)
    )


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid rating with its movie's title and genres."""
    return profiling.enrich_with_movies(
        inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir)
    )


def titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix in long format: ``(user_id, title, rating)``."""
    titles = inputs.movies(spark, data_dir).select("movie_id", "title")
    enriched = profiling.enrich_with_movies(
        inputs.ratings(spark, data_dir).drop("rated_at"), titles
    )
    return enriched.select("user_id", "title", "rating")


def filter_users(
    spark: SparkSession,
    data_dir: str,
    users: Collection[int] = matrix_views.DEFAULT_USER_IDS,
) -> DataFrame:
    """Return the valid ratings of the given users (IDs 34 to 38 by default)."""
    return matrix_views.filter_by_users(inputs.ratings(spark, data_dir), users)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the enriched ratings table in a deterministic order."""
    return profiling.preview(
        inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, schema and missing values of the enriched ratings table."""
    return profiling.column_profile(
        inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir)
    )


def distinct_users_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct user and movie counts for the development set."""
    return profiling.count_entities(inputs.dev(spark, data_dir))


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct genre combinations in the development set. Missing genres count as one."""
    return profiling.count_genres(
        inputs.dev(spark, data_dir), inputs.movies(spark, data_dir)
    )


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and title of each movie in the development set."""
    rated_movies = profiling.rated_movies(
        inputs.dev(spark, data_dir), inputs.movies(spark, data_dir)
    )
    return rated_movies.select("movie_id", "title")


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, user count and mean rating per genre combination."""
    return profiling.genre_summary(
        inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir)
    )


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and rating count of each rated movie."""
    counts = activity.rating_counts(inputs.ratings(spark, data_dir), "movie_id")
    return activity.with_titles(counts, inputs.movies(spark, data_dir))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct movies per user."""
    return activity.user_activity(inputs.ratings(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated movies, including ties for fifth place."""
    most_rated = activity.get_most_rated_movies(inputs.ratings(spark, data_dir))
    return activity.with_titles(most_rated, inputs.movies(spark, data_dir))


def most_rated_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings of the five most-rated movies, the densest rating matrix columns."""
    ratings = inputs.ratings(spark, data_dir)
    return lookup(
        ratings, activity.get_most_rated_movies(ratings), "movie_id", "left_semi"
    )


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of ratings by movie popularity rank to show the long tail."""
    return activity.popularity_concentration(inputs.ratings(spark, data_dir))


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings from users with at least 100 ratings."""
    return activity.active_user_ratings(inputs.ratings(spark, data_dir))


def active_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per user with at least 100 ratings to show variation across users."""
    return activity.active_user_means(inputs.ratings(spark, data_dir))


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of rating counts per movie with 30 logarithmic bins."""
    counts = activity.rating_counts(inputs.ratings(spark, data_dir), "movie_id")
    return activity.count_histogram(counts)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of rating counts per user with 30 logarithmic bins."""
    counts = activity.rating_counts(inputs.ratings(spark, data_dir), "user_id")
    return activity.count_histogram(counts)


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the mean ratings of users with at least 100 ratings into 30 equal-width bins."""
    return activity.user_mean_histogram(inputs.ratings(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 100 users, independent of their rating counts."""
    counts = activity.rating_counts(inputs.ratings(spark, data_dir), "user_id")
    return matrix_views.sample_users(counts)


def sparsity_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rated/unrated indicator matrix of 100 sampled users by 100 movies they rated."""
    users = sample_users(spark, data_dir)
    return matrix_views.sparsity_sample(inputs.ratings(spark, data_dir), users)


def rating_pivot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Pivot five users' ratings of the most-rated movies.

    Writes the wide table and returns its cells in long format.
    """
    ratings = inputs.ratings(spark, data_dir)
    movies = inputs.movies(spark, data_dir)
    cells = matrix_views.build_pivot_cells(
        ratings, activity.get_most_rated_movies(ratings), movies
    )
    publish_snapshot(
        out or new_scratch_path(spark, "pivot"), matrix_views.pivot_to_wide(cells)
    )
    return cells


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-core: the largest user-movie subgraph with a minimum degree of five."""
    return core.compute_k_core(inputs.ratings(spark, data_dir))


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. Effects are not comparable across them."""
    return components.find_rating_components(inputs.ratings(spark, data_dir))


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write yearly sketches and estimate distinct users, movies and pairs from them alone."""
    yearly_sketches = sketches.build_yearly_sketches(inputs.ratings(spark, data_dir))
    snapshot = publish_snapshot(
        out or new_scratch_path(spark, "sketches"), {"yearly": yearly_sketches}
    )
    return sketches.estimate_distinct_counts(snapshot["yearly"])


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of activity, popularity and mean ratings to help choose thresholds."""
    return sketches.estimate_activity_quantiles(inputs.ratings(spark, data_dir))


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (movies with at least 0.5% of ratings) without counting every movie."""
    return sketches.find_frequent_movies(inputs.ratings(spark, data_dir))


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of rating count, user count and mean rating, including all subtotals.

    The dimensions are genre combination, year and user activity.
    """
    return cube.rating_cube(
        inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir)
    )
