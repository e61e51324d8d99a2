"""Profiling of the six-column table of valid ratings enriched with movie titles and genres.

Only :func:`enrich_with_movies` builds that table. The summaries aggregate the ratings before
joining the catalogue, so that titles are not copied onto every rating just to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.genre_codes import GenreCodes
from tastefit.operators.joins import lookup, lookup_for_top_k
from tastefit.operators.partitioning import KeyPartitionedRows
from tastefit.operators.ranking import top_k
from tastefit.operators.summaries import build_summary_rows
from tastefit.sources.scratch import materialize


def enrich_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join ratings to the movie catalogue, leaving its columns null for unmatched movies."""
    return lookup(ratings, movies, "movie_id")


def preview(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the first ``k`` enriched rows by user, movie, time and rating, ranked in ``place``."""
    top_rows = top_k(ratings, [*PAIR_KEYS, "rated_at", "rating"], k)
    return lookup_for_top_k(materialize(top_rows), movies, "movie_id")


def rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the distinct rated movies with their catalogue columns."""
    return ratings.select("movie_id").distinct().join(movies, "movie_id", "left")


def count_entities(ratings: DataFrame) -> DataFrame:
    """Return one row with the exact distinct counts ``n_users`` and ``n_movies``."""
    return ratings.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


def count_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with ``n_genres``, the count of distinct ``genres`` values, including null."""
    combinations = rated_movies(ratings, movies).select("genres").distinct()
    return combinations.agg(F.count("*").alias("n_genres"))


def column_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type, null count and the table's shape."""
    rating_cols = ratings.columns
    fields = [*ratings.schema, *movies.drop("movie_id").schema]
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        *(F.count(name).alias(f"filled_{name}") for name in rating_cols),
    )
    n_rows = F.zeroifnull(F.sum("n"))
    profiles = []
    for position, field in enumerate(fields, 1):
        name = field.name
        n_non_null = (
            F.col(f"filled_{name}")
            if name in rating_cols
            else F.when(F.isnotnull(name), F.col("n"))
        )
        profiles.append(
            {
                "place": position,
                "column_name": name,
                "data_type": field.dataType.simpleString(),
                "n_rows": n_rows,
                "n_columns": len(fields),
                "n_null": n_rows - F.zeroifnull(F.sum(n_non_null)),
            }
        )
    return build_summary_rows(per_movie.join(movies, "movie_id", "left"), profiles)


def summarize_dataset(
    per_user: DataFrame, per_movie: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return one row: exact ``n_ratings``, ``n_users``, ``n_movies``, ``n_genres`` and ``density``.

    ``per_user`` holds each user's rating count ``n`` and distinct movie count ``n_movies``.
    ``per_movie`` has one row per rated movie. ``density`` is the fraction of cells in the
    user-by-movie matrix that have a rating.
    """
    n_users = F.count("*")
    n_movies = per_movie.agg(F.count("*")).scalar()
    return (
        per_user.agg(
            F.zeroifnull(F.sum("n")).alias("n_ratings"),
            n_users.alias("n_users"),
            F.try_divide(F.sum("n_movies"), n_users).alias("movies_per_user"),
        )
        .withColumns(
            {"n_movies": n_movies, "n_genres": count_genres(per_movie, movies).scalar()}
        )
        .withColumn("density", F.try_divide("movies_per_user", "n_movies"))
        .drop("movies_per_user")
    )


def genre_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rating count, distinct movie and user counts and mean rating per genre combination."""
    aggregates = F.count("*").alias("n_ratings"), F.sum("rating").alias("total")
    per_movie = materialize(ratings.groupBy("movie_id").agg(*aggregates))
    movie_totals = per_movie.join(
        movies.select("movie_id", "genres"), "movie_id", "left"
    )
    codes = GenreCodes.of(per_movie.withColumnRenamed("n_ratings", "n"), movies)
    by_user = KeyPartitionedRows.of(
        codes.movies.start(ratings.select(*PAIR_KEYS)), ["user_id"], probe=ratings
    )
    user_genres = by_user.apply(
        lambda df: codes.movies.finish(df).drop("movie_id").distinct()
    )
    user_counts = codes.named(
        user_genres.groupBy("genres").agg(F.count("user_id").alias("n_users"))
    )
    return (
        movie_totals.unionByName(user_counts, allowMissingColumns=True)
        .groupBy("genres")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.count("movie_id").alias("n_movies"),
            F.sum("n_users").alias("n_users"),
            (F.sum("total") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )
