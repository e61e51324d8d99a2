"""Samples and pivots for inspecting the user-by-movie matrix. Input ratings must be valid."""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.functions.hashing import DEFAULT_SEED, seeded_md5
from tastefit.operators.activity import with_titles
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.sources.scratch import materialize

# Default size of each sparsity grid axis, and default users shown in the pivot.
SAMPLE_SIZE = 100
DEFAULT_USER_IDS = (34, 35, 36, 37, 38)

# Query planning time grows quadratically with the number of columns.
MOVIES_PER_TABLE = 500


class RepeatedRatingError(ValueError):
    """Raised when a strict pivot finds multiple ratings for the same user and movie."""


def filter_by_users(
    ratings: DataFrame, user_ids: Collection[int] = DEFAULT_USER_IDS
) -> DataFrame:
    """Return the given users' ratings, including duplicates, using predicate pushdown."""
    return ratings.filter(F.col("user_id").isin(list(user_ids)))


def sample_users(
    users: DataFrame, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic, uniform sample of a table with one row per user."""
    return users.orderBy(seeded_md5(seed, "users", "user_id")).limit(size)


def sparsity_sample(
    ratings: DataFrame,
    users: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample distinct ``users`` and their movies, flagging each pair with ``rated`` (1 or 0)."""
    user_ids = [row.user_id for row in sample_users(users, size, seed).collect()]
    return (
        ratings.filter(F.col("user_id").isin(user_ids))
        .groupBy("movie_id")
        .agg(F.collect_set("user_id").alias("raters"))
        .orderBy(seeded_md5(seed, "movies", "movie_id"))
        .limit(size)
        .withColumn("user_id", F.explode(F.lit(user_ids).cast("array<bigint>")))
        .selectExpr(
            "movie_id", "user_id", "int(array_contains(raters, user_id)) AS rated"
        )
    )


def build_pivot_cells(
    ratings: DataFrame,
    selected_movies: DataFrame,
    movies: DataFrame,
    user_ids: Collection[int] = DEFAULT_USER_IDS,
    strict: bool = False,
) -> DataFrame:
    """Return ``(user_id, movie_id, title, rating, n)`` for each selected user-movie pair.

    Users and movies with no ratings in the selection are omitted. Each cell holds the latest of its
    ``n`` ratings. With ``strict``, multiple ratings in a cell raise :class:`RepeatedRatingError`.
    """
    latest = materialize(
        filter_by_users(ratings, user_ids)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("max(struct(rated_at, rating)).rating AS rating"),
            F.count("*").alias("n"),
        )
        .join(selected_movies, "movie_id", "left_semi")
    )
    if strict and (cell := latest.filter("n > 1").first()):
        raise RepeatedRatingError(
            f"user {cell.user_id} rated movie {cell.movie_id} {cell.n} times"
        )
    rater_ids = [row.user_id for row in latest.select("user_id").distinct().collect()]
    cells_by_movie = latest.groupBy("movie_id").agg(
        F.expr(
            "map_from_entries(collect_list(struct(user_id, struct(rating, n)))) AS cells"
        )
    )
    return materialize(
        with_titles(cells_by_movie, movies)
        .withColumn("user_id", F.explode(F.lit(rater_ids).cast("array<bigint>")))
        .selectExpr(*PAIR_KEYS, "title", "try_element_at(cells, user_id) AS cell")
        .selectExpr(*PAIR_KEYS, "title", "cell.rating", "coalesce(cell.n, 0) AS n")
    )


def pivot_to_wide(cells: DataFrame, name: str = "wide") -> dict[str, DataFrame]:
    """Pivot the output of :func:`build_pivot_cells` to one row per user and one column per movie.

    Columns are labelled ``<title> [<movie_id>]``, since titles can be duplicated or missing. Movies
    beyond the column limit of table ``name`` overflow into ``<name>_2``, ``<name>_3`` and so on,
    each with the same users.
    """
    max_cols = min(
        MOVIES_PER_TABLE, int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    )
    movies = cells.select("title", "movie_id").distinct().sort("title", "movie_id")
    tables = {name: cells.select("user_id")}
    for batch_number, batch in enumerate(
        batched(movies.toLocalIterator(), max_cols), 1
    ):
        movie_ids = [movie.movie_id for movie in batch]
        labels = (f"{movie.title or 'untitled'} [{movie.movie_id}]" for movie in batch)
        batch_cells = cells.filter(F.col("movie_id").isin(movie_ids))
        pivoted = batch_cells.groupBy("user_id").pivot("movie_id", movie_ids)
        table_name = name if batch_number == 1 else f"{name}_{batch_number}"
        tables[table_name] = pivoted.max("rating").toDF("user_id", *labels)
    return tables
