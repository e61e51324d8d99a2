"""Rank movies by effect and compare the results with and without shrinkage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.functions.catalogue import parse_genres
from tastefit.functions.numbers import round_for_ranking, denoised
from tastefit.models.effects import DEFAULT_LAMBDA, MovieSums
from tastefit.operators.histogram import histogram
from tastefit.operators.joins import lookup_for_top_k
from tastefit.operators.ranking import SortOrder, top_k_per_group, top_k
from tastefit.sources.scratch import materialize

BOARD_SIZE = 10


def leaderboard_order() -> SortOrder:
    """Return the leaderboard sort order: effect descending, with ties broken by lowest movie id."""
    return [-round_for_ranking("b_i"), "movie_id"]


def _get_movie_effects(sums: MovieSums, lam: float) -> DataFrame:
    return sums.effects(lam).selectExpr("movie_id", "b_i", "n_i AS n")


def build_leaderboard(
    sums: MovieSums,
    movies: DataFrame,
    lam: float,
    k: int = BOARD_SIZE,
    worst: bool = False,
) -> DataFrame:
    """Return the ``k`` best or ``worst`` movies by effect: ``(place, movie_id, title, b_i, n)``."""
    sort_order = (
        [round_for_ranking("b_i"), "movie_id"] if worst else leaderboard_order()
    )
    leaderboard = materialize(top_k(_get_movie_effects(sums, lam), sort_order, k))
    with_titles = lookup_for_top_k(
        leaderboard, movies.select("movie_id", "title"), "movie_id"
    )
    return with_titles.select("place", "movie_id", "title", "b_i", "n")


def compare_shrinkage_leaderboards(
    sums: MovieSums, movies: DataFrame, lam: float = DEFAULT_LAMBDA, worst: bool = False
) -> DataFrame:
    """Union ``raw`` and ``regularized`` :func:`build_leaderboard` results, tagged by ``board``."""
    raw, regularized = (
        build_leaderboard(sums, movies, shrinkage, worst=worst)
        for shrinkage in (0, lam)
    )
    return raw.selectExpr("'raw' AS board", "*").union(
        regularized.selectExpr("'regularized'", "*")
    )


def build_genre_leaderboards(
    sums: MovieSums, movies: DataFrame, lam: float = DEFAULT_LAMBDA, k: int = BOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` movies per ``genre``; each movie is ranked in all of its genres."""
    effects_by_genre = (
        _get_movie_effects(sums, lam)
        .join(movies, "movie_id")
        .select(
            F.explode(parse_genres("genres")).alias("genre"),
            "movie_id",
            "title",
            "b_i",
            "n",
        )
    )
    top_movies = top_k_per_group(effects_by_genre, ["genre"], leaderboard_order(), k)
    return top_movies.select("genre", "place", "movie_id", "title", "b_i", "n")


def shrinkage_comparison(sums: MovieSums, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Return each movie's ``original`` and ``regularized`` effect, and ``point_size`` for plots."""
    effects = sums.effects(lam).selectExpr(
        "movie_id", "n_i AS n", "s / n_i AS original", "b_i AS regularized"
    )
    point_size = F.sqrt("n").alias("point_size")
    return effects.select(
        "movie_id", "n", denoised("original"), denoised("regularized"), point_size
    )


def movie_effect_histogram(sums: MovieSums, bins: int = 10) -> DataFrame:
    """Return a histogram of the unregularized movie effects."""
    return histogram(sums.effects(), "b_i", bins)
