"""Build the exploration and leaderboard report tables, keyed by name and ready to write."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tastefit.models import leaderboards
from tastefit.models.effects import DEFAULT_LAMBDA, MovieSums
from tastefit.operators import activity, matrix_views, profiling
from tastefit.operators.ranking import top_k_with_ties
from tastefit.session import run_concurrently
from tastefit.sources.scratch import materialize


def _build_concurrently(**builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
    return dict(zip(builders, run_concurrently(*builders.values())))


def build_exploration_tables(
    ratings: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    """Profile the size, shape, sparsity and skew of a set of valid ratings."""
    movie_counts, user_activity = run_concurrently(
        lambda: materialize(activity.rating_counts(ratings, "movie_id")),
        lambda: materialize(activity.user_activity(ratings)),
    )
    most_rated = top_k_with_ties(movie_counts, activity.MOST_RATED_LIMIT)
    tables = _build_concurrently(
        summary=lambda: profiling.summarize_dataset(
            user_activity, movie_counts, movies
        ),
        column_profile=lambda: profiling.column_profile(ratings, movies),
        preview=lambda: profiling.preview(ratings, movies),
        most_rated_movies=lambda: activity.with_titles(most_rated, movies),
        rating_pivot=lambda: matrix_views.build_pivot_cells(
            ratings, most_rated, movies
        ),
        sparsity_sample=lambda: matrix_views.sparsity_sample(ratings, user_activity),
        movie_popularity_histogram=lambda: activity.count_histogram(movie_counts),
        user_activity_histogram=lambda: activity.count_histogram(user_activity),
    )
    return tables | matrix_views.pivot_to_wide(
        tables["rating_pivot"], "rating_pivot_wide"
    )


def build_leaderboard_tables(
    train: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> dict[str, DataFrame]:
    """Build the movie leaderboards before and after shrinkage, with supporting distributions."""
    sums = MovieSums.of(train)
    return _build_concurrently(
        leaderboards=lambda: leaderboards.compare_shrinkage_leaderboards(
            sums, movies, lam
        ),
        shrinkage_comparison=lambda: leaderboards.shrinkage_comparison(sums, lam),
        movie_effect_histogram=lambda: leaderboards.movie_effect_histogram(sums),
        user_mean_histogram=lambda: activity.user_mean_histogram(train),
    )
