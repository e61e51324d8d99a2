"""Tests for total shuffle volume and maximum shuffle read per task."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastefit.models import tuning
from tastefit.models.backtest import yearly_backtest
from tastefit.models.context import context_effect_errors
from tastefit.models.effects import EffectsModel
from tastefit.models.joint import fit_joint_effects
from tastefit.operators import activity, chronology, cube, holdout, profiling
from tastefit.operators.multisets import difference
from tastefit.plans import comparison
from tastefit.plans.release import publish_release
from tastefit.plans.reports import build_exploration_tables
from tastefit.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    SHUFFLE_PARTITIONS_KEY,
)
from tastefit.sources.scratch import materialize
from tests.samples import SECONDS_PER_YEAR
from tests.support import (
    frame,
    measure_max_shuffle_read_rows,
    settings,
    measure_shuffle_write_bytes,
)

N_RATINGS = 40_000


def generate_hashed_ratings(spark, users, movies, n_ratings=N_RATINGS):
    return materialize(
        spark.range(n_ratings, numPartitions=4).selectExpr(
            f"pmod(xxhash64(id, 1), {users}) AS user_id",
            f"pmod(xxhash64(id, 2), {movies}) AS movie_id",
            "(1 + pmod(xxhash64(id, 3), 10)) / 2 AS rating",
            f"{40 * SECONDS_PER_YEAR}L + pmod(xxhash64(id, 4), {12 * SECONDS_PER_YEAR}) AS rated_at",
        )
    )


def measure_shuffle_bytes_per_rating(spark, job):
    return measure_shuffle_write_bytes(spark, lambda: job().toArrow()) / N_RATINGS


def measure_max_task_share(spark, job):
    """Return the max shuffle rows read per task over N_RATINGS, with few default partitions."""
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "2", ROWS_PER_TASK_KEY: "500"}):
        return measure_max_shuffle_read_rows(spark, lambda: job().toArrow()) / N_RATINGS


@pytest.fixture(scope="module")
def ratings(spark):
    """Skewed ratings, about eight per user: 5% for rare movies, the rest for about 40 popular ones."""
    skewed_movie_id = F.expr("IF(movie_id % 20 = 0, movie_id, movie_id % 40)")
    return materialize(
        generate_hashed_ratings(spark, 5000, 20_000).withColumn(
            "movie_id", skewed_movie_id
        )
    )


@pytest.fixture(scope="module")
def movies(spark):
    """A movie catalogue with long strings in the genres column."""
    genres_expr = "sha2(string(id % 30), 512) AS genres"
    return materialize(
        spark.range(20_000).selectExpr("id AS movie_id", "'A' AS title", genres_expr)
    )


@pytest.fixture
def small_broadcasts(spark):
    """Lower the broadcast limit so that only the popular movies fit."""
    with settings(
        spark,
        {BROADCAST_BYTES_KEY: "16000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="module")
def long_tail(spark):
    """A fitted model and its training data, with many ratings per user and few per movie."""
    ratings = generate_hashed_ratings(spark, users=400, movies=1200)
    return EffectsModel.fit(ratings), ratings


def test_backtest_does_not_shuffle_ratings_per_year(spark, ratings, small_broadcasts):
    assert (
        measure_shuffle_bytes_per_rating(spark, partial(yearly_backtest, ratings)) < 40
    )


def make_nested_splits(ratings):
    dev_df = ratings.filter("rated_at % 10 > 0")
    validation_df = ratings.filter("rated_at % 10 = 0")
    return dev_df.selectExpr("*", "rated_at % 10 < 3 AS held"), validation_df


def test_nested_curves_shuffle_ratings_instead_of_partial_sums(
    spark, ratings, small_broadcasts
):
    assert (
        measure_shuffle_bytes_per_rating(
            spark, partial(tuning.nested_error_curves, *make_nested_splits(ratings))
        )
        < 40
    )


def test_joint_fit_iteration_does_not_shuffle_every_rating(
    spark, ratings, small_broadcasts
):
    def fit_effects(iterations):
        return fit_joint_effects(
            ratings, tolerance=0, max_iterations=iterations
        ).effects

    baseline_bytes, one_iteration_bytes = (
        measure_shuffle_bytes_per_rating(spark, partial(fit_effects, iterations))
        for iterations in (0, 1)
    )
    assert one_iteration_bytes - baseline_bytes < 10


def test_turning_points_do_not_shuffle_timestamps_per_window_frame(spark, ratings):
    assert (
        measure_shuffle_bytes_per_rating(
            spark, partial(chronology.turning_points, ratings)
        )
        < 70
    )


def test_cube_does_not_shuffle_genres_string_per_rating(
    spark, ratings, movies, small_broadcasts
):
    assert (
        measure_shuffle_bytes_per_rating(
            spark, partial(cube.rating_cube, ratings, movies)
        )
        < 50
    )


def test_sessionization_parallelism_scales_with_input(spark, ratings):
    assert (
        measure_max_task_share(spark, partial(chronology.rating_sessions, ratings))
        < 0.25
    )


def test_genre_summary_parallelism_scales_with_input(spark, ratings, movies):
    assert (
        measure_max_task_share(spark, partial(profiling.genre_summary, ratings, movies))
        < 0.25
    )


def test_cross_validation_does_not_shuffle_ratings_per_fold(
    spark, ratings, small_broadcasts
):
    assert (
        measure_shuffle_bytes_per_rating(
            spark, partial(tuning.cross_validated_errors, ratings)
        )
        < 40
    )


def test_context_effects_do_not_shuffle_ratings_by_movie(
    spark, ratings, movies, small_broadcasts
):
    dev_df, _ = make_nested_splits(ratings)
    assert (
        measure_shuffle_bytes_per_rating(
            spark, partial(context_effect_errors, dev_df, movies)
        )
        < 60
    )


def test_release_merge_parallelism_scales_with_input(spark, tmp_path):
    history_df = generate_hashed_ratings(spark, users=500, movies=500)
    feed_df = frame(spark, "rating_feed", [])
    job = partial(publish_release, history_df, feed_df, str(tmp_path))
    assert measure_max_task_share(spark, lambda: job()["changes"]) < 0.25


def test_holdout_split_parallelism_scales_with_input(spark, ratings):
    assert (
        measure_max_task_share(spark, lambda: holdout.split_validation(ratings).warm)
        < 0.25
    )


def test_user_activity_parallelism_scales_with_input(spark, ratings):
    assert (
        measure_max_task_share(spark, partial(activity.user_activity, ratings)) < 0.25
    )


def test_exploration_report_parallelism_scales_with_input(spark, ratings, movies):
    assert (
        measure_max_task_share(
            spark, lambda: build_exploration_tables(ratings, movies)["summary"]
        )
        < 0.25
    )


def test_model_comparison_parallelism_scales_with_input(spark, ratings):
    compute_errors = partial(
        comparison.held_out_errors, *make_nested_splits(ratings), [1]
    )
    assert (
        measure_max_task_share(
            spark, lambda: comparison.compare_models(compute_errors())
        )
        < 0.25
    )


def test_finer_tuning_grid_adds_little_shuffle_volume(spark, ratings):
    def compute_curves(grid_size):
        errors = comparison.held_out_errors(
            *make_nested_splits(ratings), range(grid_size)
        )
        return comparison.extract_tuning_curves(errors)

    coarse_bytes, fine_bytes = (
        measure_shuffle_bytes_per_rating(spark, partial(compute_curves, grid_size))
        for grid_size in (1, 20)
    )
    assert fine_bytes < 1.2 * coarse_bytes


def test_reconciliation_parallelism_scales_with_differences(spark, ratings):
    exported_df = ratings.filter("rated_at % 10 = 0")
    assert (
        measure_max_task_share(
            spark, partial(difference, ratings, exported_df, buckets=256)
        )
        < 0.25
    )


def test_trailing_means_do_not_reshuffle_timestamps_on_window_expiry(spark, ratings):
    assert (
        measure_shuffle_bytes_per_rating(
            spark, partial(chronology.trailing_means, ratings)
        )
        < 50
    )
