"""Queries that run a streaming job over all available feed events and read its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastefit.models.effects import EffectsModel, fit_and_store
from tastefit.queries import inputs
from tastefit.sources.scratch import new_scratch_path
from tastefit.sources.tables import stream_table
from tastefit.streaming.activity import ActiveUsers, LatestRatings, TrendingMovies
from tastefit.streaming.delivery import StreamingJob
from tastefit.streaming.monitoring import DailyErrors, LiveMovieEffects
from tastefit.streaming.outcomes import RequestOutcomes


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_feed")


def _load_or_fit_model(
    spark: SparkSession, data_dir: str, job: StreamingJob
) -> EffectsModel:
    return job.fixed_model(
        lambda model_dir: fit_and_store(inputs.ratings(spark, data_dir), model_dir)
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the latest rating for each user-movie pair in the live feed."""
    job = LatestRatings(spark, out or new_scratch_path(spark, "latest-ratings"))
    job.start(_read_feed_stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_movie_effects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the historical mean and regularized movie effects from the live feed."""
    job = LiveMovieEffects(spark, out or new_scratch_path(spark, "movie-effects"))
    job.start(
        _read_feed_stream(spark, data_dir), inputs.ratings(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute RMSE per rating date on the live feed for a model fitted on historical ratings."""
    job = DailyErrors(spark, out or new_scratch_path(spark, "daily-errors"))
    job.start(
        _read_feed_stream(spark, data_dir), _load_or_fit_model(spark, data_dir, job)
    ).awaitTermination()
    return job.read()


def stream_trending_movies(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the feed's five most-rated movies per seven-day sliding window, including ties."""
    job = TrendingMovies(spark, out or new_scratch_path(spark, "trending"))
    job.start(_read_feed_stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_active_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return feed users with at least 100 ratings and the event that reached that threshold."""
    job = ActiveUsers(spark, out or new_scratch_path(spark, "active-users"))
    job.start(
        _read_feed_stream(spark, data_dir), inputs.ratings(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join streaming prediction requests to matching ratings logged within the following week."""
    job = RequestOutcomes(spark, out or new_scratch_path(spark, "request-outcomes"))
    requests = stream_table(spark, data_dir, "score_requests")
    model = _load_or_fit_model(spark, data_dir, job)
    job.start(_read_feed_stream(spark, data_dir), requests, model).awaitTermination()
    return job.read()
