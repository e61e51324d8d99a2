"""Time-series queries on rating activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastefit.operators import chronology
from tastefit.operators.cleaning import filter_valid_ratings
from tastefit.queries import inputs
from tastefit.sources.tables import read_table


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, splitting on inactivity gaps longer than 30 minutes."""
    return chronology.rating_sessions(inputs.ratings(spark, data_dir))


def movie_trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's trailing 30-day rating count and mean at each rating timestamp."""
    return chronology.trailing_means(inputs.ratings(spark, data_dir))


def movie_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's strongest rating change point, with 30-day statistics before and after."""
    return chronology.turning_points(inputs.ratings(spark, data_dir))


def request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each request to the latest prior feed rating for its user and for its movie."""
    requests = read_table(spark, data_dir, "score_requests")
    return chronology.add_request_context(
        requests, filter_valid_ratings(inputs.read_feed(spark, data_dir))
    )


def debut_surge_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the overall activity surges that overlap each movie's first 30 days of ratings."""
    return chronology.find_debut_surge_overlaps(inputs.ratings(spark, data_dir))


def surge_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies per activity surge by rating count above their own baseline."""
    return chronology.rank_surge_contributors(inputs.ratings(spark, data_dir))
