"""Load the input tables and splits shared by most queries from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastefit.operators import holdout
from tastefit.operators.cleaning import filter_valid_ratings
from tastefit.session import STORED_SPLIT_KEY
from tastefit.sources.snapshots import get_latest_snapshot
from tastefit.sources.tables import read_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical ratings and filter out invalid rows."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed")


def read_stored_sets(spark: SparkSession) -> holdout.RatingSets | None:
    """Load the saved split to avoid recomputing it, or return None if no path is configured."""
    split_dir = spark.conf.get(STORED_SPLIT_KEY, None)
    return (
        holdout.RatingSets.stored_in(get_latest_snapshot(spark, split_dir))
        if split_dir
        else None
    )


def get_validation_split(spark: SparkSession, data_dir: str) -> holdout.CheckedSplit:
    """Return only the dev/validation split, for queries that do not need train and test."""
    stored_sets = read_stored_sets(spark)
    return (
        stored_sets.draws()[0]
        if stored_sets
        else holdout.split_validation(ratings(spark, data_dir))
    )


def get_holdout_splits(
    spark: SparkSession, data_dir: str
) -> tuple[holdout.CheckedSplit, holdout.HoldoutSplit]:
    stored_sets = read_stored_sets(spark)
    return (
        stored_sets.draws()
        if stored_sets
        else holdout.split_validation_and_test(ratings(spark, data_dir))
    )


def get_train_test_split(spark: SparkSession, data_dir: str) -> holdout.HoldoutSplit:
    """Return the train/test split without the cost of identifying cold-start rows to drop."""
    return get_holdout_splits(spark, data_dir)[1]


def dev(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_validation_split(spark, data_dir).restored


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_train_test_split(spark, data_dir).unheld


def get_rating_sets(spark: SparkSession, data_dir: str) -> holdout.RatingSets:
    return read_stored_sets(spark) or holdout.split_ratings(ratings(spark, data_dir))
