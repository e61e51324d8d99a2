"""Queries that create, save and validate the holdout splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastefit.operators import entities, holdout, stratified
from tastefit.operators.cleaning import RATING_COLUMNS, deduplicate_valid_events
from tastefit.operators.profiling import enrich_with_movies
from tastefit.queries import inputs
from tastefit.sources.scratch import new_scratch_path
from tastefit.sources.snapshots import publish_snapshot


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of each rating quartile, without handling cold-start users or movies."""
    return stratified.stratified_split(
        inputs.ratings(spark, data_dir), holdout.TEST_SHARE
    )


def validation_split(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the dev and validation sets, enriched with movie metadata.

    The ``returned`` column flags cold-start rows that were moved back to dev.
    """
    split = holdout.split_validation(inputs.ratings(spark, data_dir))
    movies = inputs.movies(spark, data_dir)
    non_holdout = split.unheld.selectExpr(*RATING_COLUMNS, "false AS returned")
    dev = non_holdout.union(split.cold.selectExpr(*RATING_COLUMNS, "true"))
    snapshot = publish_snapshot(
        out or new_scratch_path(spark, "validation-split"),
        {
            "dev": enrich_with_movies(dev, movies),
            "validation": enrich_with_movies(split.warm, movies),
        },
    )
    columns = (*RATING_COLUMNS, "title", "genres")
    validation = snapshot["validation"].selectExpr(*columns, "'validation'", "false")
    return (
        snapshot["dev"]
        .selectExpr(*columns, "'dev' AS subset", "returned")
        .union(validation)
    )


def holdout_split(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save both holdout splits and label every rating as train, test, validation or dropped."""
    snapshot = publish_snapshot(
        out or new_scratch_path(spark, "sets"),
        inputs.get_rating_sets(spark, data_dir).tables(),
    )
    return holdout.RatingSets.stored_in(snapshot).labelled()


def restore_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev set, including cold-start rows moved back from the validation holdout."""
    return inputs.dev(spark, data_dir)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev set with each row labelled ``train``, ``test`` or ``dropped``."""
    return (
        inputs.get_rating_sets(spark, data_dir)
        .labelled()
        .filter("subset != 'validation'")
    )


def cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout's cold-start rows, indicating which of their IDs were unseen."""
    return holdout.get_cold_start_rows(inputs.ratings(spark, data_dir))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-subset and overall rating distributions after cold-start handling."""
    return holdout.compute_split_balance(inputs.get_rating_sets(spark, data_dir))


def warm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed events whose user and movie both appear in the historical ratings."""
    events = deduplicate_valid_events(inputs.read_feed(spark, data_dir)).select(
        "event_id", *RATING_COLUMNS
    )
    return entities.filter_warm_rows(events, inputs.ratings(spark, data_dir))
