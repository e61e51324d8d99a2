"""Queries that build and save a table or model from historical ratings, then apply new data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tastefit.models.effects import fit_and_store
from tastefit.models.replay import replay_requests
from tastefit.plans.promotion import challenge_serving_model
from tastefit.plans.reconcile import reconcile_export
from tastefit.plans.release import publish_release
from tastefit.plans.scoring import score_requests
from tastefit.plans.upkeep import (
    CurrentRatings,
    refresh_stored_model,
    build_version_history,
)
from tastefit.queries import inputs
from tastefit.sources.scratch import new_scratch_path
from tastefit.sources.snapshots import publish_snapshot
from tastefit.sources.tables import read_table

# Start dates (UTC) of the event windows used to tune and to evaluate the challenger model.
TUNING_FROM = date(2025, 2, 12)
GATE_FROM = date(2025, 2, 19)


def upsert_rating_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the latest historical rating per user-movie pair and upsert the feed into that table."""
    current_ratings = CurrentRatings(
        spark, out or new_scratch_path(spark, "current-ratings")
    )
    current_ratings.load_history(inputs.ratings(spark, data_dir))
    current_ratings.merge(inputs.read_feed(spark, data_dir))
    return current_ratings.read().drop("event_id")


def refresh_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save a model on the history, update it with the feed and return effect changes."""
    history = inputs.ratings(spark, data_dir)
    model_dir = out or new_scratch_path(spark, "model")
    fit_and_store(history, model_dir)
    return refresh_stored_model(model_dir, history, inputs.read_feed(spark, data_dir))


def batch_score_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save a model on the history, then score every request, flagging unseen IDs."""
    output_dir = out or new_scratch_path(spark, "scoring")
    fit_and_store(inputs.ratings(spark, data_dir), f"{output_dir}/model")
    requests = read_table(spark, data_dir, "score_requests")
    return score_requests(requests, f"{output_dir}/model", f"{output_dir}/predictions")


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request using its user's ratings as of the request time, excluding later data."""
    requests = read_table(spark, data_dir, "score_requests")
    return replay_requests(
        requests, inputs.ratings(spark, data_dir), inputs.read_feed(spark, data_dir)
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Retune the model with the feed; promote it only if it performs better on the latest events."""
    history = inputs.ratings(spark, data_dir)
    feed = inputs.read_feed(spark, data_dir)
    serving_dir = out or new_scratch_path(spark, "serving")
    return challenge_serving_model(history, feed, serving_dir, TUNING_FROM, GATE_FROM)


def rating_version_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save every version of each rating, with its previous value and the time it was superseded."""
    versions = build_version_history(
        inputs.ratings(spark, data_dir), inputs.read_feed(spark, data_dir)
    )
    return publish_snapshot(
        out or new_scratch_path(spark, "versions"), {"versions": versions}
    )["versions"]


def reconcile_rating_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reconcile the export against the stored ratings and save the rows missing from each side."""
    ratings, export_lines = (
        read_table(spark, data_dir, table) for table in ("ratings", "rating_lines")
    )
    return reconcile_export(
        ratings, export_lines, out or new_scratch_path(spark, "reconciled")
    )["pairs"]


def publish_recommendation_release(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish new ratings, model and top-10 lists as one release and return the list changes."""
    history = inputs.ratings(spark, data_dir)
    feed = inputs.read_feed(spark, data_dir)
    return publish_release(history, feed, out or new_scratch_path(spark, "releases"))[
        "changes"
    ]
