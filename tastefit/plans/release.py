"""Publish releases: current ratings, the model fitted on them, and per-user recommendations.

A release is a single snapshot, so readers switch to it atomically, and its folder also serves as a
model folder. Every release after the first includes ``changes``, the diff from the previous
release's recommendation lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.models.effects import (
    DEFAULT_LAMBDA,
    EffectsModel,
    MovieSums,
    user_effects,
)
from tastefit.models.recommend import LIST_LENGTH, recommend_unrated
from tastefit.operators.multisets import checksum
from tastefit.operators.partitioning import KeyPartitionedRows
from tastefit.plans.upkeep import (
    events_to_versions,
    latest_per_pair,
    ratings_to_versions,
)
from tastefit.session import run_concurrently
from tastefit.sources.scratch import short_lived_tables
from tastefit.sources.snapshots import SnapshotWriter, Snapshot, find_latest_snapshot

OUTCOME_EXPR = """CASE WHEN old_place IS NULL THEN 'added' WHEN new_place IS NULL THEN 'removed'
    ELSE 'moved' END"""


def publish_release(
    history: DataFrame,
    feed: DataFrame,
    folder: str,
    lam: float = DEFAULT_LAMBDA,
    k: int = LIST_LENGTH,
) -> Snapshot:
    """Upsert ``feed`` into the current release's ratings, refit, and publish a new release.

    An empty folder is initialized with a release built from ``history`` alone. The latest version
    of each user-movie pair is kept, so merged events can be replayed or omitted. If the current
    release was built from the same rows and settings, it is returned unchanged. An interrupted run
    is safe to retry.
    """
    history_versions = ratings_to_versions(history)
    events = events_to_versions(feed).distinct()
    history_checksum, feed_checksum = run_concurrently(
        lambda: checksum(history_versions), lambda: checksum(events)
    )
    inputs = {
        "history": history_checksum,
        "feed": feed_checksum,
        "lam": float(lam),
        "k": k,
    }
    current = find_latest_snapshot(history.sparkSession, folder)
    current = current or _build_release(
        history_versions, folder, inputs | {"feed": None}
    )
    if inputs.items() <= current.facts.items():
        return current
    updates = (
        events
        if current.facts["history"] == history_checksum
        else events.union(history_versions)
    )
    return _build_release(
        current["ratings"].unionByName(updates), folder, inputs, current
    )


def _build_release(
    versions: DataFrame, folder: str, inputs: dict, previous: Snapshot | None = None
) -> Snapshot:
    """Build and commit a release, staging each table once and reading it back for the next."""
    writer = SnapshotWriter(versions.sparkSession, folder)
    lam = inputs["lam"]
    k = inputs["k"]
    with short_lived_tables():
        # Keep each user's ratings in one file so partial aggregation reduces later shuffles by user.
        latest_ratings = KeyPartitionedRows.of(versions, ["user_id"]).apply(
            latest_per_pair
        )
        ratings = writer.add({"ratings": latest_ratings}, **inputs)["ratings"]
        sums = MovieSums.of(ratings)
        model_snapshot = EffectsModel(
            lam, sums, user_effects(ratings, sums, lam)
        ).add_to(writer)
        recommendations = recommend_unrated(
            EffectsModel.stored_in(model_snapshot), ratings, k
        )
        recommendations = writer.add({"lists": recommendations})["lists"]
    if previous:
        writer.add(
            {
                "changes": diff_recommendations(
                    previous["lists"], recommendations, max(k, previous.facts["k"])
                )
            }
        )
    return writer.commit()


def diff_recommendations(
    old: DataFrame, new: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return a row for each user and movie whose rank differs between two sets of top-``k`` lists.

    ``old_place`` or ``new_place`` is null if the movie is not on that list. Each list is aggregated
    into one row before the shuffle, and only changed lists are exploded again.
    """

    def build_ranked_array(side: str) -> Column:
        movie_ids = (
            F.expr(f"max(IF({side} = {rank}, movie_id, NULL))")
            for rank in range(1, k + 1)
        )
        return F.array(*movie_ids).alias(side)

    old = old.withColumnRenamed("place", "old")
    new = new.withColumnRenamed("place", "new")
    rank_exprs = (
        f"int(nullif(array_position({s}, movie_id), 0)) AS {s}_place"
        for s in ("old", "new")
    )
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(build_ranked_array("old"), build_ranked_array("new"))
        .filter("old != new")
        .selectExpr("*", "explode(array_union(old, new)) AS movie_id")
        .selectExpr("user_id", "movie_id", *rank_exprs)
        .filter("old_place IS DISTINCT FROM new_place")
        .withColumn("outcome", F.expr(OUTCOME_EXPR))
    )
