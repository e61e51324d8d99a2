"""Incrementally update stored ratings, catalogues and models. All merges are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.functions.dates import valid_epoch_seconds
from tastefit.models.effects import EffectsModel, MovieSums, fit_and_store, movie_totals
from tastefit.operators.cleaning import (
    PAIR_KEYS,
    RATING_COLUMNS,
    filter_valid_ratings,
    deduplicate_valid_events,
)
from tastefit.operators.joins import fits_broadcast
from tastefit.operators.timelines import with_neighbours
from tastefit.sources import text
from tastefit.sources.increments import IncrementalTables, make_sum_combiner
from tastefit.sources.scratch import materialize
from tastefit.sources.snapshots import get_latest_snapshot, publish_snapshot

# After this many model refreshes, the applied events are compacted into a single snapshot.
MAX_EVENT_PARTS = 64

# Sorts the versions of a user-movie pair from oldest to latest, with nulls first.
VERSION_ORDER = ("rated_at", "event_id", "rating")


def ratings_to_versions(ratings: DataFrame) -> DataFrame:
    """Convert valid historical ratings to version records."""
    source_exprs = "bigint(NULL) AS event_id", "true AS in_history"
    return filter_valid_ratings(ratings).selectExpr(*RATING_COLUMNS, *source_exprs)


def events_to_versions(events: DataFrame) -> DataFrame:
    """Convert valid feed events to version records."""
    return filter_valid_ratings(events).selectExpr(
        *RATING_COLUMNS, "event_id", "false AS in_history"
    )


def latest_per_pair(versions: DataFrame) -> DataFrame:
    """Return the latest version of each user-movie pair.

    Struct ordering puts nulls first, so a null timestamp counts as the oldest. On equal
    timestamps, an event takes precedence over a historical rating, whose ``event_id`` is null.
    """
    return (
        versions.groupBy(*PAIR_KEYS)
        .agg(
            F.max(F.struct(*VERSION_ORDER)).alias("winner"),
            F.max("in_history").alias("in_history"),
        )
        .select(
            *PAIR_KEYS,
            "winner.event_id",
            "winner.rating",
            "winner.rated_at",
            "in_history",
        )
    )


def build_version_history(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per distinct version of each user-movie pair.

    Each row includes its version number, the previous rating and the time it was replaced.
    ``gap_seconds`` is null unless both timestamps fall in the years 1970 to 9999.
    ``is_current`` flags the version that :func:`latest_per_pair` returns.
    """
    versions = (
        ratings_to_versions(ratings).union(events_to_versions(feed)).drop("in_history")
    )
    return with_neighbours(versions, PAIR_KEYS, VERSION_ORDER, distinct=True).select(
        *PAIR_KEYS,
        F.col("position").alias("version_no"),
        *("event_id", "rating", "rated_at"),
        F.col("previous.rating").alias("previous_rating"),
        (
            valid_epoch_seconds("rated_at") - valid_epoch_seconds("previous.rated_at")
        ).alias("gap_seconds"),
        F.col("following.rated_at").alias("replaced_at"),
        F.isnull("following").alias("is_current"),
    )


class CurrentRatings:
    """A stored table of each user's latest rating of each movie."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.store = IncrementalTables(spark, store_dir, {"ratings": latest_per_pair})

    @staticmethod
    def changes(events: DataFrame) -> dict[str, DataFrame]:
        """Convert feed events to an increment. The store deduplicates redelivered events."""
        return {"ratings": events_to_versions(events)}

    def load_history(self, ratings: DataFrame) -> None:
        self.store.add({"ratings": ratings_to_versions(ratings)})

    def merge(self, events: DataFrame) -> None:
        """Upsert feed events, writing only the increment."""
        self.store.add(self.changes(events))

    def read(self) -> DataFrame:
        """Return the current ratings with each pair's ``outcome``: kept, updated or inserted."""
        outcome = F.expr(
            "CASE WHEN event_id IS NULL THEN 'kept'"
            " WHEN in_history THEN 'updated' ELSE 'inserted' END"
        )
        return self._winners().withColumn("outcome", outcome).drop("in_history")

    def _winners(self) -> DataFrame:
        """Return the latest version of each pair across the base table and its increments.

        If the increment keys are small enough to broadcast, only the affected pairs are shuffled.
        """
        base, increments = self.store.layers("ratings")
        if increments is None:
            return base
        if not fits_broadcast(base.sparkSession, increments.count(), len(PAIR_KEYS)):
            return latest_per_pair(base.unionByName(increments))
        affected_keys = F.broadcast(increments.select(*PAIR_KEYS))
        candidates = base.join(affected_keys, list(PAIR_KEYS), "left_semi").unionByName(
            increments
        )
        return base.join(affected_keys, list(PAIR_KEYS), "left_anti").unionByName(
            latest_per_pair(candidates)
        )


def store_catalogue(movies: DataFrame, store_dir: str) -> None:
    """Write the initial catalogue snapshot for :func:`merge_catalogue_file` to update."""
    publish_snapshot(store_dir, {"movies": movies})


def merge_catalogue(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing catalogue and record each movie's ``outcome``."""
    entry = F.struct("title", "genres")
    old = existing.select("movie_id", entry.alias("old"))
    new = updates.select("movie_id", entry.alias("new"))
    outcome = (
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'"
        " WHEN old <=> new THEN 'unchanged' ELSE 'updated' END"
    )
    return (
        old.join(new, "movie_id", "full")
        .selectExpr("movie_id", "coalesce(new, old) AS entry", f"{outcome} AS outcome")
        .select("movie_id", "entry.*", "outcome")
    )


def merge_catalogue_file(
    spark: SparkSession, catalogue_path: str, store_dir: str
) -> DataFrame:
    """Upsert a catalogue export into the catalogue in ``store_dir`` and return the result."""
    updates = text.deduplicate_catalogue(
        text.read_catalogue_files(spark, catalogue_path)
    )
    merged = merge_catalogue(get_latest_snapshot(spark, store_dir)["movies"], updates)
    return publish_snapshot(store_dir, {"movies": merged})["movies"]


def refresh_stored_model(
    model_dir: str, history: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply new feed events to the model in ``model_dir``.

    ``history`` holds the valid ratings the model was originally fitted on. Each snapshot records
    the events it added, so no event is applied twice. Movie totals are updated incrementally from
    the new events. User effects need one pass over all ratings because they depend on the updated
    movie effects. Returns ``(kind, entity_id, n, old_effect, new_effect)``.
    """
    snapshot = get_latest_snapshot(history.sparkSession, model_dir)
    old_model = new_model = EffectsModel.stored_in(snapshot)
    events = deduplicate_valid_events(feed).select("event_id", *PAIR_KEYS, "rating")
    parts = snapshot.parts if "events" in snapshot else []
    applied_events = snapshot.read("events", parts) if parts else events.limit(0)
    new_events = materialize(events.join(applied_events, "event_id", "left_anti"))
    if not new_events.isEmpty():
        applied_events = applied_events.unionByName(new_events)
        totals = make_sum_combiner("movie_id")(
            old_model.sums.totals.unionByName(movie_totals(new_events))
        )
        ratings = history.select(*PAIR_KEYS, "rating").unionByName(
            applied_events.drop("event_id")
        )
        sums = MovieSums.from_totals(materialize(totals))
        parts, events_to_write = (
            (parts, new_events)
            if len(parts) < MAX_EVENT_PARTS
            else ([], applied_events)
        )
        new_model = fit_and_store(
            ratings,
            model_dir,
            old_model.lam,
            sums,
            {"builds_on": parts},
            events=events_to_write,
        )
    old_effects = old_model.entities().selectExpr(
        "kind", "entity_id", "effect AS old_effect"
    )
    return (
        new_model.entities()
        .join(old_effects, ["kind", "entity_id"], "left")
        .selectExpr("kind", "entity_id", "n", "old_effect", "effect AS new_effect")
    )
