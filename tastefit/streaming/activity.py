"""Streaming views of rating activity: current ratings, trending movies and newly active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastefit.functions.dates import timestamp_to_date
from tastefit.operators.activity import MIN_ACTIVE_USER_RATINGS, MOST_RATED_LIMIT
from tastefit.operators.ranking import top_k_per_group, top_k_with_ties
from tastefit.plans.upkeep import CurrentRatings
from tastefit.sources.increments import make_sum_combiner
from tastefit.sources.tables import create_local_dataframe
from tastefit.streaming.delivery import StreamingJob, deduplicate_events


class LatestRatings(StreamingJob):
    """Maintains the latest rating for each user and movie.

    The upsert is idempotent and independent of arrival order, so this job needs no streaming
    state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.ratings = CurrentRatings(spark, f"{folder}/tables")
        super().__init__(spark, folder, self.ratings.store.combiners)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        return self.follow(feed, self.ratings.changes, every)

    def read(self) -> DataFrame:
        return self.ratings.read().drop("outcome")


class TrendingMovies(StreamingJob):
    """Tracks the most-rated movies over sliding windows of consecutive days.

    Only counts per day and movie are stored, so a late event updates one row, not one per window.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, {"daily_counts": make_sum_combiner("day", "movie_id")}
        )

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        day = timestamp_to_date("logged_at").alias("day")
        counts = deduplicate_events(feed).select(day, "movie_id", F.expr("1L AS n"))
        return self.follow(counts, lambda batch: {"daily_counts": batch}, every)

    def read(self, days: int = 7, k: int = MOST_RATED_LIMIT) -> DataFrame:
        """Return ``(first_day, movie_id, n, place)`` for the top ``k`` per window, keeping ties."""
        exploded = self.store.read()["daily_counts"].selectExpr(
            "*", f"explode(sequence(0, {days - 1})) AS age"
        )
        grouped = exploded.groupBy(
            F.expr("date_sub(day, age) AS first_day"), "movie_id"
        )
        return top_k_with_ties(grouped.agg(F.sum("n").alias("n")), k, by=["first_day"])


class ActiveUsers(StreamingJob):
    """Tracks users in the feed who have reached ``min_ratings``, and their activating events.

    Besides a count and a sum, only each user's earliest ``min_ratings`` events are stored, since a
    later event can never become the activating event, even with late-arriving data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_ratings: int = MIN_ACTIVE_USER_RATINGS,
    ) -> None:
        self.min_ratings = min_ratings
        combiners = {
            "totals": make_sum_combiner("user_id"),
            "earliest_events": lambda events: self._numbered(events).drop("place"),
        }
        super().__init__(spark, folder, combiners)

    def start(
        self, feed: DataFrame, history: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Consume ``feed``; the first run seeds totals from the usable ratings in ``history``."""
        if not self.store.exists():
            totals = history.selectExpr(
                "user_id", "1L AS n", "0L AS n_streamed", "rating AS total"
            )
            schema = "user_id bigint, event_id bigint, logged_at timestamp"
            empty_events = create_local_dataframe(history.sparkSession, [], schema)
            self.store.add({"totals": totals, "earliest_events": empty_events})
        return self.follow(deduplicate_events(feed), self._increment, every)

    def read(self) -> DataFrame:
        """Return ``(user_id, n, mean_rating, activating_event, activated_at)`` per active user."""
        tables = self.store.read()
        active_users = tables["totals"].filter(
            f"n_streamed > 0 AND n >= {self.min_ratings}"
        )
        return (
            active_users.withColumn(
                "place", F.expr(f"{self.min_ratings} - (n - n_streamed)")
            )
            .join(
                self._numbered(tables["earliest_events"]), ["user_id", "place"], "left"
            )
            .selectExpr(
                "user_id",
                "n",
                "total / n AS mean_rating",
                "event_id AS activating_event",
                "logged_at AS activated_at",
            )
        )

    def _numbered(self, events: DataFrame) -> DataFrame:
        return top_k_per_group(
            events, ["user_id"], ["logged_at", "event_id"], self.min_ratings
        )

    @staticmethod
    def _increment(events: DataFrame) -> dict[str, DataFrame]:
        totals = events.selectExpr(
            "user_id", "1L AS n", "1L AS n_streamed", "rating AS total"
        )
        return {
            "totals": totals,
            "earliest_events": events.select("user_id", "event_id", "logged_at"),
        }
