"""Session windows over the rating stream, each emitted once when it can no longer be extended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.functions.dates import valid_epoch_seconds
from tastefit.operators.chronology import SESSION_GAP_SECONDS
from tastefit.operators.timelines import sessions
from tastefit.sources.increments import Increment, TableOverwrite, appended
from tastefit.sources.scratch import materialize
from tastefit.streaming.ordered import OrderedFeedJob

MICROS_PER_SECOND = 1_000_000


class LiveSessions(OrderedFeedJob):
    """Sessionize each user's ratings, splitting on inactivity longer than ``gap_seconds``.

    The event time, ``moment``, is ``rated_at``, or ``logged_at`` in seconds if ``rated_at`` is
    unknown or in the future. An event up to ``lateness_seconds`` behind the watermark can still
    extend an open session at either end or merge two sessions. Older events are written to
    ``late_events`` instead.

    An open session is a single row in ``open_sessions`` regardless of its length, and moves to
    ``closed_sessions`` once no on-time event can extend it. To handle skew, a hot user's events in
    a batch are split across sorted ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        lateness_seconds: int = 6 * 3600,
        memory_hours: int = 48,
    ) -> None:
        """The stored tables depend on all three durations; do not change them across restarts."""
        if min(gap_seconds, lateness_seconds, memory_hours) < 0:
            raise ValueError("the gap, the lateness and the memory cannot be negative")
        self.gap = gap_seconds
        self.lateness = lateness_seconds
        combiners = dict.fromkeys(
            ("closed_sessions", "late_events", "open_sessions"), appended
        )
        super().__init__(spark, folder, combiners, memory_hours)

    def read(self) -> DataFrame:
        """Return ``(user_id, started_at, ended_at, n, mean_rating, is_closed)`` per session."""
        tables = self.store.read()
        closed_sessions = tables["closed_sessions"].withColumn("is_closed", F.lit(True))
        return closed_sessions.union(
            tables["open_sessions"].selectExpr("*", "false")
        ).selectExpr(
            *("user_id", "started AS started_at", "ended AS ended_at", "n"),
            *("total / n AS mean_rating", "is_closed"),
        )

    def _event_time(self) -> Column:
        return F.least(
            valid_epoch_seconds("rated_at"), F.unix_seconds("logged_at")
        ).alias("moment")

    def _advance(
        self, events: DataFrame, prev_watermark: int, new_watermark: int
    ) -> Increment:
        watermark_seconds = F.greatest(
            F.unix_seconds("logged_at"), F.lit(prev_watermark // MICROS_PER_SECOND)
        )
        is_late = F.col("moment") < watermark_seconds - self.lateness
        event_sessions = events.filter(~is_late).selectExpr(
            "user_id",
            "moment AS started",
            "moment AS ended",
            "1L AS n",
            "rating AS total",
        )
        partial_sessions = event_sessions.unionByName(
            self._stored("open_sessions", event_sessions)
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n", "total"))
        merged = sessions(
            partial_sessions,
            ["user_id"],
            "started",
            self.gap,
            *sum_exprs,
            until="ended",
        )
        merged = materialize(merged.drop("session_no"))
        is_closed = (
            F.col("ended") + self.gap
            < new_watermark // MICROS_PER_SECOND - self.lateness
        )
        return {
            "open_sessions": TableOverwrite(merged.filter(~is_closed)),
            "closed_sessions": merged.filter(is_closed),
            "late_events": events.filter(is_late).drop("logged"),
        }
