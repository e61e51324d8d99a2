"""Daily tumbling windows over the rating stream, each emitted once when it is finalized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.functions.dates import MICROS_PER_HOUR, rating_day
from tastefit.sources.increments import (
    Increment,
    TableOverwrite,
    appended,
    make_sum_combiner,
)
from tastefit.streaming.ordered import MICROS_PER_DAY, OrderedFeedJob

DAILY_MOVIE_KEY = ("rating_day", "movie_id")


class ClosedDays(OrderedFeedJob):
    """Compute the final daily rating count and mean per movie from a feed ordered by ``logged_at``.

    A day closes when the watermark reaches its deadline, ``deadline_hours`` after its start. Its
    aggregates then move from ``open_days`` to ``closed_days``. Events logged at or after the
    deadline, or arriving after their day has closed, are written to ``late_events`` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline_hours: int = 48,
        memory_hours: int = 48,
    ) -> None:
        """The stored tables depend on both durations, so they must not change across restarts."""
        self.deadline = deadline_hours * MICROS_PER_HOUR
        combiners = {
            "closed_days": appended,
            "late_events": appended,
            "open_days": make_sum_combiner(*DAILY_MOVIE_KEY),
        }
        super().__init__(spark, folder, combiners, memory_hours)

    def read(self) -> DataFrame:
        """Return ``(rating_day, movie_id, n_on_time, mean_rating, n_late)`` for closed days."""
        tables = self.store.read()
        late_events = tables["late_events"].filter(
            self._closed_by(tables["watermark"].first().logged)
        )
        return (
            tables["closed_days"]
            .selectExpr(*DAILY_MOVIE_KEY, "n_on_time", "mean_rating", "0L AS n_late")
            .union(late_events.selectExpr(*DAILY_MOVIE_KEY, "0L", "NULL", "1L"))
            .transform(make_sum_combiner(*DAILY_MOVIE_KEY))
        )

    def _event_time(self) -> Column:
        return rating_day()

    def _closed_by(self, watermark: Column | int) -> Column:
        day_start = F.unix_date("rating_day").cast("bigint") * MICROS_PER_DAY
        return day_start + self.deadline <= watermark

    def _advance(
        self, events: DataFrame, prev_watermark: int, new_watermark: int
    ) -> Increment:
        is_late = self._closed_by(F.greatest("logged", F.lit(prev_watermark)))
        totals = events.filter(~is_late).selectExpr(
            *DAILY_MOVIE_KEY, "1L AS n_on_time", "rating AS total"
        )
        open_days = totals
        if (new_watermark - self.deadline) // MICROS_PER_DAY > (
            prev_watermark - self.deadline
        ) // MICROS_PER_DAY:
            totals = make_sum_combiner(*DAILY_MOVIE_KEY)(
                totals.unionByName(self._stored("open_days", totals))
            )
            open_days = TableOverwrite(totals.filter(~self._closed_by(new_watermark)))
        closed_days = totals.filter(self._closed_by(new_watermark))
        mean_expr = "total / n_on_time AS mean_rating"
        return {
            "open_days": open_days,
            "closed_days": closed_days.selectExpr(
                *DAILY_MOVIE_KEY, "n_on_time", mean_expr
            ),
            "late_events": events.filter(is_late).drop("logged"),
        }
