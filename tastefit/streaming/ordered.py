"""Finalized event-time windows, with state that stays bounded however long the stream runs.

The watermark is the maximum ``logged_at`` seen, while windows are based on ``rated_at``. Spark's
built-in watermark must use the window column and silently drops late data, so these jobs store the
watermark and the open windows alongside their results, and commit them all atomically.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastefit.functions.dates import MICROS_PER_HOUR
from tastefit.operators.cleaning import filter_valid_ratings
from tastefit.sources.increments import Combiner, Increment, TableOverwrite, appended
from tastefit.sources.scratch import materialize
from tastefit.sources.tables import create_local_dataframe
from tastefit.streaming.delivery import StreamingJob

MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Initial watermark, used until the first event arrives.
MIN_EVENT_TIME = -(2**62)


class OrderedFeedJob(StreamingJob, ABC):
    """Base class for jobs that process each valid event once from a feed ordered by ``logged_at``.

    Duplicate and out-of-order events are handled up to ``memory_hours`` behind the watermark. Older
    events cannot be deduplicated, so they are written to ``stragglers`` and excluded from results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combiners: Mapping[str, Combiner],
        memory_hours: int,
    ) -> None:
        self.memory = memory_hours * MICROS_PER_HOUR
        state_combiners = {
            "stragglers": lambda events: events.distinct(),
            "recent_events": appended,
            "watermark": lambda watermarks: watermarks.agg(
                F.max("logged").alias("logged")
            ),
        }
        super().__init__(spark, folder, {**combiners, **state_combiners})

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        time_columns = self._event_time(), F.unix_micros("logged_at").alias("logged")
        return self.follow(
            filter_valid_ratings(feed).select("*", *time_columns),
            self._increment,
            every,
        )

    @abstractmethod
    def _event_time(self) -> Column:
        """Return the aliased column used to assign events to windows."""

    @abstractmethod
    def _advance(
        self, events: DataFrame, prev_watermark: int, new_watermark: int
    ) -> Increment:
        """Return the table updates for new events. Both watermarks are in epoch microseconds."""

    def _stored(self, table: str, template: DataFrame) -> DataFrame:
        return (
            self.store.increments(table) if self.store.exists() else template.limit(0)
        )

    def _increment(self, batch: DataFrame) -> Increment:
        watermark_rows = self._stored("watermark", batch).select("logged").collect()
        prev_watermark = max(
            (row.logged for row in watermark_rows), default=MIN_EVENT_TIME
        )
        min_logged, max_logged = (
            batch.agg(F.min("logged"), F.max("logged")).fillna(prev_watermark).first()
        )
        new_watermark = max(prev_watermark, max_logged)
        in_retention = F.col("logged") >= prev_watermark - self.memory

        # Redeliveries keep their original timestamp, so an in-order batch joins to few stored IDs.
        recent_ids = self._stored("recent_events", batch.select("event_id", "logged"))
        new_events = batch.filter(in_retention).distinct()
        if min_logged <= prev_watermark:
            new_events = new_events.join(
                recent_ids.filter(F.col("logged") >= min_logged),
                "event_id",
                "left_anti",
            )
        events = materialize(new_events)
        event_ids = events.select(*recent_ids.columns)
        if new_watermark // MICROS_PER_DAY > prev_watermark // MICROS_PER_DAY:
            event_ids = TableOverwrite(
                recent_ids.union(event_ids).filter(
                    F.col("logged") >= new_watermark - self.memory
                )
            )
        return {
            **self._advance(events, prev_watermark, new_watermark),
            "recent_events": event_ids,
            "stragglers": batch.filter(~in_retention).drop("logged"),
            "watermark": create_local_dataframe(
                batch.sparkSession, [(new_watermark,)], "logged bigint"
            ),
        }
