"""Drift alerts for movies whose live ratings stay above or below a fixed model's predictions.

Each movie has the two sums of a CUSUM detector (Page 1954) in Spark's state store. Movies are
hashed into groups that share one state row, because the overhead of a call per movie would far
exceed the cost of processing its few events. A group's timeout is set by its longest-idle movie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tastefit.functions.dates import MICROS_PER_HOUR
from tastefit.functions.numbers import TIE_DECIMALS
from tastefit.models.effects import EffectsModel
from tastefit.session import register_module_by_value
from tastefit.sources.increments import appended
from tastefit.streaming.delivery import StreamingJob, deduplicate_within_batches

register_module_by_value(__name__)

EVENT_COLUMNS = ["logged", "event_id", "movie_id", "error"]
ALERT_COLUMNS = ["event_id", "movie_id", "logged", "direction", "score"]
ALERT_SCHEMA = (
    "event_id bigint, movie_id bigint, logged bigint, direction string, score double"
)
STATE_SCHEMA = "movies array<struct<movie_id bigint, logged bigint, event_id bigint, up double, down double>>"

# Spark's watermark starts in 1970 and pandas timestamps end in 2262, so the watermark column is
# clamped to this range of epoch microseconds. The detector itself uses the unclamped timestamps.
EVENT_TIME_RANGE = 1000, 2**63 // 1024


class MovieDriftState(NamedTuple):
    """A movie's last processed event and the resulting CUSUM sums."""

    logged: int
    event_id: int
    up: float
    down: float


@dataclass(frozen=True)
class DriftDetector:
    """Two-sided CUSUM that sums errors beyond ``slack`` and alerts when a sum exceeds ``limit``.

    Both sums reset to 0 after an alert, and after more than ``idle_hours`` without an event.
    """

    slack: float = 0.25
    limit: float = 4.0
    idle_hours: int = 168

    def advance(
        self, movie_states: dict[int, MovieDriftState], events: pd.DataFrame
    ) -> Iterator[tuple]:
        """Update ``movie_states`` from sorted events and yield alerts as ``ALERT_SCHEMA`` rows."""
        idle_micros = self.idle_hours * MICROS_PER_HOUR
        for logged, event_id, movie_id, error in events[EVENT_COLUMNS].itertuples(
            index=False, name=None
        ):
            previous = movie_states.get(movie_id)
            up = 0.0
            down = 0.0
            if previous and (logged, event_id) <= (previous.logged, previous.event_id):
                continue
            if previous and logged - previous.logged <= idle_micros:
                up, down = previous.up, previous.down
            up = max(0.0, up + error - self.slack)
            down = max(0.0, down - error - self.slack)
            if round(score := max(up, down), TIE_DECIMALS) > self.limit:
                yield event_id, movie_id, logged, "up" if up > down else "down", score
                up = down = 0.0
            movie_states[movie_id] = MovieDriftState(logged, event_id, up, down)

    def on_group(
        self, _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Process a group's micro-batch or timeout. The watermark delay is ``idle_hours``."""
        watermark = state.getCurrentWatermarkMs() * 1000 or -math.inf
        stored = state.get[0] if state.exists else ()
        movie_states = {
            movie_id: MovieDriftState(*fields)
            for movie_id, *fields in stored
            if fields[0] >= watermark
        }
        if not state.hasTimedOut:
            events = pd.concat(
                batch.loc[batch.logged >= watermark, EVENT_COLUMNS] for batch in batches
            )
            if alerts := list(
                self.advance(movie_states, events.sort_values(EVENT_COLUMNS[:2]))
            ):
                yield pd.DataFrame(alerts, columns=ALERT_COLUMNS)
        if movie_states:
            state.update(
                (
                    [
                        (movie_id, *movie_state)
                        for movie_id, movie_state in movie_states.items()
                    ],
                )
            )
            min_logged = min(
                movie_state.logged for movie_state in movie_states.values()
            )
            state.setTimeoutTimestamp(max(min_logged // 1000, 1))
        elif state.exists:
            state.remove()


class MovieDrift(StreamingJob):
    """Detect drift and store alerts for a feed ordered by ``logged_at`` and ``event_id``.

    Order within a batch does not matter. An event is treated as a redelivery if an earlier batch
    had a newer event for its movie, or if it lags the feed by more than ``idle_hours``. CUSUM is
    sequential, so one task processes all of a movie's events in a batch; limit the batch size.
    """

    files_per_batch = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        detector: DriftDetector = DriftDetector(),
        groups: int = 256,
    ) -> None:
        """``groups`` must not change across restarts; use one group per 10,000 active movies."""
        self.detector, self.groups = detector, groups
        super().__init__(spark, folder, {"alerts": appended})

    def start(
        self, feed: DataFrame, model: EffectsModel, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming ``feed``. Unseen users and movies default to an effect of 0."""
        min_time, max_time = EVENT_TIME_RANGE
        scored = self.fixed_model(model.save).predict_stream(
            deduplicate_within_batches(feed)
        )
        errors = scored.where("fallback_pred IS NOT NULL").selectExpr(
            f"pmod(xxhash64(movie_id), {self.groups}) AS movie_group",
            *("unix_micros(logged_at) AS logged", "event_id", "movie_id"),
            "rating - fallback_pred AS error",
            f"timestamp_micros(least(greatest(logged, {min_time}), {max_time})) AS clock",
        )
        alerts = (
            errors.withWatermark("clock", f"{self.detector.idle_hours} hours")
            .groupBy("movie_group")
            .applyInPandasWithState(
                self.detector.on_group,
                ALERT_SCHEMA,
                STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .withColumn("logged", F.timestamp_micros("logged"))
            .withColumnRenamed("logged", "logged_at")
        )
        return self.follow(alerts, lambda batch: {"alerts": batch}, every)

    def read(self) -> DataFrame:
        """Return ``(event_id, movie_id, logged_at, direction, score)`` for every alert so far."""
        return self.store.read()["alerts"]

    def tracked_movies(self) -> DataFrame:
        """Return the last event and CUSUM sums of each movie in the state store."""
        state = self.store.spark.read.format("statestore").load(
            f"{self.folder}/checkpoint"
        )
        return state.selectExpr("inline(value.groupState.movies)")
