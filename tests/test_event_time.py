"""Test the streaming jobs that evict state: finalized daily stats, sessions and drift alerts.

Results are compared with sequential reference implementations across restarts.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from statistics import fmean

import pytest

from tastefit.models.effects import EffectsModel
from tastefit.queries import live
from tastefit.sources import increments
from tastefit.sources.snapshots import get_latest_snapshot
from tastefit.sources.tables import stream_table
from tastefit.streaming.closing import ClosedDays
from tastefit.streaming.drift import MovieDrift
from tastefit.streaming.sessions import LiveSessions
from tests.by_hand import fit, group_rows, deduplicate_usable_events
from tests.samples import FEED_START, NAN, make_edge_case_feed, random_ratings
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    to_sorted_rows,
    settings,
    stopped_at_commit,
)

HOUR = timedelta(hours=1)
DAY = timedelta(1)
WEEK = timedelta(7)
INSTANT = timedelta.resolution


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends any given events to the feed and runs a job on pending data."""

    def append_and_process(job, events, *model_args):
        if events:
            append_parquet_file(tmp_path, "rating_feed", events)
        job.start(
            stream_table(spark, str(tmp_path), "rating_feed"), *model_args
        ).awaitTermination()

    return append_and_process


def make_ordered_feed(days):
    """Build a sorted feed with duplicates, an invalid event and whole-hour times to force ties."""
    rng, events = random.Random(0), []
    for event_id, (user_id, movie_id, rating, _) in enumerate(
        random_ratings(900, users=60, movies=40, seed=3)
    ):
        logged_at = FEED_START + HOUR * rng.randrange(24 * days)
        rated_at = int(
            (
                logged_at - HOUR * rng.choice([0, 0, 0, 20, 30, 48, 9000, -100])
            ).timestamp()
        )
        event = (
            event_id,
            user_id,
            movie_id * (event_id % 3 > 0),
            rating + movie_id % 3 - 1,
            rated_at if event_id % 10 else None,
        )
        events += [(*event, logged_at)] * rng.choice([1, 1, 1, 3])
    events += [(1000, 1, 1, NAN, 0, FEED_START + 2 * days * DAY)]
    return sorted(events, key=lambda event: (event[5], event[0]))


def split_into_overlapping_batches(events, num_batches):
    """Split events into consecutive batches, each reversed and overlapping the previous one."""
    batch_size = len(events) // num_batches + 1
    return [
        events[max(start - 5, 0) : start + batch_size][::-1]
        for start in range(0, len(events), batch_size)
    ]


def deadline(event):
    rated_at = event[5] if event[4] is None else datetime.fromtimestamp(event[4], UTC)
    return rated_at.replace(hour=0, minute=0, second=0, microsecond=0) + 2 * DAY


def reference_finalized_daily_stats(feed):
    events = deduplicate_usable_events(feed)
    for (cutoff, movie_id), day_events in group_rows(
        events, lambda event: (deadline(event), event[2])
    ).items():
        on_time_ratings = [event[3] for event in day_events if event[5] < cutoff]
        if cutoff <= events[-1][5]:
            mean = fmean(on_time_ratings) if on_time_ratings else None
            yield (cutoff - 2 * DAY).date(), movie_id, len(on_time_ratings), mean, len(
                day_events
            ) - len(on_time_ratings)


def test_days_are_finalized_once_and_evicted_across_restarts(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(increments, "FOLD_AFTER", 3)
    job, delivered, published = ClosedDays(spark, f"{tmp_path}/job"), [], []
    feed = make_ordered_feed(days=12)
    for batch_index, batch in enumerate(
        [*split_into_overlapping_batches(feed[:-12], 3), feed[-12:]]
    ):
        if batch_index == 1:
            for committed in (False, True):
                with stopped_at_commit(committed=committed):
                    deliver(job, [] if committed else batch)
        deliver(job, [] if batch_index == 1 else batch)
        delivered += batch
        assert_same_rows(job.read(), reference_finalized_daily_stats(delivered))
        previously_published, published = published, to_sorted_rows(
            job.store.increments("closed_days")
        )
        assert set(previously_published) <= set(published)
        assert len({row[:2] for row in published}) == len(published)

    events = deduplicate_usable_events(feed)
    max_logged_at = events[-1][5]
    tables = job.store.read()
    late_events = [event for event in events if event[5] >= deadline(event)]
    assert_same_rows(tables["late_events"].drop("rating_day"), late_events)
    assert (
        min(to_sorted_rows(job.store.increments("open_days")))[0]
        == (max_logged_at - DAY).date()
    )
    assert tables["recent_events"].count() <= sum(
        event[5] >= max_logged_at - 3 * DAY for event in events
    )
    assert tables["stragglers"].isEmpty()


def test_event_at_deadline_is_late_and_out_of_order_events_are_retained(
    spark, tmp_path, deliver
):
    def make_event(event_id, logged_at, rated_at=FEED_START):
        return event_id, 1, 1, float(event_id), int(rated_at.timestamp()), logged_at

    job = ClosedDays(spark, f"{tmp_path}/job", memory_hours=5)
    cutoff = FEED_START + 2 * DAY
    deliver(job, [make_event(1, FEED_START), make_event(3, cutoff - INSTANT)])
    assert job.read().isEmpty()
    deliver(job, [make_event(4, cutoff)])
    assert_same_rows(job.read(), [(FEED_START.date(), 1, 2, 2.0, 1)])

    events_past_retention = [
        make_event(1, FEED_START),
        make_event(6, cutoff - 6 * HOUR),
    ]
    deliver(
        job,
        [
            make_event(3, cutoff - INSTANT),
            make_event(5, cutoff - HOUR),
            *events_past_retention,
        ],
    )
    assert_same_rows(job.read(), [(FEED_START.date(), 1, 2, 2.0, 2)])
    assert_same_rows(
        job.store.read()["stragglers"].drop("rating_day"), events_past_retention
    )


def reference_sessions(feed, gap_seconds, lateness_seconds):
    """Sessionize the on-time events and return ``(sessions, late_events)``."""

    def get_event_time(event):
        return min(event[4] or event[5].timestamp(), event[5].timestamp())

    events = deduplicate_usable_events(feed)
    sessions = []
    by_lateness = group_rows(
        events,
        lambda event: event[5].timestamp() - get_event_time(event) > lateness_seconds,
    )
    for user_id, user_events in group_rows(
        sorted(by_lateness[False], key=get_event_time), lambda event: event[1]
    ).items():
        boundaries = [
            i
            for i in range(1, len(user_events))
            if get_event_time(user_events[i]) - get_event_time(user_events[i - 1])
            > gap_seconds
        ]
        for session in (
            user_events[start:end]
            for start, end in zip([0, *boundaries], [*boundaries, None])
        ):
            is_closed = (
                get_event_time(session[-1]) + gap_seconds + lateness_seconds
                < events[-1][5].timestamp()
            )
            mean = fmean(event[3] for event in session)
            sessions.append(
                (
                    user_id,
                    get_event_time(session[0]),
                    get_event_time(session[-1]),
                    len(session),
                    mean,
                    is_closed,
                )
            )
    return sessions, by_lateness[True]


def test_sessions_close_once_and_match_reference_across_restarts(
    spark, tmp_path, deliver, scaled_out
):
    gap_and_lateness = 2 * 3600, 20 * 3600
    job = LiveSessions(spark, f"{tmp_path}/job", *gap_and_lateness)
    delivered = []
    feed = [
        (event_id, user_id * (event_id % 2), *rest)
        for event_id, user_id, *rest in make_ordered_feed(days=12)
    ]
    for batch_index, batch in enumerate(split_into_overlapping_batches(feed, 3)):
        if batch_index == 1:
            for committed in (False, True):
                with stopped_at_commit(committed=committed):
                    deliver(job, [] if committed else batch)
        deliver(job, [] if batch_index == 1 else batch)
        delivered += batch
        expected, late_events = reference_sessions(delivered, *gap_and_lateness)
        assert_same_rows(job.read(), expected)

    tables = job.store.read()
    assert_same_rows(tables["late_events"].drop("moment"), late_events)
    assert 0 < tables["open_sessions"].count() < len(expected) / 5
    assert sum(session[3] for session in expected) + len(late_events) == len(
        deduplicate_usable_events(feed)
    )


def test_event_at_lateness_limit_merges_two_open_sessions(spark, tmp_path, deliver):
    base_time = int(FEED_START.timestamp())

    def make_event(event_id, user_id, rated_offset, logged_offset):
        return (
            event_id,
            user_id,
            1,
            float(event_id),
            base_time + rated_offset,
            FEED_START + timedelta(0, logged_offset),
        )

    job = LiveSessions(spark, f"{tmp_path}/job", gap_seconds=10, lateness_seconds=100)
    deliver(
        job,
        [make_event(1, 1, 0, 0), make_event(2, 1, 20, 20), make_event(9, 2, 5000, 110)],
    )
    deliver(
        job,
        [
            make_event(3, 1, 10, 110),
            make_event(4, 1, 9, 110),
            make_event(5, 2, 131, 131),
        ],
    )
    expected = [
        (1, 0, 20, 3, 2.0, True),
        (2, 110, 110, 1, 9.0, False),
        (2, 131, 131, 1, 5, False),
    ]
    assert_same_rows(
        job.read(),
        [
            (user_id, base_time + start, base_time + end, *rest)
            for user_id, start, end, *rest in expected
        ],
    )
    assert_same_rows(job.store.read()["late_events"].select("event_id"), [(4,)])


def reference_drift_alerts(feed, model):
    for movie_id, movie_events in group_rows(
        deduplicate_usable_events(feed), lambda event: event[2]
    ).items():
        cusum_up = 0
        cusum_down = 0
        last_logged_at = movie_events[0][5]
        for event_id, user_id, _, rating, _, logged_at in movie_events:
            if logged_at - last_logged_at > WEEK:
                cusum_up = cusum_down = 0
            residual = rating - model.predict((user_id, movie_id))
            last_logged_at = logged_at
            cusum_up = max(0, cusum_up + residual - 0.25)
            cusum_down = max(0, cusum_down - residual - 0.25)
            for direction, score in (("up", cusum_up), ("down", cusum_down)):
                if round(score, 9) > 4:
                    yield event_id, movie_id, logged_at, direction, score
                    cusum_up = cusum_down = 0


def test_drift_alerts_match_reference_across_restarts_and_model_change(
    spark, tmp_path, deliver, ratings_of, scaled_out
):
    history = random_ratings(300)
    feed = make_ordered_feed(days=60)
    job = MovieDrift(spark, f"{tmp_path}/job", groups=8)
    first_batch, second_batch, third_batch = split_into_overlapping_batches(feed, 3)
    deliver(job, first_batch, EffectsModel.fit(ratings_of(history)))
    other_model = EffectsModel.fit(ratings_of(history[:20]))
    for committed in (False, True):
        with stopped_at_commit(committed=committed):
            deliver(job, [] if committed else second_batch, other_model)
    deliver(job, third_batch + first_batch, other_model)

    expected = list(reference_drift_alerts(feed, fit(history, 3)))
    assert {alert[3] for alert in expected} == {"up", "down"}
    assert_same_rows(job.read(), expected)
    events = deduplicate_usable_events(feed)
    active_movies = {
        (event[2],) for event in events if events[-1][5] - event[5] <= WEEK
    }
    assert len(active_movies) < 35
    assert_same_rows(job.tracked_movies().select("movie_id"), active_movies)


@pytest.mark.parametrize(
    "start", [FEED_START, FEED_START.replace(1960), FEED_START.replace(9000)]
)
def test_cusum_retains_state_for_exactly_one_week_and_alerts_only_above_threshold(
    spark, tmp_path, deliver, ratings_of, start
):
    job = MovieDrift(spark, f"{tmp_path}/job")
    model = EffectsModel.fit(ratings_of([(0, 0, 2.75)]))
    initial_events = [
        (10 * movie_id + i, 9, movie_id, 5.0, 0, start)
        for movie_id in (1, 2)
        for i in (0, 1)
    ]
    deliver(job, [*initial_events, (30, 9, 3, 3.0, 0, start + WEEK)], model)
    later_events = [
        (41, 9, 1, 3.5, 0, start + WEEK),
        (42, 9, 2, 5.0, 0, start + WEEK + INSTANT),
    ]
    deliver(job, later_events, model)
    assert_same_rows(job.read(), [(41, 1, start + WEEK, "up", 4.5)])


def test_resumed_query_reuses_stored_model(spark, tmp_path):
    def append_and_compute_rmse(run_name, ratings, events):
        append_parquet_file(tmp_path / run_name, "ratings", ratings)
        append_parquet_file(tmp_path / run_name, "rating_feed", events)
        return live.stream_daily_rmse(
            spark, f"{tmp_path}/{run_name}", f"{tmp_path}/{run_name}/job"
        )

    append_and_compute_rmse("resumed", random_ratings(300), make_edge_case_feed()[:200])
    resumed = append_and_compute_rmse(
        "resumed", random_ratings(50, seed=9), make_edge_case_feed()[200:]
    )
    assert_same_rows(
        resumed,
        append_and_compute_rmse("unbroken", random_ratings(300), make_edge_case_feed()),
    )
    assert get_latest_snapshot(spark, f"{tmp_path}/resumed/job/model").number == 1
