"""Tests for streaming jobs with out-of-order batches and failures before and after a commit."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest

from tastefit.models.effects import EffectsModel
from tastefit.queries import inputs, live_sql
from tastefit.session import ROCKSDB_STATE_CONF
from tastefit.sources.tables import stream_table
from tastefit.streaming import ingest
from tastefit.streaming.activity import ActiveUsers, LatestRatings, TrendingMovies
from tastefit.streaming.monitoring import DailyErrors, LiveMovieEffects
from tastefit.streaming.outcomes import RequestOutcomes
from tests.samples import (
    FEED_START,
    make_edge_case_feed,
    make_edge_case_ratings,
    make_edge_case_requests,
)
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    backdate,
    run_sql,
    settings,
    stopped_at_commit,
    write_lines,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    ("job_class", "needs", "statement"),
    [
        pytest.param(LatestRatings, [], live_sql.STREAM_LATEST_RATINGS, id="latest"),
        pytest.param(
            TrendingMovies, [], live_sql.STREAM_TRENDING_MOVIES, id="trending"
        ),
        pytest.param(
            ActiveUsers, ["history"], live_sql.STREAM_ACTIVE_USERS, id="active"
        ),
        pytest.param(
            LiveMovieEffects, ["history"], live_sql.STREAM_MOVIE_EFFECTS, id="effects"
        ),
        pytest.param(DailyErrors, ["model"], live_sql.STREAM_DAILY_RMSE, id="errors"),
        pytest.param(
            RequestOutcomes,
            ["requests", "model"],
            live_sql.STREAM_REQUEST_OUTCOMES,
            id="outcomes",
        ),
    ],
)
def test_results_match_sql_despite_restarts_redeliveries_and_backdated_files(
    spark, tmp_path, job_class, needs, statement
):
    data_dir = str(tmp_path)
    events = make_edge_case_feed()
    requests = make_edge_case_requests()
    append_parquet_file(data_dir, "ratings", make_edge_case_ratings())
    history_df = inputs.ratings(spark, data_dir)
    model = EffectsModel.fit(history_df) if "model" in needs else None

    def append_batch(batch_index):
        append_parquet_file(
            data_dir,
            "rating_feed",
            events[batch_index::3] + events[:10],
            days_old=365 * batch_index,
        )
        append_parquet_file(
            data_dir,
            "score_requests",
            requests[2 - batch_index :: 3],
            days_old=365 * batch_index,
        )

    def run_job():
        job = job_class(spark, f"{data_dir}/job")
        job_inputs = {"history": history_df, "model": model}
        job_inputs["requests"] = stream_table(spark, data_dir, "score_requests")
        feed_stream = stream_table(spark, data_dir, "rating_feed")
        job.start(
            feed_stream, **{name: job_inputs[name] for name in needs}
        ).awaitTermination()
        return job.read()

    append_batch(0)
    assert_same_rows(run_job(), run_sql(data_dir, statement))
    append_batch(1)
    for committed in (False, True):
        with stopped_at_commit(committed=committed):
            run_job()
    append_batch(2)
    expected = run_sql(data_dir, statement)
    assert len(expected) > 1
    assert_same_rows(run_job(), expected)


@pytest.mark.parametrize("lost", ["checkpoint", "tables"])
@pytest.mark.parametrize("source", ["feed", "files"])
def test_missing_checkpoint_or_tables_raises_instead_of_skipping_events(
    spark, tmp_path, source, lost
):
    append_parquet_file(tmp_path, "rating_feed", make_edge_case_feed())
    write_lines(tmp_path / "landing/a.dat", ["1::1::4::10"])

    def start_query():
        if source == "files":
            line_stream = ingest.stream_landing_lines(spark, f"{tmp_path}/landing")
            return ingest.load_rating_lines(line_stream, f"{tmp_path}/job")
        feed_stream = stream_table(spark, str(tmp_path), "rating_feed")
        return LatestRatings(spark, f"{tmp_path}/job").start(feed_stream)

    start_query().awaitTermination()
    (tmp_path / "job" / lost).rename(tmp_path / "misplaced")
    with pytest.raises(RuntimeError, match="not written with the checkpoint"):
        start_query()


def test_rejects_stale_checkpoint_restored_from_backup(spark, tmp_path):
    for batch_index in range(2):
        append_parquet_file(
            tmp_path, "rating_feed", make_edge_case_feed()[batch_index::2]
        )
    feed_stream = stream_table(spark, str(tmp_path), "rating_feed", files_per_batch=1)
    job = LatestRatings(spark, f"{tmp_path}/job")
    job.start(feed_stream).awaitTermination()
    (tmp_path / "job/checkpoint").rename(tmp_path / "newer")
    ignore_batch_logs = shutil.ignore_patterns("offsets", "commits", "sources")
    shutil.copytree(
        tmp_path / "newer", tmp_path / "job/checkpoint", ignore=ignore_batch_logs
    )
    with pytest.raises(Exception, match="ahead of the checkpoint"):
        job.start(feed_stream).awaitTermination()


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    append_parquet_file(tmp_path, "rating_feed", make_edge_case_feed())
    with settings(spark, ROCKSDB_STATE_CONF):
        for key in ROCKSDB_STATE_CONF:
            spark.conf.unset(key)
        feed_stream = stream_table(spark, str(tmp_path), "rating_feed")
        query = TrendingMovies(spark, f"{tmp_path}/job").start(feed_stream)
        query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_request_outcomes_fully_match_hot_key_and_deduplicate_inputs(
    spark, tmp_path, scaled_out
):
    data_dir = str(tmp_path)
    job = RequestOutcomes(spark, f"{tmp_path}/job")
    timestamps = [FEED_START + timedelta(hours=5 * k) for k in range(80)]
    events = [(k, 35, 0 if k % 8 else k, 4.0, 1, ts) for k, ts in enumerate(timestamps)]
    requests = [(k, 35, 0 if k % 8 else k, ts) for k, ts in enumerate(timestamps)]
    append_parquet_file(data_dir, "ratings", make_edge_case_ratings())
    for batch_index in range(2):
        append_parquet_file(
            data_dir, "rating_feed", events[batch_index::2] + events[:9]
        )
        append_parquet_file(data_dir, "score_requests", requests[1 - batch_index :: 2])
    feed_stream, request_stream = (
        stream_table(spark, data_dir, name, 1)
        for name in ("rating_feed", "score_requests")
    )
    query = job.start(
        feed_stream, request_stream, EffectsModel.fit(inputs.ratings(spark, data_dir))
    )
    query.awaitTermination()
    assert_same_rows(job.read(), run_sql(data_dir, live_sql.STREAM_REQUEST_OUTCOMES))
    assert (
        job.store.increments("requests").count()
        == job.store.increments("events").count()
        == 80
    )
    assert not query.lastProgress.stateOperators


def test_effects_can_be_read_while_the_stream_runs(spark, tmp_path):
    data_dir = str(tmp_path)
    events = make_edge_case_feed()
    append_parquet_file(data_dir, "ratings", make_edge_case_ratings())
    append_parquet_file(data_dir, "rating_feed", [])
    feed_stream = stream_table(spark, data_dir, "rating_feed")
    history_df = inputs.ratings(spark, data_dir)
    query = LiveMovieEffects(spark, f"{data_dir}/job").start(
        feed_stream, history_df, every="100 milliseconds"
    )
    try:
        for batch_events in (events[:100], events[100:]):
            append_parquet_file(data_dir, "rating_feed", batch_events)
            query.processAllAvailable()
            effects_df = LiveMovieEffects(spark, f"{data_dir}/job").read()
            assert_same_rows(
                effects_df, run_sql(data_dir, live_sql.STREAM_MOVIE_EFFECTS)
            )
    finally:
        query.stop()


def test_lines_are_ingested_exactly_once_after_batch_replay(spark, tmp_path):
    job_dir = f"{tmp_path}/job"

    def run_job():
        line_stream = ingest.stream_landing_lines(
            spark, f"{tmp_path}/landing", files_per_batch=1
        )
        ingest.load_rating_lines(line_stream, job_dir).awaitTermination()

    # Synthetic lines, two of them deliberately malformed.
    write_lines(
        tmp_path / "landing/a.dat", ["1::1::4::10", "1::1::4::10", "", "2::1::1::"]
    )
    run_job()
    # Simulate a failure after the sink commit but before the checkpoint commit.
    for commit_file in (tmp_path / "job/checkpoint/commits").iterdir():
        commit_file.unlink()
    backdate(write_lines(tmp_path / "landing/b +%20é.dat", ["1::x::1::1"]), days=365)
    run_job()

    expected_report = [("a.dat", 3, 1, 3.0, 10), ("b +%20é.dat", 0, 1, None, None)]
    assert_same_rows(ingest.build_file_report(spark, job_dir), expected_report)
    expected_ratings = [("a.dat", 1, 1, 4.0, 10)] * 2 + [("a.dat", 2, 1, 1.0, None)]
    assert_same_rows(ingest.read_loaded_ratings(spark, job_dir), expected_ratings)
    expected_quarantined = [
        ("a.dat", "", "fields"),
        ("b +%20é.dat", "1::x::1::1", "movie_id"),
    ]
    assert_same_rows(
        ingest.read_quarantined_lines(spark, job_dir), expected_quarantined
    )
