"""Test failure recovery, idempotency and CLI commands for batch jobs that persist output."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tastefit.cli import main
from tastefit.functions.numbers import rmse
from tastefit.models.effects import EffectsModel, fit_and_store
from tastefit.operators.cleaning import RATING_COLUMNS
from tastefit.plans.promotion import challenge_serving_model
from tastefit.plans.upkeep import (
    CurrentRatings,
    merge_catalogue_file,
    refresh_stored_model,
    store_catalogue,
)
from tastefit.queries import exploration_sql, inputs, live_sql, upkeep_sql
from tastefit.sources.files import fingerprint_path
from tastefit.sources.snapshots import get_latest_snapshot
from tastefit.streaming.monitoring import DailyErrors
from tests.samples import FEED_START, make_edge_case_tables, random_ratings
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    frame,
    to_sorted_rows,
    run_sql,
    stopped_at_commit,
    write_lines,
)


def test_fingerprint_detects_changed_input_files(spark, tmp_path):
    write_lines(tmp_path / "a.dat", ["1::1::1::1"])
    original_fingerprint = fingerprint_path(spark, str(tmp_path))
    assert fingerprint_path(spark, str(tmp_path)) == original_fingerprint
    write_lines(tmp_path / "a.dat", ["1::1::1::1", "2::2::2::2"])
    assert fingerprint_path(spark, str(tmp_path)) != original_fingerprint


def make_feed_df(spark, ratings, first_id=0):
    events = [(first_id + i, *row, FEED_START) for i, row in enumerate(ratings)]
    return frame(spark, "rating_feed", events)


def test_merge_is_atomic_and_idempotent(spark, ratings_of, tmp_path):
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.load_history(
        ratings_of([(1, 1, 2.0, 10), (1, 2, 2.0, 10), (1, 2, 3.0, 10)])
    )
    original_rows = to_sorted_rows(current_ratings.read())
    feed_df = make_feed_df(spark, [(1, 1, 1.0, 10), (1, 2, 5.0, 9), (1, 3, 4.0, None)])
    with stopped_at_commit():
        current_ratings.merge(feed_df)
    assert to_sorted_rows(current_ratings.read()) == original_rows
    for _ in range(2):
        current_ratings.merge(feed_df)
        assert to_sorted_rows(
            current_ratings.read().select("movie_id", "rating", "outcome")
        ) == [
            (1, 1.0, "updated"),
            (2, 3.0, "kept"),
            (3, 4.0, "inserted"),
        ]


def test_overlapping_refreshes_match_full_refit(spark, ratings_of, tmp_path):
    model_dir = str(tmp_path)
    history_df = ratings_of(random_ratings(200))
    new_ratings = random_ratings(60, users=60, seed=5)
    first_feed_df = make_feed_df(spark, new_ratings[:40])
    second_feed_df = make_feed_df(spark, new_ratings[20:], first_id=20)
    original_model = fit_and_store(history_df, model_dir)
    with stopped_at_commit():
        refresh_stored_model(model_dir, history_df, first_feed_df)
    assert_same_rows(
        EffectsModel.load(spark, model_dir).entities(), original_model.entities()
    )

    for feed_df in (first_feed_df, second_feed_df):
        refresh_stored_model(model_dir, history_df, feed_df)
    snapshot = get_latest_snapshot(spark, model_dir)
    assert snapshot["events"].count() == 20
    changes_df = refresh_stored_model(model_dir, history_df, first_feed_df)
    assert changes_df.filter("NOT old_effect <=> new_effect").isEmpty()
    assert get_latest_snapshot(spark, model_dir) == snapshot
    refit_model = EffectsModel.fit(
        history_df.union(ratings_of(new_ratings)).select(*RATING_COLUMNS)
    )
    assert_same_rows(
        EffectsModel.load(spark, model_dir).entities(), refit_model.entities()
    )


@pytest.mark.parametrize(
    ("latest_stars", "winner"), [(5.0, "challenger"), (1.0, "incumbent")]
)
def test_challenger_is_promoted_only_if_it_outperforms_serving_model(
    spark, tmp_path, latest_stars, winner
):
    data_dir = str(tmp_path)
    model_dir = f"{tmp_path}/model"
    events = [
        (
            i,
            i % 50,
            i % 30,
            5.0 if i < 200 else latest_stars,
            0,
            FEED_START + timedelta(i // 100),
        )
        for i in range(300)
    ]
    append_parquet_file(data_dir, "ratings", random_ratings(300))
    append_parquet_file(data_dir, "rating_feed", events + events[:20])
    cutoff_dates = "2025-03-02", "2025-03-03"
    history_df = inputs.ratings(spark, data_dir)
    feed_df = inputs.read_feed(spark, data_dir)
    with stopped_at_commit("/decisions/"):
        challenge_serving_model(
            history_df, feed_df, model_dir, *map(date.fromisoformat, cutoff_dates)
        )
    assert get_latest_snapshot(spark, model_dir).number == 1
    with stopped_at_commit("/decisions/", committed=True):
        challenge_serving_model(
            history_df, feed_df, model_dir, *map(date.fromisoformat, cutoff_dates)
        )
    assert get_latest_snapshot(spark, model_dir).number == 1

    options = ["--tuning-from", cutoff_dates[0], "--gate-from", cutoff_dates[1]]
    main(["retrain", "--data", data_dir, "--model", model_dir, *options])
    decision_df = challenge_serving_model(
        history_df, feed_df, model_dir, *map(date.fromisoformat, cutoff_dates)
    )
    assert get_latest_snapshot(spark, f"{model_dir}/decisions").number == 1
    assert get_latest_snapshot(spark, model_dir).number == 1 + (winner == "challenger")
    assert_same_rows(
        decision_df, run_sql(data_dir, upkeep_sql.build_promotion_query(*cutoff_dates))
    )
    [serving_row] = decision_df.filter("serving").collect()
    model = EffectsModel.load(spark, model_dir)
    rmse_df = model.predict(feed_df.filter("event_id >= 200")).agg(
        rmse("rating", "fallback_pred")
    )
    assert serving_row.model == winner and rmse_df.first()[0] == pytest.approx(
        serving_row.rmse
    )

    refreshed_df = refresh_stored_model(model_dir, history_df, feed_df)
    assert refreshed_df.filter("kind = 'user'").groupBy().sum("n").first()[0] == 600


def test_catalogue_merge_upserts_without_deleting(spark, movies_of, tmp_path):
    catalogue_dir = f"{tmp_path}/catalogue"
    store_catalogue(
        movies_of([(1, "A", "X"), (2, "B", None), (3, None, None)]), catalogue_dir
    )
    lines = ["1::A::X", "2::B", "4::Z::Y", "4::D::Y", "?::E"]
    movies_path = write_lines(tmp_path / "movies.dat", lines)
    merged_rows = [(1, "A", "X"), (2, "B", ""), (3, None, None), (4, "D", "Y")]
    for outcomes in (
        "unchanged updated kept inserted",
        "unchanged unchanged kept unchanged",
    ):
        expected = [
            (*row, outcome) for row, outcome in zip(merged_rows, outcomes.split())
        ]
        assert_same_rows(
            merge_catalogue_file(spark, movies_path, catalogue_dir), expected
        )


def test_cli_commands_run_end_to_end(spark, tmp_path, capsys):
    for table, rows in make_edge_case_tables().items():
        append_parquet_file(tmp_path, table, rows)
    data_args = ["--data", str(tmp_path)]
    model_args = ["--model", f"{tmp_path}/model"]

    main(["fit", *data_args, *model_args])
    main(["score", *data_args, *model_args, "--out", f"{tmp_path}/scores"])
    scores_df = get_latest_snapshot(spark, f"{tmp_path}/scores")["predictions"]
    assert_same_rows(scores_df, run_sql(tmp_path, upkeep_sql.BATCH_SCORE_REQUESTS))

    with pytest.raises(SystemExit, match="needs --model"):
        main(["follow", "daily-errors", *data_args, "--out", f"{tmp_path}/days"])
    main(
        ["follow", "daily-errors", *data_args, *model_args, "--out", f"{tmp_path}/days"]
    )
    daily_errors_df = DailyErrors(spark, f"{tmp_path}/days").read()
    assert_same_rows(daily_errors_df, run_sql(tmp_path, live_sql.STREAM_DAILY_RMSE))

    main(["refresh", *data_args, *model_args])
    assert "events" in get_latest_snapshot(spark, f"{tmp_path}/model")

    main(["query", "ratings_per_user", *data_args, "--out", f"{tmp_path}/users"])
    users_df = spark.read.parquet(f"{tmp_path}/users")
    assert_same_rows(users_df, run_sql(tmp_path, exploration_sql.RATINGS_PER_USER))
    main(["query", "batch_score_requests", *data_args, "--out", f"{tmp_path}/kept"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/kept"), scores_df)
    assert EffectsModel.load(spark, f"{tmp_path}/kept/_stored/model").n_users > 0
    main(["superseded", "--out", f"{tmp_path}/model"])
    assert "/model/v1-" in capsys.readouterr().out
    main(["list"])
    assert "model_comparison: The held-out error" in capsys.readouterr().out
