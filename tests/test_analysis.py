"""End-to-end tests for the analysis pipeline: resuming after a failure, output tables and settings."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import tastefit
from tastefit.cli import main
from tastefit.models.effects import EffectsModel
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.holdout import RatingSets
from tastefit.plans.analysis import Settings, run_analysis, run_comparison
from tastefit.queries import effects_sql, exploration_sql, tuning, tuning_sql
from tastefit.session import STORED_SPLIT_KEY
from tastefit.sources.snapshots import find_latest_snapshot, get_latest_snapshot
from tests.samples import FEED_START, random_ratings
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    settings,
    stopped_at_commit,
    read_wide_table_cells,
    write_lines,
)

# Maps each report table to its input split and reference SQL query.
REPORTS = {
    "column_profile": ("dev", exploration_sql.TABLE_PROFILE),
    "preview": ("dev", exploration_sql.PREVIEW_ROWS),
    "most_rated_movies": ("dev", exploration_sql.MOST_RATED_MOVIES),
    "rating_pivot": ("dev", exploration_sql.RATING_PIVOT),
    "sparsity_sample": ("dev", exploration_sql.SPARSITY_SAMPLE),
    "movie_popularity_histogram": ("dev", exploration_sql.MOVIE_POPULARITY_HISTOGRAM),
    "user_activity_histogram": ("dev", exploration_sql.USER_ACTIVITY_HISTOGRAM),
    "shrinkage_comparison": ("train", effects_sql.SHRINKAGE_COMPARISON),
    "movie_effect_histogram": ("train", effects_sql.MOVIE_EFFECT_HISTOGRAM),
    "user_mean_histogram": ("train", exploration_sql.USER_MEAN_HISTOGRAM),
}


def format_lines(rows):
    return ["::".join(map(str, row)) for row in rows]


@pytest.fixture(scope="module")
def analysed(spark, tmp_path_factory):
    """Return a data directory with the analysis of its text export in ``out``.

    The analysis is interrupted at the tuning commit and then resumed.
    """
    base_dir = tmp_path_factory.mktemp("analysed")
    ratings = random_ratings(1200)
    movies = [
        (movie_id, f"Film `{movie_id % 9}`. (1990)", f"G{movie_id % 4}")
        for movie_id in range(20)
    ]
    append_parquet_file(base_dir, "ratings", ratings)
    write_lines(base_dir / "in/a.dat", [*format_lines(ratings[:900]), "not a rating"])
    write_lines(base_dir / "in/b.dat", format_lines(ratings[900:]))
    catalogue_path = write_lines(base_dir / "movies.dat", format_lines(movies * 2))
    output_dir = f"{base_dir}/out"

    with settings(spark, {"spark.sql.pivotMaxValues": "2"}), stopped_at_commit(
        "/tuning/"
    ):
        run_analysis(spark, f"{base_dir}/in", catalogue_path, output_dir)
    assert (
        find_latest_snapshot(spark, f"{output_dir}/tuning")
        is find_latest_snapshot(spark, f"{output_dir}/comparison")
        is None
    )
    main(
        [
            "analyse",
            "--ratings",
            f"{base_dir}/in",
            "--catalogue",
            catalogue_path,
            "--out",
            output_dir,
        ]
    )

    splits = RatingSets.stored_in(get_latest_snapshot(spark, f"{output_dir}/sets"))
    for split in ("dev", "train"):
        append_parquet_file(
            base_dir / split, "ratings", to_sorted_rows(getattr(splits, split))
        )
    for data_dir in (base_dir, base_dir / "dev", base_dir / "train"):
        append_parquet_file(data_dir, "movies", movies)
    return base_dir


def test_interrupted_analysis_resumes_without_rerunning_completed_stages(
    spark, analysed
):
    snapshots = {
        stage_dir.name: get_latest_snapshot(spark, str(stage_dir))
        for stage_dir in (analysed / "out").iterdir()
    }
    assert len(snapshots) == 7 and {
        snapshot.number for snapshot in snapshots.values()
    } == {1}
    for stage, table, query in (
        ("comparison", "models", tuning_sql.MODEL_COMPARISON),
        ("exploration", "summary", exploration_sql.EXPLORATION_REPORT),
        ("leaderboards", "leaderboards", effects_sql.LEADERBOARD_REPORT),
    ):
        assert_same_rows(snapshots[stage][table], run_sql(analysed, query))


@pytest.mark.parametrize("table", REPORTS)
def test_stored_report_matches_reference_sql(spark, analysed, table):
    split, query = REPORTS[table]
    stage = {"dev": "exploration", "train": "leaderboards"}[split]
    expected = run_sql(analysed / split, query)
    assert len(expected)
    assert_same_rows(
        get_latest_snapshot(spark, f"{analysed}/out/{stage}")[table], expected
    )


def test_wide_pivot_blocks_contain_all_cells(spark, analysed):
    snapshot = get_latest_snapshot(spark, f"{analysed}/out/exploration")
    cells = snapshot["rating_pivot"].select("user_id", "movie_id", "rating")
    assert "rating_pivot_wide_2" in snapshot
    assert_same_rows(read_wide_table_cells(snapshot, "rating_pivot_wide"), cells)


@pytest.mark.parametrize("sweep", ["movie", "movie_user", "validation"])
def test_stored_curve_matches_refit_per_lambda(spark, analysed, sweep):
    curve = get_latest_snapshot(spark, f"{analysed}/out/tuning")["curves"].filter(
        f"sweep = '{sweep}'"
    )
    expected = run_sql(analysed, getattr(tuning_sql, f"LAMBDA_SWEEP_{sweep.upper()}"))
    assert_same_rows(curve.drop("sweep"), expected)


def test_separate_process_scores_with_tuned_model(spark, analysed, tmp_path):
    model = EffectsModel.load(spark, f"{analysed}/out/model")
    expected = run_sql(analysed, effects_sql.FINAL_MODEL_FIT).select(
        model.entities().columns
    )
    assert_same_rows(model.entities(), expected)

    append_parquet_file(
        tmp_path, "score_requests", [(i, i, i, FEED_START) for i in range(9)]
    )
    path_args = [
        "--data",
        tmp_path,
        "--model",
        analysed / "out/model",
        "--out",
        tmp_path / "scores",
    ]
    environment = os.environ | {"PYTHONPATH": str(Path(tastefit.__file__).parents[1])}
    command = [sys.executable, "-m", "tastefit", "score", *path_args]
    subprocess.run(command, env=environment, cwd=tmp_path, check=True, timeout=300)
    scores = get_latest_snapshot(spark, f"{tmp_path}/scores")["predictions"].select(
        *PAIR_KEYS, "pred"
    )
    assert scores.count() == 9
    assert_same_rows(scores, model.predict(scores.drop("pred")).select(scores.columns))


def test_queries_use_stored_split_without_source_tables(spark, analysed, tmp_path):
    with settings(spark, {STORED_SPLIT_KEY: f"{analysed}/out/sets"}):
        actual = tuning.model_comparison(spark, str(tmp_path))
    assert_same_rows(actual, run_sql(analysed, tuning_sql.MODEL_COMPARISON))


def test_changed_setting_reruns_only_affected_stages(spark, analysed, tmp_path):
    def get_snapshot_versions():
        stages = "sets", "tuning", "model"
        return [
            get_latest_snapshot(spark, f"{tmp_path}/{stage}").number for stage in stages
        ]

    run_comparison(spark, str(analysed), str(tmp_path), Settings(lambdas=[1]))
    main(
        [
            "compare",
            "--data",
            str(analysed),
            "--out",
            str(tmp_path),
            "--lambdas",
            "200",
            "300",
        ]
    )
    assert get_snapshot_versions() == [1, 2, 2]
    snapshot = get_latest_snapshot(spark, f"{tmp_path}/comparison")
    assert [row[3] for row in to_sorted_rows(snapshot["models"])] == [
        None,
        0,
        0,
        3,
        200,
        200,
    ]
    assert to_sorted_rows(snapshot["settings"]) == [(1, 0.1, 0.2, [200, 300])]
    curves = get_latest_snapshot(spark, f"{tmp_path}/tuning")["curves"]
    assert {point.lam for point in curves.collect()} == {200, 300}
    assert EffectsModel.load(spark, f"{tmp_path}/model").lam == 200

    run_comparison(spark, str(analysed), str(tmp_path), Settings(lambdas=[300, 200]))
    assert get_snapshot_versions() == [1, 2, 2]
    run_comparison(
        spark, str(analysed), str(tmp_path), Settings(seed=2, lambdas=[300, 200])
    )
    assert get_snapshot_versions() == [2, 3, 3]
