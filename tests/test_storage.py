"""Tests for scratch tables, snapshots and incremental tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tastefit.session import run_concurrently
from tastefit.sources import increments
from tastefit.sources.files import SharedPath
from tastefit.sources.increments import (
    IncrementalTables,
    TableOverwrite,
    appended,
    make_sum_combiner,
)
from tastefit.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    release_materialized,
    materialize,
    materialize_parts,
    short_lived_tables,
)
from tastefit.sources.snapshots import (
    get_latest_snapshot,
    publish_snapshot,
    list_superseded_snapshots,
)
from tastefit.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, settings, stopped_at_commit

ALLOW_CORE_SETTINGS_CONF = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


def test_scratch_tables_use_checkpoint_dir_and_release_preserves_external_data(
    spark, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    with settings(spark, ALLOW_CORE_SETTINGS_CONF), settings(
        spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        scratch_df = materialize(spark.range(5))
    assert scratch_df.count() == 5
    assert list(tmp_path.glob("tastefit-*/table-*/*.parquet"))
    release_materialized(scratch_df, spark.read.parquet(f"{tmp_path}/theirs"))
    assert not list(tmp_path.glob("tastefit-*/table-*"))
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 3


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    cluster_conf = {CHECKPOINT_DIR_KEY: "", "spark.master": "yarn"}
    with settings(spark, ALLOW_CORE_SETTINGS_CONF), settings(spark, cluster_conf):
        with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
            materialize(spark.range(1))


@pytest.mark.parametrize("subfolders", [2, 9])
def test_partitioned_write_preserves_rows_below_and_above_open_file_limit(
    spark, tmp_path, subfolders
):
    df = spark.range(0, 100, 1, 2).selectExpr("id", f"id % {subfolders} AS part")
    snapshot = publish_snapshot(str(tmp_path), {"rows": df}, partitioned_by="part")
    assert_same_rows(snapshot["rows"], df)
    assert len(list(tmp_path.glob("v1-*/rows/part=*/*.parquet"))) == 2 * subfolders


def test_interrupted_write_keeps_previous_snapshot_current(spark, tmp_path):
    snapshot_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_snapshot(spark, snapshot_dir)
    first = publish_snapshot(
        snapshot_dir, {"a": spark.range(1), "b": spark.range(0)}, mu=3.5
    )
    with stopped_at_commit():
        publish_snapshot(
            snapshot_dir, {"a": spark.range(2), "b": spark.range(2)}, mu=1.0
        )
    current = get_latest_snapshot(spark, snapshot_dir)
    assert (current["a"].count(), current["b"].count(), current.facts) == (
        1,
        0,
        {"mu": 3.5},
    )
    publish_snapshot(snapshot_dir, {"a": spark.range(3)})
    assert (
        get_latest_snapshot(spark, snapshot_dir)["a"].count(),
        first["a"].count(),
    ) == (3, 1)


def test_commit_does_not_overwrite_existing_commit(spark, tmp_path):
    commit_path = SharedPath(spark, f"{tmp_path}/1.json")
    commit_path.write_text("first")
    with pytest.raises(FileExistsError):
        commit_path.write_text("second")
    assert commit_path.read_text() == "first"


def test_incremental_sums_survive_merging_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(increments, "FOLD_AFTER", 3)
    store = IncrementalTables(
        spark, str(tmp_path), {"counts": make_sum_combiner("key")}
    )
    expected = Counter()
    for batch_id in range(11):
        rows = [(batch_id % 4, batch_id + 1), (9, 1)]
        expected.update(dict(rows))
        store.add(
            {"counts": create_local_dataframe(spark, rows, "key bigint, n bigint")},
            batch_id,
        )
    assert_same_rows(store.read()["counts"], expected.items())
    assert len(get_latest_snapshot(spark, str(tmp_path)).facts["builds_on"]) == 2
    assert len(list_superseded_snapshots(spark, str(tmp_path))) == 11 - 3
    assert_same_rows(
        spark.read.parquet(f"{store.compact().path}/counts"), expected.items()
    )
    assert store.last_batch() == 10
    assert len(list_superseded_snapshots(spark, str(tmp_path))) == 11


def test_overwritten_rows_do_not_reappear_after_merging_increments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(increments, "FOLD_AFTER", 3)
    store = IncrementalTables(
        spark, str(tmp_path), {"log": appended, "state": appended}
    )
    for batch_id, last_overwrite_id in enumerate([0, 0, 2, 2, 2, 5, 6, 6]):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1)
        store.add(
            {
                "log": batch_df,
                "state": (
                    TableOverwrite(batch_df)
                    if last_overwrite_id == batch_id
                    else batch_df
                ),
            },
            batch_id,
        )
        assert_same_rows(
            store.read()["state"],
            [(k,) for k in range(last_overwrite_id, batch_id + 1)],
        )
    assert_same_rows(store.compact()["state"], [(6,), (7,)])
    assert_same_rows(store.read()["log"], spark.range(8))


def test_materialized_parts_are_released_independently(spark):
    df = spark.range(6).selectExpr("id", "-id AS negated", "int(id % 2) AS part")
    even_df, odd_df, empty_df = materialize_parts(df, ["id"], ["negated"], ["id"])
    [path, *_] = even_df.inputFiles()
    release_materialized(even_df)
    assert not SharedPath(spark, path).exists() and empty_df.isEmpty()
    assert_same_rows(odd_df, [(-1,), (-3,), (-5,)])


def test_short_lived_tables_releases_only_tables_created_in_scope(spark):
    preexisting_df = materialize(spark.range(3))
    with short_lived_tables():
        [path, *_] = materialize(materialize(preexisting_df).limit(2)).inputFiles()
        assert SharedPath(spark, path).exists()
    assert not SharedPath(spark, path).exists() and preexisting_df.count() == 3


def test_short_lived_tables_releases_concurrently_created_tables(spark):
    with short_lived_tables():
        tables = run_concurrently(*[lambda: materialize(spark.range(3))] * 2)
        files = [SharedPath(spark, table.inputFiles()[0]) for table in tables]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
