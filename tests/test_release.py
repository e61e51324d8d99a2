"""Test recommendation releases against a Python reference, including failures and reruns."""

from __future__ import annotations

from tastefit.cli import main
from tastefit.models.effects import EffectsModel
from tastefit.plans.release import diff_recommendations, publish_release
from tastefit.sources.snapshots import get_latest_snapshot
from tastefit.sources.tables import create_local_dataframe
from tests.by_hand import fit
from tests.samples import FEED_START, random_ratings
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    frame,
    stopped_at_commit,
)


def reference_recommendations(rows):
    latest_ratings = {row[:2]: row for row in sorted(rows, key=lambda row: row[3])}
    model = fit(list(latest_ratings.values()), 3)
    ranking = sorted(model.b_i, key=lambda movie: (-round(model.b_i[movie], 9), movie))
    return {
        (user, movie): rank
        for user in model.b_u
        for rank, movie in enumerate(
            [m for m in ranking if (user, m) not in latest_ratings][:10], 1
        )
    }


def places(release):
    return {
        (row.user_id, row.movie_id): row.place for row in release["lists"].collect()
    }


def test_release_is_atomic_and_reproducible_from_changelog(spark, ratings_of, tmp_path):
    stored_ratings = random_ratings(400)
    new_ratings = random_ratings(90, users=50, movies=30, seed=1)
    events = [(i, *row, FEED_START) for i, row in enumerate(new_ratings)]
    release_dir = f"{tmp_path}/releases"
    old_ranks, new_ranks = reference_recommendations(
        stored_ratings
    ), reference_recommendations(stored_ratings + new_ratings)

    def run_release(feed_events):
        return publish_release(
            ratings_of(stored_ratings),
            frame(spark, "rating_feed", feed_events),
            release_dir,
        )

    with stopped_at_commit("/2.json"):
        run_release(events)
    assert places(get_latest_snapshot(spark, release_dir)) == old_ranks
    assert EffectsModel.load(spark, release_dir).n_users == len(
        {user for user, _ in old_ranks}
    )

    append_parquet_file(tmp_path, "ratings", stored_ratings[::-1])
    append_parquet_file(tmp_path, "rating_feed", events)
    main(["release", "--data", str(tmp_path), "--out", release_dir])
    latest_release = run_release(events[::-1] * 2)
    assert latest_release.number == 2 and places(latest_release) == new_ranks
    for user, movie, old_rank, new_rank, _ in latest_release["changes"].collect():
        assert old_ranks.pop((user, movie), None) == old_rank != new_rank
        old_ranks |= {(user, movie): new_rank} if new_rank else {}
    assert old_ranks == new_ranks

    # Events that have already been merged do not need to be redelivered.
    assert run_release([])["changes"].isEmpty()


def test_diff_labels_added_removed_and_moved_recommendations(spark):
    old_rows = [(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10), (3, 1, 10)]
    new_rows = [(1, 1, 10), (1, 2, 12), (2, 1, 10), (4, 1, 11)]
    schema = "user_id bigint, place int, movie_id bigint"
    changes_df = diff_recommendations(
        create_local_dataframe(spark, old_rows, schema),
        create_local_dataframe(spark, new_rows, schema),
        k=3,
    )
    expected = [
        (1, 11, 2, None, "removed"),
        (1, 12, 3, 2, "moved"),
        (3, 10, 1, None, "removed"),
    ]
    assert_same_rows(changes_df, [*expected, (4, 11, None, 1, "added")])
