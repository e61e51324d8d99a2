"""Test multiset operations against a Counter-based reference, and export reconciliation."""

from __future__ import annotations

from collections import Counter

from tastefit.cli import main
from tastefit.operators.multisets import (
    checksum,
    difference,
    find_mismatched_buckets,
    intersection,
    split_differences,
)
from tastefit.sources.snapshots import get_latest_snapshot
from tastefit.sources.tables import create_local_dataframe
from tests.samples import NAN, random_ratings
from tests.support import append_parquet_file, assert_same_rows, write_lines


def test_difference_returns_unmatched_occurrences_from_each_side(
    ratings_of, either_scale
):
    shared_rows = random_ratings(2000)
    duplicate_row = (1, 1, 1.0, None)
    left = (
        shared_rows
        + [duplicate_row] * 300
        + [(5, None, 2.0, 0), shared_rows[0], (8, 8, 0.0, 1)]
    )
    right = (
        shared_rows[3:]
        + [duplicate_row] * 100
        + [(None, 5, 2.0, 0), shared_rows[9], (8, 8, -0.0, 1)]
    )
    left_only_df, right_only_df = split_differences(
        difference(ratings_of(left), ratings_of(right), buckets=64)
    )
    assert_same_rows(left_only_df, list((Counter(left) - Counter(right)).elements()))
    assert_same_rows(right_only_df, list((Counter(right) - Counter(left)).elements()))


def test_intersection_keeps_minimum_count_of_each_row(ratings_of, either_scale):
    shared_rows = random_ratings(2000)
    duplicate_row = (1, 1, 1.0, None)
    left = shared_rows + [duplicate_row] * 300 + [(5, None, 2.0, 0), shared_rows[0]]
    right = (
        shared_rows[3:] + [duplicate_row] * 100 + [(None, 5, 2.0, 0), shared_rows[9]]
    )
    intersection_df = intersection(ratings_of(left), ratings_of(right), buckets=64)
    assert_same_rows(intersection_df, list((Counter(left) & Counter(right)).elements()))
    assert intersection(ratings_of(left), ratings_of([])).isEmpty()


def test_only_mismatched_buckets_are_selected_for_comparison(ratings_of):
    rows = random_ratings(2000)
    assert find_mismatched_buckets(ratings_of(rows), ratings_of(rows[::-1])).isEmpty()
    assert (
        find_mismatched_buckets(
            ratings_of(rows), ratings_of(rows + rows[:1] * 2)
        ).count()
        == 1
    )
    assert (
        find_mismatched_buckets(
            ratings_of(rows[1:]), ratings_of(rows[:-1]), buckets=1
        ).count()
        == 1
    )


def test_checksum_depends_on_duplicates_and_null_position_but_not_row_order(spark):
    a, b = (1, None), (None, 1)
    tables = [a, b], [b, a], [a, a], [a, b, b, b], [a], []
    checksums = [
        checksum(create_local_dataframe(spark, rows, "x int, y int")) for rows in tables
    ]
    assert checksums[0] == checksums[1] and len(set(checksums)) == 5


def test_reconcile_command_writes_unmatched_rows_and_invalid_row_counts(
    spark, tmp_path
):
    stored_rows = [(1, 1, 4.0, 10)] * 3 + [
        (1, 2, 3.5, None),
        (2, 1, 2.0, 10),
        (4, 4, 1.0, 10),
    ]
    append_parquet_file(
        tmp_path, "ratings", [*stored_rows, (None, 1, 1.0, 10), (1, 1, NAN, 10)]
    )
    lines = [
        "1::1::4::10",
        " 01 ::1::4.0::010",
        "1::2::3.50::",
        "3::1::5::10",
        "4::4::1::11",
        "?",
    ]
    export_path = write_lines(tmp_path / "export/ratings.dat", lines)
    main(
        [
            "reconcile",
            "--data",
            str(tmp_path),
            "--ratings",
            export_path,
            "--out",
            f"{tmp_path}/out",
        ]
    )

    snapshot = get_latest_snapshot(spark, f"{tmp_path}/out")
    expected_pairs = [
        (1, 1, 3, 2, 2, "different"),
        (1, 2, 1, 1, 1, "equal"),
        (4, 4, 1, 1, 0, "different"),
    ]
    expected_pairs += [(2, 1, 1, 0, 0, "only_stored"), (3, 1, 0, 1, 0, "only_exported")]
    assert_same_rows(snapshot["pairs"], expected_pairs)
    assert_same_rows(snapshot["only_stored"], [stored_rows[0], *stored_rows[-2:]])
    assert_same_rows(snapshot["only_exported"], [(3, 1, 5.0, 10), (4, 4, 1.0, 11)])
    assert_same_rows(snapshot["sides"], [("stored", 8, 2), ("exported", 6, 1)])
