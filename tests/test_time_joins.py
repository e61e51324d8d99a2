"""Compare range, overlap and as-of joins to nested loops, with hot keys and varied interval lengths."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from tastefit.functions.dates import SECONDS_PER_DAY
from tastefit.operators import intervals, timelines
from tastefit.operators.chronology import add_request_context, rank_surge_contributors
from tastefit.operators.intervals import overlap_join, range_join
from tastefit.operators.joins import match_many
from tastefit.operators.ranking import sorted_ranges
from tastefit.operators.timelines import as_of_join
from tastefit.sources.tables import create_local_dataframe
from tests.samples import FEED_START
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    frame,
    get_physical_plan,
    settings,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1
EDGE_CASE_INTERVALS = [
    (None, 5),
    (5, None),
    (9, 3),
    (0, 0),
    (0, 0),
    (LOWEST, HIGHEST),
    (7, HIGHEST),
]


def generate_multiscale_intervals(rng, count):
    starts = [rng.randrange(-(2**k), 2**k) for k in rng.choices(range(1, 61), k=count)]
    return [(start, start + rng.randrange(2 ** rng.randrange(61))) for start in starts]


def test_range_join_matches_points_to_containing_intervals(spark, either_scale):
    rng = random.Random(0)
    interval_rows = generate_multiscale_intervals(rng, 60)
    points = [
        bound + offset
        for interval in interval_rows
        for bound in interval
        for offset in (-1, 0, 1)
    ]
    points += [0] * 50 + [LOWEST, HIGHEST]
    interval_rows += EDGE_CASE_INTERVALS
    joined_df = range_join(
        create_local_dataframe(
            spark, [(point,) for point in [*points, None]], "at bigint"
        ),
        create_local_dataframe(spark, interval_rows, "a bigint, b bigint"),
        "at",
        ("a", "b"),
    )
    non_null_intervals = [
        interval for interval in interval_rows if None not in interval
    ]
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df,
        [
            (point, a, b)
            for point in points
            for a, b in non_null_intervals
            if a <= point <= b
        ],
    )


@pytest.mark.parametrize("n_right", [0, 60])
def test_overlap_join_returns_each_pair_once_across_scales(spark, n_right):
    rng = random.Random(1)
    left = generate_multiscale_intervals(rng, 80) + EDGE_CASE_INTERVALS
    right = (EDGE_CASE_INTERVALS + left[:9] + generate_multiscale_intervals(rng, 60))[
        :n_right
    ]
    pairs = [
        (*left_row, *right_row)
        for left_row in left
        for right_row in right
        if None not in left_row + right_row
    ]
    expected = [(a, b, c, d, max(a, c), min(b, d)) for a, b, c, d in pairs]
    joined_df = overlap_join(
        create_local_dataframe(spark, left, "a bigint, b bigint"),
        create_local_dataframe(spark, right, "c bigint, d bigint"),
        ("a", "b"),
        ("c", "d"),
    )
    assert_same_rows(joined_df, [row for row in expected if row[4] <= row[5]])


def test_open_ended_interval_does_not_inflate_join_candidates(spark, monkeypatch):
    candidate_counts = []

    def spy_match_many(*args):
        candidates_df = match_many(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(intervals, "match_many", spy_match_many)
    short_intervals_df = spark.range(2000).selectExpr(
        "100 * id AS a", "100 * id + 9 AS b"
    )
    left_df = short_intervals_df.union(
        create_local_dataframe(spark, [(0, HIGHEST)], "a bigint, b bigint")
    )
    assert (
        overlap_join(
            left_df, short_intervals_df.toDF("c", "d"), ("a", "b"), ("c", "d")
        ).count()
        == 4000
    )
    assert sum(candidate_counts) < 2 * 4000


@pytest.mark.parametrize(
    "forward, strict, tolerance",
    [(False, False, None), (False, True, 3), (True, False, 0), (True, True, None)],
)
def test_as_of_join_matches_across_range_partition_boundaries(
    spark, scaled_out, forward, strict, tolerance
):
    rng = random.Random(2)

    def generate_timeline(count):
        random_rows = [
            (rng.choice([None, 1, 1, 2, k % 30]), rng.randrange(300))
            for k in range(count)
        ]
        return random_rows + [(1, None), (1, 40), (1, 40), (77, LOWEST), (77, HIGHEST)]

    left_rows = [(*row, "asked") for row in generate_timeline(1200) + [(88, 0)]]
    events = [
        (*row, rng.randrange(5)) for row in generate_timeline(200) if row[0] != 2
    ] + [(2, 150, 0)]
    sign, expected = 1 if forward else -1, []
    for key, ts, note in left_rows:
        key_events = [
            event[1:]
            for event in events
            if event[0] == key and None not in (*event, ts)
        ]
        max_gap = 2**64 if tolerance is None else tolerance
        candidates = [
            event for event in key_events if strict <= sign * (event[0] - ts) <= max_gap
        ]
        expected.append(
            (
                key,
                ts,
                note,
                *(min if forward else max)(candidates, default=(None, None)),
            )
        )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = as_of_join(
            create_local_dataframe(
                spark, left_rows, "key bigint, at bigint, note string"
            ),
            create_local_dataframe(spark, events, "key int, at bigint, note int"),
            *(["key"], "at", "seen"),
            forward=forward,
            strict=strict,
            tolerance=tolerance,
        )
    assert_same_rows(
        joined_df.select("key", "at", "note", "seen.*").collect(), expected
    )


def test_as_of_join_splits_hot_key_with_identical_timestamps_across_tasks(
    spark, scaled_out, monkeypatch
):
    partition_sizes = []

    def spy_sorted_ranges(*args):
        partitioned_df = sorted_ranges(*args)
        partition_sizes.extend(
            n for _, n in partitioned_df.groupBy("_range").count().collect()
        )
        return partitioned_df

    monkeypatch.setattr(timelines, "sorted_ranges", spy_sorted_ranges)
    left_df = spark.range(2000, numPartitions=16).selectExpr(
        "id % 1 AS key", "id % 1 + 5 AS at"
    )
    events_df = create_local_dataframe(
        spark, [(0, 3), (0, 4), (0, 6)], "key bigint, at bigint"
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = as_of_join(left_df, events_df, ["key"], "at", "seen")
    assert_same_rows(joined_df.select("seen.at"), [(4,)] * 2000)
    assert sum(partition_sizes) == 2003 and max(partition_sizes) < 700


def test_request_context_uses_only_previously_logged_events(spark):
    def make_timestamp(offset_seconds):
        return FEED_START + timedelta(seconds=offset_seconds)

    events = [
        (1, 7, 8, 2.0, 0, make_timestamp(0)),
        (2, 7, 9, 4.0, 0, make_timestamp(0)),
    ] * 2
    events += [(3, 7, 8, 5.0, 0, make_timestamp(10))]
    requests = [
        (1, 7, 8, make_timestamp(10)),
        (2, None, 8, make_timestamp(10.5)),
        (3, 7, 9, make_timestamp(0)),
    ]
    expected = [
        (1, 7, 8, 2, 4.0, 10.0, 1, 2.0, 10.0),
        (2, None, 8, None, None, None, 3, 5.0, 0.5),
        (3, 7, 9, *[None] * 6),
    ]
    input_dfs = frame(spark, "score_requests", requests), frame(
        spark, "rating_feed", events
    )
    assert_same_rows(add_request_context(*input_dfs), expected)


def test_surge_contributors_are_ranked_by_excess_over_own_baseline(ratings_of):
    movie_days = (
        [(1, 0), (1, 1), (1, 2)] * 4
        + [(2, 1)]
        + [(2, 2), (3, 2), (4, 2)] * 2
        + [(5, 2)]
    )
    rows = [(0, movie_id, 3.0, day * SECONDS_PER_DAY) for movie_id, day in movie_days]
    expected_contributors = [(3, 2, 0, 2.0, 1), (4, 2, 0, 2.0, 2), (2, 2, 1, 1.5, 3)]
    ranked_df = rank_surge_contributors(ratings_of(rows), k=3, baseline_days=2)
    assert_same_rows(
        ranked_df,
        [(date(1970, 1, 3), date(1970, 1, 3), *row) for row in expected_contributors],
    )
