"""Test lag/lead, sessionization, rolling windows and interval joins on data with hot keys.

Results are compared with sequential reference implementations.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tastefit.functions.dates import SECONDS_PER_DAY
from tastefit.operators import timelines
from tastefit.operators.chronology import (
    find_debut_surge_overlaps,
    rating_sessions,
    trailing_means,
)
from tastefit.operators.frames import compute_trailing_sums
from tastefit.operators.intervals import overlap_join
from tastefit.operators.ranking import sorted_ranges
from tastefit.operators.timelines import sessions, with_neighbours
from tastefit.plans.upkeep import build_version_history
from tastefit.sources.tables import create_local_dataframe
from tests.samples import FEED_START
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    frame,
    measure_max_partition_rows,
    get_physical_plan,
    settings,
)

SECONDS_PER_MONTH = 30 * SECONDS_PER_DAY


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups.items()


def nulls_first(values):
    return [(value is not None, value) for value in values]


@pytest.fixture
def range_sizes(spark, monkeypatch):
    """Record the row count of each hot-key range partition.

    Coalescing is disabled so that Spark does not merge these small partitions.
    """
    sizes = []

    def sorted_ranges_spy(*args):
        ranges = sorted_ranges(*args)
        sizes.extend(n for _, n in ranges.groupBy("_range").count().collect())
        return ranges

    monkeypatch.setattr(timelines, "sorted_ranges", sorted_ranges_spy)
    with settings(spark, NO_COALESCE_CONF):
        yield sizes


def test_gap_of_exactly_30_minutes_continues_session(ratings_of):
    midnight = SECONDS_PER_DAY
    rows = [
        (1, 7, 4.0, midnight - 900),
        (1, 7, 4.0, midnight - 900),
        (1, 8, 1.0, midnight + 900),
    ]
    rows += [(1, 7, 5.0, midnight + 2701), (2, 7, 2.0, midnight)]
    rows += [(1, 9, 1.0, None), (1, 9, 1.0, -1)]
    expected = [
        (1, 1, midnight - 900, midnight + 900, 3, 2, 3.0),
        (1, 2, midnight + 2701, midnight + 2701, 1, 1, 5.0),
        (2, 1, midnight, midnight, 1, 1, 2.0),
    ]
    actual = rating_sessions(ratings_of(rows))
    assert get_physical_plan(actual).count("Exchange") == 1
    assert_same_rows(actual, expected)


def test_hot_key_sessions_are_merged_across_range_partitions(
    ratings_of, scaled_out, range_sizes
):
    rng = random.Random(0)
    user_times = [(1, 1800 * i) for i in range(700)] + [(2, 5000)] * 400
    user_times += [(3, 900 * rng.randrange(900)) for _ in range(700)]
    user_times += [(rng.randrange(4, 90), rng.randrange(20_000)) for _ in range(300)]
    rows = [
        (user_id, rng.randrange(9), rng.randint(1, 10) / 2, rated_at)
        for user_id, rated_at in user_times
    ]
    rng.shuffle(rows)
    expected = []
    for user_id, user_rows in group_by_key(rows):
        user_sessions = []
        for row in sorted(user_rows, key=lambda row: row[2]):
            if not user_sessions or row[2] - user_sessions[-1][-1][2] > 1800:
                user_sessions.append([])
            user_sessions[-1].append(row)
        for session_number, (movie_ids, ratings, times) in enumerate(
            (zip(*session) for session in user_sessions), 1
        ):
            expected.append(
                (
                    user_id,
                    session_number,
                    times[0],
                    times[-1],
                    len(times),
                    len(set(movie_ids)),
                    fmean(ratings),
                )
            )
    assert_same_rows(rating_sessions(ratings_of(rows)), expected)
    assert sum(range_sizes) == 1800 and len(range_sizes) > 5 and max(range_sizes) < 700


def test_sessions_handle_null_keys_and_extreme_timestamps(spark, either_scale):
    rows = [
        (None, -(2**63)),
        (None, 2**63 - 1),
        (None, 0),
        (None, 1),
        (None, None),
    ] * 30
    actual = sessions(
        create_local_dataframe(spark, rows, "key string, at bigint"),
        ["key"],
        "at",
        gap=1,
    )
    session_bounds = [(-(2**63), -(2**63)), (0, 1), (2**63 - 1, 2**63 - 1)]
    assert_same_rows(
        actual,
        [
            (None, session_number, *bounds)
            for session_number, bounds in enumerate(session_bounds, 1)
        ],
    )


def test_long_interval_extends_session_across_range_partitions(
    spark, scaled_out, range_sizes
):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, 1, 1, i]), 9 * i, 9 * i + rng.randrange(-3, 9))
        for i in range(900)
    ]
    rows += [
        (1, 500, 6000),
        (1, 7000, None),
        (None, -(2**63), 2**63 - 1),
        (None, -9, -9),
    ]
    expected = []
    for key, intervals in group_by_key(rows):
        merged = []
        for start, end in sorted(
            (start, max(start, end or start)) for start, end in intervals
        ):
            if not merged or start - merged[-1][1] > 10:
                merged.append((start, end, 0))
            merged[-1] = merged[-1][0], max(merged[-1][1], end), merged[-1][2] + 1
        expected += [
            (key, session_number, *session)
            for session_number, session in enumerate(merged, 1)
        ]
    df = create_local_dataframe(spark, rows, "key bigint, at bigint, last bigint")
    assert_same_rows(
        sessions(df, ["key"], "at", 10, F.count("*"), until="last"), expected
    )
    assert len(range_sizes) > 5


@pytest.mark.parametrize("distinct", [False, True])
def test_lag_and_lead_cross_partition_boundaries(
    spark, scaled_out, range_sizes, distinct
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 0, 0, rng.randrange(99)]),
            rng.randrange(60) or None,
            rng.choice("xy"),
        )
        for _ in range(1200)
    ]
    expected, null_row = [], (None, None)
    for key, key_rows in group_by_key(set(rows) if distinct else rows):
        key_rows = sorted(key_rows, key=nulls_first)
        lag_lead_rows = zip(key_rows, [null_row, *key_rows], [*key_rows[1:], null_row])
        expected += [
            (key, *row, position, *lag, *lead)
            for position, (row, lag, lead) in enumerate(lag_lead_rows, 1)
        ]
    df = create_local_dataframe(spark, rows, "key bigint, at bigint, note string")
    actual = with_neighbours(df, ["key"], ["at"], distinct)
    flattened = actual.select(*df.columns, "position", "previous.*", "following.*")
    assert_same_rows(flattened.collect(), expected)
    assert max(range_sizes) < sum(range_sizes) / 4


def test_version_history_orders_by_time_with_stored_rows_first_on_ties(
    spark, ratings_of
):
    stored_rows = [
        (1, 2, 3.0, 100),
        (1, 2, 3.0, 100),
        (1, 2, 2.0, 100),
        (1, 2, 5.0, None),
        (1, 3, 1.0),
    ]
    events = [
        (9, 1, 2, 1.0, 100),
        (8, 1, 2, 1.0, 100),
        (7, 1, 2, 4.0, 160),
        (6, 1, 2, 4.5, -5),
    ]
    feed = frame(spark, "rating_feed", [(*event, FEED_START) for event in events * 2])
    expected = [
        (1, 2, 1, None, 5.0, None, None, None, -5, False),
        (1, 2, 2, 6, 4.5, -5, 5.0, None, 100, False),
        (1, 2, 3, None, 2.0, 100, 4.5, None, 100, False),
        (1, 2, 4, None, 3.0, 100, 2.0, 0, 100, False),
        (1, 2, 5, 8, 1.0, 100, 3.0, 0, 100, False),
        (1, 2, 6, 9, 1.0, 100, 1.0, 0, 160, False),
        (1, 2, 7, 7, 4.0, 160, 1.0, 60, None, True),
        (1, 3, 1, None, 1.0, None, None, None, None, True),
    ]
    assert_same_rows(build_version_history(ratings_of(stored_rows), feed), expected)


def test_trailing_means_match_brute_force(spark, ratings_of, either_scale):
    rng = random.Random(2)
    movie_times = [
        (1, SECONDS_PER_MONTH // 4 * rng.randrange(200) + rng.randrange(3))
        for _ in range(900)
    ]
    movie_times += [(2, rng.randrange(SECONDS_PER_MONTH)) for _ in range(500)]
    movie_times += [
        (rng.randrange(3, 40), rng.randrange(4 * SECONDS_PER_MONTH)) for _ in range(200)
    ]
    rows = [
        (movie_id, rated_at, rng.randint(-2, 20) / 4)
        for movie_id, rated_at in movie_times
    ]
    expected = []
    for movie_id, movie_rows in group_by_key(rows):
        for end in {rated_at for rated_at, _ in movie_rows}:
            window_ratings = [
                rating
                for rated_at, rating in movie_rows
                if end - SECONDS_PER_MONTH < rated_at <= end
            ]
            expected.append((movie_id, end, len(window_ratings), fmean(window_ratings)))
    actual = trailing_means(
        ratings_of(
            [(0, movie_id, rating, rated_at) for movie_id, rated_at, rating in rows]
        )
    )
    assert_same_rows(actual, expected)


def test_trailing_sums_split_burst_across_partitions(spark, scaled_out):
    burst = spark.range(2000).selectExpr("string(NULL) AS key", "id - 1000 AS at")
    sums = compute_trailing_sums(burst, ["key"], "at", 1500, n=F.lit(1))
    assert_same_rows(sums, [(None, i - 1000, min(i + 1, 1500)) for i in range(2000)])
    assert measure_max_partition_rows(sums) < 700


def test_trailing_sums_keep_precision_after_large_value_leaves_window(spark):
    df = create_local_dataframe(
        spark, [(0, 0, 1e300), (0, 2, 0.1), (0, 3, 0.2)], "id int, at int, x double"
    )
    sums = compute_trailing_sums(df, ["id"], "at", 3, total=F.col("x"))
    assert_same_rows(sums, [(0, 0, 1e300), (0, 2, 1e300), (0, 3, 0.3)])


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_overlap_join_emits_each_pair_once_for_any_bin_width(spark, scaled_out, width):
    rng = random.Random(3)

    def make_intervals(count):
        starts = [rng.choice([50, rng.randrange(-200, 200)]) for _ in range(count)]
        edge_cases = [(None, 5), (5, None), (9, 3), (-300, 300), (0, 0), (0, 0)]
        return [(start, start + rng.randrange(30)) for start in starts] + edge_cases

    def filter_valid(rows):
        return [row for row in rows if None not in row and row[0] <= row[1]]

    left = make_intervals(80)
    right = make_intervals(40)
    pairs = [
        (a, b, c, d, max(a, c), min(b, d))
        for a, b in filter_valid(left)
        for c, d in filter_valid(right)
    ]
    join_inputs = create_local_dataframe(
        spark, left, "a int, b int"
    ), create_local_dataframe(spark, right, "c int, d int")
    actual = overlap_join(*join_inputs, ("a", "b"), ("c", "d"), width)
    assert "NestedLoop" not in get_physical_plan(
        actual
    ) and "Cartesian" not in get_physical_plan(actual)
    assert_same_rows(actual, [pair for pair in pairs if pair[4] <= pair[5]])


def test_debuts_overlap_only_surges_strictly_above_threshold(ratings_of):
    # Four ratings a day give a baseline of 112, so five on day 40 equal the threshold: not a surge.
    daily_counts = Counter(dict.fromkeys(range(100), 4)) + Counter(
        {3: 20, 40: 1, 70: 1, 71: 3, 73: 4}
    )
    movie_days = [(0, day) for day in daily_counts.elements()]
    movie_days[4 * 41 + 21] = (1, 41)
    movie_days += [(1, 70), (1, 71), (2, 72), (0, 200)]
    actual = find_debut_surge_overlaps(
        ratings_of(
            [(0, movie_id, 3.0, day * SECONDS_PER_DAY) for movie_id, day in movie_days]
        )
    )
    expected = [(1, (70, 71, 41), 1, 1), (2, (73, 73, 72), 1, 0)]
    epoch = date(1970, 1, 1)
    assert_same_rows(
        actual,
        [
            (movie_id, *(epoch + timedelta(day) for day in days), *rest)
            for movie_id, days, *rest in expected
        ],
    )
