"""Test sliding window aggregates before and after a timestamp against a brute-force reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tastefit.functions.dates import SECONDS_PER_DAY
from tastefit.operators.chronology import turning_points
from tastefit.operators.frames import highest, lowest, aggregate_sliding_windows, total
from tastefit.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    measure_max_partition_rows,
    get_physical_plan,
)

MEASURES = {"sum": total("x"), "low": lowest("x"), "high": highest("x")}


@pytest.mark.parametrize(
    "span, leads", [(1, [0, 3]), (150, [-1, 75, 149, 149, -400, 1000])]
)
def test_sliding_windows_match_brute_force(spark, either_scale, span, leads):
    rng = random.Random(span)
    rows = [
        (
            rng.choice([None, 1, 1, i % 20]),
            rng.randrange(-300, 300),
            rng.randrange(-50, 50) or None,
        )
        for i in range(900)
    ]
    rows += [(99, 5, None), (1, None, 10**6)]
    timestamped_rows = [row for row in rows if row[1] is not None]
    expected = []
    for key, anchor_ts in {row[:2] for row in timestamped_rows}:
        key_rows = [
            (ts, x)
            for row_key, ts, x in timestamped_rows
            if row_key == key and x is not None
        ]
        for lead in set(leads):
            values = [x for ts, x in key_rows if 0 <= anchor_ts + lead - ts < span]
            min_max = min(values, default=None), max(values, default=None)
            expected.append((key, anchor_ts, lead, sum(values), *min_max))
    df = create_local_dataframe(spark, rows, "key bigint, at int, x bigint")
    assert_same_rows(
        aggregate_sliding_windows(df, ["key"], "at", span, leads, **MEASURES), expected
    )


def test_additional_windows_do_not_add_shuffles(spark):
    df = spark.range(100).selectExpr("id % 7 AS key", "id % 40 AS at", "id AS x")
    result_df = aggregate_sliding_windows(
        df, ["key"], "at", 10, [-1, 0, 5, 9], **MEASURES
    )
    assert get_physical_plan(result_df).count("Exchange") == 2


def test_forward_windows_over_event_burst_avoid_partition_skew(spark, scaled_out):
    burst_df = spark.range(2000).selectExpr("0 AS key", "id AS at")
    result_df = aggregate_sliding_windows(
        burst_df, ["key"], "at", 5000, [4999], n=total(F.lit(1))
    )
    assert_same_rows(result_df, [(0, i, 4999, 2000 - i) for i in range(2000)])
    assert measure_max_partition_rows(result_df) < 700


def test_turning_points_select_strongest_change_and_break_ties_by_earliest(ratings_of):
    day = SECONDS_PER_DAY
    rows = [(1, 5.0, 0), (1, 4.0, 10), (1, 1.0, 20), (1, 2.0, 20), (1, 5.0, None)]
    rows += [(2, 1.0, 0), (2, 3.0, day), (2, 1.0, 2 * day)]
    rows += [(3, 1.0, 0), (3, 5.0, day + 1), (4, 3.0, 7), (4, 1.0, 7)]
    expected = [
        (1, 20, 2, 4.5, 4.0, 5.0, 2, 1.5, 1.0, 2.0, -3.0),
        (2, day, 1, 1.0, 1.0, 1.0, 1, 3.0, 3.0, 3.0, 2**0.5),
    ]
    assert_same_rows(
        turning_points(ratings_of([(0, *row) for row in rows]), days=1), expected
    )
