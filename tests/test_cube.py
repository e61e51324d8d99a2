"""Test cube subtotals with distinct counts against a separate aggregation per grouping set."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tastefit.operators.cube import cube_by_id, rating_cube, rollup
from tastefit.sources.tables import create_local_dataframe
from tests.samples import SECONDS_PER_YEAR
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("decided", [[], ["b"]])
def test_subtotals_match_separate_aggregations(spark, either_scale, decided):
    rng = random.Random(0)
    ids = [rng.choice([7, 7, None, rng.randrange(60)]) for _ in range(600)]
    rows = [
        (
            entity_id,
            rng.choice([None, "", "x"]),
            entity_id and entity_id % 3,
            rng.choice([None, 1, 2]),
            5,
        )
        for entity_id in ids
    ]
    groups = defaultdict(list)
    for grouping_id in range(8):
        for entity_id, a, b, c, _ in rows:
            dimension_values = (
                None if grouping_id & bit else value
                for bit, value in ((4, a), (2, b), (1, c))
            )
            groups[grouping_id, *dimension_values].append(entity_id)
    expected = [
        (*key, len(set(entity_ids) - {None}), 5 * len(entity_ids))
        for key, entity_ids in groups.items()
    ]
    df = create_local_dataframe(
        spark, rows, "id bigint, a string, b int, c int, amount bigint"
    )
    assert_same_rows(
        cube_by_id(df, ["a", "b", "c"], "id", decided, ["amount"]), expected
    )


@pytest.mark.parametrize("sets", [rollup(["a", "b", "c"]), [["b"], ["c", "a"]], [[]]])
def test_custom_grouping_sets_match_builtin_aggregation(spark, scaled_out, sets):
    df = spark.range(900).selectExpr(
        *("nullif(IF(id % 3 = 0, 7, id % 50), 1) AS k", "nullif(id % 4, 0) AS a"),
        *("k % 3 AS b", "id % 7 AS c", "id AS amount"),
    )
    measures = F.grouping_id().alias("code"), F.count_distinct("k"), F.sum("amount")
    reference_rows = df.groupingSets(sets, "a", "b", "c").agg(*measures).collect()
    actual = cube_by_id(df, ["a", "b", "c"], "k", ["b"], ["amount"], sets * 2)
    assert_same_rows(actual, [(row.code, *row[:3], *row[4:]) for row in reference_rows])


@pytest.mark.parametrize("sets", [[], [["z"]]])
def test_rejects_invalid_grouping_sets(spark, sets):
    with pytest.raises(ValueError, match="grouping sets"):
        cube_by_id(spark.range(1).selectExpr("id", "id AS a"), ["a"], "id", sets=sets)


def test_rows_are_exploded_after_first_shuffle(spark):
    df = spark.range(100).selectExpr("id % 9 AS id", "id % 2 AS a", "id % 3 AS b")
    plan = get_physical_plan(cube_by_id(df, ["a", "b"], "id"))
    assert plan.count("Exchange") == 2 and plan.rindex("Exchange") > plan.index(
        "Generate"
    )


def test_rating_cube_separates_nulls_from_subtotals_and_buckets_by_powers_of_ten(
    ratings_of, movies_of
):
    rows = (
        [(1, 5, 2.0, SECONDS_PER_YEAR)] * 9
        + [(2, 5, 4.0, SECONDS_PER_YEAR)] * 9
        + [(2, 6, 5.0, None)]
    )
    cube = rating_cube(ratings_of(rows), movies_of([(5, "A", "")]))
    expected = [
        (0, "", 1971, 1, 9, 1, 1, 2.0),
        (0, "", 1971, 10, 9, 1, 1, 4.0),
        (0, None, None, 10, 1, 1, 1, 5.0),
        (3, "", None, None, 18, 2, 1, 3.0),
        (3, None, None, None, 1, 1, 1, 5.0),
        (7, None, None, None, 19, 2, 2, 59 / 19),
    ]
    assert_same_rows(cube.filter("subtotal_code IN (0, 3, 7)"), expected)
