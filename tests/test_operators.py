"""Test the general-purpose operators: lookups, ranking, partitioning and histograms."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tastefit.operators.histogram import histogram
from tastefit.operators.joins import (
    SkewedLookupTable,
    lookup,
    skew_aware_lookup,
    match_many,
)
from tastefit.operators.partitioning import (
    HotKeys,
    count_and_sample,
    cluster_by,
    number_duplicates,
)
from tastefit.operators.ranking import (
    top_k_per_group,
    top_k,
    top_k_with_ties,
    running_totals,
    running_totals_by,
)
from tastefit.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tastefit.sources.tables import create_local_dataframe
from tests.support import (
    SCALE_OUT_CONF,
    NO_COALESCE_CONF,
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    settings,
)


def count_largest_partition_rows(rows):
    return max(Counter(to_sorted_rows(rows.select(F.spark_partition_id()))).values())


def make_skewed_df(spark, hot_key="7"):
    return spark.range(8000, numPartitions=1).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, either_scale, how):
    facts_df = spark.range(900).selectExpr("id", "array(7, NULL, id)[id % 3] AS key")
    lookup_df = spark.range(1, 600, 2).selectExpr("int(id) AS key", "id * 10 AS value")
    joined_df = lookup(facts_df, lookup_df, "key", how)
    assert joined_df.columns[:2] == facts_df.columns
    assert_same_rows(
        joined_df, facts_df.join(lookup_df, "key", how).select(joined_df.columns)
    )


@pytest.mark.parametrize("key", ["7", "NULL"])
def test_lookup_distributes_hot_key_with_identical_rows(spark, scaled_out, key):
    lookup_df = spark.range(8000).selectExpr("id AS key", "id AS value")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            count_largest_partition_rows(
                make_skewed_df(spark, key).join(lookup_df, "key", "left")
            )
            > 4000
        )
        assert (
            count_largest_partition_rows(
                lookup(make_skewed_df(spark, key), lookup_df, "key")
            )
            < 2000
        )


@pytest.mark.parametrize(("length", "broadcast"), [(10, True), (10_000, False)])
def test_lookup_counts_string_bytes_before_broadcasting(spark, length, broadcast):
    lookup_df = spark.range(50).selectExpr(
        "id AS key", f"repeat('x', {length}) AS title"
    )
    with settings(spark, {**SCALE_OUT_CONF, BROADCAST_BYTES_KEY: "100000"}):
        plan = get_physical_plan(
            lookup(spark.range(50).toDF("key"), lookup_df, "key", rows=50)
        )
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_skew_aware_lookup_broadcasts_hot_keys_of_large_table(spark):
    facts_df = spark.range(900).selectExpr("id", "array(1, NULL, id)[id % 3] AS key")
    lookup_df = spark.range(1, 600).selectExpr(
        "id AS key", "-id AS value", "600 DIV id AS popularity"
    )
    with settings(spark, {**SCALE_OUT_CONF, BROADCAST_BYTES_KEY: "1000"}):
        joined_df = skew_aware_lookup(facts_df, lookup_df, "key", rows=599)
        assert "BroadcastHashJoin" in get_physical_plan(
            joined_df
        ) and "SortMergeJoin" in get_physical_plan(joined_df)
        assert_same_rows(
            joined_df,
            facts_df.join(lookup_df, "key", "left").select("id", "key", "value"),
        )


def test_skewed_lookup_table_counts_array_bytes_and_allows_intermediate_shuffle(spark):
    facts_df = spark.range(900).selectExpr("id", "array(1, NULL, id)[id % 3] AS key")
    value_expr = "IF(id = 2, NULL, array_repeat(id, 20)) AS value"
    lookup_df = spark.range(1, 600).selectExpr(
        "id AS key", value_expr, "600 DIV id AS popularity"
    )
    with settings(spark, {**SCALE_OUT_CONF, BROADCAST_BYTES_KEY: "1000"}):
        skewed_lookup = SkewedLookupTable.of(lookup_df, "key")
        joined_df = skewed_lookup.finish(
            skewed_lookup.start(facts_df).repartition("id")
        )
        assert skewed_lookup.head.count() == 4
        assert_same_rows(
            joined_df,
            facts_df.join(lookup_df, "key", "left").select("id", "key", "value"),
        )


def test_many_to_many_join_distributes_hot_key_across_partitions(spark, scaled_out):
    left_df = spark.range(200).selectExpr("IF(id < 100, 7, id) AS key", "id AS a")
    right_df = spark.range(300).selectExpr("IF(id < 90, 7, id) AS key", "id AS b")
    joined_df = match_many(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert count_largest_partition_rows(joined_df) < 9000 / 3


def test_running_totals_by_key_accumulate_hot_key_across_partitions(spark):
    key_expr = "array(7, NULL, id % 50)[id % 3] AS key"
    df = spark.range(900).selectExpr("id", key_expr, "id / 4 AS x", "1L AS n")
    with settings(spark, NO_COALESCE_CONF):
        totals_df = running_totals_by(df, "key", ["id"], "x", "n")
    sum_exprs = (
        f"sum({column}) OVER (PARTITION BY key ORDER BY id)" for column in "xn"
    )
    assert_same_rows(totals_df, df.selectExpr("id", "key", *sum_exprs))


def test_cluster_by_splits_hot_key(spark, scaled_out):
    with settings(spark, NO_COALESCE_CONF):
        assert (
            count_largest_partition_rows(cluster_by(make_skewed_df(spark), "key"))
            < 2000
        )


def test_count_and_sample_counts_exactly_and_detects_hot_key(spark):
    df = make_skewed_df(spark).selectExpr("key", "key > 3999 AS high")
    with settings(spark, {**NO_COALESCE_CONF, ROWS_PER_TASK_KEY: "200"}):
        profile_df = count_and_sample(df, "high", "key")
        assert (
            count_largest_partition_rows(cluster_by(df, "key", probe=profile_df)) < 2000
        )
    assert_same_rows(profile_df.groupBy("high").sum("n"), [(False, 6000), (True, 2000)])


def test_salting_is_deterministic_when_retry_reorders_rows(spark, scaled_out):
    ascending_df, descending_df = (
        spark.range(*range_args, numPartitions=1).selectExpr(
            "IF(id % 2 = 0, 7, id) AS key", "id % 9 AS x"
        )
        for range_args in ((0, 500, 1), (499, -1, -1))
    )
    hot_keys = HotKeys(ascending_df, ["key"])
    lookup_df = spark.range(500).toDF("key")
    assert len(hot_keys.pieces) == 1
    salted_dfs = [
        hot_keys.dealt_out(df).join(lookup_df, "key")
        for df in (ascending_df, descending_df)
    ]
    assert_same_rows(*salted_dfs)


def test_duplicates_are_numbered_across_chunks(spark, scaled_out):
    df = create_local_dataframe(
        spark, [(1,)] * 121 + [(2,)] * 40 + [(None,)] * 2, "x bigint"
    )
    value_counts = {1: 121, 2: 40, None: 2}
    assert_same_rows(
        number_duplicates(df),
        [(x, i + 1) for x, n in value_counts.items() for i in range(n)],
    )


def test_running_totals_match_sequential_sum(spark):
    df = spark.range(500, numPartitions=5).selectExpr("id", "id * 37 % 11 AS n")
    sorted_rows = sorted(to_sorted_rows(df), key=lambda row: (-row[1], row[0]))
    cumulative_sums = accumulate(n for _, n in sorted_rows)
    with settings(spark, NO_COALESCE_CONF):
        totals_df = running_totals(
            df, [F.desc("n"), "id"], place=F.lit(1), total=F.col("n")
        )
    assert "SinglePartition" not in get_physical_plan(totals_df)
    expected = [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(sorted_rows, cumulative_sums), 1)
    ]
    assert_same_rows(totals_df, expected)


def test_running_totals_number_large_tie_groups_without_gaps(spark):
    df = spark.range(300, numPartitions=6).selectExpr("id % 2 AS side")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = running_totals(df, ["side"], place=F.lit(1))
    assert_same_rows(numbered_df, [(i // 150, i + 1) for i in range(300)])


@pytest.mark.parametrize("by", [[], ["day"]])
def test_top_k_with_ties_keeps_ties_at_cutoff(spark, by):
    counts_df = create_local_dataframe(
        spark, [(1, n) for n in (9, 8, 8, 6, 5, 5, 4)], "day int, n bigint"
    )
    ranked_df = top_k_with_ties(counts_df, 5, by).select("n", "place")
    assert_same_rows(ranked_df, [(9, 1), (8, 2), (8, 2), (6, 4), (5, 5), (5, 5)])


def test_top_k_sorts_nulls_first_and_gives_duplicates_distinct_ranks(spark):
    df = create_local_dataframe(spark, [(3,), (1,), (None,), (1,), (2,)], "x bigint")
    assert to_sorted_rows(top_k(df, ["x"], 4)) == [(1, None), (2, 1), (3, 1), (4, 2)]


def test_top_k_per_group_limits_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    plan = get_physical_plan(top_k_per_group(df, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize(
    ("values", "log_scale", "expected"),
    [
        (
            [0, 0.5, 1, 2],
            False,
            [(1, -0.5, 0.5, 2), (2, 0.5, 1.5, 1), (3, 1.5, 2.5, 1)],
        ),
        (
            [1, 1, 10_000],
            True,
            [(1, 0.1, 10, 2), (2, 10, 1000, 0), (3, 1000, 100_000, 1)],
        ),
        ([7, 7], True, [(1, 7, 7, 2)]),
        ([2, 2 + 1e-12], False, [(1, 2, 2, 2)]),
        ([], False, []),
    ],
)
def test_histogram_bins(spark, values, log_scale, expected):
    df = create_local_dataframe(
        spark, [(float(value),) for value in values], "x double"
    )
    assert_same_rows(histogram(df, "x", 3, log_scale), expected)
