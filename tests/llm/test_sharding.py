"""Tests for histogram sort and document sharding, checked against an in-memory global sort."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastefit.llm import sharding
from tastefit.llm.sharding import histogram_sort, shard_documents
from tastefit.sources.tables import create_local_dataframe
from tests.llm.samples import make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, get_physical_plan, settings

RNG = random.Random(0)

# Rows of (primary sort key, secondary sort key, size).
CASES = {
    "spread": [
        (RNG.randrange(-(2**63), 2**63), k, RNG.randrange(1, 50)) for k in range(3000)
    ],
    "bunched": [(int(1.01**k), k, 10) for k in range(3000)],
    "a third with one key": [
        (5 if k % 3 == 0 else k, k - 1500, 10) for k in range(3000)
    ],
    "nulls and ties": [
        (k % 7 or None, k % 3 or None, (k % 5 or None)) for k in range(500)
    ],
    "one giant": [(k, 0, 10**6 if k == 40 else 1) for k in range(100)],
    "fewer rows than shards": [(2, 0, 5), (1, 0, 5)],
}


def collect_in_slot_order(sharded_df):
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        assert all(row.slot == index for index, row in enumerate(shard_rows))
    return rows


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_shards_are_globally_sorted_and_balanced_by_size(spark, rows, monkeypatch):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 256)
    df = create_local_dataframe(spark, rows, "a bigint, b bigint, size bigint")
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        actual = collect_in_slot_order(
            histogram_sort(df, ["a", "b"], F.col("size"), shards=4)
        )
    assert_same_rows([row[:3] for row in actual], rows)
    keys = [[(part is not None, part) for part in row[:2]] for row in actual]
    assert keys == sorted(keys)

    sizes = np.array([row.size or 0 for row in actual])
    by_key = groupby(actual, lambda row: row[:2])
    key_boundaries = np.cumsum(
        [0, *(sum(row.size or 0 for row in group) for _, group in by_key)]
    )
    for shard in (1, 2, 3):
        target_offset = sizes.sum() * shard / 4
        shard_offset = sizes[[row.shard < shard for row in actual]].sum()
        assert abs(shard_offset - target_offset) <= max(
            0.001 * sizes.sum() / 4, abs(key_boundaries - target_offset).min()
        )


def test_sharding_preserves_rows_and_columns(docs_of):
    docs = docs_of(make_edge_case_rows()).drop("shard")
    sharded_df = shard_documents(docs.withColumn("shard", F.lit("old")), shards=3)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows([row[:-2] for row in collect_in_slot_order(sharded_df)], docs)


def test_duplicates_share_a_shard_unless_group_exceeds_tolerance(docs_of):
    rows = [(k, generate_prose(20, seed=k % 400 if k % 3 else -1)) for k in range(1800)]
    actual = collect_in_slot_order(
        shard_documents(docs_of(rows), shards=8, tolerance=0.05)
    )
    assert len(list(groupby(row.text for row in actual))) == len(
        {text for _, text in rows}
    )
    sizes = [
        sum(len(row.text) + 1 for row in actual if row.shard == shard)
        for shard in range(8)
    ]
    assert sizes == pytest.approx([np.mean(sizes)] * 8, rel=0.1)
    by_text = groupby(actual, lambda row: row.text)
    shards_by_text = {text: {row.shard for row in group} for text, group in by_text}
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_prose(20, seed=-1)
    ]


@pytest.mark.parametrize("copies", [2, 8])
def test_small_duplicate_groups_are_not_split_across_shards(docs_of, copies):
    rows = [(k, generate_prose(20, seed=k % (2400 // copies))) for k in range(2400)]
    actual = collect_in_slot_order(shard_documents(docs_of(rows), shards=8))
    assert len({(row.text, row.shard) for row in actual}) == 2400 // copies
    sizes = [
        sum(len(row.text) + 1 for row in actual if row.shard == shard)
        for shard in range(8)
    ]
    assert sizes == pytest.approx([np.mean(sizes)] * 8, rel=0.04)


def test_group_spanning_multiple_partitions_stays_in_one_shard(spark):
    rows = [(1000 if 980 <= k < 1030 else k, k, 1) for k in range(2000)]
    df = create_local_dataframe(spark, rows, "a bigint, b bigint, size bigint")
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        sharded_df = histogram_sort(
            df, ["a", "b"], F.col("size"), 2, group_tolerance=0.03
        )
        group = (
            sharded_df.withColumn("task", F.spark_partition_id())
            .filter("a = 1000")
            .collect()
        )
    assert {row.shard for row in group} == {1} and len({row.task for row in group}) > 1
    assert sorted(row.slot for row in group) == list(range(50))


def test_heavily_duplicated_row_is_spread_across_shards(docs_of, scaled_out):
    docs = docs_of([(7, "same")] * 800 + [(k, f"{k:04}") for k in range(400)])
    actual = collect_in_slot_order(shard_documents(docs, shards=4))
    assert_same_rows([row[:-2] for row in actual], docs.drop("shard"))
    assert list(Counter(row.shard for row in actual).values()) == pytest.approx(
        [300] * 4, abs=30
    )


def test_single_shard_with_tiny_rows_avoids_partition_skew(spark, docs_of):
    rows = [(k, generate_prose(30, seed=k) if k % 2 else None) for k in range(1000)]
    partition_ids = (
        shard_documents(docs_of(rows), shards=1)
        .select(F.spark_partition_id())
        .collect()
    )
    assert max(Counter(partition_ids).values()) < 1000 / 3


def test_plan_has_one_shuffle_and_no_python_udfs(docs_of):
    plan = get_physical_plan(shard_documents(docs_of(make_edge_case_rows()), shards=2))
    assert (
        plan.count(" Exchange ") == 1 and "Python" not in plan and "InArrow" not in plan
    )
