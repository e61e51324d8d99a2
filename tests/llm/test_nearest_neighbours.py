"""Test vantage-point tree search against brute-force scoring of every vector."""

from __future__ import annotations

import numpy as np
import pytest

from tastefit.llm.nearest_neighbours import nearest_neighbours, plan_shard_probes
from tastefit.llm.vantage_tree import VantageTree
from tastefit.llm.vector_index import build_index
from tastefit.sources.tables import create_local_dataframe
from tests.llm.samples import with_conflicting_columns
from tests.samples import INF, NAN
from tests.support import assert_same_rows

RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "few dimensions": RNG.normal(size=(4000, 4)),
    "uneven lengths": RNG.normal(size=(4000, 16)) * RNG.lognormal(size=(4000, 1)),
    "clusters": RNG.normal(size=(20, 64)).repeat(200, axis=0)
    + RNG.normal(0, 0.1, (4000, 64)),
    "no structure": RNG.normal(size=(4000, 64)),
    "many ties": RNG.integers(1, 4, (4000, 3)).astype(float),
    "copies": RNG.normal(size=(7, 64))[RNG.integers(0, 7, 4000)],
}


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_top_k(vectors, query_id, k):
    query = vectors[query_id]
    candidate_ids = (
        i
        for i, vector in vectors.items()
        if i != query_id and len(vector) == len(query)
    )
    scores = {i: sum(a * b for a, b in zip(query, vectors[i])) for i in candidate_ids}
    top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
    return [(query_id, rank, i, float(scores[i])) for rank, i in enumerate(top_ids, 1)]


def measure_recall_and_scan_fraction(points, factor):
    """Return recall@10 and the fraction of vectors compared."""
    ids = np.arange(len(points))
    queries = slice(None, None, 20)
    tree = VantageTree.build(ids, points, leaf_size=32)
    result = tree.search(ids[queries], points[queries], 10, factor)
    dot_products = np.stack([(query * points).sum(axis=1) for query in points[queries]])
    dot_products[ids[queries, None] == ids] = -INF
    ground_truth = np.argsort(-dot_products, axis=1, kind="stable")[:, :10]
    recall = np.mean(
        [
            np.isin(expected, actual)
            for expected, actual in zip(ground_truth, result.ids)
        ]
    )
    return recall, result.compared / dot_products.size


@pytest.mark.parametrize("points", VECTOR_DATASETS.values(), ids=VECTOR_DATASETS)
def test_factor_one_is_exact_and_default_has_high_recall(points):
    assert measure_recall_and_scan_fraction(points, factor=1)[0] == 1
    assert (
        measure_recall_and_scan_fraction(
            points, nearest_neighbours.__kwdefaults__["factor"]
        )[0]
        >= 0.95
    )


def test_larger_factor_trades_recall_for_fewer_comparisons():
    recalls, scan_fractions = zip(
        *(
            measure_recall_and_scan_fraction(VECTOR_DATASETS["few dimensions"], factor)
            for factor in (1, 2, 20)
        )
    )
    assert (
        0.5 > scan_fractions[0] > scan_fractions[1] > scan_fractions[2]
        and recalls[2] < recalls[0]
    )


@pytest.mark.parametrize("factor", [1.25, 50])
def test_duplicate_vectors_return_smallest_ids_regardless_of_pruning(factor):
    points = VECTOR_DATASETS["copies"]
    ids = np.random.default_rng(1).permutation(4000)
    query_indices = np.flatnonzero(ids < 200)
    tree = VantageTree.build(ids, points, leaf_size=32)
    result = tree.search(ids[query_indices], points[query_indices], 10, factor)
    for query_id, neighbour_ids in zip(ids[query_indices], result.ids):
        is_duplicate = (points == points[ids == neighbour_ids[0]]).all(axis=1)
        assert list(neighbour_ids) == sorted(ids[is_duplicate & (ids != query_id)])[:10]


@pytest.mark.parametrize("wave_ratio", [8, 0.15], ids=["one wave", "several waves"])
def test_sharded_search_matches_brute_force(spark, wave_ratio, either_scale):
    vectors = dict(enumerate(RNG.integers(1, 9, (300, 5)).tolist(), -100))
    vectors |= dict.fromkeys(range(1000, 1150), [-3, 2, 9, -1, 4])
    vectors |= {2**62: [-1] * 5, 5000: [1, 2], 5001: [-2, -1], 5010: [1]}
    invalid_vectors = [
        None,
        [],
        [0] * 5,
        [1, None, 1, 1, 1],
        [NAN] * 5,
        [1, 1, 1, 1, -INF],
    ]
    rows = [
        *vectors.items(),
        *zip(range(7000, 7060, 10), invalid_vectors),
        (None, [9] * 5),
    ]
    vectors_df = make_vectors_df(spark, [*rows, rows[0], rows[0], (0, [50] * 5)])

    index = build_index(vectors_df, shard_rows=100, leaf_size=8)
    queries = vectors_df.filter("vec_id % 10 = 0")
    actual = nearest_neighbours(
        index, queries, 7, factor=1, copy_visitors=9, wave_ratio=wave_ratio
    )
    expected = [
        row for i in vectors if i % 10 == 0 for row in brute_force_top_k(vectors, i, 7)
    ]
    shard_sizes = [
        row["count"] for row in index.rows.groupBy("region", "part").count().collect()
    ]
    assert (
        len(shard_sizes) >= 5
        and sum(shard_sizes) == len(vectors)
        and max(shard_sizes) < 130
    )
    assert_same_rows(actual, expected)


def test_exact_search_prunes_most_shards_on_clustered_vectors(spark):
    points = VECTOR_DATASETS["clusters"]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, shard_rows=200)
    queries = vectors_df.filter("vec_id % 50 = 0")
    n_shards = index.rows.select("region", "part").distinct().count()
    _, probes = plan_shard_probes(index, queries, 10, 1, 1000)
    assert n_shards >= 20 and probes.count() < 0.15 * n_shards * queries.count()
    vectors = dict(enumerate(points.tolist()))
    expected = [
        row for i in range(0, 4000, 50) for row in brute_force_top_k(vectors, i, 10)
    ]
    assert_same_rows(nearest_neighbours(index, queries, 10, factor=1), expected)


@pytest.mark.parametrize("points", VECTOR_DATASETS.values(), ids=VECTOR_DATASETS)
def test_shard_pruning_with_default_factor_has_high_recall(spark, points):
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(
        vectors_df, shard_rows=250, leaf_size=32, sample_bytes=500 * points[0].nbytes
    )
    actual = nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 10
    ).collect()
    ground_truth = set()
    for query_id in range(0, len(points), 20):
        dot_products = (points[query_id] * points).sum(axis=1)
        dot_products[query_id] = -INF
        ground_truth |= {
            (query_id, vec_id)
            for vec_id in np.argsort(-dot_products, kind="stable")[:10]
        }
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.95 * len(ground_truth)


def test_rejects_factor_below_one(spark):
    empty_df = make_vectors_df(spark, [])
    with pytest.raises(ValueError, match="at least 1"):
        nearest_neighbours(build_index(empty_df), empty_df, 5, factor=0.5)
