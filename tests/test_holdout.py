"""Test stratified splits against a brute-force reference that sorts each stratum."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import md5

import numpy as np
import pytest

from tastefit.operators import stratified
from tastefit.operators.holdout import RatingSets, split_validation, split_ratings
from tastefit.operators.stratified import Strata, stratified_split
from tastefit.sources.snapshots import publish_snapshot
from tests.samples import random_ratings
from tests.support import assert_same_rows, to_sorted_rows


def compute_quartile_boundaries(values):
    return sorted(
        {
            boundary
            for boundary in np.quantile(values, [0.25, 0.5, 0.75])
            if boundary > min(values)
        }
    )


def reference_holdout(rows, salt, fraction):
    """Return the training, warm holdout and cold-start holdout rows."""
    boundaries = compute_quartile_boundaries([row[2] for row in rows])
    strata = defaultdict(list)
    for row in rows:
        strata[sum(boundary < row[2] for boundary in boundaries)].append(row)
    holdout_rows, train_rows = [], []
    for stratum_rows in strata.values():
        stratum_rows.sort(key=lambda row: (row[2], row[3] is not None, row[3]))
        stratum_rows.sort(
            key=lambda row: md5(f"{salt}:{row[0]}:{row[1]}".encode()).hexdigest()
        )
        holdout_size = math.ceil(fraction * len(stratum_rows))
        holdout_rows += stratum_rows[:holdout_size]
        train_rows += stratum_rows[holdout_size:]
    users = {row[0] for row in train_rows}
    movies = {row[1] for row in train_rows}
    warm_rows = [row for row in holdout_rows if row[0] in users and row[1] in movies]
    return (
        train_rows,
        warm_rows,
        [row for row in holdout_rows if row[0] not in users or row[1] not in movies],
    )


def reference_split(rows):
    remaining_rows, validation, cold_rows = reference_holdout(
        rows, "1:validation", Fraction(1, 10)
    )
    train, test, dropped = reference_holdout(
        remaining_rows + cold_rows, "1:test", Fraction(1, 5)
    )
    subsets = {
        "train": train,
        "test": test,
        "dropped": dropped,
        "validation": validation,
    }
    return [
        (*row, name) for name, subset_rows in subsets.items() for row in subset_rows
    ]


CASES = {
    "sparse": random_ratings(600, users=400, movies=200),
    "mostly copies": random_ratings(60) + [(1, 1, 4.0, 7)] * 2000,
    "one pair": [(1, 1, 1.0 + i % 2, i % 50 or None) for i in range(500)],
    "only copies": [(1, 1, 3.0, 7)] * 11,
    "one row": [(1, 1, 3.0, None)],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_split_matches_reference(ratings_of, rows):
    assert_same_rows(split_ratings(ratings_of(rows)).labelled(), reference_split(rows))


def test_split_is_exact_when_values_and_hashes_outnumber_buckets(
    ratings_of, monkeypatch
):
    monkeypatch.setattr(stratified, "BUCKETS", 4)
    rng = random.Random(0)
    rows = [
        (user, movie, rng.uniform(0, 5), ts)
        for user, movie, _, ts in random_ratings(403)
    ]
    assert_same_rows(split_ratings(ratings_of(rows)).labelled(), reference_split(rows))


def test_validation_split_respects_seed_and_share(ratings_of):
    rows = random_ratings(300)
    _, warm_rows, _ = reference_holdout(rows, "7:validation", Fraction(3, 10))
    assert_same_rows(
        split_validation(ratings_of(rows), share=0.3, seed=7).warm, warm_rows
    )


def test_each_published_split_is_readable_as_standalone_parquet(
    spark, ratings_of, tmp_path
):
    splits = split_ratings(ratings_of(CASES["sparse"]))
    snapshot = publish_snapshot(str(tmp_path), splits.tables())
    assert_same_rows(
        spark.read.parquet(f"{snapshot.path}/dev").drop("subset"), splits.dev
    )
    assert_same_rows(
        spark.read.parquet(f"{snapshot.path}/dev/subset=test"), splits.test
    )
    assert_same_rows(
        spark.read.parquet(f"{snapshot.path}/validation"), splits.validation
    )
    assert_same_rows(RatingSets.stored_in(snapshot).dev, splits.dev)


@pytest.mark.parametrize(
    ("values", "cuts", "sizes"),
    [
        ([3] * 11, [], [11]),
        ([1, 2], [1.25, 1.5, 1.75], [1, 0, 0, 1]),
        ([1, 1, 1, 2, 5], [2.0], [4, 1]),
        ([1, 5, 5, 5, 5], [5.0], [5, 0]),
    ],
)
def test_strata_boundaries_are_distinct_quartiles_above_minimum(
    ratings_of, values, cuts, sizes
):
    assert Strata.of(ratings_of([(1, 1, float(value)) for value in values])) == (
        cuts,
        sizes,
    )


def test_quota_is_rounded_up_without_float_error():
    assert Strata([], [11, 100]).quotas(0.07) == [1, 7]
    with pytest.raises(ValueError, match="share"):
        Strata([], [11]).quotas(0)


def test_stratified_split_is_exact_and_samples_duplicates_like_other_rows(
    ratings_of, scaled_out
):
    duplicate_row = (1, 1, 3.0, 7)
    rows = random_ratings(4000) + [duplicate_row] * 2000
    split_rows = to_sorted_rows(stratified_split(ratings_of(rows), 0.2))
    assert_same_rows([row[:4] for row in split_rows], rows)
    boundaries = compute_quartile_boundaries([row[2] for row in rows])
    assert all(
        row[4] == sum(boundary < row[2] for boundary in boundaries)
        for row in split_rows
    )
    stratum_sizes = Counter(row[4] for row in split_rows)
    holdout_sizes = Counter(row[4] for row in split_rows if row[5])
    assert holdout_sizes == {
        stratum: math.ceil(size / 5) for stratum, size in stratum_sizes.items()
    }
    assert np.mean(
        [row[5] for row in split_rows if row[:4] == duplicate_row]
    ) == pytest.approx(0.2, abs=0.03)


def test_stratified_split_depends_on_seed_but_not_row_order(ratings_of):
    rows = random_ratings(500) * 2
    split_rows = to_sorted_rows(stratified_split(ratings_of(rows), 0.2))
    assert (
        to_sorted_rows(stratified_split(ratings_of(rows[::-1]).repartition(3), 0.2))
        == split_rows
    )
    assert to_sorted_rows(stratified_split(ratings_of(rows), 0.2, seed=2)) != split_rows
