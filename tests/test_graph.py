"""Test k-core and connected components against brute force, including slow-converging graphs."""

from __future__ import annotations

import logging
import random
from collections import Counter
from itertools import pairwise

import pytest

from tastefit.operators import core
from tastefit.operators.components import find_rating_components
from tastefit.operators.core import compute_k_core
from tastefit.session import ROWS_PER_TASK_KEY
from tests.samples import random_ratings
from tests.support import assert_same_rows, settings


def reference_k_core(rows, min_degree):
    edges = Counter(row[:2] for row in rows)
    while True:
        user_degrees, movie_degrees = Counter(u for u, _ in edges), Counter(
            m for _, m in edges
        )
        remaining_edges = {
            (u, m): n
            for (u, m), n in edges.items()
            if min(user_degrees[u], movie_degrees[m]) >= min_degree
        }
        if len(remaining_edges) == len(edges):
            return [(*edge, n) for edge, n in remaining_edges.items()]
        edges = remaining_edges


def reference_connected_components(rows):
    components, unvisited = [], rows
    while unvisited:
        users, movies, component_rows = {unvisited[0][0]}, set(), []
        while frontier := [
            row for row in unvisited if row[0] in users or row[1] in movies
        ]:
            unvisited = [
                row for row in unvisited if row[0] not in users and row[1] not in movies
            ]
            component_rows += frontier
            users.update(row[0] for row in frontier)
            movies.update(row[1] for row in frontier)
        components.append((min(users), len(users), len(movies), len(component_rows)))
    return components


def make_path_graph(length, first_id):
    """Return ratings that link users and movies in a single path, with IDs in random order."""
    ids = random.Random(length).sample(range(first_id, first_id + length), length)
    return [(id_pair[0], movie, 3.0) for id_pair in pairwise(ids) for movie in id_pair]


def test_k_core_matches_iterative_peeling(ratings_of, either_scale):
    rows = random_ratings(900, users=150, movies=70) + [(999, 0, 3.0)] * 50
    expected = reference_k_core(rows, 5)
    assert 0 < len(expected) < len(rows)
    assert_same_rows(compute_k_core(ratings_of(rows)), expected)


def test_k_core_converges_on_long_path(ratings_of):
    cycle_rows = [(user, movie, 3.0) for user in (1, 2) for movie in (1, 2)]
    rows = [*cycle_rows, *make_path_graph(400, first_id=2)]
    assert_same_rows(
        compute_k_core(ratings_of(rows), degree=2), reference_k_core(rows, 2)
    )


def test_sharded_k_core_converges_in_few_passes_over_shrinking_edge_set(
    spark, ratings_of, caplog, monkeypatch
):
    monkeypatch.setattr(core, "PLAIN_PASSES", 2)
    cycle_rows = [(user, movie, 3.0) for user in (1, 2) for movie in (1, 2)]
    rows = [*cycle_rows, *make_path_graph(800, first_id=3)]
    with settings(spark, {ROWS_PER_TASK_KEY: "160"}), caplog.at_level(
        logging.INFO, core.__name__
    ):
        assert_same_rows(
            compute_k_core(ratings_of(rows), degree=2), reference_k_core(rows, 2)
        )
    edges_per_pass = [
        record.args[1] for record in caplog.records if record.name == core.__name__
    ]
    assert len(edges_per_pass) <= 16 and edges_per_pass[-1] < edges_per_pass[0] / 2


@pytest.mark.parametrize("chain_length", [2, 300])
def test_connected_components_match_flood_fill(ratings_of, either_scale, chain_length):
    disconnected_rows_with_shared_ids = [(-1, -2, 1.0), (-2, -1, 1.0), (-2, -1, 1.0)]
    rows = (
        random_ratings(250, users=400, movies=300)
        + make_path_graph(chain_length, 2**40)
        + disconnected_rows_with_shared_ids
    )
    assert_same_rows(
        find_rating_components(ratings_of(rows)), reference_connected_components(rows)
    )
