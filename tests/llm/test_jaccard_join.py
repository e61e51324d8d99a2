"""Test the Jaccard join and its two pruning strategies against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tastefit.llm import jaccard_join, prefix_lists, set_families
from tastefit.llm.jaccard_join import cluster_by_jaccard
from tastefit.llm.prefix_lists import find_size_compatible_pairs
from tastefit.llm.set_cliques import expand_to_family_pairs
from tastefit.llm.set_families import (
    Family,
    find_bipartite_components,
    pairwise_set_distances,
)
from tastefit.operators.components import find_local_components
from tastefit.sources.tables import create_local_dataframe
from tests.llm.samples import make_clean_rows, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows


def reference_jaccard_join(rows, shingle_words=5, min_percent=80):
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    components = [{k} for k in range(len(rows))]
    n_links = [0] * len(rows)
    for (j, a), (k, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= min_percent * (len(a) + len(b) - overlap):
            n_links[j], n_links[k] = n_links[j] + 1, n_links[k] + 1
            for member in (merged := components[j] | components[k]):
                components[member] = merged
    for k, (doc_id, *_) in enumerate(rows):
        ids = [
            rows[member][0] for member in components[k] if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[k]), min(ids, default=None), n_links[k]


def apply_random_edits(text, n_edits, rng):
    """Apply up to ``n_edits`` random word deletions, replacements or insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = rng.choice(["the", "of", f"w{rng.random()}"])
        words[pos : pos + rng.randint(0, 1)] = [new_word] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicates():
    """Build a chain of successive edits, star clusters, and texts that share a long passage."""
    rng = random.Random(0)
    texts = [generate_prose(150, seed=50)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        apply_random_edits(generate_prose(60 + k % 3 * 70, seed=k % 3), k % 7, rng)
        for k in range(150)
    ]
    texts += [
        f"{generate_prose(100, seed=60)} {generate_prose(k, seed=70 + k)}"
        for k in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 3000))


def test_components_and_link_counts_match_brute_force(docs_of):
    rows = make_edge_case_rows() + make_clean_rows(30) + make_near_duplicates()
    short_rows = [(4000, "TWO\twords"), (4001, "É"), (4002, "é"), (4003, "")]
    rows += [*short_rows, (None, "no id at all")] * 2
    rows += [
        (
            4004,
            apply_random_edits(generate_prose(60_000, seed=99), 500, random.Random(1)),
        )
    ]
    assert_same_rows(cluster_by_jaccard(docs_of(rows)), reference_jaccard_join(rows))


@pytest.mark.parametrize(("shingle_words", "min_percent"), [(4, 85), (1, 30), (2, 100)])
def test_small_family_list_and_block_sizes_do_not_affect_results(
    docs_of, shingle_words, min_percent
):
    options = {"shingle_words": shingle_words, "min_percent": min_percent}
    sizes = {"family_sets": 4, "list_entries": 10, "block_shingles": 5000}
    actual = cluster_by_jaccard(docs_of(make_near_duplicates()), **options, **sizes)
    assert_same_rows(actual, reference_jaccard_join(make_near_duplicates(), **options))


def test_similarity_threshold_is_inclusive(docs_of, scaled_out):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{k}" for k in range(start, end))

    texts = [
        make_text("a", 0, 100),
        make_text("a", 15, 100),
        make_text("b", 0, 100),
        make_text("b", 16, 100),
    ]
    texts += [
        make_text("c", 0, 185),
        make_text("c", 15, 200),
        make_text("d", 0, 184),
        make_text("d", 15, 199),
    ]
    rows = [*enumerate(texts), *[(9, texts[0])] * 100]
    actual = cluster_by_jaccard(docs_of(rows), shingle_words=1, min_percent=85).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in actual.collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
    ] + [0] * 100


def test_shared_template_below_threshold_yields_no_candidate_pairs(
    docs_of, monkeypatch
):
    rows = [
        (k, " ".join([generate_prose(90), *(f"own{k}-{j}" for j in range(14))]))
        for k in range(300)
    ]
    counts = []

    def spy_candidate_pairs(families, *args):
        pairs = prefix_lists.candidate_pairs(families, *args)
        counts.extend([families.count(), pairs.count()])
        return pairs

    monkeypatch.setattr(jaccard_join, "candidate_pairs", spy_candidate_pairs)
    assert_same_rows(
        cluster_by_jaccard(docs_of(rows), family_sets=10), reference_jaccard_join(rows)
    )
    assert counts == [30, 0]


def make_text_variant(n_words, changed_positions, variant_id):
    """Build a text of numbered words, with variant-specific words at ``changed_positions``."""
    return " ".join(
        f"{variant_id}-{k}" if k in changed_positions else f"word{k}"
        for k in range(n_words)
    )


def test_clique_members_link_without_pairwise_family_comparisons(docs_of, monkeypatch):
    rows = [(k, make_text_variant(120, [60], k // 2)) for k in range(400)]
    pair_counts = []
    original_meetings = set_families._meetings

    def record_pair_count(families, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_meetings(families, pairs, threshold)

    monkeypatch.setattr(set_families, "_meetings", record_pair_count)
    assert_same_rows(
        cluster_by_jaccard(docs_of(rows), family_sets=10), reference_jaccard_join(rows)
    )
    assert pair_counts == [0]


def test_links_are_preserved_across_clique_boundary(docs_of, scaled_out):
    # With 5 of 90 words replaced, a set barely qualifies for the clique and two such sets barely link.
    rng = random.Random(0)
    options = {"shingle_words": 1, "min_percent": 80}
    changed_positions = [
        rng.sample(range(90), n) for n in [1, 2, 5, 5, 5, 6, 9, 11] * 25
    ]
    rows = [
        (k, make_text_variant(90, positions, k % 60))
        for k, positions in enumerate(changed_positions)
    ]
    rows += rows[:9]
    actual = cluster_by_jaccard(docs_of(rows), **options, family_sets=5)
    assert_same_rows(actual, reference_jaccard_join(rows, **options))


def test_clique_pairs_expand_to_distinct_family_pairs(spark):
    memberships = create_local_dataframe(
        spark, [(-1, 1), (-1, 4), (-2, 2), (-2, 3)], "clique bigint, family bigint"
    )
    pairs = create_local_dataframe(
        spark, [(-2, -1), (-1, 0), (-1, 2), (3, 4), (7, 8)], "a bigint, b bigint"
    )
    expected = [(0, 1), (0, 4), (1, 2), (1, 3), (2, 4), (3, 4), (7, 8)]
    assert_same_rows(expand_to_family_pairs(pairs, memberships), expected)


def test_dense_matrix_components_match_edge_list_components():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 6, (90, 1))
    columns = rng.integers(1, 7, 120)
    adjacency = (rows == columns) & (rng.random((90, 120)) < 0.9)
    adjacency[np.flatnonzero(rows == 1)[-1], np.flatnonzero(columns == 2)[-1]] = True
    a, b = np.nonzero(adjacency)
    np.testing.assert_array_equal(
        find_bipartite_components(adjacency), find_local_components(a, 90 + b)
    )


def test_block_pruning_returns_exactly_the_size_compatible_pairs(monkeypatch):
    monkeypatch.setattr(prefix_lists, "PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    entries = rng.integers([-3, 10, 5], [3, 22, 25], (400, 3))
    list_ids, sizes, max_sizes = entries[np.lexsort((entries * [1, 1, -1]).T[::-1])].T
    compatible = (
        (list_ids[:, None] == list_ids)
        & (sizes[:, None] <= max_sizes)
        & (sizes <= max_sizes[:, None])
    )
    actual = np.hstack(
        [
            np.stack(pairs)
            for pairs in find_size_compatible_pairs(list_ids, sizes, max_sizes)
        ]
    )
    assert sorted(map(tuple, actual.T)) == list(
        map(tuple, np.argwhere(np.tril(compatible, -1)))
    )


def test_pivot_based_distances_are_exact_for_arbitrary_sets(monkeypatch):
    monkeypatch.setattr(set_families, "SHARED_AT_ONCE", 7)
    rng = random.Random(0)
    left, right = ([set(rng.sample(range(60), 30)) for _ in range(n)] for n in (9, 5))

    def make_family(sets):
        deltas = [sorted(member ^ sets[0]) for member in sets]
        ones = [1] * len(sets)
        fields = (
            ones,
            ones,
            ones,
            sorted(sets[0]),
            list(map(len, deltas)),
            sum(deltas, []),
        )
        return Family(*map(np.array, fields))

    a, b = make_family(left), make_family(right)
    assert pairwise_set_distances(a, b).tolist() == [
        [len(x ^ y) for y in right] for x in left
    ]
    assert pairwise_set_distances(a, a).tolist() == [
        [len(x ^ y) for y in left] for x in left
    ]
