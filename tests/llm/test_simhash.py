"""Tests for SimHash fingerprints and near-duplicate clusters against brute-force references."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest
import xxhash

from tastefit.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    cluster_near_duplicates,
)
from tastefit.sources.tables import create_local_dataframe
from tests.llm.samples import make_clean_rows, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, settings

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = [words[start : start + 3] for start in starts]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_near_duplicate_pairs(fingerprints):
    bits = np.array(fingerprints).view(np.uint64)
    within_distance = np.bitwise_count(bits[:, None] ^ bits) <= 3
    return [(fingerprints[a], fingerprints[b]) for a, b in np.argwhere(within_distance)]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_near_duplicates(count, first_id):
    words = generate_prose(600, seed=5).split()
    texts = (" ".join(words[: 9 * k] + words[9 * k + 1 :]) for k in range(count))
    return list(enumerate(texts, first_id))


def test_clusters_match_brute_force_connected_components(docs_of, either_scale):
    rows = (
        make_edge_case_rows()
        + make_clean_rows(30)
        + make_near_duplicates(60, first_id=100)
    )
    rows += [(k, "a copy") for k in range(300, 360)]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    doc_fingerprints = [
        (row[0], fingerprint) for row, fingerprint in zip(rows, fingerprints)
    ]
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, fp in doc_fingerprints
                    if fp in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert max(map(len, components.values())) > 10
    assert_same_rows(cluster_near_duplicates(docs_of(rows)), expected)


@pytest.mark.parametrize(("blocks", "bucket_size"), [(6, 2048), (6, 60), (4, 100)])
def test_oversized_buckets_and_batch_boundaries_preserve_connectivity(
    spark, blocks, bucket_size
):
    rng = random.Random(0)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    center, chain = rng.getrandbits(64), [2**64 - 1]
    for _ in range(300):
        chain.append(flip_random_bits(chain[-1], rng.choice([3, 3, 3, 4])))
    neighbors = [flip_random_bits(center, rng.randint(2, 6)) for _ in range(1500)]
    fingerprints = sorted({to_signed_int64(value) for value in chain + neighbors})
    nodes = create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = find_hamming_links(
            nodes, blocks=blocks, bucket_size=bucket_size
        ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_deduplication_keeps_one_complete_row_per_cluster(docs_of, either_scale):
    first, second, third = (generate_prose(200, seed=seed) for seed in range(3))
    expected = [
        (3, first, "aa"),
        (8, second, "aa"),
        (8, third, "bb"),
        (None, generate_prose(40)),
        (1, None),
    ]
    duplicates = [
        (5, first.upper(), "bb"),
        (None, first, "aa"),
        *[expected[1]] * 90,
        (2, " ", "aa"),
    ]
    assert_same_rows(
        drop_near_duplicates(docs_of(duplicates + expected)), docs_of(expected)
    )


def test_rejects_too_few_blocks(spark):
    with pytest.raises(ValueError, match="max_distance < blocks"):
        find_hamming_links(spark.range(1).toDF("fingerprint"), blocks=3)
