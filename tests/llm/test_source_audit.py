"""Tests for the source audit and the k-skyband against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tastefit.llm import skyband, source_audit
from tastefit.llm.source_audit import audit_sources
from tastefit.sources.tables import create_local_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows

TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def make_source_docs_df(spark, rows):
    df = create_local_dataframe(spark, rows, "lang string, source string, text string")
    return with_conflicting_columns(df.coalesce(3))


def reference_source_audit(rows, k=200, min_documents=3, smoothing=1):
    rows = [[value or "" for value in row] for row in rows]
    for lang in {row[0] for row in rows}:
        docs = [
            (s, TERM_PATTERN.findall(text.encode().lower()))
            for doc_lang, s, text in rows
            if doc_lang == lang
        ]
        doc_freq = Counter(term for _, terms in docs for term in set(terms))
        vocabulary = {term for term in doc_freq if doc_freq[term] >= min_documents}
        counts = {source: Counter() for source, _ in docs}
        for source, terms in docs:
            counts[source].update(term for term in terms if term in vocabulary)

        def compute_shares(term_counts):
            divisor = term_counts.total() + smoothing * len(vocabulary)
            return {
                term: 1 + 10**9 * (term_counts[term] + smoothing) // divisor
                for term in vocabulary
            }

        lang_shares = compute_shares(sum(counts.values(), Counter()))
        source_shares = {
            source: compute_shares(term_counts)
            for source, term_counts in counts.items()
        }
        for source, p in source_shares.items():
            pairs = [
                (
                    -sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary),
                    other_source.encode(),
                )
                for other_source, q in source_shares.items()
                if other_source != source
            ]
            overrepresented = [
                term for term in counts[source] if p[term] > lang_shares[term]
            ]
            terms = [
                (-((p[t] - lang_shares[t]) ** 2 // lang_shares[t]), t)
                for t in overrepresented
            ]
            for part, ranking in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
                for rank, (neg_score, item) in enumerate(ranking, 1):
                    yield lang, source, part, item.decode(), -neg_score, rank


def make_edge_case_sources():
    sources = ["web", "web", "web", "books", "Books", "é", "￿", "😀", None, ""]
    rows = [
        (lang, sources[k % 10], generate_prose(60, lang, k))
        for k in range(60)
        for lang in ("aa", "cc")
    ]
    rows += [("aa", "odd", text) for text in EDGE_CASE_TEXTS] + [rows[0]] * 3
    rows += [
        ("aa", "silent", None),
        ("aa", "silent too", "123"),
        (None, None, "A a-a_É é9a"),
    ] * 3
    return (
        rows
        + [("no terms", "x", "one"), ("no terms", "y", "two"), ("alone", "x", "a a")]
        * 2
    )


def test_term_and_pair_rankings_match_reference_implementation(spark, either_scale):
    assert_same_rows(
        audit_sources(make_source_docs_df(spark, make_edge_case_sources())),
        reference_source_audit(make_edge_case_sources()),
    )


def test_results_are_independent_of_slice_and_batch_sizes(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "TALLY_ROWS", 7)
    monkeypatch.setattr(source_audit, "PAIRS_AT_ONCE", 30)
    for name, value in {"SLAB_ROWS": 50, "FRONT": 4, "MERGED_AT_ONCE": 2}.items():
        monkeypatch.setattr(skyband, name, value)
    options = {"min_documents": 2, "smoothing": 5}
    actual = audit_sources(
        make_source_docs_df(spark, make_edge_case_sources()),
        top_terms=3,
        slice_counts=400,
        **options,
    )
    assert_same_rows(
        actual, reference_source_audit(make_edge_case_sources(), 3, **options)
    )


def test_ties_at_rank_cutoff_are_broken_by_utf8_order(spark):
    rows = [("aa", "one", "😀 ￿ z b")] * 3 + [("aa", "two", "other")] * 3
    actual = audit_sources(make_source_docs_df(spark, rows), top_terms=3).filter(
        "source = 'one'"
    )
    ranking = actual.filter("part = 'term'").orderBy("rank").collect()
    assert [row.item for row in ranking] == ["b", "z", "￿"]


@pytest.mark.parametrize("k", [1, 7, 200])
def test_skyband_selects_terms_with_fewer_than_k_dominators(k):
    rng = np.random.default_rng(k)
    n = rng.zipf(1.6, 3000)
    lang_n = n + rng.zipf(1.3, 3000)
    dominators = np.triu((n[:, None] >= n) & (lang_n[:, None] <= lang_n), 1).sum(axis=0)
    assert list(skyband.skyband_indices(n, lang_n, k)) == list(
        np.flatnonzero(dominators < k)
    )
    assert (dominators < k).mean() < 0.7


def test_merged_partition_skybands_match_full_group_skyband(spark):
    rng = random.Random(0)
    rows = [
        (f"g{k % 2}", f"t{k:04}", rng.randint(1, 9), rng.randint(9, 30))
        for k in range(2000)
    ]
    expected = [
        row
        for row in rows
        if sum(
            g == row[0] and t < row[1] and n >= row[2] and m <= row[3]
            for g, t, n, m in rows
        )
        < 5
    ]
    terms_df = create_local_dataframe(
        spark, rows, "source string, term string, n bigint, lang_n bigint"
    )
    assert_same_rows(
        skyband.compute_skyband(terms_df.repartition(5), ["source"], 5), expected
    )


def test_fixed_point_shares_are_exact_for_counts_in_the_trillions():
    counts = np.array([1, 7 * 10**12 + 1, 10**14])
    divisors = np.full(3, 10**14 + 3)
    expected = [1 + 10**9 * int(count) // (10**14 + 3) for count in counts]
    assert list(source_audit.fixed_point_shares(counts, divisors)) == expected
