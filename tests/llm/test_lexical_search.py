"""Test lexical search against brute-force BM25 scoring of every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tastefit.llm.batches import lengths_to_offsets
from tastefit.llm.lexical_search import Bm25, index_documents, search
from tastefit.llm.lexical_store import extend_index, load_index
from tastefit.llm.presence_masks import PresenceBitmaps
from tastefit.sources.snapshots import list_superseded_snapshots
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_clean_rows,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, stopped_at_commit

TERM_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def count_terms(text):
    return Counter(TERM_PATTERN.findall((text or "").encode().lower()))


def reference_bm25_search(rows, items, k=10, k1=8, b=75):
    docs = [
        (doc_id, terms) for doc_id, text, *_ in rows if (terms := count_terms(text))
    ]
    doc_freq = Counter(term for _, terms in docs for term in terms)
    idf = {
        t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[t] + 1)))
        for t in doc_freq
    }
    total_length = sum(terms.total() for _, terms in docs)
    for item_id, text in items:
        query_tf, hits = count_terms(text), []
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * len(docs) // total_length
            score = sum(
                query_tf[term]
                * idf[term]
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_tf.keys() & tf.keys()
            )
            if score > 0:
                hits.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, *_, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.fixture
def items_of(docs_of):
    return lambda rows: docs_of(rows).withColumnRenamed("doc_id", "item_id")


QUERY_ITEMS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (100 + k, generate_prose(5 + 9 * k, "aa" if k % 2 else "cc", k))
        for k in range(12)
    ),
    *[
        (200, "THE the, the_of"),
        (200, "THE the, the_of"),
        (None, "der"),
        (201, "nowhere"),
    ],
]


def test_top_k_matches_brute_force(docs_of, items_of):
    rows = (
        make_edge_case_rows()
        + make_clean_rows(150)
        + [(3000 - k, "the of the") for k in range(40)]
    )
    actual = search(index_documents(docs_of(rows)), items_of(QUERY_ITEMS))
    assert_same_rows(actual, reference_bm25_search(rows, QUERY_ITEMS))


def test_small_shards_and_blocks_do_not_affect_results(docs_of, items_of, scaled_out):
    rows = (
        make_clean_rows(60)
        + [(3000 - k, "the of the") for k in range(40)]
        + [(None, "the of the")]
    )
    items = [item for item in QUERY_ITEMS if len(item[1] or "") < 2000]
    index = index_documents(docs_of(rows), shard_rows=9)
    actual = search(
        index, items_of(items), 45, scoring=Bm25(k1=12, b=100), block_terms=100
    )
    assert index.n_shards > 10
    assert_same_rows(actual, reference_bm25_search(rows, items, 45, k1=12, b=100))


def test_term_in_every_document_of_large_corpus_scores_zero(docs_of, items_of):
    rows = [(k, "common" if k else "common rare") for k in range(1200)]
    actual = search(
        index_documents(docs_of(rows)), items_of([(1, "common"), (2, "rare common")])
    )
    assert_same_rows(actual.drop("score"), [(2, 1, 0)])


def test_returns_empty_without_documents_terms_or_items(docs_of, items_of):
    for rows, items in (
        ([], [(1, "a")]),
        ([(1, None), (2, "?")], [(1, "a")]),
        ([(1, "a")], []),
    ):
        assert search(index_documents(docs_of(rows)), items_of(items)).isEmpty()


def test_incremental_index_matches_full_build_after_interrupted_commits(
    spark, docs_of, items_of, tmp_path
):
    first_batch = make_edge_case_rows()
    second_batch = make_clean_rows(60) + make_edge_case_rows()[:3]
    index_dir = str(tmp_path)
    extend_index(index_dir, docs_of(first_batch), "monday")
    for committed in (False, True):
        with stopped_at_commit(committed=committed):
            extend_index(index_dir, docs_of(second_batch), "tuesday")
    extend_index(index_dir, docs_of(second_batch), "tuesday")
    extend_index(index_dir, docs_of([]), "wednesday")
    actual = search(load_index(spark, index_dir), items_of(QUERY_ITEMS))
    assert_same_rows(
        actual, reference_bm25_search(first_batch + second_batch, QUERY_ITEMS)
    )
    assert len(list_superseded_snapshots(spark, index_dir)) == 1


@pytest.mark.parametrize(
    ("n_terms", "most_evaluated"), [(1, 1.0), (12, 0.2), (150, 1.0)]
)
def test_mask_evaluation_stops_once_top_k_is_final(n_terms, most_evaluated):
    rng = np.random.default_rng(n_terms)
    n_documents = 4096
    term_probs = 0.9 / np.arange(1, n_terms + 1)
    present = rng.random((n_terms, n_documents)) < term_probs[:, None]
    impacts = present * rng.integers(5, 9, present.shape)
    weights = (10 / term_probs).astype(int)
    offsets = lengths_to_offsets(present.sum(axis=1))
    postings = np.nonzero(present)[1]
    bitmaps = PresenceBitmaps(n_documents, offsets, postings, impacts[present])
    top_docs, scores = bitmaps.best(np.arange(n_terms), weights, 10)
    assert list(top_docs) == list(np.argsort(-weights @ impacts, kind="stable")[:10])
    assert list(scores) == list((weights @ impacts)[top_docs])
    assert bitmaps.evaluated <= most_evaluated * n_documents


def test_mask_ties_break_by_lowest_doc_index_at_bitmap_boundaries():
    rng = np.random.default_rng(0)
    for n_documents, n_terms, k in product(
        [1, 63, 64, 65, 300], [1, 3, 40, 41, 81], [1, 10, 400]
    ):
        present = rng.random((n_terms, n_documents)) < 0.1
        present[:, -1] = True
        offsets = lengths_to_offsets(present.sum(axis=1))
        postings = np.nonzero(present)[1]
        bitmaps = PresenceBitmaps(
            n_documents, offsets, postings, np.ones(len(postings), np.int64)
        )
        top_docs, _ = bitmaps.best(np.arange(n_terms), np.ones(n_terms, np.int64), k)
        scores = present.sum(axis=0)
        assert list(top_docs) == [
            idx for idx in np.argsort(-scores, kind="stable")[:k] if scores[idx]
        ]
