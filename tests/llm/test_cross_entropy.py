"""Test cross-entropy scores against a leave-one-out refit of both models per distinct text."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tastefit.llm import totals
from tastefit.llm.cross_entropy import cross_entropy_difference
from tests.llm.samples import make_clean_rows, make_edge_case_rows
from tests.support import assert_same_rows, settings

EDGE, UNKNOWN = "<edge>", "<unknown>"


def get_ngram_contexts(tokens, order):
    """Yield each token with its contexts of length 0 to ``order - 1``."""
    padded = [EDGE] * order + tokens
    for end in range(order, len(padded)):
        yield padded[end], [
            tuple(padded[end - length : end]) for length in range(order)
        ]


def reference_cross_entropy(tokens, corpus, order, vocab_size, weight):
    observed = [
        (h, token)
        for doc in corpus
        for token, histories in get_ngram_contexts(doc, order)
        for h in histories
    ]
    ngram_counts = Counter(observed)
    context_counts = Counter(history for history, _ in observed)
    total = 0
    for token, histories in get_ngram_contexts(tokens, order):
        p = 1 / vocab_size
        for history in histories:
            p = (weight * ngram_counts[history, token] + p) / (
                weight * context_counts[history] + 1
            )
        total -= math.log2(p)
    return total / len(tokens)


def reference_leave_one_out_scores(rows, order, min_count, smoothing):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    in_target = [
        any(k is not None and k % 3 == 0 for k in doc_ids)
        for doc_ids in ids_by_text.values()
    ]
    words = [text.split() for text in ids_by_text]
    word_counts = Counter(
        word for doc, is_target in zip(words, in_target) if is_target for word in doc
    )
    vocab = {word for word in word_counts if word_counts[word] >= min_count}
    docs = [
        [*(word if word in vocab else UNKNOWN for word in doc), EDGE] for doc in words
    ]
    for k, (doc, doc_ids) in enumerate(zip(docs, ids_by_text.values())):
        background = docs[:k] + docs[k + 1 :]
        target = [other for j, other in enumerate(docs) if in_target[j] and j != k]
        scale = sum(map(len, target)) / sum(map(len, background))
        bits = [
            reference_cross_entropy(
                doc, corpus, order, len(vocab) + 2, corpus_weight / smoothing
            )
            for corpus, corpus_weight in ((target, 1), (background, scale))
        ]
        for doc_id in doc_ids:
            yield doc_id, in_target[k], len(doc), doc.count(UNKNOWN), *bits, bits[
                1
            ] - bits[0]


@pytest.mark.parametrize(
    ("order", "fan_out", "min_count"),
    [(1, 1024, 10), (2, 1024, 10), (2, 4, 10), (3, 3, 10), (2, 1024, 2), (16, 1024, 2)],
)
def test_scores_match_leave_one_out_reference(
    spark, docs_of, monkeypatch, order, fan_out, min_count
):
    monkeypatch.setattr(totals, "FAN_OUT", fan_out)
    rng = random.Random(0)
    words = ["the", "The", "of.", *"abcdefghijklmnop"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    rows = [
        (k, " ".join(rng.choices(words, weights, k=rng.randrange(40))))
        for k in range(45)
    ]
    rows += [(48, None), (49, ""), (None, "the the the"), rows[3], rows[3]]
    rows += [(50, rows[6][1]), (51, rows[7][1]), (52, rows[8][1])]
    options = {"order": order, "min_count": min_count, "smoothing": 5.0}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        docs = docs_of(rows)
        in_target = F.col("doc_id") % 3 == 0
        actual = cross_entropy_difference(docs, in_target, bucket_ngrams=150, **options)
        assert_same_rows(actual, reference_leave_one_out_scores(rows, **options))


def test_unseen_texts_in_target_language_score_highest(docs_of):
    rows = make_clean_rows(150)
    scored = cross_entropy_difference(
        docs_of(rows), F.expr("lang = 'bb' AND doc_id < 75")
    )
    top_docs = scored.orderBy(F.desc("score")).limit(50)
    assert_same_rows(
        top_docs.select("doc_id"), [row[:1] for row in rows if row[2] == "bb"]
    )


def test_duplicates_do_not_affect_scores(docs_of, either_scale):
    rows = make_clean_rows(60)
    in_target = F.expr("doc_id < 30")
    duplicates = [(1000 + k, *rows[k % 3 * 20][1:]) for k in range(150)]
    before, after = (
        cross_entropy_difference(docs_of(input_rows), in_target)
        .orderBy("doc_id")
        .collect()
        for input_rows in (rows, rows + duplicates)
    )
    assert_same_rows(after[:60], before)
    assert [row[1:] for row in after[60:]] == [
        after[k % 3 * 20][1:] for k in range(150)
    ]


def test_edge_case_texts_score_zero_with_empty_target(docs_of):
    actual = cross_entropy_difference(
        docs_of(make_edge_case_rows()), F.lit(False)
    ).collect()
    assert len(actual) == len(make_edge_case_rows()) and {
        row.score for row in actual
    } == {0}
    assert max(row.n_tokens for row in actual) == 60_001


def test_vocabulary_supports_very_long_words(docs_of):
    rows = [(k, "a" * (255 + k) + suffix) for k in (1, 2) for suffix in ("", " ", "\n")]
    rows += [(3, "a" * 258)]
    actual = cross_entropy_difference(docs_of(rows), F.lit(True))
    expected = [(1, 2, 0), (2, 2, 0)] * 3 + [(3, 2, 1)]
    assert_same_rows(actual.select("doc_id", "n_tokens", "n_unknown"), expected)


def test_vocabulary_includes_all_repeated_words_in_large_target(docs_of):
    texts = [
        " ".join(f"w{k:05}" for k in range(start, 70_000, 7)) for start in range(7)
    ]
    rows = [*enumerate(text + suffix for text in texts for suffix in ("", " "))]
    rows += [(100, "w69992 w69999"), (101, "never seen")]
    actual = cross_entropy_difference(docs_of(rows), F.col("doc_id") < 100)
    *target, in_vocab, out_of_vocab = actual.orderBy("doc_id").collect()
    assert [row.n_unknown for row in (*target, in_vocab, out_of_vocab)] == [0] * 15 + [
        2
    ]
    assert in_vocab.target_bits < out_of_vocab.target_bits
