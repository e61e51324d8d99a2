"""Test language identification against a reference naive Bayes model and on held-out texts."""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pytest

from tastefit.llm import language_id
from tastefit.llm.language_id import NgramHashing, fit_language_model, predict_language
from tests.llm.samples import (
    LANGUAGES,
    make_clean_rows,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows


def predict_document_languages(docs, model):
    return docs.select("doc_id", predict_language("text", model).alias("p")).select(
        "doc_id", "p.*"
    )


def reference_bucket_counts(text, bits):
    def update_hash(state, char):
        return (state ^ ord(char)) * int(language_id.MULTIPLIER) % 2**64

    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    ngrams = [
        normalized[end - n : end]
        for n in (1, 2, 3)
        for end in range(n, len(normalized) + 1)
    ]
    return np.bincount(
        [reduce(update_hash, ngram, 0) >> 64 - bits for ngram in ngrams],
        minlength=2**bits,
    )


def test_posteriors_match_reference_naive_bayes(docs_of, monkeypatch):
    monkeypatch.setattr(language_id, "STRETCH", 50)
    train_rows = make_clean_rows(10)
    langs = sorted(LANGUAGES)
    ignored_rows = [
        (50, generate_prose(30), None),
        (51, "12 + 3", "dd"),
        (52, None, "aa"),
    ]
    model = fit_language_model(
        docs_of(train_rows + ignored_rows), hashing=NgramHashing(3, 6), smoothing=1
    )

    texts_by_lang = [
        [text for _, text, label in train_rows if label == lang] for lang in langs
    ]
    counts = np.array(
        [
            1 + sum(reference_bucket_counts(text, 6) for text in texts)
            for texts in texts_by_lang
        ]
    )
    expected = []
    for doc_id, text in (
        rows := list(enumerate(["a", "In, 2 zu!", "он", generate_prose(4, "bb"), "x"]))
    ):
        log_likelihoods = np.log(
            counts / counts.sum(axis=1, keepdims=True)
        ) @ reference_bucket_counts(text, 6)
        odds = np.exp(log_likelihoods - log_likelihoods.max()) * list(
            map(len, texts_by_lang)
        )
        expected.append((doc_id, langs[odds.argmax()], odds.max() / odds.sum()))
    assert_same_rows(
        predict_document_languages(docs_of(rows), model), expected, tolerance=1e-4
    )


def test_classifies_unseen_short_texts_and_handles_edge_cases(docs_of):
    model = fit_language_model(docs_of(make_clean_rows(60) + make_edge_case_rows()))
    held_out_rows = [
        (k, generate_prose(6, lang, k), lang)
        for k, lang in enumerate([*LANGUAGES] * 30)
    ]
    actual = predict_document_languages(docs_of(held_out_rows), model).drop("score")
    assert_same_rows(actual, [(doc_id, lang) for doc_id, _, lang in held_out_rows])

    edge_case_rows = [(k, text) for k, (_, text, _) in enumerate(make_edge_case_rows())]
    for row in predict_document_languages(docs_of(edge_case_rows), model).collect():
        has_letter = any(map(str.isalpha, edge_case_rows[row.doc_id][1] or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0


def test_ties_break_alphabetically_and_long_texts_are_not_truncated(docs_of):
    model = fit_language_model(
        docs_of([(1, generate_prose(900), "z"), (2, generate_prose(900), "y")])
    )
    assert_same_rows(
        predict_document_languages(docs_of([(1, "the")]), model), [(1, "y", 0.5)]
    )
    model = fit_language_model(docs_of(make_clean_rows(30)))
    mixed_language_text = generate_prose(50_000) + " " + generate_prose(150_000, "bb")
    assert (
        predict_document_languages(docs_of([(1, mixed_language_text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_empty_model_predicts_undetermined(docs_of):
    model = fit_language_model(docs_of([]))
    assert_same_rows(
        predict_document_languages(docs_of([(1, "a")]), model), [(1, "und", 0)]
    )


@pytest.mark.parametrize("max_bytes", [1_000_000, 400_000, 150_000])
def test_matrix_respects_max_bytes_without_changing_predictions(
    docs_of, max_bytes, monkeypatch
):
    extra_rows = [
        (20, generate_prose(300), "a"),
        (21, generate_prose(300), "z"),
        (22, "12", "b"),
    ]
    docs = docs_of(make_clean_rows(9) + extra_rows)
    hashing = NgramHashing(bits=16)
    dense_model = fit_language_model(docs, hashing=hashing)
    assert dense_model.matrix.dense.shape == (2**16, 5)
    assert np.exp(dense_model.matrix.dense.astype(float)).sum(axis=0) == pytest.approx(
        1
    )
    eval_docs = docs_of(make_clean_rows(9) + extra_rows + [(30, "in"), (31, "e")])
    expected = predict_document_languages(eval_docs, dense_model).toArrow()

    monkeypatch.setattr(language_id, "CELLS_AT_ONCE", 150_000)
    monkeypatch.setattr(language_id, "SCORED_AT_ONCE", 100)
    model = fit_language_model(docs, hashing=hashing, max_bytes=max_bytes)
    arrays = model.matrix.dense, model.matrix.seen_in, model.matrix.gains
    assert (
        len(model.matrix.gains) and sum(array.nbytes for array in arrays) <= max_bytes
    )
    assert_same_rows(predict_document_languages(eval_docs, model), expected)
    clean_docs = docs_of(make_clean_rows(9))
    assert_same_rows(
        predict_document_languages(clean_docs, model).drop("score"),
        clean_docs.select("doc_id", "lang"),
    )


def test_fit_raises_when_model_exceeds_limits(docs_of):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(docs_of(make_clean_rows(9)), max_languages=2)
    with pytest.raises(ValueError, match="raise max_bytes"):
        fit_language_model(docs_of(make_clean_rows(9)), max_bytes=600)


def test_noisy_labels_do_not_affect_other_languages(docs_of):
    rows = make_clean_rows(9)
    noisy_rows = [(100 + k, "x", f"stray {k}") for k in range(300)]
    clean_model = fit_language_model(docs_of(rows))
    noisy_model = fit_language_model(docs_of(rows + noisy_rows), max_bytes=2**23)
    assert noisy_model.hashing == NgramHashing() and len(noisy_model.languages) == 303
    assert (noisy_model.matrix.dense[:, :3] == clean_model.matrix.dense).all()
    actual = predict_document_languages(docs_of(rows), noisy_model).drop("score")
    assert_same_rows(actual, [(doc_id, lang) for doc_id, _, lang in rows])
