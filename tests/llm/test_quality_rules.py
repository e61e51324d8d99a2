"""Tests for the quality rules against a pure-Python reference, and on clean and corrupted text."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import xxhash

from tastefit.llm.language_references import (
    PROSE_CLASS_PROFILES,
    fit_references,
    jensen_shannon_distance,
)
from tastefit.llm.quality_rules import evaluate_quality_rules
from tests.llm.samples import (
    LANGUAGES,
    reference_char_class_counts,
    make_clean_rows,
    generate_corrupted_text,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows

WORD_PATTERN = re.compile(r"[^ \t-\r]+")
TO_HEBREW = {ord("a") + k: ord("א") + k for k in range(26)}
BASE_RULE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated = {start + k for start in starts for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def key_of(word):
    normalized = word.lower().strip(".,;:!?\"'()¡¿«»‘’“”„")
    return int.from_bytes(xxhash.xxh3_64_digest(normalized.encode()), signed=True)


def reference_js_distance(p_counts, q_counts):
    probs = [
        (p / sum(p_counts), q / sum(q_counts))
        for p, q in zip(p_counts, q_counts, strict=True)
    ]
    kl_sum = sum(
        prob * math.log2(2 * prob / sum(pair))
        for pair in probs
        for prob in pair
        if prob
    )
    return math.sqrt(max(kl_sum / 2, 0))


def reference_verdict(text, primary_lang, references):
    """Return the expected ``(class_distance, word_distance, kept)`` using hard-coded thresholds."""
    words = WORD_PATTERN.findall(text)
    class_counts = reference_char_class_counts(text)
    if not words:
        return None, None, False
    word_counts = Counter(key_of(word) for word in words if any(map(str.isalpha, word)))
    profiles = (
        [reference.class_counts for reference in references.values()]
        if primary_lang
        else PROSE_CLASS_PROFILES
    )
    class_distance = min(
        reference_js_distance(class_counts, profile) for profile in profiles
    )
    word_distances = []
    for lang, reference in references.items() if primary_lang else ():
        common_counts = [word_counts[word] for word in reference.common_words]
        if (
            lang == primary_lang
            or sum(common_counts) / len(words) >= reference.common_share / 2
        ):
            histogram = [
                *common_counts,
                len(words) - word_counts.total(),
                word_counts.total() - sum(common_counts),
            ]
            word_distances.append(
                reference_js_distance(histogram, reference.word_counts)
            )
    class_threshold = 0.28 + 0.07 * min(max((500 - len(text)) / 300, 0), 1)
    is_class_outlier = len(
        text
    ) >= 200 and class_distance**2 > class_threshold**2 + 1 / math.log(2) / len(
        text
    )
    word_threshold = math.sqrt(0.35**2 + 25 / (24 * math.log(2) * len(words)))
    is_word_outlier = (
        len(words) >= 50 and min(word_distances, default=0) > word_threshold
    )
    kept = not (reference_base_counts(text)[-1] or is_class_outlier or is_word_outlier)
    return class_distance, min(word_distances, default=None), kept


def generate_low_quality_text(kind, seed):
    """Generate one of five kinds of synthetic low-quality text that pass the base rules."""
    rare_words = [
        word for word in generate_prose(200, seed=seed).split() if len(word) > 5
    ]
    repeated_words = [word for word in rare_words[:12] for _ in range(6)]
    return (
        *(generate_corrupted_text(k, 120, seed) for k in range(3)),
        " ".join(rare_words),
        " ".join(repeated_words),
    )[kind % 5]


def compute_verdicts(docs, references):
    verdict = evaluate_quality_rules("text", "lang", references)
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def test_base_counts_match_reference_implementation(docs_of):
    def make_text_with_repeats(n_words):
        return " ".join(map(str, [*range(15), *range(n_words - 15)]))

    boundary_texts = [
        generate_prose(19),
        generate_prose(20),
        make_text_with_repeats(99),
        make_text_with_repeats(100),
        "a " * 8,
        "a " * 9,
    ]
    rows = (
        make_edge_case_rows()
        + make_clean_rows(20)
        + [(50, text, "aa") for text in boundary_texts]
    )
    docs = docs_of(rows)
    actual = compute_verdicts(docs, fit_references(docs)).toArrow()
    expected = [
        (doc_id, *reference_base_counts(text or "")) for doc_id, text, _ in rows
    ]
    assert_same_rows(actual.select(["doc_id", *BASE_RULE_COLUMNS]), expected)
    assert not any(row["kept"] for row in actual.to_pylist() if row["base_failed"])


def test_references_are_fitted_on_all_language_tagged_prose(docs_of):
    rows = make_clean_rows(30) + [
        (90, generate_corrupted_text(3, 400), "aa"),
        (91, generate_prose(100), None),
    ]
    rows += [
        (92 + kind, generate_low_quality_text(kind, kind), "aa")
        for kind in (0, 1, 2, 4)
    ]
    references = fit_references(docs_of(rows), common_words=6)
    assert set(references) == set(LANGUAGES)
    for lang, reference in references.items():
        corpus = " ".join(
            text for _, text, doc_lang in make_clean_rows(30) if doc_lang == lang
        )
        word_counts = Counter(map(key_of, corpus.split()))
        assert set(reference.common_words) == set(
            map(key_of, LANGUAGES[lang][0].split())
        )
        assert reference.script == ("CYRILLIC" if lang == "cc" else "LATIN")
        assert reference.word_counts[:-2] == tuple(
            word_counts[word] for word in reference.common_words
        )
        assert sum(reference.word_counts) == word_counts.total()
        assert sum(reference.class_counts) == len(corpus) - 9


def test_drops_divergent_texts_unless_too_short_to_evaluate(docs_of):
    symbol_rows = [
        (k, generate_corrupted_text(0, 300, k), "few") for k in range(200, 206)
    ]
    rare_lang_text = generate_prose(300).replace("e", "u").replace("o", "y")
    references = fit_references(
        docs_of([*make_clean_rows(150), *symbol_rows, (210, rare_lang_text, "rare")])
    )
    without_common_words = " ".join(
        word for word in generate_prose(900).split() if len(word) > 5
    )
    # The corrupted texts are synthetic.
    cases = {
        "clean": (generate_prose(300, seed=1), "aa", True),
        "mislabelled": (generate_prose(300, "bb"), "aa", True),
        "unlabelled": (generate_prose(300, "cc"), None, True),
        "symbols": (generate_corrupted_text(0, 300), "aa", False),
        "capitals": (generate_prose(300).upper(), None, False),
        "keywords": (without_common_words, "aa", False),
        "few capitals": (generate_prose(25).upper(), "aa", True),
        "few keywords": (" ".join(without_common_words.split()[:49]), "aa", True),
        "no reference": (generate_corrupted_text(0, 300), "zz", False),
        "no reference, no letters": (" ".join(map(str, range(300))), "zz", False),
        "the one text of its language": (rare_lang_text, "rare", True),
        "no reference, that language's words": (rare_lang_text, "zz", True),
        "no reference, other script": (
            generate_prose(300).lower().translate(TO_HEBREW),
            "zz",
            True,
        ),
    }
    rows = [
        (doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases.values())
    ]
    actual = compute_verdicts(docs_of(rows), references).orderBy("doc_id").collect()
    expected = {name: kept for name, (*_, kept) in cases.items()}
    assert {name: row.kept for name, row in zip(cases, actual)} == expected
    assert actual[-1].class_distance < 0.2 and actual[-1].word_distance is None


def test_distances_and_verdicts_match_reference_implementation(docs_of):
    rows = (
        make_clean_rows(30)
        + make_edge_case_rows()
        + [(0, generate_prose(200).lower().translate(TO_HEBREW), None)]
    )
    rows += [
        (0, generate_low_quality_text(k, k), lang)
        for k in range(10)
        for lang in ("aa", "bb", "zz", None)
    ]
    rows += [
        (0, generate_prose(n, "bb"), lang)
        for n in (30, 60, 400)
        for lang in ("aa", "cc", None)
    ]
    rows += [
        (0, generate_corrupted_text(k, n), "aa")
        for k in range(3)
        for n in (21, 25, 40, 60)
    ]
    rows = [(doc_id, text, lang) for doc_id, (_, text, lang) in enumerate(rows)]
    references = fit_references(docs_of(rows))
    assert set(references) == set(LANGUAGES)

    expected = []
    for doc_id, text, lang in rows:
        fallback_lang = None if "ה" in (text or "") else "aa"
        primary_lang = lang if lang in LANGUAGES else fallback_lang
        expected.append(
            (doc_id, *reference_verdict(text or "", primary_lang, references))
        )
    actual = compute_verdicts(docs_of(rows), references)
    assert_same_rows(
        actual["doc_id", "class_distance", "word_distance", "kept"], expected, 1e-6
    )


@pytest.mark.parametrize("count", [4, 5, 49, 50, 500])
def test_references_exclude_low_quality_text_and_include_rare_languages(docs_of, count):
    caesar_shift = {ord("a") + k: ord("a") + (k + 7) % 26 for k in range(26)}
    clean_rows = make_clean_rows(60) + [
        (60, generate_prose(300).translate(caesar_shift), "rare")
    ]
    clean_rows += [
        (61, generate_prose(300).lower().translate(TO_HEBREW), "other script")
    ]
    tags = [(None, k) for k in range(count)] + [("mixed", k) for k in range(count)]
    tags += [(f"all {kind}", 5 * k + kind) for kind in range(5) for k in range(count)]
    tags += [(lang, kind) for lang in ("aa", "bb") for kind in range(5)]
    docs = docs_of(
        clean_rows
        + [(-1, generate_low_quality_text(k, seed=k), tag) for tag, k in tags]
    )
    references = fit_references(docs)
    assert set(references) == {*LANGUAGES, "rare", "other script"}
    kept_ids = compute_verdicts(docs, references).filter("kept").select("doc_id")
    assert_same_rows(kept_ids, [row[:1] for row in clean_rows])


def test_drops_keyword_list_despite_reference_with_low_common_word_share(docs_of):
    diluted_rows = [
        (
            k,
            f"{generate_prose(60, 'bb', k)} {generate_low_quality_text(3, k)}",
            "sparse",
        )
        for k in range(30)
    ]
    references = fit_references(docs_of(make_clean_rows(60) + diluted_rows))
    assert references["sparse"].common_share < 0.2
    assert (
        not compute_verdicts(
            docs_of([(1, generate_low_quality_text(3, 99), "aa")]), references
        )
        .first()
        .kept
    )


def test_common_word_ties_are_broken_by_smallest_hash(docs_of):
    words = [f"{consonant}{vowel}ing" for consonant in "bcdfgh" for vowel in "aeiou"]
    rows = [(1, " ".join(words), "aa"), (2, " ".join(words[::-1]), "aa")]
    reference = fit_references(docs_of(rows), common_words=10)["aa"]
    assert list(reference.common_words) == sorted(map(key_of, words))[:10]


def test_drops_short_low_quality_text_and_keeps_short_prose(docs_of):
    rare_words = [word for word in generate_prose(900).split() if len(word) > 5]
    # Dilute to 28% common words, as in ordinary prose, so a text with none has a distance near 0.40.
    rows = [
        (k, " ".join([generate_prose(200, seed=k), *rare_words[k : k + 50]]), "aa")
        for k in range(60)
    ]
    references = fit_references(docs_of(rows), common_words=6)
    # The corrupted texts and the phone number are synthetic.
    cases = {
        "symbols": (generate_corrupted_text(0, 35), False),
        "stutter": (" ".join(word for word in rare_words[:8] for _ in range(7)), False),
        "clean": (generate_prose(56, seed=1), True),
        "with a number": (f"{generate_prose(35, seed=2)} +1 (555) 555-0100", True),
    }
    assert all(200 <= len(text) < 500 for text, _ in cases.values())
    references |= fit_references(
        docs_of([row for row in make_clean_rows(30) if row[2] == "bb"])
    )
    rows = [(doc_id, text, "aa") for doc_id, (text, _) in enumerate(cases.values())]
    actual = compute_verdicts(docs_of(rows), references).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in actual)
    assert [row.kept for row in actual] == [kept for _, kept in cases.values()]


def test_word_distances_are_correct_with_1000_languages(docs_of):
    rows = make_clean_rows(30)
    references = fit_references(docs_of(rows), common_words=6)
    for lang_id in range(1000):
        common_words = (
            *(key_of(f"w{lang_id}-{rank}") for rank in range(5)),
            key_of("the"),
        )
        references[str(lang_id)] = replace(references["aa"], common_words=common_words)
    expected = []
    for doc_id, text, lang in rows:
        word_counts = Counter(map(key_of, text.split()))
        common_counts = [word_counts[word] for word in references[lang].common_words]
        histogram = np.array(
            [[*common_counts, 0, word_counts.total() - sum(common_counts)]]
        )
        [distance] = jensen_shannon_distance(
            histogram, references[lang].word_counts
        ).tolist()
        expected.append((doc_id, distance))
    actual = compute_verdicts(docs_of(rows), references)
    assert_same_rows(actual.select("doc_id", "word_distance"), expected)


def test_common_words_have_no_length_limit(docs_of):
    rows = [(k, f"{generate_prose(3000, seed=k)} {'x' * 5000}", "aa") for k in range(5)]
    reference = fit_references(docs_of(rows), common_words=1000)["aa"]
    assert reference.word_counts[reference.common_words.index(key_of("x" * 5000))] == 5


def test_js_distance_is_square_root_of_base2_divergence():
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    distances = jensen_shannon_distance(np.array([[7, 0], [3, 3], [0, 2]]), (5, 0))
    assert distances == pytest.approx([0, partial_overlap_distance, 1])


def test_handles_empty_input_and_rejects_too_many_languages(docs_of):
    assert fit_references(docs_of([])) == {}
    assert compute_verdicts(docs_of([(1, generate_prose(30))]), {}).first().kept
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_references(docs_of(make_clean_rows(30)), max_languages=2)
