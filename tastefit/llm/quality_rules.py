"""Quality rules: reject texts whose character or common-word distribution matches no language.

Each text has two histograms, one over character classes and one over a language's most common
words. Both are compared with that language's reference by Jensen-Shannon distance, which ranges
from 0 (identical) to 1 (disjoint). Two base rules, for length and repetition, are applied first.
The references come from :mod:`tastefit.llm.language_references`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastefit.llm.base_rules import evaluate_base_rules
from tastefit.llm.batches import (
    CharacterClass,
    TextSegments,
    batch_udf,
    class_counts,
    split_lines,
    sanitize_text,
    split_words,
)
from tastefit.llm.language_references import (
    ANY_SCRIPT,
    NO_LETTER,
    PROSE_CLASS_PROFILES,
    LanguageReference,
    distance_to_nearest,
    jensen_shannon_distance,
    detect_script,
    hash_normalized_words,
)

VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, "
    "class_distance double, word_distance double"
)

# Maps a word hash to the indices of the batch's texts that contain it and its count in each.
WordPostings = dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum allowed distance and the minimum number of observations needed to enforce it.

    The limit is relaxed by ``short_margin`` at ``min_length``, tapering to 0 at ``full_length``.
    """

    max_distance: float
    min_length: int
    short_margin: float = 0.0
    full_length: int = 0
    chance_share: float = 1.0

    def exceeded(
        self, distance: np.ndarray, length: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Flag distances over the limit, allowing ``chance_share`` of the expected sampling noise."""
        noise_allowance = (
            self.chance_share * (n_bins - 1) / (8 * math.log(2) * np.maximum(length, 1))
        )
        margin_weight = (self.full_length - length) / max(
            self.full_length - self.min_length, 1
        )
        limit = self.max_distance + self.short_margin * np.clip(margin_weight, 0, 1)
        return (length >= self.min_length) & (distance**2 > limit**2 + noise_allowance)


# One address or phone number skews a short text's character classes far beyond sampling noise.
CLASS_LIMIT = DistanceThreshold(
    max_distance=0.28, min_length=200, short_margin=0.07, full_length=500
)

# A text with no common words has a distance near 0.40, so the limit stays below that for 50+ words.
WORD_LIMIT = DistanceThreshold(max_distance=0.35, min_length=50, chance_share=1 / 3)


def evaluate_quality_rules(
    text: Column | str,
    lang: Column | str,
    references: Mapping[str, LanguageReference],
    *,
    classes: DistanceThreshold = CLASS_LIMIT,
    words: DistanceThreshold = WORD_LIMIT,
) -> Column:
    """Return a ``VERDICT_SCHEMA`` struct whose ``kept`` field is true if the text passes all rules.

    ``base_failed`` flags texts with fewer than 20 words (null counts as zero), or with over 30% of
    their words in repeated 8-word windows. Texts are never truncated, and identical texts with the
    same ``lang`` get the same result.

    A text's reference language is its ``lang``. If that is null or has no reference, it falls back
    to the language with the most words in the text's dominant script (ties broken by name).
    ``word_distance`` is the minimum over the reference language and any language whose common words
    the text uses at half their expected rate or more, so a mislabelled ``lang`` is tolerated.
    ``class_distance`` is the minimum over all references. If no reference matches its script, a
    text has no word distance and its character classes are compared with ``PROSE_CLASS_PROFILES``.

    Both distances are null for a text with no words. A threshold is not enforced if the text has
    fewer characters (``classes``) or words (``words``) than its ``min_length``.
    """
    evaluate_udf = batch_udf(
        partial(_evaluate_batch, dict(references), classes, words),
        f"struct<{VERDICT_SCHEMA}>",
    )
    return evaluate_udf(sanitize_text(text), F.make_valid_utf8(lang))


def _evaluate_batch(
    references: dict[str, LanguageReference],
    class_limit: DistanceThreshold,
    word_limit: DistanceThreshold,
    texts: pa.Array,
    langs: pa.Array,
) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    char_counts = class_counts(texts)
    n_words, n_repeat_words, base_failed = evaluate_base_rules(words)
    n_chars = char_counts.sum(axis=1)
    reference_langs = _resolve_reference_languages(references, texts, langs)

    raw_word_distance = _word_distances(references, words, reference_langs)
    raw_class_distance = np.where(
        [lang is None for lang in reference_langs],
        distance_to_nearest(char_counts, PROSE_CLASS_PROFILES),
        distance_to_nearest(
            char_counts, (reference.class_counts for reference in references.values())
        ),
    )
    class_distance, word_distance = np.where(
        n_words > 0, [raw_class_distance, raw_word_distance], np.nan
    )

    n_word_bins = max(
        (len(reference.word_counts) for reference in references.values()), default=1
    )
    class_failed = class_limit.exceeded(class_distance, n_chars, len(CharacterClass))
    word_failed = word_limit.exceeded(word_distance, n_words, n_word_bins)
    fields = {
        "n_words": n_words,
        "word_chars": n_chars - char_counts[:, CharacterClass.SPACE],
        "n_symbols": char_counts[:, CharacterClass.MARKUP],
        "n_dup_lines": lines.per_text() - lines.distinct_per_text(),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(base_failed | class_failed | word_failed),
        "class_distance": pa.array(class_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
    }
    return pa.record_batch(fields).to_struct_array()


def _resolve_reference_languages(
    references: dict[str, LanguageReference], texts: pa.Array, langs: pa.Array
) -> np.ndarray:
    """Return the name of each text's reference language, or None if there is no match."""
    fallback_by_script = {}
    for lang in sorted(references, key=lambda lang: (-references[lang].n_words, lang)):
        for script in (references[lang].script, ANY_SCRIPT):
            fallback_by_script.setdefault(script, lang)
    reference_langs = (
        (
            lang
            if lang in references
            else fallback_by_script.get(detect_script(text.as_py()))
        )
        for lang, text in zip(langs.to_pylist(), texts)
    )
    return np.fromiter(reference_langs, object, len(texts))


def _word_distances(
    references: dict[str, LanguageReference],
    words: TextSegments,
    reference_langs: np.ndarray,
) -> np.ndarray:
    postings = _build_word_postings(
        words, {NO_LETTER}.union(*(ref.common_words for ref in references.values()))
    )
    n_words, (reference_distance, nearest_distance) = words.per_text(), np.full(
        (2, len(reference_langs)), np.nan
    )
    for lang, reference in references.items():
        counts = _word_histograms(
            postings, (*reference.common_words, NO_LETTER), n_words
        )
        distances = jensen_shannon_distance(counts, reference.word_counts)
        np.copyto(reference_distance, distances, where=reference_langs == lang)
        # Without this check, a language with few common words would match every keyword list.
        is_candidate = (
            2 * counts[:, :-2].sum(axis=1) >= reference.common_share * n_words
        )
        np.fmin(nearest_distance, distances, out=nearest_distance, where=is_candidate)
    return np.where(
        nearest_distance < reference_distance, nearest_distance, reference_distance
    )


def _build_word_postings(words: TextSegments, word_hashes: set[int]) -> WordPostings:
    """Build postings for ``word_hashes``, covering all languages in one pass over the batch."""
    vocabulary = pa.array(word_hashes, pa.int64())
    vocab_indices = (
        pc.index_in(hash_normalized_words(words.distinct), vocabulary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    pair_keys = (vocab_indices.astype(np.int64) * words.n_texts + words.owners)[
        vocab_indices >= 0
    ]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    matched_indices, offsets = np.unique(pair_keys // words.n_texts, return_index=True)
    by_word = (
        np.split(column, offsets[1:]) for column in (pair_keys % words.n_texts, counts)
    )
    return dict(zip(vocabulary.take(matched_indices).to_pylist(), zip(*by_word)))


def _word_histograms(
    postings: WordPostings, word_hashes: tuple[int, ...], n_words: np.ndarray
) -> np.ndarray:
    """Return per-text counts of ``word_hashes``, with a final column for all other words."""
    counts = np.zeros((len(n_words), len(word_hashes) + 1), np.int64)
    for column, word_hash in enumerate(word_hashes):
        if word_hash in postings:
            text_indices, frequencies = postings[word_hash]
            counts[text_indices, column] = frequencies
    counts[:, -1] = n_words - counts.sum(axis=1)
    return counts
