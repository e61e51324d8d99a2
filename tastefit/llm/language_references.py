"""Per-language reference histograms, fitted on a corpus with unreliable language tags.

Low-quality text must not contaminate the reference used to evaluate it, even if it dominates a tag,
so no decision relies on document counts. A text is included only if it passes the prose checks on
its own, and a tag is accepted only if those texts have frequent words, as natural languages do.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastefit.llm.base_rules import evaluate_base_rules
from tastefit.llm.batches import (
    CharacterClass,
    TextSegments,
    class_counts,
    normalize_words,
    has_letter,
    hash_words,
    map_batches,
    sanitize_text,
    split_words,
)
from tastefit.operators.ranking import top_k_per_group

ANY_SCRIPT = ""

# Approximate counts per 1,000 characters of prose, in CharacterClass order: for cased scripts,
# uncased scripts, and uncased scripts written without spaces.
PROSE_CLASS_PROFILES = (
    (780, 30, 0, 5, 155, 22, 8, 0, 0),
    (10, 2, 788, 5, 165, 15, 15, 0, 0),
    (10, 2, 868, 10, 25, 5, 80, 0, 0),
)
MAX_PROFILE_DISTANCE = 0.25

# Maximum fraction of filler words in prose: words with no letters or that repeat the previous word.
MAX_FILLER_SHARE = 0.2

# Sentinel key for words with no letters. They get their own bin and are never common words.
NO_LETTER = 0

COUNTS_SCHEMA = "lang string, kind string, item bigint, initial string, n bigint"


@dataclass(frozen=True)
class LanguageReference:
    """Histograms of character classes and of words (``common_words``, letterless, all others).

    Words are stored as :func:`hash_normalized_words` keys, so size is independent of word length.
    """

    script: str
    class_counts: tuple[int, ...]
    common_words: tuple[int, ...]
    word_counts: tuple[int, ...]

    @property
    def n_words(self) -> int:
        return sum(self.word_counts)

    @property
    def common_share(self) -> float:
        """Fraction of words that are common, excluding first occurrences, which every word has."""
        return (sum(self.word_counts[:-2]) - len(self.common_words)) / self.n_words


def fit_references(
    docs: DataFrame,
    *,
    common_words: int = 24,
    min_common_share: float = 0.1,
    max_languages: int = 10_000,
) -> dict[str, LanguageReference]:
    """Fit a reference for each ``lang`` from the full text of its prose-like documents.

    A text is prose-like if it passes the base rules, has a character class distribution close to
    one of ``PROSE_CLASS_PROFILES`` and has few filler words. One such text is enough for a
    reference. Rows with a null ``lang`` or text are skipped. Duplicate rows are all counted, and
    word frequency ties go to the smaller key. Other columns are ignored, and empty input gives no
    references.

    Args:
        min_common_share: Tags with a lower fraction of common words get no reference, since that
            is typical of keyword lists. Lower it for morphologically rich languages.
        max_languages: Maximum number of tags with prose; more raise ``ValueError``. This limits
            the data sent to each task. The default covers every language with an ISO 639 code.
    """
    tagged_docs = docs.select(
        F.make_valid_utf8("lang").alias("lang"), sanitize_text("text")
    )
    counts = (
        map_batches(
            tagged_docs.filter("lang IS NOT NULL"), _count_batch_features, COUNTS_SCHEMA
        )
        .groupBy("lang", "kind", "item", "initial")
        .agg(F.sum("n").alias("n"))
    )
    top_k = max(common_words, len(CharacterClass))
    language_rows = (
        top_k_per_group(counts, ["lang", "kind"], [F.desc("n"), "item"], top_k)
        .filter(f"kind != 'word' OR place <= {common_words}")
        .groupBy("lang")
        .agg(*map(_collect_counts_by_kind, ("total", "class", "word")))
        .take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; check lang or raise max_languages"
        )
    references = {
        lang: _build_reference(*counts_by_kind)
        for lang, *counts_by_kind in sorted(language_rows)
    }
    return {
        lang: reference
        for lang, reference in references.items()
        if reference.common_share >= min_common_share
    }


def hash_normalized_words(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word, ignoring case and surrounding punctuation."""
    return np.where(
        has_letter(words), hash_words(normalize_words(words)).view(np.int64), NO_LETTER
    )


def detect_script(text: str) -> str:
    """Return the dominant script by Unicode name prefix, or ``ANY_SCRIPT`` if there is no letter."""
    script_counts = Counter()
    for character, count in Counter(unicodedata.normalize("NFKC", text)).items():
        if character.isalpha():
            script_counts[
                unicodedata.name(character, "UNNAMED").partition(" ")[0]
            ] += count
    return max(sorted(script_counts), key=script_counts.get, default=ANY_SCRIPT)


def jensen_shannon_distance(counts: np.ndarray, reference: Sequence[int]) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of ``counts`` to ``reference``."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.array(reference) / sum(reference)
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def distance_to_nearest(
    counts: np.ndarray, references: Iterable[Sequence[int]]
) -> np.ndarray:
    """Return each row's minimum :func:`jensen_shannon_distance`, or NaN without references."""
    min_distances = np.full(len(counts), np.nan)
    for reference in references:
        min_distances = np.fmin(
            min_distances, jensen_shannon_distance(counts, reference)
        )
    return min_distances


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _looks_like_prose(
    words: TextSegments, has_no_letter: np.ndarray, class_histograms: np.ndarray
) -> np.ndarray:
    n_words, _, base_failed = evaluate_base_rules(words)
    n_fillers = words.per_text(
        has_no_letter | (np.diff(words.within_text(), prepend=-1) == 0)
    )
    matches_profile = (
        distance_to_nearest(class_histograms, PROSE_CLASS_PROFILES)
        <= MAX_PROFILE_DISTANCE
    )
    return ~base_failed & matches_profile & (n_fillers <= MAX_FILLER_SHARE * n_words)


def _count_batch_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield per-language totals, character class counts and word counts for a batch's prose."""
    langs, texts = batch.columns
    words = split_words(texts)
    class_histograms = class_counts(texts)
    keys, first_indices, key_codes, _ = np.unique_all(
        hash_normalized_words(words.distinct)
    )
    is_prose = _looks_like_prose(
        words, (keys[key_codes] == NO_LETTER)[words.codes], class_histograms
    )
    initials = pc.utf8_slice_codeunits(
        normalize_words(words.distinct.take(first_indices)), 0, 1
    )
    langs = langs.dictionary_encode()
    language_ids = langs.indices.to_numpy()
    for language_id in np.unique(language_ids[is_prose]):
        text_mask = (language_ids == language_id) & is_prose
        codes, word_counts = np.unique(
            key_codes[words.codes[text_mask[words.owners]]], return_counts=True
        )
        contains_letter = keys[codes] != NO_LETTER
        totals = np.bincount(contains_letter, word_counts, 2)
        codes = codes[contains_letter]
        word_counts = word_counts[contains_letter]
        for kind, items, counts in (
            ("total", [0, 1], totals.astype(np.int64)),
            (
                "class",
                np.arange(len(CharacterClass)),
                class_histograms[text_mask].sum(axis=0),
            ),
            ("word", keys[codes], word_counts),
        ):
            labels = [
                pa.repeat(label, len(items))
                for label in (langs.dictionary[language_id], kind)
            ]
            item_initials = (
                initials.take(codes)
                if kind == "word"
                else pa.nulls(len(items), initials.type)
            )
            column_names = "lang", "kind", "item", "initial", "n"
            yield pa.record_batch(
                dict(zip(column_names, [*labels, items, item_initials, counts]))
            )


def _collect_counts_by_kind(kind: str) -> Column:
    entries = F.collect_list(
        F.when(F.col("kind") == kind, F.struct("item", "initial", "n"))
    )
    return F.sort_array(entries).alias(kind)


def _build_reference(
    totals: list[Row], classes: list[Row], words: list[Row]
) -> LanguageReference:
    common_counts, (n_without_letter, n_with_letter) = [word.n for word in words], [
        row.n for row in totals
    ]
    return LanguageReference(
        script=detect_script("".join(word.initial for word in words)),
        class_counts=tuple(row.n for row in classes),
        common_words=tuple(word.item for word in words),
        word_counts=(
            *common_counts,
            n_without_letter,
            n_with_letter - sum(common_counts),
        ),
    )
