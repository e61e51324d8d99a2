"""Quality rules that need no language reference: minimum word count and maximum repetition."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tastefit.llm.batches import TextSegments

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8


def evaluate_base_rules(
    words: TextSegments,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, count of words in repeated n-grams, and rule failure flag."""
    n_words = words.per_text()
    n_repeated = words.per_text(_repeated_ngram_mask(words))
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    return n_words, n_repeated, failed


def _repeated_ngram_mask(words: TextSegments) -> np.ndarray:
    """Flag the words of every ``REPEAT_WINDOW``-word n-gram that repeats within its text.

    N-grams are extended one word at a time, and those that no longer repeat are pruned.
    """
    text_ends = np.cumsum(words.per_text())[words.owners]
    starts = np.flatnonzero(np.arange(len(text_ends)) + REPEAT_WINDOW <= text_ends)
    ngram_ids = words.owners[starts].astype(np.int64)
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.distinct) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(text_ends), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
