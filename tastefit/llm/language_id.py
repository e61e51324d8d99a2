"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastefit.llm.batches import (
    batch_udf,
    decode_code_points,
    has_letter,
    map_batches,
    map_characters,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_utf8_buffers,
    sanitize_text,
)
from tastefit.sources.scratch import release_materialized, materialize

UNDETERMINED = "und"

# The odd number nearest to 2 ** 64 divided by the golden ratio, for multiplicative hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Character positions per chunk when counting n-grams, regardless of text length.
STRETCH = 1 << 18

# Matrix cells per chunk when counting or fetching, and when scoring, respectively.
CELLS_AT_ONCE = 1 << 22
SCORED_AT_ONCE = 1 << 16

DENSE_ENTRY_BYTES, SPARSE_ENTRY_BYTES = 4, 12


@dataclass(frozen=True)
class NgramHashing:
    """Character n-grams of lengths 1 to ``longest``, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 18

    def counts(
        self, texts: pa.Array, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sparse ``(row, bucket, count)`` chunks; text ``i`` is counted in ``rows[i]``."""
        letters, text_indices = _normalize_letters(texts)
        cell_dtype = np.min_scalar_type((int(rows.max(initial=0)) + 1) << self.bits)
        for start in range(0, len(letters), STRETCH):
            chunk = slice(start, start + STRETCH + self.longest - 1)
            code_points = letters[chunk].astype(np.uint64)
            chunk_text_indices = text_indices[chunk]
            row_starts = rows.astype(cell_dtype)[chunk_text_indices] << self.bits
            hashes, cells = np.zeros(STRETCH, np.uint64), []
            for shift in range(self.longest):
                n = len(code_points[shift : shift + STRETCH])
                hashes = (hashes[:n] ^ code_points[shift : shift + n]) * MULTIPLIER
                buckets = (hashes >> np.uint64(64 - self.bits)).astype(cell_dtype)
                cells.append(
                    (row_starts[:n] | buckets)[
                        chunk_text_indices[:n] == chunk_text_indices[shift : shift + n]
                    ]
                )
            distinct, counts = np.unique(np.concatenate(cells), return_counts=True)
            yield *np.divmod(distinct.astype(np.int64), 1 << self.bits), counts


@dataclass(frozen=True)
class LogProbabilities:
    """A bucket-by-language matrix, with the columns for ``dense_languages`` stored in ``dense``.

    Any other columns are sparse: a language defaults to its ``floors`` value in buckets where it
    was not observed. For bucket ``b``, the slice ``bounds[b]:bounds[b + 1]`` of ``seen_in`` and
    ``gains`` gives the observed languages and their log probabilities relative to the floor.
    """

    dense: np.ndarray
    dense_languages: np.ndarray
    floors: np.ndarray
    bounds: np.ndarray
    seen_in: np.ndarray
    gains: np.ndarray

    def weighted_sums(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Multiply a sparse row of ``counts`` by the matrix to get per-language log likelihoods."""
        sums = self.floors * counts.sum()
        sums[self.dense_languages] = counts @ self.dense.take(buckets, axis=0).astype(
            float
        )
        if len(self.gains):
            lengths = self.bounds[buckets + 1] - self.bounds[buckets]
            entries = concat_ranges(self.bounds[buckets], lengths)
            weighted_gains = np.repeat(counts, lengths) * self.gains[entries]
            sums += np.bincount(self.seen_in[entries], weighted_gains, len(sums))
        return sums


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted languages, each with a log prior and a column of ``matrix``."""

    languages: list[str]
    log_priors: np.ndarray
    matrix: LogProbabilities
    hashing: NgramHashing


def fit_language_model(
    docs: DataFrame,
    *,
    hashing: NgramHashing = NgramHashing(),
    smoothing: float = 0.1,
    max_bytes: int = 256 * 1024 * 1024,
    max_languages: int = 2**16,
) -> LanguageModel:
    """Fit a model on every full ``text`` that has a letter and a ``lang``, including duplicates.

    Every language uses all the buckets of ``hashing``. Other columns are ignored, and empty input
    gives a model with no languages.

    Args:
        max_bytes: Size limit for the matrix, checked before it is collected. If dense columns
            would exceed it, the languages with the fewest observed buckets are stored sparsely,
            which does not affect results. Raises ``ValueError`` if the matrix is still too large.
        max_languages: Maximum number of distinct ``lang`` values; more raise ``ValueError``.
    """
    docs = docs.select(
        F.make_valid_utf8("lang").alias("lang"), sanitize_text("text").alias("text")
    )
    docs = docs.filter("lang IS NOT NULL")
    names = sorted(
        row.lang for row in docs.select("lang").distinct().take(max_languages + 1)
    )
    if len(names) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; check lang or raise max_languages"
        )

    n_buckets = 1 << hashing.bits
    partial_counts = map_batches(
        docs, partial(_count_batch_ngrams, names, hashing), "cell bigint, n bigint"
    )
    totals = materialize(
        partial_counts.groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("cell")
        .selectExpr(
            f"cell div {n_buckets + 1} AS language",
            f"cell % {n_buckets + 1} AS bucket",
            "n",
        )
    )
    language_stats = (
        totals.groupBy("language")
        .agg(F.count("*") - 1, F.max_by("n", "bucket"))
        .collect()
    )
    language_ids, used_buckets, doc_counts = (
        np.array(sorted(language_stats), np.int64).reshape(-1, 3).T
    )
    is_dense = _select_dense_columns(used_buckets, n_buckets, max_bytes)
    matrix = _build_log_prob_matrix(
        _columns(totals, language_ids, n_buckets, smoothing), is_dense, n_buckets
    )
    release_materialized(totals)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        [names[language_id] for language_id in language_ids],
        log_priors,
        matrix,
        hashing,
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the full text's predicted language ``lang_pred`` and posterior ``score``.

    Ties are broken by language sort order. The result is ``und`` with score 0 if the text is null
    or has no letters, or if the model has no languages.
    """
    broadcast_matrix = SparkSession.active().sparkContext.broadcast(vars(model.matrix))
    languages = model.languages
    log_priors = model.log_priors
    hashing = model.hashing

    def predict(texts: pa.Array) -> pa.StructArray:
        matrix = LogProbabilities(**broadcast_matrix.value)
        return _predict_batch(
            LanguageModel(languages, log_priors, matrix, hashing), texts
        )

    return batch_udf(predict, "struct<lang_pred string, score double>")(
        sanitize_text(text)
    )


def _count_batch_ngrams(
    names: list[str], hashing: NgramHashing, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's nonzero cells; each language's row has bucket counts, then a doc count."""
    docs = docs.filter(has_letter(docs["text"]))
    n_columns = (1 << hashing.bits) + 1
    language_ids = pc.index_in(
        docs["lang"], pa.array(names, docs["lang"].type)
    ).to_numpy()
    distinct_ids, codes = np.unique(language_ids.astype(np.int64), return_inverse=True)
    chunk_size = max(CELLS_AT_ONCE // n_columns, 1)
    for start in range(0, len(distinct_ids), chunk_size):
        in_chunk = (start <= codes) & (codes < start + chunk_size)
        chunk_rows = codes[in_chunk] - start
        counts = np.zeros((chunk_rows.max() + 1, n_columns), np.int32)
        counts[:, -1] = np.bincount(chunk_rows)
        for rows, buckets, n in hashing.counts(
            docs["text"].filter(in_chunk), chunk_rows
        ):
            counts[rows, buckets] += n
        rows, columns = np.nonzero(counts)
        cells = distinct_ids[start + rows] * n_columns + columns
        yield pa.record_batch(
            {"cell": cells, "n": counts[rows, columns].astype(np.int64)}
        )


def _select_dense_columns(
    used_buckets: np.ndarray, n_buckets: int, max_bytes: int
) -> np.ndarray:
    """Mark as many languages dense as ``max_bytes`` allows, by descending used bucket count."""
    density_order = np.argsort(-used_buckets, kind="stable")
    sparse_bytes = SPARSE_ENTRY_BYTES * used_buckets[density_order]
    required_bytes = sparse_bytes.sum() + lengths_to_offsets(
        DENSE_ENTRY_BYTES * n_buckets - sparse_bytes
    )
    if required_bytes.min() > max_bytes:
        raise ValueError(
            f"the model needs {required_bytes.min()} bytes; check lang or raise max_bytes"
        )
    return np.argsort(density_order) < np.flatnonzero(required_bytes <= max_bytes)[-1]


def _columns(
    totals: DataFrame, numbers: np.ndarray, n_buckets: int, smoothing: float
) -> Iterator[np.ndarray]:
    """Yield each language's log probabilities, collecting counts a few languages at a time."""
    for chunk_ids in batched(numbers.tolist(), max(CELLS_AT_ONCE // n_buckets, 1)):
        cells = totals.filter(
            f"language BETWEEN {chunk_ids[0]} AND {chunk_ids[-1]} AND bucket < {n_buckets}"
        )
        language_ids, buckets, n = (
            column.to_numpy() for column in cells.toArrow().columns
        )
        counts = np.full((len(chunk_ids), n_buckets), float(smoothing))
        counts[np.searchsorted(chunk_ids, language_ids), buckets] += n
        yield from np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _build_log_prob_matrix(
    columns: Iterator[np.ndarray], is_dense: np.ndarray, n_buckets: int
) -> LogProbabilities:
    dense = np.empty((n_buckets, is_dense.sum()), np.float32)
    dense_indices = np.cumsum(is_dense) - 1
    floors = np.zeros(len(is_dense))
    sparse_entries = [np.empty((3, 0))]
    for language, column in enumerate(columns):
        if is_dense[language]:
            dense[:, dense_indices[language]] = column
            continue
        floors[language] = column.min()
        seen_buckets = np.flatnonzero(column > floors[language])
        sparse_entries.append(
            [
                seen_buckets,
                np.full(len(seen_buckets), language),
                column[seen_buckets] - floors[language],
            ]
        )
    buckets, languages, gains = np.hstack(sparse_entries)
    order = np.argsort(buckets, kind="stable")
    offsets = np.searchsorted(
        buckets[order], np.arange(n_buckets + 1 if len(gains) else 0)
    )
    language_ids = languages[order].astype(np.int32)
    return LogProbabilities(
        dense, np.flatnonzero(is_dense), floors, offsets, language_ids, gains[order]
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    is_scorable = has_letter(texts) & bool(model.languages)
    predicted_ids = np.full(len(texts), len(model.languages))
    posterior = np.zeros(len(texts))
    for row, scores in zip(
        np.flatnonzero(is_scorable),
        _compute_log_scores(model, texts.filter(is_scorable)),
    ):
        predicted_ids[row], posterior[row] = (
            scores.argmax(),
            1 / np.exp(scores - scores.max()).sum(),
        )
    names = pa.array([*model.languages, UNDETERMINED]).take(predicted_ids)
    return pa.record_batch({"lang_pred": names, "score": posterior}).to_struct_array()


def _compute_log_scores(model: LanguageModel, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's per-language log scores in input order, hashing the batch only once."""
    chunk_size = max(SCORED_AT_ONCE // max(len(model.matrix.dense_languages), 1), 1)

    def iter_partial_sums() -> Iterator[tuple[int, np.ndarray]]:
        for rows, buckets, counts in model.hashing.counts(texts, np.arange(len(texts))):
            starts = np.union1d(
                np.flatnonzero(np.diff(rows)) + 1, range(0, len(rows), chunk_size)
            )
            for chunk in map(slice, starts, [*starts[1:], None]):
                weights = counts[chunk].astype(float)
                yield rows[chunk.start], model.matrix.weighted_sums(
                    buckets[chunk], weights
                )

    for _, partial_sums in groupby(iter_partial_sums(), itemgetter(0)):
        yield model.log_priors + sum(sums for _, sums in partial_sums)


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with one space around each word, and text indices."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, separator)
    letters = map_characters(
        decode_code_points(to_utf8_buffers(padded)[0]), _letter_or_space, np.uint32
    )
    text_indices = lengths_to_parent_indices(pc.utf8_length(padded).to_numpy())
    keep_mask = letters != ord(" ")
    keep_mask |= np.roll(keep_mask, 1) | (np.diff(text_indices, prepend=-1) > 0)
    return letters[keep_mask], text_indices[keep_mask]


def _letter_or_space(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
