"""Ranked lexical search: exact top-k document retrieval with integer BM25 scores.

The index is sharded by document, and each shard holds the postings of its own documents, so very
frequent terms cause no skew. A search shuffles only the postings of its query terms. Each shard is
cogrouped once with each block of query items, computes its local top-k with
:mod:`tastefit.llm.presence_masks`, and emits only those hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastefit.llm.batches import (
    to_binary_array,
    split_lowercase_words,
    map_batches,
    lengths_to_offsets,
    to_utf8_buffers,
    sanitize_text,
)
from tastefit.llm.presence_masks import PresenceBitmaps
from tastefit.llm.totals import MOST_TASKS
from tastefit.operators.joins import lookup, match_many
from tastefit.operators.partitioning import SPLITS_PER_TASK
from tastefit.operators.ranking import top_k_per_group
from tastefit.sources.scratch import materialize

SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# A posting holds a document's position in its shard and the term's frequency in that document.
POSTING_DTYPE = np.dtype([("place", "<u2"), ("count", "<u4")])

# A shard has one header row (null term) that lists its documents, followed by one row per term.
SHARD_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "line": pa.int64(),
    }
)
COGROUP_KEYS = ("shard", "block")
HITS_SCHEMA = pa.schema({"item": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})


@dataclass(frozen=True)
class Bm25:
    """Integer BM25 scoring, with ``k1`` in tenths and ``b`` in percent.

    Given ``N`` documents with ``L`` terms in total, a term with term frequency ``tf`` and document
    frequency ``df`` contributes the following to the score of a document with ``n`` terms::

        floor(1000 * ln((2N + 2) / (2df + 1))) * (10**9 * tf // (1000 * tf + k1 * m))
        m = 100 - b + b * n * N // L
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 cannot be negative, and b must be from 0 to 100")

    def weight(self, doc_freq: Column, n_documents: int) -> Column:
        return F.floor(1000 * F.ln(float(2 * n_documents + 2) / (2 * doc_freq + 1)))

    def damping(self, lengths: list[int], n_documents: int, n_terms: int) -> np.ndarray:
        """Return the length normalization term ``k1 * m`` for each document length."""
        relative_lengths = np.array(
            [self.b * length * n_documents // n_terms for length in lengths]
        )
        return self.k1 * (100 - self.b + relative_lengths)

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


@dataclass(frozen=True)
class LexicalIndex:
    """A materialized table of index shards and the corpus statistics needed for scoring."""

    rows: DataFrame
    n_shards: int
    n_documents: int
    n_terms: int


def index_documents(
    docs: DataFrame, *, shard_bytes: int = 16 * 1024 * 1024, shard_rows: int = 16_384
) -> LexicalIndex:
    """Build an inverted index of each full ``text`` by ``doc_id``, without a shuffle.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null
    text has no terms. Documents without terms never match and are excluded from corpus statistics.
    Every row is a document, including duplicates and rows with a null id. A text larger than
    ``shard_bytes`` gets its own shard. Other columns are ignored, and empty input produces an index
    that returns no hits.
    """
    if not 1 <= shard_rows <= 2**16:
        raise ValueError("shard_rows must be from 1 to 65536")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    shards = map_batches(
        texts, _build_shard, from_arrow_schema(SHARD_SCHEMA), (shard_bytes, shard_rows)
    )
    # The shard id is the id of its first row. Materializing keeps it stable across retries.
    shards_with_id = shards.withColumn(
        "shard", F.monotonically_increasing_id() - F.col("line")
    )
    rows = materialize(shards_with_id.drop("line"))
    lengths = rows.where("term IS NULL").selectExpr("posexplode(lengths) AS (place, n)")
    stats = lengths.selectExpr(
        "count_if(place = 0)", "count_if(n > 0)", "coalesce(sum(n), 0)"
    )
    return LexicalIndex(rows, *stats.first())


def search(
    index: LexicalIndex,
    items: DataFrame,
    k: int = 10,
    *,
    scoring: Bm25 = Bm25(),
    block_terms: int = 50_000,
) -> DataFrame:
    """Return the top ``k`` documents per item as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Scores are summed over all terms in the item's ``text``, including repeats, and only positive
    scores are returned. Ties are broken by ascending ``doc_id``, nulls last. Every row is ranked as
    a separate item, including duplicates and rows with a null id. An item whose text is null or
    matches nothing produces no rows. Other columns are ignored.

    Args:
        block_terms: Average number of query terms in a block of items searched by one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    row_id = F.monotonically_increasing_id().alias("item")
    items = materialize(
        items.select("item_id", sanitize_text("text").alias("text"), row_id)
    )
    schema = "item bigint, term string, repeats bigint"
    query_terms = materialize(
        map_batches(items.drop("item_id"), _extract_query_terms, schema)
    )
    n_blocks = max(math.ceil(query_terms.count() / block_terms), 1)
    query_terms = query_terms.withColumn(
        "block", F.pmod(F.xxhash64("item"), F.lit(n_blocks))
    )

    term_blocks = materialize(
        query_terms.groupBy("term").agg(F.collect_set("block").alias("blocks"))
    )
    postings = materialize(
        lookup(index.rows.drop("doc_ids", "lengths"), term_blocks, "term", "inner")
    )
    doc_freq = F.sum(F.length("postings")) / POSTING_DTYPE.itemsize
    weights = postings.groupBy("term").agg(
        scoring.weight(doc_freq, index.n_documents).alias("weight")
    )
    weighted_terms = lookup(
        query_terms, materialize(weights.where("weight > 0")), "term", "inner"
    )
    weighted_terms = weighted_terms.selectExpr(
        "block", "item", "term", "repeats * weight AS weight"
    )

    headers = index.rows.where("term IS NULL").selectExpr(
        "shard", "doc_ids", "lengths", f"explode(sequence(0L, {n_blocks - 1})) AS block"
    )
    posting_lists = postings.selectExpr(
        "shard", "term", "postings", "explode(blocks) AS block"
    )
    shard_blocks = materialize(headers.select(*COGROUP_KEYS))
    # A cogroup's size understates its compute cost. Extra partitions reduce hash collisions.
    n_partitions = min(SPLITS_PER_TASK * max(index.n_shards, 1) * n_blocks, MOST_TASKS)
    shard_groups, query_groups = (
        side.repartition(n_partitions, *COGROUP_KEYS).groupBy(*COGROUP_KEYS)
        for side in (
            posting_lists.unionByName(headers, allowMissingColumns=True),
            match_many(shard_blocks, weighted_terms, ["block"]),
        )
    )
    corpus_stats = index.n_documents, index.n_terms
    hits = shard_groups.cogroup(query_groups).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, scoring, *corpus_stats),
        from_arrow_schema(HITS_SCHEMA),
    )
    top_hits = top_k_per_group(
        hits, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
    )
    results = top_hits.join(items.select("item", "item_id"), "item")
    return results.selectExpr("item_id", "place AS rank", "doc_id", "score")


def _count_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and ``(term, text, count)`` arrays, sorted by term and text index."""
    words = split_lowercase_words(texts, SEPARATORS)
    pair_keys = words.codes.astype(np.int64) * len(texts) + words.owners
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    return words.distinct, *np.divmod(pair_keys, len(texts)), counts


def _extract_query_terms(items: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    vocabulary, term_ids, rows, counts = _count_terms(items["text"])
    columns = {
        "item": items["item"].take(rows),
        "term": vocabulary.take(term_ids),
        "repeats": counts,
    }
    yield pa.record_batch(columns)


def _build_shard(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the rows of one shard. Documents are sorted by id, which determines tie-breaking."""
    docs = docs.sort_by("doc_id")
    vocabulary, term_ids, doc_indices, counts = _count_terms(docs["text"])
    lengths = np.bincount(doc_indices, counts, len(docs)).astype(np.int64)
    header = {"doc_ids": docs["doc_id"].to_pylist(), "lengths": lengths, "line": 0}
    yield pa.RecordBatch.from_pylist([header], SHARD_SCHEMA)

    postings = np.empty(len(doc_indices), POSTING_DTYPE)
    postings["place"], postings["count"] = doc_indices, counts
    starts = np.flatnonzero(np.diff(term_ids, prepend=-1))
    posting_lists = to_binary_array(
        postings.view(np.uint8),
        np.append(starts, len(term_ids)) * POSTING_DTYPE.itemsize,
    )
    nulls = pa.nulls(len(starts), SHARD_SCHEMA.field("lengths").type)
    row_numbers = np.arange(len(starts)) + 1
    yield pa.record_batch(
        [vocabulary.take(term_ids[starts]), posting_lists, nulls, nulls, row_numbers],
        SHARD_SCHEMA,
    )


def _search_shard(
    shard: pa.Table,
    query_terms: pa.Table,
    k: int,
    scoring: Bm25,
    n_documents: int,
    n_terms: int,
) -> pa.Table:
    header = shard.filter(shard["term"].is_null())
    posting_lists = shard.filter(shard["term"].is_valid())
    list_indices = pc.index_in(
        query_terms["term"], posting_lists["term"].combine_chunks()
    )
    query_terms = (
        query_terms.append_column("list", list_indices).drop_null().sort_by("item")
    )
    if not len(query_terms):
        return HITS_SCHEMA.empty_table()
    data, offsets = to_utf8_buffers(posting_lists["postings"].combine_chunks())
    doc_indices, counts = (
        data.view(POSTING_DTYPE)[field].astype(np.int64)
        for field in POSTING_DTYPE.names
    )
    length_norms = scoring.damping(header["lengths"][0].as_py(), n_documents, n_terms)
    impacts = scoring.impacts(counts, length_norms[doc_indices])
    bitmaps = PresenceBitmaps(
        len(length_norms), offsets // POSTING_DTYPE.itemsize, doc_indices, impacts
    )

    items, sizes = np.unique(query_terms["item"], return_counts=True)
    split_points = lengths_to_offsets(sizes)[1:-1]
    terms, weights = (
        np.split(query_terms[name].to_numpy(), split_points)
        for name in ("list", "weight")
    )
    top_docs, scores = zip(*(bitmaps.best(*query, k) for query in zip(terms, weights)))
    doc_ids = header["doc_ids"][0].values.take(np.concatenate(top_docs))
    columns = [
        np.repeat(items, list(map(len, top_docs))),
        doc_ids,
        np.concatenate(scores),
    ]
    return pa.table(columns, schema=HITS_SCHEMA)
