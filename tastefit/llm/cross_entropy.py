"""Score documents by n-gram cross-entropy difference (Moore and Lewis 2010).

A target model, trained on in-domain documents, and a background model, trained on the whole corpus,
share the same vocabulary, order and smoothing. The vocabulary and count tables grow with the corpus
and are never collected on one node. Instead, the deduplicated texts are stored in blocks. Each
block uses :mod:`tastefit.llm.totals` to fetch the ids of only its own words, then the corpus-wide
counts of only its own n-grams, and computes its per-token losses under both models.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastefit.llm.batches import (
    hash_words,
    map_batches,
    lengths_to_offsets,
    to_single_row_batch,
    lengths_to_parent_indices,
    split_words,
)
from tastefit.llm.copies import TEXT_KEY, deduplicate_texts, with_text_key
from tastefit.llm.totals import (
    MESSAGES,
    ShuffleStage,
    aggregate_requests,
    concat_responses,
    pack,
    spread,
    unpack,
)
from tastefit.operators.joins import lookup
from tastefit.sources.scratch import (
    advance,
    release_materialized,
    materialize,
    materialize_parts,
)

# Reserved ids for document boundaries and out-of-vocabulary words precede the vocabulary ids.
EDGE, UNKNOWN, FIRST_WORD = range(3)

# On typical text, blocks request fewer than one distinct word per this many bytes.
BYTES_PER_WORD = 16

BLOCK_FIELDS = {
    **dict.fromkeys((*TEXT_KEY, "lengths"), pa.list_(pa.int64())),
    "in_target": pa.list_(pa.bool_()),
    "tokens": pa.binary(),
}
# The row with line = 0 holds the block; the following rows hold its word id requests.
BLOCK_ROW_SCHEMA = pa.schema(
    {**BLOCK_FIELDS, "bucket": pa.int64(), "numbers": pa.binary(), "line": pa.int64()}
)
SCORES_SCHEMA = (
    "in_target boolean, n_tokens bigint, n_unknown bigint, "
    "target_bits double, background_bits double, score double"
)

# Size of the id range that monotonically_increasing_id() reserves for each task.
MAX_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class NgramModelParams:
    """Parameters shared by both models, plus the target and background token ``totals``."""

    order: int
    n_ids: int
    largest_id: int
    smoothing: float
    totals: np.ndarray

    def ngrams(self, tokens: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the integer key of the n-gram ending at each token, for each order from 1 up.

        Documents end with ``EDGE``, which also pads contexts that extend before a document's start.
        """
        starts = lengths_to_offsets(lengths)[:-1]
        digits = tokens + 1
        ngram_keys = np.zeros_like(tokens)
        start_context = np.zeros(1, np.int64)
        for length in range(1, self.order + 1):
            context = np.roll(ngram_keys, 1)
            context[starts] = start_context
            ngram_keys = self._extended(context, digits, length)
            start_context = self._extended(start_context, EDGE + 1, length)
            yield ngram_keys

    def _extended(
        self, context: np.ndarray, digits: np.ndarray | int, length: int
    ) -> np.ndarray:
        """Extend contexts to n-gram keys of ``length``: exact if they fit 63 bits, else hashed."""
        base = self.largest_id + 2
        if base**length < 2**63:
            return context * base + digits
        mixed = pd.util.hash_array(context).view(np.int64) ^ digits
        return (pd.util.hash_array(mixed) >> 1).view(np.int64)


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    *,
    order: int = 2,
    min_count: int = 2,
    smoothing: float = 1000.0,
    bucket_ngrams: int = 2_000_000,
) -> DataFrame:
    """Score each full ``text``; a higher ``score`` means it is more similar to the target.

    Returns one row per input row, with ``doc_id`` and the ``SCORES_SCHEMA`` columns.
    ``target_bits`` and ``background_bits`` are mean per-token losses, and ``score`` is
    ``background_bits - target_bits``. Each distinct text is counted once and scored leave-one-out,
    with its own counts excluded from both models. Target membership therefore gives no advantage,
    duplicate texts and rows get the same score, and adding a duplicate changes no score.
    Near-duplicates are treated as distinct texts.

    Tokens are unnormalized, whitespace-separated words plus an end marker. A null or empty text
    has only the end marker. Other columns are ignored, and empty input gives empty output. If the
    target is empty, both models are uniform and every score is 0.

    Args:
        in_target: Whether the row's text belongs to the target; null is treated as false. All
            texts belong to the background.
        min_count: Minimum count in the target for a word to enter the vocabulary. All other words
            share one id. Words are identified by 63-bit hashes.
        smoothing: Weight of the next lower order in each context, measured in target tokens.
        bucket_ngrams: Upper bound on the average number of n-grams a task aggregates at a time.
    """
    if order < 1 or min_count < 1 or smoothing <= 0:
        raise ValueError("order, min_count and smoothing must be positive")
    keyed_docs = with_text_key(
        docs, F.coalesce(in_target, F.lit(False)).alias("in_target")
    )
    rows = materialize(
        keyed_docs.withColumn("size", F.octet_length("text")).drop("text")
    )
    n_bytes = rows.agg(F.sum("size")).first()[0] or 1
    word_hop = ShuffleStage(math.ceil(n_bytes / BYTES_PER_WORD / bucket_ngrams))
    blocks, word_requests = _materialize_blocks(
        deduplicate_texts(keyed_docs, rows, "in_target"), word_hop
    )
    word_ids = advance(
        word_requests,
        aggregate_requests(
            word_requests, word_hop, partial(_assign_word_ids, min_count)
        ),
    )

    text_lengths = blocks.selectExpr(
        "posexplode(arrays_zip(in_target, lengths))"
    ).select("pos", "col.*")
    agg_exprs = "count_if(pos = 0)", "sum(IF(in_target, lengths, 0))", "sum(lengths)"
    n_blocks, *totals = text_lengths.selectExpr(*agg_exprs).fillna(0).first()
    params = NgramModelParams(
        order,
        *_get_vocabulary_size_and_bound(word_ids, word_hop),
        smoothing,
        np.array(totals),
    )
    hop = ShuffleStage(math.ceil(max(order - 1, 1) * max(totals[1], 1) / bucket_ngrams))

    # The request and scoring steps reuse the same shuffle files, so tokens are shuffled only once.
    partition_by_block = _make_block_partitioner(blocks, n_blocks or 1, word_hop)
    grouped_blocks = partition_by_block(blocks, "block")
    ngram_requests = grouped_blocks.cogroup(
        partition_by_block(word_ids, "asker")
    ).applyInArrow(
        lambda block, ids: _build_ngram_requests(params, hop, block, ids), MESSAGES
    )
    ngram_counts = aggregate_requests(ngram_requests, hop).withColumn(
        "of_words", F.lit(False)
    )
    responses = ngram_counts.union(word_ids.withColumn("of_words", F.lit(True)))
    scores = grouped_blocks.cogroup(
        partition_by_block(responses, "asker")
    ).applyInArrow(
        lambda block, block_responses: _score_block(
            params, hop, block, block_responses
        ),
        f"key_high bigint, key_low bigint, {SCORES_SCHEMA}",
    )
    scores = materialize(scores)
    release_materialized(blocks, word_ids)
    rows = rows.select("doc_id", *TEXT_KEY)
    return lookup(rows, scores, TEXT_KEY, may_broadcast=False).drop(*TEXT_KEY)


def _materialize_blocks(texts: DataFrame, hop: ShuffleStage) -> list[DataFrame]:
    """Materialize blocks and word requests separately, so requests can be released after use."""
    block_rows = map_batches(
        texts, partial(_encode_block, hop), from_arrow_schema(BLOCK_ROW_SCHEMA)
    )
    # A block takes its first row's id. Once materialized, id and content are stable across retries.
    rows_with_id = block_rows.withColumn(
        "block", F.monotonically_increasing_id() - F.col("line")
    )
    parts = rows_with_id.selectExpr("*", "block AS asker", "int(line > 0) AS part")
    return materialize_parts(
        parts, ["block", *BLOCK_FIELDS], ["asker", "bucket", "numbers"]
    )


def _make_block_partitioner(
    blocks: DataFrame, n_blocks: int, hop: ShuffleStage
) -> Callable[[DataFrame, str], GroupedData]:
    """Return a partitioner on block id, which encodes the block's source task and row offset.

    A full block has one data row plus one row per bucket, so the partitioner numbers the first
    block of every task, then the second, and so on.
    """
    n_source_tasks = (
        blocks.agg(F.max("block")).first()[0] or 0
    ) // MAX_ROWS_PER_TASK + 1

    def partition_by_block(df: DataFrame, id_col: str) -> GroupedData:
        block_index = f"{id_col} % {MAX_ROWS_PER_TASK} div {1 + hop.fan}"
        task_index = f"{id_col} div {MAX_ROWS_PER_TASK}"
        return spread(
            df,
            id_col,
            n_blocks,
            F.expr(f"{block_index} * {n_source_tasks} + {task_index}"),
        )

    return partition_by_block


def _encode_block(hop: ShuffleStage, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield ``BLOCK_ROW_SCHEMA`` rows; a token is ``EDGE`` or ``FIRST_WORD`` + a response index."""
    words = split_words(texts["text"])
    # Append an unused sentinel hash so that even a block with no words emits a request.
    hashes = np.append((hash_words(words.distinct) >> 1).view(np.int64), 0)
    keys, codes = np.unique(hashes, return_inverse=True)
    codes = codes[words.codes]
    n_words = words.per_text()
    target_counts = np.bincount(
        codes[np.asarray(texts["in_target"])[words.owners]], minlength=len(keys)
    )
    tokens = np.insert(hop.places(keys)[codes] + FIRST_WORD, np.cumsum(n_words), EDGE)

    block = to_single_row_batch(
        lengths=n_words + 1, **{name: texts[name] for name in (*TEXT_KEY, "in_target")}
    )
    block = pa.table(block.append_column("tokens", pa.array([pack(tokens[None])])))
    block_rows = pa.concat_tables(
        [block, hop.ask(0, keys, target_counts[None])], promote_options="default"
    )
    numbered_rows = block_rows.append_column(
        "line", pa.array(np.arange(len(block_rows)))
    )
    yield from numbered_rows.select(BLOCK_ROW_SCHEMA.names).to_batches()


def _assign_word_ids(
    min_count: int, totals: np.ndarray, bucket: int, n_buckets: int
) -> np.ndarray:
    """Assign an id to each word in a bucket.

    Ids are allocated round-robin across buckets. Frequent words get small ids, which pack best.
    """
    vocab_indices = np.argsort(-totals[0], kind="stable")[
        : np.count_nonzero(totals[0] >= min_count)
    ]
    ids = np.full_like(totals, UNKNOWN)
    ids[0, vocab_indices] = (
        FIRST_WORD + bucket + n_buckets * np.arange(len(vocab_indices))
    )
    return ids


def _get_vocabulary_size_and_bound(
    word_ids: DataFrame, hop: ShuffleStage
) -> tuple[int, int]:
    """Return the number of ids in use and their upper bound, based on each bucket's highest id."""

    def get_max_ranks(responses: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = concat_responses(responses)[0]
        ranks, buckets = np.divmod(ids[ids != UNKNOWN] - FIRST_WORD, hop.buckets)
        bucket_ranks = pa.table({"bucket": buckets, "n": ranks + 1})
        yield from bucket_ranks.group_by("bucket", use_threads=False).aggregate(
            [("n", "max")]
        ).to_batches()

    max_ranks = map_batches(word_ids, get_max_ranks, "bucket bigint, n_max bigint")
    bucket_sizes = max_ranks.groupBy("bucket").agg(F.max("n_max").alias("n"))
    n_words, max_bucket_size = (
        bucket_sizes.agg(F.sum("n"), F.max("n")).fillna(0).first()
    )
    return FIRST_WORD + n_words, FIRST_WORD + max_bucket_size * hop.buckets


def _build_ngram_requests(
    params: NgramModelParams, hop: ShuffleStage, block: pa.Table, word_ids: pa.Table
) -> pa.Table:
    """Build requests for a block's distinct n-grams, with local target and background counts."""
    tokens, lengths, in_target = _decode_block(block, word_ids)
    ngrams = np.stack(list(params.ngrams(tokens, lengths)))
    distinct_ngrams, background_counts = np.unique(ngrams, return_counts=True)
    target_ngrams, counts = np.unique(
        ngrams[:, np.repeat(in_target, lengths)], return_counts=True
    )
    target_counts = np.zeros_like(background_counts)
    target_counts[np.searchsorted(distinct_ngrams, target_ngrams)] = counts
    return hop.ask(
        block["block"][0].as_py(),
        distinct_ngrams,
        np.stack([target_counts, background_counts]),
    )


def _score_block(
    params: NgramModelParams, hop: ShuffleStage, block: pa.Table, responses: pa.Table
) -> pa.Table:
    is_word_response = np.asarray(responses["of_words"])
    tokens, lengths, in_target = _decode_block(
        block, responses.filter(is_word_response)
    )
    text_indices = lengths_to_parent_indices(lengths)
    factorized = [pd.factorize(ngrams) for ngrams in params.ngrams(tokens, lengths)]
    requested_keys = pd.Index(
        np.sort(np.concatenate([distinct for _, distinct in factorized]))
    )
    totals = hop.read(requested_keys.to_numpy(), responses.filter(~is_word_response))

    # For each order and token, find the n-gram's index in totals and its in-document count.
    total_indices = [
        requested_keys.get_indexer(distinct)[codes] for codes, distinct in factorized
    ]
    doc_ngram_codes = [
        pd.factorize(codes * len(lengths) + text_indices)[0] for codes, _ in factorized
    ]
    doc_ngram_counts = [np.bincount(codes)[codes] for codes in doc_ngram_codes]

    target_size = params.totals[0] - lengths * in_target
    bits = []
    for model_index, in_model in enumerate((in_target, np.ones_like(in_target))):
        counts = [
            totals[model_index][indices] - doc_counts * in_model[text_indices]
            for indices, doc_counts in zip(total_indices, doc_ngram_counts)
        ]
        corpus_size = params.totals[model_index] - lengths * in_model
        losses = _compute_token_losses(
            params,
            counts,
            lengths,
            corpus_size,
            target_size / np.maximum(corpus_size, 1),
        )
        bits.append(np.bincount(text_indices, losses) / lengths)
    return pa.table(
        {
            **{key_col: block[key_col][0].values for key_col in TEXT_KEY},
            "in_target": in_target,
            "n_tokens": lengths,
            "n_unknown": np.bincount(
                text_indices[tokens == UNKNOWN], minlength=len(lengths)
            ),
            "target_bits": bits[0],
            "background_bits": bits[1],
            "score": bits[1] - bits[0],
        }
    )


def _compute_token_losses(
    params: NgramModelParams,
    counts: list[np.ndarray],
    lengths: np.ndarray,
    corpus_size: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Compute bits per token from each order's counts, using interpolated Dirichlet smoothing.

    Counts are scaled to the target's size, so a larger background gets the same amount of
    smoothing and gains no advantage from size alone.
    """
    offsets = lengths_to_offsets(lengths)
    weight = np.repeat(scale, lengths) / params.smoothing
    probability = 1 / params.n_ids
    context_counts = np.repeat(corpus_size, lengths)
    for ngram_counts in counts:
        probability = (weight * ngram_counts + probability) / (
            weight * context_counts + 1
        )
        # The next order's context is the previous n-gram; first tokens use the document count.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1]] = counts[0][offsets[1:] - 1]
    return -np.log2(probability)


def _decode_block(block: pa.Table, word_ids: pa.Table) -> tuple[np.ndarray, ...]:
    """Return a block's token ids, text lengths and per-text ``in_target`` flags."""
    ids = np.append([EDGE, UNKNOWN], concat_responses(word_ids))
    text_metadata = (
        np.asarray(block[name][0].values) for name in ("lengths", "in_target")
    )
    return ids[unpack(block["tokens"][0].as_py())[0]], *text_metadata
