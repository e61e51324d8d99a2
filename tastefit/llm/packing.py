"""Hierarchical multi-length packing of tokenized documents into training sequences.

Each document is assigned to the shortest context size (tier) that fits it. Tiers are packed longest
first using best-fit bin packing, and gaps in their windows are filled with documents from shorter
tiers. Sequences with the same tier and similar attention cost are then grouped into training steps
to avoid stragglers among data-parallel ranks (Yao et al. 2025, "Hierarchical Balance Packing").

Documents are hash-partitioned into pools of bounded size, and each pool is packed independently.
:mod:`tastefit.llm.packing_steps` regroups sequences across pools for large numbers of ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import (
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sanitize_text,
)
from tastefit.llm.bpe import BytePairCodec
from tastefit.llm.packing_windows import Piece, Tiers, Window
from tastefit.operators.partitioning import SPLITS_PER_TASK, SALT, HotKeys
from tastefit.session import get_shuffle_partitions

ID_TYPE = np.dtype("<u4")

CHUNKS_SCHEMA = (
    "doc_id bigint, salt bigint, doc_tokens bigint, start bigint, ids binary"
)
PIECES_SCHEMA = (
    "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids binary, "
    "sequence_id bigint, offset bigint, tier bigint, step bigint, rank bigint"
)


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    separator_id: int,
    *,
    tiers: Sequence[int] = (256, 512, 1024, 2048),
    ranks: int = 8,
    close_gaps: bool = True,
    max_gap: int = 0,
    min_piece: int | None = None,
    pool_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Tokenize and pack each ``text``, followed by ``separator_id``; return one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. They
    are stored in ``ids`` as little-endian uint32 values. The piece is placed at ``offset`` in
    sequence ``sequence_id``, which has context size ``tier`` and is assigned to data-parallel
    ``rank`` in training ``step``. Sequence and step ids are unique but not consecutive. The result
    is independent of input order.

    Every token belongs to exactly one piece. A null or empty text produces only the separator, and
    a text longer than the longest tier is first split into full windows. Duplicate rows and rows
    with a null ``doc_id`` are packed like any other. Other columns are ignored, and empty input
    produces empty output.

    Args:
        tiers: Context sizes, each of which must divide the longest. In each step, a rank gets as
            many sequences as fit in the longest tier; only a pool's last step per tier may have
            fewer.
        close_gaps: Repack underfilled windows to fill them exactly, at the cost of about one split
            each. If false, a text that fits in a window is never split.
        max_gap: Largest gap, in tokens, left unfilled in the longest tier to avoid a split.
        min_piece: Minimum length of a piece created by a split; defaults to an eighth of the
            shortest tier. Texts that are too short to split and do not fill their tier exactly
            move to the longest tier.
        pool_bytes: Average size of the text that one task packs together.
    """
    tiers = sorted(set(tiers), reverse=True)
    if (
        ranks < 1
        or not tiers
        or tiers[-1] < 1
        or any(tiers[0] % tier for tier in tiers)
    ):
        raise ValueError(
            "ranks and tiers must be positive, and each tier must divide the longest"
        )
    min_piece = tiers[-1] // 8 if min_piece is None else min_piece
    if not 0 <= 2 * min_piece <= tiers[-1]:
        raise ValueError("min_piece must be from 0 to half of the shortest tier")
    tier_config = Tiers(tuple(tiers), close_gaps, max_gap, max(min_piece, 1))
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    total_bytes = docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0]
    n_pools = math.ceil((total_bytes or 1) / pool_bytes)
    n_partitions = min(
        n_pools, SPLITS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    )
    hot_keys = HotKeys(texts, ["doc_id"])
    salted = (
        hot_keys.dealt_out(texts)
        if hot_keys
        else texts.selectExpr("*", f"0L AS {SALT}")
    )
    return (
        map_batches(
            salted,
            partial(_tokenize_and_chunk, codec, separator_id, tier_config),
            CHUNKS_SCHEMA,
        )
        .withColumn(
            "pool", F.expr(f"int(pmod(xxhash64(doc_id, start, salt), {n_pools}))")
        )
        .repartitionById(n_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, tier_config, ranks), PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into unpadded ``ids``, with the pieces' ``offsets``."""
    return (
        pieces.groupBy("step", "rank", "tier", "sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
        .selectExpr(
            "* EXCEPT (pieces)",
            "pieces.offset AS offsets",
            "reduce(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _tokenize_and_chunk(
    codec: BytePairCodec, separator_id: int, tiers: Tiers, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into window-sized chunks, leaving no remainder below ``min_piece``."""
    tokens = codec.encode(docs["text"])
    max_tier = tiers.sizes[0]
    sizes = tokens.value_lengths().to_numpy().astype(np.int64) + 1
    ids = np.insert(
        tokens.flatten().to_numpy(), np.cumsum(sizes - 1), separator_id
    ).astype(ID_TYPE)
    n_chunks = -(-sizes // max_tier)
    doc_indices = lengths_to_parent_indices(n_chunks)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_chunks)[doc_indices]
    ) * max_tier
    starts = np.minimum(starts, np.maximum(sizes[doc_indices] - tiers.min_piece, 0))
    chunk_offsets = np.append(lengths_to_offsets(sizes)[doc_indices] + starts, len(ids))
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "salt": docs[SALT].take(doc_indices),
            "doc_tokens": sizes[doc_indices],
            "start": starts,
            "ids": to_binary_array(ids, chunk_offsets * ID_TYPE.itemsize),
        }
    )


def _pack_pool(chunks: pa.Table, tiers: Tiers, ranks: int) -> pa.Table:
    sort_keys = "doc_id", "start", "ids", "doc_tokens"
    chunks = chunks.sort_by([(key, "ascending") for key in sort_keys])
    ids = [np.frombuffer(buffer, ID_TYPE) for buffer in chunks["ids"].to_pylist()]
    pending = sorted(Piece(len(tokens), row, 0) for row, tokens in enumerate(ids))
    sequence_id = step = chunks["pool"][0].as_py() << 32
    placements = []
    for tier, windows in tiers.pack(pending).items():
        for assignments in _group_into_steps(windows, ranks, tiers.sizes[0] // tier):
            for rank, window in assignments:
                offset = 0
                for piece in window.pieces:
                    placements.append((*piece, sequence_id, offset, tier, step, rank))
                    offset += piece.length
                sequence_id += 1
            step += 1
    lengths, chunk_indices, piece_starts, *placement_cols = np.array(placements).T
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk_indices),
            "doc_tokens": chunks["doc_tokens"].take(chunk_indices),
            "start": chunks["start"].to_numpy()[chunk_indices] + piece_starts,
            "length": lengths,
            "ids": [
                ids[chunk][start : start + n].tobytes()
                for n, chunk, start, *_ in placements
            ],
            **dict(
                zip(("sequence_id", "offset", "tier", "step", "rank"), placement_cols)
            ),
        }
    )


def _group_into_steps(
    windows: list[Window], ranks: int, per_rank: int
) -> Iterator[list[tuple[int, Window]]]:
    """Group similar-cost windows into steps, assigning the costliest to the least loaded rank."""
    by_cost = sorted(windows, key=_attention_cost, reverse=True)
    for start in range(0, len(by_cost), ranks * per_rank):
        loads, free_slots, assignments = [0] * ranks, [per_rank] * ranks, []
        for window in by_cost[start : start + ranks * per_rank]:
            rank = min(
                (rank for rank in range(ranks) if free_slots[rank]),
                key=loads.__getitem__,
            )
            loads[rank] += _attention_cost(window)
            free_slots[rank] -= 1
            assignments.append((rank, window))
        yield assignments


def _attention_cost(window: Window) -> int:
    """Return the sum of squared piece lengths, since each piece attends only to itself."""
    return sum(piece.length**2 for piece in window.pieces)
