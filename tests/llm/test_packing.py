"""Test sequence packing: token round trips, window utilization across tiers and step balancing."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tastefit.llm.inputs import load_codec
from tastefit.llm.packing import ID_TYPE, pack_documents, assemble_sequences
from tastefit.llm.packing_steps import assign_balanced_steps
from tastefit.llm.packing_windows import Piece, Tiers
from tastefit.llm.recipe import PACKING_TOKENIZER
from tastefit.sources.scratch import materialize
from tests.llm.samples import (
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import to_sorted_rows

SEPARATOR_TOKEN_ID = 1
TIERS = (32, 64, 128, 256)
MIXED_LENGTH_DOCS = [
    (k, generate_prose(1 + int(120 * (k * 0.618 % 1) ** 2), seed=k)) for k in range(900)
]


@pytest.fixture(scope="module")
def codec():
    return load_codec(PACKING_TOKENIZER)


def run_packing(docs, codec, **options):
    return pack_documents(
        docs, codec, SEPARATOR_TOKEN_ID, tiers=TIERS, ranks=2, **options
    )


def assert_all_tokens_packed_once(pieces, rows):
    tokenizer = load_reference_tokenizer(PACKING_TOKENIZER)
    expected, actual = [], []
    for doc_id, text, *_ in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            SEPARATOR_TOKEN_ID,
        ]
        expected += [
            (str(doc_id), len(ids), pos, token) for pos, token in enumerate(ids)
        ]
    for piece in pieces.to_pylist():
        ids = np.frombuffer(piece["ids"], ID_TYPE).tolist()
        assert len(ids) == piece["length"] > 0
        doc_key = str(piece["doc_id"]), piece["doc_tokens"]
        actual += [
            (*doc_key, pos, token) for pos, token in enumerate(ids, piece["start"])
        ]
    assert sorted(actual) == sorted(expected)


def validate_and_summarize_sequences(pieces):
    """Check that each sequence is contiguous and return its tier, step, rank, length and cost."""
    pieces = (
        pieces.to_pandas()
        .sort_values("offset")
        .assign(cost=lambda rows: rows.length**2)
    )
    by_sequence = pieces.groupby(["sequence_id", "tier", "step", "rank"])
    assert (by_sequence.length.cumsum() - pieces.length == pieces.offset).all()
    windows = by_sequence[["length", "cost"]].sum().reset_index()
    assert windows.sequence_id.is_unique and (windows.length <= windows.tier).all()
    return windows


def test_edge_cases_pack_losslessly_with_at_most_one_padded_window_per_pool(
    docs_of, codec, either_scale
):
    rows = (
        make_edge_case_rows()
        + MIXED_LENGTH_DOCS[:100]
        + [(7, generate_prose(30))] * 200
    )
    pieces = run_packing(docs_of(rows), codec, pool_bytes=100_000).toArrow()
    assert_all_tokens_packed_once(pieces, rows)
    windows = validate_and_summarize_sequences(pieces)
    padded_per_pool = (
        (windows.length < windows.tier).groupby(windows.sequence_id // 2**32).sum()
    )
    assert len(padded_per_pool) > 3 and padded_per_pool.max() <= 1


def test_short_documents_fill_gaps_in_long_windows_without_splitting(docs_of, codec):
    pieces = run_packing(docs_of(MIXED_LENGTH_DOCS), codec, close_gaps=False).toArrow()
    assert_all_tokens_packed_once(pieces, MIXED_LENGTH_DOCS)
    windows = validate_and_summarize_sequences(pieces)
    rows = pieces.to_pandas()
    assert (
        windows.tier.nunique() > 2 and windows.length.sum() > 0.97 * windows.tier.sum()
    )
    assert (rows.length == rows.doc_tokens)[rows.doc_tokens <= 256].all()
    assert ((rows.tier == 256) & (rows.doc_tokens <= 32)).any()
    first_pieces = rows[(rows.offset == 0) & (rows.tier > 32)]
    assert (first_pieces.length > first_pieces.tier // 2).all()


def reference_packing(lengths):
    """Return each tier's windows as lists of lengths, using brute-force best-fit packing."""
    pending = sorted(lengths, reverse=True)
    packed = {}
    for tier in TIERS[::-1]:
        windows = packed[tier] = []
        while pending and (pending[0] > tier // 2 or tier == TIERS[0]):
            candidates = [
                idx
                for idx, window in enumerate(windows)
                if sum(window) + pending[0] <= tier
            ]
            # Break ties in favour of the window that reached this fill level first.
            best_fit = (
                windows.pop(max(candidates, key=lambda idx: sum(windows[idx])))
                if candidates
                else []
            )
            windows.append([*best_fit, pending.pop(0)])
        for window in sorted(windows, key=sum, reverse=True):
            while fitting_lengths := [n for n in pending if sum(window) + n <= tier]:
                window.append(fitting_lengths[0])
                pending.remove(fitting_lengths[0])
    return {tier: sorted(windows) for tier, windows in packed.items()}


def pack_lengths(lengths, close_gaps=True, max_gap=0, min_piece=8):
    pending = sorted(Piece(length, row, 0) for row, length in enumerate(lengths))
    return Tiers(TIERS[::-1], close_gaps, max_gap, min_piece).pack(pending)


@pytest.mark.parametrize("seed", range(5))
def test_placement_matches_brute_force(seed):
    rng = random.Random(seed)
    lengths = [1 + int(255 * rng.random() ** (1 + seed)) for _ in range(400)]
    actual = {
        tier: sorted([piece.length for piece in window.pieces] for window in windows)
        for tier, windows in pack_lengths(lengths, close_gaps=False).items()
    }
    assert actual == reference_packing(lengths)


@pytest.mark.parametrize("max_gap", [0, 2])
@pytest.mark.parametrize(
    "bounds", [(1, 256), (250, 255), (129, 131), (11, 11), (1, 20), (33, 33)]
)
def test_closing_gaps_respects_min_piece_and_limits_fragmentation(bounds, max_gap):
    rng = random.Random(0)
    lengths, pieces, padded = [rng.randint(*bounds) for _ in range(2000)], [], []
    for tier, windows in pack_lengths(lengths, max_gap=max_gap).items():
        pieces += [piece for window in windows for piece in window.pieces]
        padded += [(tier, window.gap) for window in windows if window.gap]
        assert all(
            sum(p.length for p in window.pieces) == tier - window.gap > 0
            for window in windows
        )
    token_positions = sorted(
        (p.chunk, p.skip + pos) for p in pieces for pos in range(p.length)
    )
    assert token_positions == [
        (row, pos) for row, length in enumerate(lengths) for pos in range(length)
    ]
    assert all(piece.length >= min(8, lengths[piece.chunk]) for piece in pieces)
    assert max(Counter(piece.chunk for piece in pieces).values()) <= 2 * len(TIERS)
    assert sum(tier < 256 for tier, _ in padded) <= 1 and all(
        gap > 0 for _, gap in padded
    )
    # 11-token documents are too short to split, leaving 3 padding tokens in every 256.
    assert sum(gap for _, gap in padded) < (0.03 if bounds == (11, 11) else 0.01) * sum(
        lengths
    )


def test_long_document_remainder_respects_min_piece(docs_of, codec):
    rows = [(n, "a " * n) for n in range(250, 270)]
    pieces = run_packing(docs_of(rows), codec, min_piece=8).toArrow()
    assert_all_tokens_packed_once(pieces, rows)
    assert min(pieces["length"].to_pylist()) >= 8


def test_ranks_get_equal_tokens_and_similar_cost_per_step(docs_of, codec):
    windows = validate_and_summarize_sequences(
        run_packing(docs_of(MIXED_LENGTH_DOCS), codec).toArrow()
    )
    assert (windows.groupby("step").tier.nunique() == 1).all()
    loads = (
        windows.groupby(["step", "rank"])[["tier", "cost"]].sum().unstack(fill_value=0)
    )
    is_full = (loads.tier == 256).all(axis=1)
    assert (~is_full).sum() <= len(TIERS)
    assert (
        loads.cost[is_full].max(axis=1).sum()
        < 1.02 * loads.cost[is_full].mean(axis=1).sum()
    )


def test_rebalancing_across_pools_leaves_at_most_one_partial_step_per_tier(
    docs_of, codec
):
    pieces = materialize(
        run_packing(docs_of(MIXED_LENGTH_DOCS * 3), codec, pool_bytes=20_000)
    )
    steps = assign_balanced_steps(pieces, ranks=8, rank_tokens=512)
    rebalanced = pieces.drop("tier", "step", "rank").join(steps, "sequence_id")
    windows = validate_and_summarize_sequences(rebalanced.toArrow())
    assert len(windows) == len(validate_and_summarize_sequences(pieces.toArrow()))
    assert (windows.groupby("step").tier.nunique() == 1).all()
    loads = (
        windows.groupby(["step", "rank"])[["tier", "cost"]].sum().unstack(fill_value=0)
    )
    assert list(loads.index) == list(range(len(loads))) and list(loads.tier) == list(
        range(8)
    )
    is_full = (loads.tier == 512).all(axis=1)
    assert (~is_full).sum() <= len(TIERS)
    assert (
        loads.cost[is_full].max(axis=1).sum()
        < 1.01 * loads.cost[is_full].mean(axis=1).sum()
    )
    assert abs(np.corrcoef(loads.index, loads.cost.sum(axis=1))[0, 1]) < 0.2


def test_rebalancing_handles_empty_input_and_rejects_indivisible_rank_tokens(spark):
    pieces = spark.range(3).selectExpr(
        "id AS sequence_id", "256L AS tier", "256L AS length"
    )
    assert assign_balanced_steps(pieces.where("false"), ranks=4).isEmpty()
    with pytest.raises(ValueError, match="does not divide"):
        assign_balanced_steps(pieces, ranks=4, rank_tokens=300)


def test_packing_ignores_input_order_and_sequences_assemble_by_offset(docs_of, codec):
    rows = MIXED_LENGTH_DOCS[:60] * 2
    pieces = run_packing(docs_of(rows), codec)
    assert to_sorted_rows(
        run_packing(docs_of(rows[::-1]).repartition(5), codec)
    ) == to_sorted_rows(pieces)
    by_sequence = (
        pieces.toArrow().to_pandas().sort_values("offset").groupby("sequence_id")
    )
    expected = [
        (sequence_id, list(group.offset), b"".join(group.ids))
        for sequence_id, group in by_sequence
    ]
    assert (
        to_sorted_rows(
            assemble_sequences(pieces).select("sequence_id", "offsets", "ids")
        )
        == expected
    )


def test_rejects_tiers_that_do_not_divide_the_longest(docs_of, codec):
    with pytest.raises(ValueError, match="divide"):
        pack_documents(docs_of([]), codec, SEPARATOR_TOKEN_ID, tiers=(100, 256))
