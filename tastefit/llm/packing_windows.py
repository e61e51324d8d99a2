"""Bin packing for one pool: best fit per tier, backfill from shorter tiers, then close gaps."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

LENGTH = attrgetter("length")
GAP = attrgetter("gap")


class Piece(NamedTuple):
    """A slice of ``length`` tokens from row ``chunk`` of a pool, starting at offset ``skip``."""

    length: int
    chunk: int
    skip: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        remainder = Piece(self.length - length, self.chunk, self.skip + length)
        return Piece(length, self.chunk, self.skip), remainder


@dataclass
class Window:
    """A sequence being packed, with remaining capacity for ``gap`` tokens."""

    gap: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length


@dataclass(frozen=True)
class Tiers:
    """Context ``sizes``, longest first, and the packing options described in ``pack_documents``."""

    sizes: tuple[int, ...]
    close_gaps: bool
    max_gap: int
    min_piece: int

    def pack(self, pending: list[Piece]) -> dict[int, list[Window]]:
        """Return the windows for each tier. Consumes ``pending``, which must be sorted by length."""
        packed, max_tier = {}, self.sizes[0]
        for tier, next_tier in zip(self.sizes, [*self.sizes[1:], 0]):
            packed[tier] = _pack_best_fit(pending, tier, next_tier)
            if not self.close_gaps:
                continue
            max_gap = self.max_gap if tier == max_tier else 0
            to_repack = _flatten_pieces(_pop_underfilled_windows(packed[tier], max_gap))
            packed[tier] += self._refilled(to_repack, tier)
            underfilled = _pop_underfilled_windows(packed[tier], max_gap)
            if next_tier:
                self._hand_down(_flatten_pieces(underfilled), pending, next_tier)
            elif len(underfilled) > 1:
                # These pieces are too short to split, and gaps waste least in the longest windows.
                packed[max_tier] += _pack_best_fit(
                    _flatten_pieces(underfilled), max_tier, 0
                )
            else:
                packed[tier] += underfilled
        return packed

    def _refilled(self, pieces: list[Piece], tier: int) -> list[Window]:
        """Repack sorted pieces contiguously, ordered so that each window can end with a split.

        The remainder of a split piece starts the next window, which avoids fragmenting a document
        across many gaps.
        """
        windows, min_piece = [], self.min_piece
        while pieces:
            if not windows or not windows[-1].gap:
                windows.append(Window(tier))
            window = windows[-1]
            gap = windows[-1].gap
            max_length = pieces[-1].length
            n_fitting = bisect_right(pieces, gap, key=LENGTH)
            n_fitting_with_slack = bisect_right(pieces, gap - min_piece, key=LENGTH)
            if n_fitting and pieces[n_fitting - 1].length == gap:
                window.add(pieces.pop(n_fitting - 1))
            elif min_piece <= gap <= max_length - min_piece:
                head, remainder = pieces.pop().cut(gap)
                window.add(head)
                windows.append(Window(tier - remainder.length, [remainder]))
            elif n_fitting_with_slack:
                window.add(pieces.pop(n_fitting_with_slack - 1))
            elif min(gap, max_length) >= 2 * min_piece and len(pieces) > 1:
                head, remainder = pieces.pop().cut(min(gap, max_length) - min_piece)
                window.add(head)
                insort(pieces, remainder)
            elif n_fitting:
                window.add(pieces.pop(n_fitting - 1))
            else:
                windows.append(Window(tier))
        return windows

    def _hand_down(self, pieces: list[Piece], pending: list[Piece], tier: int) -> None:
        """Requeue pieces from underfilled windows for the next tier, splitting them to fit."""
        for piece in pieces:
            while piece.length > tier:
                head, piece = piece.cut(min(tier, piece.length - self.min_piece))
                insort(pending, head)
            insort(pending, piece)


def _pack_best_fit(pending: list[Piece], tier: int, next_tier: int) -> list[Window]:
    """Pack pieces too long for ``next_tier`` by best fit, then backfill gaps with shorter ones."""
    windows: list[Window] = []
    while pending and pending[-1].length > next_tier:
        best_index = bisect_left(windows, pending[-1].length, key=GAP)
        window = windows.pop(best_index) if best_index < len(windows) else Window(tier)
        window.add(pending.pop())
        insort(windows, window, key=GAP)
    for window in windows:
        while n_fitting := bisect_right(pending, window.gap, key=LENGTH):
            window.add(pending.pop(n_fitting - 1))
    return windows


def _pop_underfilled_windows(windows: list[Window], max_gap: int) -> list[Window]:
    """Remove and return the windows whose gap exceeds ``max_gap``."""
    underfilled = [window for window in windows if window.gap > max_gap]
    windows[:] = [window for window in windows if window.gap <= max_gap]
    return underfilled


def _flatten_pieces(windows: list[Window]) -> list[Piece]:
    return sorted(piece for window in windows for piece in window.pieces)
