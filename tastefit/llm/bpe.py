"""Byte-pair encoding and decoding by forced-boundary splitting.

Two bytes that are not adjacent in any vocabulary token can never be merged, so the text can be
split between them without changing the result. These splits and the tokenizer's own word boundaries
produce short fragments. Each distinct fragment in a batch is encoded once, independently, and the
results are concatenated. The token ids match those of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tastefit.llm.batches import (
    batch_udf,
    decode_code_points,
    to_binary_array,
    map_characters,
    lengths_to_parent_indices,
    to_utf8_buffers,
    sanitize_text,
)
from tastefit.llm.merges import MergeRules

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)

# English contraction suffixes (after the apostrophe) that both pre-tokenizer patterns split off.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Pre-tokenizer pattern of the supported tokenizers that mark word ends and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Sentinel placed after the last byte of a word in a fragment; it never occurs in valid UTF-8.
WORD_END = 0xFF

HANGUL_JAMO = range(0x1100, 0x1200)


def encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Encode text to token ids without truncation; null or empty text yields an empty array.

    Special tokens that appear in the text are mapped to their ids. No special tokens are added.
    """
    return batch_udf(codec.encode, "array<int>")(sanitize_text(text))


def decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode token ids to text, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. A tokenizer that marks word ends yields lowercase words, each followed by a space.
    """
    return batch_udf(codec.decode, "string")(F.coalesce(ids, F.array()))


def encode_and_decode(text: Column | str, codec: BytePairCodec) -> Column:
    """Return a struct of the token ``ids`` and the text ``decoded`` from them.

    Equivalent to :func:`encode` followed by :func:`decode`, without sending the ids back to Python.
    """

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return batch_udf(round_trip, "struct<ids array<int>, decoded string>")(
        sanitize_text(text)
    )


class BytePairCodec:
    """A vectorized byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Two kinds are supported: those that leave the text unchanged and attach spaces to the next word,
    and those that lowercase it, drop whitespace and mark word ends. Others raise ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        alphabet = _byte_alphabet()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        rules = [[vocabulary[token] for token in (a, b, a + b)] for a, b in pairs]
        self._marks_word_ends = bool(suffix)
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._merges = MergeRules(np.array(rules))
        self._kinds = _build_character_kind_table()
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array([vocabulary[char + suffix] for char in alphabet])

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        for token, token_id in vocabulary.items():
            stem = token.removesuffix(suffix)
            token_bytes = stem.translate(byte_decoder).encode("latin-1") + b" " * (
                stem != token
            )
            id_to_bytes.setdefault(token_id, token_bytes)
        # An extra empty entry at the end is the placeholder for all unknown ids.
        self._tokens = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._joinable = _build_byte_pair_mask(self._tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, encoding each distinct space-separated chunk only once."""
        data, offsets = to_utf8_buffers(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunks = (
            to_binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
        )
        ids = self._encode_with_specials(chunks.dictionary).take(chunks.indices)
        return _concat_lists(ids, np.searchsorted(chunk_offsets, offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        lookup_ids = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        data, offsets = to_utf8_buffers(self._tokens.take(lookup_ids))
        list_offsets = ids.offsets.to_numpy()
        contents = to_binary_array(
            data, offsets[list_offsets - list_offsets[0]]
        ).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent byte pairs that is true where no token contains the pair."""
        return ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def _encode_with_specials(self, chunks: pa.Array) -> pa.ListArray:
        pattern = "|".join(
            map(re.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        if not pattern or not re.search(
            pattern.encode(), to_utf8_buffers(chunks)[0].data
        ):
            return self._encode_plain(chunks)
        split_chunks = pa.array(
            map(re.compile(f"({pattern})").split, chunks.to_pylist())
        )
        parts = split_chunks.flatten()
        special_indices = pc.index_in(parts, pa.array(self._special_ids.keys()))
        special_ids = pa.array(
            [[n] for n in self._special_ids.values()], pa.list_(pa.int32())
        )
        ids = pc.coalesce(special_ids.take(special_indices), self._encode_plain(parts))
        return _concat_lists(ids, split_chunks.offsets.to_numpy())

    def _encode_plain(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(
            _normalize_texts(texts) if self._marks_word_ends else texts
        )
        is_start = self._word_starts(data, offsets)
        if self._marks_word_ends:
            data, is_start, offsets = _mark_word_ends(data, is_start, offsets)
        pair_has_marker = (data[:-1] == WORD_END) | (data[1:] == WORD_END)
        is_start[1:] |= self.forced_cuts(data) & ~pair_has_marker
        fragment_offsets = np.append(np.flatnonzero(is_start), len(data))
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        ids = self._merges.apply(*self._symbols(fragments.dictionary)).take(
            fragments.indices
        )
        return _concat_lists(ids, np.searchsorted(fragment_offsets, offsets))

    def _symbols(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial single-byte token ids and each fragment's offset into them."""
        data, offsets = to_utf8_buffers(fragments)
        symbols = self._byte_ids[data]
        marker_indices = np.flatnonzero(data == WORD_END)
        symbols[marker_indices - 1] = self._last_byte_ids[data[marker_indices - 1]]
        return np.delete(symbols, marker_indices), offsets - np.searchsorted(
            marker_indices, offsets
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes at which the pre-tokenizer pattern starts a new match."""
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.append(decode_code_points(data), np.uint32(0))
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True
        kinds = self._kinds[code_points]
        is_start = is_text_start | (kinds != np.roll(kinds, 1))
        if self._marks_word_ends:
            is_start |= kinds == NUMBER
        else:
            next_kinds = np.roll(np.where(is_text_start, EDGE, kinds), -1)
            is_last_space = (
                (kinds == SPACE) & (next_kinds != SPACE) & (next_kinds != EDGE)
            )
            is_start = (is_start | is_last_space) & ~np.roll(
                is_last_space & (code_points == ord(" ")), 1
            )
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + step] == ord(letter))
                    & ~is_text_start[matches + step]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        byte_mask = np.zeros(len(data) + 1, bool)
        byte_mask[char_offsets[is_start]] = True
        return byte_mask[:-1]


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries and at spaces known to directly precede a word."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    # Possible leading bytes of a UTF-8 whitespace character.
    next_may_be_space = np.isin(data[spaces + 1], list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[spaces[~next_may_be_space & ~is_boundary[spaces + 1]]] = True
    return np.flatnonzero(is_boundary)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize texts to lowercase NFC and replace each whitespace character with a space.

    Arrow lowercases all texts. The much slower ``tokenizers`` normalizer is the fallback for texts
    with a character that it handles differently or that may compose with the preceding one.
    """
    steps = [
        normalizers.NFC(),
        normalizers.Replace(Regex(r"\s"), " "),
        normalizers.Lowercase(),
    ]
    normalize = normalizers.Sequence(steps).normalize_str

    def needs_normalizer(character: str) -> bool:
        may_compose = (
            unicodedata.category(character)[0] == "M" or ord(character) in HANGUL_JAMO
        )
        if may_compose or character > "\uffff":
            return True
        return (
            not character.isascii()
            and normalize(character) != pc.utf8_lower(character).as_py()
        )

    char_mask = map_characters(
        decode_code_points(to_utf8_buffers(texts)[0]), needs_normalizer, bool
    )
    needs_fallback = np.zeros(len(texts), bool)
    needs_fallback[
        lengths_to_parent_indices(pc.utf8_length(texts).to_numpy())[char_mask]
    ] = True
    normalized = pa.array(
        map(normalize, texts.filter(needs_fallback).to_pylist()), texts.type
    )
    data, offsets = to_utf8_buffers(
        pc.replace_with_mask(pc.utf8_lower(texts), needs_fallback, normalized)
    )
    return to_binary_array(
        np.where((data >= ord("\t")) & (data <= ord("\r")), ord(" "), data), offsets
    )


def _mark_word_ends(
    data: np.ndarray, is_start: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remove spaces and insert ``WORD_END`` after every word."""
    is_space = data == ord(" ")
    offsets = offsets - np.searchsorted(np.flatnonzero(is_space), offsets)
    data = data[~is_space]
    is_start = is_start[~is_space]
    ends = np.append(np.flatnonzero(is_start), len(data))[1:]
    offsets = offsets + np.searchsorted(ends, offsets, side="right")
    return np.insert(data, ends, WORD_END), np.insert(is_start, ends, False), offsets


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


def _build_byte_pair_mask(tokens: pa.Array) -> np.ndarray:
    """Build a mask over all 65,536 byte pairs that is true where some token contains the pair."""
    data, offsets = to_utf8_buffers(tokens)
    inner_indices = np.setdiff1d(np.arange(len(data)), offsets)
    mask = np.zeros(1 << 16, bool)
    mask[data[inner_indices - 1].astype(np.uint16) << 8 | data[inner_indices]] = True
    return mask


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible ones to themselves, the rest to U+0100 and up."""
    placeholders = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [c if c.isprintable() and c != " " else next(placeholders) for c in chars]


def _build_character_kind_table() -> np.ndarray:
    """Build a lookup table of code point kinds, using the Unicode version of ``tokenizers``."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, char_class in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matching_chars = normalizers.Replace(
            Regex(f"[^{char_class}]+"), ""
        ).normalize_str(all_chars)
        kinds[list(map(ord, matching_chars))] = kind
    return kinds


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if model.get("end_of_word_suffix"):
        steps = [
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        ]
        patterns = [split.get("pattern") for split in splits]
        is_supported = (steps, patterns) == (
            ["NFC", "Replace", "Lowercase"],
            [{"Regex": WORD_PATTERN}],
        )
    else:
        is_supported = (
            not spec["normalizer"] and not splits and byte_level.get("use_regex")
        )
    unsupported_options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    unsupported_options.append(byte_level.get("add_prefix_space"))
    for token in spec["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported_options.append(" " in token["content"])
    if (
        not is_supported
        or any(unsupported_options)
        or (model["type"], byte_level.get("type")) != ("BPE", "ByteLevel")
    ):
        raise ValueError(
            "not one of the two supported kinds of byte-level BPE tokenizer"
        )
