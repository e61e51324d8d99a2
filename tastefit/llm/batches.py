"""Size-bounded Arrow batches of whole texts, and flat NumPy views of their words and characters."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastefit.session import apply_default_settings

# Task memory usage is a multiple of the batch size. A text over the limit gets its own batch.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}

WHITE_SPACE = " \t\n\v\f\r"
MARKUP_SYMBOLS = "#*$%&|<>"
PAUSE_MARKS = ".,;:"


class CharacterClass(IntEnum):
    LOWER = 0
    UPPER = 1
    CASELESS = 2
    DIGIT = 3
    SPACE = 4
    PAUSE = 5
    PUNCTUATION = 6
    MARKUP = 7
    OTHER = 8


def sanitize_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def batch_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``kernel`` to size-bounded Arrow arrays."""

    def apply(*columns: pa.Array) -> pa.Array:
        return kernel(*columns)

    apply_default_settings(SparkSession.active(), BATCH_SETTINGS)
    return F.arrow_udf(apply, result_type)


def map_batches(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    batch_limits: tuple[int, int] | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each size-bounded Arrow batch and return the resulting rows.

    If ``batch_limits`` (max bytes, max rows) is set, :func:`gathered` coalesces the batches first.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, *batch_limits) if batch_limits else batches:
            yield from kernel(batch)

    apply_default_settings(rows.sparkSession, BATCH_SETTINGS)
    return rows.mapInArrow(process_partition, schema)


def gathered(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce consecutive batches while they fit within ``max_bytes`` and ``max_rows``."""
    buffer, n_bytes, n_rows = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            chunk = batch.slice(start, max_rows)
            if buffer and (
                n_bytes + chunk.nbytes > max_bytes or n_rows + len(chunk) > max_rows
            ):
                yield pa.concat_batches(buffer)
                buffer, n_bytes, n_rows = [], 0, 0
            buffer.append(chunk)
            n_bytes = n_bytes + chunk.nbytes
            n_rows = n_rows + len(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to the run index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one row per input array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, arrays))), np.concatenate(arrays)
    )


def to_single_row_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a single-row batch with each array as a list column."""
    lists = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
    return pa.record_batch(lists)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word, regardless of its length."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a binary array without copying; the inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over the code points, calling it once per distinct character."""
    present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    present[code_points] = True
    lookup = np.zeros(len(present), dtype)
    lookup[present] = [func(chr(code_point)) for code_point in np.flatnonzero(present)]
    return lookup[code_points]


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def class_counts(texts: pa.Array) -> np.ndarray:
    """Count the characters in each :class:`CharacterClass`, returning one row per text."""
    classes = map_characters(
        decode_code_points(to_utf8_buffers(texts)[0]), _classify_character, np.uint8
    )
    n_classes = len(CharacterClass)
    flat_indices = (
        lengths_to_parent_indices(pc.utf8_length(texts).to_numpy()) * n_classes
        + classes
    )
    return np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )


def _classify_character(character: str) -> CharacterClass:
    category = unicodedata.category(character)
    if character in WHITE_SPACE:
        return CharacterClass.SPACE
    if character in MARKUP_SYMBOLS:
        return CharacterClass.MARKUP
    if character in PAUSE_MARKS:
        return CharacterClass.PAUSE
    if category in ("Ll", "Lu", "Lt"):
        return CharacterClass.LOWER if category == "Ll" else CharacterClass.UPPER
    if category[0] in "LM":
        return CharacterClass.CASELESS
    if category[0] == "N":
        return CharacterClass.DIGIT
    return CharacterClass.PUNCTUATION if category[0] == "P" else CharacterClass.OTHER


@dataclass(frozen=True)
class TextSegments:
    """The dictionary-encoded words or lines of a batch of texts, in order.

    Segment ``i`` has the value ``distinct[codes[i]]`` and belongs to text ``owners[i]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def per_text(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the segments in each text, optionally restricted to ``selection``."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def within_text(self) -> np.ndarray:
        """Return an integer key for each segment that identifies its (text, value) pair."""
        return self.owners.astype(np.int64) * len(self.distinct) + self.codes

    def distinct_per_text(self) -> np.ndarray:
        sorted_keys = np.sort(self.within_text())
        unique_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
        return np.bincount(
            unique_keys // max(len(self.distinct), 1), minlength=self.n_texts
        )


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return _encode_nonblank_segments(pc.ascii_split_whitespace(texts))


def split_lowercase_words(texts: pa.Array, separators: str = "") -> TextSegments:
    """Like :func:`split_words`, but lowercase A-Z and also split on the ASCII ``separators``."""
    lookup = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    lookup[list(separators.encode("ascii"))] = ord(" ")
    data, offsets = to_utf8_buffers(texts)
    return split_words(to_binary_array(lookup[data], offsets).view(pa.string()))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds, dropping blank lines."""
    return _encode_nonblank_segments(pc.split_pattern(texts, "\n"))


def _encode_nonblank_segments(segments: pa.ListArray) -> TextSegments:
    encoded = segments.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = lengths_to_parent_indices(segments.value_lengths().to_numpy())
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    mask = is_nonblank[codes]
    return TextSegments(
        encoded.dictionary, codes[mask], text_indices[mask], len(segments)
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing sentence punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), PAUSE_MARKS + "!?\"'()¡¿«»‘’“”„")
