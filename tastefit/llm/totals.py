"""Compute corpus-wide totals for the keys in each block without building a large table.

Each block sends its distinct keys and local counts to their hash buckets. Each bucket sums the
counts and responds to every block with the totals it requested. Keys are pre-aggregated per block,
so frequent keys cause no skew, and everything one requester (``asker``) sends to one bucket is
shuffled as a single compressed row.

With a very large number of buckets, those rows would shrink to single keys. Requests are then
routed through relays, each of which merges a group's requests and forwards them to finer buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastefit.llm.batches import lengths_to_offsets

MESSAGES = "asker bigint, bucket bigint, numbers binary"

# Maximum number of buckets that one requester writes to.
FAN_OUT = 1024

# Maximum task count. Above this, each task processes several groups sequentially.
MOST_TASKS = 200_000

# Maps (bucket totals, bucket id, bucket count) to a matrix with one column per key.
ResponseFn = Callable[[np.ndarray, int, int], np.ndarray]


@dataclass(frozen=True)
class ShuffleStage:
    """One stage of a shuffle that splits each of ``done`` buckets a further ``remaining`` ways."""

    remaining: int
    done: int = 1

    @property
    def fan(self) -> int:
        return min(self.remaining, FAN_OUT)

    @property
    def onward(self) -> ShuffleStage:
        return ShuffleStage(math.ceil(self.remaining / self.fan), self.done * self.fan)

    @property
    def buckets(self) -> int:
        """The number of buckets after the final stage."""
        return self.done if self.remaining == 1 else self.onward.buckets

    def ask(self, asker: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build ``MESSAGES`` requests from sorted, distinct, non-negative ``keys`` and counts.

        ``counts`` is a matrix with one column per key.
        """
        buckets, order = self._routes(keys)
        bucket_ids, sizes = np.unique(buckets, return_counts=True)
        parts = np.hsplit(
            np.vstack([keys, counts])[:, order], lengths_to_offsets(sizes)[1:-1]
        )
        packed = [
            pack(np.vstack([np.diff(part[0], prepend=0), part[1:]])) for part in parts
        ]
        return pa.table(
            {
                "asker": np.full(len(bucket_ids), asker),
                "bucket": bucket_ids,
                "numbers": packed,
            }
        )

    def read(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the totals for the ``keys`` passed to :meth:`ask`, shaped like its counts."""
        return concat_responses(responses)[:, self.places(keys)]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's column index in the output of :func:`concat_responses`."""
        indices = np.empty(len(keys), np.int64)
        indices[self._routes(keys)[1]] = np.arange(len(keys))
        return indices

    def _routes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's bucket and the stable sort order that groups keys by bucket."""
        buckets = (pd.util.hash_array(keys) % (self.done * self.fan)).astype(np.int64)
        return buckets, np.argsort(
            (buckets // self.done).astype(np.uint16), kind="stable"
        )


def aggregate_requests(
    requests: DataFrame, stage: ShuffleStage, response_fn: ResponseFn | None = None
) -> DataFrame:
    """Return a response with the key totals for each ``MESSAGES`` request built by ``stage``.

    If given, ``response_fn`` receives each key's totals exactly once and its result replaces them.
    """
    next_stage = stage.onward

    def aggregate_bucket(group: pa.Table) -> pa.Table:
        _, counts, key_indices = _merged(group)
        if response_fn:
            counts = response_fn(counts, group["bucket"][0].as_py(), stage.buckets)
        return _build_responses(group, counts, key_indices)

    def forward_requests(group: pa.Table) -> pa.Table:
        keys, counts, _ = _merged(group)
        return next_stage.ask(group["relay"][0].as_py(), keys, counts)

    def route_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _, key_indices = _merged(group)
        return _build_responses(group, next_stage.read(keys, responses), key_indices)

    if next_stage.remaining == 1:
        return spread(requests, "bucket", stage.buckets).applyInArrow(
            aggregate_bucket, MESSAGES
        )
    relay_id = F.expr(
        f"bucket * {next_stage.remaining} + pmod(xxhash64(asker), {next_stage.remaining})"
    )
    # Both uses of the relays reuse the same shuffle files, so the requests are written only once.
    relays = spread(requests.withColumn("relay", relay_id), "relay", stage.buckets)
    responses = aggregate_requests(
        relays.applyInArrow(forward_requests, MESSAGES), next_stage, response_fn
    )
    return relays.cogroup(spread(responses, "asker", stage.buckets)).applyInArrow(
        route_responses, MESSAGES
    )


def concat_responses(responses: pa.Table) -> np.ndarray:
    """Unpack one requester's responses and concatenate them in bucket order."""
    return np.hstack(
        [unpack(part.as_py()) for part in responses.sort_by("bucket")["numbers"]]
    )


def spread(
    rows: DataFrame, key: str, target_partitions: int, key_ordinal: Column | None = None
) -> GroupedData:
    """Group ``rows`` by ``key`` across ``target_partitions`` tasks, capped at ``MOST_TASKS``.

    The size of compressed rows understates their processing cost, so parallelism scales with the
    corpus rather than the bytes. Keys are assigned round-robin by ``key_ordinal``, which defaults
    to the key itself; hash partitioning would increase the worst-case skew as the corpus grows.
    """
    num_partitions = min(target_partitions, MOST_TASKS)
    partition_id = F.pmod(
        key if key_ordinal is None else key_ordinal, F.lit(num_partitions)
    ).cast("int")
    return (
        rows.withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
        .groupBy("task", key)
    )


def pack(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress a matrix of non-negative integers with at most 255 rows."""
    byte_width = max(1, math.ceil(int(numbers.max()).bit_length() / 8))
    planes = (
        numbers.astype("<i8", order="C").reshape(-1, 1).view(np.uint8)[:, :byte_width].T
    )
    return bytes([len(numbers), byte_width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    num_rows, byte_width = packed[:2]
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        byte_width, -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").reshape(num_rows, -1)


def _merged(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts, and each request's key indices."""
    payloads = [unpack(packed.as_py()) for packed in requests["numbers"]]
    keys, key_indices = np.unique(
        np.hstack([np.cumsum(part[0]) for part in payloads]), return_inverse=True
    )
    sums = [
        np.bincount(key_indices, counts)
        for counts in np.hstack([part[1:] for part in payloads])
    ]
    offsets = lengths_to_offsets([part.shape[1] for part in payloads])
    return keys, np.array(sums, np.int64), np.split(key_indices, offsets[1:-1])


def _build_responses(
    requests: pa.Table, totals: np.ndarray, key_indices: list[np.ndarray]
) -> pa.Table:
    packed = pa.array([pack(totals[:, indices]) for indices in key_indices])
    return requests.select(["asker", "bucket"]).append_column("numbers", packed)
