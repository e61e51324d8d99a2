"""SimHash near-duplicate detection with pigeonhole blocking.

If two fingerprints differ in at most ``d`` bits and are split into ``b`` blocks, they agree on at
least ``b - d`` whole blocks. Fingerprints are therefore joined on every choice of that many blocks,
and the Hamming distance is verified only within the resulting buckets (Manku et al. 2007). Buckets
too large for one task are split recursively by the same principle, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import batch_udf, sanitize_text
from tastefit.operators.components import (
    label_connected_components,
    find_local_components,
)
from tastefit.operators.joins import lookup
from tastefit.session import get_shuffle_partitions
from tastefit.sources.scratch import advance, release_materialized, materialize

BITS = 64
SEED = 42
MAX_DOC_ID = 2**63 - 1


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the signed 64-bit SimHash of the full text, or 0 if it is null or has no words.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words (all words, if there
    are fewer) is hashed with XXH64. A bit is set if it is set in more than half of these hashes.
    """
    return batch_udf(partial(_compute_fingerprints, shingle_words), "bigint")(
        sanitize_text(text)
    )


def cluster_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, **search_options: int
) -> DataFrame:
    """Return each row's ``doc_id``, text ``fingerprint`` and near-duplicate ``component_id``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and is null only
    if all those IDs are null. Texts without words share fingerprint 0 and are linked as usual.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    ``search_options`` are passed to :func:`find_hamming_links`.
    """
    hashed = docs.select(
        "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    members = _with_cluster_label(hashed, search_options)
    component_ids = materialize(
        members.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup(members, component_ids, "label").drop("label")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, **search_options: int
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    The row with the smallest ``doc_id`` is kept, with nulls treated as the largest ID. Ties are
    broken by text hash, and any remaining ties arbitrarily.
    """
    key_exprs = {
        "id": F.coalesce("doc_id", F.lit(MAX_DOC_ID)),
        "digest": F.xxhash64("text"),
    }
    key_cols = [expr.alias(name) for name, expr in key_exprs.items()]
    hashed = docs.select(
        *key_cols, simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    members = _with_cluster_label(hashed, search_options)
    canonical_keys = advance(
        members,
        members.groupBy("label", *key_exprs)
        .agg(F.count("*").alias("copies"))
        .groupBy("label")
        .agg(F.min(F.struct(*key_exprs, "copies")).alias("keeper"))
        .select("keeper.*"),
    )
    keyed = docs.select(*key_cols, F.struct("*").alias("row"))
    deduplicated = lookup(
        keyed, canonical_keys.filter("copies = 1"), list(key_exprs), "left_semi"
    )
    if not (duplicate_keys := canonical_keys.filter("copies > 1")).isEmpty():
        duplicates = lookup(keyed, duplicate_keys, list(key_exprs), "left_semi")
        deduplicated = deduplicated.union(duplicates.dropDuplicates(list(key_exprs)))
    return deduplicated.select("row.*")


def find_hamming_links(
    nodes: DataFrame, *, max_distance: int = 3, blocks: int = 6, bucket_size: int = 2048
) -> DataFrame:
    """Return links ``(a, b)`` connecting distinct ``fingerprint`` values within ``max_distance``.

    Each task emits only a spanning forest of its matching pairs, which preserves connectivity.

    Args:
        blocks: More blocks produce more and longer join keys. Six give 20 keys of about 32 bits at
            distance 3, which keeps buckets small up to tens of billions of documents.
        bucket_size: Maximum number of fingerprints compared pairwise in one bucket.
    """
    if not 0 <= max_distance < blocks <= BITS or bucket_size < 2**max_distance:
        raise ValueError(
            "need max_distance < blocks <= 64 and bucket_size >= 2 ** max_distance"
        )
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    key_masks = [
        sum(subset) for subset in combinations(block_masks, blocks - max_distance)
    ]
    masks = F.lit(np.array(key_masks, np.uint64).view(np.int64).tolist()).cast(
        "array<bigint>"
    )
    # Pin the partition count: Spark sees tiny rows, but each is about to be exploded into many.
    partitioned = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "fingerprint"
    )
    members = _assign_buckets(
        partitioned.withColumns({"bucket": F.lit(0), "masks": masks})
    )
    candidates = None
    while True:
        oversized = materialize(
            _find_oversized_buckets(members, bucket_size, max_distance + 1)
        )
        n_oversized = oversized.count()
        within_limit = lookup(
            members, oversized.select("bucket"), "bucket", "left_anti", rows=n_oversized
        )
        candidates = (
            within_limit if candidates is None else candidates.union(within_limit)
        )
        if not n_oversized:
            break
        members = materialize(
            _assign_buckets(lookup(members, oversized, "bucket", "inner"))
        )
    return (
        candidates.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_verify_bucket_pairs, max_distance), "a bigint, b bigint")
        .filter("a != b")
        .distinct()
    )


def _with_cluster_label(hashed: DataFrame, search_options: dict[str, int]) -> DataFrame:
    """Add each fingerprint's connected component ``label`` and materialize the result."""
    rows = materialize(hashed)
    nodes = materialize(rows.select("fingerprint").distinct())
    labels = label_connected_components(
        find_hamming_links(nodes, **search_options)
    ).toDF("fingerprint", "label")
    release_materialized(nodes)
    labelled = lookup(rows, labels, "fingerprint")
    return advance(
        rows, labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    )


def _assign_buckets(members: DataFrame) -> DataFrame:
    """Assign each fingerprint to one bucket per entry in ``masks``, keyed by the masked bits."""
    return members.selectExpr(
        "bucket", "fingerprint", "explode(masks) AS mask"
    ).selectExpr("xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint")


def _find_oversized_buckets(
    members: DataFrame, bucket_size: int, blocks: int
) -> DataFrame:
    """Return the oversized buckets, with ``masks`` that split their varying bits into blocks."""
    varying_bits = "bit_or(fingerprint) ^ bit_and(fingerprint)"
    return (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.expr(f"{varying_bits} AS varied"))
        .filter(F.col("n") > bucket_size)
        .selectExpr(
            "bucket",
            f"filter(sequence(0, {BITS - 1}), b -> getbit(varied, b) > 0) bits",
        )
        .selectExpr(
            "bucket",
            f"""transform(sequence(0, {blocks - 1}), block -> reduce(
                filter(bits, (bit, place) -> place % {blocks} = block),
                0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS masks""",
        )
    )


def _verify_bucket_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge-join a bucket-sorted stream with itself. A bucket may span two batches."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        in_last_bucket = buckets == buckets[-1:]
        buckets = np.concatenate([buckets[in_last_bucket], batch["bucket"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[in_last_bucket], batch["fingerprint"].to_numpy()]
        )
        matches = [np.empty((2, 0), np.int64)]
        left = np.arange(len(buckets))
        ends = np.searchsorted(buckets, buckets, "right")
        step = 1
        while len(left := left[left + step < ends[left]]):
            pairs = np.stack([fingerprints[left], fingerprints[left + step]])
            distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            matches.append(pairs[:, distance <= max_distance])
            step += 1
        yield pa.record_batch(
            list(find_local_components(*np.hstack(matches))), ["a", "b"]
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row_bits, text in zip(majority_bits, texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, BITS
        )
        row_bits[:] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))
