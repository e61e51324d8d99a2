"""Exact Jaccard similarity self-join on word shingles, pruned using relations between sets.

Shingles are ordered by ascending frequency. Two similar sets must then share a shingle among their
first few (the prefix), so only prefixes are indexed. Two further optimizations apply (Wang et
al. 2017, "Leveraging Set Relations in Exact Set Similarity Join"):

- :mod:`tastefit.llm.prefix_lists` splits each posting list into blocks sorted by position, and
  stops scanning a block at the first entry that fails the positional filter.
- :mod:`tastefit.llm.set_families` groups very similar sets into a family that probes the index
  once. Only its pivot is fully compared; results for other members are derived from the pivot's.
  Families that :mod:`tastefit.llm.set_cliques` proves to be fully linked are not compared at all.

Exact duplicates are joined once, and sets with too many unshared shingles are excluded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastefit.llm.batches import (
    hash_words,
    to_list_array,
    split_lowercase_words,
    map_batches,
    lengths_to_offsets,
)
from tastefit.llm.copies import TEXT_KEY, deduplicate_texts, with_text_key
from tastefit.llm.prefix_lists import JaccardThreshold, candidate_pairs
from tastefit.llm.set_families import verify_family_links, build_families
from tastefit.llm.totals import MESSAGES, ShuffleStage, aggregate_requests, spread
from tastefit.operators.components import label_connected_components
from tastefit.operators.joins import lookup
from tastefit.sources.scratch import advance, release_materialized, materialize

SKETCHES = (
    "key_high bigint, key_low bigint, copies bigint, size bigint, sketch array<bigint>"
)
SETS = "set_id bigint, copies bigint, shingles array<bigint>"
PREFIXED_SETS = f"{SETS}, prefix array<bigint>, frequencies array<bigint>"

# Expected size of the sketch searched for unshared shingles, as a multiple of the prefix length.
SKETCH_PREFIXES = 1.5


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    family_sets: int = 1024,
    list_entries: int = 1024,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Each text becomes a set of shingles of ``shingle_words`` consecutive words; a shorter text forms
    a single shingle. Words are split on ASCII whitespace with A-Z lowercased, and shingles are
    identified by 63-bit hashes. Two rows are linked if their Jaccard similarity is at least
    ``min_percent`` percent. ``n_links`` counts the other rows linked to a row. ``component_id`` is
    the smallest ``doc_id`` in the row's connected component, or null if all of those ids are null.

    Null texts and texts without words have no links. Texts are never truncated. Duplicate rows are
    preserved and linked to each other. Other columns are ignored, and empty input gives empty
    output.

    The remaining arguments limit per-task memory and do not affect the result. They set the mean
    number of sets per family, entries per chunk of a long posting list, and shingles per block.
    """
    if min(shingle_words, family_sets, list_entries, block_shingles) < 1:
        raise ValueError("shingle_words and all sizes must be at least 1")
    threshold = JaccardThreshold(min_percent)
    keyed_docs = with_text_key(docs)
    rows = materialize(keyed_docs.drop("text"))
    texts = deduplicate_texts(keyed_docs, rows)
    sketches = map_batches(
        texts, partial(_build_sketches, shingle_words, threshold), SKETCHES
    )
    sketches = materialize(
        sketches.withColumn("set_id", F.monotonically_increasing_id())
    )
    catalogue = advance(sketches, _flag_candidate_sets(sketches, threshold))

    candidates = catalogue.where("hopeful")
    n_sets, n_shingles = candidates.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    candidate_ids = candidates.select(*TEXT_KEY, "set_id")
    candidate_texts = lookup(
        texts, candidate_ids, TEXT_KEY, "inner", rows=n_sets, probe=catalogue
    )
    sets = map_batches(candidate_texts, partial(_shingle_batch, shingle_words), SETS)
    n_blocks = max(math.ceil(n_shingles / block_shingles), 1)
    prefixed_sets = materialize(_with_prefixes(sets, threshold, n_blocks))
    families = advance(
        prefixed_sets,
        build_families(prefixed_sets, threshold, family_sets, block_shingles),
    )
    links = verify_family_links(
        families, candidate_pairs(families, list_entries), threshold
    )
    return _assign_components(rows, catalogue, advance(families, links))


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 63-bit shingle hashes of each text."""
    words = split_lowercase_words(texts)
    word_hashes = hash_words(words.distinct)[words.codes]
    offsets = lengths_to_offsets(words.per_text())
    shingle_hashes = word_hashes.copy()
    for shift in range(1, shingle_words):
        same_text = words.owners[:-shift] == words.owners[shift:]
        extended_hashes = (
            pd.util.hash_array(shingle_hashes[:-shift]) ^ word_hashes[shift:]
        )
        np.copyto(shingle_hashes[:-shift], extended_hashes, where=same_text)
    shingle_hashes = (shingle_hashes >> 1).view(np.int64)
    ends = np.clip(offsets[1:] - shingle_words + 1, offsets[:-1] + 1, offsets[1:])
    sorted_hashes = (
        np.sort(shingle_hashes[start:end]) for start, end in zip(offsets, ends)
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _build_sketches(
    shingle_words: int, threshold: JaccardThreshold, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and sketch: its shingles within a hash range common to all sets."""
    sets = build_shingle_sets(texts["text"], shingle_words)
    max_hash = min(
        int(2**63 * SKETCH_PREFIXES * (100 - threshold.percent) / 100), 2**63 - 1
    )
    with_sizes = texts.drop_columns("text").append_column(
        "size", pa.array(map(len, sets), pa.int64())
    )
    yield with_sizes.append_column(
        "sketch", to_list_array([shingles[shingles <= max_hash] for shingles in sets])
    )


def _flag_candidate_sets(sketches: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Flag non-empty sets as ``hopeful`` unless unshared sketch shingles could fill the prefix."""
    unshared_counts = (
        sketches.selectExpr("set_id", "explode(sketch) AS shingle")
        .groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id"))
        .where("sets = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("unshared"))
    )
    is_candidate = f"size > 0 AND 100 * (size - coalesce(unshared, 0)) >= {threshold.percent} * size"
    with_counts = sketches.join(unshared_counts.hint("merge"), "set_id", "left")
    return with_counts.selectExpr(
        *TEXT_KEY, "set_id", "copies", "size", f"{is_candidate} AS hopeful"
    )


def _shingle_batch(
    shingle_words: int, texts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    shingles = to_list_array(build_shingle_sets(texts["text"], shingle_words))
    yield texts.select(["set_id", "copies"]).append_column("shingles", shingles)


def _with_prefixes(
    sets: DataFrame, threshold: JaccardThreshold, blocks: int
) -> DataFrame:
    """Add each set's shared prefix shingles as ``prefix``, dropping sets that have none.

    ``frequencies`` holds the number of sets that contain each of these shingles.
    """
    hop = ShuffleStage(blocks)
    sets_with_block = sets.withColumn(
        "block", F.pmod(F.xxhash64("set_id"), F.lit(blocks))
    )
    grouped_blocks = spread(sets_with_block, "block", blocks)

    def build_requests(block: pa.Table) -> pa.Table:
        shingles = block["shingles"].combine_chunks().flatten()
        distinct, counts = np.unique(shingles, return_counts=True)
        return hop.ask(block["block"][0].as_py(), distinct, counts[None])

    def extract_prefixes(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_lists = block["shingles"].combine_chunks()
        shingles = shingle_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(shingle_lists.value_lengths())
        distinct, codes = np.unique(shingles, return_inverse=True)
        frequencies = hop.read(distinct, responses)[0][codes]
        prefixes = []
        for start, end in zip(offsets, offsets[1:]):
            frequency_order = start + np.argsort(frequencies[start:end], kind="stable")
            prefix = frequency_order[: threshold.prefix_length(end - start)]
            prefixes.append(prefix[frequencies[prefix] > 1])
        return (
            block.drop_columns(["block", "task"])
            .append_column(
                "prefix", to_list_array([shingles[indices] for indices in prefixes])
            )
            .append_column(
                "frequencies",
                to_list_array([frequencies[indices] for indices in prefixes]),
            )
            .filter([len(indices) > 0 for indices in prefixes])
        )

    responses = aggregate_requests(
        grouped_blocks.applyInArrow(build_requests, MESSAGES), hop
    )
    return grouped_blocks.cogroup(spread(responses, "asker", blocks)).applyInArrow(
        extract_prefixes, PREFIXED_SETS
    )


def _assign_components(
    rows: DataFrame, catalogue: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute each distinct set's component and link count, and join them back to the rows."""
    labels = label_connected_components(
        links.selectExpr("set_id AS a", "root AS b").where("a != b")
    )
    link_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    linked_sets = link_counts.join(
        labels.toDF("set_id", "label").hint("merge"), "set_id"
    )
    texts = materialize(
        catalogue.join(linked_sets.hint("merge"), "set_id", "left").selectExpr(
            *TEXT_KEY,
            "size AS n_shingles",
            "coalesce(label, set_id) AS label",
            "IF(size > 0, copies - 1 + coalesce(partners, 0), 0) AS n_links",
        )
    )
    labeled_rows = materialize(
        lookup(rows, texts, TEXT_KEY, may_broadcast=False).drop(*TEXT_KEY)
    )
    release_materialized(rows, catalogue, links, texts)
    min_doc_ids = (
        labeled_rows.where("n_links > 0")
        .groupBy("label")
        .agg(F.min("doc_id").alias("first"))
    )
    return lookup(
        labeled_rows, materialize(min_doc_ids), "label", may_broadcast=False
    ).selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS component_id", "n_links"
    )
