"""Source divergence audit: compare term distributions between the sources of each language.

Terms are runs of ASCII letters and non-ASCII characters, with ASCII letters lowercased. For each
source, and for the language as a whole, each of the language's ``V`` vocabulary terms gets a
fixed-point share in billionths. Two shares are compared as in a chi-squared distance::

    p = 1 + floor(10**9 * (count + smoothing) / (total count + smoothing * V))
    f = floor((p - q) ** 2 / q)

All arithmetic is exact, so no result depends on the order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastefit.llm.batches import (
    split_lowercase_words,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sanitize_text,
)
from tastefit.llm.skyband import compute_skyband
from tastefit.operators.joins import lookup
from tastefit.operators.ranking import top_k_per_group
from tastefit.session import get_shuffle_partitions
from tastefit.sources.scratch import materialize

GROUP = ("lang", "source")
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalpha()
)
SHARE_DIGITS = 9

# Batch size limits for pre-aggregating term counts before the shuffle.
TALLY_BYTES = 16 * 1024 * 1024
TALLY_ROWS = 100_000

# Maximum number of source pairs that one task processes at a time.
PAIRS_AT_ONCE = 1_000_000

# Minimum counts per slice when splitting a language's terms to increase parallelism.
FEWEST_SLICE_COUNTS = 2000


def audit_sources(
    docs: DataFrame,
    *,
    top_terms: int = 200,
    min_documents: int = 3,
    smoothing: int = 1,
    slice_counts: int = 500_000,
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as ``(part, item, value, rank)``.

    Part ``pair`` ranks the language's other sources by ``f`` summed over the vocabulary, where
    ``q`` is the other source's share. Part ``term`` ranks by ``f`` the top ``top_terms`` terms that
    occur in the source with a larger share than in its language. Ranks start at 1 and follow
    descending value, with ties broken by item in UTF-8 order.

    A null text, language or source is treated as an empty string. Texts are never truncated, and
    duplicate rows are counted. Sources without terms are still compared, and all values are 0 for
    an empty vocabulary. Other columns are ignored, and empty input gives empty output.

    Args:
        min_documents: Minimum document frequency for a term to enter a language's vocabulary.
        slice_counts: Approximate maximum number of (term, source) counts compared at once.
    """
    if top_terms < 1 or smoothing < 1:
        raise ValueError("top_terms and smoothing must be at least 1")
    docs = docs.select(*(sanitize_text(name).alias(name) for name in (*GROUP, "text")))
    terms = materialize(_get_frequent_terms(docs, min_documents))
    groups = materialize(_compute_group_stats(docs, terms, smoothing))
    rankings = {
        "pair": _score_source_pairs(terms, groups, smoothing, slice_counts),
        "term": _rank_overused_terms(terms, groups, smoothing, top_terms),
    }
    pairs, overused = (
        ranking.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank")
        for part, ranking in rankings.items()
    )
    return pairs.union(overused)


def _get_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each language's frequent terms with total count ``lang_n`` and per-source ``uses``."""
    partial_counts = map_batches(
        docs,
        _count_batch_terms,
        "lang string, term string, source string, n bigint, documents bigint",
        (TALLY_BYTES, TALLY_ROWS),
    )
    return (
        partial_counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("term", "lang")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("n").alias("lang_n"),
            F.collect_list(F.struct("source", "n")).alias("uses"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _count_batch_terms(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Compute term and document frequencies for each term and group in a batch."""
    words = split_lowercase_words(docs["text"], SEPARATORS)
    langs, sources = (
        docs[name].dictionary_encode().indices.to_numpy() for name in GROUP
    )
    group_ids = langs.astype(np.int64) * len(docs) + sources
    group_order = np.argsort(group_ids)
    term_doc_keys = (
        words.codes.astype(np.int64) * len(docs) + np.argsort(group_order)[words.owners]
    )
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    terms = term_doc_keys // len(docs)
    rows = group_order[term_doc_keys % len(docs)]
    run_starts = np.flatnonzero(
        np.diff(terms, prepend=-1) | np.diff(group_ids[rows], prepend=-1)
    )
    yield pa.record_batch(
        {
            "lang": docs["lang"].take(rows[run_starts]),
            "term": words.distinct.take(terms[run_starts]),
            "source": docs["source"].take(rows[run_starts]),
            "n": np.add.reduceat(counts, run_starts),
            "documents": np.diff(run_starts, append=len(term_doc_keys)),
        }
    )


def _compute_group_stats(
    docs: DataFrame, terms: DataFrame, smoothing: int
) -> DataFrame:
    """Compute each group's share divisor, plus the divisor and size statistics of its language."""
    group_sizes = (
        terms.selectExpr("lang", "inline(uses)", "1L AS counts")
        .union(docs.selectExpr(*GROUP, "0L", "0L"))
        .groupBy(*GROUP)
        .agg(F.sum("n").alias("n"), F.sum("counts").alias("counts"))
    )
    vocab_sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    pseudocounts = f"{smoothing} * coalesce(vocabulary, 0)"
    return group_sizes.join(vocab_sizes, "lang", "left").selectExpr(
        *GROUP,
        f"n + {pseudocounts} AS divisor",
        f"sum(n) OVER (PARTITION BY lang) + {pseudocounts} AS lang_divisor",
        "sum(counts) OVER (PARTITION BY lang) AS lang_counts",
        "count(*) OVER (PARTITION BY lang) AS lang_sources",
    )


def _rank_overused_terms(
    terms: DataFrame, groups: DataFrame, smoothing: int, k: int
) -> DataFrame:
    """Rank each group's top ``k`` overused terms, scoring only those in the merged skybands."""

    def build_share_sql(count: str, divisor: str) -> str:
        scaled = f"CAST({count} + {smoothing} AS decimal(19)) * {10**SHARE_DIGITS}"
        return f"1 + {scaled} div {divisor}"

    candidates = compute_skyband(
        terms.selectExpr("lang", "term", "lang_n", "inline(uses)"), GROUP, k
    )
    probe = terms.selectExpr("lang", "explode(uses.source) AS source")
    scored = (
        lookup(candidates, groups, GROUP, "inner", probe=probe)
        .selectExpr(
            "*",
            f"{build_share_sql('n', 'divisor')} AS p",
            f"{build_share_sql('lang_n', 'lang_divisor')} AS q",
        )
        .filter("p > q")
        .selectExpr(*GROUP, "term AS item", "(p - q) * (p - q) div q AS value")
    )
    ranked = top_k_per_group(scored, GROUP, [F.desc("value"), "item"], k)
    return ranked.withColumnRenamed("place", "rank")


def _score_source_pairs(
    terms: DataFrame, groups: DataFrame, smoothing: int, slice_counts: int
) -> DataFrame:
    """Rank source pairs by divergence, summed over tiles of (term hash slice, source band)."""
    n_partitions = get_shuffle_partitions(terms.sparkSession)
    max_useful_slices = (
        f"lang_counts div greatest(lang_sources * lang_sources, {FEWEST_SLICE_COUNTS})"
    )
    min_slices = f"ceil(lang_counts / {slice_counts})"
    tiled = groups.filter("lang_sources > 1").selectExpr(
        *GROUP,
        "divisor",
        f"greatest({min_slices}, least({max_useful_slices}, {n_partitions}), 1) AS slices",
        f"least(ceil(lang_sources * lang_sources / {PAIRS_AT_ONCE}), lang_sources) AS bands",
    )
    layouts = materialize(tiled.select("lang", "slices", "bands").distinct())
    counts = lookup(terms, layouts, "lang", "inner").selectExpr(
        "lang",
        "uses.source AS sources",
        "uses.n",
        "bands",
        "pmod(xxhash64(term), slices) AS slice",
    )
    sources = tiled.withColumn("slice", F.expr("explode(sequence(0L, slices - 1))"))
    tile_keys = "lang", "slice", "band"
    # Pin the partition count: a tile's byte size understates the work on its source pairs.
    counts, sources = (
        side.withColumn("band", F.expr("explode(sequence(0L, bands - 1))"))
        .repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        for side in (counts, sources)
    )
    rank = F.row_number().over(
        Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    )
    return (
        counts.cogroup(sources)
        .applyInArrow(
            lambda tile_counts, tile_sources: _sum_tile_divergences(
                tile_counts, tile_sources, smoothing
            ),
            "lang string, source string, item string, value bigint",
        )
        .groupBy(*GROUP, "item")
        .agg(F.sum("value").alias("value"))
        .filter("source != item")
        .withColumn("rank", rank)
    )


def _sum_tile_divergences(
    terms: pa.Table, sources: pa.Table, smoothing: int
) -> pa.Table:
    """Sum ``f`` over a slice's terms, from each source in the band to every source.

    First compute a baseline that assumes no two sources have a term in common, which needs only a
    histogram of each source's counts. Then correct it for the terms they do have in common.
    """
    sources = sources.sort_by("source")
    names = sources["source"].combine_chunks()
    divisors = np.maximum(sources["divisor"], 1)
    lengths = pc.list_value_length(terms["n"]).to_numpy()
    term_ids = lengths_to_parent_indices(lengths)
    offsets = lengths_to_offsets(lengths)
    source_ids = (
        pc.index_in(pc.list_flatten(terms["sources"]), names)
        .to_numpy()
        .astype(np.int64)
    )
    shares = fixed_point_shares(
        pc.list_flatten(terms["n"]).to_numpy() + smoothing, divisors[source_ids]
    )
    unseen_shares = fixed_point_shares(np.full(len(names), smoothing), divisors)
    bin_keys, bin_counts = np.unique(source_ids << 32 | shares, return_counts=True)
    bin_sources, bin_shares = np.divmod(bin_keys, 1 << 32)
    n_seen = np.bincount(source_ids, minlength=len(names))
    entries_by_source = np.split(
        np.argsort(source_ids, kind="stable"), lengths_to_offsets(n_seen)[1:-1]
    )

    band = np.arange(
        sources["band"][0].as_py(), len(names), sources["bands"][0].as_py()
    )
    sums = np.zeros((len(band), len(names)), np.int64)
    for source, row in zip(band, sums):
        source_mask = bin_sources == source
        unseen_divergence = _divergence(unseen_shares[source], unseen_shares)
        row += (len(terms) - n_seen[source] - n_seen) * unseen_divergence
        row += bin_counts[source_mask] @ _divergence(
            bin_shares[source_mask, None], unseen_shares
        )
        np.add.at(
            row,
            bin_sources,
            bin_counts * _divergence(unseen_shares[source], bin_shares),
        )

        seen_terms = term_ids[entries_by_source[source]]
        matches = concat_ranges(offsets[seen_terms], lengths[seen_terms])
        p = np.repeat(shares[entries_by_source[source]], lengths[seen_terms])
        q = shares[matches]
        other = source_ids[matches]
        baseline = (
            _divergence(p, unseen_shares[other])
            + _divergence(unseen_shares[source], q)
            - unseen_divergence[other]
        )
        np.add.at(row, other, _divergence(p, q) - baseline)
    pairs = sources.select(GROUP).take(np.repeat(band, len(names)))
    items = names.take(np.tile(np.arange(len(names)), len(band)))
    return pairs.append_column("item", items).append_column(
        "value", pa.array(sums.ravel())
    )


def fixed_point_shares(counts: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Compute shares in billionths, using long division to avoid int64 overflow on large counts."""
    shares, remainder = 0, counts
    for _ in range(SHARE_DIGITS // 3):
        digits, remainder = np.divmod(remainder * 1000, divisors)
        shares = shares * 1000 + digits
    return shares + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
