"""Movie-movie cosine similarity, computed as a tiled sparse matrix product.

1. Movies with too few raters to have a neighbour are filtered out. The rest are sorted by
   popularity and split into blocks. Residuals are converted to arrays in *user batches* (the
   ``pack`` column), hash-partitioned by user.
2. Each residual is materialized once, in a *block group* of consecutive blocks.
3. A *tile* is a pair of blocks, restricted to the users present in both. A task reads two block
   groups directly and processes their tiles, so tiles need no replication or shuffle. A tile's
   similarities are final and can be consumed in the task: movie pairs never become Spark rows.
4. A *hot* movie exceeds the block capacity and gets its own block group. Only a tile of two hot
   movies can have too many raters for one task. It is split into one *shard* per user batch, and
   the partial sums are then aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastefit.functions.arrays import narrowed, packed, unpacked
from tastefit.functions.numbers import TIE_TOLERANCE
from tastefit.operators.joins import lookup
from tastefit.operators.partitioning import estimate_batch_count
from tastefit.operators.ranking import running_totals
from tastefit.session import (
    run_concurrently,
    preferring,
    get_rows_per_task,
    register_module_by_value,
    get_shuffle_partitions,
)
from tastefit.sources.files import PART_COLUMN
from tastefit.sources.scratch import SHUFFLE_CLEANUP_KEY, materialize, materialize_parts

register_module_by_value(__name__)

TILE_KEYS = ("block_x", "block_y")
SUM_COLUMNS = ("n_common", "xy", "xx", "yy")
PARTIAL_SUMS_SCHEMA = pa.schema(
    dict.fromkeys((*TILE_KEYS, "x", "y"), pa.int64())
    | dict.fromkeys(SUM_COLUMNS, pa.float64())
)

# A block group has one row per user batch. ``arrays`` holds the block indices and their segments.
BLOCK_GROUP_SCHEMA = pa.schema(
    {PART_COLUMN: pa.int32(), "pack": pa.int32(), "arrays": pa.binary()}
)

# Sentinel batch id for a row that holds the index and the movie ids of one block.
MOVIE_IDS_BATCH_ID = -1

# Spark would otherwise run a union of single partitions as one task.
UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}

# Blocks double in width as popularity falls, up to this multiple of the first block. Beyond that,
# ratings are so sparse that only the entry count limits a block.
MAX_BLOCK_WIDTH = 16

# A serialized residual is far cheaper than a row, so this many count as one row of a task's budget.
ENTRIES_PER_ROW = 64

# Approximate number of matrix cells, and of products, that a task holds in memory at a time.
PRODUCTS_PER_CHUNK = 2**18

# Approximate number of full blocks per group. Larger groups are read less often but use more memory.
BLOCKS_PER_GROUP = 3


class BlockLayout(NamedTuple):
    """The starting popularity rank (``first``) and block group (``shelf_of``) of each block.

    Hot movies (``huge``) occupy the first blocks and groups. ``packs`` is the number of user
    batches. A *wave* is one job of at most ``wave_size`` tasks, which keeps its query plan small.
    """

    first: list[int]
    shelf_of: list[int]
    huge: list[int]
    packs: int
    wave_size: int

    @property
    def n_shelves(self) -> int:
        return len(set(self.shelf_of))

    @property
    def tasks(self) -> list[tuple[int, int]]:
        """The pairs of block groups whose tiles are not sharded."""
        return [
            (x, y) for y in range(len(self.huge), self.n_shelves) for x in range(y + 1)
        ]

    @property
    def waves(self) -> int:
        return math.ceil(len(self.tasks) / self.wave_size)

    def blocks_on(self, group_id: int) -> list[int]:
        return [
            block
            for block, assigned_group in enumerate(self.shelf_of)
            if assigned_group == group_id
        ]


@dataclass(frozen=True)
class TiledResiduals:
    """Residuals materialized as block groups (``shelves``), with their block layout."""

    spark: SparkSession
    shelves: list[DataFrame]
    layout: BlockLayout
    min_common: int

    @classmethod
    def of(cls, entries: DataFrame, min_common: int, block_size: int) -> TiledResiduals:
        """Build block groups from a materialized table of ``user_id``, ``movie_id`` and ``residual``.

        A NaN residual marks a query-only pair, which is excluded from the similarities.
        """
        spark = entries.sparkSession
        block_capacity = ENTRIES_PER_ROW * get_rows_per_task(spark) // 2
        n_tasks = get_shuffle_partitions(spark)
        counts = entries.groupBy("movie_id").agg(
            F.count("*").alias("n"), F.count_if(~F.isnan("residual")).alias("raters")
        )
        counts = counts.where(F.col("raters") >= min_common)
        ranked = materialize(_assign_blocks(counts, block_size, block_capacity))
        block_metadata = materialize(
            ranked.groupBy("block").agg(
                *map(
                    F.expr, ("min(place) AS first", "count(*) AS width", "sum(n) AS n")
                ),
                F.expr(
                    "sort_array(collect_list(struct(place, movie_id))).movie_id AS movies"
                ),
            )
        )
        blocks = sorted(
            block_metadata.selectExpr(
                "first", "width", "n", "movies[0] AS top"
            ).collect()
        )
        start_ranks = [block.first for block in blocks]
        sizes = [block.n for block in blocks]
        hot_movies = [
            top_movie
            for _, width, n, top_movie in blocks
            if width == 1 and n > block_capacity
        ]
        block_to_group = _assign_block_groups(
            sizes, len(hot_movies), BLOCKS_PER_GROUP * block_capacity, n_tasks
        )
        n_batches = estimate_batch_count(spark, sum(sizes))
        schema = from_arrow_schema(BLOCK_GROUP_SCHEMA)
        layout = BlockLayout(
            start_ranks, block_to_group, hot_movies, n_batches, n_tasks
        )
        serialized = (
            lookup(entries, ranked.select("movie_id", "place"), "movie_id", "inner")
            .selectExpr(
                "* EXCEPT (movie_id)",
                f"int(pmod(xxhash64(user_id), {n_batches})) AS pack",
            )
            .repartitionById(n_batches, "pack")
            .groupBy("pack")
            .applyInArrow(lambda rows: _serialize_batch(rows, layout), schema)
            .union(
                block_metadata.mapInArrow(partial(_serialize_movie_ids, layout), schema)
            )
        )
        with preferring(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
            block_groups = materialize_parts(
                serialized, *[["pack", "arrays"]] * layout.n_shelves
            )
        return cls(spark, block_groups, layout, min_common)

    def from_whole(
        self, func: Callable[[TileShard], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func`` to every unsharded tile and materialize the result."""
        layout = self.layout
        tasks = self.layout.tasks
        n_waves = self.layout.waves

        def map_group_pair(left: int, right: int) -> DataFrame:
            def process_tiles(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                loaded = LoadedBlocks(layout, batches)
                for x, y in product(layout.blocks_on(left), layout.blocks_on(right)):
                    if x <= y:
                        yield from func(TileShard(loaded, x, y)).to_batches()

            # Read the left group last, so a hot movie is pruned to shared users as it is loaded.
            group_dfs = (
                self.shelves[group_id] for group_id in dict.fromkeys([right, left])
            )
            rows = reduce(DataFrame.union, group_dfs).coalesce(1)
            return rows.mapInArrow(process_tiles, from_arrow_schema(schema))

        def run_wave(wave: int) -> DataFrame:
            task_dfs = (
                map_group_pair(*group_pair) for group_pair in tasks[wave::n_waves]
            )
            return materialize(reduce(DataFrame.union, task_dfs))

        if not tasks:
            return self.spark.createDataFrame(schema.empty_table())
        with preferring(self.spark, UNION_PARTITIONING_CONF):
            wave_dfs = run_concurrently(
                *(partial(run_wave, wave) for wave in range(n_waves))
            )
        return reduce(DataFrame.union, wave_dfs)

    @property
    def any_sharded(self) -> bool:
        return len(self.layout.huge) > 1

    def sharded_cells(self) -> DataFrame:
        """Compute and materialize the :class:`MoviePairs` of the sharded tiles, with their tile keys."""
        layout, keys = self.layout, (*TILE_KEYS, "x", "y")
        return materialize(
            self._huge_by_pack()
            .applyInArrow(
                lambda batch: _compute_partial_sums(batch, layout),
                from_arrow_schema(PARTIAL_SUMS_SCHEMA),
            )
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
            .where(
                (F.col("n_common") >= self.min_common)
                & (F.least("xx", "yy") > TIE_TOLERANCE**2)
            )
            .selectExpr(
                *keys, "bigint(n_common)", "xy / (sqrt(xx) * sqrt(yy)) AS similarity"
            )
        )

    def from_sharded(
        self, func: Callable[[TileShard, MoviePairs], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func`` to each shard and its full tile's movie pairs, and materialize the result."""
        layout = self.layout

        def process_batch(user_batch: pa.Table, similarities: pa.Table) -> pa.Table:
            loaded = LoadedBlocks(layout, user_batch.to_batches())
            results = [schema.empty_table()]
            for row in similarities.to_pylist() if loaded.packs else ():
                # A sharded tile has one movie on each side.
                pairs = MoviePairs(
                    *map(np.atleast_1d, (0, 0, row["n_common"], row["similarity"]))
                )
                results.append(
                    func(TileShard(loaded, *(row[key] for key in TILE_KEYS)), pairs)
                )
            return pa.concat_tables(results)

        batch_ids_expr = f"explode(sequence(0, {layout.packs - 1})) AS pack"
        similarities = self._by_pack(
            self.sharded_cells().selectExpr("*", batch_ids_expr)
        )
        cogrouped = self._huge_by_pack().cogroup(similarities)
        return materialize(
            cogrouped.applyInArrow(process_batch, from_arrow_schema(schema))
        )

    def _huge_by_pack(self) -> GroupedData:
        rows = reduce(DataFrame.union, self.shelves[: len(self.layout.huge)])
        return self._by_pack(rows.where(F.col("pack") != MOVIE_IDS_BATCH_ID))

    def _by_pack(self, rows: DataFrame) -> GroupedData:
        return rows.repartition(self.layout.packs, "pack").groupBy("pack")


class SparseResiduals(NamedTuple):
    """Residuals in coordinate (COO) format, sorted by zero-based user index and then movie index."""

    users: np.ndarray
    movies: np.ndarray
    residuals: np.ndarray

    def take(self, selection: np.ndarray) -> SparseResiduals:
        return SparseResiduals(*(column[selection] for column in self))


class MoviePairs(NamedTuple):
    """Movie pairs with enough common raters. Each unordered pair appears once."""

    x: np.ndarray
    y: np.ndarray
    n_common: np.ndarray
    similarity: np.ndarray


class BlockSegment(NamedTuple):
    """One block's data for one user batch: three per-user arrays and two per-entry arrays.

    ``users`` holds each user's index within the batch, and ``sizes`` their entry count.
    """

    users: np.ndarray
    user_ids: np.ndarray
    sizes: np.ndarray
    movies: np.ndarray
    residuals: np.ndarray

    def of_users(self, mask: np.ndarray) -> BlockSegment:
        user_idx = np.flatnonzero(mask)
        entry_idx = np.flatnonzero(np.repeat(mask, self.sizes))
        return BlockSegment(
            *(column[user_idx] for column in self[:3]),
            self.movies[entry_idx],
            self.residuals[entry_idx],
        )

    def shared_with(self, *others: BlockSegment) -> BlockSegment:
        users = np.concatenate([other.users for other in others])
        return self.of_users(np.isin(self.users, users, kind="table"))


class LoadedBlocks:
    """Blocks deserialized in a task: their movie ``ids`` and segments by user batch (``packs``)."""

    def __init__(self, layout: BlockLayout, batches: Iterable[pa.RecordBatch]) -> None:
        self.ids = {
            block: np.array([movie_id], np.int64)
            for block, movie_id in enumerate(layout.huge)
        }
        self.packs: dict[int, dict[int, BlockSegment]] = {}
        for record_batch in batches:
            for batch_id, arrays in zip(
                record_batch["pack"].to_pylist(), record_batch["arrays"]
            ):
                blocks, *columns = unpacked(arrays)
                if batch_id == MOVIE_IDS_BATCH_ID:
                    self.ids.update(zip(blocks.tolist(), columns))
                    continue
                segments, n_hot = self.packs.setdefault(batch_id, {}), len(layout.huge)
                regular_segments = [
                    segment for block, segment in segments.items() if block >= n_hot
                ]
                for block, fields in zip(
                    blocks.tolist(), batched(columns, len(BlockSegment._fields))
                ):
                    segment, should_prune = (
                        BlockSegment(*fields),
                        block < n_hot and regular_segments,
                    )
                    segments[block] = (
                        segment.shared_with(*regular_segments)
                        if should_prune
                        else segment
                    )


class TileShard:
    """The task-local entries of a tile's ``left`` and ``right`` blocks, which may be the same block.

    Entries and movie pairs refer to users and movies by index into ``user_ids``, ``xs`` and ``ys``.
    """

    def __init__(self, loaded: LoadedBlocks, x: int, y: int) -> None:
        self.is_diagonal = x == y
        self.xs = loaded.ids[x]
        self.ys = loaded.ids[y]

        def filter_common_users(
            segment: BlockSegment, other: BlockSegment
        ) -> BlockSegment:
            return (
                segment.of_users(segment.sizes > 1)
                if x == y
                else segment.shared_with(other)
            )

        def build_side(block: int, other: int) -> tuple[np.ndarray, SparseResiduals]:
            segments = (
                filter_common_users(batch[block], batch[other])
                for _, batch in sorted(loaded.packs.items())
            )
            _, user_ids, sizes, movies, residuals = map(np.concatenate, zip(*segments))
            users = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            return user_ids.astype(np.int64), SparseResiduals(
                users, movies.astype(np.int32), residuals
            )

        self.user_ids, self.left = build_side(x, y)
        self.right = self.left if self.is_diagonal else build_side(y, x)[1]

    def cells(self, min_common: int) -> Iterator[MoviePairs]:
        """Yield the movie pairs of an unsharded tile with their similarities, one chunk at a time."""
        for x, y, sums in self.sums(min_common):
            nonzero_norm = sums[2:].min(axis=0) > TIE_TOLERANCE**2
            n_common, xy, xx, yy = sums[:, nonzero_norm]
            similarities = xy / (np.sqrt(xx) * np.sqrt(yy))
            yield MoviePairs(
                x[nonzero_norm],
                y[nonzero_norm],
                n_common.astype(np.int64),
                similarities,
            )

    def sums(self, needed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield pairs with at least ``needed`` common raters and their sums, per chunk of left movies.

        A movie with at least as many products as matrix cells uses a dense accumulator. Other
        movies use sort-based aggregation, so empty cells cost nothing.
        """
        left = _filter_by_min_raters(self.left, needed)
        width = len(self.ys)
        right = left if self.is_diagonal else _filter_by_min_raters(self.right, needed)
        starts, ends = find_user_ranges(left, right)
        if self.is_diagonal:
            starts = np.arange(len(starts)) + 1

        def sum_products(
            bins: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, n_bins: int
        ) -> np.ndarray:
            x = left.residuals[left_idx]
            y = right.residuals[right_idx]
            return np.array(
                [
                    np.bincount(bins, term, n_bins)
                    for term in (None, x * y, x * x, y * y)
                ]
            )

        def aggregate_dense(
            entry_idx: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            movies = np.unique(left.movies[entry_idx])
            offsets = np.zeros(len(self.xs), np.int64)
            offsets[movies] = np.arange(len(movies)) * width
            sums = np.zeros((len(SUM_COLUMNS), len(movies) * width))
            for left_idx, right_idx in iter_pair_chunks(entry_idx, starts, ends):
                pair_keys = offsets[left.movies[left_idx]] + right.movies[right_idx]
                sums += sum_products(pair_keys, left_idx, right_idx, sums.shape[1])
            valid_keys = np.flatnonzero(sums[0] >= needed)
            return movies[valid_keys // width], valid_keys % width, sums[:, valid_keys]

        def aggregate_sparse(
            entry_idx: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            lengths = ends[entry_idx] - starts[entry_idx]
            movies = left.movies[entry_idx]
            right_idx = _expand_ranges(starts[entry_idx], lengths)
            min_movie = np.int64(movies.min())
            pair_keys = (
                np.repeat((movies - min_movie) * width, lengths)
                + right.movies[right_idx]
            )
            sorted_keys = np.sort(narrowed(pair_keys))
            lag = max(needed - 1, 0)
            shifted_keys = sorted_keys[lag:]
            valid_keys = np.unique(
                shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
            ).astype(np.int64)
            matches = _find_matching_indices(pair_keys, valid_keys)
            left_idx = entry_idx[np.searchsorted(np.cumsum(lengths), matches, "right")]
            sums = sum_products(
                np.searchsorted(valid_keys, pair_keys[matches]),
                left_idx,
                right_idx[matches],
                len(valid_keys),
            )
            return min_movie + valid_keys // width, valid_keys % width, sums

        product_counts = np.bincount(left.movies, ends - starts).astype(np.int64)
        is_dense = product_counts >= width
        chunk_ids = np.cumsum(np.minimum(product_counts, width)) // PRODUCTS_PER_CHUNK
        for entry_idx in _indices_by_label(
            narrowed(2 * chunk_ids + is_dense)[left.movies]
        ):
            yield (
                aggregate_dense(entry_idx)
                if is_dense[left.movies[entry_idx[0]]]
                else aggregate_sparse(entry_idx)
            )


def find_user_ranges(
    left: SparseResiduals, right: SparseResiduals
) -> tuple[np.ndarray, np.ndarray]:
    """For each ``left`` entry, return the start and end offsets of its user's entries in ``right``."""
    sizes = np.bincount(right.users, minlength=left.users.max(initial=0) + 1)
    ends = np.cumsum(sizes)
    return (ends - sizes)[left.users], ends[left.users]


def iter_pair_chunks(
    entry_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each entry index paired with every index in its range, in chunks of bounded size."""
    lengths = ends[entry_idx] - starts[entry_idx]
    for chunk in _indices_by_label(np.cumsum(lengths) // PRODUCTS_PER_CHUNK):
        yield np.repeat(entry_idx[chunk], lengths[chunk]), _expand_ranges(
            starts[entry_idx[chunk]], lengths[chunk]
        )


def _assign_blocks(counts: DataFrame, block_size: int, max_entries: int) -> DataFrame:
    """Assign each movie a rank (``place``) and ``block``. One over ``max_entries`` gets its own block."""
    order = [F.desc("n"), "movie_id"]
    ranked = running_totals(
        materialize(counts), order, place=F.lit(1), reached=F.col("n")
    )
    width_bucket = (
        f"ceil(log2(least((place - 1) DIV {block_size}, {MAX_BLOCK_WIDTH}) + 1))"
    )
    # Both terms are non-decreasing in rank, so their sum changes wherever either does.
    block_expr = f"{width_bucket} + (reached - n) DIV {max_entries} AS block"
    return ranked.selectExpr("movie_id", "n", "place", block_expr)


def _assign_block_groups(
    sizes: list[int], n_hot: int, max_entries: int, n_tasks: int
) -> list[int]:
    """Assign each block to a group, shrinking groups if needed to get about ``n_tasks`` group pairs."""
    regular_sizes = np.array(sizes[n_hot:], np.int64)
    group_capacity = min(
        max_entries, math.ceil(regular_sizes.sum() / math.sqrt(2 * n_tasks))
    )
    _, group_ids = np.unique(
        (np.cumsum(regular_sizes) - regular_sizes) // group_capacity,
        return_inverse=True,
    )
    return [*range(n_hot), *(n_hot + group_ids).tolist()]


def _serialize_batch(rows: pa.Table, layout: BlockLayout) -> pa.Table:
    """Serialize a user batch to one row per block group, sorting entries by block, user and movie."""
    user_ids, users = np.unique(rows["user_id"].to_numpy(), return_inverse=True)
    ranks = rows["place"].to_numpy()
    residuals = rows["residual"].to_numpy()
    blocks = np.searchsorted(layout.first, ranks, "right") - 1
    block_user_keys = blocks * len(user_ids) + users
    movies = ranks - np.take(layout.first, blocks)
    order = np.argsort(block_user_keys * (movies.max() + 1) + movies)
    idx_by_block = np.split(
        order, np.cumsum(np.bincount(blocks, minlength=len(layout.first)))
    )
    # Ids are only looked up for users with a query pair, so the other ids need not be stored.
    user_ids = np.where(np.bincount(users, np.isnan(residuals)) > 0, user_ids, 0)

    def build_segment(entry_idx: np.ndarray) -> BlockSegment:
        block_users, sizes = np.unique(users[entry_idx], return_counts=True)
        downcast_arrays = map(
            narrowed, (user_ids[block_users], sizes, movies[entry_idx])
        )
        return BlockSegment(
            block_users.astype(np.int32), *downcast_arrays, residuals[entry_idx]
        )

    group_ids = list(range(layout.n_shelves))
    arrays = [
        packed(
            np.array(block_ids),
            *(
                column
                for block in block_ids
                for column in build_segment(idx_by_block[block])
            ),
        )
        for block_ids in map(layout.blocks_on, group_ids)
    ]
    return pa.table(
        [group_ids, pa.repeat(rows["pack"][0], len(group_ids)), arrays],
        schema=BLOCK_GROUP_SCHEMA,
    )


def _serialize_movie_ids(
    layout: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for record_batch in batches:
        for start_rank, movie_ids in zip(
            record_batch["first"].to_pylist(), record_batch["movies"]
        ):
            block = layout.first.index(start_rank)
            arrays = packed(
                np.array([block]), movie_ids.values.to_numpy().astype(np.int64)
            )
            yield pa.record_batch(
                [[layout.shelf_of[block]], [MOVIE_IDS_BATCH_ID], [arrays]],
                schema=BLOCK_GROUP_SCHEMA,
            )


def _compute_partial_sums(user_batch: pa.Table, layout: BlockLayout) -> pa.Table:
    loaded = LoadedBlocks(layout, user_batch.to_batches())
    results = [PARTIAL_SUMS_SCHEMA.empty_table()]
    for tile in combinations(range(len(layout.huge)), 2):
        shard = TileShard(loaded, *tile)
        for x, y, sums in shard.sums(needed=1):
            blocks = (np.full(len(x), block) for block in tile)
            results.append(
                pa.table(
                    [*blocks, shard.xs[x], shard.ys[y], *sums],
                    schema=PARTIAL_SUMS_SCHEMA,
                )
            )
    return pa.concat_tables(results)


def _filter_by_min_raters(entries: SparseResiduals, needed: int) -> SparseResiduals:
    """Keep the non-NaN residuals of movies with at least ``needed`` raters in ``entries``."""
    is_rated = ~np.isnan(entries.residuals)
    return entries.take(
        is_rated & (np.bincount(entries.movies, is_rated) >= needed)[entries.movies]
    )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _find_matching_indices(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of ``values`` found in the sorted ``targets``, prefiltering on the low 16 bits."""
    prefilter = np.zeros(2**16, bool)
    prefilter[targets.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[values.astype(np.uint16)])
    return candidates[
        targets[np.searchsorted(targets, values[candidates], "right") - 1]
        == values[candidates]
    ]


def _indices_by_label(labels: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(labels, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
        if len(order)
        else []
    )
