"""Train a random forest regressor from histograms aggregated by Spark.

The trees match those of MLlib's ``RandomForestRegressor`` for the same seed and row layout. MLlib
caches over a kilobyte of objects per row and looks up its node in every tree individually. Here,
rows are packed into binary blocks that each pass reads from the shuffle files, and only rows on
the smaller side of a split are aggregated.

Trees are divided into groups (``groves``) and rows into shards. In each pass, one task computes the
histograms of a shard for a tree group, and another merges that group's histograms and splits its
frontier leaves (``tips``). Only the trees and a fixed-size sample are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, replace
from functools import partial, reduce
from itertools import groupby
from operator import and_, attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from ripplewatch.models.base import (
    MIN_TRAINING_TASKS,
    ROWS_PER_TRAINING_TASK,
    ModelError,
    as_matrix,
    retain_freed_memory,
)
from ripplewatch.models.bootstrap import PoissonSampler
from ripplewatch.models.forest import MAX_NODES, Forest

TREES_PER_GROVE = 25
ROWS_PER_SHARD = 1_000_000
BLOCK_ROWS = 20_000
# Caps the histogram size per task. In very deep trees, excess leaves are deferred to a later pass.
MAX_TALLIED_BINS = 2**21
MIN_EDGE_SAMPLE = 10_000
_EPSILON = np.finfo(float).eps
# For indexes that are known to be in range, this mode is about twice as fast as the default.
_take = partial(np.ndarray.take, mode="wrap")


class _TreeGroup(NamedTuple):
    """A group of partially trained trees whose thresholds are bin indexes."""

    trees: Forest
    boxes: np.ndarray
    """Per node, the inclusive bin range of each feature for rows that reach it."""
    tips: np.ndarray
    """The frontier: leaves whose histograms are computed in the next pass."""
    siblings: np.ndarray
    """Siblings of the first frontier nodes. Their histograms are derived by subtraction."""
    waiting: np.ndarray


class _Sums(NamedTuple):
    """Sparse histograms for a tree group's frontier nodes, or for the parents of its siblings."""

    of_parents: bool
    is_filled: np.ndarray
    values: list[np.ndarray]

    @classmethod
    def of(cls, histograms: Sequence[np.ndarray], of_parents: bool) -> "_Sums":
        is_filled = histograms[0] > 0
        return cls(
            of_parents, np.packbits(is_filled), [hist[is_filled] for hist in histograms]
        )


def fit_random_forest(
    rows: DataFrame, n_trees: int, max_depth: int, n_bins: int, seed: int
) -> Forest:
    """Fit a forest that predicts the last column of ``rows`` from the other columns.

    Bootstrap sampling depends on the partitioning and order of the rows.
    """
    if n_trees < 1 or max_depth < 0 or n_bins < 2:
        raise ValueError(
            "n_trees must be at least 1, max_depth at least 0 and n_bins at least 2"
        )
    rows = rows.select(*(rows[name].cast("double") for name in rows.columns))
    is_finite = reduce(and_, (F.abs(name) < math.inf for name in rows.columns))
    n_rows, n_finite = rows.select(F.count("*"), count_if(is_finite)).first()
    if not 0 < n_rows == n_finite:
        raise ModelError(
            "a forest needs rows whose features and target are all finite numbers"
        )
    edges = _bin_edges(rows, n_rows, min(n_bins, n_rows), seed)
    sizes = [
        min(TREES_PER_GROVE, n_trees - start)
        for start in range(0, n_trees, TREES_PER_GROVE)
    ]
    blocks = _build_training_blocks(rows, n_rows, edges, sizes, seed)

    groups = [_init_tree_group(size, edges.shape) for size in sizes]
    max_tips = max(1, MAX_TALLIED_BINS // edges.size)
    cached: list[RDD] = []
    try:
        while any(len(group.tips) for group in groups):
            bc_groups = blocks.context.broadcast(groups)
            shard_histograms = blocks.mapPartitions(
                partial(_compute_shard_histograms, bc_groups, edges.shape)
            )
            histograms = (
                shard_histograms.union(cached[0]) if cached else shard_histograms
            )
            by_group = histograms.partitionBy(len(groups), int)
            split_nodes = partial(_deepen, bc_groups, edges.shape, max_depth, max_tips)
            cached.append(
                by_group.mapPartitionsWithIndex(split_nodes).persist(
                    StorageLevel.DISK_ONLY
                )
            )
            updated_groups = cached[-1].values().values().collect()
            groups = [
                _TreeGroup(Forest(*trees), *rest) for trees, *rest in updated_groups
            ]
            bc_groups.unpersist()
            while len(cached) > 1:
                cached.pop(0).unpersist()
            if (n_nodes := sum(len(group.boxes) for group in groups)) > MAX_NODES:
                raise ModelError(f"a model may have {MAX_NODES} nodes, not {n_nodes}")
    finally:
        for rdd in cached:
            rdd.unpersist()
    return _to_forest([group.trees for group in groups], edges)


def _bin_edges(rows: DataFrame, n_rows: int, n_bins: int, seed: int) -> np.ndarray:
    """Return the upper bin edges of each feature, padded with infinity."""
    fraction = min(max(n_bins**2, MIN_EDGE_SAMPLE) / n_rows, 1.0)
    if fraction < 1:
        # Only sampling the RDD in the JVM selects the same rows as MLlib for this seed.
        spark = rows.sparkSession
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    *features, _ = as_matrix(rows.toArrow().columns)
    thresholds = [_thresholds(values, fraction * n_rows, n_bins) for values in features]
    width = 1 + max(map(len, thresholds))
    return np.array([edges + [np.inf] * (width - len(edges)) for edges in thresholds])


def _thresholds(sample: np.ndarray, n_expected: float, n_bins: int) -> list[float]:
    """Return the midpoints that split a sample into equal-frequency bins.

    Any shortfall from ``n_expected`` rows is counted as zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > _EPSILON * counts.sum() * 100:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(1.0 * counts, zero_idx, n_zeros)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < n_bins:
        return midpoints
    thresholds = []
    cum_counts = counts.cumsum().tolist()
    target = stride = n_expected / n_bins
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            thresholds.append(midpoint)
            target += stride
    return thresholds


def _build_training_blocks(
    rows: DataFrame,
    n_rows: int,
    edges: np.ndarray,
    group_sizes: Sequence[int],
    seed: int,
) -> RDD:
    """Pack rows into blocks of ``bins``, ``targets`` and bootstrap counts (``draws``).

    The result has one partition per shard and tree group.
    """
    n_trees = sum(group_sizes)
    n_groups = len(group_sizes)
    n_shards = math.ceil(n_rows / ROWS_PER_SHARD)
    rows_per_task = n_rows // max(MIN_TRAINING_TASKS, n_rows // ROWS_PER_TRAINING_TASK)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        partition_id = TaskContext.get().partitionId()
        sampler = PoissonSampler(seed + partition_id + 1, rows_per_task * n_trees)
        for block_idx, matrix in enumerate(
            _iter_block_matrices(batches), start=partition_id
        ):
            *features, targets = matrix
            bins = np.array(
                [*map(np.searchsorted, edges, features)], _bin_dtype(edges.shape)
            )
            draws_by_tree = sampler.take(len(targets) * n_trees).reshape(-1, n_trees).T
            shared = {"bins": [bins.tobytes()], "targets": [targets.tobytes()]}
            for group_idx, draws in enumerate(
                np.split(draws_by_tree, np.cumsum(group_sizes)[:-1])
            ):
                keys = {
                    "task": [block_idx % n_shards * n_groups + group_idx],
                    "grove": [group_idx],
                }
                yield pa.record_batch({**keys, **shared, "draws": [draws.tobytes()]})

    blocks_df = rows.mapInArrow(
        pack_blocks, "task long, grove long, bins binary, targets binary, draws binary"
    )
    # Shuffle as an RDD so the blocks stay pickled and are not converted again on each pass.
    return blocks_df.rdd.keyBy(attrgetter("task")).partitionBy(n_shards * n_groups, int)


def _iter_block_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk batches of any size into columns-by-rows matrices of about ``BLOCK_ROWS`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            buffer.append(as_matrix(batch.slice(start, BLOCK_ROWS).columns))
            if (n_buffered := n_buffered + buffer[-1].shape[1]) >= BLOCK_ROWS:
                yield np.hstack(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def _bin_dtype(shape: tuple[int, int]) -> np.dtype:
    return np.min_scalar_type(shape[1] - 1)


def _init_tree_group(n_trees: int, shape: tuple[int, int]) -> _TreeGroup:
    nodes = np.arange(n_trees)
    zeros = np.zeros(n_trees, np.intp)
    bin_ranges = np.tile(
        np.array([0, shape[1] - 1], _bin_dtype(shape)), (n_trees, shape[0], 1)
    )
    trees = Forest(zeros, zeros, nodes, nodes, zeros, np.zeros(n_trees), nodes)
    return _TreeGroup(
        trees, bin_ranges, tips=nodes, siblings=nodes[:0], waiting=nodes[:0]
    )


def _frontier_bitmasks(
    grove: _TreeGroup, n_bins: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the tree index, frontier positions and bitmasks for up to 64 frontier nodes at a time.

    There is one bitmask per feature and bin, with a bit set for each node whose range includes
    that bin. ANDing a row's bitmasks leaves only the bit of the node that the row belongs to.
    """
    tree_ids = grove.trees.layout[0][grove.tips]
    bins = np.arange(n_bins)
    for tree in range(len(grove.trees.roots)):
        tree_positions = np.flatnonzero(tree_ids == tree)
        for start in range(0, len(tree_positions), 64):
            positions = tree_positions[start : start + 64]
            min_bin, max_bin = np.dsplit(grove.boxes[grove.tips[positions]], 2)
            dtype = np.min_scalar_type(2 ** len(positions) - 1)
            bits = 1 << np.arange(len(positions), dtype=dtype)[:, None, None]
            yield tree, positions, np.bitwise_or.reduce(
                bits * ((min_bin <= bins) & (bins <= max_bin))
            )


def _compute_shard_histograms(
    groves: Broadcast, shape: tuple[int, int], keyed: Iterable[tuple]
) -> Iterator[tuple]:
    """Compute a shard's histograms by feature, frontier node and bin.

    They hold the count, sum and sum of squares of the bootstrap-sampled targets.
    """
    retain_freed_memory()
    n_features, n_bins = shape
    for group_idx, blocks in groupby(
        (block for _, block in keyed), attrgetter("grove")
    ):
        group = groves.value[group_idx]
        frontier_masks = list(_frontier_bitmasks(group, n_bins))
        # Pack the count and sum into one complex number so a single scatter-add updates both.
        count_sum_hist = np.zeros((n_features, len(group.tips) * n_bins), complex)
        sum_sq_hist = np.zeros(count_sum_hist.shape)
        for block in blocks:
            bins = np.frombuffer(block.bins, _bin_dtype(shape)).reshape(n_features, -1)
            bins = bins.astype(np.intp)
            targets = np.frombuffer(block.targets)
            draws = np.frombuffer(block.draws, np.uint8).reshape(-1, len(targets))
            for tree, positions, bitmasks in frontier_masks:
                node_bits = reduce(np.bitwise_and, map(_take, bitmasks, bins))
                row_idx = np.flatnonzero((node_bits > 0) & (draws[tree] > 0))
                offsets = _take(
                    positions * n_bins, np.bitwise_count(_take(node_bits, row_idx) - 1)
                )
                target = _take(targets, row_idx)
                count = _take(draws[tree], row_idx)
                count_sum = np.empty(len(row_idx), complex)
                count_sum.real, count_sum.imag = count, count * target
                sum_sq = count_sum.imag * target
                for feature in range(n_features):
                    flat_idx = offsets + _take(bins[feature], row_idx)
                    np.add.at(count_sum_hist[feature], flat_idx, count_sum)
                    np.add.at(sum_sq_hist[feature], flat_idx, sum_sq)
        yield group_idx, (
            _Sums.of(
                (count_sum_hist.real, count_sum_hist.imag, sum_sq_hist),
                of_parents=False,
            ),
            None,
        )


def _deepen(
    groves: Broadcast,
    shape: tuple[int, int],
    max_depth: int,
    max_tips: int,
    no: int,
    received: Iterable[tuple],
) -> Iterator[tuple]:
    """Split the frontier nodes of tree group ``no`` and their siblings.

    Yields the parent histograms for the next pass, along with the updated tree group.
    """
    retain_freed_memory()
    group = groves.value[no]
    old_trees = group.trees
    nodes = np.append(group.tips, group.siblings)
    histograms = _merge_histograms(group, shape, (sums for _, (sums, _) in received))
    cumulative = histograms.cumsum(axis=3)
    totals = cumulative[:, 0, :, -1]
    gains = _compute_split_gains(histograms, cumulative)
    depth = old_trees.layout[1][nodes]
    split_idx = np.flatnonzero(
        (gains.max(axis=1) > 0) & _is_impure(totals) & (depth < max_depth)
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1)[split_idx], shape[1])
    left_stats = cumulative[:, feature, split_idx, split_bin]
    right_stats = totals[:, split_idx] - left_stats
    child_stats = np.hstack([left_stats, right_stats])

    parents = nodes[split_idx]
    children = len(old_trees.left) + np.arange(2 * len(split_idx))
    left_ids, right_ids = np.split(children, 2)
    trees = Forest(
        feature=np.pad(old_trees.feature, (0, len(children))),
        threshold=np.pad(old_trees.threshold, (0, len(children))),
        left=np.append(old_trees.left, children),
        right=np.append(old_trees.right, children),
        n_samples=np.append(old_trees.n_samples, child_stats[0].astype(np.int64)),
        value=np.append(old_trees.value, child_stats[1] / child_stats[0]),
        roots=old_trees.roots,
    )
    trees.n_samples[nodes], trees.value[nodes] = totals[0], totals[1] / np.maximum(
        totals[0], 1
    )
    trees.feature[parents], trees.threshold[parents] = feature, split_bin
    trees.left[parents], trees.right[parents] = left_ids, right_ids
    bin_ranges = np.concatenate([group.boxes, group.boxes[np.tile(parents, 2)]])
    bin_ranges[left_ids, feature, 1], bin_ranges[right_ids, feature, 0] = (
        split_bin,
        split_bin + 1,
    )

    splittable = children[
        np.tile(depth[split_idx] + 1 < max_depth, 2) & _is_impure(child_stats)
    ]
    smaller, larger = np.where(
        left_stats[0] <= right_stats[0], [left_ids, right_ids], [right_ids, left_ids]
    )
    paired = np.flatnonzero(np.isin(larger, splittable))[:max_tips]
    unpaired = np.setdiff1d(splittable, [smaller[paired], larger[paired]])
    frontier, deferred = np.split(
        np.concatenate([smaller[paired], unpaired, group.waiting]), [max_tips]
    )
    parent_sums = _Sums.of(histograms[:, :, split_idx[paired]], of_parents=True)
    # Return plain arrays: unpickling a class sent by value would overwrite the original's methods.
    yield no, (
        parent_sums,
        (astuple(trees), bin_ranges, frontier, larger[paired], deferred),
    )


def _merge_histograms(
    grove: _TreeGroup, shape: tuple[int, int], partial_sums: Iterable[_Sums]
) -> np.ndarray:
    """Merge partial histograms for the frontier nodes and derive their siblings' by subtraction.

    Returns counts, sums and sums of squares by feature, node and bin.
    """
    frontier_hists, parent_hists = (
        np.zeros((3, shape[0], len(nodes), shape[1]))
        for nodes in (grove.tips, grove.siblings)
    )
    for sums in partial_sums:
        flat_idx = np.flatnonzero(np.unpackbits(sums.is_filled).view(bool))
        for histogram, values in zip(
            parent_hists if sums.of_parents else frontier_hists, sums.values
        ):
            histogram.ravel()[flat_idx] += values
    return np.concatenate(
        [frontier_hists, parent_hists - frontier_hists[:, :, : len(grove.siblings)]],
        axis=2,
    )


def _compute_split_gains(histograms: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Compute each node's variance reduction for a split after each bin of each feature.

    ``below`` is the cumulative sum of ``histograms`` over the bins.
    """
    _, n_features, n_nodes, n_bins = below.shape
    totals = below[:, 0, :, -1]
    candidates = np.flatnonzero((histograms[0] > 0) & (below[0] < totals[0, :, None]))
    node_idx = candidates // n_bins % n_nodes
    left = below.reshape(3, -1).take(candidates, axis=1)
    parent = totals.take(node_idx, axis=1)
    right = parent - left
    gains = np.zeros(below.shape[1:])
    gains.ravel()[candidates] = (
        _variance(totals).take(node_idx)
        - left[0] / parent[0] * _variance(left)
        - right[0] / parent[0] * _variance(right)
    )
    return gains.swapaxes(0, 1).reshape(n_nodes, n_features * n_bins)


def _is_impure(sums: np.ndarray) -> np.ndarray:
    return np.abs(_variance(sums)) >= _EPSILON


def _variance(sums: np.ndarray) -> np.ndarray:
    count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def _to_forest(groves: Sequence[Forest], edges: np.ndarray) -> Forest:
    """Merge trained tree groups into one forest, converting bin thresholds to feature values."""
    offsets = np.cumsum([0, *(len(trees.left) for trees in groves)])
    group_arrays = (
        (
            t.feature,
            t.threshold,
            t.left + offset,
            t.right + offset,
            t.n_samples,
            t.value,
            t.roots + offset,
        )
        for t, offset in zip(groves, offsets)
    )
    forest = Forest(*map(np.concatenate, zip(*group_arrays)))
    return replace(
        forest,
        threshold=np.where(
            forest.is_leaf, 0.0, edges[forest.feature, forest.threshold]
        ),
        # Drop trees with an empty bootstrap sample, which can happen with very few rows.
        roots=forest.roots[forest.n_samples[forest.roots] > 0],
    )
