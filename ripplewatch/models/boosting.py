"""Train the fault classifier with histogram-based softmax gradient boosting on Spark.

MLlib's gradient-boosted trees only support binary labels, and one model per class would scan the
data once per class, boosting round and tree level: 2,000 full passes for four classes at the
default settings. Here all classes share each pass, which reduces that to 500. Split gains and leaf
values follow Chen and Guestrin (KDD 2016).

Tasks return only histograms, whose size depends on the settings rather than the data volume. As in
MLlib, the passes run on a cached RDD of arrays to avoid query planning and a shuffle on each pass.
"""

import gc
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from ripplewatch.functions.numeric import double
from ripplewatch.models.base import ModelError, as_matrix, retain_freed_memory
from ripplewatch.models.baseline import Baseline, unscale_features
from ripplewatch.models.classifier import Classifier
from ripplewatch.models.forest import Forest
from ripplewatch.models.stages import Setting, Trainer
from ripplewatch.operators.features import unpivot_features
from ripplewatch.session import FEW_ROWS_PER_CORE, repartition_for_parallelism
from ripplewatch.sources.storage import materialize, scratch_tables

GRID_STEPS = 4096
MIN_TASK_ROWS = 4096
MAX_TASK_ROWS = 4_000_000
BLOCK_ROWS = 2**16
ROUNDS_PER_REFRESH = 2
# Each cache refresh extends the RDD lineage that is serialized with every later task.
MAX_REFRESHES = 50
MAX_COLLECTED_SUMS = 8
SUMS_PER_TASK = 32

# Gradients are quantized to integer multiples of this step so sums are independent of row order.
QUANTIZATION_STEP = 2.0**-20
# Added to every hessian to pack the row count into high bits that a block's hessian sum never uses.
_ROW_COUNT_UNIT = 2**36
MIN_GAIN = 1e-6
NO_SPLIT = 255
_FEW_OBJECTS = 10_000
# PySpark compresses the cache at serialized storage levels, so every pass would decompress it.
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER

# A block of training rows: bins (features x rows), cohort IDs, labels, and margins (classes x
# cohorts). A *cohort* is a group of rows with the same label and the same leaf in every tree so
# far. Its rows have identical margins, and therefore identical gradients.
_Rows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class _Tree:
    """A decision tree grown level by level, whose current leaves are its ``tips``.

    A node that does not split has a single child.
    """

    class_index: int
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(
        default_factory=list
    )
    """Per level and node: the split feature, the last bin that goes left, and the first child."""
    n_tips: int = 1
    wanted: np.ndarray | None = None
    """The leaves whose histograms the next pass must compute, or None for all leaves."""
    values: np.ndarray | None = None
    tip_sizes: np.ndarray | None = None

    def tips(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in the deepest level.

        A row's index increases by one for every split it lies to the right of. In a shallow tree,
        evaluating all splits on whole byte columns is several times faster than per-row traversal.
        """
        node = np.zeros(bins.shape[1], np.min_scalar_type(self.n_tips))
        for features, split_bins, _ in self.levels:
            parent = node.copy()
            for i, (feature, split_bin) in enumerate(
                zip(features.tolist(), split_bins.tolist())
            ):
                if split_bin != NO_SPLIT:
                    goes_right = (bins[feature] > split_bin).view(np.uint8)
                    node += (parent + goes_right > i).view(np.uint8)
        return node


@dataclass
class _PartialTree:
    """An unfinished tree and the driver-side state needed for histogram subtraction.

    While the gradients are unchanged, the histograms of two children sum to their parent's. Only
    the smaller child of each split then needs computing, and unsplit nodes are skipped entirely.
    """

    tree: _Tree
    of_parents: np.ndarray | None = None
    siblings: np.ndarray | None = None

    @property
    def n_tallied(self) -> int:
        return self.tree.n_tips if self.siblings is None else len(self.siblings)

    def completed(self, computed: np.ndarray) -> np.ndarray:
        if self.siblings is None:
            return computed
        histograms = self.of_parents
        histograms[self.tree.wanted] = computed
        histograms[self.siblings] -= computed
        return histograms

    def remember(self, histograms: np.ndarray) -> None:
        """Store the histograms used to choose the latest splits, for subtraction in the next pass."""
        _, split_bin, first_child = self.tree.levels[-1]
        is_split = split_bin != NO_SPLIT
        left_children = first_child[is_split]
        sizes = self.tree.tip_sizes
        right_is_smaller = sizes[left_children + 1] < sizes[left_children]
        self.tree.wanted, self.siblings = (
            left_children + right_is_smaller,
            left_children + ~right_is_smaller,
        )
        self.of_parents = histograms.repeat(1 + is_split, axis=0)


class GradientBoostingTrainer(Trainer):
    """Fits a :class:`Classifier` on materialized or cached feature rows with non-null labels.

    With ``overlap``, boosting rounds are pipelined: one pass finishes the deepest level of a
    round's trees while growing the upper levels of later rounds. This divides the number of passes
    by ``max_depth``, but upper splits use gradients that are a few rounds stale. In both modes the
    model is independent of row order and partitioning. ``max_classes`` guards against a label
    column that contains free text.
    """

    baseline = Setting(
        None, "the healthy baseline; by default the scaler's", Baseline.from_setting
    )
    n_rounds = Setting(100, "the number of trees per class")
    max_depth = Setting(5, "the most splits on a path")
    learning_rate = Setting(0.1, "the weight of each tree")
    n_bins = Setting(64, "the ranges per feature between which a split is sought")
    l2_penalty = Setting(1.0, "how strongly leaf values are drawn to zero")
    min_child_weight = Setting(
        1.0, "the least sum of hessians on either side of a split"
    )
    overlap = Setting(False, "whether several rounds share a pass")
    max_classes = Setting(64, "the most labels to accept")
    label = Setting("fault_label", "the column of the class names")
    row_keys = Setting(("run_id", "seq"), "the columns that identify a row")

    def _fit(self, dataset: DataFrame) -> Classifier:
        settings = self.settings
        if (
            not 2 <= settings.n_bins <= NO_SPLIT + 1
            or settings.max_classes > NO_SPLIT + 1
        ):
            raise ValueError(
                "n_bins must be between 2 and 256, and max_classes at most 256"
            )
        if not (baseline := settings.baseline or Baseline.applied_to(dataset)):
            raise ModelError(
                "the classifier needs a baseline, or a feature scaler before it"
            )
        dataset = unscale_features(dataset)
        max_classes = settings.max_classes
        counts = dict(dataset.groupBy(settings.label).count().take(max_classes + 1))
        if not 0 < len(counts) <= max_classes:
            raise ModelError(
                f"the classifier needs labelled rows of 1 to {max_classes} classes"
            )
        untrained = Classifier(baseline, tuple(sorted(counts)), forests=())
        n_rows = sum(counts.values())

        edges = self._bin_edges(dataset, baseline, n_rows)
        repartitioned_df = repartition_for_parallelism(
            dataset, n_rows, settings.row_keys, MIN_TASK_ROWS
        )
        with scratch_tables(dataset.sparkSession):
            binned_df = _bin_features(
                repartitioned_df, untrained, settings.label, edges
            )
            trees = self._boost(
                _build_array_blocks(binned_df, n_rows, len(edges), len(counts)),
                len(counts),
            )
        forests = (
            _trees_to_forest(
                [tree for tree in trees if tree.class_index == index], edges
            )
            for index in range(len(counts))
        )
        return replace(untrained, forests=tuple(forests))

    def _bin_edges(
        self, dataset: DataFrame, baseline: Baseline, n_rows: int
    ) -> np.ndarray:
        """Return candidate split thresholds per feature: quantiles rounded up to a fine grid.

        The grid is uniform in asinh(z), which keeps the number of cells small even with extreme
        outliers. Exact counts per cell make the edges independent of row order.
        """
        settings = self.settings
        cells_df = unpivot_features(
            dataset, [], list(baseline.z_scores().values())
        ).selectExpr(
            "feature_no",
            f"ceil(sign(value) * asinh(abs(value)) * {GRID_STEPS} - 0.5) AS cell",
        )
        cumulative_count = "sum(count) OVER (PARTITION BY feature_no ORDER BY cell)"
        quantiles_df = (
            cells_df.groupBy("feature_no", "cell")
            .count()
            .selectExpr(
                "feature_no",
                f"({cumulative_count} - count) * {settings.n_bins} DIV {n_rows} AS first",
                f"{cumulative_count} * {settings.n_bins} DIV {n_rows} AS stop",
                f"sinh((cell + {double(0.5)}) / {GRID_STEPS}) AS edge",
            )
            .where("first < stop")
        )
        edges = np.empty((len(baseline.features), settings.n_bins))
        for feature_index, start, stop, edge in quantiles_df.collect():
            edges[feature_index, start:stop] = edge
        return edges[:, :-1]

    def _boost(self, rows: RDD, n_classes: int) -> list[_Tree]:
        """Run all boosting rounds and return the trees with their per-leaf row counts."""
        settings = self.settings
        finished: list[_Tree] = []
        growing: list[_PartialTree] = []
        n_started = n_applied = 0
        rounds_per_refresh = max(
            ROUNDS_PER_REFRESH, math.ceil(settings.n_rounds / MAX_REFRESHES)
        )
        cached_rdds = [rows.persist(_UNCOMPRESSED)]
        try:
            while growing or n_started < settings.n_rounds:
                if n_started < settings.n_rounds and (settings.overlap or not growing):
                    growing += [
                        _PartialTree(_Tree(class_index))
                        for class_index in range(n_classes)
                    ]
                    n_started += 1
                # Periodically cache updated margins so each pass only reapplies the latest trees.
                if len(finished) - n_applied >= rounds_per_refresh * n_classes:
                    rows = rows.map(
                        partial(_update_margins, trees=finished[n_applied:])
                    )
                    cached_rdds.append(rows.persist(_UNCOMPRESSED))
                    n_applied = len(finished)

                self._add_level(rows, finished[n_applied:], growing)
                finished += [
                    state.tree for state in growing if state.tree.values is not None
                ]
                growing = [state for state in growing if state.tree.values is None]
                while len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            return finished
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _add_level(
        self, rows: RDD, recent: list[_Tree], growing: list[_PartialTree]
    ) -> None:
        """Add a level to each growing tree in a single pass over the data.

        ``recent`` holds the finished trees that are not yet included in the cached margins.
        """
        settings = self.settings
        trees = [state.tree for state in growing]
        histogram_fn = partial(
            _compute_histograms, recent=recent, growing=trees, n_bins=settings.n_bins
        )
        per_tree = _split_by_tree(
            _summed(rows.map(histogram_fn)), [state.n_tallied for state in growing]
        )
        for state, computed in zip(growing, per_tree):
            histograms = state.completed(computed)
            self._deepen(state.tree, histograms)
            if not settings.overlap:
                state.remember(histograms)

    def _deepen(self, tree: _Tree, histogram: np.ndarray) -> None:
        """Add a level using the best split per leaf, given :func:`_compute_histograms` output."""
        settings = self.settings
        scales = np.array([QUANTIZATION_STEP, QUANTIZATION_STEP, 1])[:, None]
        left = histogram.cumsum(axis=3).reshape(tree.n_tips, len(scales), -1) * scales
        total = left[:, :, -1:]
        right = total - left

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[:, 0] ** 2 / (sums[:, 1] + settings.l2_penalty)

        is_valid = np.minimum(left[:, 1], right[:, 1]) >= max(
            settings.min_child_weight, QUANTIZATION_STEP
        )
        gain = np.where(
            is_valid, score_node(left) + score_node(right) - score_node(total), 0.0
        )
        leaf_ids = np.arange(tree.n_tips)
        best = gain.argmax(axis=1)
        is_split = gain[leaf_ids, best] > MIN_GAIN
        feature, split_bin = np.divmod(best, settings.n_bins)
        split_bin = np.where(is_split, split_bin, NO_SPLIT).astype(np.uint8)
        first_child = leaf_ids + np.cumsum(is_split) - is_split
        tree.levels.append((feature, split_bin, first_child))
        tree.n_tips += int(is_split.sum())

        sums = np.empty((tree.n_tips, len(scales)))
        sums[first_child] = np.where(
            is_split[:, None], left[leaf_ids, :, best], total[:, :, 0]
        )
        sums[first_child[is_split] + 1] = right[leaf_ids, :, best][is_split]
        tree.tip_sizes = sums[:, 2].astype(np.int64)
        if len(tree.levels) == settings.max_depth:
            tree.values = (
                -settings.learning_rate
                * sums[:, 0]
                / (sums[:, 1] + settings.l2_penalty)
            )


def _bin_features(
    dataset: DataFrame, classifier: Classifier, label: str, edges: np.ndarray
) -> DataFrame:
    """Bin features to one byte per value and pack each Arrow batch into one ``cells`` chunk.

    The result is materialized to shared storage, so a retried task rereads only its own partition.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, labels = as_matrix(batch.columns)
            binned = np.array(
                [*map(np.searchsorted, edges, features), labels], np.uint8
            )
            yield pa.record_batch({"cells": [binned.tobytes()]})

    input_df = dataset.select(*classifier.inputs(), classifier.encode(label))
    input_df = input_df.toDF(*classifier.baseline.features, label)
    return materialize(input_df.mapInArrow(pack_batches, "cells binary"))


def _build_array_blocks(
    binned_df: DataFrame, n_rows: int, n_features: int, n_classes: int
) -> RDD:
    """Convert binned chunks to an RDD of array blocks with at most ``BLOCK_ROWS`` rows each."""

    def build_block(binned: np.ndarray) -> _Rows:
        labels, cohorts = np.unique(binned[-1], return_inverse=True)
        margins = np.zeros((n_classes, len(labels)))
        return binned[:-1].copy(), cohorts.astype(np.uint16), labels, margins

    def unpack_partition(partition: Iterator[Row]) -> Iterator[_Rows]:
        buffer = np.empty((n_features + 1, 0), np.uint8)
        for chunk in partition:
            buffer = np.hstack(
                [buffer, np.frombuffer(chunk.cells, np.uint8).reshape(len(buffer), -1)]
            )
            while buffer.shape[1] >= BLOCK_ROWS:
                yield build_block(buffer[:, :BLOCK_ROWS])
                buffer = buffer[:, BLOCK_ROWS:]
        if buffer.size:
            yield build_block(buffer)

    n_cores = binned_df.sparkSession.sparkContext.defaultParallelism
    if n_rows > n_cores * FEW_ROWS_PER_CORE:
        # Each pass waits for its slowest task, so use equal partitions, in a multiple of the cores.
        binned_df = binned_df.repartition(
            n_cores * math.ceil(n_rows / (n_cores * MAX_TASK_ROWS))
        )
    return binned_df.rdd.mapPartitions(unpack_partition)


def _summed(arrays: RDD) -> np.ndarray:
    """Sum arrays with a tree reduction, so only a few partial sums reach the driver."""

    def sum_partition(partition: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        if (first := next(partition, None)) is not None:
            yield reduce(np.add, partition, first)

    def key_partial_sum(
        n_groups: int, partition_id: int, partition: Iterator[np.ndarray]
    ) -> Iterator[tuple]:
        return (
            (partition_id % n_groups, array) for array in sum_partition(iter(partition))
        )

    while (n_partitions := arrays.getNumPartitions()) > MAX_COLLECTED_SUMS:
        n_groups = math.ceil(n_partitions / SUMS_PER_TASK)
        arrays = arrays.mapPartitionsWithIndex(partial(key_partial_sum, n_groups))
        arrays = arrays.partitionBy(n_groups, int).values()
    return arrays.reduce(np.add)


def _split_by_tree(
    leaf_histograms: np.ndarray, leaves_per_tree: Sequence[int]
) -> list[np.ndarray]:
    return np.split(leaf_histograms, np.cumsum(leaves_per_tree)[:-1])


def _update_margins(rows: _Rows, trees: Sequence[_Tree]) -> _Rows:
    """Add the trees' leaf values to the margins, splitting cohorts that span multiple leaves."""
    bins, cohorts, labels, margins = rows
    leaf_ids_by_tree = [tree.tips(bins) for tree in trees]
    cohorts = cohorts.astype(np.intp)
    # Pick one representative row per cohort; only rows that diverge from it need regrouping.
    representatives = np.empty(len(labels), np.intp)
    representatives[cohorts] = np.arange(len(cohorts))
    has_diverged = np.zeros(len(cohorts), bool)
    for leaf_ids in leaf_ids_by_tree:
        has_diverged |= leaf_ids != leaf_ids.take(representatives).take(cohorts)
    diverged = np.flatnonzero(has_diverged)
    keys = np.stack(
        [
            cohorts.take(diverged).astype(np.uint16),
            *(ids.take(diverged) for ids in leaf_ids_by_tree),
        ]
    )
    order = np.lexsort(keys)
    diverged, keys = diverged.take(order), keys.take(order, axis=1)
    is_group_start = np.ones(len(diverged), bool)
    is_group_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)

    representatives = np.concatenate([representatives, diverged[is_group_start]])
    parent_cohorts = cohorts.take(representatives)
    cohorts[diverged] = len(labels) + is_group_start.cumsum() - 1
    margins = margins.take(parent_cohorts, axis=1)
    for tree, leaf_ids in zip(trees, leaf_ids_by_tree):
        margins[tree.class_index] += tree.values.take(leaf_ids.take(representatives))
    return bins, cohorts.astype(np.uint16), labels.take(parent_cohorts), margins


def _freeze_gc_once() -> None:
    """Exclude a Python worker's long-lived objects from garbage collection.

    PySpark workers run a collection after every task, which takes longer than the pass itself and
    mostly scans objects from imported modules. The check counts only unfrozen objects, because
    counting the frozen ones would traverse them all.
    """
    if len(gc.get_objects()) > _FEW_OBJECTS:
        gc.freeze()


def _compute_histograms(
    rows: _Rows, recent: Sequence[_Tree], growing: Sequence[_Tree], n_bins: int
) -> np.ndarray:
    """Return quantized gradient and hessian sums and row counts by leaf, feature and bin."""
    _freeze_gc_once()
    retain_freed_memory()
    bins, cohorts, labels, margins = _update_margins(rows, recent) if recent else rows
    get_cohort_gradients = cache(
        partial(_compute_packed_gradients, labels, margins, range(len(margins)))
    )

    def aggregate_rows(
        class_index: int, row_ids: np.ndarray, tips: np.ndarray, n_leaves: int
    ) -> np.ndarray:
        cohort_ids = cohorts.take(row_ids)
        if len(cohort_ids) < len(labels) // 2:
            weights = _compute_packed_gradients(
                labels.take(cohort_ids), margins.take(cohort_ids, axis=1), [class_index]
            )
        else:
            weights = get_cohort_gradients()[class_index].take(cohort_ids)[None]
        return _scatter_add(
            bins.take(row_ids, axis=1), weights, tips, n_leaves, n_bins
        )[0]

    @cache
    def get_root_histograms() -> np.ndarray:
        weights = get_cohort_gradients().take(cohorts, axis=1)
        return _scatter_add(bins, weights, np.zeros_like(cohorts), 1, n_bins)

    histograms = []
    for tree in growing:
        leaf_ids = tree.tips(bins)
        if not tree.levels:
            sums = get_root_histograms()[tree.class_index]
        elif tree.wanted is None:
            # Most rows fall in one leaf, so its histogram is cheaper to derive by subtraction.
            largest_leaf = np.bincount(leaf_ids).argmax()
            other_rows = np.flatnonzero(leaf_ids != largest_leaf)
            sums = aggregate_rows(
                tree.class_index, other_rows, leaf_ids[other_rows], tree.n_tips
            )
            sums[largest_leaf] = get_root_histograms()[tree.class_index, 0] - sums.sum(
                axis=0
            )
        else:
            slots = np.zeros_like(leaf_ids)
            for slot, leaf_id in enumerate(tree.wanted.tolist(), start=1):
                slots += (leaf_ids == leaf_id).view(np.uint8) * leaf_ids.dtype.type(
                    slot
                )
            row_ids = np.flatnonzero(slots > 0)
            sums = aggregate_rows(
                tree.class_index, row_ids, slots.take(row_ids) - 1, len(tree.wanted)
            )
        histograms.append(sums)
    leaf_sums = np.concatenate(histograms)
    packed = leaf_sums.imag.astype(np.int64)
    return np.stack(
        [
            leaf_sums.real.astype(np.int64),
            packed & (_ROW_COUNT_UNIT - 1),
            packed // _ROW_COUNT_UNIT,
        ],
        1,
    )


def _compute_packed_gradients(
    labels: np.ndarray, margins: np.ndarray, classes: Sequence[int]
) -> np.ndarray:
    """Pack softmax loss gradients and hessians as complex numbers, so one scatter-add sums both."""
    exp_margins = margins - margins.max(axis=0)
    normalizer = np.exp(exp_margins, out=exp_margins).sum(axis=0)
    weights = np.empty((len(classes), len(labels)), complex)
    for class_weights, class_index in zip(weights, classes):
        prob = exp_margins[class_index] / normalizer
        class_weights.real = np.rint(
            (prob - (labels == class_index)) * (1 / QUANTIZATION_STEP)
        )
        class_weights.imag = (
            np.ceil(prob * (1 - prob) * (2 / QUANTIZATION_STEP)) + _ROW_COUNT_UNIT
        )
    return weights


def _scatter_add(
    bins: np.ndarray, weights: np.ndarray, tips: np.ndarray, n_leaves: int, n_bins: int
) -> np.ndarray:
    """Sum each set of ``weights`` by leaf, feature and bin.

    When rows far outnumber bin pairs, two features share one scatter-add into a joint 2D
    histogram, whose marginals are the per-feature histograms.
    """
    sums = np.empty((len(weights), n_leaves, len(bins), n_bins), complex)
    n_paired = len(bins) // 2 * 2 if len(tips) > 2 * n_leaves * n_bins**2 else 0
    index_dtype = np.min_scalar_type(max(n_leaves, 1) * n_bins**2)
    leaf_offsets = tips.astype(index_dtype) * n_bins
    for feature in (*range(0, n_paired, 2), *range(n_paired, len(bins))):
        indices = leaf_offsets + bins[feature]
        is_paired = feature < n_paired
        indices = (
            indices * n_bins + bins[feature + 1] if is_paired else indices
        ).astype(np.intp)
        for histogram, row_weights in zip(sums, weights):
            grid = np.zeros((n_leaves, n_bins, n_bins if is_paired else 1), complex)
            np.add.at(grid.reshape(-1), indices, row_weights)
            histogram[:, feature] = grid.sum(axis=2)
            if is_paired:
                histogram[:, feature + 1] = grid.sum(axis=1)
    return sums


def _trees_to_forest(trees: Sequence[_Tree], edges: np.ndarray) -> Forest:
    """Convert finished trees to a :class:`Forest`, collapsing nodes that did not split."""
    nodes: list[tuple] = []

    def add_subtree(tree: _Tree, depth: int, node: int) -> tuple[int, int]:
        """Append a subtree and return its root's index and row count."""
        if depth == len(tree.levels):
            nodes.append(
                (
                    0,
                    0.0,
                    len(nodes),
                    len(nodes),
                    tree.tip_sizes[node],
                    tree.values[node],
                )
            )
            return len(nodes) - 1, tree.tip_sizes[node]
        feature, split_bin, child = (array[node] for array in tree.levels[depth])
        left, n_left = add_subtree(tree, depth + 1, child)
        if split_bin == NO_SPLIT:
            return left, n_left
        right, n_right = add_subtree(tree, depth + 1, child + 1)
        nodes.append(
            (feature, edges[feature, split_bin], left, right, n_left + n_right, 0.0)
        )
        return len(nodes) - 1, n_left + n_right

    roots = [add_subtree(tree, 0, 0)[0] for tree in trees]
    return Forest(*map(np.array, zip(*nodes)), roots=np.array(roots))
