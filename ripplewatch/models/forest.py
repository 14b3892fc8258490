"""Array-backed binary decision trees with vectorized batch inference."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ripplewatch.models.base import ModelError

MAX_NODES = 2_000_000
"""Size limit for a model sent to every task: about 100 MB, ten times a full depth-10 forest."""

SWEEP_MAX_LEAVES = 256
SWEEP_MAX_DEPTH = 12
# Number of 64-bit words (one bit per row) a sweep processes per batch, across all splits.
_SWEEP_WORDS = 2**17
_GRID_MIN_ROWS = 2048
_CELLS_PER_THRESHOLD = 32
_MAX_CELLS = 2**17


@dataclass(frozen=True, eq=False)
class Forest:
    """Tree ensemble stored as parallel arrays with one entry per node.

    A row goes left when its feature value is <= the threshold. A leaf's children point to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    n_samples: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    def __post_init__(self):
        if len(self.left) > MAX_NODES:
            raise ModelError(
                f"a model may have {MAX_NODES} nodes, not {len(self.left)}"
            )

    @classmethod
    def from_table(cls, nodes: pa.Table, features: Sequence[str]) -> "Forest":
        """Build a forest from a node table. Every split must reference one of ``features``."""
        nodes = nodes.sort_by("node_id")
        node_ids = nodes["node_id"].to_numpy()
        is_leaf = nodes["is_leaf"].to_numpy()
        feature = (
            pc.index_in(nodes["feature_name"], pa.array(features))
            .fill_null(-1)
            .to_numpy()
        )
        if (feature[~is_leaf] < 0).any():
            raise ModelError(
                f"a tree splits on a feature other than {', '.join(features)}"
            )

        def get_child_indices(column: str) -> np.ndarray:
            child_ids = np.where(is_leaf, node_ids, nodes[column].to_numpy())
            if not np.isin(child_ids, node_ids).all():
                raise ModelError("a tree points to a node that does not exist")
            return np.searchsorted(node_ids, child_ids)

        roots = np.flatnonzero(nodes["node_depth"].to_numpy() == 0)
        return cls(
            feature=np.where(is_leaf, 0, feature).astype(np.intp),
            threshold=nodes["threshold"].to_numpy(),
            left=get_child_indices("left_id"),
            right=get_child_indices("right_id"),
            n_samples=nodes["n_samples"].to_numpy(),
            value=nodes["leaf_value"].to_numpy(),
            roots=roots[np.argsort(nodes["tree_id"].to_numpy()[roots])],
        )

    def to_table(
        self, features: Sequence[str], first_id: int = 0, class_name: str = ""
    ) -> pa.Table:
        """Return the reachable nodes as a table. Node and tree IDs both start at ``first_id``."""
        tree, depth = self.layout
        node_ids = first_id + np.cumsum(tree >= 0) - 1
        columns = {
            "node_id": node_ids,
            "tree_id": first_id + tree,
            "class_name": pa.repeat(class_name, len(tree)),
            "node_depth": depth.astype(np.int32),
            "is_leaf": self.is_leaf,
            "feature_name": pa.array([*features, ""]).take(
                np.where(self.is_leaf, len(features), self.feature)
            ),
            "threshold": np.where(self.is_leaf, 0.0, self.threshold),
            "left_id": node_ids[self.left],
            "right_id": node_ids[self.right],
            "n_samples": self.n_samples.astype(np.int64),
            "leaf_value": np.where(self.is_leaf, self.value, 0.0),
        }
        return pa.table(columns).filter(tree >= 0)

    @cached_property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    @cached_property
    def layout(self) -> tuple[np.ndarray, np.ndarray]:
        """Tree index and depth of each node. Both are -1 for unreachable nodes."""
        tree, depth = np.full((2, len(self.left)), -1)
        tree[self.roots], depth[self.roots] = np.arange(len(self.roots)), 0
        is_leaf, frontier = self.is_leaf, self.roots
        while len(parents := frontier[~is_leaf[frontier]]):
            frontier = np.concatenate([self.left[parents], self.right[parents]])
            if (depth[frontier] >= 0).any():
                raise ModelError("a node has more than one parent")
            tree[frontier], depth[frontier] = (
                np.tile(tree[parents], 2),
                depth[parents[0]] + 1,
            )
        return tree, depth

    def cut_at(self, max_depth: int) -> "Forest":
        """Return a copy pruned to ``max_depth``. New leaves predict the mean of their samples."""
        _, depth = self.layout
        value = self.value.copy()
        for level in range(depth.max() - 1, max_depth - 1, -1):
            internal = np.flatnonzero((depth == level) & ~self.is_leaf)
            totals = value * self.n_samples
            value[internal] = (totals[self.left] + totals[self.right])[
                internal
            ] / self.n_samples[internal]
        node_idx = np.arange(len(depth))
        is_pruned = depth >= max_depth
        left = np.where(is_pruned, node_idx, self.left)
        right = np.where(is_pruned, node_idx, self.right)
        return replace(self, left=left, right=right, value=value)

    def leaf_values(
        self, matrix: np.ndarray, values: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield, per tree, the leaf value for each row of a (n_features, n_rows) matrix.

        For small trees, a bitset sweep that tests every split on 64 rows at once is faster than
        per-row traversal, which costs four gathers per level. For large trees, traversal is faster.
        """
        values = self.value if values is None else values
        ranks, threshold_ranks = self._ranked(matrix)
        sweep = self._sweep
        traverse = self._walker(ranks, threshold_ranks, self.layout[1].max())
        sweep_results = zip(sweep.leaves, sweep.paths(ranks))
        for root, is_swept in zip(self.roots.tolist(), sweep.is_swept.tolist()):
            if is_swept:
                leaves, paths = next(sweep_results)
                yield values.take(leaves).take(paths)
            else:
                yield values.take(traverse(root))

    def total(self, matrix: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Return the sum of :meth:`leaf_values` over all trees."""
        total = np.zeros(matrix.shape[1])
        for tree_values in self.leaf_values(matrix, values):
            total += tree_values
        return total

    @cached_property
    def _ranked_thresholds(self) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Sorted distinct thresholds per feature, and the rank of each split's threshold."""
        thresholds_by_feature = {}
        threshold_ranks = np.zeros(len(self.left), np.intp)
        for feature in np.unique(self.feature[~self.is_leaf]).tolist():
            split_mask = (self.feature == feature) & ~self.is_leaf
            thresholds_by_feature[feature], threshold_ranks[split_mask] = np.unique(
                self.threshold[split_mask], return_inverse=True
            )
        return thresholds_by_feature, threshold_ranks.astype(
            np.min_scalar_type(threshold_ranks.max() + 1)
        )

    def _ranked(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank-encode values and thresholds for equivalent comparisons, several times faster."""
        thresholds_by_feature, threshold_ranks = self._ranked_thresholds
        ranks = np.zeros(matrix.shape, threshold_ranks.dtype)
        for feature, thresholds in thresholds_by_feature.items():
            if matrix.shape[1] < _GRID_MIN_ROWS:
                ranks[feature] = np.searchsorted(thresholds, matrix[feature])
            else:
                ranks[feature] = self._grids[feature].ranks(matrix[feature])
        return ranks, threshold_ranks

    @cached_property
    def _grids(self) -> dict[int, "_Grid"]:
        thresholds_by_feature, _ = self._ranked_thresholds
        return {
            feature: _Grid(thresholds)
            for feature, thresholds in thresholds_by_feature.items()
        }

    @cached_property
    def _sweep(self) -> "_Sweep":
        return _Sweep(self, *self._ranked_thresholds)

    def _walker(self, ranks: np.ndarray, threshold_ranks: np.ndarray, max_depth: int):
        row_idx = np.arange(ranks.shape[1])
        feature_offsets = self.feature * len(row_idx)
        children = np.column_stack([self.left, self.right]).ravel()

        def traverse(root: int) -> np.ndarray:
            node = np.full(len(row_idx), root)
            for _ in range(max_depth):
                goes_right = ranks.take(
                    feature_offsets.take(node) + row_idx
                ) > threshold_ranks.take(node)
                node = children.take(2 * node + goes_right)
            return node

        return traverse


class _Grid:
    """Uniform lookup grid over sorted thresholds. Only cells with a threshold need a search."""

    def __init__(self, thresholds: np.ndarray):
        self._thresholds = thresholds
        self._last = min(_CELLS_PER_THRESHOLD * len(thresholds), _MAX_CELLS)
        self._width = (float(thresholds[-1]) - float(thresholds[0])) / (self._last - 4)
        self._origin = float(thresholds[0]) - 2 * self._width
        if not (self._width > 0 and np.isfinite(self._origin)):
            self._origin, self._width = 0.0, 1.0
        counts = np.bincount(self._cells(thresholds), minlength=self._last + 1)
        self._below = np.where(counts, -1, counts.cumsum()).astype(np.int32)

    def _cells(self, values: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            positions = (values.astype(float, copy=False) - self._origin) / self._width
        # NaN sorts last, so map it to the last cell.
        return np.maximum(np.fmin(positions, self._last), 0).astype(np.intp)

    def ranks(self, values: np.ndarray) -> np.ndarray:
        """Return the number of thresholds below each value."""
        ranks = self._below.take(self._cells(values))
        unresolved = np.flatnonzero(ranks < 0)
        ranks[unresolved] = np.searchsorted(self._thresholds, values.take(unresolved))
        return ranks


class _Sweep:
    """Evaluates all small trees together, level by level, using bitsets with one bit per row.

    A row's *path* through a tree has one bit per level, set if the row took the right branch.
    """

    def __init__(
        self,
        forest: Forest,
        thresholds: dict[int, np.ndarray],
        threshold_ranks: np.ndarray,
    ):
        tree, depth = forest.layout
        n_trees = len(forest.roots)
        is_leaf = forest.is_leaf
        n_leaves = np.bincount(tree[is_leaf & (tree >= 0)], minlength=n_trees)
        n_too_deep = np.bincount(tree[depth > SWEEP_MAX_DEPTH], minlength=n_trees)
        self.is_swept = (n_leaves <= SWEEP_MAX_LEAVES) & (n_too_deep == 0)

        # Each feature has one bitset per threshold, plus one for rows above every threshold.
        bounds = np.cumsum(
            [0, *(len(values) + 1 for values in thresholds.values())]
        ).tolist()
        self._sets_of = dict(zip(thresholds, pairwise(bounds)))
        self._n_sets = bounds[-1]
        bitset_offsets = np.zeros(forest.feature.max() + 1, np.intp)
        bitset_offsets[list(thresholds)] = bounds[:-1]

        nodes = forest.roots[self.is_swept]
        tree_idx = np.arange(len(nodes))
        self.leaves = nodes[:, None]
        """Leaf lookup table, indexed by swept tree and path."""
        self._levels = []
        children = np.column_stack([forest.left, forest.right])
        # Within a level, the bitsets of all left children precede those of the right children.
        bitset_idx = np.arange(len(nodes))
        while len(internal := np.flatnonzero(~is_leaf[nodes])):
            nodes = nodes[internal]
            tree_idx = tree_idx[internal]
            condition_idx = (
                bitset_offsets[forest.feature[nodes]] + threshold_ranks[nodes]
            )
            trees, starts, counts = np.unique(
                tree_idx, return_index=True, return_counts=True
            )
            # One column of splits per tree. Padding with the last split does not affect the union.
            splits = starts + np.minimum(np.arange(counts.max())[:, None], counts - 1)
            self._levels.append((bitset_idx[internal], condition_idx, trees, splits))
            nodes = children[nodes].ravel()
            tree_idx = tree_idx.repeat(2)
            bitset_idx = np.arange(len(nodes)).reshape(2, -1).T.ravel()
            self.leaves = np.hstack(
                [forest.left[self.leaves], forest.right[self.leaves]]
            )
        max_bitsets = max(self._n_sets, n_leaves[self.is_swept].sum(), 1)
        self._step = 64 * max(1, _SWEEP_WORDS // int(max_bitsets))

    def paths(self, ranks: np.ndarray) -> np.ndarray:
        """Return a (n_swept_trees, n_rows) matrix of paths for rank-encoded rows."""
        dtype = np.min_scalar_type(self.leaves.shape[1] - 1)
        paths = np.zeros((len(self.leaves), ranks.shape[1]), dtype)
        for start in range(0, ranks.shape[1] if self._levels else 0, self._step):
            batch = slice(start, start + self._step)
            self._trace(ranks[:, batch], paths[:, batch])
        return paths

    def _trace(self, ranks: np.ndarray, paths: np.ndarray) -> None:
        goes_left = self._at_most(ranks)
        n_words = goes_left.shape[1]
        node_bitsets = ~np.zeros((len(paths), n_words), "<u8")
        # Low and high bytes of the paths, packed eight rows per word.
        byte_planes = np.zeros((paths.itemsize, len(paths), 8 * n_words), "<u8")
        for level, (internal, condition_idx, trees, splits) in enumerate(self._levels):
            parents = node_bitsets.take(internal, axis=0)
            children = np.empty((2, len(internal), n_words), "<u8")
            left = np.bitwise_and(
                parents, goes_left.take(condition_idx, axis=0), out=children[0]
            )
            right = np.bitwise_xor(parents, left, out=children[1])
            node_bitsets = children.reshape(-1, n_words)
            goes_right = np.zeros((len(paths), n_words), "<u8")
            goes_right[trees] = np.bitwise_or.reduce(right.take(splits, axis=0))
            bits = np.unpackbits(goes_right.view(np.uint8), 1, bitorder="little").view(
                "<u8"
            )
            byte_planes[level // 8] |= np.left_shift(bits, level % 8, out=bits)
        low, *high = byte_planes.view(np.uint8)[:, :, : paths.shape[1]]
        paths[:] = high[0] * np.uint16(256) + low if high else low

    def _at_most(self, ranks: np.ndarray) -> np.ndarray:
        """Return, for each feature and threshold, a bitset of the rows at or below it."""
        word, bit = np.divmod(np.arange(ranks.shape[1]), 64)
        n_words = int(word[-1]) + 1
        masks = np.uint64(1) << bit.astype(np.uint64)
        bitsets = np.zeros((self._n_sets, n_words), "<u8")
        for feature, (start, stop) in self._sets_of.items():
            feature_bitsets = bitsets[start:stop]
            np.add.at(
                feature_bitsets.reshape(-1),
                ranks[feature].astype(np.intp) * n_words + word,
                masks,
            )
            np.bitwise_or.accumulate(feature_bitsets, out=feature_bitsets)
        return bitsets
