"""A NumPy hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Searches and insertions are vectorized over batches, in which all vectors advance in lockstep.
"""

from dataclasses import dataclass

import numpy as np

from ripplewatch.llm.ragged import lengths_to_bounds

NO_NODE = -1
_SEARCH_BATCH_VALUES = 2**15
_MAX_DISTANCE = np.finfo(np.float64).max


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.einsum("...d,...d->...", differences, differences), _MAX_DISTANCE
    )


def _take_along_rows(order: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [np.take_along_axis(array, order, axis=1) for array in arrays]


@dataclass(frozen=True)
class Graph:
    """An HNSW graph stored as one adjacency array per layer.

    ``layers[l][i]`` lists the neighbors of node ``i`` on layer ``l``, padded with ``NO_NODE``.
    Nodes must be in random order. Each layer then holds the first ``1 / degree`` of the layer
    below, and node 0 is the entry point. The bottom layer has twice the degree of the others.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, degree: int, neighbors: np.ndarray | None
    ) -> "Graph":
        """Load a graph from the flattened layers in ``neighbors``, or one without edges if None."""
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= 2 * degree:
            shapes.append((shapes[-1][0] // degree, degree))
        bounds = lengths_to_bounds([rows * width for rows, width in shapes])
        if neighbors is None:
            neighbors = np.full(bounds[-1], NO_NODE, np.int32)
        flat_layers = np.split(neighbors, bounds[1:-1])
        return cls(vectors, list(map(np.reshape, flat_layers, shapes)))

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    @property
    def wave_size(self) -> int:
        return int(np.clip(_SEARCH_BATCH_VALUES // self.vectors.shape[1], 16, 512))

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        graph, n_inserted = cls.from_flat(vectors, degree, None), 1
        while n_inserted < len(vectors):
            # Nodes in the same batch cannot find each other, so keep it small relative to the graph.
            layer_end = min(
                len(layer) for layer in graph.layers if len(layer) > n_inserted
            )
            batch_end = min(
                layer_end, n_inserted + min(graph.wave_size, 1 + n_inserted // 4)
            )
            graph._insert(np.arange(n_inserted, batch_end), degree, beam)
            n_inserted = batch_end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbors and their squared distances."""
        entry_points = np.zeros((len(queries), 1), np.intp)
        for layer in self.layers[:0:-1]:
            entry_points, _ = self._search_layer(layer, queries, entry_points, 1)
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each query to its row of nodes; infinite for ``NO_NODE``."""
        distances = np.full(nodes.shape, np.inf)
        rows, columns = np.nonzero(nodes != NO_NODE)
        differences = self.vectors.take(nodes[rows, columns], axis=0)
        differences -= queries.take(rows, axis=0)
        distances[rows, columns] = _squared_norms(differences)
        return distances

    def _search_layer(
        self, layer, queries, entry_points, beam
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, expanding each query's nearest unexpanded node until none remain."""
        nodes = np.full((len(queries), beam), NO_NODE)
        nodes[:, : entry_points.shape[1]] = entry_points
        distances = self._distances(queries, nodes)
        is_unexpanded = nodes != NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[np.arange(len(queries))[:, None], nodes] = True
        while len(active := np.flatnonzero(is_unexpanded.any(axis=1))):
            nearest = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, nearest] = False
            neighbors = layer[nodes[active, nearest]]
            neighbors[visited[active[:, None], neighbors]] = NO_NODE
            visited[active[:, None], neighbors] = True
            merged_distances = np.hstack(
                [distances[active], self._distances(queries[active], neighbors)]
            )
            distances[active], nodes[active], is_unexpanded[active] = _take_along_rows(
                np.argsort(merged_distances, axis=1, kind="stable")[:, :beam],
                merged_distances,
                np.hstack([nodes[active], neighbors]),
                np.hstack([is_unexpanded[active], neighbors != NO_NODE]),
            )
        return nodes, distances

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        candidates = np.zeros((len(new_nodes), 1), np.intp)
        for layer in reversed(self.layers):
            in_layer = new_nodes[0] < len(layer)
            candidates, _ = self._search_layer(
                layer, self.vectors[new_nodes], candidates, beam if in_layer else 1
            )
            if in_layer:
                neighbors = self._select(new_nodes, candidates, degree)
                layer[new_nodes, : neighbors.shape[1]] = neighbors
                self._link_back(layer, new_nodes, neighbors)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbors: int
    ) -> np.ndarray:
        """Select neighbors, preferring candidates closer to the node than to any already selected.

        This diversifies edge directions. Remaining slots go to the nearest pruned candidates.
        """
        distances = self._distances(self.vectors[nodes], candidates)
        order = np.argsort(distances, axis=1, kind="stable")
        order = order[:, : (candidates != NO_NODE).sum(axis=1).max()]
        candidates, distances = _take_along_rows(order, candidates, distances)
        offsets = self.vectors[candidates] - self.vectors[nodes, None]
        # Candidate j is closer to candidate i than to the node if 2 o_i . o_j > |o_i|^2.
        dominates = 2 * offsets @ offsets.transpose(0, 2, 1) > distances[:, :, None]
        is_pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return _take_along_rows(
            np.argsort(is_pruned, axis=1, kind="stable")[:, :max_neighbors], candidates
        )[0]

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbors: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, and prune adjacency lists that overflow."""
        width = layer.shape[1]
        columns, rows = np.nonzero(neighbors.T != NO_NODE)
        order = np.argsort(neighbors[rows, columns], kind="stable")
        sources = new_nodes[rows[order]]
        targets = neighbors[rows, columns][order]
        targets, group_starts, group_ids = np.unique(
            targets, return_index=True, return_inverse=True
        )
        rank = np.arange(len(sources)) - group_starts[group_ids]
        incoming = np.full((len(targets), width), NO_NODE)
        incoming[group_ids[rank < width], rank[rank < width]] = sources[rank < width]
        merged = np.hstack([layer[targets], incoming])
        merged = _take_along_rows(
            np.argsort(merged == NO_NODE, axis=1, kind="stable"), merged
        )[0]
        layer[targets] = merged[:, :width]
        overflowing = np.flatnonzero(merged[:, width] != NO_NODE)
        for start in range(0, len(overflowing), self.wave_size):
            batch = overflowing[start : start + self.wave_size]
            layer[targets[batch]] = self._select(targets[batch], merged[batch], width)
