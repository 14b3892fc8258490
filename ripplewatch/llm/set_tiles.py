"""Exact pairwise Jaccard comparison of two bounded lists of sets within a single task."""

import numpy as np
import pyarrow as pa

from ripplewatch.llm.ragged import lengths_to_bounds, row_indices

_BLOCK_CELLS = 2**22


def _intersection_sizes(sets: pa.ListArray, n_left: int) -> np.ndarray:
    """Return the matrix of intersection sizes between the first ``n_left`` sets and the rest."""
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    bounds = lengths_to_bounds(sets.value_lengths().to_numpy())
    in_both_sides = np.ones(codes.max() + 1, bool)
    for side in np.split(codes, [bounds[n_left]]):
        in_both_sides &= np.bincount(side, minlength=len(in_both_sides)) > 0
    is_shared = in_both_sides[codes]
    rows = row_indices(bounds)[is_shared]
    columns = lengths_to_bounds(in_both_sides)[codes[is_shared]]

    overlap = np.zeros((n_left, len(sets) - n_left), np.int64)
    n_columns = int(in_both_sides.sum())
    block_width = max(1, _BLOCK_CELLS // len(sets))
    for start in range(0, n_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (len(sets), min(block_width, n_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlap += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return overlap


def _spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest that links each node to the smallest in its connected component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return nodes[roots[is_child]], nodes[is_child]


def find_links_in_tile(tile: pa.Table, threshold_pct: int, all_links: bool) -> pa.Table:
    """Link ``is_left`` rows to other rows with Jaccard similarity of at least ``threshold_pct``.

    At least one row of each pair must have this region as its home (``is_home``). Unless
    ``all_links`` is set, only enough links to preserve connectivity are returned, assuming the
    ``is_settled`` nodes are already connected.
    """
    tile = tile.sort_by([("is_left", "descending")])
    n_left = int(tile["is_left"].to_numpy().sum())
    sets = tile["shingles"].combine_chunks()
    (
        (left, right),
        (left_home, right_home),
        (_, right_settled),
        (left_size, right_size),
    ) = (
        np.split(column.to_numpy(), [n_left])
        for column in (
            tile["node"],
            tile["is_home"],
            tile["is_settled"],
            sets.value_lengths(),
        )
    )
    overlap = _intersection_sizes(sets, n_left)
    is_linked = 100 * overlap >= threshold_pct * (
        left_size[:, None] + right_size - overlap
    )
    is_linked &= (left_home[:, None] | right_home) & (
        right_settled | (left[:, None] < right)
    )
    if not all_links:
        is_linked[:, right_settled] &= (
            np.cumsum(is_linked[:, right_settled], axis=1) == 1
        )
    rows, columns = np.nonzero(is_linked)
    src, dst = (
        (left[rows], right[columns])
        if all_links
        else _spanning_links(left[rows], right[columns])
    )
    return pa.table({"a": src, "b": dst})
