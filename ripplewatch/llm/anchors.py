"""Split texts into overlapping pieces so that identical windows share an anchor.

A *window* is a fixed-length substring of one text. Its *anchor* is the minimum hash over its
substrings of a shorter length (a minimizer: Roberts et al., Bioinformatics 2004), so it depends
only on the window's bytes. Adjacent windows usually share an anchor and are grouped into a *piece*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ripplewatch.llm.ragged import run_bounds
from ripplewatch.llm.words import GOLDEN_GAMMA, mix64

# Scan in slices so the working arrays fit in the CPU cache regardless of text length.
SLICE_WINDOWS = 2**15
# Only periodic text keeps the same anchor for this many windows. Such runs are split anyway.
LONG_RUN_WINDOWS = 1024
_POSITION_MASK = np.uint64(2**24 - 1)
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


class Pieces(NamedTuple):
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray
    """Whether the anchor occurs at multiple positions within the piece."""


def split_at_anchors(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> Pieces:
    """Split the texts into pieces that cover every window exactly once, in ``data`` order."""
    n_windows = max(len(data) - window + 1, 0)
    text_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    slices = list(_find_anchor_changes(data, window, anchor))
    if not slices:
        return Pieces(*np.empty((3, 0), np.int64), np.empty(0, bool))
    changes, hashes = map(np.concatenate, zip(*slices))

    # All windows between two consecutive starts share the same anchor hash and position.
    starts = np.unique(
        np.concatenate([changes, bounds[:-1], text_ends]).clip(max=n_windows - 1)
    )
    stops = np.append(starts[1:], n_windows)
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < text_ends[text_idx]
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    text_idx = text_idx[in_bounds]
    hashes = hashes[np.searchsorted(changes, starts, "right") - 1]

    runs = np.union1d(run_bounds(hashes), run_bounds(text_idx))
    offset_in_run = starts - starts[runs[:-1]].repeat(np.diff(runs))
    runs = np.union1d(runs, run_bounds(offset_in_run // LONG_RUN_WINDOWS))
    first_idx, last_idx = runs[:-1], runs[1:] - 1
    lengths = stops[last_idx] - starts[first_idx] + window - 1
    return Pieces(
        starts[first_idx],
        lengths,
        hashes[first_idx].view(np.int64),
        last_idx > first_idx,
    )


def _find_anchor_changes(data: np.ndarray, window: int, anchor: int) -> Iterator[tuple]:
    """Yield, per slice, the window offsets where the anchor position changes and the new hashes."""
    for start in range(0, len(data) - window + 1, SLICE_WINDOWS):
        hashes = _substring_hashes(
            data[start : start + SLICE_WINDOWS + window - 1], anchor
        )
        # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
        keys = hashes & ~_POSITION_MASK
        keys |= np.arange(len(hashes), dtype=np.uint64)
        for stride in _doubling_strides(window - anchor + 1):
            keys = np.minimum(keys[:-stride], keys[stride:])
        changes = run_bounds(keys)[:-1]
        yield start + changes, hashes[(keys[changes] & _POSITION_MASK).astype(np.intp)]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = _BYTE_HASHES.take(data)
    for stride in _doubling_strides(length):
        combined = hashes[:-stride] * np.uint64(pow(int(GOLDEN_GAMMA), stride, 2**64))
        combined += hashes[stride:]
        hashes = combined
    return hashes


def _doubling_strides(width: int) -> Iterator[int]:
    """Yield the strides at which to combine spans to grow them from 1 to ``width`` by doubling."""
    covered = 1
    while covered < width:
        yield (stride := min(covered, width - covered))
        covered += stride
