"""Suffix array construction by grouping suffixes on their longest Lyndon prefix (Baier, CPM 2016).

A suffix's longest Lyndon prefix extends to the next smaller suffix. Suffixes are initially grouped
by first byte, and the groups are processed in descending order. By the time a group is processed
its prefix is final, and is appended to the prefixes of its members' previous smaller suffixes,
which moves those to new groups. The groups are then emitted in ascending order. Members of a group
differ only in what follows their prefix, which has already been ranked. The algorithm needs no
renaming or recursion. Each suffix causes at most one move and is emitted once, so it runs in
linear time.

The groups of a single text must be processed sequentially. To vectorize with NumPy, many texts are
processed in lockstep, with each step handling one group from every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ripplewatch.llm.ragged import concat_ranges, row_indices, run_bounds

# Up to this many keys, a comparison sort is cheaper than setting up the radix sort passes.
_FEW_KEYS = 1024
_DIGIT_BITS = 16


def stable_argsort_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return the stable argsort of pairs of integers from 0 to 2 ** 31, in linear time."""
    if len(major) <= _FEW_KEYS:
        return (major.astype(np.int64, copy=False) << 32 | minor).argsort(kind="stable")
    keys = major.astype(np.int64, copy=False) << int(minor.max()).bit_length() | minor
    # NumPy's stable sort is counting-based for 16-bit integers, so each pass is linear.
    order = keys.astype(np.uint16).argsort(kind="stable")
    for shift in range(_DIGIT_BITS, int(keys.max()).bit_length(), _DIGIT_BITS):
        order = order[(keys >> shift).astype(np.uint16)[order].argsort(kind="stable")]
    return order


class _SuffixGroups:
    """Suffix groups. Each occupies a range of the suffix array and uses its first slot as its id."""

    def __init__(self, text_no: np.ndarray, data: np.ndarray):
        n = len(data)
        self.of, self._size, self._list_start, self._list_size = np.empty(
            (4, n), np.int32
        )
        self.below = np.empty(n + 1, np.int32)
        """Maps a slot to the group whose range ends immediately before it."""
        # Members are recorded once, at group creation: n initial entries plus at most n moves.
        self._lists = np.empty(2 * n, np.int32)
        self._n_listed = 0
        order = stable_argsort_pairs(text_no, data)
        self._form(order, text_no << 8 | data[order], np.arange(n))

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes still in the given groups, in text order within each group."""
        sizes = self._list_size[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], sizes)].astype(
            np.intp
        )
        return candidates[self.of[candidates] == groups.repeat(sizes)]

    def extend(self, suffixes: np.ndarray, n_repeats: np.ndarray) -> None:
        """Move suffixes with extended prefixes to new groups at the top of their current range.

        Longer prefixes get higher slots.
        """
        old_groups = self.of[suffixes].astype(np.int64)
        order = stable_argsort_pairs(old_groups, n_repeats)
        old_groups = old_groups[order]
        bounds = run_bounds(old_groups)
        source_groups = old_groups[bounds[:-1]]
        n_moved = bounds[1:] - bounds[:-1]
        self._size[source_groups] = n_remaining = self._size[source_groups] - n_moved
        group_ends = source_groups + n_remaining
        is_non_empty = n_remaining > 0
        self.below[group_ends[is_non_empty]] = source_groups[is_non_empty]
        self._form(
            suffixes[order],
            old_groups << 32 | n_repeats[order],
            concat_ranges(group_ends, n_moved),
        )

    def _form(self, suffixes: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        """Create one group for each run of equal keys."""
        bounds = run_bounds(keys)
        groups = slots[bounds[:-1]]
        sizes = bounds[1:] - bounds[:-1]
        self.of[suffixes] = groups.repeat(sizes)
        self.below[groups + sizes] = groups
        self._size[groups] = self._list_size[groups] = sizes
        self._list_start[groups] = self._n_listed + bounds[:-1]
        self._lists[self._n_listed : self._n_listed + len(suffixes)] = suffixes
        self._n_listed += len(suffixes)


class LyndonStep(NamedTuple):
    """One finalized group per text. A *run* is a sequence of members with adjacent prefixes."""

    members: np.ndarray
    run_bounds: np.ndarray
    first_slots: np.ndarray
    """For each run, the start of its group in the suffix array."""
    next_smaller: np.ndarray
    """For each run, the suffix that follows it, or ``len(data)`` at the end of a text."""


def lyndon_groups(data: np.ndarray, bounds: np.ndarray) -> Iterator[LyndonStep]:
    """Yield groups of suffixes sharing a longest Lyndon prefix, in descending order per text."""
    sentinel = len(data)
    is_non_empty = bounds[:-1] < bounds[1:]
    text_starts = bounds[:-1][is_non_empty]
    cursors = bounds[1:][is_non_empty]
    # Unprocessed suffixes form a doubly linked list, so one pointer skips all larger suffixes.
    positions = np.arange(sentinel + 1, dtype=np.int32)
    prev_ptr, next_ptr = positions - 1, positions + 1
    prev_ptr[text_starts] = next_ptr[cursors - 1] = sentinel
    groups = _SuffixGroups(row_indices(bounds), data)
    while len(cursors):
        cursors = groups.below[cursors].astype(np.intp)
        members = groups.members(cursors)
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(prev_ptr[members[1:]], members[:-1], out=is_boundary[1:-1])
        runs = is_boundary.nonzero()[0]
        run_heads = members[runs[:-1]]
        previous_smaller = prev_ptr[run_heads].astype(np.intp)
        next_smaller = next_ptr[members[runs[1:] - 1]]
        yield LyndonStep(members, runs, groups.of[run_heads], next_smaller)

        next_ptr[previous_smaller], prev_ptr[next_smaller] = (
            next_smaller,
            previous_smaller,
        )
        has_previous = previous_smaller != sentinel
        groups.extend(
            previous_smaller[has_previous], (runs[1:] - runs[:-1])[has_previous]
        )
        is_active = cursors > text_starts
        cursors = cursors[is_active]
        text_starts = text_starts[is_active]


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text ``data[bounds[i]:bounds[i + 1]]``, at the same offsets.

    ``data`` must be smaller than 2 ** 30 bytes, and the entries are positions in ``data``. A suffix
    stops at the end of its own text and sorts before any longer suffix that it is a prefix of.
    """
    n = len(data)
    # Ranks are 1-based (slot + 1), reserving 0 for the empty suffix.
    ranks = np.zeros(n + 1, np.int32)
    for members, runs, first_slots, next_smaller in reversed(
        list(lyndon_groups(data, bounds))
    ):
        # Each member is its prefix repeated n_repeats times, then a suffix from a lower group.
        run_lengths = runs[1:] - runs[:-1]
        indices = np.arange(len(members))
        slots = first_slots.repeat(run_lengths)
        n_repeats = runs[1:].repeat(run_lengths) - indices
        order = stable_argsort_pairs(
            slots + n_repeats, ranks[next_smaller].repeat(run_lengths)
        )
        group_bounds = run_bounds(slots)
        group_starts = group_bounds[:-1].repeat(group_bounds[1:] - group_bounds[:-1])
        ranks[members[order]] = slots + (indices - group_starts) + 1
    suffixes = np.empty(n, np.intp)
    suffixes[ranks[:n] - 1] = np.arange(n)
    return suffixes
