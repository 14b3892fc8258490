"""A trie of the splitters that range-partition sorted paths into shards, and per-shard traversal.

The paths through a node are contiguous in sort order, so only a node on a splitter's path (a
*skeleton* node) can span multiple shards. Each shard fully aggregates all of its other nodes and
emits partial aggregates for skeleton nodes, which can be summed across shards.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

TURN_BYTES = 16
"""Digest size. A path concatenates the digest of its start node and the digests of its turns."""


class Segment(NamedTuple):
    """A conversation, or one chunk of a very long one, starting at a node of the given depth."""

    path: bytes
    conv_id: int
    depth: int
    n_words: list[int]
    is_last: bool
    """Whether this is the conversation's final segment."""
    below: list[int] | None
    """If truncated, the child, leaf and saved token counts to add to the segment's last node."""


class Splitter(NamedTuple):
    """A shard's inclusive lower bound. The id allows splitting between identical conversations."""

    path: bytes
    conv_id: int


def common_prefix_length(path: bytes, other: bytes) -> int:
    """Return the number of nodes in the common prefix of two paths."""
    n_bytes = min(len(path), len(other))
    diff_bits = int.from_bytes(path[:n_bytes]) ^ int.from_bytes(other[:n_bytes])
    return (8 * n_bytes - diff_bits.bit_length()) // (8 * TURN_BYTES)


@dataclass(slots=True)
class Node:
    """A trie node's statistics, aggregated within one shard."""

    depth: int
    ends_here: bool
    """Whether this shard holds the node's last path. Once-per-node counts go to that shard."""
    node_no: int | None = None
    """The skeleton node id, or None outside the skeleton. Likewise for ``parent_no``."""
    parent_no: int | None = None
    turn_key: bytes | None = None
    n_words: int = 0
    is_cut_off: bool = False
    conv_id: int = sys.maxsize
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list["Node"] = field(default_factory=list)
    """Completed children, buffered until this node's ``conv_id`` is final."""

    def add(
        self, conv_id: int, n_convs: int, n_children=0, n_leaves=0, saved_tokens=0
    ) -> None:
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens


class Skeleton:
    """Splitters in ascending order, each with the ids of the trie nodes along its path."""

    def __init__(self, splitters: Sequence[tuple[bytes, int]]):
        self._splitters = [Splitter(*splitter) for splitter in splitters]
        # Empty paths act as sentinels before the first shard and after the last.
        self._paths = [b""]
        self._numbers = [np.zeros(0, np.int32)]
        n_nodes = 0
        for path, _ in [*self._splitters, Splitter(b"", 0)]:
            prefix_len = common_prefix_length(self._paths[-1], path)
            new_ids = np.arange(
                n_nodes, n_nodes + len(path) // TURN_BYTES - prefix_len, dtype=np.int32
            )
            self._paths.append(path)
            self._numbers.append(
                np.concatenate([self._numbers[-1][:prefix_len], new_ids])
            )
            n_nodes += len(new_ids)

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self._splitters, (path, conv_id))

    def walk(self, shard: int, segments: Iterable[Segment]) -> Iterator[Node]:
        """Yield the nodes of a shard's sorted segments. The stack holds only the current path."""
        stack, prev_path = [], b""
        for path, conv_id, depth, n_words, is_last, subtree_stats in segments:
            yield from _close_nodes(stack, common_prefix_length(prev_path, path))
            lower_prefix_len, upper_prefix_len = (
                common_prefix_length(bound, path)
                for bound in self._paths[shard : shard + 2]
            )
            for i in range(len(stack), len(n_words) + 1):
                node = Node(depth + i, ends_here=i >= upper_prefix_len)
                if i < max(lower_prefix_len, upper_prefix_len):
                    node.node_no = int(
                        self._numbers[shard + (i >= lower_prefix_len)][i]
                    )
                if stack:
                    node.turn_key = path[i * TURN_BYTES : (i + 1) * TURN_BYTES]
                    node.n_words, node.parent_no = n_words[i - 1], stack[-1].node_no
                stack.append(node)
            last_node, prev_path = stack[-1], path
            last_node.add(conv_id, 1, *subtree_stats or ())
            last_node.is_cut_off = subtree_stats is not None
            if is_last:
                last_node.ends.append(conv_id)
        yield from _close_nodes(stack, 0)


def _close_nodes(stack: list[Node], target_size: int) -> Iterator[Node]:
    """Pop and finalize nodes down to ``target_size``, rolling their totals up to their parents."""
    while len(stack) > target_size:
        node = stack.pop()
        node.n_leaves += node.ends_here and not (node.n_children or node.is_cut_off)
        node.saved_tokens += (node.n_convs - node.ends_here) * node.n_words
        while node.waiting:
            child = node.waiting.pop()
            child.parent_conv_id = node.conv_id
            yield child
        if stack:
            subtree_stats = (node.ends_here, node.n_leaves, node.saved_tokens)
            stack[-1].add(node.conv_id, node.n_convs, *subtree_stats)
        if stack and node.parent_no is None:
            stack[-1].waiting.append(node)
        else:
            yield node
