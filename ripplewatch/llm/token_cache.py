"""A bounded per-worker cache from words to token IDs that avoids most tokenizer calls."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ripplewatch.llm.ragged import pack, unpack
from ripplewatch.llm.words import Words, hash_strings

CACHE_WORDS = 2**20
_BYTES_PER_ENTRY = 24


def concat_word_ids(vocab_token_ids: pa.Array, words: Words) -> pa.Array:
    """Build each text's packed token IDs from the token IDs of each word in the vocabulary."""
    values, bounds = unpack(vocab_token_ids.take(words.codes))
    return pack(values, bounds[words.bounds])


class _BinaryBuffer:
    """Fixed-capacity storage for binary values that Arrow can read without copying."""

    def __init__(self, capacity: int):
        self._data = np.empty(capacity * _BYTES_PER_ENTRY, np.uint8)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self.length = 0

    def has_room_for(self, values: pa.Array) -> bool:
        end = int(self._offsets[self.length]) + values.nbytes
        return self.length + len(values) < len(self._offsets) and end <= len(self._data)

    def extend(self, values: pa.Array) -> None:
        data, bounds = unpack(values)
        start = self._offsets[self.length]
        self._data[start : start + len(data)] = data
        self._offsets[self.length : self.length + len(bounds)] = start + bounds
        self.length += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.length, buffers).take(indices)


class TokenCache:
    """Caches ``encode``, which maps an array of words to an array of their packed token IDs.

    The cache is direct-mapped: each word hashes to one slot, and the stored word is compared to
    detect collisions. The cache is cleared when it fills up.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = CACHE_WORDS
    ):
        self._encode = encode
        self._words = _BinaryBuffer(capacity)
        self._ids = _BinaryBuffer(capacity)
        self._entry_in_slot = np.full(4 * capacity, -1, np.int32)

    def ids_of_texts(self, words: Words) -> pa.Array:
        vocabulary = words.vocabulary.view(pa.binary())
        slots = (hash_strings(vocabulary) % len(self._entry_in_slot)).astype(np.intp)
        entries = self._entry_in_slot[slots]
        is_hit = entries >= 0
        cached_words = self._words.take(entries[is_hit])
        is_hit[is_hit] = pc.equal(cached_words, vocabulary.filter(is_hit))
        ids = [self._ids.take(entries[is_hit])]
        if not is_hit.all():
            uncached_words = words.vocabulary.filter(~is_hit)
            ids.insert(0, self._encode(uncached_words))
            self._remember(uncached_words, ids[0], slots[~is_hit])
        return concat_word_ids(interleave_by_kind(is_hit, pa.concat_arrays(ids)), words)

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        if self._words.has_room_for(words) and self._ids.has_room_for(ids):
            self._entry_in_slot[slots] = self._words.length + np.arange(len(words))
            self._words.extend(words)
            self._ids.extend(ids)
        else:
            self._entry_in_slot[:] = -1
            self._words.length = self._ids.length = 0


def interleave_by_kind(kinds: np.ndarray, grouped_values: pa.Array) -> pa.Array:
    """Restore the original row order of values that are grouped by ascending ``kinds``."""
    inverse_order = np.empty(len(kinds), np.intp)
    inverse_order[np.argsort(kinds, kind="stable")] = np.arange(len(kinds))
    return grouped_values.take(inverse_order)
