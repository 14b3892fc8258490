"""Dictionary-encoded batches of tokenized text, so that each distinct word is processed once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ripplewatch.llm.ragged import lengths_to_bounds, row_sums, unpack

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), bounds
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace: space, tab, line feed, VT, form feed and carriage return."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        bounds = lengths_to_bounds(is_word)[tokens.offsets.to_numpy()]
        return cls.of(tokens.values.filter(is_word), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one count or flag per vocabulary entry, over each text's words."""
        return row_sums(word_values[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word in every text. Hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + n_windows]
    return windows


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all strings as one flat array, along with the string offsets."""
    text = unpack(strings)[0].tobytes().decode()
    codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    return codepoints, lengths_to_bounds(pc.utf8_length(strings).to_numpy())


def character_mask(
    codepoints: np.ndarray, predicate: Callable[[str], bool]
) -> np.ndarray:
    """Return a mask of code points matching ``predicate``, called once per distinct character."""
    lookup = np.bincount(codepoints) > 0
    distinct_codepoints = np.flatnonzero(lookup)
    lookup[distinct_codepoints] = [
        predicate(chr(codepoint)) for codepoint in distinct_codepoints
    ]
    return lookup[codepoints]
