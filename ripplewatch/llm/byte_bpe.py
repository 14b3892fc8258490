"""Byte-level BPE implemented as SQL queries that DuckDB runs inside each Spark task.

Each word starts as one row per byte. A recursive query joins the rows to the merge table and merges
each word's lowest-ranked pair, leftmost first, until no mergeable pair remains. Decoding is an
ordered aggregation over the vocabulary. No shuffle is needed, and each worker caches the words it
has encoded.
"""

import base64
import heapq
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from ripplewatch.llm.ragged import (
    TOKEN_ID_DTYPE,
    lengths_to_bounds,
    pack,
    row_indices,
    slices,
    unpack,
)
from ripplewatch.llm.tasks import (
    apply_in_chunks,
    cache_per_worker,
    make_struct_array,
    text_or_empty,
)
from ripplewatch.llm.token_cache import TokenCache, concat_word_ids
from ripplewatch.llm.words import Words, is_white_space

# Pre-tokenization regex used to build the rank files. Each match is a word, merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query rewrites a word once per merge, so its cost is quadratic in word length.
MAX_QUERY_WORD_BYTES = 512
_QUERY_CELLS = 2_000_000
_QUERY_TOKENS = 100_000

# Two tokens can merge if their concatenated bytes form a token. Its id is also the merge rank.
CREATE_TABLES = """
CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS hex_bytes FROM ranks;
CREATE TABLE merges AS
SELECT head.token::INT AS left_token, tail.token::INT AS right_token, whole.token::INT AS merged
FROM (SELECT *, unnest(range(2, length(hex_bytes), 2)) AS cut FROM vocabulary) whole
JOIN vocabulary head ON head.hex_bytes = whole.hex_bytes[:cut]
JOIN vocabulary tail ON tail.hex_bytes = whole.hex_bytes[cut + 1:]
"""

# `choice` packs the rank and the left symbol's start and stop into one integer for a cheap min().
# A merge drops the left symbol and assigns its start and the merged token to the right symbol.
MERGE_TO_FIXPOINT = """
WITH RECURSIVE symbols(word, start, stop, token, next_token, is_final) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH choices AS (
            SELECT word, min((merged::BIGINT << 32) + (start << 16) + stop) AS choice
            FROM symbols JOIN merges ON left_token = token AND right_token = next_token
            WHERE NOT is_final
            GROUP BY word
        ), pairs AS (
            SELECT word, (choice >> 32)::INT AS merged,
                   ((choice >> 16) & 65535)::INT AS pair_start, (choice & 65535)::INT AS seam
            FROM choices
        )
        SELECT word, if(start = seam, pair_start, start), stop, if(start = seam, merged, token),
               if(stop = pair_start, merged, next_token), merged IS NULL
        FROM symbols LEFT JOIN pairs USING (word)
        WHERE NOT is_final AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM symbols WHERE is_final ORDER BY word, start
"""

DECODE_IN_ORDER = """
SELECT text_no, unhex(string_agg(hex_bytes, '' ORDER BY position))
FROM positions JOIN vocabulary USING (token)
GROUP BY text_no
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks some single bytes"
        )
    return ranks


def _split_at_whitespace(texts: pa.Array, whitespace_suffixes: np.ndarray) -> Words:
    """Split texts where ASCII whitespace follows non-whitespace. No word crosses this boundary."""
    data, bounds = unpack(texts)
    space_idx = np.flatnonzero(is_white_space(data[2:])) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx] = ~whitespace_suffixes[
        data[space_idx - 2], data[space_idx - 1]
    ]
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary)
    return Words.of(
        pack(data, split_points, pa.string()), np.searchsorted(split_points, bounds)
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in regex.findall(r"\s", "".join(map(chr, range(0x3001)))):
        *prefix, last = space.encode()
        table[prefix[-1] if prefix else slice(None), last] = True
    return table


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges in the same order as the SQL query, using a heap for O(n log n)."""
    stops = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and stops[start] < len(word):
            mid = stops[start]
            if (rank := ranks.get(word[start : stops[mid]])) is not None:
                heapq.heappush(heap, (rank, start, mid, stops[mid]))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, mid, stop = heapq.heappop(heap)
        if stops[start] == mid and stops[mid] == stop:
            stops[start], stops[mid], prev_starts[stop] = stop, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]


class _Codec:
    """Per-worker BPE codec backed by in-memory DuckDB merge and vocabulary tables."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._ends_space = _build_whitespace_suffix_table()
        self._cache = TokenCache(self._ids_of_stretches)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._token_bytes = pa.array(list(ranks), pa.binary())
        self._token_ids = np.fromiter(ranks.values(), TOKEN_ID_DTYPE)
        ranks_table = pa.table({"token": self._token_ids, "bytes": self._token_bytes})
        self._database.register("ranks", ranks_table).execute(CREATE_TABLES)

    def _query(self, sql: str, view_name: str, columns: dict) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        result = self._database.sql(sql).to_arrow_table()
        self._database.unregister(view_name)
        return result

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.ids_of_texts(_split_at_whitespace(texts, self._ends_space))

    def _ids_of_stretches(self, segments: pa.Array) -> pa.Array:
        matches = list(
            map(self._pattern.findall, segments.to_numpy(zero_copy_only=False))
        )
        flat_matches = pa.array(list(chain.from_iterable(matches)), pa.binary())
        words = Words.of(flat_matches, lengths_to_bounds(list(map(len, matches))))
        return concat_word_ids(self._ids_of_words(words.vocabulary), words)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode in-vocabulary words as single tokens and apply BPE merges to the rest."""
        vocab_idx = pc.index_in(words, self._token_bytes).fill_null(-1).to_numpy()
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        known_idx = np.flatnonzero(vocab_idx >= 0)
        short_idx = np.flatnonzero((vocab_idx < 0) & (lengths <= MAX_QUERY_WORD_BYTES))
        long_idx = np.flatnonzero((vocab_idx < 0) & (lengths > MAX_QUERY_WORD_BYTES))

        parts = [
            pack(self._token_ids[vocab_idx[known_idx]], np.arange(len(known_idx) + 1))
        ]
        for batch in slices(lengths[short_idx] ** 2, _QUERY_CELLS):
            parts.append(self._merge(words.take(short_idx[batch])))
        merged = (
            _merge_long_word(word, self._ranks)
            for word in words.take(long_idx).to_pylist()
        )
        parts.append(
            pa.array(
                [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in merged], pa.binary()
            )
        )
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([known_idx, short_idx, long_idx]))
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        data, bounds = unpack(words)
        word_idx = row_indices(bounds).astype(np.int32)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[bounds[1:] - 1] = -1
        starts = (np.arange(len(data)) - bounds[word_idx]).astype(np.int32)
        symbols = {
            "word": word_idx,
            "start": starts,
            "token": tokens,
            "next_token": next_tokens,
        }
        merged = self._query(MERGE_TO_FIXPOINT, "word_bytes", symbols)
        counts = np.bincount(merged["word"].to_numpy(), minlength=len(words))
        return pack(
            merged["token"].to_numpy().astype(TOKEN_ID_DTYPE), lengths_to_bounds(counts)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens, bounds = unpack(ids, TOKEN_ID_DTYPE)
        text_indices = row_indices(bounds).astype(np.int32)
        fragments = [[] for _ in range(len(ids))]
        for start in range(0, len(tokens), _QUERY_TOKENS):
            batch = slice(start, start + _QUERY_TOKENS)
            order = np.arange(len(tokens[batch]), dtype=np.int32)
            positions = {
                "text_no": text_indices[batch],
                "position": order,
                "token": tokens[batch],
            }
            decoded = self._query(DECODE_IN_ORDER, "positions", positions)
            for text_idx, fragment in zip(*decoded.to_pydict().values(), strict=True):
                fragments[text_idx].append(fragment)
        return pa.array([b"".join(parts) for parts in fragments], pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return make_struct_array(ids=ids, decoded=self.decode(ids))


class ByteBpe:
    """Column functions for BPE encoding and decoding with a rank file, without special tokens.

    Rows are processed independently and never truncated. Null is treated as empty and has no ids.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        self._codec = cache_per_worker(spark, _Codec, read_ranks(ranks_path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids."""
        codec = self._codec
        return apply_in_chunks(
            lambda texts: codec().encode(texts), "binary", text_or_empty(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes, skipping out-of-vocabulary ids."""
        codec = self._codec
        return apply_in_chunks(
            lambda batch: codec().decode(batch), "binary", coalesce(ids, lit(b""))
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python stage, returning a struct of ``ids`` and ``decoded``."""
        codec = self._codec
        schema = "ids binary, decoded binary"
        return apply_in_chunks(
            lambda texts: codec().round_trip(texts), schema, text_or_empty(text)
        )
