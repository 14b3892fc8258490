"""Pack tokenized documents into training sequences with shortest-pack-first histogram packing.

The packing plan uses only the length histogram (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021), so its cost depends on the sequence length rather than the corpus
size. Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from ripplewatch.llm.ragged import TOKEN_ID_DTYPE
from ripplewatch.llm.tasks import materialize_narrow
from ripplewatch.operators.joins import lookup_join
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.storage import materialize

SEQUENCE_LENGTH = 4096


class Pattern(NamedTuple):
    """A layout of (length, repeats) runs shared by ``n_packs`` sequences of ``filled`` tokens."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    n_packs: int

    def extended(self, length: int, repeats: int, n_packs: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.filled + length * repeats, tuple(runs.items()), n_packs)


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths, longest first, to the shortest pack, opening a new pack if they do not fit."""
    patterns: list[Pattern] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_placed = min(count, shortest.n_packs)
            heapq.heappush(patterns, shortest.extended(length, 1, n_placed))
            if n_placed < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_placed)
                )
            count -= n_placed
        # No existing pack can fit this length, so fill each new pack before opening the next.
        n_full, remainder = divmod(count, capacity // length)
        for repeats, n_packs in ((capacity // length, n_full), (remainder, 1)):
            if repeats and n_packs:
                heapq.heappush(
                    patterns, Pattern(0, (), 0).extended(length, repeats, n_packs)
                )
    return sorted(patterns, reverse=True)


def _iter_pattern_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield each pattern run's length, rank range, repeats, first sequence id and token offset."""
    ranks_used, first_sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = ranks_used[length]
            ranks_used[length] += repeats * pattern.n_packs
            yield length, first_rank, ranks_used[
                length
            ], repeats, first_sequence_id, offset
            offset += length * repeats
        first_sequence_id += pattern.n_packs


def split_into_pieces(
    tokenized: DataFrame, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split each row's binary-encoded ``ids`` into pieces of ``max_length`` and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``. Rows without token ids
    are dropped.
    """
    token_bytes = TOKEN_ID_DTYPE.itemsize
    starts_expr = f"sequence(0L, doc_tokens - 1, {max_length})"
    return (
        tokenized.selectExpr(
            "doc_id", "ids", f"octet_length(ids) DIV {token_bytes} AS doc_tokens"
        )
        .selectExpr("*", f"explode(IF(doc_tokens > 0, {starts_expr}, NULL)) AS start")
        .selectExpr(
            "doc_id",
            "start",
            f"least(doc_tokens - start, {max_length}) AS length",
            f"substring(ids, int({token_bytes} * start + 1), {token_bytes * max_length}) AS ids",
            "doc_tokens",
        )
    )


def pack_pieces(pieces: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Lengths must be from 1 to ``max_length``. Sequences are numbered from 0 and filled contiguously.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; other columns are preserved.
    Duplicate rows are packed separately, and pieces of equal length are assigned slots in input
    partition order. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    # Numbering pieces within each partition gives exact ranks without a shuffle, even when lengths
    # are skewed. Materialize the numbers so that task retries cannot change them.
    numbered = materialize(
        pieces.select(struct("*").alias("piece"), col("length").cast("long"))
        .sortWithinPartitions("length")
        .withColumns(
            {"part": spark_partition_id(), "number": monotonically_increasing_id()}
        ),
        compression="zstd",
    )
    preceding = (
        Window.partitionBy("length")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_counts = materialize_narrow(
        numbered.groupBy("length", "part")
        .agg(F.count("*").alias("n"), F.min("number").alias("first_number"))
        .withColumn(
            "shift", coalesce(F.sum("n").over(preceding), lit(0)) - col("first_number")
        )
    )
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(partition_counts.groupBy(valid_length).agg(F.sum("n")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {max_length}"
        )

    slots = create_local_dataframe(
        spark,
        _iter_pattern_slots(plan_packs(histogram, max_length)),
        "length long, first_rank long, stop_rank long, repeats long, first_id long, at long",
    )
    rank_offsets = partition_counts.select("length", "part", "shift")
    ranked = lookup_join(numbered, rank_offsets, ["length", "part"], ["number"])
    ranked = ranked.selectExpr("piece", "length", "number + shift AS rank")
    assigned = lookup_join(ranked, slots, ["length"], ["rank"])
    piece = (
        col("piece")
        .withField("sequence_id", expr("first_id + (rank - first_rank) DIV repeats"))
        .withField("offset", expr("at + (rank - first_rank) % repeats * length"))
    )
    assigned = assigned.where("rank >= first_rank AND rank < stop_rank")
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_pieces: DataFrame, max_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    ``n_tokens`` excludes padding. ``doc_ids``, ``starts`` and ``lengths`` have one entry per piece,
    in offset order. ``ids`` is padded to ``max_length`` unless ``n_tokens`` is a power of two, in
    which case the sequence can be batched at its own length.
    """
    padding = np.array([pad_id], TOKEN_ID_DTYPE).tobytes().hex()
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    return (
        packed_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.start AS starts",
            "pieces.length AS lengths",
            f"""rpad(
                aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids)),
                {TOKEN_ID_DTYPE.itemsize} * IF(bit_count(n_tokens) = 1, int(n_tokens), {max_length}),
                X'{padding}'
            ) AS ids""",
        )
    )
