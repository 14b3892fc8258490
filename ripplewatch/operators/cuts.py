"""Range-partition long series into blocks so that no task has to process a whole series.

A window partition runs in a single task, and the data is skewed: one device may send a third of
all rows. Block boundaries are chosen from a small random sample of the key and order columns. They
only affect how work is distributed: any set of boundaries gives the same results.
"""

import json
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit, sort_array

from ripplewatch.session import get_shuffle_partitions

BLOCK_COLUMN = "_block"
OVERLAP_COLUMN = "_borrowed"

MIN_BLOCK_ROWS_SETTING = "spark.ripplewatch.minBlockRows"
MIN_BLOCK_ROWS = 2048
BLOCKS_PER_TASK = 4
MAX_BLOCKS = 65_536
SAMPLES_PER_BLOCK = 200

# The default formats would drop microseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_JSON_OPTIONS = f"map('timestampNTZFormat', '{_TIMESTAMP_FORMAT}', 'timestampFormat', '{_TIMESTAMP_FORMAT}XXX')"


def compute_max_block_rows(
    df: DataFrame, n_rows: int, min_rows: int = MIN_BLOCK_ROWS
) -> int:
    """Return the row limit for one key's block: a fraction of the average rows per task."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(min_rows)))
    n_blocks = min(BLOCKS_PER_TASK * get_shuffle_partitions(spark), MAX_BLOCKS)
    return max(min_rows, math.ceil(n_rows / n_blocks))


@dataclass(frozen=True)
class Cuts:
    """Block start boundaries, limited to about ``MAX_BLOCKS`` regardless of data size.

    Each boundary is a row's key and order values, serialized as JSON to support any column type.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_rows: int = sys.maxsize
    """The table's row count, or an upper bound if it was not counted."""
    starts: tuple[str, ...] = ()
    borrow_from: tuple[str, ...] = ()
    """For each block, the start of the preceding overlap that its window frames need."""
    key_hashes: frozenset[int] = frozenset()
    has_flood: bool = False
    """Whether rows with identical key and order values would fill a block on their own."""
    is_listed: bool = True
    """False if the blocks were split on a different ordering, so ``starts`` does not list them."""

    @classmethod
    def choose(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        overlap: int,
        min_block_rows: int,
    ) -> "Cuts":
        """Choose boundaries for every series that exceeds the block size.

        A block's overlap begins ``overlap`` sampled rows before its start. The samples are distinct
        rows of the input, so that range is guaranteed to contain at least ``overlap`` rows.
        """
        keys, order = tuple(keys), tuple(order)
        n_rows = df.count()
        block_size = compute_max_block_rows(df, n_rows, min_block_rows)
        if n_rows <= block_size:
            return cls(keys, order, n_rows)

        samples_per_block = min(SAMPLES_PER_BLOCK, block_size)
        key_list = ", ".join(keys)
        order_list = ", ".join(order)
        window = f"OVER (PARTITION BY {key_list} ORDER BY {order_list})"
        # Lagging past a series' first sampled row gives nulls, which sort before every row.
        lag_exprs = ", ".join(
            f"lag({name}, {overlap}) {window} AS {name}" for name in order
        )
        boundaries = (
            df.select(*keys, *order)
            .sample(samples_per_block / block_size, seed=0)
            .repartition(*keys)
            .groupBy(*keys, *order)
            .agg(expr("count(*) AS _hits"))
            .selectExpr(
                f"to_json(struct({key_list}, {order_list}), {_JSON_OPTIONS}) AS start",
                f"to_json(struct({key_list}, {lag_exprs}), {_JSON_OPTIONS}) AS borrow_from",
                f"xxhash64({key_list}) AS key_hash",
                "_hits AS hits",
                f"sum(_hits) {window} AS hits_so_far",
            )
            .where(
                f"hits_so_far DIV {samples_per_block} > (hits_so_far - hits) DIV {samples_per_block}"
            )
            .collect()
        )
        return cls(
            keys,
            order,
            n_rows,
            starts=tuple(row.start for row in boundaries),
            borrow_from=tuple(row.borrow_from for row in boundaries) if overlap else (),
            key_hashes=frozenset(row.key_hash for row in boundaries),
            has_flood=any(row.hits >= samples_per_block for row in boundaries),
        )

    @property
    def is_cut(self) -> str:
        """SQL predicate matching all rows of split series. Allows pushdown on one integer key."""
        ids = {json.loads(start).get(self.keys[0]) for start in self.starts}
        if len(self.keys) == 1 and all(type(value) is int for value in ids):
            return (
                f"{self.keys[0]} IN ({', '.join(f'{value}L' for value in sorted(ids))})"
            )
        hashes = ", ".join(f"{key_hash}L" for key_hash in sorted(self.key_hashes))
        return f"xxhash64({', '.join(self.keys)}) IN ({hashes})"

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row a block ID, and replicate it to every later block that overlaps it."""
        if not self.starts:
            return df.selectExpr(
                "*", f"0 AS {BLOCK_COLUMN}", f"false AS {OVERLAP_COLUMN}"
            )
        boundary_type = df.select(*self.keys, *self.order).schema.simpleString()

        def to_sorted_array(boundaries: Sequence[str]) -> Column:
            return sort_array(
                from_json(lit(f"[{','.join(boundaries)}]"), f"array<{boundary_type}>")
            )

        df = df.withColumn("_starts", to_sorted_array(self.starts))
        primary_block = self._count_reached("_starts")
        if not self.borrow_from:
            return df.selectExpr(
                "* EXCEPT (_starts)",
                f"IF({self.is_cut}, {primary_block}, 0) AS {BLOCK_COLUMN}",
                f"false AS {OVERLAP_COLUMN}",
            )
        block_ids = f"sequence({primary_block}, {self._count_reached('_borrow_from')})"
        # posexplode_outer stops Spark from repeating the binary search to filter out empty arrays.
        return (
            df.withColumn("_borrow_from", to_sorted_array(self.borrow_from))
            .selectExpr(
                "* EXCEPT (_starts, _borrow_from)",
                f"IF({self.is_cut}, {block_ids}, array(0)) AS _blocks",
            )
            .selectExpr("*", f"posexplode_outer(_blocks) AS (_copy_no, {BLOCK_COLUMN})")
            .selectExpr(
                "* EXCEPT (_blocks, _copy_no)", f"_copy_no > 0 AS {OVERLAP_COLUMN}"
            )
        )

    def _count_reached(self, boundaries_col: str) -> str:
        """Build SQL that counts the sorted boundaries at or before a row, using binary search."""
        strides = [
            str(1 << bit) for bit in reversed(range(len(self.starts).bit_length()))
        ]
        sort_key = f"struct({', '.join(self.keys + self.order)})"
        return (
            f"aggregate(array({', '.join(strides)}), 0,"
            f" (_n, _stride) -> IF(get({boundaries_col}, _n + _stride - 1) <= {sort_key}, _n + _stride, _n))"
        )
