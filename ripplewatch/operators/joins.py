"""Skew-tolerant joins and cogroups, using broadcasting and key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.cuts import compute_max_block_rows
from ripplewatch.sources.storage import materialize

SHARD_COLUMN = "_shard"
_SALT_COLUMN = "_salt"

BROADCAST_BYTES_SETTING = "spark.ripplewatch.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 16 * 2**20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has few rows per join key.

    Broadcasts the table if its estimated size is small enough, and otherwise uses :func:`salted_join`.
    """
    if _fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, spread_by, how)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, so its joins avoid a shuffle."""
    return broadcast(table) if _fits_broadcast(table) else table


def _fits_broadcast(table: DataFrame) -> bool:
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES))
    )
    row_bytes = sum(
        _estimate_value_bytes(table[field.name], field.dataType)
        for field in table.schema
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a Spark row: an 8-byte slot plus any variable-length data."""
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return slot_bytes + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return slot_bytes


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` of any size, salting skewed keys to split them across tasks.

    The salt is a hash of the ``spread_by`` columns, so they must vary within a key. To reuse
    precomputed row counts per key, pass the ``keys`` and their ``count`` as ``loads``.
    """
    keys = list(keys)
    if loads is None:
        loads = materialize(rows.groupBy(*keys).count())
    n_rows, max_key_rows = (
        x or 0 for x in loads.agg(F.sum("count"), F.max("count")).first()
    )
    rows_per_salt = compute_max_block_rows(rows, n_rows)
    if max_key_rows <= rows_per_salt:
        return rows.join(table, keys, how)
    # Safe to broadcast: each skewed key exceeds one block, so there are fewer than MAX_BLOCKS of them.
    skewed_keys = broadcast(
        _compute_salt_counts(loads.select(*keys, "count"), rows_per_salt, _SALT_COLUMN)
    )
    rows = _assign_salt(rows.join(skewed_keys, keys, "left"), spread_by, _SALT_COLUMN)
    table = _explode_salts(table.join(skewed_keys, keys, "left"), _SALT_COLUMN)
    return rows.join(table, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on both sides.

    Each side of a skewed key is salted by hashing its rows. Every pair of left and right salts is
    a *tile* that can be joined in a separate task.
    """
    keys, rows_per_salt = list(keys), compute_max_block_rows(left, n_rows=0)
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    salt_cols = {"_left_part": "is_left", "_right_part": "NOT is_left"}
    n_salts = (
        f"greatest(ceil(count_if({predicate}) / {rows_per_salt}), 1)"
        for predicate in salt_cols.values()
    )
    salt_counts = tagged_keys.groupBy(*keys).agg(
        *aliased_columns(**dict(zip(salt_cols, n_salts)))
    )
    skewed_keys = materialize(salt_counts.where("_left_part * _right_part > 1"))
    if skewed_keys.isEmpty():
        return left.join(right, keys)

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        rows_with_salt_counts = lookup_join(
            rows, skewed_keys, keys, rows.columns, "left"
        )
        return _explode_salts(
            _assign_salt(rows_with_salt_counts, rows.columns, salt_col), other_salt_col
        )

    joined = salt_and_replicate(left, *salt_cols).join(
        salt_and_replicate(right, *reversed(salt_cols)), [*keys, *salt_cols]
    )
    return joined.drop(*salt_cols)


def cogroup_in_shards(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    shard_rows: int,
) -> PandasCogroupedOps:
    """Cogroup shards of about ``shard_rows`` rows with all ``table`` rows for the same key.

    The result is ready for ``applyInArrow``. ``table`` must have a bounded number of rows per key.
    """
    skewed_keys = materialize(
        _compute_salt_counts(rows.groupBy(*keys).count(), shard_rows, SHARD_COLUMN)
    )
    rows = _assign_salt(
        lookup_join(rows, skewed_keys, keys, spread_by, "left"), spread_by, SHARD_COLUMN
    )
    table = _explode_salts(table.join(skewed_keys, list(keys), "left"), SHARD_COLUMN)
    return rows.groupBy(*keys, SHARD_COLUMN).cogroup(table.groupBy(*keys, SHARD_COLUMN))


def _compute_salt_counts(
    loads: DataFrame, rows_per_salt: int, salt_col: str
) -> DataFrame:
    """Return the skewed keys, with the number of salts each one needs in ``salt_col``."""
    skewed_keys = loads.where(f"count > {rows_per_salt}")
    return skewed_keys.selectExpr(
        "* EXCEPT (count)", f"ceil(count / {rows_per_salt}) AS {salt_col}"
    )


def _assign_salt(rows: DataFrame, spread_by: Sequence[str], salt_col: str) -> DataFrame:
    """Replace the salt count in ``salt_col`` with each row's salt, hashed from ``spread_by``."""
    return derive(
        rows,
        **{
            salt_col: f"pmod(xxhash64({', '.join(spread_by)}), coalesce({salt_col}, 1))"
        },
    )


def _explode_salts(table: DataFrame, salt_col: str) -> DataFrame:
    """Replicate each row once per salt, replacing the salt count in ``salt_col`` with the salt."""
    salts = f"sequence(0L, coalesce({salt_col}, 1) - 1)"
    return table.selectExpr(f"* EXCEPT ({salt_col})", f"explode({salts}) AS {salt_col}")
