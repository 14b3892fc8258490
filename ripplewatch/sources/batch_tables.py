"""Parquet tables written incrementally, one numbered batch at a time, by a stream or daily load.

Each batch writes to its own folder and reads only earlier batches. Retrying a failed batch is
therefore idempotent, which gives these sinks exactly-once semantics.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, when
from pyspark.sql.types import StructType

from ripplewatch.functions.columns import derive
from ripplewatch.operators.joins import broadcast_if_small
from ripplewatch.session import get_shuffle_partitions
from ripplewatch.sources.storage import Folder, OwnFolder

MAX_BUCKETS = 1024
MAX_PARTITIONS = 2**20
_BATCH_PREFIX = "batch-"
_SNAPSHOT_SUFFIX = "-whole"


class AppendTable:
    """An append-only table, with file size optionally limited by ``max_records_per_file``."""

    def __init__(self, folder: Folder, max_records_per_file: int | None = None):
        self.folder = folder
        self._options = (
            {"maxRecordsPerFile": max_records_per_file} if max_records_per_file else {}
        )
        self._schema: StructType | None = None
        self._created: dict[int, OwnFolder] = {}
        self._complete: set[int] = set()

    def batch_ids(self, since: int = 0, before: int | None = None) -> list[int]:
        """Return the sorted IDs of the committed batches in ``[since, before)``."""
        names = (name for name in self.folder.names() if name.startswith(_BATCH_PREFIX))
        started_ids = {int(name.removeprefix(_BATCH_PREFIX)) for name in names}
        started_ids = {
            batch_id
            for batch_id in started_ids
            if batch_id >= since and (before is None or batch_id < before)
        }
        unchecked_ids = started_ids - self._complete
        self._complete |= {
            batch_id
            for batch_id in unchecked_ids
            if (self._batch(batch_id) / "_SUCCESS").exists()
        }
        return sorted(started_ids & self._complete)

    def write(
        self, batch_id: int, df: DataFrame, partition_by: str | None = None
    ) -> None:
        if not self._batch(batch_id).exists():
            self._created[batch_id] = OwnFolder.create(self._batch(batch_id))
        self._complete.discard(batch_id)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.options(partitionOverwriteMode="static", **self._options)
        writer.parquet(self._batch(batch_id).path, "overwrite", partition_by)
        self._schema = df.drop(partition_by).schema if partition_by else df.schema

    def read(self, since: int = 0, before: int | None = None) -> DataFrame | None:
        """Read the committed batches in ``[since, before)``, or return None if there are none."""
        return self._read(
            [self._batch(batch_id) for batch_id in self.batch_ids(since, before)]
        )

    def written_by(self, batch_id: int) -> DataFrame:
        return self._read([self._batch(batch_id)])

    def expire(self, before: int) -> None:
        """Delete old batch folders created by this instance. Those from earlier runs are kept."""
        for batch_id in [batch_id for batch_id in self._created if batch_id < before]:
            self._created.pop(batch_id).remove()

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_id:010d}"

    def _read(self, folders: Sequence[Folder]) -> DataFrame | None:
        if not folders:
            return None
        reader = self.folder.spark.read
        reader = reader.schema(self._schema) if self._schema else reader
        return reader.parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )


class UpsertTable(AppendTable):
    """A table in which each batch replaces all existing rows for the keys that it contains.

    ``part`` is an integer SQL expression that depends only on the keys and partitions the table. A
    batch writes one piece (a delta or snapshot folder) per changed partition, and reads only the
    partitions it needs. Readers take each key from the latest piece that contains it. Once a
    partition has ``max_pieces`` pieces, the next batch compacts it into a snapshot, which bounds
    read amplification.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        part: str | None = None,
        max_pieces: int = 20,
    ):
        super().__init__(folder)
        self.keys = list(keys)
        self._part = f"pmod({part}, {MAX_PARTITIONS})" if part else None
        self._max_pieces = max_pieces
        self._piece_names: dict[int, list[str]] = {}

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` belong to, at most ``MAX_PARTITIONS``."""
        if not self._part:
            return {0}
        return {
            partition for (partition,) in df.selectExpr(self._part).distinct().collect()
        }

    def write(
        self,
        batch_id: int,
        df: DataFrame,
        deleted: str = "false",
        force_compact: Collection[int] = (),
    ) -> None:
        """Upsert a batch. Rows matching ``deleted`` are tombstones for their key's older rows.

        Partitions in ``force_compact`` are compacted immediately, so readers need not merge them.
        """
        versions_df = derive(df, batch_id=f"{batch_id}L", is_deleted=deleted)
        if not self.batch_ids(before=batch_id):
            versions_df.limit(0).write.parquet(
                (self.folder / "columns").path, "overwrite"
            )
        self._schema = versions_df.schema
        live_pieces = self._live_pieces(batch_id)
        to_compact = {
            *force_compact,
            *(
                partition
                for partition in live_pieces
                if len(live_pieces[partition]) >= self._max_pieces
            ),
        }
        if to_compact & live_pieces.keys():
            existing_df = self._versions(live_pieces, to_compact).where(
                "NOT is_deleted"
            )
            versions_df = get_latest_versions(
                versions_df.unionByName(existing_df), self.keys
            )
        partition_col = expr(self._part or "0")
        piece_col = concat(
            partition_col.cast("string"),
            when(partition_col.isin(*to_compact), _SNAPSHOT_SUFFIX).otherwise(""),
        )
        versions_df = versions_df.withColumn("piece", piece_col)
        self._piece_names.pop(batch_id, None)
        output_df = (
            _repartition_for_write(versions_df, self.keys)
            if self._part
            else versions_df
        )
        super().write(batch_id, output_df, "piece")
        self._free_superseded(as_of=batch_id - self._max_pieces)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame | None:
        """Read the table state prior to batch ``before``, or return None if no batch precedes it.

        ``matching`` filters the result with a semi join on the shared key columns, and
        ``partitions`` limits which partitions are read.
        """
        if not self.batch_ids(before=before):
            return None
        live_pieces = self._live_pieces(before)
        if partitions is None:
            partitions = (
                live_pieces.keys() if matching is None else self.parts_of(matching)
            )
        return _drop_tombstones(self._versions(live_pieces, partitions, matching))

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the latest batch, ``batch_id``."""
        return _drop_tombstones(
            super().written_by(batch_id).where(f"batch_id = {batch_id}")
        )

    def _live_pieces(self, before: int | None) -> dict[int, list[tuple[int, str]]]:
        """Map each partition to its (batch ID, folder name) pairs, from its last snapshot on."""
        live_pieces = {}
        for batch_id in self.batch_ids(before=before):
            if batch_id not in self._piece_names:
                names = self._batch(batch_id).names()
                self._piece_names[batch_id] = [
                    name for name in names if name.startswith("piece=")
                ]
            for name in self._piece_names[batch_id]:
                partition = int(
                    name.removeprefix("piece=").removesuffix(_SNAPSHOT_SUFFIX)
                )
                previous_pieces = (
                    []
                    if name.endswith(_SNAPSHOT_SUFFIX)
                    else live_pieces.get(partition, [])
                )
                live_pieces[partition] = [*previous_pieces, (batch_id, name)]
        return live_pieces

    def _versions(
        self,
        live_pieces: dict[int, list],
        partitions: Collection[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        piece_lists = [
            live_pieces[partition]
            for partition in partitions
            if partition in live_pieces
        ]
        folders = [
            self._batch(batch_id) / name
            for pieces in piece_lists
            for batch_id, name in pieces
        ]
        versions_df = self._read(folders or [self.folder / "columns"])
        if matching is not None:
            join_keys = [key for key in self.keys if key in matching.columns]
            versions_df = versions_df.join(
                matching.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        return (
            get_latest_versions(versions_df, self.keys)
            if len(folders) > len(piece_lists)
            else versions_df
        )

    def _free_superseded(self, as_of: int) -> None:
        """Vacuum pieces created by this instance that readers at ``as_of`` or later do not need."""
        retained_pieces = {
            piece for pieces in self._live_pieces(as_of).values() for piece in pieces
        }
        for batch_id in [
            batch_id
            for batch_id in self._created
            if batch_id < as_of and batch_id in self._piece_names
        ]:
            names = self._piece_names[batch_id]
            for name in [
                name for name in names if (batch_id, name) not in retained_pieces
            ]:
                self._created[batch_id].own(name).remove()
                names.remove(name)
            if not names:
                self._created.pop(batch_id).remove()


class MergeOnReadTable(AppendTable):
    """A table with one row per key, for batches with many inserts and few updates.

    A batch writes its inserts and updates to separate folders, and existing rows are never
    rewritten. Readers deduplicate only the updates, and exclude the inserts that they supersede.
    """

    def __init__(self, folder: Folder, keys: Sequence[str]):
        super().__init__(folder)
        self.keys = list(keys)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch. ``is_patch`` must be true for every row whose key may already exist."""
        versions_df = derive(
            df, batch_id=f"{batch_id}L", piece="IF(is_patch, 'patches', 'added')"
        )
        versions_df = versions_df.drop("is_patch")
        if not self.batch_ids(before=batch_id):
            versions_df.drop("piece").limit(0).write.parquet(
                self._columns.path, "overwrite"
            )
        super().write(batch_id, versions_df, "piece")

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame | None:
        """Read the table state prior to batch ``before``, or return None if no batch precedes it.

        ``key_filter`` selects a small subset of the rows, and must depend only on the key columns.
        """
        if not (batch_ids := self.batch_ids(before=before)):
            return None
        insert_folders, update_folders = (
            self._pieces(batch_ids, name) for name in ("added", "patches")
        )
        if key_filter:
            df = key_filter(
                self._read([self._columns, *insert_folders, *update_folders])
            )
            return (get_latest_versions(df, self.keys) if update_folders else df).drop(
                "batch_id"
            )
        df = self._read(insert_folders or [self._columns])
        if updates_df := self._read(update_folders):
            updated_keys_df = broadcast_if_small(updates_df.select(*self.keys))
            unchanged_df = df.join(updated_keys_df, self.keys, "left_anti").select(
                *df.columns
            )
            df = unchanged_df.unionByName(get_latest_versions(updates_df, self.keys))
        return df.drop("batch_id")

    @property
    def _columns(self) -> Folder:
        return self.folder / "columns"

    def _pieces(self, batch_ids: Sequence[int], name: str) -> list[Folder]:
        folders = (self._batch(batch_id) / f"piece={name}" for batch_id in batch_ids)
        return [folder for folder in folders if folder.exists()]


def hash_bucket_expr(folder: Folder, *keys: str) -> str:
    """Return a SQL expression that assigns each row to a hash bucket by its keys.

    The bucket count is fixed when ``folder`` is first used, to the session's shuffle partition
    count capped at ``MAX_BUCKETS``.
    """
    bucket_count_folder = folder / "n_buckets"
    if not bucket_count_folder.names():
        bucket_count_folder.mark(
            str(min(get_shuffle_partitions(folder.spark), MAX_BUCKETS))
        )
    return f"pmod(xxhash64({', '.join(keys)}), {int(bucket_count_folder.names()[0])})"


def get_latest_versions(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows with the highest ``batch_id``. Rows per key must be bounded."""
    with_max_batch_df = derive(
        versions_df, _newest=f"max(batch_id) OVER (PARTITION BY {', '.join(keys)})"
    )
    return with_max_batch_df.where("batch_id = _newest").drop("_newest")


def union_with_stored(df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
    """Union ``df`` with the result of a table's ``read``, which is None before the first write."""
    return df if stored_df is None else df.unionByName(stored_df)


def _repartition_for_write(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``piece``, so that each task does not write a small file to every folder.

    Rebalancing needs adaptive query execution, which Spark disables for stateful streams.
    """
    if (
        versions_df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower()
        == "true"
    ):
        return versions_df.hint("rebalance", "piece")
    return versions_df.repartitionByRange("piece", *keys)


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    return versions_df.where("NOT is_deleted").drop("batch_id", "is_deleted")
