"""Incremental daily loads of raw telemetry.

Each load looks up the stored samples adjacent to its own and writes only new or changed rows.
The lookup scans files from earlier loads, but does not shuffle or rewrite their other rows.
"""

import datetime
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.deliveries import SAMPLE_KEYS, clean_readings
from ripplewatch.operators.features import MODEL_WINDOW, feature_names, with_features
from ripplewatch.operators.joins import broadcast_if_small
from ripplewatch.operators.series import build_sample_series
from ripplewatch.schema import SENSORS, TABLE_SCHEMAS, get_table_schema, validate_schema
from ripplewatch.session import run_concurrently
from ripplewatch.sources.batch_tables import (
    AppendTable,
    MergeOnReadTable,
    union_with_stored,
)
from ripplewatch.sources.storage import Folder, materialize, scratch_tables
from ripplewatch.sources.tables import DELIVERY_KEYS
from ripplewatch.streaming.runner import MIN_BLOCK_ROWS

log = logging.getLogger(__name__)

# Stored samples are looked up in chunks of 64 consecutive ``seq`` values per device.
_CHUNK_EXPR = "shiftright(seq, 6)"
_CHUNK_KEYS = ["device_id", "chunk"]


class LedgerEntry(NamedTuple):
    """The day, row count and ``ingest_id`` range of one committed load."""

    day: datetime.date
    n_rows: int
    first_id: int
    last_id: int


class SampleStore:
    """A table with one row per sample, plus an index of sample counts per chunk."""

    def __init__(self, folder: Folder):
        self.rows = MergeOnReadTable(folder / "samples", SAMPLE_KEYS)
        self._index = AppendTable(folder / "chunks")
        if (folder / "loads").names() and not self._index.folder.exists():
            raise ValueError(
                f"{folder.path} has an older layout; load into a new folder"
            )

    def write(self, load_no: int, df: DataFrame) -> None:
        """Write a load. Patch rows may update existing samples, so the index doesn't count them."""
        self.rows.write(load_no, derive(df, _is_added="NOT is_patch"))
        grouped = derive(self.rows.written_by(load_no), chunk=_CHUNK_EXPR).groupBy(
            *_CHUNK_KEYS
        )
        self._index.write(
            load_no, grouped.agg(*aliased_columns(n_samples="count_if(_is_added)"))
        )

    def read(self, before: int) -> DataFrame:
        return self.rows.read(before).drop("_is_added")

    def around(
        self, deliveries_df: DataFrame, load_no: int, margin: int = 0
    ) -> DataFrame | None:
        """Return stored rows in the deliveries' chunks, plus at least ``margin`` rows each side."""
        if (index_df := self._index.read(before=load_no)) is None:
            return None
        touched_df = derive(deliveries_df, chunk=_CHUNK_EXPR).select(*_CHUNK_KEYS)
        chunks_df = broadcast_if_small(
            materialize(_find_neighboring_chunks(touched_df, index_df, margin))
        )

        def filter_to_chunks(df: DataFrame) -> DataFrame:
            return (
                derive(df, chunk=_CHUNK_EXPR)
                .join(chunks_df, _CHUNK_KEYS, "left_semi")
                .drop("chunk")
            )

        return self.rows.read(load_no, filter_to_chunks).drop("_is_added")


def _find_neighboring_chunks(
    touched_df: DataFrame, index_df: DataFrame, margin: int
) -> DataFrame:
    """Return stored chunks that are in ``touched_df`` or under ``margin`` samples away from one."""
    agg_columns = aliased_columns(
        is_touched="bool_or(n_samples IS NULL)", n_samples="sum(n_samples)"
    )
    chunks_df = index_df.unionByName(touched_df, allowMissingColumns=True)
    chunks_df = chunks_df.groupBy(*_CHUNK_KEYS).agg(*agg_columns)
    conditions = ["is_touched"]
    for order in ("ASC", "DESC") if margin else ():
        over_clause = f"OVER (PARTITION BY device_id ORDER BY chunk {order})"
        cumsum_col = f"passed_{order}"
        distance_expr = f"{cumsum_col} - n_samples - max(IF(is_touched, {cumsum_col}, NULL)) {over_clause}"
        chunks_df = derive(
            chunks_df, **{cumsum_col: f"coalesce(sum(n_samples) {over_clause}, 0)"}
        )
        chunks_df = derive(chunks_df, **{f"between_{order}": distance_expr})
        conditions.append(f"between_{order} < {margin}")
    return chunks_df.where(
        f"n_samples IS NOT NULL AND ({' OR '.join(conditions)})"
    ).select(*_CHUNK_KEYS)


class DailyLoader(ABC):
    """Loads each delivery exactly once, including late arrivals for days already loaded.

    A load is committed by writing its marker to the ledger as the final step. An uncommitted load
    is invisible to readers and is overwritten by the next load.
    """

    columns: Sequence[str]

    def __init__(self, folder: Folder):
        self.folder = folder
        self._ledger = folder / "loads"
        self._loaded_ids = AppendTable(folder / "loaded_ids")
        self._samples = SampleStore(folder)

    @property
    def loads(self) -> list[LedgerEntry]:
        entries = (name.split("_") for name in self._ledger.names())
        return [
            LedgerEntry(datetime.date.fromisoformat(day), *map(int, stats))
            for _, day, *stats in entries
        ]

    @property
    def loaded_days(self) -> list[datetime.date]:
        return sorted({load.day for load in self.loads})

    def load_day(self, day: datetime.date, deliveries_df: DataFrame) -> None:
        """Load one day's deliveries, skipping any that are already loaded."""
        validate_schema(
            deliveries_df.schema, get_table_schema("telemetry", self.columns), str(day)
        )
        loads = self.loads
        same_day_load_nos = [
            load_no for load_no, load in enumerate(loads) if load.day == day
        ]
        new_df = self._not_in(
            same_day_load_nos, deliveries_df.selectExpr(*self.columns)
        )
        load = LedgerEntry(
            day,
            *new_df.selectExpr("count(*)", "min(ingest_id)", "max(ingest_id)").first(),
        )
        if load.n_rows:
            with scratch_tables(self.folder.spark):
                run_concurrently(
                    self.folder.spark,
                    lambda: self._merge(new_df, len(loads)),
                    lambda: self._loaded_ids.write(
                        len(loads), new_df.select("ingest_id")
                    ),
                )
            self._ledger.mark("_".join([f"{len(loads):06d}", *map(str, load)]))
            log.info("loaded %d rows of %s into %s", load.n_rows, day, self.folder.path)

    def _not_in(self, load_nos: Sequence[int], df: DataFrame) -> DataFrame:
        if not load_nos:
            return df
        loaded_ids_df = reduce(
            DataFrame.union, map(self._loaded_ids.written_by, load_nos)
        )
        return df.join(loaded_ids_df, "ingest_id", "left_anti")

    def _pending(self, telemetry_df: DataFrame) -> DataFrame:
        """Return the rows that have not been loaded yet.

        The anti-join covers only loads whose ID range overlaps the source's, so a source that
        purges loaded rows is not joined against the full history.
        """
        if not (loads := self.loads):
            return telemetry_df
        min_id, max_id = telemetry_df.selectExpr(
            "min(ingest_id)", "max(ingest_id)"
        ).first()
        overlapping_loads = {
            load_no: load
            for load_no, load in enumerate(loads)
            if min_id is not None and load.first_id <= max_id and min_id <= load.last_id
        }
        if not overlapping_loads:
            return telemetry_df
        _, _, first_ids, last_ids = zip(*overlapping_loads.values(), strict=True)
        in_range = telemetry_df.ingest_id.between(min(first_ids), max(last_ids))
        unseen_df = self._not_in(list(overlapping_loads), telemetry_df.where(in_range))
        return telemetry_df.where(~in_range).unionByName(unseen_df)

    def catch_up(
        self, telemetry_df: DataFrame, last_day: str | None = None
    ) -> DataFrame:
        """Load all pending rows by ``received_at`` date, oldest first, through ``last_day``."""
        spark = self.folder.spark
        pending_df = derive(self._pending(telemetry_df), day="to_date(received_at)")
        if last_day:
            pending_df = pending_df.where(
                pending_df.day <= datetime.date.fromisoformat(last_day)
            )
        # Stage the rows partitioned by day in one pass, so each load scans only its own partition.
        temp_dir = Folder.scratch(spark, "days")
        staging_dir = temp_dir / "days"
        pending_df.write.partitionBy("day").parquet(staging_dir.path)
        for name in staging_dir.names():
            if name.startswith("day="):
                deliveries_df = spark.read.schema(telemetry_df.schema).parquet(
                    (staging_dir / name).path
                )
                self.load_day(
                    datetime.date.fromisoformat(name.removeprefix("day=")),
                    deliveries_df,
                )
        temp_dir.remove()
        if not self.loads:
            # There is nothing to load yet, so create an empty table.
            self._merge(telemetry_df.selectExpr(*self.columns).limit(0), load_no=0)
            return self._read(before=1)
        return self.result()

    def result(self) -> DataFrame | None:
        """Return the table as of the last committed load, or None if there are no loads."""
        n_loads = len(self.loads)
        return self._read(before=n_loads) if n_loads else None

    @abstractmethod
    def _merge(self, deliveries_df: DataFrame, load_no: int) -> None:
        """Write the changes for one load, reading only from earlier loads."""

    @abstractmethod
    def _read(self, before: int) -> DataFrame:
        """Return a snapshot of the table prior to load number ``before``."""


class SampleLoader(DailyLoader):
    """Cleans and deduplicates samples, keeping the first delivery and stats on its duplicates."""

    columns = tuple(TABLE_SCHEMAS["telemetry"].names)

    def _merge(self, deliveries_df: DataFrame, load_no: int) -> None:
        """Merge new and stored rows in a single aggregation, so days can be loaded in any order."""
        new_df = derive(
            clean_readings(deliveries_df),
            n_deliveries="1L",
            last_received_at="received_at",
            has_conflict="false",
            is_new="true",
        )
        stored_df = self._samples.around(deliveries_df, load_no)
        combined_df = union_with_stored(
            new_df, stored_df and derive(stored_df, is_new="false")
        )
        value_columns = ", ".join(
            name for name in self.columns if name not in SAMPLE_KEYS
        )
        # Wrap the readings in a struct to make the comparison null-safe.
        readings_expr = f"struct({', '.join(SENSORS)})"
        audit_exprs = {
            "n_deliveries": "sum(n_deliveries)",
            "last_received_at": "max(last_received_at)",
            "has_conflict": f"bool_or(has_conflict) OR min({readings_expr}) != max({readings_expr})",
            "is_patch": "NOT bool_and(is_new)",
        }
        agg_columns = aliased_columns(
            kept=f"min_by(struct({value_columns}), ingest_id)",
            is_new="max(is_new)",
            **audit_exprs,
        )
        changed_df = combined_df.groupBy(*SAMPLE_KEYS).agg(*agg_columns).where("is_new")
        self._samples.write(
            load_no, changed_df.select(*SAMPLE_KEYS, "kept.*", *audit_exprs)
        )

    def _read(self, before: int) -> DataFrame:
        return self._samples.read(before)


class FeatureLoader(DailyLoader):
    """Updates the feature table incrementally, recomputing only the windows a load affects."""

    columns = (*DELIVERY_KEYS, "received_at", *SENSORS)

    def __init__(self, folder: Folder, window: int = MODEL_WINDOW):
        super().__init__(folder)
        self._window = window

    def _merge(self, deliveries_df: DataFrame, load_no: int) -> None:
        """Upsert the features of every window that contains a sample from this load.

        An incomplete window acts as a tombstone for its previous row. The stored samples that are
        read have gaps, but no affected window is long enough to span one.
        """
        margin = self._window - 1
        stored_df = self._samples.around(deliveries_df, load_no, margin)
        stored_df = stored_df and derive(
            materialize(stored_df.select(*self.columns)), is_new="false"
        )
        combined_df = union_with_stored(derive(deliveries_df, is_new="true"), stored_df)
        series = build_sample_series(combined_df, "device_id", margin, MIN_BLOCK_ROWS)
        over_clause = series.trailing(self._window)
        windowed_series = series.derive(
            is_affected=f"max(is_new) {over_clause}",
            ready_on=f"to_date(max(received_at) {over_clause})",
        )
        affected_df = (
            with_features(windowed_series, self._window).where("is_affected").rows
        )
        is_patch_expr = "NOT is_new"
        if loads := self.loads:
            # A delivery can only supersede a stored sample if a higher ID was loaded before it.
            is_patch_expr += f" OR ingest_id <= {max(load.last_id for load in loads)}L"
        columns = (
            *DELIVERY_KEYS,
            "received_at",
            "ready_on",
            *feature_names(self._window),
        )
        self._samples.write(
            load_no,
            affected_df.selectExpr(
                *columns, "is_complete", f"{is_patch_expr} AS is_patch"
            ),
        )

    def _read(self, before: int) -> DataFrame:
        complete_df = self._samples.read(before).where("is_complete")
        return complete_df.select(
            *SAMPLE_KEYS, "ready_on", *feature_names(self._window)
        )
