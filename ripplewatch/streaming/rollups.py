"""Sinks that incrementally aggregate deduplicated samples, no matter how late they arrive."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.moments import merge_moments, moments, std_from_moments
from ripplewatch.models.regressor import Regressor
from ripplewatch.operators.charts import with_chart_columns
from ripplewatch.operators.deliveries import clean_readings, deduplicate
from ripplewatch.operators.features import LIFE_SENSORS
from ripplewatch.operators.lifecycle import BURST_SIZE
from ripplewatch.operators.ordering import get_latest_rows
from ripplewatch.schema import SENSORS
from ripplewatch.sources.batch_tables import (
    MAX_BUCKETS,
    UpsertTable,
    hash_bucket_expr,
    union_with_stored,
)
from ripplewatch.sources.storage import Folder, cached
from ripplewatch.sources.tables import DELIVERY_KEYS
from ripplewatch.streaming.runner import Sink


class SampleDeduplicator:
    """Deduplicates samples across batches using a bitmap per series, with one bit per sample.

    Streaming ``dropDuplicates`` would keep a state row per sample indefinitely, and within a batch
    would keep an arbitrary delivery rather than the first.
    """

    def __init__(self, folder: Folder, key: str, first_by: str | None = None):
        # Each partition holds about a day of samples for every series in one hash bucket.
        partition_expr = (
            f"shiftright(word_no, 17) * {MAX_BUCKETS} + {hash_bucket_expr(folder, key)}"
        )
        self._words = UpsertTable(folder, [key, "word_no"], partition_expr)
        self._key, self._first_by = key, first_by

    @contextmanager
    def first_arrivals(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the batch's unseen samples, and mark them as seen on successful exit."""
        keys = self._words.keys
        indexed_df = derive(
            batch_df, word_no="shiftright(seq, 6)", bit="shiftleft(1L, int(seq & 63))"
        )
        samples_df = clean_readings(
            deduplicate(indexed_df, [self._key, "seq"], self._first_by)
        )
        if (
            stored_df := self._words.read(before=batch_id, matching=indexed_df)
        ) is None:
            with_seen_df = derive(samples_df, seen="0L")
        else:
            with_seen_df = samples_df.join(stored_df, keys, "left")
        with cached(with_seen_df.where("coalesce(seen, 0L) & bit = 0")) as unseen_df:
            yield unseen_df.select(*batch_df.columns)
            bitmap_df = unseen_df.groupBy(*keys).agg(
                *aliased_columns(seen="bit_or(bit | coalesce(seen, 0L))")
            )
            self._words.write(batch_id, bitmap_df)


class SensorWindowSink(Sink):
    """Maintains one-second event-time aggregates per device, updated as late samples arrive."""

    table = "telemetry"
    columns = (*DELIVERY_KEYS, "sampled_at", *SENSORS)
    _MEANS = {
        "mean_v_out": "v_out",
        "mean_i_load": "i_load",
        "mean_ripple": "v_ripple_pkpk",
    }

    def __init__(self, folder: Folder):
        self.folder = folder
        self._seen = SampleDeduplicator(
            folder / "seen", "device_id", first_by="ingest_id"
        )
        hour_partition = "unix_date(to_date(window_start)) * 24 + hour(window_start)"
        self.windows = UpsertTable(
            folder / "windows", ["device_id", "window_start"], hour_partition
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        additive_aggs = {
            "n_samples": "count(*)",
            "n_overtemp": "count_if(is_overtemp)",
            **{f"sum_{sensor}": f"sum({sensor})" for sensor in self._MEANS.values()},
            **{f"n_{sensor}": f"count({sensor})" for sensor in self._MEANS.values()},
        }
        # Avoid date_trunc, which converts through the session time zone and its DST gaps.
        window_start = "sampled_at - make_dt_interval(0, 0, 0, extract(SECOND FROM sampled_at) % 1)"
        with self._seen.first_arrivals(batch_df, batch_id) as samples_df:
            df = with_chart_columns(samples_df.where("sampled_at IS NOT NULL"))
            df, keys = derive(df, window_start=window_start), self.windows.keys
            delta_df = df.groupBy(*keys).agg(
                *aliased_columns(**additive_aggs, max_temp="max(temp_heatsink)")
            )
            partials_df = union_with_stored(
                delta_df, self.windows.read(before=batch_id, matching=df)
            )
            merge_aggs = aliased_columns(
                **{name: f"sum({name})" for name in additive_aggs},
                max_temp="max(max_temp)",
            )
            self.windows.write(batch_id, partials_df.groupBy(*keys).agg(*merge_aggs))

    def result(self) -> DataFrame:
        means = (
            f"try_divide(sum_{sensor}, n_{sensor}) AS {name}"
            for name, sensor in self._MEANS.items()
        )
        return self.windows.read().selectExpr(
            *self.windows.keys, "n_samples", *means, "max_temp", "n_overtemp"
        )


class LifeEstimateSink(Sink):
    """Estimates remaining useful life for each running life test from its latest complete burst."""

    table = "life_samples"
    columns = ("life_id", "cycle_id", "seq", *LIFE_SENSORS)
    _FEATURES = {
        "v_out_std": std_from_moments("v_out", sample=True),
        **{f"{sensor}_mean": f"{sensor}.mean" for sensor in LIFE_SENSORS},
    }

    def __init__(self, folder: Folder, regressor: Regressor):
        self.folder = folder
        self._regressor = regressor
        self._seen = SampleDeduplicator(folder / "seen", "life_id")
        bucket_expr = hash_bucket_expr(folder, "life_id")
        partition_expr = f"shiftright(cycle_id, 10) * {MAX_BUCKETS} + {bucket_expr}"
        self._cycles = UpsertTable(
            folder / "cycles", ["life_id", "cycle_id"], partition_expr
        )
        self.estimates = UpsertTable(folder / "estimates", ["life_id"], bucket_expr)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._seen.first_arrivals(batch_df, batch_id) as samples_df:
            self._cycles.write(batch_id, self._updated_cycles(samples_df, batch_id))
        self.estimates.write(batch_id, self._updated_estimates(batch_id))

    def _updated_cycles(self, samples_df: DataFrame, batch_id: int) -> DataFrame:
        """Return cycles with new samples. ``completed_in`` is the batch that completed each one."""
        keys = self._cycles.keys
        sensor_aggs = {name: moments(name) for name in LIFE_SENSORS}
        aggs = aliased_columns(
            n_samples="count(*)", completed_in="bigint(NULL)", **sensor_aggs
        )
        stored_df = self._cycles.read(before=batch_id, matching=samples_df)
        partials_df = union_with_stored(samples_df.groupBy(*keys).agg(*aggs), stored_df)

        sensor_aggs = {name: merge_moments(name) for name in LIFE_SENSORS}
        merge_aggs = aliased_columns(
            n_samples="sum(n_samples)", completed_in="min(completed_in)", **sensor_aggs
        )
        has_features = " AND ".join(
            f"{sql} IS NOT NULL" for sql in self._FEATURES.values()
        )
        batch_id_if_complete = (
            f"IF(n_samples >= {BURST_SIZE} AND {has_features}, {batch_id}, NULL)"
        )
        cycles_df = partials_df.groupBy(*keys).agg(*merge_aggs)
        return derive(
            cycles_df, completed_in=f"coalesce(completed_in, {batch_id_if_complete})"
        )

    def _updated_estimates(self, batch_id: int) -> DataFrame:
        """Return the estimates affected by this batch.

        A complete cycle stays complete, so only cycles updated in this batch can change an estimate.
        """
        changed_df = self._cycles.written_by(batch_id).where("completed_in IS NOT NULL")
        features_df = changed_df.select(
            "life_id", "cycle_id", "completed_in", *aliased_columns(**self._FEATURES)
        )
        n_newly_complete = f"count_if(completed_in = {batch_id})"
        latest_df = get_latest_rows(
            features_df, ["life_id"], "cycle_id", n_complete_cycles=n_newly_complete
        )
        predictions_df = self._regressor.transform(latest_df).selectExpr(
            "life_id",
            "cycle_id",
            "n_complete_cycles",
            "rul_prediction",
            f"{batch_id}L AS as_of",
        )
        merge_aggs = aliased_columns(
            cycle_id="max(cycle_id)",
            n_complete_cycles="sum(n_complete_cycles)",
            rul_prediction="max_by(rul_prediction, (cycle_id, as_of))",
            as_of="max(as_of)",
        )
        stored_df = self.estimates.read(before=batch_id, matching=changed_df)
        return (
            union_with_stored(predictions_df, stored_df)
            .groupBy("life_id")
            .agg(*merge_aggs)
        )

    def result(self) -> DataFrame:
        return self.estimates.read().drop("as_of")
