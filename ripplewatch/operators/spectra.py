"""Power spectra of sensor readings, estimated by averaging periodograms over sliding frames.

Frames are never materialized as rows. Each block of a series streams through Python as a single
column, frames are a strided view over it, and only sums per series and band are returned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.cuts import OVERLAP_COLUMN
from ripplewatch.operators.series import Series

SAMPLE_RATE_HZ = 100
_VALUES_PER_BATCH = 2**18


@dataclass(frozen=True)
class Spectrum:
    """Band power estimator using ``frame``-sample frames and bands that are ``band_hz`` wide."""

    frame: int = 50
    band_hz: int = 10
    rate_hz: int = SAMPLE_RATE_HZ

    def __post_init__(self):
        if self.frame < 2 or min(self.band_hz, self.rate_hz) < 1:
            raise ValueError(
                "a frame needs two samples, and band and rate must be positive"
            )

    @property
    def _band_of_line(self) -> np.ndarray:
        """The band index of each positive-frequency FFT bin."""
        bins = np.arange(1, self.frame // 2 + 1)
        return (bins * self.rate_hz - 1) // (self.frame * self.band_hz)

    def powers(self, frames: np.ndarray) -> np.ndarray:
        """Return the power of each frame in each band. A frame's powers sum to its variance."""
        # An offset only affects the DC bin; this one makes constant frames exactly zero.
        coeffs = np.fft.rfft(frames - frames[:, :1])[:, 1:]
        power = (coeffs.real**2 + coeffs.imag**2) * (2 / self.frame**2)
        if self.frame % 2 == 0:
            # The Nyquist bin has no negative-frequency counterpart.
            power[:, -1] /= 2
        bands = self._band_of_line
        return np.column_stack(
            [power[:, bands == i].sum(axis=1) for i in range(bands[-1] + 1)]
        )

    def of(self, series: Series, value: str) -> DataFrame:
        """Return ``n_frames``, mean ``band_power`` and ``power_share`` per series and band.

        Bands are labeled by their upper edge, ``band_to_hz``. Any ``frame`` samples with
        consecutive ``seq`` and a non-null ``value`` form a frame. Gaps are never filled, and a
        series with no complete frame produces no rows. Requires an overlap of ``frame - 1`` rows.
        """
        keys, lookback = list(series.keys), self.frame - 1
        if series.overlap < lookback:
            raise ValueError(
                f"a frame needs an overlap of {lookback} rows, not {series.overlap}"
            )
        band_cols = [f"band_{i}" for i in range(self._band_of_line[-1] + 1)]
        sum_cols = ["n_frames", *band_cols]

        def sum_band_powers(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = np.zeros(lookback)
            chunk_size = max(1, _VALUES_PER_BATCH // self.frame)
            for batch in batches:
                for chunk in (
                    batch[i : i + chunk_size] for i in range(0, len(batch), chunk_size)
                ):
                    values = np.concatenate(
                        [values[-lookback:], chunk["_value"].to_numpy()]
                    )
                    end_mask = chunk["_ends_frame"].to_numpy(zero_copy_only=False)
                    powers = self.powers(
                        sliding_window_view(values, self.frame)[end_mask]
                    )
                    frames = pa.table(
                        [np.ones(len(powers), np.int64), *powers.T], sum_cols
                    )
                    yield from _summed(
                        chunk.select(keys).filter(end_mask), frames
                    ).to_batches()

        first_seq = f"lag(seq, {lookback}) {series.over()}"
        flagged_df = derive(
            derive(series.rows, _value=f"double({value})").where("_value IS NOT NULL"),
            _ends_frame=f"NOT {OVERLAP_COLUMN} AND try_subtract(seq, {first_seq}) <=> {lookback}",
        )
        key_fields = (
            f"{name} {dtype}" for name, dtype in flagged_df.select(keys).dtypes
        )
        schema = ", ".join(
            [*key_fields, "n_frames long", *(f"{name} double" for name in band_cols)]
        )
        return (
            flagged_df.sortWithinPartitions(*series.block_keys, "seq")
            .select(*keys, "_value", "_ends_frame")
            .mapInArrow(sum_band_powers, schema)
            .groupBy(*keys)
            .agg(*aliased_columns(**{name: f"sum({name})" for name in sum_cols}))
            .selectExpr(
                "*", f"posexplode(array({', '.join(band_cols)})) AS (band_no, power)"
            )
            .selectExpr(
                *keys,
                f"(band_no + 1) * {self.band_hz} AS band_to_hz",
                "n_frames",
                "power / n_frames AS band_power",
                f"try_divide(power, {' + '.join(band_cols)}) AS power_share",
            )
        )


def _summed(keys: pa.RecordBatch, values: pa.Table) -> pa.Table:
    names = keys.column_names + values.column_names
    groups = pa.table(keys.columns + values.columns, names).group_by(
        keys.column_names, False
    )
    return groups.aggregate(
        [(name, "sum") for name in values.column_names]
    ).rename_columns(names)
