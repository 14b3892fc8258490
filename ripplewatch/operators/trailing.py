"""NumPy implementation of the model inputs in :mod:`.features`, run inside the scoring task.

Spark recomputes a sliding window aggregate for every row, and would then serialize 22 values per
sample to Python. Here only the four sensor readings are transferred, sorted as in the series'
window. Floating-point operations follow the same order as Spark's aggregates, so both
implementations produce identical doubles.
"""

from dataclasses import dataclass

import numpy as np

from ripplewatch.operators.features import (
    AMBIENT_C,
    BUFFER_SIZE,
    LIFE_SENSORS,
    POWER_FLOOR_W,
)
from ripplewatch.schema import SENSORS

_LOOKBACK_ROWS = BUFFER_SIZE - 1


@dataclass(frozen=True)
class SampleBatch:
    """A batch of samples preceded by ``BUFFER_SIZE - 1`` lookback rows. NaN represents null."""

    row_no: np.ndarray
    """The 1-based row number within each block."""
    readings: dict[str, np.ndarray]

    def frames(self, window: int) -> np.ndarray:
        """Return the features of each sample's latest complete window frame.

        Samples whose buffer is not ready get NaN.
        """
        n_rows = len(self.row_no) - window + 1
        row_no, rolling_stats = self.row_no[-n_rows:], []
        current = {sensor: values[-n_rows:] for sensor, values in self.readings.items()}
        with np.errstate(all="ignore"):
            for values in self.readings.values():
                frame = [values[start : start + n_rows] for start in range(window)]
                rolling_stats += [
                    sum(frame) / window,
                    _welford_std(frame),
                    frame[-1] - frame[-2],
                ]
            p_out = current["v_out"] * current["i_load"]
            rise_per_watt = (current["temp_heatsink"] - AMBIENT_C) / (
                p_out + POWER_FLOOR_W
            )
        features = np.stack([*current.values(), p_out, rise_per_watt, *rolling_stats])

        row_idx = np.arange(n_rows)
        max_lag = BUFFER_SIZE - window
        is_complete = np.isfinite(features).all(axis=0) & (row_no >= window)
        last_complete_idx = np.maximum.accumulate(
            np.where(is_complete, row_idx, -BUFFER_SIZE)
        )
        is_ready = (row_no > window) & (
            row_idx - last_complete_idx <= np.minimum(max_lag, row_no - window)
        )
        frames = features.take(last_complete_idx[max_lag:], axis=1, mode="clip")
        frames[:, ~is_ready[max_lag:]] = np.nan
        return frames

    def life_features(self) -> np.ndarray:
        """Compute the four remaining-life features over each sample's buffer, ignoring NaNs."""
        row_no = self.row_no[_LOOKBACK_ROWS:]
        features = []
        in_block_masks = [row_no > lag for lag in range(_LOOKBACK_ROWS, -1, -1)]
        for sensor in LIFE_SENSORS:
            values = self.readings[sensor]
            buffer = [
                values[start : start + len(row_no)] for start in range(BUFFER_SIZE)
            ]
            valid_masks = [
                in_block & ~np.isnan(value)
                for in_block, value in zip(in_block_masks, buffer)
            ]
            total = np.zeros(len(row_no))
            with np.errstate(all="ignore"):
                for value, is_valid in zip(buffer, valid_masks):
                    np.add(total, value, out=total, where=is_valid)
                features.append(total / np.sum(valid_masks, axis=0, dtype=np.uint8))
                if sensor == "v_out":
                    features.append(_welford_std(buffer, valid_masks))
        return np.stack(features)


def _welford_std(
    frame: list[np.ndarray], valid_masks: list[np.ndarray] | None = None
) -> np.ndarray:
    """Compute the element-wise sample standard deviation across arrays with Welford's algorithm.

    The result is NaN where there are fewer than two valid values.
    """
    n, (mean, m2) = 0.0, np.zeros((2, len(frame[0])))
    for i, value in enumerate(frame):
        delta = (
            np.where(valid_masks[i], value - mean, 0.0) if valid_masks else value - mean
        )
        n += valid_masks[i] if valid_masks else 1
        delta_n = delta / np.maximum(n, 1)
        mean += delta_n
        m2 += delta * (delta - delta_n)
    return np.where(n > 1, np.sqrt(m2 / (n - 1)), np.nan)


class LookbackBuffer:
    """Retains the last rows of a task's previous batch so that windows can span batches."""

    def __init__(self):
        self._earlier = np.zeros((1 + len(SENSORS), _LOOKBACK_ROWS))

    def extended(self, batch: np.ndarray) -> SampleBatch:
        """Prepend the lookback rows to ``batch`` and retain its tail for the next call.

        ``batch`` has one column per sample: the row number, followed by each sensor's reading.
        """
        combined = np.hstack([self._earlier, batch])
        if not (
            (batch[0] == 1) | (batch[0] == combined[0, _LOOKBACK_ROWS - 1 : -1] + 1)
        ).all():
            raise RuntimeError(
                "a block's samples must reach one task, all of them and in order"
            )
        self._earlier = combined[:, -_LOOKBACK_ROWS:]
        return SampleBatch(combined[0], dict(zip(SENSORS, combined[1:])))
