"""Load step detection, and output resistance estimated from the voltage droop across each step."""

from pyspark.sql import DataFrame

from ripplewatch.functions.numeric import double
from ripplewatch.operators.series import Series

SIDE_SAMPLES = 10
MIN_STEP_A = 1.0


def detect_load_steps(
    series: Series, window: int = SIDE_SAMPLES, min_step: float = MIN_STEP_A
) -> DataFrame:
    """Return one row per sample at which the load current shifts by more than ``min_step``.

    Both levels must hold for ``window`` consecutive samples, which excludes spikes. A step is detected
    at its last sample using trailing windows, so the series needs an overlap of ``2 * window - 1``.
    """
    frames = {
        "before": series.trailing(window, skip=window),
        "after": series.trailing(window),
    }
    stat_exprs = {
        "n": "count(v_out + i_load)",
        "low": "min(i_load)",
        "high": "max(i_load)",
        "i": "avg(i_load)",
        "v": "avg(v_out)",
    }
    window_stats = series.derive(
        first_seq=f"lag(seq, {2 * window - 1}) {series.over()}",
        **{
            f"{name}_{suffix}": f"{sql} {frame}"
            for suffix, frame in frames.items()
            for name, sql in stat_exprs.items()
        },
    )
    is_contiguous = (
        f"first_seq + {2 * window - 1} = seq AND n_before + n_after = {2 * window}"
    )
    level_gap = "greatest(low_after - high_before, low_before - high_after)"
    return window_stats.where(
        f"{is_contiguous} AND {level_gap} > {double(min_step)}"
    ).rows.selectExpr(
        *series.keys,
        f"first_seq + {window} AS seq",
        "IF(low_after > high_before, 'up', 'down') AS direction",
        "i_before",
        "i_after",
        "v_before",
        "v_after",
        "(v_before - v_after) / (i_after - i_before) AS output_ohms",
    )
