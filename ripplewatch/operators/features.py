"""Feature engineering for the models: power features, rolling statistics and buffer statistics.

A sample's window *frame* is the trailing ``window`` samples, including itself. Its *buffer* is the
longer history that the monitor retains. Both are row-based rather than time-based.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive
from ripplewatch.functions.numeric import double, finite_or_null, safe_divide
from ripplewatch.operators.series import Series, build_sample_series
from ripplewatch.schema import SENSORS

DEFAULT_WINDOW = 5
MODEL_WINDOW = 10
BUFFER_SIZE = 20

NOMINAL_INPUT_V = 24.0
AMBIENT_C = 25.0
POWER_FLOOR_W = 1e-6

LIFE_SENSORS = ("v_out", "v_ripple_pkpk", "temp_heatsink")
LIFE_FEATURES = ("v_out_mean", "v_out_std", "v_ripple_pkpk_mean", "temp_heatsink_mean")


def rolling_feature_names(
    window: int, sensors: Sequence[str] = SENSORS
) -> tuple[str, ...]:
    suffixes = (f"mean_{window}", f"std_{window}", "roc")
    return tuple(f"{sensor}_{suffix}" for sensor in sensors for suffix in suffixes)


def feature_names(window: int = MODEL_WINDOW) -> tuple[str, ...]:
    """Return the 18 feature names used by the detector and the classifier, in their fixed order."""
    return (*SENSORS, "p_out", "temp_rise_per_watt", *rolling_feature_names(window))


def with_power(samples: DataFrame, ambient: float = AMBIENT_C) -> DataFrame:
    """Add the output power and the heatsink temperature rise above ambient per watt delivered."""
    df = derive(samples, p_out=finite_or_null("v_out * i_load"))
    temp_rise = f"temp_heatsink - {double(ambient)}"
    power = f"p_out + {double(POWER_FLOOR_W)}"
    return derive(df, temp_rise_per_watt=safe_divide(temp_rise, power))


def with_input_power_proxy(samples: DataFrame) -> DataFrame:
    """Add ``p_in``. Input current is not logged, so this is only a proxy for the input power."""
    return derive(
        samples, p_in=finite_or_null(f"v_in * v_out / {double(NOMINAL_INPUT_V)}")
    )


def with_rolling_stats(
    series: Series, window: int = DEFAULT_WINDOW, sensors: Sequence[str] = SENSORS
) -> Series:
    """Add each sensor's rolling mean, rolling sample standard deviation and first difference.

    The mean and standard deviation are null unless the frame is full and has no nulls for that sensor.
    """
    if window < 2:
        raise ValueError("a rolling window needs at least two samples")
    frame = series.trailing(window)
    stat_exprs = []
    for sensor in sensors:
        # Spark recomputes a sliding-window sum for every row, which is far slower than these lags.
        lags = (
            f"lag({sensor}, {offset}) {series.over()}"
            for offset in range(window - 1, 0, -1)
        )
        # Use aggregate(): chained additions generate a method too large for the JVM to compile.
        rolling_sum = f"aggregate(array({', '.join(lags)}, {sensor}), 0D, (_sum, _x) -> _sum + _x)"
        stat_exprs += [
            f"{rolling_sum} / {window}",
            f"stddev_samp({sensor}) {frame}",
            f"{sensor} - lag({sensor}) {series.over()}",
        ]
    names = rolling_feature_names(window, sensors)
    masked_stds = {
        std: f"nvl2({mean}, {std}, NULL)" for mean, std in zip(names[::3], names[1::3])
    }
    return series.derive(**dict(zip(names, stat_exprs))).derive(**masked_stds)


def with_features(series: Series, window: int = MODEL_WINDOW) -> Series:
    """Add the 18 features and ``is_complete``, which is true when all of them are finite."""
    features = with_rolling_stats(series, window).apply(with_power)
    # 0 * x is 0 for a finite x, and null or NaN otherwise.
    zero_if_finite = " + ".join(f"0D * {name}" for name in feature_names(window))
    return features.derive(is_complete=f"({zero_if_finite}) <=> 0D")


def build_feature_rows(series: Series, window: int = MODEL_WINDOW) -> DataFrame:
    """Add the features and return only the samples for which all of them are finite."""
    return (
        with_features(series, window).where("is_complete").to_df().drop("is_complete")
    )


def extract_features(df: DataFrame, key: str, window: int = MODEL_WINDOW) -> DataFrame:
    """Build feature rows from logged rows, with one series per ``key``."""
    return build_feature_rows(build_sample_series(df, key, overlap=window - 1), window)


def unpivot_features(
    features: DataFrame, keys: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot feature rows to long format: ``keys``, ``feature_no`` and ``value``."""
    explode_expr = (
        f"posexplode(array({', '.join(feature_cols)})) AS (feature_no, value)"
    )
    return features.selectExpr(*keys, explode_expr)


def with_buffer_features(series: Series, size: int = BUFFER_SIZE) -> Series:
    """Add ``n_buffered`` and the four remaining-useful-life features over the buffer, ignoring nulls."""
    frame = series.trailing(size)
    return series.derive(
        n_buffered=f"least(row_number() {series.over()}, {size})",
        v_out_mean=f"avg(v_out) {frame}",
        v_out_std=f"stddev_samp(v_out) {frame}",
        v_ripple_pkpk_mean=f"avg(v_ripple_pkpk) {frame}",
        temp_heatsink_mean=f"avg(temp_heatsink) {frame}",
    )
