"""Converter heat balance: power loss versus heat dissipated to air and stored in the heatsink."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.operators.electrical import SAMPLE_PERIOD_S

SENSOR_LIMIT_C = 1000.0
SENSOR_RESOLUTION_C = 0.01
# Device registry values are nominal, so a healthy unit may deviate by this much.
DESIGN_TOLERANCE_W = 2.0
STANDARD_ERRORS = 3.0


def compute_heat_budgets(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean heat flows in watts per key, from samples with losses and thermal design values.

    The difference between consecutive temperatures is mostly noise, so the heating rate is fitted
    by least squares, with one slope per key and a separate intercept per run. A run is a group of
    samples with the same offset between ``seq`` and the elapsed sample periods. Keys with too few
    samples to estimate the noise are dropped.
    """
    period = double(SAMPLE_PERIOD_S)
    valid_samples = samples.where(
        "total_loss IS NOT NULL AND elapsed_s IS NOT NULL"
        f" AND abs(temp_heatsink) < {SENSOR_LIMIT_C}"
    )
    run_aggs = aliased_columns(
        n="count(*)",
        loss="sum(total_loss)",
        shed="sum((temp_heatsink - t_ambient) / r_thermal)",
        sxx="regr_sxx(temp_heatsink, elapsed_s)",
        sxy="regr_sxy(temp_heatsink, elapsed_s)",
        syy="regr_syy(temp_heatsink, elapsed_s)",
    )
    samples_with_run = derive(valid_samples, run=f"seq - rint(elapsed_s / {period})")
    grouped_by_run = samples_with_run.groupBy(*keys, "c_thermal", "run")
    pooled_aggs = aliased_columns(
        n_samples="sum(n)",
        loss_w="sum(loss) / sum(n)",
        shed_w="sum(shed) / sum(n)",
        freedom="sum(n - 1) - 1",
        **{name: f"sum({name})" for name in ("sxx", "sxy", "syy")},
    )
    regression_stats = (
        grouped_by_run.agg(*run_aggs)
        .groupBy(*keys, "c_thermal")
        .agg(*pooled_aggs)
        .where("freedom > 0 AND sxx > 0")
    )
    residual_variance = (
        f"greatest((syy - sxy * sxy / sxx) / freedom, {double(SENSOR_RESOLUTION_C**2)})"
    )
    return regression_stats.selectExpr(
        *keys,
        "n_samples",
        "loss_w",
        "shed_w",
        "c_thermal * sxy / sxx AS stored_w",
        "shed_w + stored_w - loss_w AS unexplained_w",
        f"c_thermal * sqrt({residual_variance} / sxx) AS uncertainty_w",
        f"unexplained_w > {DESIGN_TOLERANCE_W} + {STANDARD_ERRORS} * uncertainty_w"
        " AS is_overheating",
    )
