"""Maximum likelihood estimation of a two-parameter Weibull lifetime distribution."""

import math

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.models.base import ModelError
from ripplewatch.sources.storage import materialize

TOLERANCE = 1e-11
MAX_STEPS = 200


def fit_weibull(lifetimes_df: DataFrame, column: str = "lifetime") -> DataFrame:
    """Return one row with the fitted shape, scale, B10 life (10% failed) and median life.

    Lifetimes must be positive and are treated as uncensored. The estimates are null unless there
    are at least two distinct lifetimes.
    """
    counts_df = lifetimes_df.groupBy(column).agg(*aliased_columns(n="count(*)"))
    log_ages_df = materialize(counts_df.selectExpr(f"ln({column}) AS log_age", "n"))
    max_log_age, mean_log_age, n_distinct = log_ages_df.selectExpr(
        "max(log_age)", "sum(n * log_age) / sum(n)", "count(*)"
    ).first()

    shape, scale = "double(NULL)", "double(NULL)"
    if n_distinct > 1:
        # Normalize by the maximum age so that raising to the shape parameter cannot overflow.
        log_ages_df = derive(log_ages_df, log_age=f"log_age - {double(max_log_age)}")
        shape = double(_solve_shape(log_ages_df, mean_log_age - max_log_age))
        scale = f"exp({double(max_log_age)} + ln(sum(n * exp({shape} * log_age)) / sum(n)) / {shape})"
    estimates = aliased_columns(
        n_lives="coalesce(sum(n), 0)", weibull_shape=shape, weibull_scale=scale
    )
    return derive(
        log_ages_df.agg(*estimates),
        b10_life="weibull_scale * pow(-ln(0.9D), 1 / weibull_shape)",
        median_life="weibull_scale * pow(ln(2), 1 / weibull_shape)",
    )


def _solve_shape(log_ages_df: DataFrame, mean_log_age: float) -> float:
    """Solve the likelihood equation for the shape with Newton's method, one aggregation per step.

    The equation is monotonically increasing in the shape, so each step also narrows a bracket
    around the root. A step that would leave the bracket falls back to bisection.
    """
    shape = low = -1 / mean_log_age
    high = math.inf
    for _ in range(MAX_STEPS):
        weight = f"n * exp({double(shape)} * log_age)"
        first_moment, second_moment = log_ages_df.selectExpr(
            *(
                f"sum({weight} * pow(log_age, {power})) / sum({weight})"
                for power in (1, 2)
            )
        ).first()
        residual = first_moment - 1 / shape - mean_log_age
        step = residual / (second_moment - first_moment**2 + 1 / shape**2)
        if abs(step) <= TOLERANCE * shape:
            return shape - step
        low, high = (shape, high) if residual < 0 else (low, shape)
        shape = shape - step if low < shape - step < high else (low + high) / 2
    raise ModelError("the Weibull shape did not converge")
