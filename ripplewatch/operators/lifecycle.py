"""Run-to-failure data: lives, their cycles, and the remaining useful life (RUL) target.

A life's last recorded cycle is treated as its failure, so units must be tested until they fail.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double, sample_std, stable_mean
from ripplewatch.operators.electrical import END_OF_LIFE_RATIO
from ripplewatch.operators.features import LIFE_FEATURES
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.series import LENGTH, POSITION, SeriesAggregate, Series
from ripplewatch.sources.storage import materialize

BURST_SIZE = 10
TRAIN_SHARE = 0.8
TRAIN, HOLDOUT = "train", "holdout"

# A unit fails at 0.2 ohm, and its last burst is logged just before. A lower final ESR than this
# threshold means the test was stopped early (right-censored).
FAILING_ESR_OHMS = 0.18

_CYCLE_AGGREGATES = {
    "n_samples": "count(*)",
    "v_out_mean": stable_mean("v_out"),
    "v_out_std": sample_std("v_out"),
    "v_ripple_pkpk_mean": stable_mean("v_ripple_pkpk"),
    "temp_heatsink_mean": stable_mean("temp_heatsink"),
}


def with_rul(lives: Series) -> Series:
    """Add ``rul``: the number of cycles between a sample and its life's last cycle."""
    last_cycle = SeriesAggregate("max", "cycle_id", "all")
    return lives.with_along(rul=last_cycle).derive(rul="rul - cycle_id")


def aggregate_cycles(lives: Series) -> DataFrame:
    """Return one row per cycle, with its sample count, the four RUL features and ``rul``."""
    agg_exprs = aliased_columns(**_CYCLE_AGGREGATES, rul="max(rul)")
    return with_rul(lives).rows.groupBy(*lives.keys, "cycle_id").agg(*agg_exprs)


def aggregate_logged_cycles(lines: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Aggregate each log's cycles and compare the first non-null logged ``rul`` to the derived one."""
    life_keys = ["log_name", "life_id"]
    logged_rul = f"min_by(rul, IF(rul IS NULL, NULL, struct({', '.join(order_cols)})))"
    cycles = materialize(
        lines.groupBy(*life_keys, "cycle_id").agg(
            *aliased_columns(**_CYCLE_AGGREGATES, rul=logged_rul)
        )
    )
    cycle_series = Series.split(cycles, life_keys, ["cycle_id"]).with_along(
        last=SeriesAggregate("max", "cycle_id", "all")
    )
    return cycle_series.to_df().selectExpr(
        *cycles.columns,
        "last - cycle_id AS derived_rul",
        "NOT (rul = last - cycle_id) <=> true AS is_mismatch",
    )


def count_target_mismatches(logged_cycles: DataFrame) -> DataFrame:
    """Count each log's lives and cycles with a RUL mismatch in :func:`aggregate_logged_cycles`."""
    return logged_cycles.groupBy("log_name").agg(
        *aliased_columns(
            n_lives="count(DISTINCT life_id)",
            n_cycles="count(*)",
            n_mismatching_lives="count(DISTINCT IF(is_mismatch, life_id, NULL))",
            n_mismatching_cycles="count_if(is_mismatch)",
        )
    )


def filter_complete_features(df: DataFrame) -> DataFrame:
    """Drop rows that are missing any of the four RUL features."""
    return df.dropna(subset=list(LIFE_FEATURES))


def with_bursts(series: Series, size: int = BURST_SIZE) -> Series:
    """Split continuous series into cycles, adding ``cycle_id``, ``slot_no`` and ``burst_size``."""
    indexed = series.with_along(slot_no=POSITION, burst_size=LENGTH)
    return indexed.derive(
        cycle_id=f"slot_no DIV {size}",
        slot_no=f"int(slot_no % {size})",
        burst_size=f"int(least({size}, burst_size - slot_no + slot_no % {size}))",
    )


def split_in_order(
    units: DataFrame,
    order_cols: list[str],
    index_col: str,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Number units by ``order_cols`` and assign the first to ``train``, the rest to ``holdout``."""
    numbered = (
        Series.whole(units, order_cols)
        .with_along(**{index_col: POSITION}, _n=LENGTH)
        .to_df()
    )
    split_expr = (
        f"IF({index_col} < floor({double(train_share)} * _n), '{TRAIN}', '{HOLDOUT}')"
    )
    return derive(numbered, split=split_expr).drop("_n")


def split_lives(samples: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Return one row per life, numbered and split into train and holdout by first appearance."""
    agg_exprs = aliased_columns(
        first_seen="min(logged_at)", n_cycles="count(DISTINCT cycle_id)"
    )
    lives = samples.groupBy("life_id").agg(*agg_exprs)
    splits = split_in_order(lives, ["first_seen", "life_id"], "life_no", train_share)
    return splits.select("life_id", "first_seen", "life_no", "split", "n_cycles")


def with_split(life_cycles: DataFrame, lives: DataFrame) -> DataFrame:
    """Join each life's ``life_no`` and ``split`` onto its cycles."""
    splits = lives.select("life_id", "life_no", "split")
    return lookup_join(life_cycles, splits, ["life_id"], spread_by=["cycle_id"])


def summarize_lives(lives: Series) -> DataFrame:
    """Return one row per life, with its length, completeness and last measured capacitor ESR."""
    probe_seq = "IF(esr_internal_truth IS NULL, NULL, seq)"
    cycle_agg_exprs = aliased_columns(
        n_samples="count(*)",
        started_at="min(logged_at)",
        ended_at="max(logged_at)",
        probed_at=f"max({probe_seq})",
        esr=f"max_by(esr_internal_truth, {probe_seq})",
    )
    life_agg_exprs = aliased_columns(
        last_cycle="max(cycle_id)",
        n_cycles="count(*)",
        n_samples="sum(n_samples)",
        n_short_cycles=f"count_if(n_samples < {BURST_SIZE})",
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        final_esr="max_by(esr, probed_at)",
    )
    by_cycle = lives.to_df().groupBy(*lives.keys, "cycle_id").agg(*cycle_agg_exprs)
    return by_cycle.groupBy(*lives.keys).agg(*life_agg_exprs)


def lifetimes(summaries: DataFrame) -> DataFrame:
    """Return each life's ``lifetime`` in cycles, with ``is_censored`` set if it was stopped early."""
    return summaries.where("last_cycle >= 0").selectExpr(
        "life_id",
        "last_cycle + 1 AS lifetime",
        f"(final_esr < {double(FAILING_ESR_OHMS)}) <=> true AS is_censored",
    )


def compute_survival_curve(lives: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate and Greenwood standard error at each lifetime."""
    agg_exprs = aliased_columns(
        n_failed="count_if(NOT is_censored)", n_censored="count_if(is_censored)"
    )
    by_lifetime = Series.whole(lives.groupBy("lifetime").agg(*agg_exprs), ["lifetime"])
    at_risk = by_lifetime.with_along(
        n_at_risk=SeriesAggregate("sum", "n_failed + n_censored", "later")
    )
    at_risk = at_risk.derive(n_at_risk="n_at_risk + n_failed + n_censored").derive(
        share="(n_at_risk - n_failed) / n_at_risk",
        doubt="try_divide(n_failed / n_at_risk, n_at_risk - n_failed)",
    )
    # Only the last row's share can be zero, so ln(share) is defined for all preceding rows.
    curve = at_risk.with_along(
        log_share=SeriesAggregate("sum", "ln(share)", "earlier"),
        doubts=SeriesAggregate("sum", "doubt", "earlier"),
    )
    return curve.rows.selectExpr(
        "lifetime",
        "n_at_risk",
        "n_failed",
        "n_censored",
        "IF(share = 0, 0D, exp(log_share + ln(share))) AS survival",
        "exp(log_share + ln(share)) * sqrt(doubts + doubt) AS survival_error",
    )


def fit_ripple_trends(lives: Series) -> DataFrame:
    """Fit a least-squares line to each life's mean ripple per cycle and extrapolate to failure."""
    by_cycle = lives.to_df().groupBy(*lives.keys, "cycle_id")
    cycle_ripples = by_cycle.agg(*aliased_columns(ripple=stable_mean("v_ripple_pkpk")))

    def regression_sql(function: str, if_constant: str) -> str:
        return (
            f"CASE WHEN count(ripple) < 2 THEN NULL WHEN min(ripple) = max(ripple)"
            f" THEN {if_constant} ELSE {function}(ripple, cycle_id) END"
        )

    agg_exprs = aliased_columns(
        n_cycles="count(ripple)",
        slope=regression_sql("regr_slope", "0D"),
        intercept=regression_sql("regr_intercept", "min(ripple)"),
        r2=regression_sql("regr_r2", "NULL"),
    )
    failure_cycle = f"{double(END_OF_LIFE_RATIO - 1)} * intercept / slope"
    return derive(
        cycle_ripples.groupBy(*lives.keys).agg(*agg_exprs),
        projected_failure_cycle=f"IF(slope > 0 AND intercept > 0, {failure_cycle}, NULL)",
    )
