"""Jobs for run-to-failure tests: cycles, train/holdout splits, degradation trends and lifetimes."""

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import round_half_even
from ripplewatch.models.baseline import Baseline, column_statistics
from ripplewatch.models.regressor import Regressor
from ripplewatch.models.weibull import fit_weibull
from ripplewatch.operators.deliveries import SAMPLE_KEYS
from ripplewatch.operators.features import LIFE_FEATURES
from ripplewatch.operators.lifecycle import (
    HOLDOUT,
    TRAIN,
    summarize_lives,
    lifetimes,
    fit_ripple_trends,
    split_lives,
    compute_survival_curve,
    filter_complete_features,
    with_bursts,
    with_split,
)
from ripplewatch.operators.neighbors import find_nearest_neighbors
from ripplewatch.operators.replacement import (
    MAX_RUL_LIMIT,
    compute_replacement_outcomes,
)
from ripplewatch.plans.inputs import (
    OutputValidationError,
    resolve_model_folder,
    load_fleet_series,
    load_life_cycles,
    load_life_samples,
    load_life_series,
    load_split_cycles,
)
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder, materialize, publish_table

N_NEIGHBORS = 5


def assign_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's samples into cycles of ten, the unit of remaining useful life (RUL)."""
    bursts = with_bursts(load_fleet_series(spark, data_dir))
    return bursts.rows.select(*SAMPLE_KEYS, "cycle_id", "slot_no", "burst_size")


def cycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each life-test burst into one training row with four features and the RUL."""
    return load_life_cycles(spark, data_dir)


def life_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split whole life tests 80/20 into train and holdout by start order, and write their cycles.

    Validates that no life appears in both splits and that no cycles are lost.
    """
    output = Folder.or_scratch(spark, output_dir)
    life_splits, cycles = run_concurrently(
        spark,
        lambda: publish_table(
            split_lives(load_life_samples(spark, data_dir, "logged_at")),
            output,
            "life_split",
        ),
        lambda: materialize(load_life_cycles(spark, data_dir)),
    )
    split_cycles = with_split(cycles, life_splits)
    train, holdout = run_concurrently(
        spark,
        lambda: publish_table(
            split_cycles.where(f"split = '{TRAIN}'"), output, "train_cycles"
        ),
        lambda: publish_table(
            split_cycles.where(f"split = '{HOLDOUT}'"), output, "holdout_cycles"
        ),
    )
    agg_exprs = aliased_columns(
        n_written="count(*)", is_shared="min(split) != max(split)"
    )
    written_counts = train.unionByName(holdout).groupBy("life_id").agg(*agg_exprs)
    invalid_lives = life_splits.join(written_counts, "life_id", "full").where(
        "is_shared OR NOT n_written <=> n_cycles"
    )
    if n_invalid := invalid_lives.count():
        raise OutputValidationError(
            f"{n_invalid} lives are on both sides of the split or have lost cycles"
        )
    return life_splits


def life_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length, completeness and final degradation of each life test."""
    return summarize_lives(
        load_life_series(spark, data_dir, "logged_at", "esr_internal_truth")
    )


def life_survival_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the survival probability at each age, treating tests stopped early as censored.

    Each unit's lifetime and censoring flag are written to ``lifetimes``.
    """
    lifetimes_df = lifetimes(life_summary(spark, data_dir))
    return compute_survival_curve(
        publish_table(lifetimes_df, Folder.or_scratch(spark, output_dir), "lifetimes")
    )


def replacement_policy_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    max_limit: int = MAX_RUL_LIMIT,
) -> DataFrame:
    """Compute the failures prevented and the useful life wasted at each RUL replacement threshold.

    Only lives that ran to failure are included. Predictions are rounded to match the monitor.
    """
    regressor, cycles, failed_lives = run_concurrently(
        spark,
        lambda: Regressor.load_current(
            resolve_model_folder(spark, data_dir, model_dir)
        ),
        lambda: filter_complete_features(load_life_cycles(spark, data_dir)),
        lambda: materialize(
            lifetimes(life_summary(spark, data_dir)).where("NOT is_censored")
        ),
    )
    rounded_rul = round_half_even("rul_prediction", 1)
    predictions = derive(regressor.transform(cycles), rul_prediction=rounded_rul)
    return compute_replacement_outcomes(predictions, failed_lives, max_limit)


def degradation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each unit's ripple trend and project when ripple reaches four times its initial value."""
    return fit_ripple_trends(load_life_series(spark, data_dir, "v_ripple_pkpk"))


def life_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to the observed lifetimes, to plan spares and replacements."""
    lifetimes_df = (
        load_life_samples(spark, data_dir)
        .groupBy("life_id")
        .agg(*aliased_columns(lifetime="max(cycle_id) + 1"))
    )
    return fit_weibull(lifetimes_df.where("lifetime >= 1"))


def similar_cycles(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBORS
) -> DataFrame:
    """Return the ``k`` nearest training cycles for each holdout cycle, with their RUL.

    Features are standardized using training-set statistics, and the search is exact.
    """
    cycles = load_split_cycles(spark, data_dir)
    train, holdout = (
        cycles.where(f"split = '{split_name}'").select(
            "life_id", "cycle_id", "rul", *LIFE_FEATURES
        )
        for split_name in (TRAIN, HOLDOUT)
    )
    # Skip standardization if the training set is empty: it has no statistics and no neighbors.
    if statistics := column_statistics(train, LIFE_FEATURES).collect():
        train, holdout = map(
            Baseline.from_rows(statistics).standardize, (train, holdout)
        )
    return find_nearest_neighbors(holdout, train, LIFE_FEATURES, k).selectExpr(
        "query.life_id",
        "query.cycle_id",
        "neighbor_no",
        "neighbor.life_id AS neighbor_life_id",
        "neighbor.cycle_id AS neighbor_cycle_id",
        "distance",
        "neighbor.rul AS neighbor_rul",
    )
