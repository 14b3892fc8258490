"""Model selection for RUL regressors: cross-validation and champion/challenger comparison."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ripplewatch.functions.columns import aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.models.regressor import RulForestTrainer, Regressor
from ripplewatch.session import run_concurrently, create_local_dataframe
from ripplewatch.sources.storage import materialize

_FOLD_SCHEMA = "max_depth int, fold int, n_train bigint, n_test bigint, baseline_mae double, mae double"


def _absolute_error(regressor: Regressor) -> Column:
    return F.abs(regressor.estimate()["rul_prediction"] - col("rul"))


def cross_validate_depths(
    cycles_df: DataFrame, trainer: RulForestTrainer, depths: Sequence[int], n_folds: int
) -> DataFrame:
    """Return the MAE per depth and fold, alongside a baseline that predicts the training mean.

    Folds are grouped by life. Trees grow top-down, so pruning the deepest forest yields the
    shallower ones, and a single fit per fold covers all depths.
    """
    folds_df = materialize(
        cycles_df.withColumn("fold", expr(f"int(life_no % {n_folds})"))
    )
    fold_stats = (
        folds_df.groupBy("fold")
        .agg(*aliased_columns(n="count(*)", total="sum(rul)"))
        .collect()
    )

    def evaluate_fold(fold: int) -> DataFrame:
        n_train = sum(row.n for row in fold_stats if row.fold != fold)
        mean_rul = sum(row.total for row in fold_stats if row.fold != fold) / n_train
        deepest_model = trainer.fit(
            folds_df.where(f"fold != {fold}"), {trainer.max_depth: max(depths)}
        )
        error_cols = {
            f"error_{d}": _absolute_error(Regressor(deepest_model.forest.cut_at(d)))
            for d in depths
        }
        shared_sql = f"{fold}, {n_train}L, count(*), avg(abs(rul - {double(mean_rul)}))"
        stack_args = ", ".join(
            f"{depth}, {shared_sql}, avg(error_{depth})" for depth in depths
        )
        test_df = folds_df.where(f"fold = {fold}").withColumns(error_cols)
        return test_df.selectExpr(f"stack({len(depths)}, {stack_args})")

    spark = cycles_df.sparkSession
    folds = [row.fold for row in fold_stats] if len(fold_stats) > 1 else []
    results = run_concurrently(spark, *(partial(evaluate_fold, fold) for fold in folds))
    scores_df = materialize(
        reduce(
            DataFrame.union, results, create_local_dataframe(spark, [], _FOLD_SCHEMA)
        )
    )
    mae_by_depth_df = scores_df.groupBy("max_depth").agg(
        *aliased_columns(mean_mae="avg(mae)")
    )
    best_depth = mae_by_depth_df.selectExpr(
        "min_by(max_depth, (mean_mae, max_depth))"
    ).scalar()
    return scores_df.withColumn("is_best", col("max_depth") == best_depth)


def compare_regressors(
    holdout_df: DataFrame, deployed: Regressor, candidate: Regressor
) -> DataFrame:
    """Return the mean absolute error per life for the deployed and candidate models."""
    error_cols = {
        "deployed_error": _absolute_error(deployed),
        "candidate_error": _absolute_error(candidate),
    }
    agg_exprs = aliased_columns(
        n_cycles="count(*)",
        deployed_mae="avg(deployed_error)",
        candidate_mae="avg(candidate_error)",
    )
    return holdout_df.withColumns(error_cols).groupBy("life_id").agg(*agg_exprs)
