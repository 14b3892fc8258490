"""Model evaluation metrics. Each metric first aggregates the scored rows to counts or sums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.series import SeriesAggregate, Series
from ripplewatch.sources.storage import materialize


def compute_flag_rates(scored: DataFrame, label_col: str = "fault_label") -> DataFrame:
    """Compute the fraction of rows flagged by the anomaly detector, per label and overall."""
    agg_exprs = aliased_columns(
        n_rows="count(*)", n_flagged="count_if(anomaly_flag = -1)"
    )
    counts = materialize(scored.groupBy(label_col).agg(*agg_exprs))
    overall_rate = counts.agg(expr("sum(n_flagged) / sum(n_rows)")).scalar()
    return derive(counts, label_rate="n_flagged / n_rows").withColumn(
        "overall_rate", overall_rate
    )


def compute_classification_report(
    scored: DataFrame,
    label_col: str = "fault_label",
    prediction_col: str = "predicted_label",
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro and weighted averages, and accuracy.

    A class with no predicted rows, or no true rows, scores 0 rather than null.
    """
    pair_counts = scored.groupBy(label_col, prediction_col).agg(
        *aliased_columns(n="count(*)")
    )
    unpivot_expr = f"""stack(2,
        {label_col}, n, 0L, IF({label_col} = {prediction_col}, n, 0L),
        {prediction_col}, 0L, n, 0L) AS (class_name, n_true, n_predicted, n_correct)"""
    metric_exprs = {
        "precision_score": "coalesce(try_divide(sum(n_correct), sum(n_predicted)), 0D)",
        "recall_score": "coalesce(try_divide(sum(n_correct), sum(n_true)), 0D)",
        "f1_score": "2 * sum(n_correct) / (sum(n_true) + sum(n_predicted))",
    }
    class_metrics = materialize(
        pair_counts.selectExpr(unpivot_expr)
        .groupBy("class_name")
        .agg(
            *aliased_columns(
                **metric_exprs, support="sum(n_true)", n_correct="sum(n_correct)"
            )
        )
    )
    summary_formulas = {
        "macro avg": "avg({})",
        "weighted avg": "sum({} * support) / sum(support)",
        "accuracy": "sum(n_correct) / sum(support)",
    }
    stack_args = ", ".join(
        f"'{row_type}', '', {', '.join(map(formula.format, metric_exprs))}, sum(support)"
        for row_type, formula in summary_formulas.items()
    )
    per_class = class_metrics.selectExpr(
        "'class' AS row_type", "class_name", *metric_exprs, "support"
    )
    summary = class_metrics.selectExpr(f"stack({len(summary_formulas)}, {stack_args})")
    return per_class.union(summary).where("support IS NOT NULL")


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return one row per observed (true, predicted) class pair, with its share of the true class."""
    agg_exprs = aliased_columns(n_rows="count(*)", mean_confidence="avg(confidence)")
    return (
        scored.groupBy("fault_label", "fault_type")
        .agg(*agg_exprs)
        .selectExpr(
            "fault_label",
            "fault_type",
            "n_rows",
            "n_rows / sum(n_rows) OVER (PARTITION BY fault_label) AS label_share",
            "mean_confidence",
        )
    )


def compute_auc_by_label(labelled: DataFrame, healthy: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each label against the healthy reference rows.

    This is the probability that a row with the label has a lower ``raw_score`` than a healthy row,
    with ties counting half. A cumulative count of healthy rows by distinct score avoids a cross join.
    """
    scores = labelled.where("fault_label IS NOT NULL").select(
        "raw_score", "fault_label"
    )
    scores = scores.union(healthy.selectExpr("raw_score", "string(NULL)"))
    score_counts = scores.groupBy("raw_score", "fault_label").agg(
        *aliased_columns(n="count(*)")
    )
    n_healthy = "IF(fault_label IS NULL, n, 0)"
    score_counts = derive(
        score_counts, n_tied=f"sum({n_healthy}) OVER (PARTITION BY raw_score)"
    )
    # Healthy rows have a null label, which sorts first, so n_above excludes those with a tied score.
    ranked = Series.whole(score_counts, ["raw_score", "fault_label"]).with_along(
        n_above=SeriesAggregate("sum", n_healthy, "later"),
        n_reference=SeriesAggregate("sum", n_healthy, "all"),
    )
    agg_exprs = aliased_columns(
        n_rows="sum(n)",
        n_reference="max(n_reference)",
        auc="try_divide(sum(n * (n_above + n_tied / 2)) / sum(n), max(n_reference))",
    )
    return (
        ranked.rows.where("fault_label IS NOT NULL")
        .groupBy("fault_label")
        .agg(*agg_exprs)
    )


def compute_rul_errors(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics for ``rul_prediction`` against ``rul``. Positive errors overestimate."""
    r2 = """CASE WHEN min(rul) < max(rul) THEN 1 - avg(error * error) / var_pop(rul)
        WHEN count(*) > 0 THEN double(max(abs(error)) = 0) END"""
    agg_exprs = aliased_columns(
        n_lives="count(DISTINCT life_id)",
        n_cycles="count(*)",
        mae="avg(abs(error))",
        bias="avg(error)",
        max_error="max(error)",
        r2=r2,
    )
    return (
        derive(predictions, error="rul_prediction - rul")
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )
