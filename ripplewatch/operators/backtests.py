"""Backtests that evaluate the monitor's verdicts against ground truth."""

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.charts import with_chart_columns
from ripplewatch.operators.electrical import CAPACITOR_FAULT, NO_FAULT
from ripplewatch.operators.monitor import FAULT, STATUS_COUNTS
from ripplewatch.operators.series import POSITION, SeriesAggregate, Series
from ripplewatch.schema import GROUND_TRUTH_COLUMNS


def compute_warning_lead_times(verdicts: Series) -> DataFrame:
    """Compute the first capacitor warning's lead time and the live RUL error for each series.

    Requires a ground-truth ``rul`` column.
    """
    warning_seq = f"IF(fault_type = '{CAPACITOR_FAULT}', seq, NULL)"
    agg_exprs = aliased_columns(
        n_scored="count_if(is_ready)",
        n_fault=STATUS_COUNTS["n_fault"],
        warning_cycle=f"min_by(cycle_id, {warning_seq})",
        lead_cycles=f"min_by(rul, {warning_seq})",
        live_mae="avg(abs(rul_prediction - rul))",
    )
    return verdicts.rows.groupBy(*verdicts.keys).agg(*agg_exprs)


def compute_detection_delays(verdicts: Series) -> DataFrame:
    """Compute fault onset and detection delay for each series with a fault in ``fault_label``."""
    fault_seq = f"IF(fault_label != '{NO_FAULT}', seq, NULL)"
    with_onset = verdicts.with_along(
        position=POSITION, onset_seq=SeriesAggregate("min", fault_seq, "all")
    )
    detection_seq = f"IF(status = '{FAULT}' AND seq >= onset_seq, seq, NULL)"
    agg_exprs = aliased_columns(
        onset_label=f"min_by(fault_label, {fault_seq})",
        detected_seq=f"min({detection_seq})",
        detected_type=f"min_by(fault_type, {detection_seq})",
        delay_samples=f"min_by(position, {detection_seq}) - min_by(position, {fault_seq})",
        n_early_alarms=f"count_if(status = '{FAULT}' AND seq < onset_seq)",
    )
    events_df = with_onset.rows.where(
        f"seq = onset_seq OR (onset_seq IS NOT NULL AND status = '{FAULT}')"
    )
    return events_df.groupBy(*verdicts.keys, "onset_seq").agg(*agg_exprs)


def compute_alarm_agreement(verdicts_df: DataFrame) -> DataFrame:
    """Cross-tabulate monitor alarms and temperature limit alarms by ground-truth ``fault_label``.

    Only scored samples with both probe readings are counted, since the rest have no ground truth.
    """
    labeled_df = with_chart_columns(
        verdicts_df.where("is_ready").dropna(subset=list(GROUND_TRUTH_COLUMNS))
    )
    alarms_df = derive(
        labeled_df, by_model=f"status = '{FAULT}'", by_limit="is_overtemp <=> true"
    )
    agg_exprs = aliased_columns(
        n_samples="count(*)",
        n_both="count_if(by_model AND by_limit)",
        n_model_only="count_if(by_model AND NOT by_limit)",
        n_limit_only="count_if(by_limit AND NOT by_model)",
        n_neither="count_if(NOT by_model AND NOT by_limit)",
    )
    return alarms_df.groupBy("fault_label").agg(*agg_exprs)
