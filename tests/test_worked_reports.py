"""End-to-end job tests on synthetic samples and decision stumps, with hand-computed results."""

from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from ripplewatch.models.baseline import Baseline
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.models.classifier import Classifier
from ripplewatch.models.detector import Detector
from ripplewatch.models.forest import Forest
from ripplewatch.models.regressor import Regressor
from ripplewatch.operators.features import feature_names
from ripplewatch.operators.monitor import FAULT, HealthMonitor
from ripplewatch.plans import electrical, evaluation, fleet, ingest, live, scoring
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder
from ripplewatch.sources.tables import read_table
from tests.helpers import collect_sorted, write_table
from tests.rough_data import START

STEADY_READINGS = {
    "v_in": 24.0,
    "v_out": 12.0,
    "i_load": 1.0,
    "v_ripple_pkpk": 2.0,
    "temp_heatsink": 25.0,
}


def make_series(series_id: int, **overrides: list) -> list[dict]:
    """Build steady samples for one device or run, with column overrides and 11 samples per day."""
    return [
        {
            "device_id": series_id,
            "run_id": series_id,
            "seq": seq,
            "ingest_id": 100 * series_id + seq,
        }
        | {"received_at": START + timedelta(days=seq // 11), **STEADY_READINGS}
        | dict(zip(overrides, values))
        for seq, values in enumerate(zip(*overrides.values(), strict=True))
    ]


def make_stump(feature: str, threshold: float, leaf_values=(0.0, 0.0)) -> Forest:
    """Build a decision stump whose right leaf holds 1 of 256 training rows."""
    return Forest(
        feature=np.array([feature_names().index(feature), 0, 0]),
        threshold=np.array([threshold, 0, 0], float),
        left=np.array([1, 1, 2]),
        right=np.array([2, 1, 2]),
        n_samples=np.array([256, 255, 1]),
        value=np.array([0.0, *leaf_values]),
        roots=np.array([0]),
    )


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    """Write models that flag ripple above 8 as "Hot" above 40 degrees and "Worn" otherwise."""
    data_dir = tmp_path_factory.mktemp("worked")
    baseline = Baseline(feature_names(), (0.0,) * 18, (2.0,) * 18)
    class_stumps = make_stump("temp_heatsink", 20, (0, np.log(3))), make_stump(
        "temp_heatsink", 20, (np.log(9), 0)
    )
    for model in (
        Detector(
            baseline, make_stump("v_ripple_pkpk", 4), subsample_size=256, offset=-0.7
        ),
        Classifier(baseline, ("Hot", "Worn"), class_stumps),
        Regressor(make_stump("v_out", 11, (5, 50))),
    ):
        model.write_tables(Folder(spark, data_dir))
    ripples = [2.0] * 11 + [10.0, 10.0, 4.0]
    temps = [25.0] * 12 + [50.0, 25.0]
    fault_rows = make_series(
        1, v_ripple_pkpk=ripples, temp_heatsink=temps, fault_label=["Worn"] * 14
    )
    write_table(
        data_dir, "telemetry", fault_rows + make_series(2, v_ripple_pkpk=[6.0] * 11)
    )
    write_table(data_dir, "healthy_runs", make_series(1, v_ripple_pkpk=[2.0] * 10))
    write_table(data_dir, "fault_runs", fault_rows)
    return str(data_dir)


def test_status_counts(spark, data):
    assert collect_sorted(scoring.status_counts(spark, data)) == [
        ("Buffering", None, 20, 2),
        (FAULT, "Hot", 1, 1),
        (FAULT, "Worn", 1, 1),
        ("Healthy", "None", 3, 2),
    ]


def test_health_monitor_transforms_after_save_and_load(spark, data, tmp_path):
    HealthMonitor(ModelBundle.load(Folder(spark, data)), key="run_id").save(
        str(tmp_path)
    )
    runs_df = read_table(spark, data, "fault_runs")
    monitor = HealthMonitor.load(str(tmp_path))
    verdict_columns = ("color", "fault_type", "confidence", "rul_prediction")
    assert collect_sorted(
        monitor.transform(runs_df).where("seq BETWEEN 9 AND 12"),
        "seq",
        *verdict_columns
    ) == [
        (9, "gray", None, None, None),
        (10, "green", "None", None, 50),
        (11, "red", "Worn", 0.9, 50),
        (12, "red", "Hot", 0.75, 50),
    ]
    assert (
        "fault_type"
        not in monitor.transform(runs_df, {monitor.name_faults: False}).columns
    )


def test_staged_scoring_scales_once_and_classifies_only_anomalies(spark, data):
    scored_df = scoring.staged_scoring(spark, data).where("device_id = 1 AND seq > 10")
    columns = (
        "seq",
        "v_ripple_pkpk",
        "anomaly_flag",
        "class_index",
        "fault_type",
        "confidence",
    )
    assert collect_sorted(scored_df, *columns) == [
        (11, 5, -1, 1, "Worn", pytest.approx(0.9)),
        (12, 5, -1, 0, "Hot", pytest.approx(0.75)),
        (13, 2, 1, None, None, None),
    ]


def test_feature_drift_per_day(spark, data):
    drift_df = fleet.feature_drift(spark, data).where("feature_name = 'v_ripple_pkpk'")
    # The standardized ripples are 1, 1, 3 and 3 on the first day, and 5, 5 and 2 on the second.
    first_day, second_day = (row[2:] for row in collect_sorted(drift_df))
    assert (*first_day, *second_day) == pytest.approx((4, 2, 1, 0, 3, 4, 2**0.5, 2 / 3))


def test_drift_ranking_uses_latest_row_and_breaks_ties_by_feature_order(spark, data):
    assert collect_sorted(fleet.fleet_drift_ranking(spark, data)) == [
        (1, 13, "temp_heatsink_roc", 25, 1),
        (2, 10, "v_ripple_pkpk", 4, 2),
    ]


def test_feature_with_negative_importance_ranks_last(spark, data):
    ranked = (
        evaluation.fault_feature_importance(spark, data)
        .sort("importance_rank")
        .collect()
    )
    assert (ranked[0], ranked[-1]) == (
        ("v_out", 5, 0, 0, 1),
        ("temp_heatsink", 5, 1, -0.2, 18),
    )


def test_expected_voltage_with_default_and_registered_device_parameters(
    spark, tmp_path
):
    unregistered_rows = make_series(1, v_in=[24.0, 0.0], i_load=[1.2, 1.2])
    write_table(
        tmp_path,
        "telemetry",
        unregistered_rows + make_series(2, duty_cycle=[0.25], i_load=[4.0]),
    )
    write_table(
        tmp_path, "devices", [{"device_id": 2, "r_ds_on_nominal": 0.8, "r_l_dcr": 0.0}]
    )
    assert collect_sorted(electrical.expected_voltage(spark, str(tmp_path))) == [
        pytest.approx((1, 0, 0.5, 11.928, 12 / 11.928)),
        (1, 1, None, None, None),
        pytest.approx((2, 0, 0.25, 5, 2.4)),
    ]


def test_chart_downsampling_stuck_sensor_spans_and_overtemp_episodes(spark, tmp_path):
    temps = [86.0, None, 90.0, 90.0, 85.0, *[30.0] * 5, 99.0]
    rows = make_series(
        1, temp_heatsink=temps, v_out=[11.0] * 10 + [None], i_load=[1.0] * 9 + [2.0] * 2
    )
    write_table(
        tmp_path, "telemetry", [*rows, rows[9] | {"ingest_id": 999, "i_load": 1.0}]
    )
    buckets_df = fleet.chart_downsample(spark, str(tmp_path), n_points=3)
    assert collect_sorted(
        buckets_df, "first_seq", "n_samples", "temp_min", "temp_max", "ripple_mv_max"
    ) == [
        (0, 4, 86, 90, 2000),
        (4, 4, 30, 85, 2000),
        (8, 3, 30, 99, 2000),
    ]
    expected_spans = [(1, "v_out", 0, 9, 10, 11), (1, "v_ripple_pkpk", 0, 10, 11, 2)]
    assert (
        collect_sorted(ingest.stuck_sensor_spans(spark, str(tmp_path)))
        == expected_spans
    )
    expected_episodes = [(1, 0, 3, 3, 90, 2, False), (1, 10, 10, 1, 99, 10, True)]
    assert (
        collect_sorted(fleet.overtemp_episodes(spark, str(tmp_path)))
        == expected_episodes
    )


def test_reconciliation_matches_diff_between_streaming_and_batch_results(
    spark, rough_dir
):
    jobs = (live.stream_monitor, scoring.batch_monitor, scoring.alert_reconciliation)
    stream_df, batch_df, actual_df = run_concurrently(
        spark, *(partial(job, spark, rough_dir) for job in jobs)
    )

    def get_fault_type(verdict) -> str | None:
        return verdict.fault_type if verdict.status == FAULT else None

    first_stream_faults = {
        row[1:3]: get_fault_type(row)
        for row in stream_df.sort(-stream_df.ingest_id).collect()
    }
    comparisons = [
        (*row[:2], first_stream_faults[row[:2]], get_fault_type(row))
        for row in batch_df.collect()
    ]
    expected = [
        (
            device_id,
            seq,
            (
                "renamed"
                if stream_fault and batch_fault
                else "missed" if batch_fault else "withdrawn"
            ),
        )
        for device_id, seq, stream_fault, batch_fault in comparisons
        if stream_fault != batch_fault
    ]
    assert expected and collect_sorted(
        actual_df, "device_id", "seq", "correction"
    ) == sorted(expected)
