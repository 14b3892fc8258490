"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from ripplewatch.operators.monitor import alerts, build_buffered_series, monitor_series
from ripplewatch.plans.electrical import power_loss
from ripplewatch.plans.evaluation import (
    detection_delay,
    life_backtest,
    threshold_vs_model,
)
from ripplewatch.plans.fleet import (
    fault_episodes,
    recent_history,
    ripple_drift_onset,
    site_health_daily,
)
from ripplewatch.plans.ingest import stuck_sensor_spans, telemetry_quality_report
from ripplewatch.plans.inputs import load_fleet_features
from ripplewatch.plans.lives import assign_cycles
from ripplewatch.sources.tables import read_table
from tests.helpers import count_operators, get_physical_plan


def _get_scanned_columns(df) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {column.partition("#")[0] for scan in scans for column in scan.split(",")}


def test_monitor_uses_one_shuffle_sort_and_python_eval(spark, medium_dir, models):
    series = build_buffered_series(read_table(spark, medium_dir, "telemetry"))
    assert series.cuts.starts
    alerts_df = alerts(monitor_series(series, models).to_df()).select(
        "device_id", "message", "rul_prediction"
    )
    for operator in ("Exchange", "Sort", "ArrowEvalPython"):
        assert count_operators(alerts_df, operator) == 1
    sensors = {"v_out", "i_load", "v_ripple_pkpk", "temp_heatsink"}
    assert _get_scanned_columns(alerts_df) == {
        "ingest_id",
        "device_id",
        "seq",
        *sensors,
    }


@pytest.mark.parametrize(
    "job", [fault_episodes, detection_delay, life_backtest, site_health_daily]
)
def test_reports_score_once_and_avoid_single_partitions_and_cross_joins(
    spark, medium_dir, job
):
    report_df = job(spark, medium_dir)
    assert count_operators(report_df, "ArrowEvalPython") == 1
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop", get_physical_plan(report_df)
    )


def test_unused_model_udfs_are_pruned(spark, medium_dir):
    plan = get_physical_plan(threshold_vs_model(spark, medium_dir))
    assert set(re.findall(r"\b(isolate|diagnose|examine|estimate_life)\(", plan)) == {
        "isolate"
    }


def test_per_device_limit_is_applied_before_shuffle(spark, medium_dir):
    assert re.search(
        r"WindowGroupLimit .* 200, Partial",
        get_physical_plan(recent_history(spark, medium_dir)),
    )


def test_assign_cycles_prunes_sensor_columns(spark, medium_dir):
    assert _get_scanned_columns(assign_cycles(spark, medium_dir)) <= {
        "ingest_id",
        "device_id",
        "seq",
    }


def test_small_lookup_table_adds_no_shuffle(spark, medium_dir):
    assert count_operators(power_loss(spark, medium_dir), "Exchange") == 1


@pytest.mark.parametrize(
    "job", [ripple_drift_onset, detection_delay, telemetry_quality_report]
)
def test_full_series_reports_scan_telemetry_once(spark, medium_dir, job):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(job(spark, medium_dir))
    )
    assert sum("seq#" in columns for columns in scans) == 1


def test_block_summaries_push_down_filter_on_split_devices(spark, medium_dir):
    series = build_buffered_series(read_table(spark, medium_dir, "telemetry"))
    plan = get_physical_plan(series.rows.where(series.cuts.is_cut))
    assert re.search(r"PushedFilters: \[[^\]]*(EqualTo|In)\(device_id", plan)


def test_stuck_spans_are_detected_before_exploding_by_sensor(spark, medium_dir):
    post_explode_plan, pre_explode_plan = get_physical_plan(
        stuck_sensor_spans(spark, medium_dir)
    ).split("- Generate")
    assert post_explode_plan.count("- Sort ") == pre_explode_plan.count("- Sort ") == 1
    assert ">= 10" in pre_explode_plan


def test_only_stddev_is_aggregated_over_sliding_window(spark, small_dir):
    plan = get_physical_plan(
        load_fleet_features(spark, small_dir).select("v_out_std_10")
    )
    assert "lag(v_out" in plan and not re.search(r"\b(sum|count)\(", plan)
