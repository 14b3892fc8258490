"""Tests for evaluation metrics, train/holdout splits and lifetime statistics."""

import math
from datetime import datetime

import numpy as np
import pytest
from pytest import approx

from ripplewatch.models.weibull import fit_weibull
from ripplewatch.operators.lifecycle import split_lives
from ripplewatch.operators.metrics import (
    compute_classification_report,
    compute_rul_errors,
    compute_auc_by_label,
)
from ripplewatch.operators.thermal import compute_heat_budgets
from ripplewatch.plans.electrical import heat_balance, mosfet_wear_estimates
from ripplewatch.plans.evaluation import anomaly_threshold_approx
from ripplewatch.plans.fleet import sensor_quantiles_approx
from ripplewatch.plans.lives import life_weibull_fit
from ripplewatch.schema import SENSORS
from ripplewatch.session import create_local_dataframe
from tests.helpers import SqlResults, collect_sorted


def test_classification_report(spark):
    predictions_df = create_local_dataframe(
        spark, zip("AABBC", "ABBBA"), "truth string, guess string"
    )
    report = collect_sorted(
        compute_classification_report(predictions_df, "truth", "guess"),
        "row_type",
        "class_name",
        "f1_score",
        "support",
    )
    assert report == [
        ("accuracy", "", 0.6, 5),
        ("class", "A", 0.5, 2),
        ("class", "B", 0.8, 2),
        ("class", "C", 0, 1),
        ("macro avg", "", approx(1.3 / 3), 5),
        ("weighted avg", "", approx(0.52), 5),
    ]


@pytest.mark.parametrize(
    ("truth", "predicted", "mae", "r2"),
    [
        ([3, 2, 1, 0], [2.5, 2, 1.5, 0], 0.25, 0.9),
        ([4, 4], [4, 4], 0, 1),
        ([4, 4], [4, 5], 0.5, 0),
        ([], [], None, None),
    ],
)
def test_rul_errors(spark, truth, predicted, mae, r2):
    rows = [(1, *pair) for pair in zip(truth, predicted)]
    errors_df = compute_rul_errors(
        create_local_dataframe(
            spark, rows, "life_id long, rul long, rul_prediction double"
        )
    )
    assert collect_sorted(errors_df, "mae", "r2") == [approx((mae, r2))]


def test_auc_counts_ties_as_half_and_is_null_without_healthy_rows(spark):
    faulty_df = create_local_dataframe(
        spark,
        [("low", 0), ("tied", 2), ("high", 9), (None, 0)],
        "fault_label string, raw_score double",
    )
    healthy_df = create_local_dataframe(
        spark, [(1,), (2,), (2,), (3,), (4,)], "raw_score double"
    )
    assert collect_sorted(compute_auc_by_label(faulty_df, healthy_df)) == [
        ("high", 1, 5, 0),
        ("low", 1, 5, 1),
        ("tied", 1, 5, 0.6),
    ]
    assert set(
        collect_sorted(
            compute_auc_by_label(faulty_df, healthy_df.limit(0)), "n_reference", "auc"
        )
    ) == {(0, None)}


def test_split_lives_orders_by_first_appearance(spark):
    rows = [
        (life_id, 0, datetime(2025, 3, day))
        for day, life_id in enumerate([7, 3, 9, 1, 5, 7], 1)
    ]
    split_df = split_lives(
        create_local_dataframe(
            spark, rows, "life_id long, cycle_id long, logged_at timestamp_ntz"
        )
    )
    assert collect_sorted(split_df, "life_no", "life_id", "split") == [
        *((life_no, life_id, "train") for life_no, life_id in enumerate([7, 3, 9, 1])),
        (4, 5, "holdout"),
    ]


def _assert_is_max_likelihood_fit(fit, lifetimes):
    ages = np.array(lifetimes, float)

    def log_likelihood(shape, scale):
        log_ratio = np.log(ages / scale)
        return np.sum(
            np.log(shape / scale) + (shape - 1) * log_ratio - np.exp(shape * log_ratio)
        )

    shape = fit.weibull_shape
    scale = fit.weibull_scale
    for factor in (1 - 1e-5, 1 + 1e-5):
        assert log_likelihood(shape * factor, scale) < log_likelihood(shape, scale)
        assert log_likelihood(shape, scale * factor ** (1 / shape)) < log_likelihood(
            shape, scale
        )
    failure_probs = [
        1 - math.exp(-((age / scale) ** shape))
        for age in (fit.b10_life, fit.median_life)
    ]
    assert (fit.n_lives, failure_probs) == (len(ages), approx([0.1, 0.5]))


@pytest.mark.parametrize("lifetimes", [[1, 2], [1000, 1001, 1001], [1] * 50 + [10**12]])
def test_weibull_fit_maximizes_likelihood(spark, lifetimes):
    _assert_is_max_likelihood_fit(
        fit_weibull(
            create_local_dataframe(spark, zip(lifetimes), "lifetime long")
        ).first(),
        lifetimes,
    )


def test_weibull_job_counts_each_life_once(spark, rough_dir):
    _assert_is_max_likelihood_fit(
        life_weibull_fit(spark, rough_dir).first(), [26, 5, 5, 1, 3, 2, 6]
    )


@pytest.mark.parametrize("lifetimes", [[], [5, 5]])
def test_weibull_fit_requires_two_distinct_lifetimes(spark, lifetimes):
    fit_df = fit_weibull(create_local_dataframe(spark, zip(lifetimes), "lifetime long"))
    assert collect_sorted(fit_df) == [(len(lifetimes), None, None, None, None)]


def _daily_medians(samples, column: str):
    return samples.groupby(["device_id", "received_on"], as_index=False)[
        column
    ].median()


def test_mosfet_wear_estimates_match_ground_truth(spark, medium_dir):
    under_load = (
        SqlResults(medium_dir)["designed_samples"].to_pandas().query("i_load >= 3")
    )
    ground_truth = _daily_medians(
        under_load.eval("truth = r_ds_internal_truth / rds"), "truth"
    ).dropna()
    wear = mosfet_wear_estimates(spark, medium_dir).toPandas().merge(ground_truth)
    assert wear.is_degraded[wear.truth > 1.3].mean() > 0.9
    assert wear.is_degraded[wear.truth <= 1.3].mean() < 0.02
    assert (wear.rds_ratio - wear.truth).abs().median() < 0.02


def test_heat_balance_reports_unexplained_heat_only_for_hot_devices(spark, medium_dir):
    samples = SqlResults(medium_dir)["designed_samples"].to_pandas()
    heat = heat_balance(spark, medium_dir).toPandas()
    heat = heat.merge(_daily_medians(samples, "temp_heatsink"))
    assert heat.unexplained_w[heat.temp_heatsink < 35].abs().median() < 2
    assert heat.unexplained_w[heat.temp_heatsink > 60].median() > 5
    assert heat.is_overheating[heat.temp_heatsink < 35].mean() < 0.01
    assert heat.is_overheating[heat.temp_heatsink > 60].mean() > 0.7


def test_cooling_failure_is_flagged_below_temperature_limit(spark):
    # Synthetic steady-state devices with 2 W of losses and a noisy sensor.
    # Devices with odd IDs have four times the nominal thermal resistance.
    samples_df = spark.range(200 * 400).selectExpr(
        "id DIV 400 AS device_id",
        "id % 400 AS seq",
        "(seq % 200) / 100 AS elapsed_s",
        "2D AS total_loss",
        "25D AS t_ambient",
        "5D AS r_thermal",
        "10D AS c_thermal",
        "25 + 2 * IF(device_id % 2 = 1, 20, 5) + 0.5 * randn(1) AS temp_heatsink",
    )
    budgets = compute_heat_budgets(samples_df, ["device_id"]).toPandas()
    flag_rates = budgets.groupby(budgets.device_id % 2).is_overheating.mean()
    assert flag_rates[0] == 0 and flag_rates[1] > 0.95
    healthy = budgets[budgets.device_id % 2 == 0]
    assert (healthy.unexplained_w / healthy.uncertainty_w).std() == pytest.approx(
        1, abs=0.25
    )


def _assert_near_quantile(estimate, values, quantile, rank_error):
    tolerance = rank_error + 1 / len(values)
    assert np.mean(values < estimate - 1e-12) <= quantile + tolerance
    assert np.mean(values <= estimate + 1e-12) >= quantile - tolerance


def test_approx_anomaly_thresholds_are_within_rank_error(spark, small_dir):
    scores = SqlResults(small_dir)["anomaly_scores"]["raw_score"].to_numpy()
    estimates = collect_sorted(anomaly_threshold_approx(spark, small_dir))
    assert [row[:2] for row in estimates] == [
        (per_mille, len(scores)) for per_mille in (5, 10, 20, 50, 100)
    ]
    for per_mille, _, estimate in estimates:
        _assert_near_quantile(estimate, scores, per_mille / 1000, 0.001)


@pytest.mark.parametrize("data", ["medium_dir", "rough_dir"])
def test_approx_sensor_quantiles_are_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    samples = SqlResults(data_dir)["designed_samples"].to_pandas()
    groups = (
        samples.melt("site", list(SENSORS)).dropna().groupby(["site", "variable"]).value
    )
    quantile_rows = sensor_quantiles_approx(spark, data_dir).collect()
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        values = groups.get_group((row.site, row.sensor)).to_numpy()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            _assert_near_quantile(estimate, values, quantile, 0.002)
