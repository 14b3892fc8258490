"""Tests for features, baselines and circuit formulas against hand-computed values."""

import math

import pytest
from pytest import approx

from ripplewatch.functions.columns import derive
from ripplewatch.functions.display import (
    alert_message,
    format_confidence,
    format_reading,
)
from ripplewatch.functions.numeric import round_half_even
from ripplewatch.models.base import ModelError
from ripplewatch.models.baseline import (
    Baseline,
    FeatureScaler,
    FeatureTransformer,
    sigma_clipped_statistics,
    column_statistics,
)
from ripplewatch.operators.electrical import (
    with_expected_ripple,
    with_losses,
    with_device_attributes,
    with_rule_label,
    with_wear,
)
from ripplewatch.operators.features import (
    extract_features,
    feature_names,
    with_input_power_proxy,
    with_power,
)
from ripplewatch.operators.monitor import build_buffered_series, with_model_inputs
from ripplewatch.schema import SENSORS, TABLE_SCHEMAS
from ripplewatch.session import create_local_dataframe
from tests.helpers import collect_sorted


def _make_device_samples(spark, values):
    """Build samples for one device whose four sensors all read ``values``, starting at seq 1."""
    rows = [(1, seq, *[value] * 4) for seq, value in enumerate(values, 1)]
    return create_local_dataframe(
        spark, rows, f"device_id long, seq long, {' double, '.join(SENSORS)} double"
    )


def _make_sample(spark, **readings):
    """Build one sample for an unregistered device, which gets the default design values."""
    column_exprs = {name: f"double({value})" for name, value in readings.items()}
    df = derive(spark.range(1), device_id="id", seq="id", **column_exprs)
    return with_device_attributes(
        df, create_local_dataframe(spark, [], TABLE_SCHEMAS["devices"].toDDL())
    )


def test_power_features(spark):
    sample_df = _make_sample(spark, v_in=24, v_out=12, i_load=2, temp_heatsink=37)
    row = with_power(with_input_power_proxy(sample_df)).first()
    assert (row.p_in, row.p_out, row.temp_rise_per_watt) == (
        12,
        24,
        approx(0.49999998, abs=1e-8),
    )


def test_rolling_features_start_at_first_full_window(spark):
    features_df = extract_features(
        _make_device_samples(spark, range(1, 13)), "device_id"
    )
    assert collect_sorted(
        features_df, "seq", "v_out_mean_10", "v_out_std_10", "v_out_roc"
    ) == [(seq, seq - 4.5, approx(3.027650), 1) for seq in (10, 11, 12)]


@pytest.mark.parametrize("unusable", [None, math.nan, -math.inf, 1e200])
def test_invalid_reading_drops_every_window_containing_it(spark, unusable):
    features_df = extract_features(
        _make_device_samples(spark, [1] * 19 + [unusable] + [1] * 20), "device_id"
    )
    assert [seq for (seq,) in collect_sorted(features_df, "seq")] == [
        *range(10, 20),
        *range(30, 41),
    ]


def test_constant_readings_have_exactly_zero_stddev(spark):
    features_df = extract_features(
        _make_device_samples(spark, [9000.7] + [0.1] * 10), "device_id"
    )
    assert features_df.where("seq = 11").first().i_load_std_10 == 0


def test_buffer_warms_up_then_slides(spark):
    inputs_df = with_model_inputs(
        build_buffered_series(_make_device_samples(spark, range(1, 26)))
    ).to_df()
    rows = collect_sorted(
        inputs_df, "seq", "is_ready", "n_buffered", "v_out_mean", "v_out_std"
    )
    assert [row[1] for row in rows] == [False] * 10 + [True] * 15
    assert rows[10][2:] == (11, 6, approx(3.316625))
    assert rows[24][2:] == (20, 15.5, approx(5.916080))


def test_falls_back_to_last_complete_window_within_buffer(spark):
    series = build_buffered_series(
        _make_device_samples(spark, [1] * 15 + [None] * 2 + [1] * 11)
    )
    ready_df = with_model_inputs(series).to_df().where("is_ready AND seq > 14")
    assert collect_sorted(ready_df.selectExpr("seq", "scored.seq AS frame_seq")) == [
        *((seq, 15) for seq in range(15, 26)),
        (27, 27),
        (28, 28),
    ]


def test_baseline_uses_population_stddev_and_unit_scale_for_constants(spark):
    df = create_local_dataframe(
        spark, [(1, 0.1), (2, 0.1), (3, 0.1)] * 7, "a double, b double"
    )
    baseline = Baseline.from_rows(column_statistics(df, ["a", "b"]).collect())
    assert (baseline.means, baseline.scales) == ((2, 0.1), (approx(0.816497), 1))
    assert collect_sorted(
        baseline.standardize(
            create_local_dataframe(spark, [(3, 2.1)], "a double, b double")
        )
    ) == [(approx(1.224745), 2)]


def test_saved_transformer_preserves_window_and_feature_order(spark, folder):
    samples_df = _make_device_samples(spark, [math.sqrt(n) for n in range(1, 30)])
    fitted = FeatureScaler().fit(samples_df)
    fitted.deploy(folder)
    reloaded = FeatureTransformer.load_current(folder)
    assert reloaded.baseline == fitted.baseline
    assert reloaded.baseline.features == feature_names(5)
    agg_exprs = ("count(*)", "avg(v_out_std_5)", "stddev_pop(v_out_std_5)")
    assert reloaded.transform(samples_df).selectExpr(*agg_exprs).first() == approx(
        (25, 0, 1)
    )


def test_scaler_fit_requires_complete_window(spark):
    with pytest.raises(ModelError, match="no complete rows"):
        FeatureScaler().fit(_make_device_samples(spark, [1, 2, 3]))


def test_sigma_clipping_stops_at_convergence_or_max_rounds(spark):
    df = create_local_dataframe(
        spark,
        [(x, 7) for x in [-1, 1] * 20 + [100, 10_000]],
        "spiky double, flat double",
    )
    assert collect_sorted(sigma_clipped_statistics(df, ["spiky", "flat"])) == [
        ("flat", 42, 42, 0, 7, 1),
        ("spiky", 42, 40, 2, approx(0), approx(1)),
    ]
    actual = collect_sorted(
        sigma_clipped_statistics(df, ["spiky"], max_rounds=1), "n_kept", "n_rounds"
    )
    assert actual == [(41, 1)]


def test_circuit_formulas_at_nominal_operating_point(spark):
    sample_df = _make_sample(
        spark, v_in=24, duty_cycle=0.5, i_load=1.2, v_ripple_pkpk=0.06357
    )
    row = with_losses(with_expected_ripple(sample_df)).first()
    assert (row.v_expected, row.ripple_expected, row.ripple_ratio) == approx(
        (11.928, 0.031785, 2), 1e-4
    )
    losses = (row.fet_loss, row.inductor_loss, row.switching_loss, row.total_loss)
    assert losses == approx((0.0144, 0.072, 0.0288, 0.1152))


def test_wear_scales_design_values(spark):
    sample_df = _make_sample(
        spark, v_in=24, duty_cycle="NULL", i_load=1.2, v_ripple_pkpk=0.1
    )
    worn_df = with_wear(
        sample_df, esr_ratio="5", capacitance_ratio="0.7", rds_ratio="3"
    )
    row = with_losses(with_expected_ripple(worn_df)).first()
    assert (row.v_expected, row.fet_loss, row.ripple_expected) == approx(
        (11.904, 0.0432, 0.1535), 1e-4
    )


@pytest.mark.parametrize(
    ("esr", "capacitance", "rds", "temp", "label"),
    [
        (1.5, 0.8, 1.3, 85, "Healthy"),
        ("NULL", 1, "NULL", "NULL", "Healthy"),
        (2, 1, 3, 90, "Capacitor_Degradation"),
        (1, 0.7, 1, 25, "Capacitor_Degradation"),
        (1, 1, 3, 90, "MOSFET_Degradation"),
        (1, 1, 1, 85.1, "Overheat"),
    ],
)
def test_fault_rule_uses_strict_thresholds_and_first_match(
    spark, esr, capacitance, rds, temp, label
):
    sample_df = _make_sample(
        spark, esr_internal_truth=esr, r_ds_internal_truth=rds, temp_heatsink=temp
    )
    sample_df = derive(sample_df, r_c_esr_nominal="1D", r_ds_on_nominal="1D")
    assert with_rule_label(sample_df, f"{capacitance}D").first().fault_label == label


def test_rounding_and_display_formatting(spark):
    expected = {
        round_half_even("0.125D", 2): 0.12,
        round_half_even("1.015D", 2): 1.01,
        format_reading("1234.125D", 2, "V"): "1234.12V",
        format_reading("-0.004D", 2, "A"): "0.00A",
        format_reading("double('nan')", 1): "N/A",
        format_reading("double(NULL)", 1): "N/A",
        format_confidence("0.97D"): "0.97",
        format_confidence("1D"): "1.0",
        format_confidence("double(NULL)"): "",
        alert_message(
            "'Overheat'", "-0.05D"
        ): "ALERT: Overheat detected! Anomaly Score: -0.05",
        alert_message(
            "'Overheat'", "0D"
        ): "ALERT: Overheat detected! Anomaly Score: -0.0",
    }
    assert list(spark.range(1).selectExpr(*expected).first()) == list(expected.values())
