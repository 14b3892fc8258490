"""Test reports on small synthetic datasets against hand-computed results."""

import pytest

from ripplewatch.operators.backtests import (
    compute_detection_delays,
    compute_warning_lead_times,
)
from ripplewatch.operators.lifecycle import lifetimes, compute_survival_curve
from ripplewatch.operators.monitor import find_verdict_corrections
from ripplewatch.operators.series import Series
from ripplewatch.plans.electrical import load_step_response
from ripplewatch.plans.lives import degradation_trends
from ripplewatch.session import create_local_dataframe
from tests.helpers import collect_sorted, write_table

RED = "Fault Detected"
GREEN = "Healthy"
WORN = "Capacitor_Degradation"


def test_load_step_requires_twenty_consecutive_samples(spark, tmp_path):
    def make_device_rows(device_id, seqs, is_high_load):
        return [
            {"device_id": device_id, "seq": seq, "ingest_id": 100 * device_id + seq}
            | (
                {"i_load": 5.0, "v_out": 11.6}
                if is_high_load(seq)
                else {"i_load": 1.0, "v_out": 12.0}
            )
            for seq in seqs
        ]

    step_rows = make_device_rows(1, range(20), lambda seq: seq >= 10)
    gap_rows = make_device_rows(2, [*range(10), *range(11, 21)], lambda seq: seq >= 10)
    spike_rows = make_device_rows(3, range(30), lambda seq: seq == 15)
    write_table(tmp_path, "telemetry", step_rows + gap_rows + spike_rows)
    (actual,) = collect_sorted(load_step_response(spark, str(tmp_path)))
    assert actual == pytest.approx((1, 10, "up", 1, 5, 12, 11.6, 0.4 / 4))


def test_ripple_trend_weights_cycles_equally(spark, tmp_path):
    ripple_rows = [(1, 0, 1.0), (1, 0, 3.0), (1, 1, 2.0), (1, 2, 5.0), (1, 3, None)]
    ripple_rows += [(2, 0, 4.0), (2, 1, 4.0), (3, 0, 1.0)]
    columns = ("seq", "life_id", "cycle_id", "v_ripple_pkpk")
    records = [
        dict(zip(columns, (seq, *row), strict=True))
        for seq, row in enumerate(ripple_rows)
    ]
    write_table(tmp_path, "life_samples", records)
    rising, flat, single_cycle = collect_sorted(
        degradation_trends(spark, str(tmp_path))
    )
    # The least-squares fit of (0, 2), (1, 2) and (2, 5) is 1.5 + 1.5 x, which reaches 6 at x = 3.
    assert rising == pytest.approx((1, 3, 1.5, 1.5, 0.75, 3))
    assert (flat, single_cycle) == (
        (2, 2, 0, 4, None, None),
        (3, 1, None, None, None, None),
    )


def test_detection_delay_counts_samples_ignoring_sequence_gaps(cramped):
    rows = [
        (1, 1, GREEN, RED, WORN),
        (1, 2, GREEN, GREEN, "None"),
        (1, 5, "Overheat", GREEN, "None"),
        (1, 6, GREEN, GREEN, "None"),
        (1, 90, WORN, RED, WORN),
        (1, 91, WORN, RED, "Overheat"),
        (2, 1, WORN, GREEN, "None"),
        (3, 1, GREEN, RED, WORN),
    ]
    schema = (
        "device_id long, seq long, fault_label string, status string, fault_type string"
    )
    delays_df = compute_detection_delays(
        Series.split(create_local_dataframe(cramped, rows, schema), ["device_id"])
    )
    assert collect_sorted(delays_df) == [
        (1, 5, "Overheat", 90, WORN, 2, 1),
        (2, 1, WORN, None, None, None, 0),
    ]


def test_backtest_uses_first_capacitor_warning(spark):
    rows = [
        (1, 0, 0, 9, False, "Buffering", None, None),
        (1, 1, 2, 7, True, RED, "Overheat", 8.0),
        (1, 2, 6, 3, True, RED, WORN, 0.5),
        (1, 3, 9, 0, True, RED, WORN, 1.0),
        (2, 0, 0, 0, False, "Buffering", None, None),
    ]
    schema = (
        "life_id long, seq long, cycle_id long, rul long, is_ready boolean,"
        " status string, fault_type string, rul_prediction double"
    )
    lead_times_df = compute_warning_lead_times(
        Series.short(create_local_dataframe(spark, rows, schema), ["life_id"])
    )
    assert collect_sorted(lead_times_df) == [
        (1, 3, 3, 6, 3, (1 + 2.5 + 1) / 3),
        (2, 0, 0, None, None, None),
    ]


def test_censored_life_counts_as_at_risk_but_not_as_failure(spark):
    rows = [(1, 1, 0.19), (2, 1, 0.1), (3, 3, None), (4, 5, 0.18), (5, -1, 0.2)]
    summaries_df = create_local_dataframe(
        spark, rows, "life_id long, last_cycle long, final_esr double"
    )
    first, second, last = collect_sorted(
        compute_survival_curve(lifetimes(summaries_df))
    )
    assert first == pytest.approx((2, 4, 1, 1, 3 / 4, 3 / 4 * (1 / 12) ** 0.5))
    assert second == pytest.approx((4, 2, 1, 0, 3 / 8, 3 / 8 * (1 / 12 + 1 / 2) ** 0.5))
    assert last == (6, 1, 1, 0, 0, None)


def test_corrections_include_only_changed_alerts(spark):
    def make_verdicts(*rows):
        df = create_local_dataframe(
            spark, rows, "seq long, status string, fault_type string"
        )
        return df.selectExpr(
            "*", "1 AS device_id", "0 AS ingest_id", "rand() AS anomaly_score"
        )

    live_df = make_verdicts((1, RED, WORN), (2, RED, WORN), (3, RED, WORN))
    final_df = make_verdicts(
        (1, RED, WORN), (2, RED, "Overheat"), (3, GREEN, "None"), (4, RED, WORN)
    )
    assert collect_sorted(
        find_verdict_corrections(live_df, final_df), "seq", "correction", "live_status"
    ) == [
        (2, "renamed", RED),
        (3, "withdrawn", RED),
        (4, "missed", "Processing..."),
    ]
