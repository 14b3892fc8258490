"""Known-answer tests for power spectra, mergeable daily summaries and replacement policies."""

import cmath
import math
from datetime import date

import numpy as np
import pytest

from ripplewatch.operators.cuts import MIN_BLOCK_ROWS_SETTING
from ripplewatch.operators.replacement import compute_replacement_outcomes
from ripplewatch.operators.series import Series
from ripplewatch.operators.spectra import Spectrum
from ripplewatch.operators.summaries import (
    SKETCH_BITS,
    roll_up_summaries,
    build_site_day_summaries,
)
from ripplewatch.plans.fleet import faulty_device_rollup
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.storage import materialize
from tests.helpers import SqlResults, count_operators, collect_sorted

EXACT_ROLLUP_SQL = """
WITH verdicts AS (
    SELECT *, status = 'Fault Detected' AS is_fault, date_trunc('week', received_on)::DATE AS week
    FROM batch_monitor JOIN designed_samples USING (device_id, seq)
), levels AS (
    SELECT 'site_week' AS level, site AS place, week AS period, * FROM verdicts
    UNION ALL SELECT 'site_total', site, NULL, * FROM verdicts
    UNION ALL SELECT 'fleet_day', '', received_on, * FROM verdicts
    UNION ALL SELECT 'fleet_week', '', week, * FROM verdicts
    UNION ALL SELECT 'fleet_total', '', NULL, * FROM verdicts
)
SELECT
    level, place, coalesce(period, min(received_on)), count(*), count(*) FILTER (is_fault),
    count(DISTINCT device_id), count(DISTINCT device_id) FILTER (is_fault)
FROM levels
GROUP BY level, place, period
"""


def assert_close_estimates(actual, expected):
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[6] <= actual_row[5]
        for estimate, exact_count in zip(actual_row[5:], expected_row[5:]):
            assert abs(estimate - exact_count) <= 0.03 * exact_count


@pytest.mark.parametrize("data", ["small_dir", "rough_dir"])
def test_rollup_approximates_exact_counts_and_reads_only_summaries(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    rollup_df = faulty_device_rollup(spark, data_dir)
    expected = SqlResults(data_dir)
    assert expected["site_health_daily"].num_rows
    assert_close_estimates(
        collect_sorted(rollup_df),
        sorted(expected.connection.sql(EXACT_ROLLUP_SQL).fetchall()),
    )
    assert all("/site_days.parquet/" in path for path in rollup_df.inputFiles())
    assert count_operators(rollup_df, "Exchange") == 1


def test_high_cardinality_summaries_stay_small_and_merge_across_loads(spark):
    def build_summaries(start_id: int, end_id: int, day: str):
        verdicts_df = spark.range(start_id, end_id).selectExpr(
            "id AS device_id",
            "0L AS seq",
            f"timestamp_ntz '{day} 23:59:59' AS received_at",
            "IF(id % 4 = 0, 'Fault Detected', 'Healthy') AS status",
        )
        return build_site_day_summaries(
            verdicts_df,
            create_local_dataframe(spark, [], "device_id long, site string"),
        )

    sunday = date(2025, 3, 9)
    monday = date(2025, 3, 10)
    sunday_df = build_summaries(0, 200_000, sunday).union(
        build_summaries(100_000, 300_000, sunday)
    )
    summaries_df = materialize(
        sunday_df.union(build_summaries(280_000, 320_000, monday))
    )
    assert (
        summaries_df.selectExpr("max(length(devices))").first()[0]
        < 2**SKETCH_BITS + 100
    )
    assert_close_estimates(
        collect_sorted(roll_up_summaries(summaries_df).where("site != ''")),
        [
            ("site_total", "unknown", sunday, 440_000, 110_000, 320_000, 80_000),
            (
                "site_week",
                "unknown",
                date(2025, 3, 3),
                400_000,
                100_000,
                300_000,
                75_000,
            ),
            ("site_week", "unknown", monday, 40_000, 10_000, 40_000, 10_000),
        ],
    )
    assert roll_up_summaries(summaries_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("hertz", "band"), [(2, 0), (10, 0), (12, 1), (40, 3), (50, 4)]
)
def test_pure_tone_variance_falls_in_single_band(hertz, band):
    tone = 32 + 3 * np.cos(2 * np.pi * hertz * np.arange(50) / 100)
    expected = np.eye(5)[band] * tone.var()
    np.testing.assert_allclose(Spectrum().powers(tone[None])[0], expected, atol=1e-12)


def test_band_powers_match_direct_dft_across_blocks_batches_and_gaps(spark):
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_SETTING, "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    noise = np.random.default_rng(0).normal(size=300).tolist()
    series = {
        "noisy": {
            seq: None if seq == 40 else x for seq, x in enumerate(noise) if seq % 97
        },
        "flat": dict.fromkeys(range(20), 0.1),
        "short": dict(enumerate(noise[:6])),
    }
    rows = [
        (name, *sample)
        for name, samples in series.items()
        for sample in samples.items()
    ]
    df = create_local_dataframe(session, rows, "name string, seq long, x double")
    blocks = Series.split(df, ["name"], overlap=6)
    assert blocks.cuts.starts
    actual = collect_sorted(Spectrum(frame=7, band_hz=30).of(blocks, "x"))

    frames = ([series["noisy"].get(seq + j) for j in range(7)] for seq in range(300))
    frames = [frame for frame in frames if None not in frame]

    def compute_bin_power(k: int) -> float:
        dft_basis = [cmath.exp(-2j * math.pi * j * k / 7) for j in range(7)]
        return np.mean(
            [2 * abs(np.dot(x - np.mean(x), dft_basis)) ** 2 / 49 for x in frames]
        )

    low = compute_bin_power(1) + compute_bin_power(2)
    high = compute_bin_power(3)
    assert low + high == pytest.approx(np.var(frames, axis=1).mean())
    assert actual == [
        ("flat", 30, 14, 0, None),
        ("flat", 60, 14, 0, None),
        (
            "noisy",
            30,
            len(frames),
            pytest.approx(low),
            pytest.approx(low / (low + high)),
        ),
        (
            "noisy",
            60,
            len(frames),
            pytest.approx(high),
            pytest.approx(high / (low + high)),
        ),
    ]


def test_replacement_outcomes_match_hand_computed_values(spark):
    # Predicted RUL drops early for life 1 and only on the last cycle for life 2.
    # Life 3 is censored (stopped before failure).
    predictions = {1: [5.0, 2.0, 3.0, 0.1, 0.0], 2: [9.0, 9.0, -1.0], 3: [0.0, 0.0]}
    cycles = [
        (life_id, len(values) - 1 - cycle, value)
        for life_id, values in predictions.items()
        for cycle, value in enumerate(values)
    ]
    predictions_df = create_local_dataframe(
        spark, cycles, "life_id long, rul long, rul_prediction double"
    )
    failures_df = create_local_dataframe(
        spark, [(1, 5), (2, 3), (4, 2)], "life_id long, lifetime long"
    )
    assert collect_sorted(
        compute_replacement_outcomes(predictions_df, failures_df, max_limit=3)
    ) == [
        (0, 3, 0, 3, 0, 10, 300),
        (1, 3, 1, 2, 1, 9, pytest.approx(2000 / 9)),
        (2, 3, 1, 2, 3, 7, pytest.approx(2000 / 7)),
        (3, 3, 1, 2, 3, 7, pytest.approx(2000 / 7)),
    ]
