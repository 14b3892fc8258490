"""Tests that percentiles from merged daily quantile sketches stay within the rank error bound."""

from datetime import date

import numpy as np
import pytest

from ripplewatch.operators.envelopes import (
    PERCENTILES,
    roll_up_envelopes,
    build_site_day_envelopes,
)
from ripplewatch.plans.fleet import sensor_envelope_rollup
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.storage import materialize
from tests.helpers import SqlResults, count_operators, collect_sorted, write_table

RANK_ERROR = 0.005

ALL_VALUES_SQL = """
WITH readings AS (
    SELECT site, received_on, date_trunc('week', received_on)::DATE AS week, sensor, reading
    FROM designed_samples
    UNPIVOT (reading FOR sensor IN (v_out, i_load, v_ripple_pkpk, temp_heatsink))
), levels AS (
    SELECT 'site_week' AS level, site AS place, week AS period, * FROM readings
    UNION ALL SELECT 'site_total', site, NULL, * FROM readings
    UNION ALL SELECT 'fleet_day', '', received_on, * FROM readings
    UNION ALL SELECT 'fleet_week', '', week, * FROM readings
    UNION ALL SELECT 'fleet_total', '', NULL, * FROM readings
)
SELECT level, place, coalesce(period, min(received_on)), sensor, list(reading ORDER BY reading)
FROM levels
GROUP BY level, place, period, sensor
"""


def assert_envelopes(actual_rows, expected_groups):
    assert [row[:4] for row in actual_rows] == [group[:4] for group in expected_groups]
    for row, (*_, values) in zip(actual_rows, expected_groups):
        n_values, min_value, *estimates, max_value = row[4:]
        assert (n_values, min_value, max_value) == (len(values), values[0], values[-1])
        for percentile, estimate in zip(PERCENTILES, estimates, strict=True):
            low_rank, high_rank = (
                np.searchsorted(values, estimate, side) for side in ("left", "right")
            )
            assert low_rank < high_rank
            assert (
                low_rank / n_values - RANK_ERROR
                < percentile / 100
                < high_rank / n_values + RANK_ERROR
            )


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "small_dir"), ("cramped", "rough_dir")]
)
def test_rollup_is_within_rank_error_and_reads_only_daily_summaries(
    request, session, data
):
    session, data_dir = map(request.getfixturevalue, (session, data))
    rollup_df = sensor_envelope_rollup(session, data_dir)
    sql_results = SqlResults(data_dir)
    assert sql_results["designed_samples"].num_rows
    assert_envelopes(
        collect_sorted(rollup_df),
        sorted(sql_results.connection.sql(ALL_VALUES_SQL).fetchall()),
    )
    assert all(
        "/site_day_envelopes.parquet/" in path for path in rollup_df.inputFiles()
    )
    assert count_operators(rollup_df, "Exchange") == 1


def test_late_data_merges_into_its_day_and_sketch_size_is_bounded(spark):
    def build_summaries(start: int, stop: int, day: date):
        samples_df = spark.range(start, stop).selectExpr(
            "1L AS device_id",
            "id AS seq",
            f"timestamp_ntz '{day} 23:59:59' AS received_at",
            "double(id * id) AS v_out",
            "double(NULL) AS i_load",
        )
        sites_df = create_local_dataframe(
            spark, [(1, "north")], "device_id long, site string"
        )
        return build_site_day_envelopes(samples_df, sites_df, ["v_out", "i_load"])

    sunday = date(2025, 3, 9)
    monday = date(2025, 3, 10)
    on_time_df = build_summaries(0, 700_000, sunday).union(
        build_summaries(900_000, 900_003, monday)
    )
    stored_df = materialize(on_time_df.union(build_summaries(700_000, 900_000, sunday)))
    assert stored_df.selectExpr("max(length(sketch))").first()[0] < 21_000
    values = np.arange(900_003) ** 2
    assert_envelopes(
        collect_sorted(roll_up_envelopes(stored_df).where("site != ''")),
        [
            ("site_total", "north", sunday, "v_out", values),
            ("site_week", "north", date(2025, 3, 3), "v_out", values[:-3]),
            ("site_week", "north", monday, "v_out", values[-3:]),
        ],
    )


def test_rollup_is_empty_for_empty_input(spark, tmp_path):
    for table in ("telemetry", "devices"):
        write_table(tmp_path, table, [])
    assert sensor_envelope_rollup(spark, str(tmp_path)).collect() == []
