"""Test the monitor's lookback-buffer model inputs against Spark window function results."""

import re

import numpy as np
import pyarrow as pa
import pytest

from ripplewatch.models.forest import Forest
from ripplewatch.operators.features import LIFE_FEATURES, feature_names
from ripplewatch.operators.monitor import (
    VERDICT_COLUMNS,
    build_buffered_series,
    monitor_series,
    with_model_inputs,
    with_verdicts,
)
from ripplewatch.operators.trailing import LookbackBuffer
from ripplewatch.plans.fleet import fault_episodes
from ripplewatch.schema import SENSORS
from tests.helpers import get_physical_plan, collect_sorted


def _samples(spark):
    """Generate one long, two short and one single-row series with missing and extreme values."""
    rng = np.random.default_rng(1)
    device_ids = np.repeat(np.arange(4), [400, 12, 1, 37])
    values = rng.normal([12, 2, 0.03, 50], [0.05, 0.5, 0.01, 9], (len(device_ids), 4)).T
    values[rng.random(values.shape) < 0.008] = np.nan
    values[0, 100:125], values[:2, 200], values[:2, 300] = np.nan, 1e200, (1, -1e-6)
    keys = {"device_id": device_ids, "seq": np.arange(len(device_ids))}
    return spark.createDataFrame(pa.table(keys | dict(zip(SENSORS, values))))


@pytest.mark.parametrize("window", [2, 10, 19])
def test_lookback_features_match_window_functions_exactly(spark, window):
    inputs_df = with_model_inputs(
        build_buffered_series(_samples(spark)), window
    ).to_df()
    feature_exprs = (
        f"IF(is_ready, scored.{name}, NULL) AS _{name}"
        for name in feature_names(window)
    )
    row_number_expr = "row_number() OVER (PARTITION BY device_id ORDER BY seq)"
    table = inputs_df.selectExpr(
        "seq", row_number_expr, *SENSORS, *feature_exprs, *LIFE_FEATURES
    ).toArrow()
    matrix = np.array(
        [column.to_numpy() for column in table.sort_by("seq").columns[1:]]
    )
    buffer = LookbackBuffer()
    batches = [
        buffer.extended(batch) for batch in np.array_split(matrix[:5], 60, axis=1)
    ]
    actual = np.hstack(
        [np.vstack([x.frames(window), x.life_features()]) for x in batches]
    )
    np.testing.assert_array_equal(actual, matrix[5:])


@pytest.mark.parametrize("wanted", ["true", "IF(seq % 10 = 0, true, NULL)"])
def test_verdicts_are_independent_of_batches_blocks_and_downstream_filters(
    cramped, models, wanted
):
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    columns = ("seq", *VERDICT_COLUMNS)
    series = build_buffered_series(_samples(cramped))
    original_batch_size = cramped.conf.get(batch_size_key)
    expected_df = with_verdicts(with_model_inputs(series).where(wanted).rows, models)
    cramped.conf.set(batch_size_key, "7")
    try:
        actual = collect_sorted(
            monitor_series(series, models, wanted=wanted).rows.where("seq % 3 > 0"),
            *columns,
        )
    finally:
        cramped.conf.set(batch_size_key, original_batch_size)
    assert actual == collect_sorted(expected_df.where("seq % 3 > 0"), *columns)


def test_lookback_buffer_rejects_sequence_gap():
    with pytest.raises(RuntimeError, match="in order"):
        LookbackBuffer().extended(np.tile([1.0, 2.0, 4.0], (5, 1)))


def test_fault_episodes_plan_has_no_sliding_window_or_sort_aggregates(spark, small_dir):
    plan = get_physical_plan(fault_episodes(spark, small_dir))
    assert not re.search(r"stddev_samp\(|avg\(|SortAggregate", plan)


@pytest.mark.parametrize(
    "limits",
    [[0.5], [-1, 0, 1e-9, 2e-9, 3], [-np.inf, 1, np.inf], [-1e308, 1e308], [0, 5e-324]],
)
def test_large_batch_is_split_correctly_at_every_threshold(limits):
    limits, node_ids = np.array(limits, float), np.arange(3 * len(limits))
    is_root = node_ids % 3 == 0
    children = (node_ids + is_root, node_ids + 2 * is_root)
    node_values = node_ids % 3 - 1.0
    stumps = Forest(
        0 * node_ids,
        limits.repeat(3),
        *children,
        1 + is_root,
        node_values,
        node_ids[is_root],
    )
    boundary_values = [
        limits,
        np.nextafter(limits, np.inf),
        np.nextafter(limits, -np.inf),
    ]
    values = np.concatenate(
        [*boundary_values, [np.nan, np.inf, -np.inf], np.linspace(-5, 5, 5000)]
    )
    actual = list(stumps.leaf_values(values[None]))
    np.testing.assert_array_equal(actual, ~(values <= limits[:, None]))
