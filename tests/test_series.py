"""Tests that series split into blocks give the same results as one window partition per series."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest

from ripplewatch.operators.cuts import BLOCK_COLUMN
from ripplewatch.operators.drift import detect_cusum_alarms
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.ordering import (
    exact_quantile,
    get_last_rows,
    get_top_n_per_key,
    with_rank,
)
from ripplewatch.operators.series import (
    LENGTH,
    POSITION,
    SeriesAggregate,
    Series,
    build_sample_series,
)
from ripplewatch.operators.stretches import summarize_segments
from ripplewatch.session import create_local_dataframe
from tests.helpers import count_operators, get_physical_plan, collect_sorted


@pytest.fixture(params=[1, 2])
def units(request) -> dict[str, list[tuple[int, int | None]]]:
    """Return (seq, value) series with string keys, large gaps in seq, repeated values and nulls."""
    rng = Random(request.param)
    samples_by_key = {}
    for key, length in (("busy", 150), ("q\"uote's", 30), ("", 7), ("é", 1)):
        gaps = rng.choices((1, 1, 1, 2, 10**15), k=length)
        values = [
            v
            for _ in gaps
            for v in [rng.choice((0, 1, 5, None))] * rng.choice((1, 2, 14))
        ]
        samples_by_key[key] = list(
            zip(accumulate(gaps, initial=-(2**63)), values[:length])
        )
    return samples_by_key


def _make_split_series(session, samples_by_key, overlap=0) -> Series:
    rows = [
        (key, *sample) for key, samples in samples_by_key.items() for sample in samples
    ]
    Random(0).shuffle(rows)
    series = Series.split(
        create_local_dataframe(session, rows, "unit string, seq long, x long"),
        ["unit"],
        overlap=overlap,
    )
    assert len(series.cuts.starts) > 20
    return series


@pytest.mark.parametrize("length", [2, 20])
def test_window_frames_span_multiple_blocks(cramped, units, length):
    series = _make_split_series(cramped, units, overlap=length - 1)
    windowed = series.derive(frame=f"collect_list(seq) {series.trailing(length)}")
    assert collect_sorted(windowed.to_df(), "unit", "frame") == sorted(
        (key, [seq for seq, _ in samples[max(0, end - length) : end]])
        for key, samples in units.items()
        for end in range(1, len(samples) + 1)
    )


def test_rejects_window_frame_exceeding_overlap(spark):
    series = Series.split(
        create_local_dataframe(spark, [(1, 1)], "unit long, seq long"),
        ["unit"],
        overlap=4,
    )
    series.trailing(5)
    for build_oversized_frame in (
        lambda: series.trailing(6),
        lambda: series.where("seq > 0").trailing(2),
    ):
        with pytest.raises(ValueError, match="overlap"):
            build_oversized_frame()


def test_aggregates_span_entire_series(cramped, units):
    series = _make_split_series(cramped, units, overlap=3).with_along(
        position=POSITION,
        length=LENGTH,
        highest=SeriesAggregate("max", "x", "earlier"),
        next_seq=SeriesAggregate("min", "seq", "later"),
    )
    assert collect_sorted(
        series.to_df(), "unit", "position", "length", "highest", "next_seq"
    ) == sorted(
        (
            key,
            i,
            len(samples),
            max((x for _, x in samples[:i] if x is not None), default=None),
            min((seq for seq, _ in samples[i + 1 :]), default=None),
        )
        for key, samples in units.items()
        for i in range(len(samples))
    )


def test_segments_are_merged_across_blocks(cramped, units):
    segments_df = summarize_segments(
        _make_split_series(cramped, units), "coalesce(x, -1)", {}, keep="n_samples > 1"
    )
    runs = (
        (key, [seq for seq, _ in run], samples[-1][0])
        for key, samples in units.items()
        for _, run in groupby(samples, lambda sample: sample[1])
    )
    assert collect_sorted(segments_df) == sorted(
        (key, run[0], run[-1], len(run), run[-1] == last_seq)
        for key, run, last_seq in runs
        if len(run) > 1
    )


def test_cusum_carries_across_blocks(cramped, units):
    expected = []
    for key, samples in sorted(units.items()):
        sums, onset, alarm = [0], None, None
        for seq, x in samples:
            if x is not None:
                onset = seq if sums[-1] == 0 and alarm is None else onset
                sums.append(max(0, sums[-1] + x - 2))
                alarm = seq if sums[-1] > 20 and alarm is None else alarm
        if len(sums) > 1:
            expected.append(
                (key, len(sums) - 1, alarm and onset, alarm, max(sums), sums[-1])
            )
    assert (
        collect_sorted(
            detect_cusum_alarms(
                _make_split_series(cramped, units), "x", slack=2, limit=20
            )
        )
        == expected
    )


def test_extreme_negative_outlier_only_resets_cusum(spark):
    rows = [(1, seq, z) for seq, z in enumerate([30, -3e38, 32.5, 32.5])]
    series = Series.split(
        create_local_dataframe(spark, rows, "unit int, seq int, z double"), ["unit"]
    )
    assert collect_sorted(detect_cusum_alarms(series, "z")) == [(1, 4, 2, 3, 61, 61)]


def test_get_last_rows(cramped, units):
    last_rows_df = get_last_rows(_make_split_series(cramped, units, overlap=2))
    assert collect_sorted(last_rows_df) == sorted(
        (key, *samples[-1]) for key, samples in units.items()
    )


@pytest.mark.parametrize("share", [0.0, 0.01, 0.5, 1.0])
def test_exact_quantile_matches_numpy_interpolation(cramped, share):
    rng = Random(3)
    groups = {
        1: [rng.random() for _ in range(200)],
        2: [0.5] * 50 + [-1.0, 2.0],
        3: [4.0],
    }
    rows = [(key, x) for key, values in groups.items() for x in [*values, None]]
    actual = collect_sorted(
        exact_quantile(
            create_local_dataframe(cramped, rows, "key int, x double"),
            ["key"],
            "x",
            share,
        )
    )
    assert actual == [
        (key, len(values), pytest.approx(np.quantile(values, share), abs=1e-15))
        for key, values in groups.items()
    ]


def test_ranks_have_no_gaps(cramped):
    ranked_df = with_rank(cramped.range(100), "rank", ["-(id % 7)", "id"], start=1)
    expected_order = sorted(range(100), key=lambda n: (-(n % 7), n))
    assert collect_sorted(ranked_df, "rank", "id") == list(enumerate(expected_order, 1))


def test_top_n_rejects_limit_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        get_top_n_per_key(spark.range(1), ["id"], "id", 5000, "place")


def _make_skewed_deliveries(spark, seq_expr: str):
    """Return 300,000 delivery records, a third of them from device 0."""
    return spark.range(300_000).selectExpr(
        "id AS ingest_id",
        "IF(id % 3 = 0, 0, 1 + id % 1000) AS device_id",
        f"{seq_expr} AS seq",
    )


@pytest.mark.parametrize("seq", ["id", "id * id * 1000"], ids=["dense", "sparse"])
def test_skewed_device_is_split_into_balanced_blocks(spark, seq):
    series = build_sample_series(
        _make_skewed_deliveries(spark, seq), "device_id", overlap=19
    )
    block_sizes = collect_sorted(
        series.rows.where("device_id = 0").groupBy(BLOCK_COLUMN).count(), "count"
    )
    assert len(block_sizes) >= 10
    assert max(block_sizes)[0] < 15_000
    assert count_operators(series.to_df(), "Exchange") == 1


def test_heavily_duplicated_key_is_deduplicated_before_shuffle(spark):
    series = build_sample_series(
        _make_skewed_deliveries(spark, "IF(id % 3 = 0, 5, id)"), "device_id"
    )
    assert (
        "partial_min_by" in get_physical_plan(series.to_df()).rpartition("Exchange")[2]
    )
    assert collect_sorted(
        series.to_df().where("device_id = 0"), "seq", "ingest_id"
    ) == [(5, 0)]


def test_lookup_join_broadcasts_small_table_and_salts_large_table(spark, cramped):
    def build_join(session):
        lookup_df = session.range(0, 1001, 2).selectExpr(
            "id AS device_id", "id + 1 AS value"
        )
        return lookup_join(
            _make_skewed_deliveries(session, "id"),
            lookup_df,
            ["device_id"],
            ["seq"],
            "left",
        )

    assert count_operators(build_join(spark), "Exchange") == 0
    salted_df = build_join(cramped)
    assert "hashpartitioning(device_id" in get_physical_plan(salted_df)
    assert (
        salted_df.where("device_id = 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    agg_exprs = ("count(*)", "count(value)", "count_if(value != device_id + 1)")
    actual = collect_sorted(
        salted_df.selectExpr(*agg_exprs).toDF("n", "found", "wrong")
    )
    assert actual == [(300_000, 200_000, 0)]
