"""Test as-of and overlap joins against brute-force references, and the reports that use them."""

import random
import re
from datetime import timedelta

import pytest

from ripplewatch.operators.asof import asof_join
from ripplewatch.operators.context import with_next_upload, with_overlapping_overtemp
from ripplewatch.operators.cuts import MIN_BLOCK_ROWS_SETTING
from ripplewatch.operators.intervals import overlap_join, with_uncovered_start
from ripplewatch.operators.joins import tiled_join
from ripplewatch.plans.context import capture_last_verdict
from ripplewatch.plans.live import stream_monitor
from ripplewatch.session import run_concurrently, create_local_dataframe
from ripplewatch.sources.tables import read_table
from tests.helpers import get_physical_plan, collect_sorted
from tests.rough_data import START


def timestamp_at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def draw_skewed_key(rng):
    """Return a random join key, skewed so that about a third of rows share one hot key."""
    return rng.choice(
        ["hot", rng.choice([None, "a", "A", "a "]), str(rng.randint(0, 30))]
    )


@pytest.mark.parametrize(
    ("direction", "allow_equal", "tolerance"),
    [
        ("backward", True, None),
        ("backward", False, 3),
        ("forward", True, 0),
        ("forward", False, None),
    ],
)
def test_asof_join_matches_brute_force_with_ties_and_nulls(
    cramped, direction, allow_equal, tolerance
):
    rng = random.Random(0)
    sign = 1 if direction == "backward" else -1
    left, right = (
        [
            (row_id, draw_skewed_key(rng), rng.choice([None, 7, *range(-5, 15)]))
            for row_id in range(200)
        ]
        for _ in range(2)
    )
    left += left[:20]

    def find_match(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (sign * (time - t), -sign * row_id)
            for row_id, k, t in right
            if k == key and t is not None
        ]
        allowed_gaps = range(
            not allow_equal, 99 if tolerance is None else tolerance + 1
        )
        matches = [
            candidate for candidate in candidates if candidate[0] in allowed_gaps
        ]
        return abs(min(matches)[1]) if matches else None

    dfs = (
        create_local_dataframe(cramped, rows, "no int, key string, time long")
        for rows in (left, right)
    )
    tolerance_expr = None if tolerance is None else str(tolerance)
    joined_df = asof_join(
        *dfs, ["key"], "time", "time", "no", direction, allow_equal, tolerance_expr
    )
    actual = collect_sorted(joined_df.selectExpr("no", "match.no AS other"))
    assert actual == [
        (row_id, find_match(key, time))
        for row_id, key, time in sorted(left, key=lambda r: r[0])
    ]
    assert not re.search("CartesianProduct|NestedLoop", get_physical_plan(joined_df))


def make_intervals(seed: int) -> list[tuple]:
    """Generate random intervals ranging from zero-length to extremely long.

    Many share endpoints, and some are invalid (null end or negative length).
    """
    rng, rows = random.Random(seed), []
    for row_id in range(120):
        start = rng.choice([0, 64, rng.randint(-300, 300), -(10**17)])
        length = rng.choice(
            [0, 0, 1, 63, 64, -1, rng.randint(0, 500), 10**17, 3 * 10**17]
        )
        rows.append(
            (
                row_id,
                draw_skewed_key(rng),
                start,
                None if row_id % 40 == 0 else start + length,
            )
        )
    return rows


def test_overlap_join_returns_each_pair_exactly_once(cramped):
    left, right = make_intervals(1), make_intervals(2)
    expected = [
        (left_id, right_id)
        for left_id, left_key, left_start, left_end in left
        for right_id, right_key, right_start, right_end in right
        if None not in (left_key, left_end, right_end) and left_key == right_key
        if max(left_start, right_start) <= min(left_end, right_end)
    ]
    schema = "no int, key string, start long, end long"
    joined_df = overlap_join(
        *(create_local_dataframe(cramped, rows, schema) for rows in (left, right)),
        ["key"],
    )
    assert (
        collect_sorted(joined_df.selectExpr("left.no", "right.no AS other")) == expected
    )
    assert not re.search("CartesianProduct|NestedLoop", get_physical_plan(joined_df))


def test_tiled_join_spreads_key_skewed_on_both_sides_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_SETTING, "3")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df, right_df = (
        session.range(40).selectExpr("id DIV 99 AS key", f"id AS {x}") for x in "ab"
    )
    joined_df = tiled_join(left_df, right_df, ["key"]).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = joined_df.toPandas()
    assert len(rows) == len(rows.drop_duplicates(["a", "b"])) == 1600
    assert rows.task.value_counts().max() < 1600 / 4


def test_uncovered_lengths_sum_to_interval_union_length(cramped):
    rng = random.Random(3)
    starts = (rng.randint(0, 400) for _ in range(90))
    rows = [
        (i % 2, start, start + rng.choice([0, 3, 9, 40]))
        for i, start in enumerate(starts)
    ]
    df = create_local_dataframe(
        cramped, rows + rows[:9], "key int, start long, end long"
    )
    lengths_df = with_uncovered_start(df, ["key"]).selectExpr(
        "key", "end - uncovered_start AS n"
    )
    covered = [
        {t for k, a, b in rows if k == key for t in range(a, b)} for key in (0, 1)
    ]
    assert collect_sorted(lengths_df.groupBy("key").sum("n")) == list(
        enumerate(map(len, covered))
    )


def test_overlapping_overtemp_matches_hand_computed_values(spark):
    time_fields = "started_at timestamp_ntz, ended_at timestamp_ntz"
    schema = f"device_id long, first_seq long, site string, {time_fields}"
    episodes = [
        (1, "A", 10, 20),
        (1, "A", None, None),
        (4, None, 10, 20),
        (6, "a", 10, 20),
    ]
    overtemp_intervals = [
        (1, "A", 0, 12.5, 90.0),
        (2, "A", 1, 9.999999, 140.0),
        (2, "A", 11, 14, 99.0),
        (2, "A", 16, 17, 86.0),
        (3, "A", 20, 30, 87.0),
        (3, "A", 20.000001, 30, 150.0),
        (4, None, 19, 10**7, 88.0),
        (5, None, 0, 30, 120.0),
        (6, "a", None, None, 130.0),
    ]

    def make_df(rows, extra_fields=""):
        records = [
            (d, i, s, timestamp_at(a), timestamp_at(b), *rest)
            for i, (d, s, a, b, *rest) in enumerate(rows)
        ]
        return create_local_dataframe(spark, records, schema + extra_fields)

    result_df = with_overlapping_overtemp(
        make_df(episodes), make_df(overtemp_intervals, ", peak_temp double")
    )
    metric_columns = (
        "n_spells",
        "n_own_spells",
        "n_hot_neighbors",
        "peak_temp",
        "overlap_s",
    )
    assert collect_sorted(result_df, "first_seq", *metric_columns) == [
        (0, 4, 1, 2, 99, 5),
        (1, 0, 0, 0, None, 0),
        (2, 1, 1, 0, 88, 1),
        (3, 0, 0, 0, None, 0),
    ]


def test_episode_joins_to_first_upload_at_or_after_alert(spark):
    episodes = [
        (1, timestamp_at(10)),
        (1, timestamp_at(12.25)),
        (1, timestamp_at(99)),
        (2, timestamp_at(0)),
    ]
    uploads = [
        (7, 1, timestamp_at(9)),
        (6, 1, timestamp_at(12.25)),
        (5, 1, timestamp_at(12.25)),
    ]
    result_df = with_next_upload(
        create_local_dataframe(
            spark, episodes, "device_id long, alerted_at timestamp_ntz"
        ),
        create_local_dataframe(
            spark, uploads, "file_id long, device_id long, uploaded_at timestamp_ntz"
        ),
    )
    waits = [
        row[2:]
        for row in collect_sorted(
            result_df, "device_id", "alerted_at", "file_id", "wait_s"
        )
    ]
    assert waits == [(5, 2.25), (5, 0), (None, None), (None, None)]


def test_capture_last_verdict_matches_streaming_output(spark, small_dir):
    captures, stream_verdicts_df = run_concurrently(
        spark,
        lambda: capture_last_verdict(spark, small_dir).collect(),
        lambda: stream_monitor(spark, small_dir).where("debug IS NULL"),
    )
    timestamps_df = read_table(
        spark, small_dir, "telemetry", ["ingest_id", "received_at"]
    )
    verdicts = (
        stream_verdicts_df.join(timestamps_df, "ingest_id")
        .sort("received_at", "ingest_id")
        .collect()
    )
    assert any(capture.status for capture in captures)
    for capture in captures:
        device_verdicts = (
            row for row in verdicts if row.device_id == capture.device_id
        )
        prior_verdicts = [
            row.asDict()
            for row in device_verdicts
            if row.received_at <= capture.uploaded_at
        ]
        for name in (
            "ingest_id",
            "status",
            "anomaly_score",
            "fault_type",
            "rul_prediction",
        ):
            assert capture[name] == (
                prior_verdicts[-1][name] if prior_verdicts else None
            )
