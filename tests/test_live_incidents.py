"""Tests that fault episodes merged across micro-batches match a single pass over all verdicts."""

import random
from collections import Counter
from functools import partial
from itertools import groupby

from ripplewatch.operators.monitor import FAULT, HEALTHY
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.storage import Folder
from ripplewatch.sources.tables import read_table
from ripplewatch.streaming.incidents import IncidentLog, IncidentSink
from tests.helpers import (
    SqlResults,
    assert_same_rows,
    stream_in_batches,
    collect_sorted,
)

VERDICTS_SCHEMA = "device_id long, seq long, fault_type string, anomaly_score double, rul_prediction double"


def verdicts(spark, rows):
    """Build a verdicts DataFrame in which rows with a non-null fault type have fault status."""
    status_expr = f"nvl2(fault_type, '{FAULT}', '{HEALTHY}') AS status"
    df = create_local_dataframe(spark, rows, VERDICTS_SCHEMA)
    return df.selectExpr("*", status_expr, "'' AS color", "1D AS confidence")


def iter_expected_incidents(rows):
    latest_seq = {device_id: seq for device_id, seq, *_ in sorted(rows)}
    for (device_id, is_fault), group in groupby(
        sorted(rows), lambda row: (row[0], bool(row[2]))
    ):
        _, seqs, faults, scores, ruls = zip(*group)
        if is_fault:
            dominant_fault = max(sorted(faults), key=faults.count)
            is_open = seqs[-1] == latest_seq[device_id]
            yield device_id, seqs[0], seqs[-1], len(seqs), dominant_fault, min(
                scores
            ), ruls[-1], is_open


def test_flapping_hot_key_sends_at_most_two_rows_per_batch_to_state(cramped, tmp_path):
    rng, rows = random.Random(0), []
    for seq in range(450):
        device_id = 0 if seq % 3 == 0 else rng.randint(1, 60)
        fault = rng.choice([None, "a", "b"])
        rows.append(
            (device_id, seq, fault, -rng.random(), rng.choice([None, float(seq)]))
        )

    log = IncidentLog(Folder(cramped, tmp_path))
    for batch_id, batch_rows in enumerate([rows[:200], [], rows[200:260], rows[260:]]):
        log.add(batch_id, verdicts(cramped, batch_rows), ["b", "a"])
        rows_per_device = Counter(
            collect_sorted(log.relay.inbox.written_by(batch_id), "device_id")
        )
        assert max(rows_per_device.values(), default=0) <= 2
    expected = list(iter_expected_incidents(rows))
    assert collect_sorted(log.finished) == [
        episode for episode in expected if not episode[-1]
    ]
    assert collect_sorted(log.open) == [episode for episode in expected if episode[-1]]


def test_episode_survives_classifier_change_and_clears_state_on_close(spark, folder):
    first_batch = [
        (1, 1, "heat", -0.1, 9.0),
        (1, 2, "wear", -0.5, 8.0),
        (1, 3, "wear", -0.1, 7.0),
    ]
    second_batch = [
        (1, 4, "arc", -0.2, 6.0),
        (1, 6, "heat", -0.1, 5.0),
        (1, 7, "heat", -0.1, 4.0),
    ]
    IncidentLog(folder).add(0, verdicts(spark, first_batch), ["heat", "wear"])
    for _ in range(2):
        (log := IncidentLog(folder)).add(
            1, verdicts(spark, second_batch), ["arc", "heat"]
        )
    assert collect_sorted(log.open) == [(1, 1, 7, 6, "heat", -0.5, 4.0, True)]
    assert log.finished.isEmpty()

    log.add(2, verdicts(spark, [(1, 8, None, 0.1, 3.0)]), ["arc", "heat"])
    assert collect_sorted(log.finished) == [(1, 1, 7, 6, "heat", -0.5, 4.0, False)]
    assert log.relay.state().isEmpty()


def test_episodes_are_logged_exactly_once_after_mid_batch_failure(
    spark, folder, models, small_dir
):
    telemetry_df = read_table(spark, small_dir, "telemetry", IncidentSink.columns)
    (median_id,) = telemetry_df.selectExpr("percentile_approx(ingest_id, 0.5)").first()
    batches = (telemetry_df.where(f"ingest_id {op} {median_id}") for op in ("<=", ">"))
    sink = stream_in_batches(partial(IncidentSink, folder, models), batches, repeated=0)
    expected = SqlResults(small_dir)["stream_fault_episodes"]
    assert set(expected["is_open"].to_pylist()) == {False, True}
    assert_same_rows(sink.result(), expected)
