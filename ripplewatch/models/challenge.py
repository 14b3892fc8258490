"""Champion/challenger evaluation of a retrained detector against the deployed one.

Healthy fleet data varies more than test bench data, so a detector fitted on it is less sensitive.
At its default alarm rate it would silently stop detecting worn capacitors.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor

from ripplewatch.models.detector import Detector
from ripplewatch.operators.electrical import NO_FAULT

MIN_KNOWN_ALARMS = 20
MAX_FALSE_ALARM_SHARE = 0.1
_SCORE_STEPS = 2000


@dataclass(frozen=True)
class ChallengeResult:
    """``detector`` is the recalibrated candidate, or None if it was rejected for ``reason``."""

    reason: str
    detector: Detector | None = None
    false_alarm_share: float | None = None


def evaluate_candidate(
    candidate: Detector,
    scores_df: DataFrame,
    faults: Sequence[str],
    max_false_alarm_share: float = MAX_FALSE_ALARM_SHARE,
) -> ChallengeResult:
    """Raise the candidate's offset until it flags each fault as often as the deployed detector.

    Each row of ``scores_df`` has a sample's presumed ``condition``, the candidate's ``raw_score``
    and the deployed detector's ``was_flagged``. The input must include healthy rows. The candidate
    is rejected if any of the ``faults`` has too few flagged samples to calibrate on, or if the
    recalibrated false alarm rate exceeds ``max_false_alarm_share``.
    """
    binned_df = scores_df.withColumn(
        "step", floor((col("raw_score") + 1) * _SCORE_STEPS)
    )
    counts = {
        name: np.zeros(_SCORE_STEPS + 1, np.int64) for name in (NO_FAULT, *faults)
    }
    n_flagged = dict.fromkeys(counts, 0)
    # Safe to collect: at most one row per condition and score bin.
    histogram_df = binned_df.groupBy("condition", "step").agg(
        count("*"), count_if("was_flagged")
    )
    for condition, score_bin, n_rows, n_alarms in histogram_df.collect():
        counts[condition][score_bin] = n_rows
        n_flagged[condition] += n_alarms
    if rare_faults := [
        fault for fault in faults if n_flagged[fault] < MIN_KNOWN_ALARMS
    ]:
        return ChallengeResult(f"too few recent cases of {', '.join(rare_faults)}")

    fault_cutoffs = (
        np.searchsorted(counts[fault].cumsum(), n_flagged[fault]) + 1
        for fault in faults
    )
    cutoff_bin = int(
        max([round((candidate.offset + 1) * _SCORE_STEPS), *fault_cutoffs])
    )
    false_alarm_share = float(
        counts[NO_FAULT][:cutoff_bin].sum() / counts[NO_FAULT].sum()
    )
    if false_alarm_share > max_false_alarm_share:
        return ChallengeResult(
            "too many false alarms", false_alarm_share=false_alarm_share
        )
    return ChallengeResult(
        "accepted",
        replace(candidate, offset=cutoff_bin / _SCORE_STEPS - 1),
        false_alarm_share,
    )
