"""A monitoring sink that periodically retrains its detector on the input stream."""

from dataclasses import replace
from functools import cache, reduce
from itertools import pairwise

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive
from ripplewatch.models.base import scoring_udf
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.models.cascade import review
from ripplewatch.models.challenge import (
    MAX_FALSE_ALARM_SHARE,
    ChallengeResult,
    evaluate_candidate,
)
from ripplewatch.models.detector import Detector, IsolationForest
from ripplewatch.operators.deliveries import SAMPLE_KEYS
from ripplewatch.operators.electrical import NO_FAULT
from ripplewatch.operators.features import LIFE_FEATURES, feature_names
from ripplewatch.operators.monitor import (
    VERDICT_COLUMNS,
    ready_frame,
    with_model_inputs,
    with_verdicts,
)
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.batch_tables import AppendTable
from ripplewatch.sources.storage import Folder, cached, materialize, scratch_tables
from ripplewatch.sources.tables import DELIVERY_KEYS
from ripplewatch.streaming.buffers import Arrivals
from ripplewatch.streaming.monitors import VerdictSink, union_stale_verdicts

DEPLOYED_MODEL_VERSION = 0
PERIOD_HOURS = 72
LOOKBACK_PERIODS = 3
_DECISION_SCHEMA = (
    "period long, is_accepted boolean, reason string, false_alarm_share double"
)


class RetrainingSink(VerdictSink):
    """Writes verdicts and evaluates a candidate baseline and detector at the start of each period.

    Periods are epoch-aligned tumbling windows over ``received_at``. A period starts when its first
    row arrives, even mid-batch, so verdicts do not depend on batch boundaries or restarts. Each
    verdict has a ``detector_version``: 0 for the deployed detector, otherwise the period in which
    the detector was promoted. Switching detectors does not affect the buffers, which hold raw
    readings, and the classifier keeps the baseline it was trained with. The outcome for every
    candidate is recorded in ``decisions``.

    The training set is the recent rows that the classifier labels as fault-free. Training on the
    detector's own green verdicts would create a feedback loop in which each version learns its
    predecessor's missed faults as normal, so they are used only if the classifier has no healthy
    class. For the same reason, a candidate is always evaluated against the deployed detector
    rather than its predecessor.
    """

    columns = (*VerdictSink.columns, "received_at")

    def __init__(
        self,
        folder: Folder,
        models: ModelBundle,
        period_hours: int = PERIOD_HOURS,
        lookback: int = LOOKBACK_PERIODS,
        max_false_alarm_share: float = MAX_FALSE_ALARM_SHARE,
    ):
        super().__init__(folder, models)
        self.decisions = AppendTable(folder / "decisions")
        self._deployed = models.detector
        self._version = DEPLOYED_MODEL_VERSION
        self._lookback = lookback
        self._max_false_alarm_share = max_false_alarm_share
        self._period = f"(unix_date(date(received_at)) * 24 + hour(received_at)) DIV {period_hours}"
        self._trainer = IsolationForest(window=models.window, row_keys=SAMPLE_KEYS)
        self._periods = folder / "periods"
        self._detectors = folder / "detectors"
        self._rows_of = cache(lambda period: AppendTable(self._periods / str(period)))
        self._features = feature_names(models.window)
        review_fn = review(models.detector, models.classifier, self._features)
        self._review = scoring_udf(
            "review", review_fn, "was_flagged boolean, class_index int"
        )
        self._condition = "likely_class"
        if NO_FAULT not in models.classifier.classes:
            self._condition = f"IF(color = 'green', '{NO_FAULT}', likely_class)"

    def handle(self, arrivals: Arrivals, batch_id: int) -> None:
        inputs_df = (
            with_model_inputs(arrivals.accepted, self.models.window)
            .where("is_new")
            .rows
        )
        inputs_df = inputs_df.select(
            *DELIVERY_KEYS, "is_ready", "scored", *LIFE_FEATURES
        )
        output_dfs = []
        with cached(inputs_df):
            for period, predicate in self._segments(arrivals.new_rows, batch_id):
                self._enter(period, batch_id)
                period_table = self._rows_of(period)
                period_table.write(batch_id, self._judged(inputs_df.where(predicate)))
                df = union_stale_verdicts(
                    period_table.written_by(batch_id),
                    arrivals.new_rows.where(predicate),
                )
                output_dfs.append(derive(df, detector_version=f"{self._version}L"))
        self.output.write(batch_id, reduce(DataFrame.union, output_dfs))

    def _judged(self, inputs_df: DataFrame) -> DataFrame:
        """Return verdicts plus the features and labels needed to train and evaluate candidates.

        The deployed models never change, so they score each sample once here rather than once per
        candidate. ``condition`` is null for a sample with no feature frame of its own.
        """
        frame = ready_frame()
        review_col = self._review(*(frame[name] for name in self._features))
        df = with_verdicts(inputs_df, self.models, review=review_col)
        df = df.withColumn(
            "likely_class", self.models.classifier.decode("review.class_index")
        )
        return df.selectExpr(
            *DELIVERY_KEYS,
            *VERDICT_COLUMNS,
            *(f"scored.{name}" for name in self._features),
            "review.was_flagged",
            f"IF(is_ready AND scored.seq = seq, {self._condition}, NULL) AS condition",
        )

    def _segments(self, rows: DataFrame, batch_id: int) -> list[tuple[int, str]]:
        """Return the periods a batch spans, each with a SQL predicate that selects its rows.

        Also expires the stored rows of periods older than the lookback window.
        """
        periods = sorted(map(int, self._periods.names()), reverse=True)
        current_period = next(
            (p for p in periods if self._rows_of(p).batch_ids(before=batch_id)),
            DEPLOYED_MODEL_VERSION,
        )
        for period in periods:
            if period < current_period - self._lookback:
                self._rows_of(period).expire(before=batch_id)

        boundaries = []
        first_ids = (
            derive(rows, period=self._period)
            .groupBy("period")
            .min("ingest_id")
            .collect()
        )
        for period, start_id in sorted(first_ids, key=lambda row: row[1]):
            if not boundaries or period > boundaries[-1][0]:
                boundaries.append((max(period, current_period), start_id))
        return [
            (
                period,
                f"ingest_id >= {start_id}"
                + ("" if end_id is None else f" AND ingest_id < {end_id}"),
            )
            for (period, start_id), (_, end_id) in pairwise([*boundaries, (None, None)])
        ] or [(current_period, "true")]

    def _enter(self, period: int, batch_id: int) -> None:
        """Activate the period's detector, retraining first if no decision is recorded for it."""
        if not self.decisions.batch_ids(period, period + 1):
            outcome = self._retrain(period, batch_id)
            if outcome.detector:
                outcome.detector.deploy(self._detectors / str(period))
            decision = (
                period,
                bool(outcome.detector),
                outcome.reason,
                outcome.false_alarm_share,
            )
            decision_df = create_local_dataframe(
                self.folder.spark, [decision], _DECISION_SCHEMA
            )
            self.decisions.write(period, decision_df)
        accepted_df = self.decisions.read(before=period + 1).where("is_accepted")
        version = (
            accepted_df.selectExpr("max(period)").first()[0] or DEPLOYED_MODEL_VERSION
        )
        if version != self._version:
            model_folder = self._detectors / str(version)
            detector = (
                Detector.load_current(model_folder) if version else self._deployed
            )
            self.models, self._version = (
                replace(self.models, detector=detector),
                version,
            )

    def _retrain(self, period: int, batch_id: int) -> ChallengeResult:
        lookback_tables = map(self._rows_of, range(period - self._lookback, period))
        period_dfs = list(
            filter(None, (table.read(before=batch_id + 1) for table in lookback_tables))
        )
        recent_df = reduce(DataFrame.union, period_dfs) if period_dfs else None
        healthy_df = recent_df and recent_df.where(recent_df.condition == NO_FAULT)
        if not healthy_df or healthy_df.count() < self._trainer.settings.subsample_size:
            return ChallengeResult("too few recent healthy rows")
        fault_classes = [
            name for name in self.models.classifier.classes if name != NO_FAULT
        ]
        candidate = self._trainer.uncalibrated(healthy_df)
        scores_df = recent_df.where("condition IS NOT NULL").withColumn(
            "raw_score", candidate.raw_score()
        )
        with scratch_tables(self.folder.spark):
            scores_df = materialize(
                scores_df.select("condition", "was_flagged", "raw_score")
            )
            candidate = candidate.calibrated_by(
                scores_df.where(scores_df.condition == NO_FAULT),
                self._trainer.settings.contamination,
            )
            return evaluate_candidate(
                candidate, scores_df, fault_classes, self._max_false_alarm_share
            )
