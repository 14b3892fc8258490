"""The Spark ML pipeline from raw samples to anomaly scores, and tuning of its window size."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.models.base import ModelError
from ripplewatch.models.baseline import FeatureScaler
from ripplewatch.models.detector import IsolationForest
from ripplewatch.models.stages import Setting, Stage
from ripplewatch.operators.features import MODEL_WINDOW, with_features
from ripplewatch.operators.metrics import compute_auc_by_label
from ripplewatch.operators.series import build_sample_series
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder, materialize, scratch_tables

MIN_ROWS = 2


def build_detector_pipeline(
    key: str = "run_id", window: int = MODEL_WINDOW
) -> Pipeline:
    """Build a pipeline that computes features and fits a baseline and detector on healthy logs.

    The detector takes its baseline from the scaler, so ``window`` is only set on the scaler.
    Rolling features need complete series, so give ``CrossValidator`` a ``foldCol`` derived from
    the key.
    """
    scaler = FeatureScaler(window, key, reproducible=True)
    return Pipeline(stages=[scaler, IsolationForest(row_keys=(key, "seq"))])


class AucEvaluator(Stage, Evaluator):
    """Exact ROC AUC: the probability that a faulty row has a lower ``raw_score`` than a healthy one.

    Ties count as half. The result is NaN unless both classes are present.
    """

    is_faulty = Setting(
        "is_faulty", "SQL that tells faulty rows from healthy; null is neither"
    )

    def _evaluate(self, dataset: DataFrame) -> float:
        is_faulty = self.settings.is_faulty
        with scratch_tables(dataset.sparkSession):
            faulty_df = derive(dataset.where(is_faulty), fault_label="''")
            result = compute_auc_by_label(
                faulty_df, dataset.where(f"NOT ({is_faulty})")
            ).first()
        return float("nan") if result is None or result.auc is None else result.auc


class WindowTrial(NamedTuple):
    """Evaluation results for one window size. With too few feature rows, only the counts are set."""

    window_size: int
    n_train: int
    n_holdout: int
    n_faulty: int
    false_alarm_rate: float | None = None
    detection_rate: float | None = None
    auc: float | None = None
    chain: PipelineModel | None = None


def evaluate_windows(
    train_df: DataFrame,
    holdout_df: DataFrame,
    faults_df: DataFrame,
    windows: Sequence[int],
    key: str,
) -> list[WindowTrial]:
    """For each window size, fit on the healthy ``train_df`` and evaluate on the other two inputs.

    All three must be materialized tables of logged rows. In ``faults_df``, only rows marked
    ``is_faulty`` are evaluated; the rest only provide history for the rolling features.
    """
    spark = train_df.sparkSession
    pipeline = build_detector_pipeline(key)
    scaler, _ = pipeline.getStages()
    grid = ParamGridBuilder().addGrid(scaler.window, list(windows)).build()
    splits = ((train_df, "true"), (holdout_df, "true"), (faults_df, "is_faulty"))
    counts = run_concurrently(
        spark, *(partial(_count_feature_rows, *split, key, windows) for split in splits)
    )

    def run_trial(params: dict, row_counts: Sequence[int]) -> WindowTrial:
        trial = WindowTrial(params[scaler.window], *row_counts)
        if min(row_counts) < MIN_ROWS:
            return trial
        model = pipeline.fit(train_df, params)
        prediction_dfs = (
            derive(model.transform(holdout_df), is_faulty="false"),
            model.transform(faults_df).where("is_faulty"),
        )
        with scratch_tables(spark):
            projected_dfs = (
                df.select("is_faulty", "raw_score", "anomaly_flag")
                for df in prediction_dfs
            )
            scored_df = materialize(reduce(DataFrame.union, projected_dfs))
            rates_df = scored_df.groupBy("is_faulty").agg(
                *aliased_columns(share="avg(int(anomaly_flag = -1))")
            )
            rates = dict(rates_df.collect())
            auc = AucEvaluator().evaluate(scored_df)
        return trial._replace(
            false_alarm_rate=rates[False],
            detection_rate=rates[True],
            auc=auc,
            chain=model,
        )

    return run_concurrently(
        spark, *(partial(run_trial, *args) for args in zip(grid, zip(*counts)))
    )


def select_best_trial(trials: Sequence[WindowTrial]) -> WindowTrial | None:
    """Return the fitted trial with the highest AUC, breaking ties by the smallest window."""
    fitted_trials = (trial for trial in trials if trial.chain)
    return max(
        fitted_trials, key=lambda trial: (trial.auc, -trial.window_size), default=None
    )


def _count_feature_rows(
    rows: DataFrame, counted: str, key: str, windows: Sequence[int]
) -> tuple[int, ...]:
    """Count the complete feature rows matching ``counted`` per window size, in a single shuffle."""
    series = build_sample_series(rows, key, overlap=max(windows) - 1)
    for window in windows:
        series = with_features(series, window).derive(
            **{f"has_{window}": "is_complete"}
        )
    count_exprs = (f"count_if(has_{window})" for window in windows)
    return tuple(series.to_df().where(counted).selectExpr(*count_exprs).first())


class PipelineModelStore:
    """Versioned ``PipelineModel`` storage. The latest version that passed validation is current."""

    def __init__(self, folder: Folder):
        self._versions = folder / "chain_versions"
        self._promotions = folder / "chain_promotions"

    def deploy(self, pipeline_model: PipelineModel, samples_df: DataFrame) -> Folder:
        """Save a new version and promote it if the reloaded model scores the samples identically."""
        version = f"{max(map(int, self._versions.names()), default=0) + 1:06d}"
        location = self._versions / version
        pipeline_model.write().session(location.spark).save(location.path)
        checks = (
            partial(fingerprint, model, samples_df)
            for model in (pipeline_model, self._load(version))
        )
        expected, actual = run_concurrently(location.spark, *checks)
        if expected != actual:
            raise ModelError(
                f"the chain in {location.path} scores differently when reloaded"
            )
        self._promotions.mark(version)
        return location

    @property
    def has_current(self) -> bool:
        return bool(self._promotions.names())

    def load_current(self) -> PipelineModel:
        if not self.has_current:
            raise ModelError(f"no chain is deployed in {self._versions.path}")
        return self._load(self._promotions.names()[-1])

    def _load(self, version: str) -> PipelineModel:
        location = self._versions / version
        return PipelineModel.read().session(location.spark).load(location.path)


def fingerprint(model: Transformer, rows: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum of the model's output."""
    return tuple(
        model.transform(rows).selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    )
