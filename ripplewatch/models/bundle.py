"""The detector, classifier and regressor used by the monitor, saved and loaded together."""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from ripplewatch.models.base import ModelError, scoring_udf
from ripplewatch.models.cascade import build_cascade_scorer
from ripplewatch.models.classifier import Classifier
from ripplewatch.models.detector import Detector
from ripplewatch.models.regressor import Regressor, life_estimates
from ripplewatch.operators.features import feature_names
from ripplewatch.operators.trailing import LookbackBuffer
from ripplewatch.schema import SENSORS
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder

_PREDICTION_SCHEMA = "anomaly_score double, class_index int, confidence double"


@dataclass(frozen=True)
class ModelBundle:
    detector: Detector
    classifier: Classifier
    regressor: Regressor

    def __post_init__(self):
        if self.classifier.baseline.window != self.window:
            raise ModelError(
                "the detector and the classifier use different feature windows"
            )

    @property
    def window(self) -> int:
        return self.detector.baseline.window

    @cached_property
    def _cascade(self):
        predict = build_cascade_scorer(
            self.detector, self.classifier, feature_names(self.window)
        )
        return scoring_udf("examine", predict, _PREDICTION_SCHEMA)

    def examine(self, frame: Column) -> Column:
        """Apply :func:`.cascade.build_cascade_scorer` to a nullable struct of unscaled features."""
        return self._cascade(*(frame[name] for name in feature_names(self.window)))

    def follow(
        self, row_no: str, wanted: str, name_faults: bool
    ) -> tuple[Column, Column]:
        """Return the predictions (with ``is_ready``) and remaining useful life from raw sensors.

        Rows must come directly from the window that assigned their ``row_no``, with none filtered
        out. Rows that do not match ``wanted`` are not scored and only fill the lookback buffers.
        """
        sensor_exprs = (f"double({sensor})" for sensor in SENSORS)
        input_cols = [
            expr(sql)
            for sql in (f"tinyint(({wanted}) <=> true)", row_no, *sensor_exprs)
        ]
        cascade_udf = self._examine_along if name_faults else self._isolate_along
        return cascade_udf(*input_cols), self._estimate_along(*input_cols)

    @cached_property
    def _examine_along(self):
        return self._cascade_along("examine", name_faults=True)

    @cached_property
    def _isolate_along(self):
        return self._cascade_along("isolate", name_faults=False)

    def _cascade_along(self, name: str, name_faults: bool):
        lookback, window = LookbackBuffer(), self.window
        scorer = build_cascade_scorer(
            self.detector, self.classifier, feature_names(window), name_faults
        )

        def predict(matrix: np.ndarray) -> dict[str, np.ndarray]:
            features = lookback.extended(matrix[1:]).frames(window)
            features[0, matrix[0] == 0] = np.nan
            return {**scorer(features), "is_ready": ~np.isnan(features[0])}

        return scoring_udf(name, predict, f"{_PREDICTION_SCHEMA}, is_ready boolean")

    @cached_property
    def _estimate_along(self):
        lookback = LookbackBuffer()
        forest = self.regressor.forest

        def predict(matrix: np.ndarray) -> dict[str, np.ndarray]:
            should_score = matrix[0] > 0
            rul = np.full(matrix.shape[1], np.nan)
            features = (
                lookback.extended(matrix[1:])
                .life_features()
                .compress(should_score, axis=1)
            )
            rul[should_score] = life_estimates(forest, features)["rul_prediction"]
            return {"rul_prediction": rul}

        return scoring_udf("estimate_life", predict, "rul_prediction double")

    @classmethod
    def load(cls, folder: Folder) -> "ModelBundle":
        """Load all three models from a folder, failing fast if any is missing."""
        loaders = (
            partial(model_cls.load_current, folder)
            for model_cls in (Detector, Classifier, Regressor)
        )
        return cls(*run_concurrently(folder.spark, *loaders))
