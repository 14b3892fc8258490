"""Combine the detector and classifier into one scoring function that classifies only anomalies.

The classifier has several times as many trees as the detector, and most samples are healthy.
Separate UDFs would either run both models on every row or need an extra JVM-Python round trip to
filter between them.
"""

from collections.abc import Callable, Sequence

import numpy as np

from ripplewatch.models.classifier import Classifier, diagnoses
from ripplewatch.models.detector import Detector, compute_raw_scores

NO_CLASS = -1


def build_cascade_scorer(
    detector: Detector,
    classifier: Classifier,
    features: Sequence[str],
    name_faults: bool = True,
) -> Callable[[np.ndarray], dict[str, np.ndarray]]:
    """Build a scorer for an unscaled (``features`` x rows) matrix, capturing only plain arrays.

    The scorer returns ``anomaly_score`` for each row without NaNs, plus ``class_index`` and
    ``confidence`` where that score is negative. All other values are NaN or ``NO_CLASS``. If
    ``name_faults`` is false, no rows are classified.
    """
    detector_baseline = detector.baseline
    detector_forest = detector.forest
    subsample_size = detector.subsample_size
    offset = detector.offset
    classifier_baseline = classifier.baseline
    classifier_forests = classifier.forests

    def predict(matrix: np.ndarray) -> dict[str, np.ndarray]:
        score, confidence = np.full((2, matrix.shape[1]), np.nan)
        class_index = np.full(matrix.shape[1], NO_CLASS, np.int32)
        if (is_complete := ~np.isnan(matrix).any(axis=0)).any():
            inputs = detector_baseline.standardize_matrix(
                matrix.compress(is_complete, axis=1), features
            )
            score[is_complete] = (
                compute_raw_scores(detector_forest, subsample_size, inputs) - offset
            )
        if name_faults and (is_anomalous := score < 0).any():
            inputs = classifier_baseline.standardize_matrix(
                matrix.compress(is_anomalous, axis=1), features
            )
            predictions = diagnoses(classifier_forests, inputs)
            class_index[is_anomalous] = predictions["class_index"]
            confidence[is_anomalous] = predictions["confidence"]
        return {
            "anomaly_score": score,
            "class_index": class_index,
            "confidence": confidence,
        }

    return predict


def review(
    detector: Detector, classifier: Classifier, features: Sequence[str]
) -> Callable[[np.ndarray], dict[str, np.ndarray]]:
    """Like :func:`build_cascade_scorer`, but run both models on every row without NaNs.

    The scorer returns the detector's ``was_flagged`` and the classifier's ``class_index``.
    """
    detector_baseline = detector.baseline
    detector_forest = detector.forest
    subsample_size = detector.subsample_size
    offset = detector.offset
    classifier_baseline = classifier.baseline
    classifier_forests = classifier.forests

    def predict(matrix: np.ndarray) -> dict[str, np.ndarray]:
        was_flagged = np.zeros(matrix.shape[1], bool)
        class_index = np.full(matrix.shape[1], NO_CLASS, np.int32)
        if (is_complete := ~np.isnan(matrix).any(axis=0)).any():
            rows = matrix.compress(is_complete, axis=1)
            scores = compute_raw_scores(
                detector_forest,
                subsample_size,
                detector_baseline.standardize_matrix(rows, features),
            )
            predictions = diagnoses(
                classifier_forests,
                classifier_baseline.standardize_matrix(rows, features),
            )
            was_flagged[is_complete] = scores < offset
            class_index[is_complete] = predictions["class_index"]
        return {"was_flagged": was_flagged, "class_index": class_index}

    return predict
