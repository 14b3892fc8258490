"""Global feature importance and per-prediction explanations for the fault classifier."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from ripplewatch.functions.columns import name_at, aliased_columns
from ripplewatch.models.base import scoring_udf
from ripplewatch.models.classifier import Classifier
from ripplewatch.models.forest import Forest


def compute_ablation_importance(
    labelled_df: DataFrame, classifier: Classifier
) -> DataFrame:
    """Measure how replacing each feature with its healthy mean affects predictions and accuracy."""
    forests = classifier.forests
    features = classifier.baseline.features

    def predict(matrix: np.ndarray) -> dict[str, np.ndarray]:
        def classify(inputs: np.ndarray) -> np.ndarray:
            return np.argmax(
                [forest.total(inputs) for forest in forests], axis=0
            ).astype(np.int32)

        masks = np.eye(len(features), dtype=bool)[:, :, None]
        ablated = dict(
            zip(features, (classify(np.where(mask, 0.0, matrix)) for mask in masks))
        )
        return {"original": classify(matrix), **ablated}

    output_schema = ", ".join(f"{name} int" for name in ("original", *features))
    predictions_df = labelled_df.select(
        classifier.encode("fault_label").alias("truth"),
        scoring_udf("ablate", predict, output_schema)(*classifier.inputs()).alias(
            "class"
        ),
    )
    n_correct_sql = "count_if(class.{} = truth)".format
    # These structs sort by largest accuracy drop first, with ties broken by feature order.
    effects_sql = ", ".join(
        f"struct({n_correct_sql(name)} - {n_correct_sql('original')} AS gain, {i} AS feature_no,"
        f" count_if(class.{name} != class.original) AS n_changed)"
        for i, name in enumerate(features)
    )
    return (
        predictions_df.agg(
            *aliased_columns(
                n_rows="count(*)", effects=f"sort_array(array({effects_sql}))"
            )
        )
        .where("n_rows > 0")
        .selectExpr("n_rows", "posexplode(effects) AS (place, effect)")
        .selectExpr(
            f"{name_at(features, 'effect.feature_no')} AS feature_name",
            "n_rows",
            "effect.n_changed",
            "-effect.gain / n_rows AS accuracy_drop",
            "place + 1 AS importance_rank",
        )
    )


def with_contributions(
    predictions_df: DataFrame, classifier: Classifier, prefix: str = ""
) -> DataFrame:
    """Explain the margin of each row's ``fault_type`` using exact Shapley values.

    Adds ``base_margin``, ``margin`` and ``contributions``, an array in feature order that sums to
    ``margin - base_margin``.
    """
    forests = classifier.forests
    features = classifier.baseline.features
    output_fields = ("base_margin", "margin", *features)

    def explain(matrix: np.ndarray) -> dict[str, np.ndarray]:
        result = np.full((len(output_fields), matrix.shape[1]), np.nan)
        for class_index, forest in enumerate(forests):
            if (class_mask := matrix[-1] == class_index).any():
                inputs = matrix[:-1, class_mask]
                result[0, class_mask], result[2:, class_mask] = compute_shapley_values(
                    forest, inputs
                )
                result[1, class_mask] = forest.total(inputs)
        return dict(zip(output_fields, result))

    udf = scoring_udf(
        "explain", explain, ", ".join(f"{name} double" for name in output_fields)
    )
    explanation = udf(*classifier.inputs(prefix), classifier.encode("fault_type"))
    return predictions_df.withColumn("_why", explanation).selectExpr(
        "* EXCEPT (_why)",
        "_why.base_margin",
        "_why.margin",
        f"array({', '.join(f'_why.{name}' for name in features)}) AS contributions",
    )


def compute_shapley_values(
    forest: Forest, matrix: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the forest's expected value and a (n_features, n_rows) matrix of Shapley values.

    A feature outside the coalition follows both branches, weighted by their training sample counts
    (Lundberg et al., 2020). Each leaf's weighted value is then a product with one factor per
    feature on its path. The Shapley value of such a product is the integral of a polynomial
    (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    points, weights = np.polynomial.legendre.leggauss(len(matrix) // 2 + 1)
    inclusion_prob = (points[:, None] + 1) / 2
    weights = weights / 2
    base_value = 0.0
    contributions = np.zeros(matrix.shape)
    for leaf_value, path in _iter_leaf_paths(forest, matrix):
        base_value += leaf_value * np.prod([fraction for fraction, _ in path.values()])
        factors = [
            fraction + inclusion_prob * (on_path - fraction)
            for fraction, on_path in path.values()
        ]
        weighted_value = leaf_value * np.prod(factors, axis=0)
        for (feature, (fraction, on_path)), factor in zip(path.items(), factors):
            contributions[feature] += (on_path - fraction) * (
                weights @ (weighted_value / factor)
            )
    return base_value, contributions


def _iter_leaf_paths(
    forest: Forest, matrix: np.ndarray
) -> Iterator[tuple[float, dict]]:
    """Yield each leaf's value and a mapping of the features on its path to (fraction, mask).

    The fraction is the proportion of training rows that follow the path at that feature's splits,
    and the mask marks the rows of ``matrix`` that do.
    """
    stack = [(root, {}) for root in forest.roots]
    while stack:
        node, path = stack.pop()
        if forest.left[node] == node:
            yield forest.value[node], path
            continue
        feature = forest.feature[node]
        fraction, on_path = path.get(feature, (1.0, True))
        goes_left = matrix[feature] <= forest.threshold[node]
        for child, branch_mask in (
            (forest.left[node], goes_left),
            (forest.right[node], ~goes_left),
        ):
            child_fraction = fraction * forest.n_samples[child] / forest.n_samples[node]
            stack.append(
                (child, {**path, feature: (child_fraction, on_path & branch_mask)})
            )
