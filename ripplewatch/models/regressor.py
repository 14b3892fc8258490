"""Random forest that predicts remaining useful life (RUL) in cycles from four unscaled features."""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ripplewatch.models.bagging import fit_random_forest
from ripplewatch.models.base import repartition_deterministically, scoring_udf
from ripplewatch.models.forest import Forest
from ripplewatch.models.stages import Setting, Trained, Trainer
from ripplewatch.models.store import first_node_id, read_nodes, write_nodes
from ripplewatch.models.versions import Saved
from ripplewatch.operators.features import LIFE_FEATURES
from ripplewatch.sources.storage import Folder


def life_estimates(forest: Forest, matrix: np.ndarray) -> dict[str, np.ndarray]:
    """Return the per-row mean and standard deviation of the tree predictions.

    ``matrix`` has shape (n_features, n_rows).
    """
    predictions = forest.leaf_values(matrix)
    first_prediction = next(predictions)
    # Shift by the first prediction so that the variance is exactly zero when all trees agree.
    sum_offsets, sum_squares = np.zeros((2, len(first_prediction)))
    for prediction in predictions:
        offset = prediction - first_prediction
        sum_offsets += offset
        sum_squares += np.square(offset, out=offset)
    mean_offset = sum_offsets / len(forest.roots)
    variance = np.maximum(sum_squares / len(forest.roots) - mean_offset**2, 0.0)
    return {
        "rul_prediction": first_prediction + mean_offset,
        "rul_spread": np.sqrt(variance),
    }


@dataclass(eq=False)
class Regressor(Saved, Trained):
    """Model that adds ``rul_prediction`` (ensemble mean) and ``rul_spread`` (std. deviation)."""

    family = "regressor"

    forest: Forest

    @cached_property
    def _udf(self):
        predict = partial(life_estimates, self.forest)
        return scoring_udf(
            "estimate_life", predict, "rul_prediction double, rul_spread double"
        )

    def estimate(self) -> Column:
        """Return the prediction as a struct column of ``rul_prediction`` and ``rul_spread``."""
        return self._udf(*LIFE_FEATURES)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn("_life", self.estimate())
        return scored_df.selectExpr("* EXCEPT (_life)", "_life.*")

    @property
    def nodes(self) -> pa.Table:
        return self.forest.to_table(LIFE_FEATURES, first_node_id("regressor"))

    @property
    def contents(self) -> tuple:
        return (self.nodes,)

    def write_tables(self, version: Folder) -> None:
        write_nodes(version, "regressor", self.nodes)

    @classmethod
    def read_tables(cls, version: Folder) -> "Regressor":
        return cls(Forest.from_table(read_nodes(version, "regressor"), LIFE_FEATURES))


class RulForestTrainer(Trainer):
    """Fits a :class:`Regressor` on materialized or cached cycles labelled with ``rul``."""

    n_trees = Setting(100, "the number of trees")
    max_depth = Setting(10, "the most splits on a path")
    seed = Setting(42, "the seed of the bootstrap draws")
    n_bins = Setting(64, "the ranges per feature between which a split is sought")
    row_keys = Setting(("life_id", "cycle_id"), "the columns that identify a row")

    def _fit(self, dataset: DataFrame) -> Regressor:
        settings = self.settings
        cycles_df = repartition_deterministically(
            dataset, settings.row_keys, "there are no cycles to train on"
        )
        forest = fit_random_forest(
            cycles_df.select(*LIFE_FEATURES, "rul"),
            n_trees=settings.n_trees,
            max_depth=settings.max_depth,
            n_bins=settings.n_bins,
            seed=settings.seed,
        )
        return Regressor(forest)
