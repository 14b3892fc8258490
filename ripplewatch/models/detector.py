"""Anomaly detector based on an isolation forest (Liu, Ting and Zhou, ICDM 2008).

Random splits isolate outliers in few steps, so a short mean path length indicates an anomaly. The
raw score ranges from -1 (anomalous) to 0, and the offset shifts the decision threshold to zero.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ripplewatch.functions.columns import derive
from ripplewatch.functions.numeric import double, unit_hash
from ripplewatch.models.base import ModelError, as_matrix, scoring_udf
from ripplewatch.models.baseline import Baseline
from ripplewatch.models.forest import Forest
from ripplewatch.models.stages import Setting, Trained, Trainer
from ripplewatch.models.store import (
    NODE_SCHEMA,
    first_node_id,
    read_nodes,
    read_settings,
    write_nodes,
    write_settings,
)
from ripplewatch.models.versions import Saved
from ripplewatch.operators.features import MODEL_WINDOW
from ripplewatch.operators.ordering import exact_quantile
from ripplewatch.session import run_concurrently, get_shuffle_partitions
from ripplewatch.sources.storage import Folder, materialize, scratch_tables

EULER_GAMMA = 0.5772156649
TREES_PER_TASK = 10
ANOMALY_FLAG_SQL = (
    "CASE WHEN anomaly_score < 0 THEN -1 WHEN anomaly_score >= 0 THEN 1 END"
)


def average_path_length(n_rows) -> np.ndarray:
    """Return the expected number of splits needed to isolate one of ``n_rows`` rows."""
    n = np.maximum(n_rows, 2)
    estimate = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(n > 2, estimate, np.asarray(n_rows) - 1)


def compute_raw_scores(
    forest: Forest, subsample_size: int, matrix: np.ndarray
) -> np.ndarray:
    """Return the raw score for each row of a standardized (n_features, n_rows) matrix."""
    _, depth = forest.layout
    mean_path_length = forest.total(
        matrix, depth + average_path_length(forest.n_samples)
    ) / len(forest.roots)
    return -np.exp2(-mean_path_length / average_path_length(subsample_size))


@dataclass(eq=False)
class Detector(Saved, Trained):
    """Model that adds ``raw_score``, ``anomaly_score`` and ``anomaly_flag`` to feature rows."""

    baseline: Baseline
    forest: Forest
    subsample_size: int
    offset: float

    @cached_property
    def _udf(self):
        forest = self.forest
        subsample_size = self.subsample_size
        return scoring_udf(
            "isolate",
            lambda matrix: {
                "raw_score": compute_raw_scores(forest, subsample_size, matrix)
            },
            "raw_score double",
        )

    def raw_score(self, prefix: str = "") -> Column:
        return self._udf(*map(expr, self.baseline.z_scores(prefix).values()))[
            "raw_score"
        ]

    def anomaly_score(self, prefix: str = "") -> Column:
        return self.raw_score(prefix) - self.offset

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = map(expr, self.baseline.in_units_of(dataset).z_scores().values())
        scored_df = dataset.withColumn("raw_score", self._udf(*input_cols)["raw_score"])
        scored_df = derive(
            scored_df, anomaly_score=f"raw_score - {double(self.offset)}"
        )
        return derive(scored_df, anomaly_flag=ANOMALY_FLAG_SQL)

    def calibrated(self, features: DataFrame, contamination: float) -> "Detector":
        """Return a copy whose offset flags the ``contamination`` fraction of ``features``."""
        return self.calibrated_by(self.transform(features), contamination)

    def calibrated_by(self, scored_df: DataFrame, contamination: float) -> "Detector":
        """Like :meth:`calibrated`, but for rows that already have this model's ``raw_score``."""
        with scratch_tables(scored_df.sparkSession):
            quantile_rows = exact_quantile(
                scored_df, [], "raw_score", contamination
            ).collect()
        if not quantile_rows:
            raise ModelError("there are no feature rows to calibrate the detector on")
        return replace(self, offset=quantile_rows[0].quantile)

    @property
    def nodes(self) -> pa.Table:
        return self.forest.to_table(self.baseline.features, first_node_id("detector"))

    @property
    def contents(self) -> tuple:
        return self.baseline, self.nodes, self.subsample_size, self.offset

    def write_tables(self, version: Folder) -> None:
        """Write the trees, the settings and the baseline."""
        settings = {
            "subsample_size": [self.subsample_size],
            "score_offset": [self.offset],
        }
        run_concurrently(
            version.spark,
            lambda: self.baseline.write_tables(version),
            lambda: write_nodes(version, "detector", self.nodes, self.baseline.id),
            lambda: write_settings(version, "model_detector", **settings),
        )

    @classmethod
    def read_tables(cls, version: Folder) -> "Detector":
        baseline = Baseline.read_tables(version)
        nodes, (settings,) = run_concurrently(
            version.spark,
            lambda: read_nodes(version, "detector", baseline.id),
            lambda: read_settings(version, "model_detector"),
        )
        forest = Forest.from_table(nodes, baseline.features)
        return cls(
            baseline, forest, settings["subsample_size"], settings["score_offset"]
        )


class IsolationForest(Trainer):
    """Estimator that fits a :class:`Detector` on healthy feature rows.

    The input should be materialized or come from an upstream feature scaler. Rows are sampled by
    a hash of their keys, so the model does not depend on row order or partitioning.
    """

    n_trees = Setting(100, "the number of trees")
    subsample_size = Setting(256, "the rows that each tree draws")
    contamination = Setting(
        0.01, "the share of the training rows that the detector is to flag"
    )
    seed = Setting(42, "the seed of the draws and the splits")
    window = Setting(
        MODEL_WINDOW, "the features' window, if a baseline has to be learned"
    )
    row_keys = Setting(("run_id", "seq"), "the columns that identify a row")
    baseline = Setting(
        None,
        "by default the preceding scaler's, or else learned here",
        Baseline.from_setting,
    )

    def _fit(self, dataset: DataFrame) -> Detector:
        settings = self.settings
        scaler_baseline = Baseline.applied_to(dataset)
        with scratch_tables(dataset.sparkSession):
            if scaler_baseline:
                # Materialize the pipeline's lazy plan, since training makes three passes over it.
                dataset = materialize(
                    dataset.select(*settings.row_keys, *scaler_baseline.features)
                )
            return self.uncalibrated(dataset, scaler_baseline).calibrated(
                dataset, settings.contamination
            )

    def uncalibrated(
        self, dataset: DataFrame, scaler_baseline: Baseline | None = None
    ) -> Detector:
        """Fit the baseline and trees without calibration, for callers that will score anyway."""
        settings = self.settings
        baseline, n_rows = run_concurrently(
            dataset.sparkSession,
            lambda: settings.baseline
            or scaler_baseline
            or Baseline.for_training(dataset, settings.window),
            dataset.count,
        )
        if n_rows < 2:
            raise ModelError("an isolation forest needs at least two feature rows")
        train_df = baseline.in_units_of(dataset).standardize(dataset)
        train_df = derive(train_df, n_rows=f"{n_rows}L", forest_no="0")
        nodes = self.grow(train_df, baseline.features, "forest_no").toArrow()
        forest = Forest.from_table(nodes, baseline.features)
        return Detector(
            baseline, forest, min(settings.subsample_size, n_rows), offset=0.0
        )

    def grow(
        self, rows: DataFrame, features: Sequence[str], group_col: str
    ) -> DataFrame:
        """Train one forest per ``group_col`` value and return the nodes.

        ``rows`` must be standardized and have an ``n_rows`` column with the group's row count.
        Each tree samples from its whole group using a per-tree hash. Only rows whose hash is low
        enough to have a realistic chance of being sampled are shuffled.
        """
        settings = self.settings
        subsample_size = settings.subsample_size
        seed = settings.seed
        # Oversample so that the probability of a tree getting too few rows is below 10^-20.
        n_expected = subsample_size + 10 * math.sqrt(subsample_size) + 100
        candidates_df = (
            rows.selectExpr(
                "*", f"explode(sequence(0, {settings.n_trees - 1})) AS tree_no"
            )
            .selectExpr(
                "*", f"{unit_hash(str(seed), 'tree_no', *settings.row_keys)} AS draw"
            )
            .where(f"draw * n_rows < {n_expected}")
            .selectExpr(
                group_col,
                f"tree_no DIV {TREES_PER_TASK} AS lot",
                "tree_no",
                "draw",
                *features,
            )
        )

        def grow_tree_batch(key: tuple, candidates: pa.Table) -> pa.Table:
            candidates = candidates.sort_by(
                [("tree_no", "ascending"), ("draw", "ascending")]
            )
            _, starts, counts = np.unique(
                candidates["tree_no"], True, return_counts=True
            )
            sample_idx = starts[:, None] + np.arange(min(subsample_size, counts.min()))
            samples = as_matrix(candidates.select(features).columns).T[sample_idx]
            batch_id = key[1].as_py()
            forest = _grow_isolation_trees(
                samples, np.random.default_rng([seed, batch_id])
            )
            nodes = forest.to_table(
                features, first_id=batch_id * TREES_PER_TASK * 2 * subsample_size
            )
            return nodes.add_column(0, group_col, pa.repeat(key[0], nodes.num_rows))

        output_schema = f"{group_col} {dict(rows.dtypes)[group_col]}, {NODE_SCHEMA}"
        # Batches are small but CPU-heavy, so repartition to stop Spark from coalescing them.
        partitioned_df = candidates_df.repartition(
            get_shuffle_partitions(rows.sparkSession), group_col, "lot"
        )
        return partitioned_df.groupBy(group_col, "lot").applyInArrow(
            grow_tree_batch, output_schema
        )


def _grow_isolation_trees(samples: np.ndarray, rng: np.random.Generator) -> Forest:
    """Grow all trees breadth-first from an array of shape (n_trees, n_rows, n_features)."""
    n_trees, subsample_size, _ = samples.shape
    max_depth = math.ceil(math.log2(subsample_size))
    # Within each level, rows are stored contiguously by node.
    rows = np.concatenate(samples)
    node_sizes = np.full(n_trees, subsample_size)
    levels, first_id = [], 0
    while len(node_sizes):
        node = np.arange(len(node_sizes))
        starts = np.cumsum(node_sizes) - node_sizes
        low = np.minimum.reduceat(rows, starts)
        high = np.maximum.reduceat(rows, starts)
        feature = np.where(low < high, rng.random(low.shape), -1).argmax(axis=1)
        low = low[node, feature]
        high = high[node, feature]
        threshold = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
        is_split = (low < high) & (len(levels) < max_depth)

        left_child = 2 * (np.cumsum(is_split) - 1)
        left = first_id + np.where(is_split, len(node) + left_child, node)
        levels.append((feature, threshold, left, left + is_split, node_sizes))
        first_id += len(node)

        parent = np.repeat(node, node_sizes)
        rows = rows[is_split[parent]]
        parent = parent[is_split[parent]]
        goes_right = rows[np.arange(len(rows)), feature[parent]] > threshold[parent]
        child = left_child[parent] + goes_right
        rows = rows[np.argsort(child, kind="stable")]
        node_sizes = np.bincount(child)
    node_arrays = map(np.concatenate, zip(*levels))
    return Forest(*node_arrays, value=np.zeros(first_id), roots=np.arange(n_trees))
