"""Fault classifier: boosted trees with one margin per class, normalized by softmax."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit

from ripplewatch.models.base import ModelError, scoring_udf
from ripplewatch.models.baseline import Baseline
from ripplewatch.models.forest import Forest
from ripplewatch.models.stages import Trained
from ripplewatch.models.store import (
    first_node_id,
    read_nodes,
    read_settings,
    write_nodes,
    write_settings,
)
from ripplewatch.models.versions import Saved
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder


def compute_class_margins(forests: Sequence[Forest], matrix: np.ndarray) -> np.ndarray:
    """Return the margins as a matrix of shape (n_classes, n_rows)."""
    return np.stack([forest.total(matrix) for forest in forests])


def diagnoses(forests: Sequence[Forest], matrix: np.ndarray) -> dict[str, np.ndarray]:
    """Return the predicted class and its probability for each row of a standardized matrix."""
    margins = compute_class_margins(forests, matrix)
    return {
        "class_index": margins.argmax(axis=0).astype(np.int32),
        "confidence": 1 / np.exp(margins - margins.max(axis=0)).sum(axis=0),
    }


@dataclass(eq=False)
class Classifier(Saved, Trained):
    """Model that adds the most probable ``fault_type`` and its ``confidence`` to feature rows.

    ``classes`` is sorted in byte order, which defines the label encoding and breaks ties.
    """

    baseline: Baseline
    classes: tuple[str, ...]
    forests: tuple[Forest, ...]

    @cached_property
    def _udf(self):
        predict = partial(diagnoses, self.forests)
        return scoring_udf("diagnose", predict, "class_index int, confidence double")

    def inputs(self, prefix: str = "") -> list[Column]:
        return [expr(sql) for sql in self.baseline.z_scores(prefix).values()]

    def diagnosis(self, prefix: str = "") -> Column:
        """Return the prediction as a struct column of ``class_index`` and ``confidence``."""
        return self._udf(*self.inputs(prefix))

    def decode(self, class_index: str) -> Column:
        """Map a column of class indices to class labels."""
        return get(lit(list(self.classes)), col(class_index))

    def encode(self, label_col: str) -> Column:
        """Map a column of class labels to class indices, using -1 for unknown labels."""
        return (array_position(lit(list(self.classes)), col(label_col)) - 1).cast("int")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = map(expr, self.baseline.in_units_of(dataset).z_scores().values())
        scored_df = dataset.withColumn("_diagnosis", self._udf(*input_cols))
        output_cols = {
            "fault_type": self.decode("_diagnosis.class_index"),
            "confidence": col("_diagnosis.confidence"),
        }
        return scored_df.withColumns(output_cols).drop("_diagnosis")

    @property
    def nodes(self) -> pa.Table:
        tables, first_id = [], first_node_id("classifier")
        for class_name, forest in zip(self.classes, self.forests):
            tables.append(forest.to_table(self.baseline.features, first_id, class_name))
            first_id += len(forest.left)
        return pa.concat_tables(tables)

    @property
    def contents(self) -> tuple:
        return self.baseline, self.nodes, self.classes

    def write_tables(self, version: Folder) -> None:
        """Write the trees, the label encoding and the baseline."""
        encoding = {
            "fault_label": [*self.classes],
            "class_index": [*range(len(self.classes))],
        }
        run_concurrently(
            version.spark,
            lambda: self.baseline.write_tables(version),
            lambda: write_nodes(version, "classifier", self.nodes, self.baseline.id),
            lambda: write_settings(version, "model_labels", **encoding),
        )

    @classmethod
    def read_tables(cls, version: Folder) -> "Classifier":
        """Load the classifier. Classes come from the nodes; a saved encoding is only validated."""
        baseline = Baseline.read_tables(version)
        nodes = read_nodes(version, "classifier", baseline.id)
        classes = tuple(sorted(pc.unique(nodes["class_name"]).to_pylist()))
        if (version / "model_labels.parquet").exists():
            label_rows = read_settings(version, "model_labels")
            saved_encoding = {
                row["class_index"]: row["fault_label"] for row in label_rows
            }
            if saved_encoding != dict(enumerate(classes)):
                raise ModelError(
                    f"the label encoding in {version.path} is not the classifier's"
                )
        forests = (
            Forest.from_table(
                nodes.filter(pc.equal(nodes["class_name"], name)), baseline.features
            )
            for name in classes
        )
        return cls(baseline, classes, tuple(forests))
