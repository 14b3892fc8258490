"""Read and write the tables that make up one model version.

====================== ====================================================================
``model_scaler``       the baseline: feature order, means, scales and the window size
``model_nodes``        the nodes of all trees, partitioned by ``model_name``
``model_detector``     the detector's subsample size and score offset
``model_labels``       the classifier's label encoding
``model_regimes``      each sensor's scaling, and its value at each regime centroid
====================== ====================================================================

Each is a Parquet table, so models can be inspected with SQL and do not depend on a library's
pickle format. Training writes the same layout that scoring reads.
"""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ripplewatch.models.base import ModelError
from ripplewatch.models.forest import MAX_NODES
from ripplewatch.schema import get_table_schema
from ripplewatch.sources.storage import Folder, publish_table

log = logging.getLogger(__name__)

MODEL_NAMES = ("detector", "classifier", "regressor")
NODE_SCHEMA = ", ".join(
    f"{field.name} {field.dataType.simpleString()}"
    for field in get_table_schema("model_nodes")
    if field.name not in ("model_name", "baseline_id")
)


def first_node_id(model_name: str) -> int:
    """Return the model's node ID offset, which keeps IDs unique across separately saved models."""
    return MODEL_NAMES.index(model_name) * MAX_NODES


def _read(
    folder: Folder, table_name: str, condition: str, description: str
) -> pa.Table:
    location = folder / f"{table_name}.parquet"
    if not location.exists():
        raise ModelError(f"the {description} is missing from {folder.path}")
    df = folder.spark.read.schema(get_table_schema(table_name)).parquet(location.path)
    table = df.where(condition).coalesce(1).limit(MAX_NODES + 1).toArrow()
    if not table.num_rows:
        raise ModelError(f"the {description} is missing from {folder.path}")
    if table.num_rows > MAX_NODES:
        raise ModelError(
            f"the {description} in {folder.path} has more than {MAX_NODES} rows"
        )
    return table


def read_settings(folder: Folder, table_name: str) -> list[dict]:
    """Read the rows of a small settings table, raising ``ModelError`` if it is missing or empty."""
    return _read(folder, table_name, "true", f"table {table_name}").to_pylist()


def read_nodes(folder: Folder, model_name: str, baseline_id: str = "") -> pa.Table:
    """Read a model's nodes, raising ``ModelError`` if there are none or too many to broadcast.

    Split thresholds are only valid for the baseline the model was trained on, so nodes with a
    different ``baseline_id`` are rejected. A null ID is allowed, as other tools may not write one.
    """
    nodes = _read(folder, "model_nodes", f"model_name = '{model_name}'", model_name)
    if nodes["baseline_id"][0].as_py() not in (None, baseline_id):
        raise ModelError(
            f"the {model_name} in {folder.path} was trained on another baseline"
        )
    return nodes


def _to_dataframe(folder: Folder, table: pa.Table) -> DataFrame:
    return folder.spark.createDataFrame(table).coalesce(1)


def write_settings(folder: Folder, table_name: str, **columns: list) -> None:
    """Write a small settings table from lists of column values."""
    publish_table(
        _to_dataframe(folder, pa.table(columns)).to(get_table_schema(table_name)),
        folder,
        table_name,
    )


def write_nodes(
    folder: Folder, model_name: str, nodes: pa.Table, baseline_id: str = ""
) -> None:
    """Overwrite one model's partition of ``model_nodes``, leaving the other models intact."""
    partition = folder / "model_nodes.parquet" / f"model_name={model_name}"
    nodes_df = _to_dataframe(folder, nodes).withColumn("baseline_id", lit(baseline_id))
    nodes_df.write.mode("overwrite").parquet(partition.path)
    log.info("saved the %s to %s", model_name, folder.path)
