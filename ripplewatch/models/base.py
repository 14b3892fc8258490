"""Shared utilities for model training and scoring."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

MIN_TRAINING_TASKS = 8
ROWS_PER_TRAINING_TASK = 500_000
_WORKING_BYTES = 30 * 2**20


class ModelError(RuntimeError):
    """Raised when a model is missing or malformed, or there is no data to train it on."""


def repartition_deterministically(
    df: DataFrame, row_keys: Sequence[str], empty_message: str
) -> DataFrame:
    """Repartition and sort rows so their layout depends only on the keys and the row count.

    MLlib seeds its sampling per partition, so a rerun needs the same layout to produce the same
    model regardless of the input files or cluster configuration.
    """
    n_rows = df.count()
    if not n_rows:
        raise ModelError(empty_message)
    n_partitions = max(MIN_TRAINING_TASKS, n_rows // ROWS_PER_TRAINING_TASK)
    return df.repartition(n_partitions, *row_keys).sortWithinPartitions(*row_keys)


def as_matrix(columns) -> np.ndarray:
    """Convert Arrow columns of doubles to a features-by-rows matrix, with NaN for null."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def retain_freed_memory() -> None:
    """Let this process reuse the memory of its temporary arrays.

    glibc returns freed memory to the OS, and the resulting page faults cost more than the
    arithmetic. It retains up to twice the largest block ever freed, so allocate and free one.
    """
    np.empty(_WORKING_BYTES, np.uint8)


def scoring_udf(
    name: str,
    predict: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    return_type: str,
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``predict`` to feature columns and returns a struct.

    ``predict`` is broadcast along with the trees it references, whose size ``Forest`` validates.
    Each task deserializes its own copy and reuses it across batches.
    """
    bc_predict = SparkSession.active().sparkContext.broadcast(
        cloudpickle.dumps(predict)
    )
    cached_predict = None

    def score(*columns: pa.Array) -> pa.Array:
        nonlocal cached_predict
        if cached_predict is None:
            retain_freed_memory()
            cached_predict = cloudpickle.loads(bc_predict.value)
        fields = cached_predict(as_matrix(columns))
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    score.__name__ = name
    # Mark as nondeterministic so Spark does not duplicate the call in every filter on its result.
    return arrow_udf(score, return_type).asNondeterministic()
