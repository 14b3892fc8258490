"""Test helpers for building small tables and comparing results."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from ripplewatch.plans import sql
from ripplewatch.schema import TABLE_SCHEMAS
from ripplewatch.streaming.runner import Feed, Sink, start


def write_table(directory: Path, name: str, records: list[dict]) -> None:
    """Write an input table as Parquet. Columns missing from a record are null."""
    table = pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))
    pq.write_table(table, directory / f"{name}.parquet")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [
        tuple(row) for row in df.select(*columns).coalesce(1).sort(*columns).collect()
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in doubles."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    actual, expected = (
        t.sort_by([(name, "ascending") for name in exact_columns])
        for t in (actual, expected)
    )
    for name in actual.schema.names:
        if name in exact_columns:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
        else:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-10, err_msg=name
            )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_operators(df: DataFrame, operator_name: str) -> int:
    return len(re.findall(rf"- {operator_name}\b", get_physical_plan(df)))


def feed_and_run_stream(sink: Sink, df: DataFrame | None = None) -> StreamingQuery:
    """Append ``df``, if given, to the landing directory and run the stream until it catches up."""
    landing_dir = sink.folder / "landing"
    if df is not None:
        df.write.parquet(landing_dir.path, "append")
    query = start(sink, Feed(landing_dir.path))
    query.awaitTermination()
    return query


def stream_in_batches(
    sink_factory: Callable[[], Sink],
    batches: Iterable[DataFrame],
    repeated: int | None = None,
) -> Sink:
    """Restart the stream for each batch. Batch ``repeated`` fails after writing and is replayed."""

    class FailingSink(type(sink_factory())):
        def __call__(self, batch_df, batch_id):
            super().__call__(batch_df, batch_id)
            raise InterruptedError

    for batch_id, df in enumerate(batches):
        if batch_id == repeated:
            (failing_sink := sink_factory()).__class__ = FailingSink
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                feed_and_run_stream(failing_sink, df)
        feed_and_run_stream(sink_factory(), None if batch_id == repeated else df)
    return sink_factory()


class SqlResults:
    """Evaluate the jobs' SQL in DuckDB on one data directory, computing shared steps once."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect(config={"temp_directory": ""})
        for path in Path(data_dir).glob("*.parquet"):
            self.connection.read_parquet(str(path)).create_view(path.stem)

    def __getitem__(self, job: str) -> pa.Table:
        for table, query in sql.resolve_query_steps(job).items():
            self.connection.execute(f"CREATE TABLE IF NOT EXISTS {table} AS {query}")
        return self.connection.table(job).to_arrow_table()


def prefetch_results(
    request, param_name: str, run: Callable[[str], object]
) -> Iterable[dict[str, Future]]:
    """Submit ``run`` to a thread pool for every selected test that uses the calling fixture.

    On small data, query planning dominates a job's runtime, so running jobs concurrently is
    much faster.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params[param_name] for item in test_items)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(partial(run, name)) for name in names}
    pool.shutdown(cancel_futures=True)
