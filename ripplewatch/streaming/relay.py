"""Keyed stateful processing downstream of a sink.

A sink's per-batch output is a static DataFrame, which stateful operators cannot run on. The sink
therefore aggregates each batch to a few rows per key and stages them for a second stream to read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ripplewatch.sources.batch_tables import AppendTable
from ripplewatch.sources.storage import Folder
from ripplewatch.streaming.runner import get_checkpoint_folder, read_stream_state


class StatefulStage:
    """Runs staged rows through a stateful operator with exactly-once semantics.

    Rows with the DDL schema ``columns`` are staged in ``staging_folder``. State is checkpointed in
    ``state_folder``, and results are written to ``output_folder``.
    """

    def __init__(
        self,
        columns: str,
        staging_folder: Folder,
        state_folder: Folder,
        output_folder: Folder,
    ):
        self.inbox = AppendTable(staging_folder)
        self._columns = columns
        self._tracker = state_folder
        self._output = output_folder

    def advance(
        self,
        batch_id: int,
        stage_batch: Callable[[], None],
        operator: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Process one batch. ``stage_batch`` must write its rows to ``inbox`` as its last step."""
        # Never rewrite a retried batch: the second stream may already have read it.
        if not self.inbox.batch_ids(since=batch_id):
            stage_batch()
        reader = self._output.spark.readStream.schema(self._columns)
        output_df = operator(
            reader.parquet(self.inbox.folder.path, recursiveFileLookup=True)
        )
        writer = output_df.writeStream.trigger(availableNow=True)
        writer = writer.option(
            "checkpointLocation", get_checkpoint_folder(self._tracker).path
        )
        writer.start(self._output.path, "parquet").awaitTermination()
        self.inbox.expire(before=batch_id - 1)

    def results(self, columns: str) -> DataFrame:
        """Return all rows the operator has emitted, read with the DDL schema ``columns``."""
        return self._output.spark.read.schema(columns).parquet(self._output.path)

    def state(self) -> DataFrame | None:
        """Return the operator's current state, or None if no batch has been committed."""
        return read_stream_state(self._tracker)
