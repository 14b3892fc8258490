"""Store a tokenized corpus as Arrow IPC files with zero-copy random access to training sequences.

Each file holds one range of documents, concatenated and split into fixed-length sequences. A row
has the fixed-size lists ``input_ids`` and ``attention_mask``, plus ``doc_ids`` and ``doc_ends``
(token offsets from the start of the file) for the documents that end in it. Only the last row of a
file is padded. All record batches but the last have the same size, so a row's batch can be computed
from its index.

The manifest defines which files belong to a corpus. Each task attempt writes to a unique file name
and Spark commits the manifest, so failed or retried tasks cannot corrupt the corpus. Each export is
written to a numbered folder and becomes current once its empty completion marker is created. A
failed export therefore leaves the previous one readable, and a trainer can keep reading an old one.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ripplewatch.llm.documents import DOC_KEY, with_doc_key
from ripplewatch.llm.ragged import TOKEN_ID_DTYPE, to_list_array, pack, unpack
from ripplewatch.llm.tasks import iter_chunks
from ripplewatch.llm.tokenizing import DocumentTokenizer
from ripplewatch.session import get_shuffle_partitions
from ripplewatch.sources.storage import Folder, publish_table

MANIFEST = "manifest"
_EXPORTS, _COMPLETED = "exports", "completed"
_MANIFEST_SCHEMA = (
    "file_no int, name string, n_documents long, n_tokens long, n_sequences long"
)


def _locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@dataclass(frozen=True)
class TokenFileLayout:
    sequence_length: int = 2048
    batch_rows: int = 256
    pad_id: int = 0

    def schema(self, id_type: pa.DataType) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(id_type, self.sequence_length),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int64()),
            }
        )


class _SequenceWriter:
    """Writes a stream of tokenized documents as record batches, buffering less than one batch."""

    def __init__(self, sink: pa.NativeFile, layout: TokenFileLayout, id_type: np.dtype):
        self._layout = layout
        self._schema = layout.schema(pa.from_numpy_dtype(id_type))
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._tokens = np.zeros(0, id_type)
        self._ends = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def add(self, doc_ids: pa.Array, token_ids: pa.Array) -> None:
        tokens, bounds = unpack(token_ids, TOKEN_ID_DTYPE)
        self._tokens = np.concatenate([self._tokens, tokens.astype(self._tokens.dtype)])
        self._ends = np.concatenate([self._ends, self.n_tokens + bounds[1:]])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(tokens)
        tokens_per_batch = self._layout.batch_rows * self._layout.sequence_length
        while len(self._tokens) >= tokens_per_batch:
            self._write(tokens_per_batch)

    def close(self) -> None:
        if len(self._tokens):
            self._write(len(self._tokens))
        self._writer.close()

    def _write(self, n_tokens: int) -> None:
        seq_length = self._layout.sequence_length
        n_rows = -(-n_tokens // seq_length)
        tokens = np.full(n_rows * seq_length, self._layout.pad_id, self._tokens.dtype)
        tokens[:n_tokens] = self._tokens[:n_tokens]
        row_bounds = (self.n_sequences + np.arange(n_rows + 1)) * seq_length
        doc_bounds = np.searchsorted(self._ends, row_bounds, "right")
        columns = [
            pa.FixedSizeListArray.from_arrays(tokens, seq_length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(tokens)) < n_tokens, seq_length
            ),
            to_list_array(self._doc_ids[: doc_bounds[-1]], doc_bounds),
            to_list_array(self._ends[: doc_bounds[-1]], doc_bounds),
        ]
        self._writer.write_batch(pa.record_batch(columns, self._schema))
        self._tokens = self._tokens[n_tokens:]
        self._ends, self._doc_ids = (
            self._ends[doc_bounds[-1] :],
            self._doc_ids[doc_bounds[-1] :],
        )
        self.n_sequences += n_rows


class TokenFile:
    """Random-access reader for the token file at a URI. Local files are memory-mapped."""

    def __init__(self, uri: str):
        file_system, path = _locate(uri)
        is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
        self._source = (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = self._reader.get_batch(0).num_rows

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *error) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask as zero-copy views."""
        batch_index, row = divmod(range(len(self))[row], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
        """Yield batches of document IDs, start offsets in the file, and packed token IDs."""
        pending, start = [], 0
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            pending.append(batch["input_ids"].flatten().to_numpy())
            bounds = np.append(start, batch["doc_ends"].flatten().to_numpy())
            if len(bounds) > 1:
                tokens = np.concatenate(pending, dtype=TOKEN_ID_DTYPE)
                n_consumed = bounds[-1] - start
                yield batch["doc_ids"].flatten(), bounds[:-1], pack(
                    tokens[:n_consumed], bounds - start
                )
                pending, start = [tokens[n_consumed:]], bounds[-1]


def _make_file_writer(
    uri: str,
    export_dir: str,
    encode: Callable,
    layout: TokenFileLayout,
    id_type: np.dtype,
) -> Callable:
    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        relative_path = (
            f"{export_dir}/tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
        )
        file_system, base_path = _locate(uri)
        file_system.create_dir(f"{base_path}/{export_dir}")
        with file_system.open_output_stream(f"{base_path}/{relative_path}") as sink:
            writer = _SequenceWriter(sink, layout, id_type)
            for batch in chain([first_batch], batches):
                for rows, texts in iter_chunks(batch["text"]):
                    writer.add(batch["doc_id"][rows], encode(texts))
            writer.close()
        yield pa.record_batch(
            {
                "file_no": pa.array([partition_id], pa.int32()),
                "name": [relative_path],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
                "n_sequences": [writer.n_sequences],
            }
        )

    return write_file


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    folder: Folder,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize and write all documents in ascending ``doc_id`` order, and return the manifest.

    Null IDs sort last. Rows with the same ID are all written, ordered by a hash of their text.
    Other columns are ignored, and empty input produces an empty manifest. Token IDs are stored in
    16 bits if the vocabulary fits. ``folder`` must be on a file system that PyArrow also supports.
    """
    id_type = (
        np.dtype("<u2")
        if max(tokenizer.largest_id, layout.pad_id) < 2**16
        else TOKEN_ID_DTYPE
    )
    # Texts are smaller than their token IDs, so sort first and tokenize after the shuffle.
    sorted_docs = (
        with_doc_key(docs)
        .select(*DOC_KEY, col("doc.doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
        .select("doc_id", "text")
    )
    export_id = f"{max(map(int, (folder / _EXPORTS).names()), default=0) + 1:06d}"
    export_dir = f"{_EXPORTS}/{export_id}"
    write_file = _make_file_writer(
        folder.uri(), export_dir, tokenizer.encode_chunk, layout, id_type
    )
    manifest = publish_table(
        sorted_docs.mapInArrow(write_file, _MANIFEST_SCHEMA),
        folder / export_dir,
        MANIFEST,
    )
    (folder / _COMPLETED).mark(export_id)
    return manifest


def read_token_files(folder: Folder) -> DataFrame:
    """Read the latest complete export, returning one row per document.

    The columns are ``doc_id``, ``start`` (its token offset in the export), and packed ``ids``.
    """
    spark, uri = folder.spark, folder.uri()
    if not (completed_exports := (folder / _COMPLETED).names()):
        raise FileNotFoundError(f"{folder.path} holds no complete export")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{uri}/{entry['name']}") as file:
                for doc_ids, starts, token_ids in file.documents():
                    starts = entry["first_token"] + starts
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "start": starts, "ids": token_ids}
                    )

    # The manifest has only one row per write task, so an unpartitioned window is cheap.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file_no"))
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(
            (folder / _EXPORTS / completed_exports[-1] / f"{MANIFEST}.parquet").path
        )
        .select("name", (cumulative_tokens - col("n_tokens")).alias("first_token"))
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_files, "doc_id long, start long, ids binary")
    )
