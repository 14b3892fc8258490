"""Helpers for directories on shared cluster storage and the tables that jobs write to them."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

REPORT_LOG_ROWS = 50
_STEP_FOLDER_KEY = "ripplewatch.stepFolder"

# SQL expression for a row's source file path, in the same format as :meth:`Folder.plain_path`.
FILE_PATH_EXPR = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"


def plain_path(uri: str) -> str:
    """Return the percent-decoded path of a URI, without its scheme or authority."""
    return unquote(urlsplit(uri).path)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, as resolved by Spark's Hadoop configuration."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    @classmethod
    def at_uri(cls, spark: SparkSession, uri: str) -> "Folder":
        return cls(spark, unquote(uri))

    def plain_path(self) -> str:
        return plain_path(self.uri())

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def names(self) -> list[str]:
        """The sorted names of the entries; none if the folder does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size of every file, including hidden files."""
        fs, path = self._locate()
        pending_dirs = [path]
        while pending_dirs:
            for status in fs.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    yield status.getPath().toUri().getPath(), status.getLen()

    def read_exactly(
        self, file_format: str, schema: str | None = None, **options
    ) -> DataFrame:
        """Read this file, or this directory recursively, without glob expansion."""
        return read_exactly([self], file_format, schema, **options)

    def copy_to(self, target: "Folder") -> None:
        """Copy this file to ``target``, even if its name contains special characters."""
        hadoop, (fs, path) = self.spark._jvm.org.apache.hadoop.fs, self._locate()
        if fs.getUri().getScheme() == "file":
            # Bypass checksums: Hadoop cannot build a checksum path for a local name with a colon.
            fs = hadoop.FileSystem.getLocal(fs.getConf()).getRawFileSystem()
        hadoop.FileUtil.copy(fs, path, *target._locate(), False, fs.getConf())

    def has_data(self) -> bool:
        """Return whether the directory has entries other than the hidden files Spark ignores."""
        return any(not name.startswith(("_", ".")) for name in self.names())

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so it cannot be left partially written."""
        fs, path = (self / name)._locate()
        fs.create(path).close()

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "OwnFolder":
        """Create a unique temporary directory on shared storage, deleted on application exit."""
        name = f"ripplewatch-{purpose}-{uuid.uuid4().hex}"
        folder = OwnFolder.create(Folder(spark, _get_shared_root(spark)) / name)
        folder.remove_at_exit()
        return folder

    @classmethod
    def or_scratch(cls, spark: SparkSession, path: str | None) -> "Folder":
        """Return the directory at ``path``, or a new temporary directory if ``path`` is None."""
        return cls.scratch(spark, "output") if path is None else cls(spark, path)


class OwnFolder(Folder):
    """A directory created by the current run. Only these directories can be deleted."""

    @classmethod
    def create(cls, folder: Folder) -> "OwnFolder":
        fs, path = folder._locate()
        if fs.exists(path) or not fs.mkdirs(path):
            raise FileExistsError(f"cannot create {folder.path}")
        return cls(folder.spark, folder.path)

    def own(self, name: str) -> "OwnFolder":
        """Return a deletable child path, which must also have been created by this run."""
        return OwnFolder(self.spark, (self / name).path)

    def remove(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def remove_at_exit(self) -> None:
        fs, path = self._locate()
        fs.deleteOnExit(path)


def read_exactly(
    locations: Sequence[Folder], file_format: str, schema: str | None = None, **options
) -> DataFrame:
    """Read multiple files or directories, as in :meth:`Folder.read_exactly`."""
    escaped_paths = [
        re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", location.path) for location in locations
    ]
    reader = locations[0].spark.read.option("recursiveFileLookup", True)
    return reader.load(escaped_paths, file_format, schema, **options)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _write_and_read_back(
    rows: DataFrame, path: str, mode: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, mode, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_table(rows: DataFrame, folder: Folder, table_name: str) -> DataFrame:
    """Write ``<table_name>.parquet`` to ``folder`` in overwrite mode and read it back."""
    path = (folder / f"{table_name}.parquet").path
    log.info("writing %s", path)
    return _write_and_read_back(rows, path, "overwrite")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage so that the result survives executor loss.

    The data is deleted when the enclosing :func:`scratch_tables` block exits, or on application
    exit if there is no such block.
    """
    step_folder = rows.sparkSession.sparkContext.getLocalProperty(_STEP_FOLDER_KEY)
    return _materialize_in(step_folder, rows, compression)


def _materialize_in(
    step_folder: str | None, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    base_path = step_folder or Folder.scratch(rows.sparkSession, "stage").path
    return _write_and_read_back(
        rows, f"{base_path}/{uuid.uuid4().hex}", "error", compression
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside this block on exit.

    Yields a function that materializes to the outer scope, for results that must outlive the block.
    """
    sc = spark.sparkContext
    outer_path = sc.getLocalProperty(_STEP_FOLDER_KEY)
    folder = Folder.scratch(spark, "step")
    # Spark ML tuners share one local properties object across threads, so clone it first.
    jvm_context = sc._jsc.sc()
    jvm_context.setLocalProperties(jvm_context.getLocalProperties().clone())
    sc.setLocalProperty(_STEP_FOLDER_KEY, folder.path)
    try:
        yield partial(_materialize_in, outer_path)
    finally:
        sc.setLocalProperty(_STEP_FOLDER_KEY, outer_path)
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def publish_report(rows: DataFrame, folder: Folder, table_name: str) -> DataFrame:
    """Publish a job's summary metrics and log the first ``REPORT_LOG_ROWS`` rows."""
    report_df = publish_table(rows, folder, table_name)
    if log.isEnabledFor(logging.INFO):
        for row in report_df.take(REPORT_LOG_ROWS):
            log.info("%s: %s", table_name, row.asDict())
    return report_df
