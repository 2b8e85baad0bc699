"""Helpers for the cluster's Hadoop file system and for staging intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

Materializer = Callable[[DataFrame], DataFrame]

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with the scheme and host that Spark would use."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is not a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/shelfwatch/{prefix}-{uuid.uuid4().hex}"


def write_new_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written.select(*rows.columns) if partition_by else written


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, by default under the shared directory.

    This truncates the lineage in a way that survives executor loss and gives the optimizer the
    actual size of the result. The table is deleted when the enclosing `staging` block, if any, exits.
    """
    folder = folder or _staging_folder.get()
    if folder is None:
        return write_new_table(rows, work_folder(rows.sparkSession, "stage"))
    return write_new_table(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function that writes to a temporary directory, deleted on exit."""
    with _temporary_folder(spark) as folder:
        yield partial(materialize, folder=folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this block on exit. Consume results inside the block."""
    with _temporary_folder(spark) as folder:
        token = _staging_folder.set(folder)
        try:
            yield
        finally:
            _staging_folder.reset(token)


@contextmanager
def _temporary_folder(spark: SparkSession) -> Iterator[str]:
    folder = work_folder(spark, "scratch")
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)
