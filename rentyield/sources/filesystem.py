"""File metadata operations using the Hadoop FileSystem API, to support any storage Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a folder recursively."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getFileCount()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI with mount points resolved."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.resolvePath(hadoop_path).toUri().toASCIIString()


def open_storage(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow filesystem and path, for tasks that stream files directly."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://"))


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, if the filesystem supports it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.setTimes(hadoop_path, epoch_millis, -1)


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent``. Only that folder is deleted when the application exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


@contextmanager
def folder_for_block(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent``. Only that folder is deleted when the context exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)
