"""Working storage in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rentyield.sources.filesystem import folder_for_block, make_temp_folder

_scratch_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_block_scratch: ContextVar[str | None] = ContextVar("block_scratch", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rentyield-"))
    return context.getCheckpointDir()


def job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return a job's output folder: ``output_dir`` if set, otherwise a new path under the shared folder.

    Reuse the same ``output_dir`` to resume a job or append to its tables.
    """
    return (
        output_dir or f"{shared_folder(spark)}/rentyield/{job_name}-{uuid.uuid4().hex}"
    )


def _get_scratch_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context not in _scratch_folders:
        _scratch_folders[context] = make_temp_folder(
            spark, f"{shared_folder(spark)}/rentyield/scratch"
        )
    return _block_scratch.get() or _scratch_folders[context]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in scratch storage, which is cleaned up after the job."""
    return f"{_get_scratch_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within this context when it exits, rather than at application shutdown."""
    with folder_for_block(spark, _get_scratch_dir(spark)) as folder:
        token = _block_scratch.set(folder)
        try:
            yield
        finally:
            _block_scratch.reset(token)


def materialize(frame: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, unless it is already materialized.

    This truncates the lineage in a way that tolerates executor loss, enables column pruning in later
    scans, and gives the planner accurate size statistics. A small ``row_group_bytes`` lets the output of
    a single task be read in parallel.
    """
    return (
        frame
        if frame in _materialized
        else _write_and_reload(
            frame, new_scratch_path(frame.sparkSession), row_group_bytes
        )
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables."""
    path = new_scratch_path(spark)
    with short_lived_scratch(spark):
        return _write_and_reload(build(), path)


def _write_and_reload(
    frame: DataFrame, path: str, row_group_bytes: int | None = None
) -> DataFrame:
    (
        frame.write.option("parquet.block.size", row_group_bytes)
        if row_group_bytes
        else frame.write
    ).parquet(path)
    reloaded = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _materialized.add(reloaded)
    return reloaded
