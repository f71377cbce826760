"""Versioned result tables with atomic commits.

A table is a folder of numbered Parquet writes. A write is committed once Spark creates its ``_SUCCESS``
marker, so readers never see partial output from an interrupted job. Nothing is overwritten or deleted.
Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rentyield.sources.filesystem import find, make_folder


class Commit(NamedTuple):
    """A committed write, stored in the folder ``<number>.<label>.<attempt>``."""

    number: int
    label: str
    path: str


def list_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """List a table's commits, oldest first."""
    commits = []
    for marker in find(spark, f"{folder}/[0-9]*.*.*/_SUCCESS"):
        path = marker.removesuffix("/_SUCCESS")
        number, label, _ = path.rpartition("/")[2].split(".")
        commits.append(Commit(int(number), label, path))
    return sorted(commits)


def next_commit_path(spark: SparkSession, folder: str, label: str) -> str:
    """Return the output path for a table's next commit."""
    if not label.replace("-", "").isalnum():
        raise ValueError(
            f"a label is made of letters, digits and hyphens, got {label!r}"
        )
    number = (
        max((commit.number for commit in list_commits(spark, folder)), default=0) + 1
    )
    return f"{folder}/{number:08d}.{label}.{uuid.uuid4().hex[:8]}"


def _write(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    writer = df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    reloaded = df.sparkSession.read.schema(df.schema).parquet(path)
    return reloaded.select(*df.columns) if partition_by else reloaded


def publish(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), label: str = "full"
) -> DataFrame:
    """Atomically write the next version of a table and return the stored rows."""
    return _write(df, next_commit_path(df.sparkSession, folder, label), partition_by)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of a table."""
    commits = list_commits(spark, folder)
    if not commits:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return spark.read.parquet(commits[-1].path)


def read_published_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a published table, falling back to the plain Parquet file or folder at ``path``."""
    if not find(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    return (
        read_published(spark, path)
        if list_commits(spark, path)
        else spark.read.parquet(path)
    )


def publish_once(
    spark: SparkSession,
    folder: str,
    build: Callable[[], DataFrame],
    label: str = "full",
) -> DataFrame:
    """Run a resumable stage: call ``build`` and publish its result unless the latest commit already has ``label``."""
    commits = list_commits(spark, folder)
    if commits and commits[-1].label == label:
        return spark.read.parquet(commits[-1].path)
    return publish(build(), folder, label=label)


def publish_partitions(
    df: DataFrame, folder: str, partition_column: str, replaced: Sequence[str] = ()
) -> DataFrame:
    """Overwrite only the partitions present in ``df``, and truncate any others listed in ``replaced``.

    Returns the full updated table.
    """
    spark = df.sparkSession
    path = next_commit_path(spark, folder, "partitions")
    for value in replaced:
        make_folder(spark, f"{path}/{partition_column}={value}")
    _write(df, path, [partition_column])
    return read_partitions(spark, folder, partition_column, df.schema.toDDL())


def read_partitions(
    spark: SparkSession, folder: str, partition_column: str, schema: str
) -> DataFrame:
    """Read the latest version of each partition of a table written by ``publish_partitions``."""
    table = spark.createDataFrame([], schema).limit(0)
    seen: set[str] = set()
    for commit in reversed(list_commits(spark, folder)):
        partitions = {
            path.rpartition("/")[2]
            for path in find(spark, f"{commit.path}/{partition_column}=*")
        } - seen
        if partitions:
            reader = spark.read.schema(schema).option("basePath", commit.path)
            table = table.unionByName(
                reader.parquet(
                    *(f"{commit.path}/{name}" for name in sorted(partitions))
                )
            )
            seen |= partitions
    return table
