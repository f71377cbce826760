"""Bucketed tables, which can be joined on their bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each commit is temporarily registered as an external table
while it is written or a read is planned. A marker next to the data files records the number of buckets and of key
columns, so that any later session can register the table again.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentyield.functions.expressions import quoted, text
from rentyield.sources.filesystem import find, make_folder
from rentyield.sources.store import next_commit_path, publish

# Each bucket is processed by one task, so its row count is capped at roughly the maximum. Smaller tables are still
# split across the cores, as long as each bucket gets at least the minimum.
MOST_ROWS_PER_BUCKET = 1_000_000
LEAST_ROWS_PER_BUCKET = 10_000
_MARKER, _WIDTH = "_buckets-", "-by-"


class BucketedTable(NamedTuple):
    """A table whose ``rows`` are hash-partitioned by ``key`` into ``buckets`` buckets, each sorted by that key."""

    rows: DataFrame
    key: Sequence[str]
    buckets: int

    def has_room_for(self, row_count: int) -> bool:
        """Return whether another table with ``row_count`` distinct keys would fit within the per-bucket row limit."""
        return row_count <= self.buckets * MOST_ROWS_PER_BUCKET

    def align(self, other: DataFrame) -> DataFrame:
        """Repartition ``other`` to match these buckets, so an equi-join on the key needs no further shuffle."""
        return other.repartition(self.buckets, *self.key).hint("merge")


def publish_bucketed(
    frame: DataFrame, folder: str, key: Sequence[str], label: str = "full"
) -> None:
    """Like ``store.publish``, with one file per bucket. ``frame`` is counted first and written unbucketed if empty."""
    spark = frame.sparkSession
    row_count = frame.count()
    if not row_count:
        publish(frame, folder, label=label)
        return
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // LEAST_ROWS_PER_BUCKET
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(max(-(-row_count // MOST_ROWS_PER_BUCKET), parallelism), max_buckets)
    path = next_commit_path(spark, folder, label)
    make_folder(spark, f"{path}/{_MARKER}{buckets}{_WIDTH}{len(key)}")
    with _temporary_catalog_table(spark, path, frame.schema, key, buckets) as table:
        frame.repartition(buckets, *key).write.insertInto(table)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
) -> BucketedTable | None:
    """Read a commit that ``publish_bucketed`` bucketed by ``key`` or a prefix of it. Return None if unbucketed."""
    for marker in find(spark, f"{path}/{_MARKER}*"):
        buckets, _, num_key_columns = marker.rpartition(_MARKER)[2].partition(_WIDTH)
        bucket_key = key[: int(num_key_columns or len(key))]
        with _temporary_catalog_table(
            spark, path, schema, bucket_key, int(buckets)
        ) as table:
            return BucketedTable(spark.table(table), bucket_key, int(buckets))
    return None


@contextmanager
def _temporary_catalog_table(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], buckets: int
) -> Iterator[str]:
    table, columns, (location,) = (
        f"rentyield_{uuid.uuid4().hex}",
        ", ".join(map(quoted, key)),
        find(spark, path),
    )
    spark.sql(
        f"""CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet
            OPTIONS ('mapreduce.fileoutputcommitter.marksuccessfuljobs' = 'true')
            CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {buckets} BUCKETS LOCATION {text(location)}"""
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")
