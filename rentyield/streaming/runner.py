"""Helpers to read a feed as a stream and process all of its available data.

Rows can arrive arbitrarily late, so no job here uses a watermark. Table writes are idempotent by
batch name, which makes a restart safe at any point.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import array_expr, aliased_columns, number
from rentyield.schema import Feed
from rentyield.session import stream_settings, unless_set
from rentyield.sources.filesystem import (
    count_files,
    find,
    is_folder,
    set_modification_time,
)
from rentyield.sources.landing import MAX_FILE_AGE
from rentyield.sources.store import list_commits, publish
from rentyield.sources.tables import read_feed, table_path
from rentyield.sources.workspace import short_lived_scratch

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

BatchHandler = Callable[[DataFrame, str], object]


def files_per_batch(spark: SparkSession, source_dir: str, batches: int) -> int:
    """Return a ``maxFilesPerTrigger`` value that yields at least ``batches`` micro-batches, given enough files."""
    return min(max(count_files(spark, source_dir) // batches, 1), MAX_FILES_PER_BATCH)


def read_feed_stream(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str, batches: int
) -> DataFrame:
    """Read a feed as a streaming DataFrame with its declared schema.

    A directory is read in place and may keep receiving files. A single file is treated as a static
    archive: it is partitioned by arrival time under ``output_dir`` and replayed from there.
    """
    source_path = table_path(data_dir, feed.name)
    if not is_folder(spark, source_path):
        source_path = _split_archive_for_replay(
            read_feed(spark, data_dir, feed), feed, f"{output_dir}/replay", batches
        )
    options = {
        "maxFilesPerTrigger": files_per_batch(spark, source_path, batches),
        "maxFileAge": MAX_FILE_AGE,
    }
    return spark.readStream.load(
        source_path, "parquet", feed.schema, recursiveFileLookup=True, **options
    )


def _split_archive_for_replay(
    archive: DataFrame, feed: Feed, replay_dir: str, num_periods: int
) -> str:
    """Write the archive as similarly sized arrival-time partitions, unless already written, and return its path."""
    spark = archive.sparkSession
    if not list_commits(spark, replay_dir):
        # Add deterministic sub-second jitter to spread out rows that arrived in the same second.
        arrival_expr = f"unix_seconds(timestamp({feed.arrival})) + pmod(xxhash64({feed.identity}), 1024) / 1024"
        percentiles = array_expr(
            number(period / num_periods) for period in range(1, num_periods + 1)
        )
        upper_bounds = archive.selectExpr(
            f"percentile_approx({arrival_expr}, {percentiles})"
        ).first()[0] or [0]
        period = " + ".join(
            f"int({arrival_expr} > {number(bound)})" for bound in upper_bounds
        )
        publish(
            archive.selectExpr("*", f"{period} AS period"),
            replay_dir,
            partition_by=["period"],
        )
    path = list_commits(spark, replay_dir)[-1].path
    # The file source reads the oldest files first, so set modification times in period order.
    for period in range(num_periods):
        for file in find(spark, f"{path}/period={period}/part-*"):
            set_modification_time(spark, file, (period + 1) * 1000)
    return path


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew a single task.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    timestamped = stream.selectExpr("*", "current_timestamp() AS batch_time")
    distinct_rows = timestamped.groupBy(*stream.columns).agg(
        *aliased_columns(is_new="min(batch_time) = max(batch_time)")
    )
    return distinct_rows.where("is_new").drop("is_new")


def process_available_batches(
    stream: DataFrame, output_dir: str, handler: BatchHandler
) -> None:
    """Call ``handler`` with each uncommitted micro-batch and its name, then stop.

    If the stream has never committed a batch, call it with an empty one so that its output tables exist.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{output_dir}/checkpoint"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            handler(batch, f"batch-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    with unless_set(spark, stream_settings(spark)):
        writer.option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()
    if not find(spark, f"{checkpoint_dir}/commits/[0-9]*"):
        handler(spark.createDataFrame([], stream.schema), "empty")
