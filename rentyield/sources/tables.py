"""Readers for input tables, each stored as a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.schema import Feed


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all data received from a feed so far, using its declared schema."""
    return spark.read.schema(feed.schema).parquet(table_path(data_dir, feed.name))
