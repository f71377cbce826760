"""Resolve the current version of each listing and block value."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.months import is_month_label
from rentyield.functions.parsing import without_nan
from rentyield.operators.series import MonthlySeries
from rentyield.schema import FEATURES
from rentyield.sources.merged_table import MergedTable

BLOCK_MONTH_KEY = ["block_id", "value_month"]
REVISION_VERSION_COLUMNS = ["published_at", "revision_id"]
LISTING_VERSION_COLUMNS = ["version_at", "scrape_id"]


def listing_versions(
    spark: SparkSession, table_dir: str, snapshot: DataFrame
) -> MergedTable:
    """Open the listings table, initializing it from the snapshot if needed.

    The latest scrape takes precedence. Ties are broken by the highest ``scrape_id``, which is null for snapshot rows.
    """
    table = MergedTable(spark, table_dir, ["id"], LISTING_VERSION_COLUMNS)
    table.start_from(snapshot_as_versions(snapshot))
    return table


def snapshot_as_versions(snapshot: DataFrame) -> DataFrame:
    """Convert the snapshot to the ``listing_versions`` schema."""
    metadata_exprs = [
        "id",
        "last_scraped AS version_at",
        "bigint(NULL) AS scrape_id",
        "false AS delisted",
    ]
    return snapshot.selectExpr(*metadata_exprs, *FEATURES)


def scrapes_as_versions(scrapes: DataFrame) -> DataFrame:
    """Convert scrapes to the ``listing_versions`` schema."""
    return scrapes.selectExpr(
        "listing_id AS id",
        "scraped_at AS version_at",
        "scrape_id",
        "delisted",
        *FEATURES,
    )


def filter_active_listings(versions: MergedTable) -> DataFrame:
    """Return the listings that were active as of their latest scrape."""
    return versions.read().where("NOT delisted").drop("delisted")


def value_versions(
    spark: SparkSession, table_dir: str, block_values: DataFrame
) -> MergedTable:
    """Open the block values table, initializing it from the wide-format index if needed.

    The latest revision for a block and month takes precedence, and any revision overrides the original value.
    The table is bucketed by block, so reading the blocks affected by a batch does not shuffle any others.
    """
    table = MergedTable(
        spark, table_dir, BLOCK_MONTH_KEY, REVISION_VERSION_COLUMNS, bucket_columns=1
    )
    initial_values = (
        MonthlySeries.from_wide(block_values, ["block_id"])
        .long()
        .where("home_value IS NOT NULL")
    )
    null_version_exprs = [
        "bigint(NULL) AS revision_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS published_at",
    ]
    table.start_from(
        initial_values.selectExpr(*BLOCK_MONTH_KEY, "home_value", *null_version_exprs)
    )
    return table


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions with a well-formed month, converted to the ``value_versions`` schema."""
    valid_revisions = revisions.where(is_month_label("value_month"))
    return valid_revisions.selectExpr(
        *BLOCK_MONTH_KEY,
        f"{without_nan('home_value')} AS home_value",
        "revision_id",
        "published_at",
    )


def filter_malformed_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions with a malformed month, unchanged."""
    return revisions.where(f"NOT {is_month_label('value_month')}")


def filter_active_values(versions: MergedTable) -> DataFrame:
    """Return the values that have not been withdrawn."""
    return versions.read().where("home_value IS NOT NULL").drop("published_at")
