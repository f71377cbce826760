"""Incremental jobs that merge the feeds into stored tables in batches.

Rerun a job with the same ``output_dir`` to resume it or to process newly arrived data.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import aliased_columns
from rentyield.functions.months import timestamp_to_month
from rentyield.operators import versions
from rentyield.schema import REVISIONS, SCRAPES, Feed
from rentyield.sources.store import publish
from rentyield.sources.tables import read_feed, read_table
from rentyield.sources.workspace import job_folder


def upsert_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_per_batch: int = 6,
) -> DataFrame:
    """Merge updates, new listings and delistings from the scrape feed into the snapshot.

    Writes ``listing_versions`` and returns the active listings.
    """
    job_dir = job_folder(spark, output_dir, "upsert_listings")
    table = versions.listing_versions(
        spark, f"{job_dir}/listing_versions", read_table(spark, data_dir, "listings")
    )
    for batch_id, batch in iter_arrival_batches(
        read_feed(spark, data_dir, SCRAPES), SCRAPES, months_per_batch
    ):
        table.merge(versions.scrapes_as_versions(batch), batch_id)
    return versions.filter_active_listings(table)


def merge_value_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_per_batch: int = 12,
) -> DataFrame:
    """Merge new, restated and withdrawn monthly values into the block series.

    Writes ``value_versions`` and quarantines revisions with a malformed month in ``quarantined_notices``.
    """
    job_dir = job_folder(spark, output_dir, "merge_value_revisions")
    table = versions.value_versions(
        spark, f"{job_dir}/value_versions", read_table(spark, data_dir, "block_values")
    )
    revisions = read_feed(spark, data_dir, REVISIONS)
    publish(
        versions.filter_malformed_revisions(revisions), f"{job_dir}/quarantined_notices"
    )
    for batch_id, batch in iter_arrival_batches(revisions, REVISIONS, months_per_batch):
        table.merge(versions.filter_valid_revisions(batch), batch_id)
    return versions.filter_active_values(table)


def iter_arrival_batches(
    records: DataFrame, feed: Feed, months_per_batch: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split a feed by calendar period of arrival and yield ``(batch_id, batch)`` pairs, oldest first.

    The batch ID includes a content hash, so a period that has gained rows is merged again.
    Reprocessing is safe because an older version never overwrites a newer one.
    """
    periods = records.groupBy(
        *aliased_columns(
            period=f"{timestamp_to_month(feed.arrival)} DIV {months_per_batch:d}"
        )
    ).agg(
        *aliased_columns(
            earliest=f"string(min({feed.arrival}))",
            latest=f"string(max({feed.arrival}))",
            content=f"hex(xxhash64(count(*), bit_xor(xxhash64({feed.identity}))))",
        )
    )
    for period, earliest, latest, content_hash in sorted(periods.collect()):
        arrival_predicate = f"{feed.arrival} BETWEEN TIMESTAMP_NTZ '{earliest}' AND TIMESTAMP_NTZ '{latest}'"
        yield f"period-{period}-{content_hash}", records.where(arrival_predicate)
