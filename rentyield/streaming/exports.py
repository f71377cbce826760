"""Incrementally ingest listing exports and retract those that are corrected or removed."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import get_latest_rows
from rentyield.plans.ingest import land_listing_files
from rentyield.schema import FEATURES
from rentyield.session import run_concurrently
from rentyield.sources import listing_files
from rentyield.sources.csv_records import read_records
from rentyield.sources.landing import files_of_batch, read_files, watch_files
from rentyield.sources.merged_table import MergedTable
from rentyield.sources.store import list_commits, publish
from rentyield.sources.workspace import job_folder, materialize
from rentyield.streaming.runner import (
    DEFAULT_BATCHES,
    process_available_batches,
    files_per_batch,
)

RECORD_ORDER = ["landed_at", "file_id", "modified_at", "path", "record_no"]


def stream_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Land the archived listing exports, ingest them in micro-batches and keep the latest record per listing.

    If a file was corrected or removed from the archive since an earlier run, its old records are retracted.
    """
    folder = job_folder(spark, output_dir, "stream_listing_files")
    landed_files = land_listing_files(spark, data_dir, folder)
    return _ingest_new_files(
        spark, landed_files.locations[0], folder, batches, counting=landed_files.listing
    )


def ingest_listing_folder(
    spark: SparkSession,
    listing_dir: str,
    output_dir: str,
    batches: int = DEFAULT_BATCHES,
    retract_removed: bool = False,
) -> DataFrame:
    """Upsert records from unprocessed files in a landing folder into ``newest_listings``.

    The latest file to land takes precedence, then the last record within it. Records without an id are
    dropped. Rejected files and skipped records never overwrite existing rows and are logged in ``listing_rejects``.

    With ``retract_removed``, an ingested file is excluded while it is missing from the folder, and is logged in
    ``retracted_files``. Rows it superseded are restored from ``file_records``, which retains every file's records.
    """
    active_files = read_files(spark, listing_dir).listing if retract_removed else None
    return _ingest_new_files(spark, listing_dir, output_dir, batches, active_files)


def _ingest_new_files(
    spark: SparkSession,
    listing_dir: str,
    folder: str,
    batches: int,
    counting: DataFrame | None,
) -> DataFrame:
    latest_listings = MergedTable(
        spark, f"{folder}/newest_listings", ["id"], RECORD_ORDER
    )
    file_records = MergedTable(
        spark, f"{folder}/file_records", ["id", "path"], ["record_no"]
    )
    rejects = MergedTable(spark, f"{folder}/listing_rejects", ["path", "record_no"])
    loaded_files = MergedTable(spark, f"{folder}/loaded_files", ["path"])

    def process_batch(files: DataFrame, batch_label: str) -> None:
        records = read_records(files_of_batch(files))
        listings = listing_files.listings(records, *RECORD_ORDER).where(
            "id IS NOT NULL"
        )
        run_concurrently(
            spark,
            lambda: loaded_files.merge(records.headers.select("path"), batch_label),
            lambda: rejects.merge(listing_files.get_rejects(records), batch_label),
            lambda: latest_listings.merge(
                file_records.merge(listings, batch_label), batch_label
            ),
        )

    process_available_batches(
        watch_files(spark, listing_dir, files_per_batch(spark, listing_dir, batches)),
        folder,
        process_batch,
    )
    if counting is not None:
        _retract_removed_files(
            materialize(loaded_files.read().join(counting, "path", "left_anti")),
            file_records,
            latest_listings,
            folder,
        )
    return latest_listings.read().select("id", "file_id", "title", *FEATURES)


def _retract_removed_files(
    removed_files: DataFrame,
    file_records: MergedTable,
    latest_listings: MergedTable,
    folder: str,
) -> None:
    """Recompute the latest listings without ``removed_files``, unless the last retraction covered the same files."""
    log_path = f"{folder}/retracted_files"
    file_count, fingerprint = removed_files.selectExpr(
        "count(*)", "hex(xxhash64(count(*), bit_xor(xxhash64(path))))"
    ).first()
    commits = list_commits(removed_files.sparkSession, log_path)
    if commits[-1].label != fingerprint if commits else file_count:
        # If the job is interrupted, this label forces the next run to recompute, whichever files are missing by then.
        publish(removed_files, log_path, label="pending")
        active_records = join_lookup(
            file_records.read(), removed_files, ["path"], "left_anti"
        )
        latest_listings.replace_with(
            materialize(
                get_latest_rows(
                    active_records, latest_listings.key, latest_listings.version
                )
            )
        )
        publish(removed_files, log_path, label=fingerprint)
