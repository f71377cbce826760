"""Jobs that ingest source CSV files.

The ``ingest_*`` functions and ``run_profit_report`` read directories of files. The other jobs first extract the
archive tables ``listing_files`` and ``home_value_files`` (one file per row) into landing directories.
"""

import hashlib
from collections.abc import Callable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import aliased_columns, quoted
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ranking import rank_zipcodes
from rentyield.operators.series import MonthlySeries
from rentyield.plans.analysis import Analysis, with_home_values
from rentyield.plans.profit import (
    METRICS_COLUMNS,
    PREPARED_COLUMNS,
    RANKING_METRICS,
    REVENUE_COLUMNS,
)
from rentyield.session import run_concurrently
from rentyield.sources import home_value_files, listing_files
from rentyield.sources.csv_records import read_records
from rentyield.sources.landing import CsvFiles, read_files, unpack_archive
from rentyield.sources.store import publish, publish_once
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder, materialize, new_scratch_path

SHOWN_COLUMNS = (
    "summary",
    "host_id",
    "room_type",
    "property_type",
    "minimum_nights",
    "number_of_reviews",
)


def load_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archived listing exports as gzip files and load them into a typed table, skipping malformed rows."""
    job_dir = job_folder(spark, output_dir, "load_listing_files")
    return ingest_listings(land_listing_files(spark, data_dir, job_dir), job_dir)


def load_home_value_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archived home-value releases and unpivot them to one row per record and month."""
    job_dir = job_folder(spark, output_dir, "load_home_value_files")
    return ingest_home_values(
        land_home_value_files(spark, data_dir, job_dir), job_dir
    ).drop("path", "record_no")


def profit_report_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Extract both archives, run the analysis end to end and publish the zip code report."""
    job_dir = job_folder(spark, output_dir, "profit_report_from_files")
    landed_files = run_concurrently(
        spark,
        lambda: land_listing_files(spark, data_dir, job_dir),
        lambda: land_home_value_files(spark, data_dir, job_dir),
    )
    return _build_report(*landed_files, job_dir, assumptions)


def profit_dataset_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    shown: Sequence[str] = SHOWN_COLUMNS,
) -> DataFrame:
    """Extract both archives and estimate each record's return, passing through all source columns.

    Writes ``full_prepared_listings``, ``full_revenue`` and ``full_listing_metrics`` with the union of all accepted
    files' columns. Optional columns remain strings, and case-insensitive name collisions get a suffix like ``_2``.
    The result includes only the optional columns listed in ``shown``, even those absent from every file.
    """
    job_dir = job_folder(spark, output_dir, "profit_dataset_from_files")
    analysis = Analysis(assumptions)
    exports, projected = run_concurrently(
        spark,
        lambda: read_records(land_listing_files(spark, data_dir, job_dir)),
        lambda: _project_releases(
            land_home_value_files(spark, data_dir, job_dir), job_dir, assumptions
        ),
    )
    publish(listing_files.get_rejects(exports), f"{job_dir}/listing_rejects")
    passthrough_cols = list(
        dict.fromkeys([*shown, *listing_files.other_columns(exports)])
    )
    keep_cols = [
        "file_id",
        "id",
        "title",
        "neighbourhood_group_cleansed",
        *(["carried"] if passthrough_cols else []),
    ]
    prepared = analysis.prepare(
        analysis.clean(
            listing_files.listings(exports, "file_id", carried=passthrough_cols),
            keep_cols,
        )
    )
    revenue = analysis.estimate_revenue(prepared.listings).listings
    metrics = analysis.estimate_returns(with_home_values(revenue, projected)).listings
    aliases = _make_unique_names(passthrough_cols, taken=metrics.columns)

    def publish_full_table(table: str, listings: DataFrame) -> DataFrame:
        unpacked_cols = aliased_columns(
            **{alias: f"carried[{i}]" for i, alias in enumerate(aliases)}
        )
        return publish(
            listings.select("*", *unpacked_cols).drop("carried"),
            f"{job_dir}/full_{table}",
        )

    *_, published_metrics = run_concurrently(
        spark,
        lambda: publish_full_table("prepared_listings", prepared.listings),
        lambda: publish_full_table("revenue", revenue),
        lambda: publish_full_table("listing_metrics", metrics),
    )
    analysis_cols = [
        "zip",
        "square_feet",
        "est_yearly_revenue",
        "est_cost",
        *RANKING_METRICS,
    ]
    return published_metrics.select(
        "file_id",
        "id",
        "title",
        *map(quoted, aliases[: len(set(shown))]),
        *analysis_cols,
    )


def audit_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archived listing exports for missing columns, skipped and padded records, and duplicates."""
    archive = read_table(spark, data_dir, "listing_files")
    file_audit = listing_files.build_file_audit(
        read_records(unpack_archive(archive, new_scratch_path(spark)))
    )
    digests = materialize(archive.selectExpr("file_id", "sha2(body, 256) AS digest"))
    originals = (
        digests.groupBy("digest")
        .agg(*aliased_columns(copy_of="min(file_id)", sent="count(*)"))
        .where("sent > 1")
    )
    duplicates = join_lookup(digests, originals, ["digest"], "inner").where(
        "file_id != copy_of"
    )
    return file_audit.join(duplicates.select("file_id", "copy_of"), "file_id", "left")


def land_listing_files(spark: SparkSession, data_dir: str, output_dir: str) -> CsvFiles:
    """Extract the listing archive to a landing directory under ``output_dir``."""
    return unpack_archive(
        read_table(spark, data_dir, "listing_files"),
        f"{output_dir}/landing/listings",
        compress=True,
    )


def land_home_value_files(
    spark: SparkSession, data_dir: str, output_dir: str
) -> CsvFiles:
    """Extract the home-value archive to a landing directory under ``output_dir``."""
    return unpack_archive(
        read_table(spark, data_dir, "home_value_files"),
        f"{output_dir}/landing/home_values",
    )


def ingest_listings(files: CsvFiles, output_dir: str) -> DataFrame:
    """Load listing exports into ``raw_listings`` and write rejects to ``listing_rejects``.

    The load is skipped if the same files have already been ingested.
    """

    def load() -> DataFrame:
        exports = read_records(files)
        publish(listing_files.get_rejects(exports), f"{output_dir}/listing_rejects")
        return listing_files.listings(exports, "file_id")

    return publish_once(
        files.listing.sparkSession,
        f"{output_dir}/raw_listings",
        load,
        files.fingerprint(),
    )


def ingest_home_values(files: CsvFiles, output_dir: str) -> DataFrame:
    """Like ``ingest_listings``, into ``home_value_series`` and ``home_value_rejects``."""

    def load() -> DataFrame:
        releases = read_records(files)
        validation_results = home_value_files.validate_files(releases)
        rejects = validation_results.where("reason IS NOT NULL").select(
            "path", "file_id", "reason"
        )
        publish(rejects, f"{output_dir}/home_value_rejects")
        return home_value_files.unpivot_monthly_values(
            releases, validation_results, "path", "record_no", "file_id"
        )

    return publish_once(
        files.listing.sparkSession,
        f"{output_dir}/home_value_series",
        load,
        files.fingerprint(),
    )


def run_profit_report(
    spark: SparkSession,
    listing_dir: str,
    home_value_dir: str,
    output_dir: str,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Read both CSV directories, rank all zip codes by break-even time and write ``zipcode_report``.

    Each stage is checkpointed under a fingerprint of the input files and assumptions. An interrupted run
    resumes after its last completed stage. A run with different inputs recomputes every stage.
    """
    return _build_report(
        read_files(spark, listing_dir),
        read_files(spark, home_value_dir),
        output_dir,
        assumptions,
    )


def _build_report(
    exports: CsvFiles, releases: CsvFiles, output_dir: str, assumptions: Assumptions
) -> DataFrame:
    spark = exports.listing.sparkSession
    input_fingerprints = run_concurrently(
        spark, exports.fingerprint, releases.fingerprint
    )
    run_fingerprint = hashlib.sha256(
        f"{input_fingerprints} {assumptions}".encode()
    ).hexdigest()[:16]
    analysis = Analysis(assumptions)

    def build_prepared_listings() -> DataFrame:
        cleaned = analysis.clean(ingest_listings(exports, output_dir))
        return analysis.prepare(cleaned).listings.selectExpr(*PREPARED_COLUMNS)

    def build_revenue() -> DataFrame:
        return analysis.estimate_revenue(
            run_stage("prepared_listings", build_prepared_listings)
        ).listings.selectExpr(*REVENUE_COLUMNS)

    def build_projected_values() -> DataFrame:
        return _project_releases(releases, output_dir, assumptions)

    def build_metrics() -> DataFrame:
        stage_outputs = run_concurrently(
            spark,
            lambda: run_stage("revenue", build_revenue),
            lambda: run_stage("projected_values", build_projected_values),
        )
        with_values = with_home_values(*stage_outputs)
        return analysis.estimate_returns(with_values).listings.selectExpr(
            *METRICS_COLUMNS
        )

    def run_stage(table: str, build: Callable[[], DataFrame]) -> DataFrame:
        return publish_once(spark, f"{output_dir}/{table}", build, run_fingerprint)

    return run_stage(
        "zipcode_report",
        lambda: rank_zipcodes(
            run_stage("listing_metrics", build_metrics), RANKING_METRICS
        ),
    )


def _project_releases(
    releases: CsvFiles, output_dir: str, assumptions: Assumptions
) -> DataFrame:
    values = ingest_home_values(releases, output_dir).withColumnRenamed(
        "region_name", "zip"
    )
    series = MonthlySeries.from_long(
        values.where(values.city == assumptions.city), ["path", "record_no", "zip"]
    )
    return series.project(assumptions.window_start, assumptions.as_of).drop(
        "path", "record_no", "n_changes"
    )


def _make_unique_names(wanted: Sequence[str], taken: Sequence[str]) -> list[str]:
    """Add numeric suffixes where needed to make column names unique under Spark's case-insensitive resolution."""
    used, names = {"", *map(str.casefold, taken)}, []
    for name in wanted:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.casefold() not in used
            )
        )
        used.add(names[-1].casefold())
    return names
