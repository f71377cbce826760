"""Correct misspelt borough and city names, since the analysis relies on exact matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.operators.ranking import rank_zipcodes
from rentyield.operators.spelling import (
    apply_spelling_corrections,
    build_spelling_corrections,
)
from rentyield.plans.analysis import Analysis
from rentyield.plans.profit import METRICS_COLUMNS, RANKING_METRICS
from rentyield.schema import require_columns
from rentyield.session import run_concurrently
from rentyield.sources.store import publish
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder

BOROUGH_COLUMN = "neighbourhood_group_cleansed"


def repair_place_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    max_edits: int = 2,
    min_ratio: int = 10,
    analyse: bool = False,
    protected_names: Sequence[str] = (),
) -> DataFrame:
    """Canonicalize misspelt boroughs and cities so they neither get separate outlier bounds nor are filtered out.

    A name is replaced by one within edit distance ``max_edits`` that is at least ``min_ratio`` times as frequent.
    Cities are only matched within their state, and ``protected_names`` are never replaced.
    Publishes and returns the ``place_names`` mapping, and publishes ``repaired_listings`` and ``repaired_home_values``.
    If ``analyse`` is set, also runs the profit analysis on the repaired tables and publishes ``listing_metrics``
    and ``zipcode_ranking``.
    """
    job_dir = job_folder(spark, output_dir, "repair_place_names")
    listings, home_values = (
        read_table(spark, data_dir, name) for name in ("listings", "home_values")
    )
    require_columns(listings, [BOROUGH_COLUMN], "listings")
    require_columns(home_values, ["city", "state_code"], "home values")
    places = listings.selectExpr(
        "'borough' AS place_kind",
        "string(NULL) AS state_code",
        f"{BOROUGH_COLUMN} AS place",
    )
    places = places.union(home_values.selectExpr("'city'", "state_code", "city"))
    corrections = build_spelling_corrections(
        places,
        "place",
        ["place_kind", "state_code"],
        max_edits,
        min_ratio,
        protected_names,
    )
    mapping = publish(corrections, f"{job_dir}/place_names")

    borough_mapping, city_mapping = (
        mapping.where(f"place_kind = '{kind}'") for kind in ("borough", "city")
    )
    repaired_listings, repaired_values = run_concurrently(
        spark,
        lambda: publish(
            apply_spelling_corrections(listings, BOROUGH_COLUMN, borough_mapping),
            f"{job_dir}/repaired_listings",
        ),
        lambda: publish(
            apply_spelling_corrections(
                home_values, "city", city_mapping, ["state_code"]
            ),
            f"{job_dir}/repaired_home_values",
        ),
    )
    if analyse:
        analysis = Analysis(assumptions)
        metrics = analysis.metrics(
            analysis.clean(repaired_listings), repaired_values
        ).selectExpr(*METRICS_COLUMNS)
        ranking = rank_zipcodes(
            publish(metrics, f"{job_dir}/listing_metrics"), RANKING_METRICS
        )
        publish(ranking, f"{job_dir}/zipcode_ranking")
    return mapping
