"""Data quality jobs that validate and deduplicate listings before analysis."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import (
    array_expr,
    column_map,
    aliased_columns,
    text,
)
from rentyield.functions.geo import HAS_COORDINATES
from rentyield.functions.parsing import money, zip_join_key
from rentyield.operators.cleaning import parse_features
from rentyield.operators.lookup import join_lookup
from rentyield.schema import FEATURES, HORIZONS, PRICES, require_columns
from rentyield.sources.store import publish
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder, materialize

# Maps each rule name to its failure condition on a raw listing. A condition that evaluates to null passes.
VALIDATION_RULES = {
    "missing_zip": "zipcode IS NULL",
    "bad_zip": f"zipcode IS NOT NULL AND {zip_join_key('zipcode')} IS NULL",
    "missing_borough": "neighbourhood_group_cleansed IS NULL",
    "bad_price": " OR ".join(
        f"({price} IS NOT NULL AND ({money(price)} >= 0) IS NOT TRUE)"
        for price in PRICES
    ),
    "no_price": f"(greatest({', '.join(map(money, PRICES))}) > 0) IS NOT TRUE",
    "bad_coordinates": f"NOT {HAS_COORDINATES}",
    "availability_range": " OR ".join(
        f"{column} NOT BETWEEN 0 AND {days}" for column, days in HORIZONS.items()
    ),
    "availability_order": " OR ".join(
        f"{shorter} > {longer}" for shorter, longer in combinations(HORIZONS, 2)
    ),
}


def with_validation_problems(listings: DataFrame) -> DataFrame:
    """Add a ``problems`` array of failed rule names to raw listings; it is empty for valid rows."""
    require_columns(listings, FEATURES, "listings")
    problems_expr = array_expr(
        f"if({condition}, {text(rule)}, NULL)"
        for rule, condition in VALIDATION_RULES.items()
    )
    return listings.selectExpr("*", f"array_compact({problems_expr}) AS problems")


def validate_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate listings and quarantine the invalid rows.

    Writes the listings unchanged, with their ``problems``, to the ``verdict=accepted`` and
    ``verdict=quarantine`` partitions of ``validated_listings``. A single write commits both, so every listing is in
    exactly one of them. Returns one row per listing and failed rule.
    """
    validated = with_validation_problems(read_table(spark, data_dir, "listings"))
    with_verdict = validated.selectExpr(
        "*", "if(size(problems) = 0, 'accepted', 'quarantine') AS verdict"
    )
    folder = job_folder(spark, output_dir, "validate_listings")
    published = publish(
        with_verdict, f"{folder}/validated_listings", partition_by=["verdict"]
    )
    return published.where("verdict = 'quarantine'").selectExpr(
        "id", "explode(problems) AS problem"
    )


def double_posted_homes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find homes listed under multiple ids and keep the most recently scraped listing of each.

    Listings are duplicates if they match on coordinates, bedrooms, floor area and nightly price. Grouping by that
    key avoids pairwise comparisons. Writes the deduplicated listings to ``single_listings``.
    """
    listings = read_table(spark, data_dir, "listings")
    dedup_key = ["latitude", "longitude", "bedrooms", "square_feet", "price"]
    parsed = parse_features(listings, ["id", "host_id", "last_scraped"]).where(
        f"price > 0 AND {HAS_COORDINATES}"
    )
    postings = parsed.withColumns(column_map(square_feet="nullif(square_feet, 0)"))
    aggs = aliased_columns(
        home_id="min(id)",
        postings="count(*)",
        hosts="count(DISTINCT host_id)",
        # Break ties by the smallest id. Unlike negation, bitwise NOT cannot overflow.
        kept_id="max_by(id, struct(last_scraped, ~id))",
    )
    duplicates = join_lookup(
        postings,
        postings.groupBy(*dedup_key).agg(*aggs).where("postings > 1"),
        dedup_key,
        "inner",
    )
    report = materialize(
        duplicates.selectExpr(
            "id", "home_id", "postings", "hosts", "id = kept_id AS kept"
        )
    )
    deduplicated = join_lookup(
        listings, report.where("NOT kept").select("id"), ["id"], "left_anti"
    )
    publish(
        deduplicated,
        f"{job_folder(spark, output_dir, 'double_posted_homes')}/single_listings",
    )
    return report
