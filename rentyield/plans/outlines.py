"""Build zip code outlines from listing coordinates and use them to validate zip codes in the scrape feed."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.functions.geo import PLANAR_COORDS, HAS_COORDINATES
from rentyield.operators.cleaning import clean, parse_features
from rentyield.operators.hulls import compute_convex_hulls, with_containing_hulls
from rentyield.operators.lookup import join_lookup
from rentyield.operators.quantiles import Quantile, exact_quantiles
from rentyield.schema import SCRAPES
from rentyield.sources.tables import read_feed, read_table
from rentyield.sources.workspace import materialize

# In microdegrees: about five kilometres.
MAX_OFFSET = 50_000
# Approximate number of spatial index cells spanned by the widest possible outline.
CELLS_ACROSS = 12


def zipcode_outlines(
    spark: SparkSession, data_dir: str, max_offset: int = MAX_OFFSET
) -> DataFrame:
    """Return the convex hull vertices of each zip code's listings in anticlockwise order, for mapping.

    ``x`` and ``y`` are longitude and latitude in microdegrees. Listings more than ``max_offset`` from their
    zip code's median on either axis are excluded as outliers. Zip codes with a zero-area hull are omitted.
    """
    outlines = _build_outlines(read_table(spark, data_dir, "listings"), max_offset)
    vertices = outlines.selectExpr("*", "posexplode(corners) AS (before, corner)")
    return vertices.selectExpr(
        "zip", "before + 1 AS corner_no", "corner.*", "points AS listings", "area"
    )


def locate_scrapes_in_outlines(
    spark: SparkSession, data_dir: str, max_offset: int = MAX_OFFSET
) -> DataFrame:
    """Validate or infer each scrape's zip code with a point-in-polygon test against the zip code outlines.

    ``located_zip`` is the stated zip code if its outline contains the point, otherwise that of the smallest
    containing outline.
    """
    active_scrapes = read_feed(spark, data_dir, SCRAPES).where("NOT delisted")
    parsed_scrapes = parse_features(active_scrapes, ["scrape_id", "listing_id"]).where(
        HAS_COORDINATES
    )
    points = parsed_scrapes.select(
        "scrape_id", "listing_id", *aliased_columns(stated_zip="zip", **PLANAR_COORDS)
    ).distinct()
    outlines = _build_outlines(read_table(spark, data_dir, "listings"), max_offset)
    validation_columns = column_map(
        outlines="size(holders)",
        located_zip="if(array_contains(holders.zip, stated_zip), stated_zip, get(holders, 0).zip)",
        status="""CASE WHEN outlines = 0 THEN 'outside' WHEN stated_zip IS NULL THEN 'recovered'
                       WHEN located_zip = stated_zip THEN 'confirmed' ELSE 'disputed' END""",
    )
    points_with_hulls = with_containing_hulls(
        points, outlines, "zip", cell_size=2 * max_offset // CELLS_ACROSS + 1
    )
    return points_with_hulls.withColumns(validation_columns).drop(
        "holders", *PLANAR_COORDS
    )


def _build_outlines(listings: DataFrame, max_offset: int) -> DataFrame:
    if max_offset < 0:
        raise ValueError(f"the greatest offset cannot be negative, got {max_offset}")
    geolocated = clean(listings).where(f"zip IS NOT NULL AND {HAS_COORDINATES}")
    points = materialize(geolocated.select("zip", *aliased_columns(**PLANAR_COORDS)))
    medians = exact_quantiles(
        points, ["zip"], {f"median_{axis}": Quantile(axis) for axis in PLANAR_COORDS}
    )
    within_offset = " AND ".join(
        f"abs({axis} - median_{axis}) <= {max_offset:d}" for axis in PLANAR_COORDS
    )
    return compute_convex_hulls(
        join_lookup(points, medians, ["zip"], "inner").where(within_offset), "zip"
    )
