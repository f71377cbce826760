"""Spatial jobs: neighbour-based imputation, price comparables and hotspot detection."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.functions.geo import HAS_COORDINATES
from rentyield.operators.cleaning import clean, parse_features
from rentyield.operators.grid import (
    CELL_COLUMNS,
    label_connected_components,
    assign_grid_cells,
    find_adjacent_cells,
)
from rentyield.operators.lookup import join_lookup, pin
from rentyield.operators.nearest import POINT, with_nearest
from rentyield.operators.ordered import top_n_per_group
from rentyield.plans.analysis import Analysis, with_home_values
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import materialize

HOTSPOT_CELLS_PER_DEGREE = 1000


def fill_missing_zipcodes(
    spark: SparkSession, data_dir: str, radius_m: float = 1000
) -> DataFrame:
    """Impute missing or invalid zip codes from the nearest listing with a valid one."""
    listings = parse_features(read_table(spark, data_dir, "listings")).where(
        HAS_COORDINATES
    )
    missing_zip = materialize(listings.where("zip IS NULL").select("id", *POINT))
    matched = with_nearest(
        missing_zip,
        listings.where("zip IS NOT NULL").select("id", "zip", *POINT),
        1,
        radius_m,
    )
    return matched.selectExpr("id", "get(nearest, 0) AS site").selectExpr(
        "id", "site.id AS nearest_id", "site.zip", "site.distance_m"
    )


def nearest_comparables(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    num_comparables: int = 5,
    radius_m: float = 1000,
) -> DataFrame:
    """Compare each listing's nightly price with the median of its nearest neighbours with the same bedroom count."""
    listings = clean(
        read_table(spark, data_dir, "listings"), bedrooms=assumptions.bedrooms
    )
    listings = materialize(
        listings.where(f"price > 0 AND {HAS_COORDINATES}").select("id", "price", *POINT)
    )
    median_expr = "(get(prices, int((comparables - 1) / 2)) + get(prices, int(comparables / 2))) / 2"
    # Request one extra neighbour so that the self-match can be excluded.
    return (
        with_nearest(listings, listings, num_comparables + 1, radius_m)
        .selectExpr(
            "id",
            "price",
            f"slice(filter(nearest, other -> other.id != id), 1, {num_comparables:d}) AS others",
        )
        .selectExpr(
            "id",
            "price",
            "size(others) AS comparables",
            "sort_array(others.price) AS prices",
        )
        .selectExpr("id", "price", "comparables", f"{median_expr} AS comparable_price")
        .withColumns(column_map(price_ratio="price / comparable_price"))
    )


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots as connected components of dense grid cells, ignoring zip code boundaries.

    A cell is dense if its listing count exceeds the mean over non-empty cells. Each hotspot is identified by
    its minimum listing id.
    """
    listings = assign_grid_cells(
        read_table(spark, data_dir, "listings"), HOTSPOT_CELLS_PER_DEGREE
    ).select("id", *CELL_COLUMNS)
    cells = materialize(
        listings.groupBy(*CELL_COLUMNS).agg(
            *aliased_columns(listings="count(*)", label="min(id)")
        )
    )
    dense_cells = (
        join_lookup(cells, cells.selectExpr("avg(listings) AS usual"), [])
        .where("listings > usual")
        .drop("usual")
    )
    components = materialize(
        label_connected_components(dense_cells).withColumnRenamed("label", "hotspot_id")
    )
    sizes = components.groupBy("hotspot_id").agg(
        *aliased_columns(hotspot_cells="count(*)", hotspot_listings="sum(listings)")
    )
    hotspots = join_lookup(components.drop("listings"), sizes, ["hotspot_id"])
    return join_lookup(listings, hotspots, CELL_COLUMNS, "inner").select(
        "id", *sizes.columns
    )


def spread_values_to_neighbours(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Impute home values for zip codes without a projection by breadth-first propagation from their neighbours.

    Each grid cell is assigned its most frequent zip code, and zip codes are neighbours if their cells are adjacent.
    At each hop, a zip code without a value takes the mean of the neighbours that had one before that hop.
    """
    listings = clean(read_table(spark, data_dir, "listings")).where("zip IS NOT NULL")
    cell_zip_counts = (
        assign_grid_cells(listings)
        .groupBy(*CELL_COLUMNS, "zip")
        .agg(*aliased_columns(listings="count(*)"))
    )
    cell_zips = materialize(
        top_n_per_group(cell_zip_counts, CELL_COLUMNS, ["listings DESC", "zip"], 1)
    )
    edges = find_adjacent_cells(cell_zips, "zip").where("one != other")
    neighbours = pin(
        edges.selectExpr(
            "stack(2, one, other, other, one) AS (zip, neighbour)"
        ).distinct()
    )

    projected = Analysis(assumptions).project(
        read_table(spark, data_dir, "home_values")
    )
    initial_values = with_home_values(listings.select("zip").distinct(), projected)
    zip_values = pin(
        initial_values.selectExpr(
            "zip",
            "if(current_value IS NULL, NULL, 0) AS hops",
            "current_value AS est_value",
        )
    )
    for hop in count(1):
        # Only the previous hop matters: a zip code still missing a value has no neighbour filled before then.
        frontier = zip_values.where(f"hops = {hop - 1}").selectExpr(
            "zip AS neighbour", "est_value"
        )
        if frontier.isEmpty() or zip_values.where("hops IS NULL").isEmpty():
            return zip_values
        neighbour_means = (
            join_lookup(neighbours, frontier, ["neighbour"], "inner")
            .groupBy("zip")
            .agg(*aliased_columns(offer="avg(est_value)"))
        )
        update_exprs = [
            f"coalesce(hops, if(offer IS NULL, NULL, {hop})) AS hops",
            "coalesce(est_value, offer) AS est_value",
        ]
        zip_values = pin(
            join_lookup(zip_values, neighbour_means, ["zip"]).selectExpr(
                "zip", *update_exprs
            )
        )
