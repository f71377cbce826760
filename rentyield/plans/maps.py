"""Map layers: per-listing points, and aggregates that stay small enough to render at any data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import array_expr, column_map, aliased_columns
from rentyield.functions.geo import IN_WEB_MERCATOR_BOUNDS, web_mercator_tile
from rentyield.functions.parsing import positive_or_null
from rentyield.operators.cleaning import clean, parse_features
from rentyield.operators.grid import (
    CELL_COLUMNS,
    build_grid_layer,
    assign_grid_cells,
    build_point_layer,
)
from rentyield.operators.ordered import top_n_per_group
from rentyield.operators.profiling import union_tables
from rentyield.operators.quantiles import Quantile, summarize
from rentyield.plans.analysis import listing_metrics
from rentyield.sources.store import publish, read_published_or_parquet
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all listings by grid cell and borough, with their mean price and size."""
    return build_grid_layer(
        parse_features(read_table(spark, data_dir, "listings")),
        ["borough"],
        mean_price=f"avg({positive_or_null('price')})",
        mean_square_feet=f"avg({positive_or_null('square_feet')})",
    )


def map_table_points(
    spark: SparkSession,
    table_path: str,
    colour: str | None = None,
    size: str | None = None,
) -> DataFrame:
    """Build a point layer from a raw or published table, coloured and sized by the given columns."""
    return build_point_layer(read_published_or_parquet(spark, table_path), colour, size)


def map_point_layers(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Build two point layers: supply by borough and price, and analysed listings by ROI and revenue."""
    layers = {
        "supply": build_point_layer(
            clean(read_table(spark, data_dir, "listings")), "borough", "price"
        ),
        "return": build_point_layer(
            listing_metrics(spark, data_dir, assumptions),
            "annual_roi",
            "est_yearly_revenue",
        ),
    }
    return union_tables(layers).withColumnRenamed("table_name", "layer")


def map_sample(
    spark: SparkSession, data_dir: str, max_per_cell: int = 20, seed: int = 0
) -> DataFrame:
    """Sample listings stratified by grid cell, weighting each point by the number of listings it represents.

    Rows are selected by a seeded hash of the id, so the sample is unbiased and deterministic.
    """
    listings = assign_grid_cells(
        parse_features(read_table(spark, data_dir, "listings"))
    )
    points = listings.select("id", *CELL_COLUMNS, "latitude", "longitude", "price")
    weights = points.groupBy(*CELL_COLUMNS).agg(
        *aliased_columns(weight=f"count(*) / least(count(*), {max_per_cell:d})")
    )
    sampled = top_n_per_group(
        points, CELL_COLUMNS, [f"xxhash64(id, {seed:d})", "id"], max_per_cell
    )
    return sampled.join(weights, CELL_COLUMNS).select(*points.columns, "weight")


def roi_map_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    zoom_levels: Sequence[int] = range(10, 16),
) -> DataFrame:
    """Aggregate estimated ROI and revenue into Web Mercator tiles at each zoom level.

    Writes ``roi_tiles``, partitioned by zoom so that each level can be read independently.
    """
    metrics = listing_metrics(spark, data_dir, assumptions).where(
        IN_WEB_MERCATOR_BOUNDS
    )
    with_tiles = metrics.selectExpr(
        "*", f"explode({array_expr(zoom_levels)}) AS zoom"
    ).withColumns(column_map(**web_mercator_tile("zoom")))
    tiles = summarize(
        with_tiles,
        ["zoom", "tile_x", "tile_y"],
        listings="count(*)",
        median_roi=Quantile("annual_roi"),
        mean_revenue="avg(est_yearly_revenue)",
    )
    job_dir = job_folder(spark, output_dir, "roi_map_tiles")
    return publish(tiles, f"{job_dir}/roi_tiles", partition_by=["zoom"])
