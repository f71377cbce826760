"""Decomposition of the change in each zip code's estimated revenue since the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import aliased_columns, number
from rentyield.operators import versions
from rentyield.operators.ordered import get_latest_rows
from rentyield.plans.analysis import Analysis
from rentyield.schema import SCRAPES
from rentyield.sources.tables import read_feed, read_table


def explain_revenue_change(
    spark: SparkSession, data_dir: str, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Decompose each zip code's revenue change into gained listings, lost listings, and price and availability effects.

    The snapshot and the current listings (with the feed applied) are analysed in the same scans, each with its own
    bands and rates. A listing counts as ``stayed`` if it has an estimate in the same zip in both. Price changes are
    weighted by snapshot availability and availability changes by current prices, so the four components sum to the total.
    """
    snapshot = versions.snapshot_as_versions(read_table(spark, data_dir, "listings"))
    all_versions = snapshot.unionByName(
        versions.scrapes_as_versions(read_feed(spark, data_dir, SCRAPES))
    )
    current = get_latest_rows(
        all_versions, ["id"], versions.LISTING_VERSION_COLUMNS
    ).where("NOT delisted")
    combined = snapshot.selectExpr("*", "false AS is_after").unionByName(
        current.selectExpr("*", "true AS is_after")
    )
    analysis = Analysis(assumptions, by=["is_after"])
    revenue = analysis.revenue(analysis.clean(combined, keep=["id", "is_after"])).where(
        "zip IS NOT NULL"
    )

    metric_columns = {
        "revenue": "est_yearly_revenue",
        "price": "blended_price",
        "days": "annual_days",
    }
    pivot_exprs = {
        f"{name}_{period}": f"max(if({condition}, {column}, NULL))"
        for name, column in metric_columns.items()
        for period, condition in (("before", "NOT is_after"), ("after", "is_after"))
    }
    status_expr = "CASE WHEN every(is_after) THEN 'gained' WHEN some(is_after) THEN 'stayed' ELSE 'lost' END"
    occupancy = number(assumptions.occupancy_rate)
    revenue_terms = {
        "revenue_before": "revenue_before",
        "gained_revenue": "if(fate = 'gained', revenue_after, 0)",
        "lost_revenue": "if(fate = 'lost', revenue_before, 0)",
        "price_effect": f"(price_after - price_before) * days_before * {occupancy}",
        "availability_effect": f"(days_after - days_before) * price_after * {occupancy}",
        "revenue_after": "revenue_after",
    }
    totals = {
        status: f"count_if(fate = '{status}')"
        for status in ("stayed", "gained", "lost")
    }
    totals |= {name: f"nvl(sum({term}), 0)" for name, term in revenue_terms.items()}
    return (
        revenue.groupBy("id", "zip")
        .agg(*aliased_columns(fate=status_expr, **pivot_exprs))
        .groupBy("zip")
        .agg(*aliased_columns(**totals))
    )
