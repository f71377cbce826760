"""DuckDB SQL equivalent of the revenue change decomposition."""

from rentyield.plans.analysis_sql import parse_listings_sql, build_stage_ctes
from rentyield.plans.merges_sql import UPSERT_LISTINGS


def _revenue_sql(table: str) -> str:
    listings_sql = f"SELECT *, 0 AS cohort FROM {parse_listings_sql(table)} WHERE zipcode IS NOT NULL AND bedrooms = 2"
    columns = "id, zip, blended_price, annual_days, est_yearly_revenue AS earned"
    return f"({build_stage_ctes(listings_sql)} SELECT {columns} FROM revenue WHERE zip IS NOT NULL)"


EXPLAIN_REVENUE_CHANGE = f"""
SELECT zip, count(*) FILTER (b.id = a.id) AS stayed, count(*) FILTER (b.id IS NULL) AS gained,
       count(*) FILTER (a.id IS NULL) AS lost, coalesce(sum(b.earned), 0) AS revenue_before,
       coalesce(sum(a.earned) FILTER (b.id IS NULL), 0) AS gained_revenue,
       coalesce(sum(b.earned) FILTER (a.id IS NULL), 0) AS lost_revenue,
       coalesce(sum((a.blended_price - b.blended_price) * b.annual_days * 0.75e0), 0) AS price_effect,
       coalesce(sum((a.annual_days - b.annual_days) * a.blended_price * 0.75e0), 0) AS availability_effect,
       coalesce(sum(a.earned), 0) AS revenue_after
FROM {_revenue_sql("listings")} b FULL JOIN {_revenue_sql(f"({UPSERT_LISTINGS})")} a USING (id, zip) GROUP BY zip"""
