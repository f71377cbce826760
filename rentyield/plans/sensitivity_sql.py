"""DuckDB SQL equivalents of the sensitivity analysis jobs."""

from rentyield.plans.analysis_sql import (
    CLEANED,
    STAGE_CTES,
    blended_price_sql,
    place,
    build_stage_ctes,
)

SCENARIO_RANKINGS = f"""{STAGE_CTES},
usable AS (
    SELECT * FROM scenarios
    WHERE isfinite(day_ratio) AND isfinite(week_ratio) AND isfinite(month_ratio)
      AND least(day_ratio, week_ratio, month_ratio) >= 0 AND sign(day_ratio) + sign(week_ratio) + sign(month_ratio) >= 2
      AND occupancy_rate > 0 AND occupancy_rate <= 1),
priced AS (
    SELECT scenario_id, zip, est_cost,
           {blended_price_sql("day_ratio", "week_ratio", "month_ratio")} * annual_days * occupancy_rate AS income
    FROM metrics, usable WHERE zip IS NOT NULL)
SELECT scenario_id, zip, {place("median(est_cost / nullif(income, 0))", "PARTITION BY scenario_id")},
       median(income) AS est_yearly_revenue, median(est_cost / nullif(income, 0)) AS break_even_year,
       median(income / nullif(est_cost, 0) * 100) AS annual_roi
FROM priced GROUP BY scenario_id, zip"""

BAND_SENSITIVITY = " UNION ALL ".join(
    f"""({build_stage_ctes(lower=percent / 100, upper=1 - percent / 100)}
    SELECT {percent} AS trim_percent, zip, {place("median(break_even_year)")}, count(*) AS listings,
           median(break_even_year) AS break_even_year
    FROM metrics WHERE zip IS NOT NULL GROUP BY zip)""" for percent in (0, 5, 10, 25)
)

REVENUE_BY_BEDROOMS = f"""{build_stage_ctes(f"SELECT *, bedrooms AS cohort FROM {CLEANED} WHERE bedrooms IS NOT NULL")}
SELECT bedrooms, zip, count(*) AS listings, median(est_yearly_revenue) AS median_revenue,
       median(square_feet) AS median_square_feet, median(annual_days) AS median_days
FROM revenue WHERE zip IS NOT NULL GROUP BY ALL"""
