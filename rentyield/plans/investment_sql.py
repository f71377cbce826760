"""DuckDB SQL equivalents of the investment reports."""

from rentyield.plans.analysis_sql import STAGE_CTES

_CANDIDATE_CTES = f"{STAGE_CTES}, offers AS (SELECT * FROM metrics WHERE est_cost > 0 AND est_yearly_revenue > 0)"

ZIPCODE_SCORECARD = f"""{STAGE_CTES}
SELECT zip, count(*) AS listings, count(*) FILTER (was_measured) AS measured_listings,
       max(current_value) AS current_value, median(est_yearly_revenue) AS median_revenue,
       median(est_cost) AS median_cost, median(break_even_year) AS median_break_even, median(annual_roi) AS median_roi,
       quantile_cont(annual_roi, 0.25) AS roi_q25, quantile_cont(annual_roi, 0.75) AS roi_q75
FROM metrics WHERE zip IS NOT NULL GROUP BY zip"""

TOP_LISTINGS_PER_ZIPCODE = f"""{STAGE_CTES}
SELECT zip, CAST(row_number() OVER (PARTITION BY zip ORDER BY round(annual_roi, 6) DESC, id) AS INTEGER) AS place,
       id, annual_roi, est_cost, est_yearly_revenue, median(annual_roi) OVER (PARTITION BY zip) AS zip_median_roi
FROM metrics WHERE zip IS NOT NULL AND annual_roi IS NOT NULL QUALIFY place <= 5"""

MARKET_ROLLUP = f"""{STAGE_CTES}
SELECT CASE grouping(borough, district, zip) WHEN 7 THEN 'city' WHEN 3 THEN 'borough' WHEN 1 THEN 'district'
            ELSE 'zip' END AS grain,
       borough, district, zip, count(*) AS listings,
       sum(est_yearly_revenue) FILTER (est_cost > 0) AS total_revenue,
       sum(est_cost) FILTER (est_cost > 0) AS total_cost,
       total_revenue / total_cost * 100 AS pooled_roi, median(annual_roi) AS median_roi
FROM (SELECT *, neighbourhood_cleansed AS district FROM metrics)
GROUP BY ROLLUP (borough, district, zip) HAVING count(*) > 0"""

LISTING_FRONTIER = f"""{_CANDIDATE_CTES},
rounded AS (SELECT *, round(est_cost, 6) AS price_tag, round(est_yearly_revenue, 6) AS income FROM offers)
SELECT id, borough, zip, est_cost, est_yearly_revenue
FROM rounded AS own
WHERE NOT EXISTS (
    SELECT 1 FROM rounded AS other
    WHERE other.borough = own.borough AND other.price_tag <= own.price_tag AND other.income >= own.income
      AND (other.price_tag < own.price_tag OR other.income > own.income))"""

CAPITAL_RETURN_CURVE = f"""{_CANDIDATE_CTES}
SELECT id, row_number() OVER bought AS place, sum(est_cost) OVER bought AS cumulative_cost,
       sum(est_yearly_revenue) OVER bought AS cumulative_revenue,
       cumulative_revenue / cumulative_cost * 100 AS portfolio_roi
FROM offers WINDOW bought AS (ORDER BY round(annual_roi, 6) DESC, id)"""
