"""DuckDB SQL for the core profit jobs."""

from rentyield.plans.analysis_sql import (
    CLEANED,
    PROJECTED,
    STAGE_CTES,
    blended_price_sql,
    place,
    build_stage_ctes,
)

CLEAN_LISTINGS = f"""
SELECT id, borough, zipcode, zip, latitude, longitude, bedrooms, square_feet, price, weekly_price, monthly_price,
       availability_30, availability_60, availability_90, availability_365
FROM {CLEANED}"""

PREPARE_LISTINGS = f"""{STAGE_CTES}
SELECT id, borough, zipcode, zip, latitude, longitude, price, weekly_price, monthly_price,
       availability_30, availability_60, availability_90, availability_365, price_mask, square_feet
FROM prepared"""

ESTIMATE_REVENUE = f"""{STAGE_CTES}
SELECT id, borough, zip, square_feet, price_mask, annual_days AS availability_365, blended_price, est_yearly_revenue
FROM revenue"""

PROJECT_HOME_VALUES = (
    f"SELECT region_id, zip, base_value, mean_growth, current_value FROM {PROJECTED}"
)

INVESTMENT_METRICS = f"""{STAGE_CTES}
SELECT id, borough, zip, square_feet, est_yearly_revenue, current_value, avg_cost_per_square_feet, est_cost,
       break_even_year, annual_roi
FROM metrics"""

TOP_ZIPCODES_BREAK_EVEN = f"""{STAGE_CTES}
SELECT zip, {place("median(break_even_year)")}, count(*) AS listings, median(break_even_year) AS break_even_year
FROM metrics WHERE zip IS NOT NULL GROUP BY zip QUALIFY place <= 10"""

RANK_ZIPCODES_BY_ROI = f"""{STAGE_CTES}
SELECT zip, {place("median(annual_roi)")}, median(annual_roi) AS annual_roi
FROM metrics WHERE zip IS NOT NULL GROUP BY zip QUALIFY place <= 10"""

TOP_ZIPCODES_ROI = f"""{STAGE_CTES}
SELECT zip, {place("-median(annual_roi)")}, median(annual_roi) AS annual_roi
FROM metrics WHERE zip IS NOT NULL GROUP BY zip QUALIFY place <= 10"""

BEST_ZIPCODES_NIGHTLY_ROI = f"""{build_stage_ctes(blended=blended_price_sql(nights=(7, 30)))}
SELECT zip, {place("-median(annual_roi)")}, count(*) AS listings, median(annual_roi) AS annual_roi,
       median(break_even_year) AS break_even_year
FROM metrics WHERE zip IS NOT NULL GROUP BY zip QUALIFY place <= 10"""
