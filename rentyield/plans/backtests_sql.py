"""DuckDB reference queries for the backtests."""

from rentyield.plans.analysis_sql import (
    AVAILABILITIES,
    STAGE_CTES,
    quantile_bounds_sql,
    month_index_sql,
    valid,
)
from rentyield.plans.block_values_sql import PROJECT_BLOCK_VALUES
from rentyield.plans.merges_sql import MERGE_VALUE_REVISIONS
from rentyield.plans.occupancy_sql import COUNTED_NIGHTS

AREA_IMPUTATION_BACKTEST = f"""{STAGE_CTES},
estimates AS (
    SELECT borough, square_feet, price * sum(square_feet) OVER others / sum(price) OVER others AS estimate
    FROM flagged WHERE day_ok AND borough IS NOT NULL AND price > 0 AND square_feet > 0
    WINDOW others AS (
        PARTITION BY borough ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT borough, count(*) AS n, median(estimate / square_feet) AS median_ratio,
       avg(abs(estimate - square_feet)) AS mean_abs_error, sqrt(avg(pow(estimate - square_feet, 2))) AS rmse
FROM estimates GROUP BY borough HAVING n > 1"""

AVAILABILITY_SCALING_BACKTEST = f"""
WITH errors AS (
    SELECT neighbourhood_group_cleansed AS borough, unnest([30, 60, 90]) AS horizon,
           unnest([availability_30 / 30, availability_60 / 60, availability_90 / 90]) * 365 - availability_365 AS miss,
           unnest([{valid("availability_30")}, {valid("availability_60")}, {valid("availability_90")}]) AS counts
    FROM listings, (SELECT {quantile_bounds_sql(AVAILABILITIES)} FROM listings) WHERE {valid("availability_365")})
SELECT borough, horizon, count(*) AS n, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       sqrt(avg(miss * miss)) AS rmse
FROM errors WHERE counts GROUP BY ALL"""

PROJECTION_BACKTEST = f"""
WITH pairs AS (
    SELECT city, {month_index_sql("value_month")} - (2017 * 12 + 6) AS horizon,
           base_value * pow(1 + mean_growth, horizon) / home_value - 1 AS miss, base_value / home_value - 1 AS flat_miss
    FROM ({PROJECT_BLOCK_VALUES}) JOIN ({MERGE_VALUE_REVISIONS}) USING (block_id)
    WHERE horizon BETWEEN 1 AND 28 AND home_value > 0)
SELECT city, horizon, count(*) AS n, avg(miss) AS mean_error, median(abs(miss)) AS median_abs_error,
       median(abs(flat_miss)) AS flat_median_abs_error
FROM pairs WHERE miss IS NOT NULL GROUP BY ALL"""

BOOKED_REVENUE_BACKTEST = f"""{STAGE_CTES},
earned AS (
    SELECT listing_id AS id, count(*) AS counted, avg(booked * price) * 365 AS implied
    FROM ({COUNTED_NIGHTS}) GROUP BY listing_id)
SELECT borough, price_mask, count(*) AS n, sum(counted)::BIGINT AS nights, count(*) FILTER (implied = 0) AS unbooked,
       median(est_yearly_revenue / nullif(implied, 0)) AS median_ratio, avg(est_yearly_revenue - implied) AS mean_error,
       avg(abs(est_yearly_revenue - implied)) AS mean_abs_error, sqrt(avg(pow(est_yearly_revenue - implied, 2))) AS rmse
FROM revenue JOIN earned USING (id) GROUP BY borough, price_mask"""
