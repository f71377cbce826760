"""DuckDB reference queries for the block value time series jobs."""

from rentyield.plans.analysis_sql import month_index_sql, unpivot_months_sql

BLOCK_MONTHS = unpivot_months_sql("block_values", "block_id")

UNPIVOT_BLOCK_VALUES = (
    f"SELECT block_id, value_month, region_name, city, home_value FROM {BLOCK_MONTHS}"
)

MONTHLY_VALUE_CHANGE = f"""
SELECT block_id, value_month, filled AS filled_value, home_value IS NULL AND filled IS NOT NULL AS was_filled,
       change AS monthly_change,
       filled / nullif(lag(filled, 12) OVER (PARTITION BY block_id ORDER BY value_month), 0) - 1 AS yearly_change
FROM {BLOCK_MONTHS}"""

PROJECT_BLOCK_VALUES = f"""
SELECT block_id, region_name, city, count(change) FILTER (value_month > '2012-06') AS n_changes,
       avg(change) FILTER (value_month > '2012-06') AS mean_growth,
       max(home_value) FILTER (value_month = '2017-06') AS base_value,
       base_value * pow(1 + mean_growth, 28) AS current_value
FROM {BLOCK_MONTHS} GROUP BY block_id, region_name, city"""

GROWTH_WINDOW_SENSITIVITY = f"""
SELECT block_id, window_start, count(change) FILTER (value_month > window_start) AS n_changes,
       avg(change) FILTER (value_month > window_start) AS mean_growth,
       max(home_value) FILTER (value_month = '2017-06') * pow(1 + mean_growth, 28) AS current_value
FROM {BLOCK_MONTHS}, unnest(['2008-06', '2010-06', '2012-06', '2014-06', '2016-06']) AS starts(window_start)
GROUP BY block_id, window_start"""

CITY_VALUE_INDEX = f"""
WITH known AS (SELECT block_id, city, value_month, if(home_value > 0, home_value, NULL) AS x FROM {BLOCK_MONTHS}),
paired AS (SELECT *, x / lag(x) OVER (PARTITION BY block_id ORDER BY value_month) AS factor FROM known)
SELECT city, value_month, count(x) AS blocks, median(x) AS median_value, count(factor) AS pairs,
       median(factor) AS median_factor,
       100 * product(coalesce(median_factor, 1)) OVER (PARTITION BY city ORDER BY value_month) AS value_index
FROM paired GROUP BY city, value_month"""

VALUE_DRAWDOWNS = f"""
WITH falls AS MATERIALIZED (
    SELECT block_id, value_month, home_value, max(home_value) OVER (PARTITION BY block_id ORDER BY value_month) AS peak,
           1 - home_value / peak AS drawdown
    FROM {BLOCK_MONTHS} WHERE home_value > 0),
troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY drawdown DESC, value_month) = 1)
SELECT block_id, drawdown AS max_drawdown,
       (SELECT min(value_month) FROM falls
        WHERE block_id = troughs.block_id AND troughs.drawdown > 0 AND home_value = troughs.peak) AS peak_month,
       if(drawdown > 0, value_month, NULL) AS trough_month,
       (SELECT min(value_month) FROM falls
        WHERE block_id = troughs.block_id AND troughs.drawdown > 0 AND home_value >= troughs.peak
          AND value_month > troughs.value_month) AS recovery_month
FROM troughs"""

VALUE_TREND_FIT = f"""
WITH points AS (
    SELECT block_id, {month_index_sql("value_month")} - {month_index_sql("'2019-10'")} AS x,
           ln(if(home_value > 0 AND value_month > '2012-06', home_value, NULL)) AS y
    FROM {BLOCK_MONTHS})
SELECT block_id, count(y) AS n, if(n > 1, exp(regr_slope(y, x)), NULL) AS monthly_factor,
       if(n > 1, exp(regr_intercept(y, x)), NULL) AS trend_value,
       if(min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
FROM points GROUP BY block_id"""
