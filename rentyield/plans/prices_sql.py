"""DuckDB SQL for the long-stay discounts job."""

from rentyield.plans.analysis_sql import CLEANED

LONG_STAY_DISCOUNTS = f"""
WITH ratios AS (
    SELECT borough, room_type, unnest(['week', 'month']) AS tier,
           unnest([if(weekly_price > 0, weekly_price / (7 * price), NULL),
                   if(monthly_price > 0, monthly_price / (30 * price), NULL)]) AS ratio
    FROM {CLEANED} WHERE price > 0)
SELECT borough, room_type, tier, count(*) AS listings, count(ratio) AS offers, quantile_cont(ratio, 0.25) AS ratio_q25,
       median(ratio) AS ratio_median, quantile_cont(ratio, 0.75) AS ratio_q75
FROM ratios GROUP BY ALL"""
