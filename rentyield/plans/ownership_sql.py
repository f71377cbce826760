"""DuckDB SQL for the ownership jobs."""

from rentyield.plans.analysis_sql import STAGE_CTES, place

NET_INVESTMENT_METRICS = f"""{STAGE_CTES},
costs AS (
    SELECT * FROM running_costs
    WHERE property_tax_rate BETWEEN 0 AND 1 AND platform_fee_rate BETWEEN 0 AND 1
      AND isfinite(property_tax_rate + platform_fee_rate + cleaning_cost_per_stay) AND cleaning_cost_per_stay >= 0
    QUALIFY cost_id = max(cost_id) OVER (PARTITION BY borough))
SELECT id, borough, zip, est_yearly_revenue, est_cost,
       annual_days * 0.75e0 * (3 * day_ok::INT + week_ok::INT + month_ok::INT)
           / (3 * day_ok::INT + 7 * week_ok::INT + 30 * month_ok::INT) AS stays,
       platform_fee_rate * est_yearly_revenue AS platform_fee,
       cleaning_cost_per_stay * stays AS cleaning_cost,
       property_tax_rate * est_cost AS property_tax,
       est_yearly_revenue - platform_fee - cleaning_cost - property_tax AS net_income,
       net_income / nullif(est_cost, 0) * 100 AS net_roi,
       CASE WHEN net_income > 0 THEN est_cost / net_income END AS net_break_even_year
FROM metrics LEFT JOIN costs USING (borough)"""

HOST_PORTFOLIO_RETURNS = f"""{STAGE_CTES},
sizes AS (SELECT host_id, count(*) AS held FROM listings GROUP BY host_id)
SELECT if(grouping(zip) = 1, 'host', 'zip') AS grain, host_id, zip, count(*) AS listings,
       sum(est_yearly_revenue) FILTER (est_cost > 0) AS total_revenue,
       sum(est_cost) FILTER (est_cost > 0) AS total_cost, total_revenue / total_cost * 100 AS pooled_roi,
       count(*) FILTER (held >= 10) AS managed_listings, managed_listings / count(*) AS managed_share
FROM metrics LEFT JOIN sizes USING (host_id)
GROUP BY GROUPING SETS ((host_id), (zip)) HAVING host_id IS NOT NULL OR zip IS NOT NULL"""

LETTING_CAP_IMPACT = f"""{STAGE_CTES},
capped AS (
    SELECT *, annual_days > 120 AND coalesce(minimum_nights < 30, true) AS is_capped,
           if(is_capped, blended_price * 120 * 0.75e0, est_yearly_revenue) AS capped_revenue
    FROM metrics WHERE zip IS NOT NULL)
SELECT zip, count(*) AS listings, count(*) FILTER (is_capped) AS capped_listings,
       sum(est_yearly_revenue) AS revenue_before, sum(capped_revenue) AS revenue_after,
       median(break_even_year) AS break_even_before, median(est_cost / nullif(capped_revenue, 0)) AS break_even_after,
       {place("break_even_before")}_before, {place("break_even_after")}_after
FROM capped GROUP BY zip"""

MORTGAGE_CASH_FLOW = f"""
WITH RECURSIVE months AS (
    SELECT 0 AS paid, 0.75e0 AS owed, 0.75e0 * (0.04e0 / 12) / (1 - pow(1 + 0.04e0 / 12, -360)) AS payment
    UNION ALL SELECT paid + 1, owed * (1 + 0.04e0 / 12) - payment, payment FROM months WHERE paid < 359)
SELECT id, (paid // 12 + 1)::INTEGER AS loan_year, zip, max(owed) * est_cost AS opening_balance,
       est_cost - opening_balance AS equity, sum(owed * 0.04e0 / 12) * est_cost AS interest,
       sum(payment) * est_cost - interest AS principal, net_income - interest - principal AS cash_flow,
       cash_flow / (0.25e0 * est_cost) * 100 AS cash_on_cash, (net_income - interest) / equity * 100 AS return_on_equity
FROM ({NET_INVESTMENT_METRICS}), months WHERE est_cost > 0 GROUP BY id, loan_year, zip, est_cost, net_income"""
