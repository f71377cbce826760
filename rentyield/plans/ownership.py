"""Rental ownership jobs: net returns, mortgage cash flow, host portfolios and letting caps."""

from pyspark.sql import DataFrame, SparkSession

from rentyield.assumptions import DEFAULTS, Assumptions
from rentyield.functions.expressions import (
    column_map,
    aliased_columns,
    number,
    window_clause,
    rows,
)
from rentyield.functions.pricing import amortization_schedule, weighted_tier_mean
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import get_latest_rows
from rentyield.operators.quantiles import Quantile, summarize
from rentyield.operators.ranking import round_for_comparison
from rentyield.operators.valuation import with_returns
from rentyield.plans.analysis import Analysis, CustomStep, listing_metrics
from rentyield.schema import TIERS
from rentyield.sources.store import publish
from rentyield.sources.tables import read_table
from rentyield.sources.workspace import job_folder


def validate_running_costs(costs: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each row's first validation error, or null if the row is valid."""
    is_valid_cost = (
        "cleaning_cost_per_stay >= 0 AND cleaning_cost_per_stay < double('inf')"
    )
    return costs.selectExpr(
        "*",
        f"""CASE WHEN borough IS NULL THEN 'no_borough'
                 WHEN (property_tax_rate BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_property_tax_rate'
                 WHEN ({is_valid_cost}) IS NOT TRUE THEN 'bad_cleaning_cost'
                 WHEN (platform_fee_rate BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_platform_fee_rate'
            END AS problem""",
    )


def net_investment_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Estimate each listing's income, return and break-even time after property tax, cleaning and platform fees.

    Uses the latest valid ``running_costs`` row per borough; if there is none, costs and net metrics are
    null. Publishes ``net_metrics``, and quarantines invalid cost rows in ``unusable_running_costs``.
    """
    job_dir = job_folder(spark, output_dir, "net_investment_metrics")
    costs = validate_running_costs(read_table(spark, data_dir, "running_costs"))
    publish(costs.where("problem IS NOT NULL"), f"{job_dir}/unusable_running_costs")
    latest_costs = get_latest_rows(
        costs.where("problem IS NULL"), ["borough"], ["cost_id"]
    )
    mean_stay_nights = weighted_tier_mean(
        [number(tier.nights) for tier in TIERS], assumptions.guest_ratios
    )
    net_columns = column_map(
        stays=f"try_divide(annual_days * {number(assumptions.occupancy_rate)}, {mean_stay_nights})",
        platform_fee="platform_fee_rate * est_yearly_revenue",
        cleaning_cost="cleaning_cost_per_stay * stays",
        property_tax="property_tax_rate * est_cost",
        net_income="est_yearly_revenue - platform_fee - cleaning_cost - property_tax",
        net_roi="try_divide(net_income, est_cost) * 100",
        net_break_even_year="if(net_income > 0, try_divide(est_cost, net_income), NULL)",
    )
    net_metrics = join_lookup(
        listing_metrics(spark, data_dir, assumptions), latest_costs, ["borough"]
    ).withColumns(net_columns)
    base_columns = ["id", "borough", "zip", "est_yearly_revenue", "est_cost"]
    return publish(
        net_metrics.select(*base_columns, *net_columns), f"{job_dir}/net_metrics"
    )


def mortgage_cash_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = DEFAULTS,
    down_payment_ratio: float = 0.25,
    interest_rate: float = 0.04,
    term_years: int = 30,
) -> DataFrame:
    """Compute each listing's cash flow and return on equity for every year of a mortgage.

    The buyer pays ``down_payment_ratio`` of the cost up front and repays the rest in equal monthly payments.
    Income and cost are held constant and come from ``net_investment_metrics``, whose tables are also published.
    Returns are expressed as percentages.
    """
    if (
        not 0 < down_payment_ratio <= 1
        or not 0 <= interest_rate <= 1
        or not 1 <= term_years <= 100
    ):
        raise ValueError(
            "the down share lies in (0, 1], the yearly rate in [0, 1] and the term in 1 to 100 years"
        )
    schedule = [
        (year, *map(number, loan_fractions))
        for year, loan_fractions in enumerate(
            amortization_schedule(interest_rate, term_years), 1
        )
    ]
    loan_amount = f"est_cost * {number(1 - down_payment_ratio)}"
    cash_flow_columns = column_map(
        opening_balance=f"{loan_amount} * owed",
        equity="est_cost - opening_balance",
        interest=f"{loan_amount} * charged",
        principal=f"{loan_amount} * repaid",
        cash_flow="net_income - interest - principal",
        cash_on_cash=f"try_divide(cash_flow, est_cost * {number(down_payment_ratio)}) * 100",
        return_on_equity="try_divide(net_income - interest, equity) * 100",
    )
    net_metrics = net_investment_metrics(
        spark, data_dir, output_dir, assumptions
    ).where("est_cost > 0")
    listing_years = net_metrics.selectExpr(
        "*", rows(schedule, "loan_year", "owed", "charged", "repaid")
    )
    return listing_years.withColumns(cash_flow_columns).select(
        "id", "loan_year", "zip", *cash_flow_columns
    )


def host_portfolio_returns(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    min_manager_listings: int = 10,
) -> DataFrame:
    """Aggregate revenue, cost, ROI and the share of listings run by large managers, per host and per zip code.

    A large manager has at least ``min_manager_listings`` listings of any size, including those not analysed.
    """
    listings_by_host = (
        read_table(spark, data_dir, "listings")
        .where("host_id IS NOT NULL")
        .groupBy("host_id")
    )
    managers = listings_by_host.agg(
        *aliased_columns(is_managed=f"count(*) >= {min_manager_listings:d}")
    ).where("is_managed")
    metrics = join_lookup(
        listing_metrics(spark, data_dir, assumptions, keep=["host_id"]),
        managers,
        ["host_id"],
    )
    grains = rows(
        [("'host'", "host_id", "bigint(NULL)"), ("'zip'", "bigint(NULL)", "zip")],
        "grain",
        "host_id",
        "zip",
    )
    aggregations = aliased_columns(
        listings="count(*)",
        total_revenue="sum(est_yearly_revenue) FILTER (WHERE est_cost > 0)",
        total_cost="sum(est_cost) FILTER (WHERE est_cost > 0)",
        pooled_roi="total_revenue / total_cost * 100",
        managed_listings="count(is_managed)",
        managed_share="managed_listings / listings",
    )
    exploded = metrics.selectExpr(
        "est_yearly_revenue", "est_cost", "is_managed", grains
    )
    return (
        exploded.where("coalesce(host_id, zip) IS NOT NULL")
        .groupBy("grain", "host_id", "zip")
        .agg(*aggregations)
    )


def cap_letting(listings: DataFrame, max_days: float, exempt_nights: int) -> DataFrame:
    """Cap ``annual_days`` at ``max_days`` unless the minimum stay is at least ``exempt_nights``.

    The original value is preserved in ``uncapped_days``.
    """
    cap_applies = f"annual_days > {number(max_days)} AND (minimum_nights >= {exempt_nights:d}) IS NOT TRUE"
    return listings.withColumns(
        column_map(
            uncapped_days="annual_days",
            annual_days=f"if({cap_applies}, {number(max_days)}, annual_days)",
        )
    )


def letting_cap_impact(
    spark: SparkSession,
    data_dir: str,
    assumptions: Assumptions = DEFAULTS,
    max_days: float = 120,
    exempt_nights: int = 30,
) -> DataFrame:
    """Compare each zip code's revenue, break-even time and rank before and after an annual short-term letting cap.

    The cap runs as a custom analysis step. It does not affect outlier bounds or costs, so one run covers both scenarios.
    """
    cap_step = CustomStep(
        "availability",
        cap_letting,
        {"max_days": max_days, "exempt_nights": exempt_nights},
        ["minimum_nights"],
    )
    capped_metrics = listing_metrics(
        spark, data_dir, assumptions, keep=[], steps=[cap_step]
    ).withColumns(
        column_map(
            is_capped="annual_days < uncapped_days",
            capped_revenue="est_yearly_revenue",
            capped_break_even="break_even_year",
            annual_days="uncapped_days",
        )
    )
    comparison = summarize(
        with_returns(Analysis(assumptions).with_revenue(capped_metrics)).where(
            "zip IS NOT NULL"
        ),
        ["zip"],
        listings="count(*)",
        capped_listings="count_if(is_capped)",
        revenue_before="sum(est_yearly_revenue)",
        revenue_after="sum(capped_revenue)",
        break_even_before=Quantile("break_even_year"),
        break_even_after=Quantile("capped_break_even"),
    )
    sort_orders = {
        scenario: [
            f"{round_for_comparison(f'break_even_{scenario}')} NULLS LAST",
            "zip",
        ]
        for scenario in ("before", "after")
    }
    return comparison.selectExpr(
        "*",
        *(
            f"row_number() {window_clause([], order_by)} AS place_{scenario}"
            for scenario, order_by in sort_orders.items()
        ),
    )
