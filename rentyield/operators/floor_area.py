"""Impute floor area from rent, assuming that rent per square foot is constant within a borough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentyield.functions.expressions import aliased_columns, once, window_clause
from rentyield.operators.lookup import join_lookup
from rentyield.schema import PRICES, TIERS, Tier

HAS_AREA = "coalesce(square_feet != 0, false)"


def rent_rates(flagged_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute rent per square foot for each borough and tier, as total rent divided by total area.

    Tiers are processed in order: day, week, month. An area imputed from one tier contributes to the
    rates of later tiers. Imputation is linear and treats listings with the same valid tiers identically,
    so all tiers can be computed from at most 16 pre-aggregated rows per borough after a single scan.

    Returns ``<tier>_rate``, ``<tier>_donors``, ``<tier>_measured_donors`` and ``<tier>_filled``.
    """
    group_keys = [*by, "borough"]
    totals_df = (
        flagged_df.where("borough IS NOT NULL")
        .groupBy(*group_keys, "price_mask", *aliased_columns(measured=HAS_AREA))
        .agg(
            *aliased_columns(
                listings="count(*)",
                area="sum(nullif(square_feet, 0))",
                **{p: f"sum({p})" for p in PRICES},
            )
        )
    )
    area_col = "area"
    aggs = {}
    for tier in TIERS:
        rate_col = f"{tier.name}_rate"
        imputed_area_col = f"area_after_{tier.name}"
        is_donor = f"{tier.is_valid} AND {area_col} IS NOT NULL"
        donor_sums = (
            f"sum(if({is_donor}, {column}, NULL)) {window_clause(group_keys)}"
            for column in (tier.price, area_col)
        )
        totals_df = totals_df.selectExpr(
            "*", f"try_divide({', '.join(donor_sums)}) AS {rate_col}"
        )
        totals_df = totals_df.selectExpr(
            "*",
            f"coalesce({area_col}, {_estimated_area_expr(tier)}) AS {imputed_area_col}",
        )
        aggs |= {
            rate_col: f"max({rate_col})",
            f"{tier.name}_donors": f"sum(if({is_donor}, listings, 0))",
            f"{tier.name}_measured_donors": f"sum(if({is_donor} AND measured, listings, 0))",
            f"{tier.name}_filled": f"sum(if({area_col} IS NULL AND {imputed_area_col} IS NOT NULL, listings, 0))",
        }
        area_col = imputed_area_col
    return totals_df.groupBy(*group_keys).agg(*aliased_columns(**aggs))


def impute_floor_area(
    flagged_df: DataFrame, rates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Impute null or zero ``square_feet`` as rent divided by rate, using the first valid tier that has a rate.

    Known areas are unchanged, and an area that cannot be imputed stays null or zero.
    """
    join_keys = [*by, "borough"]
    imputed_area = f"coalesce(nullif(square_feet, 0), {', '.join(map(_estimated_area_expr, TIERS))}, square_feet)"
    stat_columns = [column for column in rates.columns if column not in join_keys]
    return (
        join_lookup(flagged_df, rates, join_keys)
        .withColumn("square_feet", once(imputed_area))
        .drop(*stat_columns)
    )


def _estimated_area_expr(tier: Tier) -> str:
    return f"if({tier.is_valid}, try_divide({tier.price}, {tier.name}_rate), NULL)"
