"""Allocate a retention budget by expected return, estimated from past campaign lift."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import alias_columns
from lapsewise.functions.rounding import EXACT_MONEY_TYPE, divide_to_four_places
from lapsewise.operators.campaigns import (
    IS_TREATED,
    filter_controlled_responses,
    lift_by_band,
)
from lapsewise.operators.skew import (
    lookup_join,
    with_preceding_aggregates,
    with_range_blocks,
)
from lapsewise.sources.storage import materialize

CUSTOMER_COLUMNS = ("customer_id", "churn_risk_band", "lifetime_profit", "total_orders")


def outreach_options(
    responses: DataFrame, campaigns: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the campaign goals with positive lift per risk band, with their lift and mean contact cost."""
    mean_cost = divide_to_four_places(
        F.expr(f"sum(contact_cost) FILTER (WHERE {IS_TREATED})"),
        F.count_if(F.expr(IS_TREATED)),
    )
    controlled_responses = filter_controlled_responses(
        responses, campaigns, "contact_cost"
    )
    lifts = lift_by_band(
        controlled_responses, lines, contact_cost=F.greatest(mean_cost, F.lit(0))
    )
    return lifts.filter("goal IS NOT NULL AND lift_pct > 0").selectExpr(
        "band_at_contact AS churn_risk_band", "goal", "lift_pct", "contact_cost"
    )


def select_best_options(customers: DataFrame, options: DataFrame) -> DataFrame:
    """Select each customer's option with the highest positive expected gain, breaking ties by goal ascending.

    Expected gain is the lift times the customer's mean profit per order, minus the contact cost.
    """
    offers = lookup_join(
        customers, materialize(options), "churn_risk_band", ["customer_id"]
    )
    scaled_gain = F.expr(
        "lift_pct * coalesce(lifetime_profit, 0) - contact_cost * (100 * total_orders)"
    )
    profitable_offers = offers.withColumn(
        "gain", divide_to_four_places(scaled_gain, F.expr("100 * total_orders"))
    ).filter("gain > 0")
    best_offers = profitable_offers.groupBy("customer_id", "churn_risk_band").agg(
        *alias_columns(
            best="min(struct(-gain, goal, contact_cost, gain AS expected_gain))"
        )
    )
    selected_options = best_offers.select(
        "customer_id",
        "churn_risk_band",
        "best.goal",
        "best.contact_cost",
        "best.expected_gain",
    )
    return selected_options.withColumn(
        "gain_per_cost",
        divide_to_four_places(F.col("expected_gain"), F.col("contact_cost")),
    )


def allocate_budget(selected_options: DataFrame, budget: Decimal) -> DataFrame:
    """Mark contacts as funded while their cumulative cost is within ``budget``.

    Contacts are ordered by gain per cost descending, with zero-cost contacts first.
    """
    sort_columns = ["worst_last", "customer_id"]
    with_blocks = with_range_blocks(
        selected_options.withColumn("worst_last", -F.col("gain_per_cost")), sort_columns
    )
    with_preceding_cost = with_preceding_aggregates(
        with_blocks, [], sort_columns, spent=("sum", "contact_cost")
    )
    with_cumulative_cost = with_preceding_cost.selectExpr(
        *selected_options.columns,
        f"CAST(spent + contact_cost AS {EXACT_MONEY_TYPE}) AS cumulative_cost",
    )
    return with_cumulative_cost.withColumn("funded", F.col("cumulative_cost") <= budget)
