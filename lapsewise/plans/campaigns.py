"""Jobs that plan retention campaigns and measure their effect."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lapsewise import policy
from lapsewise.operators import campaigns, matching, ranking
from lapsewise.operators.budget import (
    CUSTOMER_COLUMNS,
    select_best_options,
    allocate_budget,
    outreach_options,
)
from lapsewise.operators.risk import score_customers
from lapsewise.sources.storage import (
    join_path,
    intermediates_scope,
    materialize,
    resolve_output_dir,
    write_table,
)
from lapsewise.sources.tables import read_campaign_tables, read_lines, read_table


@intermediates_scope()
def campaign_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write the next campaign's audience: high-risk customers not recently treated, with a 10% holdout."""
    customers = score_customers(read_lines(spark, data_dir)).select(
        "customer_id",
        "analysis_date",
        "churn_risk_score",
        "churn_risk_band",
        "recommended_retention_action",
        "lifetime_sales",
        "lifetime_profit",
    )
    ranked = ranking.with_priority_rank(materialize(customers))
    audience = campaigns.campaign_audience(
        ranked, read_table(spark, data_dir, "campaign_contacts"), seed
    )
    return write_table(
        audience,
        join_path(
            resolve_output_dir(spark, out_dir, "campaign_audience"), "campaign_audience"
        ),
    )


def campaign_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treated or control customer's purchases in the response window after entering a campaign."""
    return campaigns.campaign_responses(*read_campaign_tables(spark, data_dir))


def campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's lift in reorder rate over its control group, and its net gain after costs."""
    tables = read_campaign_tables(spark, data_dir)
    return campaigns.campaign_effect(
        campaigns.campaign_responses(*tables), tables.campaigns
    )


def campaign_lift_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift by campaign type and risk band, using the band as of the contact date."""
    tables = read_campaign_tables(spark, data_dir)
    return campaigns.campaign_lift_by_band(
        campaigns.campaign_responses(*tables), tables.campaigns, tables.lines
    )


def outreach_budget_plan(
    spark: SparkSession, data_dir: str, budget: Decimal | None = None
) -> DataFrame:
    """Select the campaign type with the best expected return for each customer, and allocate the budget.

    ``budget`` defaults to ``policy.BUDGET_PER_CUSTOMER`` times the total number of customers.
    """
    tables = read_campaign_tables(spark, data_dir)
    customers = materialize(
        score_customers(tables.lines, counts_needed=True).select(*CUSTOMER_COLUMNS)
    )
    options = outreach_options(
        campaigns.campaign_responses(*tables), tables.campaigns, tables.lines
    )
    if budget is None:
        budget = policy.BUDGET_PER_CUSTOMER * customers.count()
    return allocate_budget(select_best_options(customers, options), budget)


def campaign_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pre-contact covariate balance between each campaign's treatment and control groups."""
    return campaigns.campaign_balance(*read_campaign_tables(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the last retention contact before it (last touch), so no sale is double-counted."""
    return campaigns.campaign_attribution(*read_campaign_tables(spark, data_dir))


def matched_campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of campaigns without a control group by matching to similar uncontacted customers."""
    return matching.matched_campaign_effect(*read_campaign_tables(spark, data_dir))
