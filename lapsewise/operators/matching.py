"""Estimate the effect of campaigns without a control group using coarsened exact matching."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import array_literal, alias_columns
from lapsewise.functions.dates import utc_date
from lapsewise.operators.campaigns import IS_CONTROL, IS_TREATED, campaign_entries
from lapsewise.operators.customers import latest_date_subquery
from lapsewise.operators.skew import lookup_join
from lapsewise.operators.timeline import (
    CUMULATIVE_WINDOW,
    lookahead_window,
    score_probes,
    build_timeline_with_probes,
    build_timeline_for_dates,
)
from lapsewise.sources.storage import materialize

# Customers treated by any campaign within this many days of the comparison date, or at any time in the
# response window that follows it, are excluded from the comparison group.
WASHOUT_DAYS = 60

# Match on risk band, months since the last order (capped at 12), and a log2 bucket of the order day count.
STRATUM_EXPRS = {
    "band": "churn_risk_band",
    "silent_months": "least(days_since_last_order div 30, 12)",
    "frequency_class": "least(length(bin(order_days)), 6)",
}


def matched_campaign_effect(
    contacts: DataFrame,
    campaigns: DataFrame,
    lines: DataFrame,
    uncontrolled_only: bool = True,
) -> DataFrame:
    """Estimate each campaign's lift in reorder rate over matched, uncontacted customers.

    Treated customers are stratified as of their contact date, and customers outside the campaign as of its
    mean contact date. Each stratum's comparison reorder rate is weighted by its number of treated customers.
    This removes selection bias from risk, recency and frequency, but not from unobserved confounders. Pass
    ``uncontrolled_only=False`` to validate the estimate against campaigns that have a control group.
    """
    window_closed = F.datediff(latest_date_subquery(lines), "contact_date") >= F.col(
        "response_days"
    )
    entries = campaign_entries(contacts, campaigns).withColumn(
        "measurable", F.expr(IS_TREATED) & window_closed
    )
    entries = materialize(entries)
    campaign_stats = _summarize_campaigns(entries)
    campaign_stats = materialize(
        campaign_stats.filter("NOT has_controls")
        if uncontrolled_only
        else campaign_stats
    )
    # Safe to collect to the driver: there is at most one value per calendar day.
    comparison_dates, horizon_days = campaign_stats.selectExpr(
        "sort_array(collect_set(comparison_date))",
        "greatest(max(response_days) FILTER (WHERE treated_customers > 0), 1)",
    ).first()

    probes = (
        entries.filter("measurable")
        .join(campaign_stats, "campaign_id", "semi")
        .selectExpr(
            "campaign_id",
            "customer_id",
            "response_days",
            "contact_date AS analysis_date",
        )
    )
    treated_strata = (
        _assign_strata(build_timeline_with_probes(lines, probes), horizon_days)
        .groupBy("campaign_id", *STRATUM_EXPRS)
        .agg(
            *alias_columns(
                treated="count(*)",
                treated_rate="count_if(wait <= response_days) / count(*)",
            )
        )
    )
    comparison_strata = (
        _assign_strata(build_timeline_for_dates(lines, comparison_dates), horizon_days)
        .withColumnRenamed("analysis_date", "comparison_date")
        .join(
            _find_comparison_exclusions(
                contacts, entries, campaign_stats, comparison_dates, horizon_days
            ),
            ["customer_id", "comparison_date"],
            "left",
        )
        .groupBy("comparison_date", "barred_for", *STRATUM_EXPRS, "wait")
        .count()
        .join(campaign_stats, "comparison_date")
        .filter("barred_for IS NULL OR NOT array_contains(barred_for, campaign_id)")
        .groupBy("campaign_id", *STRATUM_EXPRS)
        .agg(
            *alias_columns(
                others="sum(count)",
                other_rate="sum(if(wait <= response_days, count, 0)) / sum(count)",
            )
        )
    )
    effects = _pool_strata(
        treated_strata.join(comparison_strata, ["campaign_id", *STRATUM_EXPRS])
    )
    return (
        campaigns.select("campaign_id", "campaign_name")
        .join(
            campaign_stats.select(
                "campaign_id", "comparison_date", "treated_customers"
            ),
            "campaign_id",
        )
        .join(effects, "campaign_id", "left")
        .fillna(0, ["matched_customers", "comparison_customers"])
    )


def _summarize_campaigns(entries: DataFrame) -> DataFrame:
    mean_contact_day_sql = "avg(unix_date(contact_date)) FILTER (WHERE measurable)"
    return entries.groupBy("campaign_id", "response_days").agg(
        *alias_columns(
            has_controls=f"bool_or({IS_CONTROL})",
            treated_customers="count_if(measurable)",
            comparison_date=f"date_from_unix_date(int(floor({mean_contact_day_sql})))",
        )
    )


def _assign_strata(timeline: DataFrame, horizon_days: int) -> DataFrame:
    """Return the probes of customers with order history, adding the stratum columns and ``wait``.

    ``wait`` is the number of days until the next order, or null if there is none within ``horizon_days``.
    """
    scored = score_probes(
        timeline,
        order_days=f"count(order_date) {CUMULATIVE_WINDOW}",
        next_order_date=f"min(order_date) {lookahead_window(horizon_days)}",
    )
    days_to_next_order_sql = "datediff(next_order_date, analysis_date)"
    return scored.filter("order_days > 0").select(
        "*", *alias_columns(**STRATUM_EXPRS, wait=days_to_next_order_sql)
    )


def _find_comparison_exclusions(
    contacts: DataFrame,
    entries: DataFrame,
    campaign_stats: DataFrame,
    comparison_dates: Sequence[date],
    horizon_days: int,
) -> DataFrame:
    """List in ``barred_for`` the campaigns whose comparison group excludes a customer, per comparison date."""
    contact_date = F.col("contact_date")
    offset_bounds = (-WASHOUT_DAYS, max(WASHOUT_DAYS, horizon_days))
    nearby_dates = F.filter(
        array_literal(comparison_dates, "date"),
        lambda day: F.datediff(contact_date, day).between(*offset_bounds),
    )
    treated = contacts.filter(IS_TREATED).select(
        "customer_id", utc_date("contacted_at").alias("contact_date")
    )
    nearby_contacts = treated.select(
        "*", F.explode(nearby_dates).alias("comparison_date")
    )
    contaminated = lookup_join(
        nearby_contacts, campaign_stats, "comparison_date", ["customer_id"]
    ).filter(
        f"datediff(contact_date, comparison_date) <= greatest(response_days, {WASHOUT_DAYS})"
    )
    members = lookup_join(
        entries.select("campaign_id", "customer_id"),
        campaign_stats,
        "campaign_id",
        ["customer_id"],
    )
    exclusions = (
        contaminated.drop("contact_date")
        .unionByName(members)
        .groupBy("customer_id", "comparison_date")
    )
    return exclusions.agg(
        *alias_columns(barred_for="sort_array(collect_set(campaign_id))")
    )


def _pool_strata(strata: DataFrame) -> DataFrame:
    variance_sql = "treated * treated_rate * (1 - treated_rate) + pow(treated, 2) * other_rate * (1 - other_rate) / others"
    return strata.groupBy("campaign_id").agg(
        *alias_columns(
            matched_customers="sum(treated)",
            comparison_customers="sum(others)",
            treated_rate_pct="100 * sum(treated * treated_rate) / sum(treated)",
            matched_rate_pct="100 * sum(treated * other_rate) / sum(treated)",
            lift_pct="100 * sum(treated * (treated_rate - other_rate)) / sum(treated)",
            lift_error_pct=f"100 * sqrt(sum({variance_sql})) / sum(treated)",
        )
    )
