"""Retention campaigns: audience selection, response measurement, lift and attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions.columns import customer_uniform_hash, alias_columns
from lapsewise.functions.dates import utc_date
from lapsewise.functions.rounding import (
    EXACT_MONEY_TYPE,
    exact_sum,
    percent,
    divide_rounded,
)
from lapsewise.operators.customers import customer_orders, latest_date_subquery
from lapsewise.operators.skew import (
    range_join_orders,
    lookup_join,
    with_preceding_aggregates,
)
from lapsewise.operators.timeline import score_probes, build_timeline_with_probes
from lapsewise.sources.storage import materialize

NO_HISTORY_BAND = "No History"
ENTRY_KEY_COLUMNS = ["campaign_id", "customer_id"]
IS_TREATED = f"arm = '{policy.TREATED}'"
IS_CONTROL = f"arm = '{policy.CONTROL}'"
RESPONSE_DAYS_SQL = (
    f"bigint(coalesce(response_days, {policy.DEFAULT_RESPONSE_DAYS})) AS response_days"
)
ARM_COUNTS = {
    "treated_customers": f"count_if({IS_TREATED})",
    "control_customers": f"count_if({IS_CONTROL})",
    "treated_buyers": f"count_if({IS_TREATED} AND response_orders > 0)",
    "control_buyers": f"count_if({IS_CONTROL} AND response_orders > 0)",
}

# Number of hash range buckets used to rank each band's customers for control group assignment.
_NUM_RANDOMIZATION_BUCKETS = 16_384


def clean_contacts(contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return valid, deduplicated contacts of known campaigns, with their UTC date and response window."""
    valid_contacts = contacts.filter(
        f"customer_id IS NOT NULL AND contacted_at IS NOT NULL AND ({IS_TREATED} OR {IS_CONTROL})"
    )
    response_windows = campaigns.selectExpr("campaign_id", RESPONSE_DAYS_SQL)
    matched_contacts = lookup_join(
        valid_contacts.distinct(), response_windows, "campaign_id", ["contact_id"]
    )
    return matched_contacts.withColumn("contact_date", utc_date("contacted_at"))


def campaign_entries(contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign and customer, with the first contact's arm and date and the total cost."""
    entries = (
        clean_contacts(contacts, campaigns)
        .groupBy(*ENTRY_KEY_COLUMNS)
        .agg(
            *alias_columns(
                first="min(struct(contacted_at, contact_id, arm, contact_date, response_days))",
                contact_cost=exact_sum("contact_cost"),
            )
        )
    )
    return entries.select(
        *ENTRY_KEY_COLUMNS,
        "first.arm",
        "first.contact_date",
        "first.response_days",
        "contact_cost",
    )


def _response_window(lines: DataFrame, *upper_bounds: Column) -> dict[str, Column]:
    """Build the response window bounds in epoch days, capped by the latest order date and ``upper_bounds``."""
    contact_day = F.unix_date("contact_date")
    last_day = F.least(
        contact_day + F.col("response_days"),
        F.zeroifnull(F.unix_date(latest_date_subquery(lines))),
        *upper_bounds,
    )
    return {"first_day": contact_day + 1, "last_day": last_day}


def campaign_responses(
    contacts: DataFrame, campaigns: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate each treated or control customer's purchases in the response window after campaign entry."""
    entries = materialize(campaign_entries(contacts, campaigns))
    response_windows = entries.select(
        *ENTRY_KEY_COLUMNS, *alias_columns(**_response_window(lines))
    )
    purchase_totals = (
        range_join_orders(lines, response_windows, lines)
        .groupBy(*ENTRY_KEY_COLUMNS)
        .agg(
            *alias_columns(
                orders="count(DISTINCT order_id)",
                sales="sum(sales)",
                profit="sum(profit)",
            )
        )
    )
    is_window_closed = F.datediff(latest_date_subquery(lines), "contact_date") >= F.col(
        "response_days"
    )
    return entries.join(purchase_totals, ENTRY_KEY_COLUMNS, "left").select(
        *ENTRY_KEY_COLUMNS,
        "arm",
        "contact_date",
        *alias_columns(
            window_closed=F.coalesce(is_window_closed, F.lit(False)),
            contact_cost="contact_cost",
            response_orders="coalesce(orders, 0)",
            response_sales=f"CAST(coalesce(sales, 0) AS {EXACT_MONEY_TYPE})",
            response_profit=f"CAST(coalesce(profit, 0) AS {EXACT_MONEY_TYPE})",
        ),
    )


def filter_controlled_responses(
    responses: DataFrame, campaigns: DataFrame, *extra_columns: str
) -> DataFrame:
    """Keep closed-window responses of campaigns that have them in both arms, adding goal and window length."""
    response_columns = (
        *ENTRY_KEY_COLUMNS,
        "arm",
        "contact_date",
        "response_orders",
        *extra_columns,
    )
    closed_responses = materialize(
        responses.filter("window_closed").select(*response_columns)
    )
    arm_counts = closed_responses.groupBy("campaign_id").agg(
        *alias_columns(**ARM_COUNTS)
    )
    campaign_settings = campaigns.selectExpr("campaign_id", "goal", RESPONSE_DAYS_SQL)
    controlled_campaigns = campaign_settings.join(
        arm_counts.filter("treated_customers > 0 AND control_customers > 0"),
        "campaign_id",
        "semi",
    )
    return lookup_join(
        closed_responses, controlled_campaigns, "campaign_id", ["customer_id"]
    )


def _lift_pct() -> Column:
    """Compute treated minus control conversion rate, using a common denominator to round only once."""
    treated_count, control_count = (
        F.col(f"{arm}_customers").cast(EXACT_MONEY_TYPE)
        for arm in ("treated", "control")
    )
    return percent(
        F.col("treated_buyers") * control_count
        - F.col("control_buyers") * treated_count,
        treated_count * control_count,
    )


def campaign_effect(responses: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each campaign's conversion lift over its control group, the standard error and the net gain."""
    totals = (
        responses.filter("window_closed")
        .groupBy("campaign_id")
        .agg(
            *alias_columns(
                **ARM_COUNTS,
                treated_profit=f"sum(response_profit) FILTER (WHERE {IS_TREATED})",
                control_profit=f"sum(response_profit) FILTER (WHERE {IS_CONTROL})",
                cost="sum(contact_cost)",
            )
        )
    )

    def conversion_rate_variance(arm: str) -> Column:
        conversion_rate = F.try_divide(f"{arm}_buyers", f"{arm}_customers")
        return F.try_divide(conversion_rate * (1 - conversion_rate), f"{arm}_customers")

    scaled_gain = F.expr(
        "(treated_profit - cost) * control_customers - control_profit * treated_customers"
    )
    return campaigns.join(totals, "campaign_id", "left").select(
        "campaign_id",
        "campaign_name",
        *alias_columns(
            **{name: f"coalesce({name}, 0)" for name in ARM_COUNTS},
            lift_pct=_lift_pct(),
            lift_error_pct=100
            * F.sqrt(
                conversion_rate_variance("treated")
                + conversion_rate_variance("control")
            ),
            net_gain=divide_rounded(scaled_gain, F.col("control_customers")),
        ),
    )


def campaign_lift_by_band(
    responses: DataFrame, campaigns: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute lift by campaign goal and by each customer's risk band as of the contact date."""
    return lift_by_band(filter_controlled_responses(responses, campaigns), lines)


def lift_by_band(
    controlled_responses: DataFrame, lines: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Compute lift and ``extra_aggregates`` per goal and risk band from :func:`filter_controlled_responses` output."""
    probes = controlled_responses.withColumnRenamed("contact_date", "analysis_date")
    band_sql = f"if(line_count IS NULL, '{NO_HISTORY_BAND}', churn_risk_band)"
    grouped = score_probes(build_timeline_with_probes(lines, probes)).groupBy(
        "goal", *alias_columns(band_at_contact=band_sql)
    )
    return grouped.agg(*alias_columns(**ARM_COUNTS, **extra_aggregates)).withColumn(
        "lift_pct", _lift_pct()
    )


def campaign_balance(
    contacts: DataFrame, campaigns: DataFrame, lines: DataFrame
) -> DataFrame:
    """Check covariate balance between each campaign's arms, as expected under random assignment.

    Compares risk score and days since last order as of the contact date, for customers with order history
    by then. An absolute ``z_score`` above about 3 means the campaign's measured lift is unreliable.
    """
    probes = campaign_entries(contacts, campaigns).selectExpr(
        *ENTRY_KEY_COLUMNS, "arm", "contact_date AS analysis_date"
    )
    scored_entries = score_probes(build_timeline_with_probes(lines, probes)).filter(
        "line_count IS NOT NULL"
    )
    covariates = scored_entries.unpivot(
        ["campaign_id", "arm"],
        ["churn_risk_score", "days_since_last_order"],
        "measure",
        "value",
    )
    arm_statistics = {
        f"{arm}_{name}": f"{agg_function}(value) FILTER (WHERE arm = '{arm}')"
        for name, agg_function in (
            ("customers", "count"),
            ("mean", "avg"),
            ("variance", "var_samp"),
        )
        for arm in (policy.TREATED, policy.CONTROL)
    }
    standard_error_sql = "sqrt(treated_variance / treated_customers + control_variance / control_customers)"
    return (
        covariates.groupBy("campaign_id", "measure")
        .agg(*alias_columns(**arm_statistics))
        .filter("treated_customers > 0 AND control_customers > 0")
        .selectExpr(
            "*",
            f"try_divide(treated_mean - control_mean, {standard_error_sql}) AS z_score",
        )
        .drop("treated_variance", "control_variance")
    )


def campaign_attribution(
    contacts: DataFrame, campaigns: DataFrame, lines: DataFrame
) -> DataFrame:
    """Attribute each order to the last treated contact before it, if within that contact's response window.

    A window also ends at the customer's next treated contact, so windows never overlap and no
    order is attributed twice.
    """
    last_daily_contacts = (
        clean_contacts(contacts, campaigns)
        .filter(IS_TREATED)
        .groupBy("customer_id", "contact_date")
        .agg(
            *alias_columns(
                last="max(struct(contacted_at, contact_id, campaign_id, response_days))"
            )
        )
        .select("customer_id", "contact_date", "last.*")
    )
    next_contact_day = F.expr(
        "unix_date(lead(contact_date) OVER (PARTITION BY customer_id ORDER BY contact_date))"
    )
    attribution_windows = last_daily_contacts.withColumn(
        "next_contact_day", next_contact_day
    ).withColumns(_response_window(lines, F.col("next_contact_day")))
    return range_join_orders(
        customer_orders(lines), attribution_windows, lines
    ).selectExpr(
        "customer_id",
        "order_id",
        "order_date",
        "coalesce(order_sales, 0) AS order_sales",
        "contact_id",
        "campaign_id",
        "datediff(order_date, contact_date) AS days_after_contact",
    )


def campaign_audience(
    ranked_customers: DataFrame,
    contacts: DataFrame,
    seed: int = 0,
    cooldown_days: int = 30,
    control_pct: int = 10,
) -> DataFrame:
    """Select high-risk customers not treated within ``cooldown_days``, with a control group stratified by band.

    Customers are ranked within each band by a hash of their id and ``seed``. The lowest ``control_pct``
    percent of each band, rounded down, are assigned to the control group.
    """
    analysis_date = ranked_customers.agg(F.max("analysis_date")).scalar()
    days_since_contact = F.datediff(analysis_date, utc_date("contacted_at"))
    recently_treated = (
        contacts.filter(IS_TREATED)
        .filter(days_since_contact.between(0, cooldown_days))
        .select("customer_id")
        .distinct()
    )
    candidates = (
        ranked_customers.filter(F.col("churn_risk_band").isin(*policy.HIGH_RISK_BANDS))
        .join(recently_treated, "customer_id", "anti")
        .withColumn("lot", customer_uniform_hash("control group", seed))
        .selectExpr("*", f"int(lot * {_NUM_RANDOMIZATION_BUCKETS}) AS block")
    )
    randomized_candidates = with_preceding_aggregates(
        candidates, ["churn_risk_band"], ["lot", "customer_id"], ahead=("sum", "1")
    )
    return randomized_candidates.selectExpr(
        "customer_id",
        "churn_risk_band",
        "recommended_retention_action",
        "retention_priority_rank",
        f"if((ahead + 1) * 100 <= ahead_overall * {control_pct}, '{policy.CONTROL}', '{policy.TREATED}') AS arm",
    )
