"""Dashboard tables that summarise scored customers. Every input has one row per customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions import rules
from lapsewise.functions.columns import built_once, alias_columns
from lapsewise.functions.rounding import percent, divide_rounded, round_half_even
from lapsewise.operators.ranking import with_cumulative_counts
from lapsewise.sources.storage import materialize

SEGMENT_KEYS = (
    "customer_segment",
    "churn_risk_band",
    "inactivity_status",
    "recommended_retention_action",
)
GEOGRAPHY_COLUMNS = ("region", "state", "city")
GEOGRAPHY_KPIS = (
    "total_customers",
    "high_risk_customers",
    "churned_customers",
    "churn_rate_pct",
    "total_lifetime_sales",
    "revenue_at_high_risk",
    "revenue_at_high_risk_pct",
    "avg_churn_risk_score",
)
REVENUE_AT_RISK_COLUMNS = (
    "customer_id",
    "customer_name",
    "segment",
    "region",
    "churn_risk_band",
    "churn_risk_score",
    "days_since_last_order",
    "lifetime_sales",
    "lifetime_profit",
    "recommended_retention_action",
)


def _exact_mean(column: str) -> Column:
    return divide_rounded(F.sum(column), F.count(column))


@built_once
def _kpis() -> dict[str, Column]:
    def count_with_status(*statuses: policy.Status) -> Column:
        return F.count_if(
            F.col("inactivity_status").isin(*(status.name for status in statuses))
        )

    is_high_risk = rules.is_high_risk(F.col("churn_risk_score"))
    customer_count = F.expr("count(*)")
    churned_count = F.expr("count_if(churn_flag = 1)")
    total_sales = F.sum("lifetime_sales")
    high_risk_sales = F.sum(F.when(is_high_risk, F.col("lifetime_sales")).otherwise(0))
    kpis = {
        "total_customers": customer_count,
        "active_customers": count_with_status(policy.ACTIVE),
        "customers_to_watch": count_with_status(policy.WATCH, policy.AT_RISK),
        "inactive_or_churned_customers": count_with_status(
            policy.INACTIVE, policy.CHURNED
        ),
        "high_risk_customers": F.count_if(is_high_risk),
        "churned_customers": churned_count,
        "churn_rate_pct": percent(churned_count, customer_count),
        "total_lifetime_sales": total_sales,
        "revenue_at_high_risk": high_risk_sales,
        "revenue_at_high_risk_pct": percent(high_risk_sales, total_sales),
        "avg_days_since_last_order": _exact_mean("days_since_last_order"),
        "avg_churn_risk_score": _exact_mean("churn_risk_score"),
    }
    return {name: column.alias(name) for name, column in kpis.items()}


def kpi_summary(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return customer counts by status, churn rate and revenue at risk, overall or per ``by`` group.

    ``churned_customers`` counts the churn flag, which a high score can set long before the status is churned.
    """
    return risk.groupBy(*by).agg(*_kpis().values())


def segment_summary(risk: DataFrame) -> DataFrame:
    """Aggregate customer count, value and inactivity by frequency segment, band, status and action, riskiest first."""
    measures = alias_columns(
        customer_count="count(*)",
        lifetime_sales="sum(lifetime_sales)",
        lifetime_profit="sum(lifetime_profit)",
        avg_days_since_last_order=_exact_mean("days_since_last_order"),
        avg_churn_risk_score=_exact_mean("churn_risk_score"),
        avg_inactivity_ratio=_exact_mean("inactivity_ratio"),
    )
    return _sort_small_report(
        risk.groupBy(*SEGMENT_KEYS).agg(*measures),
        "avg_churn_risk_score",
        *SEGMENT_KEYS,
    )


def action_summary(risk: DataFrame) -> DataFrame:
    """Aggregate customer count and value by recommended action, most urgent first."""
    measures = alias_columns(
        customer_count="count(*)",
        lifetime_sales="coalesce(sum(lifetime_sales), 0)",
        lifetime_profit="coalesce(sum(lifetime_profit), 0)",
        avg_churn_risk_score=round_half_even(
            F.expr("sum(churn_risk_score) / count(*)")
        ),
        avg_days_since_last_order=round_half_even(
            F.expr("sum(days_since_last_order) / count(*)")
        ),
    )
    return _sort_small_report(
        risk.groupBy("recommended_retention_action").agg(*measures),
        "avg_churn_risk_score",
    )


def _sort_small_report(
    summary: DataFrame, desc_col: str, *tiebreak_cols: str
) -> DataFrame:
    """Sort a summary in a single partition. It has one row per combination of policy labels, so at most 100."""
    return summary.coalesce(1).sortWithinPartitions(F.desc(desc_col), *tiebreak_cols)


def risk_band_exposure(risk: DataFrame) -> DataFrame:
    """Return the distribution of customers and revenue across risk bands, highest risk first."""
    band_totals = risk.groupBy("churn_risk_band", "recommended_retention_action").agg(
        *alias_columns(
            customer_count="count(*)",
            lifetime_sales="sum(lifetime_sales)",
            avg_days_since_last_order=_exact_mean("days_since_last_order"),
            top_score="max(churn_risk_score)",
        )
    )

    def percent_of_total(column: str) -> Column:
        return percent(F.col(column), F.expr(f"sum({column}) OVER ()"))

    share_columns = {
        "customer_share_pct": percent_of_total("customer_count"),
        "sales_share_pct": percent_of_total("lifetime_sales"),
    }
    return _sort_small_report(
        band_totals.withColumns(share_columns), "top_score"
    ).select(
        "churn_risk_band",
        "recommended_retention_action",
        "customer_count",
        "customer_share_pct",
        "lifetime_sales",
        "sales_share_pct",
        "avg_days_since_last_order",
    )


def top_risk_customers(risk: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-risk customers, breaking ties by lifetime sales descending, nulls first."""
    sort_keys = [
        F.desc("churn_risk_score"),
        F.desc_nulls_first("lifetime_sales"),
        "customer_id",
    ]
    return risk.orderBy(*sort_keys).limit(k)


def top_revenue_at_risk(
    detail: DataFrame, bands: Sequence[str] = policy.HIGH_RISK_BANDS, k: int = 20
) -> DataFrame:
    """Return the ``k`` customers with the highest lifetime sales in the given bands."""
    at_risk = detail.filter(F.col("churn_risk_band").isin(*bands)).select(
        *REVENUE_AT_RISK_COLUMNS
    )
    return at_risk.orderBy(F.desc_nulls_last("lifetime_sales"), "customer_id").limit(k)


def summarize_risk_by_geography(detail: DataFrame) -> DataFrame:
    """Return churn KPIs overall and for each region, state and city.

    ``geo_level`` distinguishes a rolled-up location from an unknown one, since both are null.
    """
    grouping_sets = [GEOGRAPHY_COLUMNS[:depth] for depth in (1, 2, 3)]
    geo_level_sql = "CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(state) = 0 THEN 'state' ELSE 'region' END"
    geo_kpis = detail.groupingSets(grouping_sets, *GEOGRAPHY_COLUMNS).agg(
        *alias_columns(geo_level=geo_level_sql), *_kpis().values()
    )
    # The grand total is a plain aggregate, because a grouping set would return no row for an empty input.
    grand_total = kpi_summary(detail).withColumn("geo_level", F.lit("total"))
    report = grand_total.unionByName(geo_kpis, allowMissingColumns=True)
    return report.select("geo_level", *GEOGRAPHY_COLUMNS, *GEOGRAPHY_KPIS)


def compute_revenue_concentration(risk: DataFrame) -> DataFrame:
    """Return revenue and high-risk customers per lifetime sales decile, with cumulative shares from the top."""
    value_counts = (
        risk.filter("lifetime_sales IS NOT NULL")
        .groupBy("lifetime_sales")
        .agg(
            *alias_columns(
                ties="count(*)",
                high_risk=F.count_if(rules.is_high_risk(F.col("churn_risk_score"))),
            )
        )
    )
    # ceil(10 * average rank / population), in integer arithmetic.
    decile_sql = "(5 * (2 * below + ties + 1) + population - 1) div population"
    deciles = (
        with_cumulative_counts(materialize(value_counts), "lifetime_sales")
        .groupBy(*alias_columns(sales_decile=f"CAST({decile_sql} AS int)"))
        .agg(
            *alias_columns(
                total_customers="sum(ties)",
                high_risk_customers="sum(high_risk)",
                total_lifetime_sales="sum(lifetime_sales * ties)",
                revenue_at_high_risk="sum(lifetime_sales * high_risk)",
            )
        )
    )

    def cumulative_percent(column: str) -> Column:
        running_total = F.expr(f"sum({column}) OVER (ORDER BY sales_decile DESC)")
        return percent(running_total, F.expr(f"sum({column}) OVER ()"))

    return deciles.withColumns(
        {
            "cumulative_sales_pct": cumulative_percent("total_lifetime_sales"),
            "cumulative_at_risk_pct": cumulative_percent("revenue_at_high_risk"),
        }
    )


def summarize_inactivity_by_segment(detail: DataFrame) -> DataFrame:
    """Return the mean, median, p90 and maximum days inactive for every combination of three dashboard filters.

    ``unfiltered_mask`` is a bitmask of the rolled-up dimensions: 4 for segment, 2 for frequency segment, 1 for band.
    Quantiles are exact: they come from a histogram with at most one row per calendar day and filter combination.
    """
    dimensions = ("segment", "customer_segment", "churn_risk_band")
    group_keys = ("unfiltered_mask", *dimensions)
    base_counts = detail.groupBy(
        *dimensions, F.col("days_since_last_order").alias("days")
    ).count()
    expanded = base_counts.selectExpr(
        "*", "explode(sequence(0, 7)) AS unfiltered_mask"
    ).withColumns(
        {
            name: F.expr(f"if(unfiltered_mask & {bit} = 0, {name}, NULL)")
            for name, bit in zip(dimensions, (4, 2, 1))
        }
    )
    histogram = expanded.groupBy(*group_keys, "days").agg(
        *alias_columns(customers="sum(count)")
    )

    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("customers").over(group_window.orderBy("days")),
            "everyone": F.sum("customers").over(group_window),
        }
    )
    return cumulative.groupBy(*group_keys).agg(
        *alias_columns(
            customer_count="sum(customers)",
            avg_days_since_last_order=divide_rounded(
                F.expr("sum(days * customers)"), F.sum("customers")
            ),
            median_days="min(days) FILTER (WHERE reached * 2 >= everyone)",
            p90_days="min(days) FILTER (WHERE reached * 10 >= everyone * 9)",
            max_days="max(days)",
        )
    )
