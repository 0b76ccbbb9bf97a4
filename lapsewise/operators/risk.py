"""The rule-based churn score, with its band, status, flags and recommended action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions import rules
from lapsewise.functions.columns import ColumnSteps, built_once, apply_column_steps
from lapsewise.operators.customers import PROFILE_COLUMNS, AsOf, build_customer_features

POINT_COLUMNS = (
    "recency_points",
    "ratio_points",
    "trend_points",
    "silence_points",
    "one_time_points",
    "loss_points",
)
_RISK_RESULT_COLUMNS = (
    "behavior_trend",
    "churn_risk_score",
    "churn_risk_band",
    "inactivity_status",
    "churn_flag",
    "declining_behavior_flag",
    "recommended_retention_action",
)
INDICATOR_COLUMNS = (
    "customer_id",
    "customer_name",
    "analysis_date",
    "first_order_date",
    "last_order_date",
    "customer_lifespan_days",
    "days_since_last_order",
    "expected_reorder_days",
    "inactivity_ratio",
    "total_orders",
    "active_order_days",
    "lifetime_sales",
    "lifetime_profit",
    "avg_order_value",
    "profit_margin_pct",
    "customer_segment",
    "orders_last_90_days",
    "orders_previous_90_days",
    "sales_last_90_days",
    "sales_previous_90_days",
    "profit_last_90_days",
    "sales_change_pct",
    "profit_change_pct",
    *_RISK_RESULT_COLUMNS,
)
DETAIL_COLUMNS = (
    "customer_id",
    *PROFILE_COLUMNS,
    "analysis_date",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
    "expected_reorder_days",
    "inactivity_ratio",
    "total_orders",
    "lifetime_sales",
    "lifetime_profit",
    "avg_order_value",
    "profit_margin_pct",
    "customer_segment",
    "orders_last_90_days",
    "sales_last_90_days",
    "sales_previous_90_days",
    "sales_change_pct",
    *_RISK_RESULT_COLUMNS,
)


def with_risk(features: DataFrame) -> DataFrame:
    """Add the six score components, the total score, and the derived labels and flags."""
    return apply_column_steps(features, _risk_steps())


@built_once
def _risk_steps() -> ColumnSteps:
    days_inactive = F.col("days_since_last_order")
    trend = F.col("behavior_trend")
    score = F.col("churn_risk_score")
    return [
        {
            "recency_points": rules.recency_points(days_inactive),
            "ratio_points": rules.ratio_points(F.col("inactivity_ratio")),
            "trend_points": rules.trend_points(trend),
            "silence_points": rules.points_if(
                F.col("lines_last_90_days") == 0, policy.NO_RECENT_ORDERS_POINTS
            ),
            "one_time_points": rules.points_if(
                F.col("is_one_time"), policy.ONE_TIME_POINTS
            ),
            "loss_points": rules.points_if(
                F.col("profit_last_90_days") < 0, policy.LOSS_POINTS
            ),
        },
        {"churn_risk_score": F.expr(" + ".join(POINT_COLUMNS))},
        {
            "churn_risk_band": rules.risk_band(score),
            "inactivity_status": rules.inactivity_status(days_inactive),
            "churn_flag": rules.churn_flag(score, days_inactive),
            "declining_behavior_flag": rules.declining_flag(trend),
            "recommended_retention_action": rules.retention_action(score),
        },
    ]


def score_customers(
    lines: DataFrame, as_of: AsOf = None, counts_needed: bool = False
) -> DataFrame:
    """Return one wide row per customer with all features and risk columns, for reports to select from.

    ``counts_needed`` selects the query plan suited to reports that use order counts or frequency segments.
    """
    return with_risk(build_customer_features(lines, as_of, counts_needed))


def compute_risk_score_breakdown(lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return each customer's risk score and its six components."""
    return score_customers(lines, as_of).selectExpr(
        "customer_id", *POINT_COLUMNS, "churn_risk_score"
    )


def risk_indicators(lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return each customer's risk columns and the underlying metrics."""
    return score_customers(lines, as_of, counts_needed=True).selectExpr(
        *INDICATOR_COLUMNS
    )


def customer_detail(lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return the dashboard's customer table: risk columns with the latest segment and location."""
    return score_customers(lines, as_of, counts_needed=True).selectExpr(*DETAIL_COLUMNS)
