"""Customer-level metrics: value, order cadence, trend and churn risk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise import policy
from lapsewise.operators import cadence, customers, history, linking, risk
from lapsewise.sources.tables import read_lines


def _select_customer_columns(
    spark: SparkSession, data_dir: str, *columns: str, counts_needed: bool = False
) -> DataFrame:
    scored_df = risk.score_customers(
        read_lines(spark, data_dir), counts_needed=counts_needed
    )
    return scored_df.select("customer_id", *columns)


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of date for scoring, which is the latest order date rather than the system date."""
    return customers.analysis_date(read_lines(spark, data_dir))


def latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name, segment and location from their latest order line."""
    return customers.get_latest_profiles(read_lines(spark, data_dir))


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with the date of that customer's previous line."""
    return cadence.order_sequence(read_lines(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days between consecutive order lines for each customer."""
    return cadence.order_gaps(read_lines(spark, data_dir))


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime metrics per customer: dates, orders, sales, profit, averages and margin."""
    return customers.compute_customer_lifetime(read_lines(spark, data_dir))


def expected_reorder_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's expected reorder interval in days, based on their order cadence."""
    return _select_customer_columns(
        spark, data_dir, "avg_days_between_orders", "expected_reorder_days"
    )


def inactivity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's days since last order divided by their expected reorder interval."""
    return _select_customer_columns(
        spark,
        data_dir,
        "days_since_last_order",
        "expected_reorder_days",
        "inactivity_ratio",
    )


def frequency_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as a one-time, repeat or loyal buyer."""
    return _select_customer_columns(
        spark, data_dir, "total_orders", "customer_segment", counts_needed=True
    )


def customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value, order cadence, recency and frequency segment."""
    return customers.customer_base(read_lines(spark, data_dir))


def period_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's orders, sales and profit over the last two 90-day periods and the last year."""
    return customers.period_activity(read_lines(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period-over-period percent change in each customer's orders, sales and profit."""
    return _select_customer_columns(
        spark, data_dir, *customers.CHANGE_COLUMNS, counts_needed=True
    )


def behavior_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's purchases across the last two 90-day periods and label the trend."""
    return customers.behavior_trend(read_lines(spark, data_dir))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn risk score and its six rule-based components."""
    return risk.compute_risk_score_breakdown(read_lines(spark, data_dir))


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's risk band, from 'Healthy' to 'Critical Risk'."""
    return _select_customer_columns(
        spark, data_dir, "churn_risk_score", "churn_risk_band"
    )


def inactivity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's inactivity status, from 'Active' to 'Churned'."""
    return _select_customer_columns(
        spark, data_dir, "days_since_last_order", "inactivity_status"
    )


def churn_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers as churning based on risk score or days since last order."""
    return _select_customer_columns(
        spark, data_dir, "churn_risk_score", "days_since_last_order", "churn_flag"
    )


def declining_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with a declining purchase trend."""
    return _select_customer_columns(
        spark, data_dir, "behavior_trend", "declining_behavior_flag"
    )


def retention_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended retention action for each customer."""
    return _select_customer_columns(
        spark, data_dir, "churn_risk_score", "recommended_retention_action"
    )


def risk_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn score, band, status, flags and action, with the underlying metrics."""
    return risk.risk_indicators(read_lines(spark, data_dir))


def risk_as_of(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return point-in-time risk indicators; ``as_of`` defaults to 180 days before the latest order date."""
    lines = read_lines(spark, data_dir)
    return risk.risk_indicators(
        lines, as_of or history.days_before_latest_date(lines, policy.LAPSE_DAYS)
    )


def customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's customer table: risk indicators with the latest segment and location."""
    return risk.customer_detail(read_lines(spark, data_dir))


def order_day_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cadence from distinct order dates instead of lines, and its effect on each risk score."""
    return cadence.order_day_cadence(read_lines(spark, data_dir))


def lapse_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's inactivity periods longer than 180 days, with any reactivation details."""
    return cadence.lapse_spells(read_lines(spark, data_dir))


def winback_durability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many reactivated customers continue to order, by lapse duration."""
    return cadence.winback_durability(read_lines(spark, data_dir))


def reorder_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves by segment: the probability of no reorder within N days of an order."""
    return cadence.reorder_survival(read_lines(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect false churn: accounts that appear churned while the same buyer is active under another ID."""
    return linking.linked_accounts(read_lines(spark, data_dir))
