"""Diff two versions of a published table."""

from pyspark.sql import DataFrame

from lapsewise.operators.cohorts import MONTHLY_KPIS


def _full_join_versions(old: DataFrame, new: DataFrame, join_key: str) -> DataFrame:
    return old.selectExpr(join_key, "struct(*) AS old").join(
        new.selectExpr(join_key, "struct(*) AS new"), join_key, "full"
    )


def diff_risk_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each customer in either risk table as 'inserted', 'deleted', 'rescored' or 'same_score'."""
    report_columns = (
        "analysis_date",
        "days_since_last_order",
        "total_orders",
        "lifetime_sales",
        "churn_risk_score",
        "churn_risk_band",
    )
    old_scores = old.select("customer_id", "churn_risk_score", "churn_risk_band")
    joined = _full_join_versions(
        old_scores, new.select("customer_id", *report_columns), "customer_id"
    )
    return joined.selectExpr(
        "customer_id",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'deleted'
                WHEN old.churn_risk_score != new.churn_risk_score THEN 'rescored'
                ELSE 'same_score' END AS change""",
        "old.churn_risk_score AS old_score",
        "old.churn_risk_band AS old_band",
        *(f"new.{name}" for name in report_columns),
    )


def diff_monthly_kpis(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the months that were 'inserted', 'deleted' or 'updated', with their restated KPIs."""
    return (
        _full_join_versions(published, restated, "order_month")
        .filter("NOT old <=> new")
        .selectExpr(
            "order_month",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change",
            *(f"new.{name}" for name in MONTHLY_KPIS),
            "old.active_customers AS old_active_customers",
            "old.total_sales AS old_total_sales",
        )
    )
