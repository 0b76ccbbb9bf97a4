"""Per-customer forecasts of churn, sales and time to next order."""

from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from lapsewise import policy
from lapsewise.functions.rounding import EXACT_MONEY_TYPE
from lapsewise.models import regression
from lapsewise.models.features import BEHAVIOR_FEATURES, get_cutoff_date, split_by_time
from lapsewise.operators.customers import rounded_period_sum
from lapsewise.operators.timeline import lookahead_window, lookback_window

YEAR_DAYS = 365

# Prior weight, in order days, for shrinking a customer's sales per order day towards the typical value.
TYPICAL_VALUE_WEIGHT = 2

_NEXT_ORDER_WINDOW = {
    "next_order_date": f"min(order_date) {lookahead_window(policy.LAPSE_DAYS)}"
}
_LAST_YEAR_WINDOWS = {
    f"{measure}_{policy.LAST_YEAR.name}": f"sum({measure}) {lookback_window(0, policy.LAST_YEAR.oldest)}"
    for measure in ("lines", "sales")
}
_LAPSED_LABEL_SQL = "int(next_order_date IS NULL)"


class Forecast(NamedTuple):
    """A fitted model and its predictions."""

    model: PipelineModel
    predictions: DataFrame


def train_churn_model(
    lines: DataFrame, cutoff: date
) -> tuple[PipelineModel, DataFrame]:
    """Train a churn model on order lines up to ``cutoff`` and return it with the customer snapshot as of that date."""
    risk_columns = ("churn_risk_score", "inactivity_status", "line_count")
    train_df, customers = split_by_time(
        lines,
        cutoff,
        policy.LAPSE_DAYS,
        risk_columns,
        **_NEXT_ORDER_WINDOW,
        **_LAST_YEAR_WINDOWS,
    )
    return regression.fit(train_df, BEHAVIOR_FEATURES, _LAPSED_LABEL_SQL), customers


def churn_holdout(lines: DataFrame) -> Forecast:
    """Train with the last 180 days held out, and return predictions with the rule-based score and actual label."""
    model, customers = train_churn_model(
        lines, get_cutoff_date(lines, policy.LAPSE_DAYS)
    )
    predictions = model.transform(customers).selectExpr(
        "customer_id",
        "churn_risk_score",
        f"{_LAPSED_LABEL_SQL} AS lapsed",
        "prediction AS churn_probability",
    )
    return Forecast(model, predictions)


def predict_churn(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Predict each customer's churn probability and expected sales loss (probability times last 12 months' sales)."""
    scored = model.transform(customers).withColumns(
        rounded_period_sum("sales", policy.LAST_YEAR)
    )
    return scored.selectExpr(
        "customer_id",
        "inactivity_status",
        "sales_last_12_months",
        "prediction AS churn_probability",
        "prediction * sales_last_12_months AS expected_sales_loss",
    )


def sales_holdout(lines: DataFrame) -> Forecast:
    """Forecast each customer's sales for the held-out final year using only earlier data.

    A Poisson model predicts a multiplier on the customer's historical order days per year, and each day is valued at
    their smoothed sales per order day. Amounts are excluded from the fit so that data entry errors cannot distort it.
    """
    actual_sales_sql = f"CAST(coalesce(sum(sales) {lookahead_window(YEAR_DAYS)}, 0) AS {EXACT_MONEY_TYPE})"
    train_df, customers = split_by_time(
        lines,
        get_cutoff_date(lines, YEAR_DAYS),
        YEAR_DAYS,
        ("lifetime_sales", "line_count"),
        actual_sales=actual_sales_sql,
        coming_order_days=f"count(order_date) {lookahead_window(YEAR_DAYS)}",
        **_LAST_YEAR_WINDOWS,
    )
    prior_sales_per_day = (
        customers.selectExpr(
            "exp(avg(ln(double(lifetime_sales) / order_days)))"
        ).first()[0]
        or 1.0
    )
    sales_per_day_sql = (
        f"(greatest(double(lifetime_sales), 0) + {TYPICAL_VALUE_WEIGHT * prior_sales_per_day:.6e})"
        f" / (order_days + {TYPICAL_VALUE_WEIGHT})"
    )
    tenure_sql = (
        f"customer_lifespan_days + days_since_last_order + {policy.DEFAULT_GAP_DAYS}"
    )
    annual_order_days_sql = f"order_days / ({tenure_sql}) * {YEAR_DAYS}"
    run_rate_sql = f"({sales_per_day_sql} * {annual_order_days_sql})"

    rate_ratio_sql = f"coming_order_days / ({annual_order_days_sql})"
    model = regression.fit(
        train_df,
        BEHAVIOR_FEATURES,
        rate_ratio_sql,
        family="poisson",
        weight=annual_order_days_sql,
    )
    scored = model.transform(customers).withColumns(
        rounded_period_sum("sales", policy.LAST_YEAR)
    )
    predictions = scored.selectExpr(
        "customer_id",
        "sales_last_12_months",
        "actual_sales",
        f"prediction * {run_rate_sql} AS predicted_sales",
    )
    return Forecast(model, predictions)


def reorder_time_holdout(lines: DataFrame) -> Forecast:
    """Predict the days until each customer's next order, as of 180 days before the latest order date.

    Intervals longer than 180 days are right-censored at 181, so customers who never return are included in
    training. The label is scaled to [0, 1], which keeps predictions between 1 and 181 days.
    """
    horizon_days = policy.LAPSE_DAYS
    train_df, customers = split_by_time(
        lines,
        get_cutoff_date(lines, horizon_days),
        horizon_days,
        ("expected_reorder_days",),
        **_NEXT_ORDER_WINDOW,
    )
    days_to_reorder_sql = (
        f"coalesce(datediff(next_order_date, analysis_date), {horizon_days + 1})"
    )
    model = regression.fit(
        train_df, BEHAVIOR_FEATURES, f"({days_to_reorder_sql} - 1) / {horizon_days}"
    )
    predictions = model.transform(customers).selectExpr(
        "customer_id",
        f"{days_to_reorder_sql} AS actual_days",
        f"least(greatest(expected_reorder_days - days_since_last_order, 1), {horizon_days + 1}) AS rule_days",
        f"1 + prediction * {horizon_days} AS predicted_days",
    )
    return Forecast(model, predictions)
