"""Monthly KPIs and first-purchase cohort analysis.

Lines are first aggregated to one row per customer and month. Windows over a customer, a cohort or all
months are then bounded by the number of calendar months, regardless of the number of input lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions.amounts import amount_sum_sql, with_amount_parts
from lapsewise.functions.columns import array_literal, alias_columns
from lapsewise.functions.dates import month_start, calendar_months_between
from lapsewise.functions.rounding import (
    MONEY_TYPE,
    percent,
    divide_rounded,
    round_to_cents,
)
from lapsewise.operators.customers import latest_date_subquery

MONTHLY_KPIS = {
    "active_customers": "count(*)",
    "new_customers": "count_if(previous_order_month IS NULL)",
    "repeat_customers": "count(previous_order_month)",
    "reactivated_customers": (
        f"count_if(datediff(order_month, previous_order_month) > {policy.REACTIVATION_DAYS})"
    ),
    "total_orders": "sum(monthly_orders)",
    "total_sales": "sum(monthly_sales)",
    "total_profit": "sum(monthly_profit)",
}

_CUSTOMER_WINDOW = "OVER (PARTITION BY customer_id ORDER BY order_month)"
_COHORT_WINDOW = "OVER (PARTITION BY cohort_month ORDER BY cohort_period_month)"


def group_by_customer_month(lines: DataFrame) -> GroupedData:
    """Add amount parts to the lines and group them by customer and month start date."""
    return with_amount_parts(lines).groupBy(
        "customer_id", month_start("order_date").alias("order_month")
    )


def aggregate_customer_months(lines: DataFrame) -> DataFrame:
    """Aggregate order counts and rounded sales and profit per customer and active month."""
    return group_by_customer_month(lines).agg(
        *alias_columns(
            monthly_orders="count(DISTINCT order_id)",
            monthly_sales=round_to_cents(F.expr(amount_sum_sql("sales"))),
            monthly_profit=round_to_cents(F.expr(amount_sum_sql("profit"))),
        )
    )


def with_customer_month_history(months: DataFrame) -> DataFrame:
    """Add each customer's first month, which is their cohort, and their previous active month."""
    return months.selectExpr(
        "*",
        f"first(order_month) {_CUSTOMER_WINDOW} AS first_order_month",
        f"lag(order_month) {_CUSTOMER_WINDOW} AS previous_order_month",
    )


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Count active, new, repeat and reactivated customers per month, with total orders, sales and profit."""
    return (
        with_customer_month_history(aggregate_customer_months(lines))
        .groupBy("order_month")
        .agg(*alias_columns(**MONTHLY_KPIS))
    )


def assign_customer_cohorts(lines: DataFrame) -> DataFrame:
    """Assign each customer to a cohort by the month of their first purchase."""
    return lines.groupBy("customer_id").agg(
        month_start(F.min("order_date")).alias("cohort_month")
    )


def compute_cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Count the customers acquired in each month."""
    return cohorts.groupBy("cohort_month").agg(
        *alias_columns(cohort_customers="count(*)")
    )


def aggregate_cohort_cells(months: DataFrame, **sums: str) -> DataFrame:
    """Count active customers per cohort and activity month, with the additional aggregates in ``sums``."""
    grouping_columns = alias_columns(
        cohort_month="first_order_month", activity_month="order_month"
    )
    return (
        with_customer_month_history(months)
        .groupBy(*grouping_columns)
        .agg(*alias_columns(retained_customers="count(*)", **sums))
    )


def compute_monthly_kpis_from_cells(cells: DataFrame) -> DataFrame:
    """Roll up cohort cells containing ``MONTHLY_KPIS`` into :func:`monthly_kpis` without rescanning the lines."""
    cells_by_month = cells.groupBy(*alias_columns(order_month="activity_month"))
    return cells_by_month.agg(
        *alias_columns(**{name: f"sum({name})" for name in MONTHLY_KPIS})
    )


def sort_by_date_columns(report: DataFrame) -> DataFrame:
    """Coalesce a small report (a row per month or month pair) to one partition, sorted by its date columns."""
    date_columns = [name for name, data_type in report.dtypes if data_type == "date"]
    return report.coalesce(1).sortWithinPartitions(*date_columns)


def _with_cohort_size(cells: DataFrame) -> DataFrame:
    """Add the cohort period and size. The size comes from the first month, when every member is active."""
    with_periods = cells.withColumn(
        "cohort_period_month", calendar_months_between("activity_month", "cohort_month")
    )
    return with_periods.selectExpr(
        "*", f"first(retained_customers) {_COHORT_WINDOW} AS cohort_customers"
    )


def compute_retention_rates(cells: DataFrame) -> DataFrame:
    """Compute the retention table from the output of :func:`aggregate_cohort_cells`."""
    return _with_cohort_size(cells).select(
        "cohort_month",
        "activity_month",
        "cohort_period_month",
        "cohort_customers",
        "retained_customers",
        *alias_columns(
            inactive_from_cohort="cohort_customers - retained_customers",
            retention_rate_pct=percent(
                F.col("retained_customers"), F.col("cohort_customers")
            ),
        ),
    )


def monthly_retention(lines: DataFrame) -> DataFrame:
    """Compute each cohort's monthly retention rate. Months without activity are omitted."""
    return compute_retention_rates(
        aggregate_cohort_cells(aggregate_customer_months(lines))
    )


def retention_matrix(
    retention: DataFrame, periods: Sequence[int] | None = None
) -> DataFrame:
    """Pivot retention to one row per cohort, oldest first, with a ``month_N`` column per period (null if inactive).

    If ``periods`` is omitted, the distinct periods are collected first, so ``retention`` should be materialized.
    """
    if periods is None:
        periods = retention.agg(
            F.sort_array(F.collect_set("cohort_period_month"))
        ).first()[0]
    cohort_rates = retention.groupBy("cohort_month").agg(
        *alias_columns(
            rates="map_from_entries(collect_list(struct(cohort_period_month, retention_rate_pct)))"
        )
    )
    pivoted = cohort_rates.selectExpr(
        "cohort_month", *(f"rates[{period}] AS month_{period}" for period in periods)
    )
    return sort_by_date_columns(pivoted)


def unpivot_retention_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a retention matrix to long format with a fixed schema, keeping null cells."""
    period_columns = matrix.columns[1:]
    rates_array_sql = f"CAST(array({', '.join(period_columns)}) AS array<{MONEY_TYPE}>)"
    cells = matrix.selectExpr(
        "cohort_month", f"posexplode({rates_array_sql}) AS (place, retention_rate_pct)"
    )
    return cells.select(
        "cohort_month",
        *alias_columns(
            column_name=F.get(array_literal(period_columns, "string"), "place"),
            column_position="place + 1",
        ),
        "retention_rate_pct",
    )


def _build_cohort_grid(lines: DataFrame) -> DataFrame:
    """Build cohort cells with exact sales and profit through the latest month, zero-filling inactive months."""
    customer_months = group_by_customer_month(lines).agg(
        *alias_columns(sales=amount_sum_sql("sales"), profit=amount_sum_sql("profit"))
    )
    cells = _with_cohort_size(
        aggregate_cohort_cells(
            customer_months, sales="sum(sales)", profit="sum(profit)"
        )
    )
    gap_end_period = F.coalesce(
        F.expr(f"lead(cohort_period_month) {_COHORT_WINDOW} - 1"),
        calendar_months_between(latest_date_subquery(lines), "cohort_month"),
    )
    gap_filled_cells = cells.withColumn("silent_until", gap_end_period).selectExpr(
        "*", "explode(sequence(cohort_period_month, silent_until)) AS period"
    )
    measures = [
        f"if(period = cohort_period_month, coalesce({name}, 0), 0) AS {name}"
        for name in ("retained_customers", "sales", "profit")
    ]
    grid = gap_filled_cells.selectExpr(
        "cohort_month", "period", "cohort_customers", *measures
    )
    return grid.withColumnRenamed("period", "cohort_period_month")


def compute_retention_curve(lines: DataFrame) -> DataFrame:
    """Compute pooled retention by months since first purchase, counting each cohort only up to its current age."""
    curve = (
        _build_cohort_grid(lines)
        .groupBy("cohort_period_month")
        .agg(
            *alias_columns(
                eligible_customers="sum(cohort_customers)",
                retained_customers="sum(retained_customers)",
            )
        )
    )
    retention_rate = percent(F.col("retained_customers"), F.col("eligible_customers"))
    return curve.withColumn("retention_rate_pct", retention_rate)


def compute_cohort_value(lines: DataFrame) -> DataFrame:
    """Compute each cohort's monthly sales and profit, and their running totals per acquired customer."""

    def cumulative_per_customer(amount_column: str) -> Column:
        return divide_rounded(
            F.expr(f"sum({amount_column}) {_COHORT_WINDOW}"), F.col("cohort_customers")
        )

    return _build_cohort_grid(lines).select(
        "cohort_month",
        "cohort_period_month",
        "cohort_customers",
        *alias_columns(
            period_sales=round_to_cents(F.col("sales")),
            period_profit=round_to_cents(F.col("profit")),
            cumulative_sales_per_customer=cumulative_per_customer("sales"),
            cumulative_profit_per_customer=cumulative_per_customer("profit"),
        ),
    )


def monthly_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Break down each month's change in sales into new, returned, growth, decline and lost sales.

    Opening sales plus the five movements equal closing sales to the cent.
    """
    customer_months = aggregate_customer_months(lines).selectExpr(
        "*", "coalesce(monthly_sales, 0) AS sales"
    )
    movements = customer_months.selectExpr(
        "order_month",
        "sales",
        f"sales - lag(sales) {_CUSTOMER_WINDOW} AS change",
        f"lag(order_month) {_CUSTOMER_WINDOW} = add_months(order_month, -1) AS stayed",
        f"lead(order_month) {_CUSTOMER_WINDOW} <=> add_months(order_month, 1) AS stays",
    )
    aggregate_exprs = {
        "new_sales": "sum(sales) FILTER (WHERE stayed IS NULL)",
        "returned_sales": "sum(sales) FILTER (WHERE NOT stayed)",
        "growth_sales": "sum(change) FILTER (WHERE stayed AND change > 0)",
        "decline_sales": "sum(change) FILTER (WHERE stayed AND change < 0)",
        "closing_sales": "sum(sales)",
        "leaving_sales": "sum(sales) FILTER (WHERE NOT stays)",
        "leaving_customers": "count_if(NOT stays)",
    }
    monthly_totals = movements.groupBy(F.col("order_month").alias("active_month")).agg(
        *alias_columns(**aggregate_exprs)
    )

    gap_end_month_sql = "coalesce(add_months(lead(active_month) OVER (ORDER BY active_month), -1), active_month)"
    gap_filled_months = (
        monthly_totals.selectExpr("*", f"{gap_end_month_sql} AS silent_until")
        .selectExpr(
            "*",
            "explode(sequence(active_month, silent_until, INTERVAL 1 MONTH)) AS order_month",
        )
        .selectExpr(
            "order_month",
            *(
                f"if(order_month = active_month, coalesce({name}, 0), 0) AS {name}"
                for name in aggregate_exprs
            ),
        )
    )

    def previous_month_sql(column: str) -> str:
        return f"coalesce(lag({column}) OVER (ORDER BY order_month), 0)"

    return gap_filled_months.selectExpr(
        "order_month",
        f"{previous_month_sql('closing_sales')} AS opening_sales",
        "new_sales",
        "returned_sales",
        "growth_sales",
        "decline_sales",
        f"-{previous_month_sql('leaving_sales')} AS lost_sales",
        "closing_sales",
        f"{previous_month_sql('leaving_customers')} AS lost_customers",
    )


def forecast_lifetime_value(lines: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Forecast each customer's value as their mean value per active month times their expected active months.

    Expected active months come from the retention curve, with its last rate carried forward past the end.
    """
    retention_rates = compute_retention_curve(lines).selectExpr(
        "cohort_period_month AS age_months",
        "retained_customers / eligible_customers AS share",
    )
    forecast_window_sql = f"OVER (ORDER BY age_months ROWS BETWEEN 1 FOLLOWING AND {months_ahead} FOLLOWING)"
    extrapolated_months_sql = f"({months_ahead} - count(share) {forecast_window_sql}) * max_by(share, age_months) OVER ()"
    expected_months_by_age = retention_rates.selectExpr(
        "age_months",
        f"coalesce(sum(share) {forecast_window_sql}, 0) + {extrapolated_months_sql} AS expected_active_months",
    )

    customer_months = group_by_customer_month(lines).agg(
        *alias_columns(sales=amount_sum_sql("sales"), profit=amount_sum_sql("profit"))
    )
    customers = customer_months.groupBy("customer_id").agg(
        *alias_columns(
            cohort_month="min(order_month)",
            active_months="count(*)",
            sales=round_to_cents(F.sum("sales")),
            profit=round_to_cents(F.sum("profit")),
        )
    )
    customers_with_age = customers.withColumn(
        "age_months",
        calendar_months_between(latest_date_subquery(lines), "cohort_month"),
    )
    # Safe to broadcast: the lookup table has one row per calendar month.
    return customers_with_age.join(
        F.broadcast(expected_months_by_age), "age_months", "left"
    ).selectExpr(
        "customer_id",
        "age_months",
        "active_months",
        "expected_active_months",
        "double(sales) / active_months * expected_active_months AS forecast_sales",
        "double(profit) / active_months * expected_active_months AS forecast_profit",
    )
