"""Purchase cadence: gaps between orders, lapses, time to reorder and order histories.

A single customer may have billions of lines or orders, so windows never run over all of them. To avoid
skew, they run over a customer's distinct order dates, which are bounded, or over evenly sized blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions import rules
from lapsewise.functions.columns import alias_columns
from lapsewise.functions.rounding import EXACT_MONEY_TYPE, MONEY_TYPE, percent
from lapsewise.operators.customers import (
    customer_orders,
    latest_date_subquery,
    get_latest_profiles,
)
from lapsewise.operators.risk import score_customers, with_risk
from lapsewise.operators.skew import (
    LINE_SALT_EXPRS,
    ROWS_PER_SLICE,
    find_heavy_keys,
    lookup_join,
    with_preceding_aggregates,
    with_range_blocks,
)
from lapsewise.operators.timeline import aggregate_customer_days
from lapsewise.session import get_shuffle_partitions
from lapsewise.sources.storage import materialize

RETURN_WINDOW_DAYS = 90

_CUSTOMER_DATE_WINDOW = "PARTITION BY customer_id ORDER BY order_date"


def order_sequence(lines: DataFrame) -> DataFrame:
    """Return each line with the date of the customer's previous line, ordered by date and order id.

    Only a customer's first line of each day gets the previous order date; all others get their own
    date. Lines with the same keys are counted instead of sorted, and large groups are exploded in slices.
    """
    keys = ["customer_id", "order_id", "order_date"]
    line_counts = lines.groupBy(*keys).agg(*alias_columns(copies="count(*)"))
    first_daily_orders = aggregate_customer_days(lines).selectExpr(
        "customer_id",
        "least_order_id AS order_id",
        "order_date",
        f"lag(order_date) OVER ({_CUSTOMER_DATE_WINDOW}) AS day_before",
        "true AS opens_day",
    )
    explode_slice_sql = (
        f"explode(sequence(1, int(least(copies, {ROWS_PER_SLICE})))) AS copy"
    )
    first_slices = (
        line_counts.join(first_daily_orders, keys, "left")
        .selectExpr("*", explode_slice_sql)
        .selectExpr(
            *keys,
            "if(opens_day AND copy = 1, day_before, order_date) AS previous_order_date",
        )
    )
    remaining_slices = (
        line_counts.filter(f"copies > {ROWS_PER_SLICE}")
        .selectExpr(
            *keys,
            f"explode(sequence(copies - {ROWS_PER_SLICE}, 1L, -{ROWS_PER_SLICE}L)) AS copies",
        )
        .repartition(get_shuffle_partitions(lines.sparkSession), *keys, "copies")
        .selectExpr("*", explode_slice_sql)
        .selectExpr(*keys, "order_date AS previous_order_date")
    )
    return first_slices.union(remaining_slices)


def order_gaps(lines: DataFrame) -> DataFrame:
    """Compute the mean days between each customer's consecutive lines, excluding customers with one line."""
    mean_gap = rules.mean_gap_days(
        F.expr("datediff(max(order_date), min(order_date))"), F.count("*")
    )
    gaps = lines.groupBy("customer_id").agg(
        *alias_columns(avg_days_between_orders=mean_gap, line_count="count(*)")
    )
    return gaps.filter("line_count > 1").drop("line_count")


def reorder_waits(lines: DataFrame) -> DataFrame:
    """Compute the days from each customer order date to the next, right-censored at the end of the data."""
    customer_days = aggregate_customer_days(lines).selectExpr(
        "customer_id",
        "order_date",
        "sales",
        f"lead(order_date) OVER ({_CUSTOMER_DATE_WINDOW}) AS next_order_date",
    )
    return customer_days.withColumns(
        {
            "reordered": F.isnotnull("next_order_date"),
            "wait_days": F.datediff(
                F.coalesce("next_order_date", latest_date_subquery(lines)), "order_date"
            ),
        }
    )


def order_day_cadence(lines: DataFrame) -> DataFrame:
    """Compute cadence and the resulting risk score from distinct order dates instead of lines.

    Line-level cadence counts each additional line of an order as a zero-day gap, shortening the reorder horizon.
    """
    gaps = (
        aggregate_customer_days(lines)
        .selectExpr(
            "customer_id",
            f"datediff(order_date, lag(order_date) OVER ({_CUSTOMER_DATE_WINDOW})) AS gap",
        )
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                mean_gap_days=rules.mean_gap_days(F.sum("gap"), F.count("*")),
                median_gap_days=f"CAST(median(gap) AS {MONEY_TYPE})",
            )
        )
    )
    reorder_horizon = rules.expected_reorder_days(
        F.col("is_one_time"), rules.gap_or_default(F.col("mean_gap_days"))
    )
    day_level_features = (
        score_customers(lines)
        .join(gaps, "customer_id")
        .withColumns(
            {
                "line_score": F.col("churn_risk_score"),
                "line_band": F.col("churn_risk_band"),
                "expected_reorder_days": reorder_horizon,
                "inactivity_ratio": rules.inactivity_ratio(
                    F.col("days_since_last_order"), reorder_horizon
                ),
            }
        )
    )
    return with_risk(day_level_features).selectExpr(
        "customer_id",
        "mean_gap_days",
        "median_gap_days",
        "expected_reorder_days AS day_expected_reorder_days",
        "churn_risk_score AS day_score",
        "churn_risk_band AS day_band",
        "line_score AS churn_risk_score",
        "line_band AS churn_risk_band",
    )


def lapse_spells(lines: DataFrame) -> DataFrame:
    """Find inactive periods over 180 days, with the return date and sales in the 90 days starting on it."""
    return_window_sql = f"OVER ({_CUSTOMER_DATE_WINDOW} RANGE BETWEEN CURRENT ROW AND {RETURN_WINDOW_DAYS - 1} FOLLOWING)"
    intervals = (
        reorder_waits(lines)
        .selectExpr(
            "*",
            f"CAST(coalesce(sum(sales) {return_window_sql}, 0) AS {EXACT_MONEY_TYPE}) AS coming_sales",
        )
        .selectExpr(
            "*", f"lead(coming_sales) OVER ({_CUSTOMER_DATE_WINDOW}) AS return_sales"
        )
    )
    return intervals.filter(f"wait_days > {policy.LAPSE_DAYS}").selectExpr(
        "customer_id",
        f"row_number() OVER ({_CUSTOMER_DATE_WINDOW}) AS spell_number",
        "order_date AS last_order_date",
        f"date_add(order_date, {policy.CHURNED.min_days}) AS lapse_date",
        "next_order_date AS return_date",
        "wait_days AS silent_days",
        "return_sales",
    )


def winback_durability(lines: DataFrame) -> DataFrame:
    """Compute the retention rate after a win-back, grouped into 90-day buckets of prior inactivity.

    A win-back is retained if the customer orders again before another lapse. Only win-backs at least one
    lapse period before the end of the data are counted, so no outcome is censored.
    """
    intervals = reorder_waits(lines).selectExpr(
        "*", f"lag(wait_days) OVER ({_CUSTOMER_DATE_WINDOW}) AS days_away"
    )
    is_fully_observed = (
        F.datediff(latest_date_subquery(lines), "order_date") >= policy.LAPSE_DAYS
    )
    min_lapse_days = policy.CHURNED.min_days
    bucket_start_sql = (
        f"days_away - (days_away - {min_lapse_days}) % {RETURN_WINDOW_DAYS}"
    )
    winbacks_by_bucket = (
        intervals.filter(is_fully_observed)
        .filter(f"days_away >= {min_lapse_days}")
        .groupBy(*alias_columns(min_days_away=bucket_start_sql))
    )
    counts = winbacks_by_bucket.agg(
        *alias_columns(
            returns="count(*)",
            lasting_returns=f"count_if(reordered AND wait_days <= {policy.LAPSE_DAYS})",
        )
    )
    return counts.withColumn(
        "lasting_pct", percent(F.col("lasting_returns"), F.col("returns"))
    )


def reorder_survival(lines: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability of not having reordered, by segment and days since an order."""
    segments = get_latest_profiles(lines).select("customer_id", "segment")
    duration_counts = (
        reorder_waits(lines)
        .join(segments, "customer_id")
        .groupBy("segment", "wait_days")
        .agg(*alias_columns(waits="count(*)", reorders="count_if(reordered)"))
    )
    event_table = duration_counts.selectExpr(
        "segment",
        "wait_days",
        "sum(waits) OVER (PARTITION BY segment ORDER BY wait_days DESC) AS at_risk",
        "reorders",
    ).filter("reorders > 0")
    cumulative_window = Window.partitionBy("segment").orderBy("wait_days")
    return event_table.withColumn(
        "still_silent",
        F.product(F.expr("1 - reorders / at_risk")).over(cumulative_window),
    )


def order_history(orders: DataFrame) -> DataFrame:
    """Add per-customer order numbers, gaps and running sales to the output of ``customer_orders``."""
    sequenced_orders = with_preceding_aggregates(
        with_range_blocks(orders, ["customer_id", "order_date", "order_id"]),
        group=["customer_id"],
        order=["order_date", "order_id"],
        orders_before=("sum", "1"),
        sales_before=("sum", "order_sales"),
        date_before=("max", "order_date"),
    )
    return sequenced_orders.selectExpr(
        "customer_id",
        "order_id",
        "int(orders_before + 1) AS order_number",
        "order_date",
        "datediff(order_date, date_before) AS days_since_previous",
        "line_count",
        "order_sales",
        "order_profit",
        "sales_before + coalesce(order_sales, 0) AS running_sales",
    )


def critical_customer_orders(lines: DataFrame) -> DataFrame:
    """Return the order history of every customer in the critical risk band."""
    scores = materialize(
        score_customers(lines).select("customer_id", "line_count", "churn_risk_score")
    )
    critical_customers = scores.filter(
        f"churn_risk_score >= {policy.CRITICAL_RISK.min_score}"
    )
    heavy_keys = find_heavy_keys(scores, ["customer_id"], weight="line_count")
    critical_lines = lookup_join(
        lines,
        critical_customers.select("customer_id"),
        "customer_id",
        LINE_SALT_EXPRS,
        heavy_keys,
    )
    return order_history(customer_orders(critical_lines))
