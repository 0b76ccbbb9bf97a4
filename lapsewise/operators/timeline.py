"""Score customers as of many dates in one pass over their history.

A timeline has one row per customer and order date, plus a *probe* row for each as-of date on which the
customer is to be scored. Window functions aggregate the order history at each probe, so the cost grows with
order days plus probes rather than with their product. Daily aggregation also limits skew: even an account
with a third of all order lines has only one row per day.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions.amounts import (
    AMOUNT_PART_COLUMNS,
    AMOUNT_COLUMNS,
    amount_from_parts_sql,
    amount_sum_sql,
    with_amount_parts,
)
from lapsewise.functions.columns import array_literal, alias_columns
from lapsewise.functions.rounding import MONEY_TYPE
from lapsewise.operators.customers import with_score_inputs
from lapsewise.operators.risk import with_risk
from lapsewise.session import get_shuffle_partitions

_CUSTOMER_DAY_SPEC = "PARTITION BY customer_id ORDER BY day"
CUMULATIVE_WINDOW = (
    f"OVER ({_CUSTOMER_DAY_SPEC} RANGE BETWEEN UNBOUNDED PRECEDING AND 0 PRECEDING)"
)


def lookback_window(min_days_ago: int, max_days_ago: int) -> str:
    """Return the window clause covering ``min_days_ago`` to ``max_days_ago`` days before a row, inclusive."""
    return f"OVER ({_CUSTOMER_DAY_SPEC} RANGE BETWEEN {max_days_ago} PRECEDING AND {min_days_ago} PRECEDING)"


def period_total(period: policy.Period, value: str) -> str:
    """Return SQL that sums an integer ``value`` over a period, as the difference of two running sums.

    Spark updates a running sum incrementally, but recomputes a sliding frame for every row.
    """
    sum_through_end, sum_before_start = (
        f"coalesce(sum({value}) OVER ({_CUSTOMER_DAY_SPEC} RANGE BETWEEN UNBOUNDED PRECEDING AND {days_ago} PRECEDING), 0)"
        for days_ago in (period.youngest, period.oldest + 1)
    )
    return f"{sum_through_end} - {sum_before_start}"


def lookahead_window(days: int) -> str:
    """Return the window clause covering the ``days`` days after a timeline row."""
    return f"OVER ({_CUSTOMER_DAY_SPEC} RANGE BETWEEN 1 FOLLOWING AND {days} FOLLOWING)"


def aggregate_customer_days(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and order date. ``new_orders`` counts each order on its first day only."""
    daily_totals = (
        with_amount_parts(lines)
        .groupBy("customer_id", "order_date")
        .agg(
            *alias_columns(
                lines="count(*)",
                sales=amount_sum_sql("sales"),
                **{part: f"sum({part})" for part in AMOUNT_PART_COLUMNS},
                least_order_id="min(order_id)",
                greatest_order_id="max(order_id)",
                segment="min(segment)",
            )
        )
    )
    orders = lines.groupBy("customer_id", "order_id").agg(
        *alias_columns(order_date="min(order_date)")
    )
    new_order_counts = orders.groupBy("customer_id", "order_date").agg(
        *alias_columns(new_orders="count(*)")
    )
    return daily_totals.join(new_order_counts, ["customer_id", "order_date"], "left")


def build_timeline_with_probes(lines: DataFrame, probes: DataFrame) -> DataFrame:
    """Build a timeline with the given ``probes``, which have ``customer_id``, ``analysis_date`` and any extra columns."""
    daily_totals = aggregate_customer_days(lines).selectExpr(
        "*", "order_date AS analysis_date"
    )
    timeline = daily_totals.unionByName(probes, allowMissingColumns=True)
    return timeline.selectExpr("*", "unix_date(analysis_date) AS day")


def build_timeline_for_dates(lines: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build a timeline with a probe on each of ``dates`` for every customer who had ordered by that date.

    Probes are exploded from each customer's first row after the repartition, so they are never shuffled.
    """
    daily_totals = aggregate_customer_days(lines).repartition(
        get_shuffle_partitions(lines.sparkSession), "customer_id"
    )
    is_first = F.expr(
        "row_number() OVER (PARTITION BY customer_id ORDER BY order_date) = 1"
    )
    order_date_array = F.array("order_date")
    analysis_dates = F.when(
        F.col("is_first"), F.concat(order_date_array, array_literal(dates, "date"))
    ).otherwise(order_date_array)
    exploded = daily_totals.withColumn("is_first", is_first).select(
        "*", F.posexplode(analysis_dates).alias("place", "analysis_date")
    )
    return exploded.filter("analysis_date >= order_date").selectExpr(
        "customer_id",
        *(
            f"if(place = 0, {name}, NULL) AS {name}"
            for name in daily_totals.columns[1:]
        ),
        "analysis_date",
        "unix_date(analysis_date) AS day",
    )


def score_probes(timeline: DataFrame, **extra_window_exprs: str) -> DataFrame:
    """Compute the risk columns for each probe from the order lines dated on or before it.

    A probe before the customer's first order line has a null ``line_count``, and its labels are not meaningful.
    ``extra_window_exprs`` add columns, or override the default aggregates of the same name.
    """
    window_exprs = {
        "first_order_date": f"min(order_date) {CUMULATIVE_WINDOW}",
        "last_order_date": f"max(order_date) {CUMULATIVE_WINDOW}",
        "is_one_time": f"min(least_order_id) {CUMULATIVE_WINDOW} = max(greatest_order_id) {CUMULATIVE_WINDOW}",
        "line_count": f"sum(lines) {CUMULATIVE_WINDOW}",
        "total_orders": f"sum(new_orders) {CUMULATIVE_WINDOW}",
        "lifetime_sales": f"CAST({amount_sum_sql('sales', CUMULATIVE_WINDOW)} AS {MONEY_TYPE})",
    }
    for period in (policy.LAST_PERIOD, policy.PREVIOUS_PERIOD):
        sum_over_period = partial(period_total, period)
        window_exprs[f"lines_{period.name}"] = sum_over_period("lines")
        window_exprs |= {
            f"{amount}_{period.name}": amount_from_parts_sql(amount, sum_over_period)
            for amount in AMOUNT_COLUMNS
        }
    probes = timeline.select(
        "*", *alias_columns(**window_exprs | extra_window_exprs)
    ).filter("order_date IS NULL")
    return with_risk(with_score_inputs(probes))
