"""One row per customer: lifetime value, recent activity, buying cadence and trend."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions import rules
from lapsewise.functions.amounts import (
    AMOUNT_PART_COLUMNS,
    AMOUNT_COLUMNS,
    amount_from_parts_sql,
    amount_sum_sql,
    with_amount_parts,
)
from lapsewise.functions.columns import (
    ColumnSteps,
    built_once,
    alias_columns,
    descending_sort_key,
    apply_column_steps,
)
from lapsewise.functions.rounding import (
    EXACT_MONEY_TYPE,
    percent,
    divide_rounded,
    round_to_cents,
)

AsOf = date | Column | None

PROFILE_COLUMNS = ("customer_name", "segment", "region", "state", "city")
PROFILE_TIE_BREAK = ("segment", "region", "state", "city", "customer_name")
LIFETIME_COLUMNS = (
    "customer_id",
    "customer_name",
    "first_order_date",
    "last_order_date",
    "total_orders",
    "active_order_days",
    "lifetime_sales",
    "lifetime_profit",
    "avg_line_sales",
    "avg_order_value",
    "profit_margin_pct",
)
BASE_COLUMNS = (
    "customer_id",
    "customer_name",
    "analysis_date",
    "first_order_date",
    "last_order_date",
    "customer_lifespan_days",
    "days_since_last_order",
    "total_orders",
    "active_order_days",
    "lifetime_sales",
    "lifetime_profit",
    "avg_line_sales",
    "avg_order_value",
    "profit_margin_pct",
    "avg_days_between_orders",
    "expected_reorder_days",
    "inactivity_ratio",
    "customer_segment",
)
ACTIVITY_COLUMNS = (
    "customer_id",
    "customer_name",
    "orders_last_90_days",
    "orders_previous_90_days",
    "sales_last_90_days",
    "sales_previous_90_days",
    "profit_last_90_days",
    "profit_previous_90_days",
    "orders_last_12_months",
    "sales_last_12_months",
)
CHANGE_COLUMNS = ("order_change_pct", "sales_change_pct", "profit_change_pct")
TREND_COLUMNS = (*ACTIVITY_COLUMNS, *CHANGE_COLUMNS, "behavior_trend")

# The columns of ``aggregate_customer_totals`` that depend on the analysis date.
PERIOD_COUNTS = tuple(
    f"{unit}_{period.name}" for period in policy.PERIODS for unit in ("lines", "orders")
)
PERIOD_SUMS = tuple(
    f"{amount}_{period.name}" for period in policy.PERIODS for amount in AMOUNT_COLUMNS
)

# Maps each partial aggregate column to its merge function, which can be applied over any number of stages.
_PARTIAL_AGGREGATES = {
    **dict.fromkeys(("lines", "priced_lines", *AMOUNT_PART_COLUMNS), "sum"),
    "least_order_id": "min",
    "greatest_order_id": "max",
}


def analysis_date(lines: DataFrame) -> DataFrame:
    """Return the latest order date, used as the reference date for recency so that results are reproducible."""
    return lines.agg(*alias_columns(analysis_date="max(order_date)"))


def latest_date_subquery(lines: DataFrame) -> Column:
    """Return :func:`analysis_date` as a scalar subquery, usable in any expression."""
    return analysis_date(lines).scalar()


def get_date_range(lines: DataFrame) -> tuple[date, date] | None:
    """Return the first and last order dates, or ``None`` if there are no lines."""
    first_date, last_date = lines.agg(F.min("order_date"), F.max("order_date")).first()
    return (first_date, last_date) if first_date else None


def get_latest_profiles(lines: DataFrame) -> DataFrame:
    """Return the name, segment and location from each customer's latest order line.

    The latest line has the greatest date, then the greatest order id. Remaining ties are broken by the
    profile columns in ascending order, nulls last, so the result never depends on row order.
    """
    return _aggregate_profiles(lines)


def _aggregate_profiles(lines: DataFrame, **extra_aggregates: str) -> DataFrame:
    order_id_desc = descending_sort_key(
        F.col("order_id"), lines.schema["order_id"].dataType
    )
    tie_breakers = (f"isnull({name}), {name}" for name in PROFILE_TIE_BREAK)
    latest = (
        lines.withColumn("newest_order", order_id_desc)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                line=f"min(struct(-unix_date(order_date), newest_order, {', '.join(tie_breakers)}))",
                **extra_aggregates,
            )
        )
    )
    return latest.selectExpr(
        "customer_id", *(f"line.{name}" for name in PROFILE_COLUMNS), *extra_aggregates
    )


def customer_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per customer and order, with exact sums and the earliest line's date."""
    return (
        with_amount_parts(lines)
        .groupBy("customer_id", "order_id")
        .agg(
            *alias_columns(
                order_date="min(order_date)",
                line_count="count(*)",
                order_sales=f"CAST({amount_sum_sql('sales')} AS {EXACT_MONEY_TYPE})",
                order_profit=f"CAST({amount_sum_sql('profit')} AS {EXACT_MONEY_TYPE})",
            )
        )
    )


def aggregate_customer_totals(
    lines: DataFrame, as_of: AsOf = None, counts_needed: bool = False
) -> DataFrame:
    """Compute the exact, unrounded counts and sums per customer from which all other measures are derived.

    With ``as_of``, later lines are ignored and recency is measured from that date.

    Every aggregate combines on the map side, so even a skewed customer with a third of all lines reaches the
    last shuffle as one row per task. The aggregated DataFrames are unique on the join key and partitioned by
    it, so the joins add no shuffle, and Spark prunes any whose columns are not selected, including its scan.

    ``counts_needed`` affects only the query plan. Set it if a distinct order count will be read, so that the
    sums share the same scan. Otherwise the sums are aggregated separately, which takes a single shuffle.
    """
    if as_of is None:
        reference_date = latest_date_subquery(lines)
    else:
        reference_date = F.lit(as_of)
        lines = lines.filter(F.col("order_date") <= reference_date)
    agg_exprs = _build_aggregate_exprs()
    partials = _to_partial_aggregates(lines).withColumn(
        "age", F.datediff(reference_date, "order_date")
    )
    orders_by_customer = (
        partials.groupBy("customer_id", "order_id")
        .agg(*agg_exprs.per_order)
        .groupBy("customer_id")
    )
    if counts_needed:
        aggregated_dfs = [
            orders_by_customer.agg(*agg_exprs.sums_of_orders, *agg_exprs.order_counts)
        ]
    else:
        aggregated_dfs = [
            partials.groupBy("customer_id").agg(*agg_exprs.sums),
            orders_by_customer.agg(*agg_exprs.order_counts),
        ]
    # The profile aggregation already sorts each task's lines by customer, and the date range bounds the set size.
    aggregated_dfs.append(
        _aggregate_profiles(
            lines, active_order_days="bigint(size(collect_set(order_date)))"
        )
    )
    return reduce(
        lambda left, right: left.join(right, "customer_id", "left"), aggregated_dfs
    )


def aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per customer and day, as input for :func:`compute_score_inputs_from_days`."""
    return (
        _to_partial_aggregates(lines)
        .groupBy("customer_id", "order_date")
        .agg(*_build_aggregate_exprs().tallies)
    )


def compute_score_inputs_from_days(daily_totals: DataFrame) -> DataFrame:
    """Compute the risk score inputs and ``lifetime_sales`` from stored :func:`aggregate_daily_totals` output."""
    daily_with_age = daily_totals.withColumn(
        "age", F.datediff(latest_date_subquery(daily_totals), "order_date")
    )
    totals = daily_with_age.groupBy("customer_id").agg(*_build_aggregate_exprs().sums)
    return with_score_inputs(totals).withColumn(
        "lifetime_sales", round_to_cents(F.col("lifetime_sales"))
    )


def additive_days(lines: DataFrame) -> DataFrame:
    """Compute additive totals per customer and day that can be updated as whole orders are added or removed.

    An order counts on the day of its earliest line. Non-null amounts are counted as well as summed, because a sum
    must revert to null when its last amount is removed.
    """
    sum_exprs = {
        "lines": "count(*)",
        **{f"{amount}_count": f"count({amount})" for amount in AMOUNT_COLUMNS},
    }
    sum_exprs |= {part: f"sum({part})" for part in AMOUNT_PART_COLUMNS}
    # Produces one row per order and one row per day. The daily rows have a null order_id.
    grouping_sets = [["customer_id", "order_id"], ["customer_id", "day"]]
    lines_with_day = with_amount_parts(lines).withColumn("day", F.col("order_date"))
    subtotals = lines_with_day.groupingSets(
        grouping_sets, "customer_id", "order_id", "day"
    ).agg(*alias_columns(order_date="min(order_date)", **sum_exprs))
    daily_exprs = {
        name: f"sum({name}) FILTER (WHERE order_id IS NULL)" for name in sum_exprs
    }
    return subtotals.groupBy("customer_id", "order_date").agg(
        *alias_columns(orders="count(order_id)", **daily_exprs)
    )


def compute_lifetime_from_days(daily_totals: DataFrame) -> DataFrame:
    """Compute the measures that are independent of the analysis date from :func:`additive_days` output."""
    amount_exprs = {
        f"lifetime_{amount}": f"if(sum({amount}_count) > 0, {amount_sum_sql(amount)}, NULL)"
        for amount in AMOUNT_COLUMNS
    }
    totals = daily_totals.groupBy("customer_id").agg(
        *alias_columns(
            first_order_date="min(order_date)",
            last_order_date="max(order_date)",
            active_order_days="count(*)",
            total_orders="sum(orders)",
            is_one_time="sum(orders) = 1",
            line_count="sum(lines)",
            priced_lines="sum(sales_count)",
            **amount_exprs,
        )
    )
    return apply_column_steps(totals, _cadence_steps(), _value_steps())


def _to_partial_aggregates(lines: DataFrame) -> DataFrame:
    """Convert each line to a partial aggregate, so the same expressions work on lines and on daily totals."""
    return with_amount_parts(lines).selectExpr(
        "*",
        "1 AS lines",
        "int(sales IS NOT NULL) AS priced_lines",
        "order_id AS least_order_id",
        "order_id AS greatest_order_id",
    )


class _AggregateExprs(NamedTuple):
    """Aggregate expressions for the two ways of computing customer totals.

    ``sums`` applies directly to partial aggregates, which ``tallies`` can merge beforehand.
    ``sums_of_orders`` and ``order_counts`` apply to the order-level rows produced by ``per_order``.
    """

    tallies: list[Column]
    sums: list[Column]
    per_order: list[Column]
    sums_of_orders: list[Column]
    order_counts: list[Column]


@built_once
def _build_aggregate_exprs() -> _AggregateExprs:
    agg_specs = {
        name: (agg_func, name) for name, agg_func in _PARTIAL_AGGREGATES.items()
    }
    agg_specs |= {
        "first_day": ("min", "order_date"),
        "last_day": ("max", "order_date"),
        "least_age": ("min", "age"),
    }
    order_counts = {"total_orders": "count(*)"}
    for period, min_age, max_age in policy.PERIODS:
        in_period = f"age >= {min_age} AND age <= {max_age}"
        agg_specs[f"lines_{period}"] = ("sum", f"if({in_period}, lines, 0)")
        agg_specs |= {
            f"{part}_{period}": ("sum", f"if({in_period}, {part}, NULL)")
            for part in AMOUNT_PART_COLUMNS
        }
        order_counts[f"orders_{period}"] = f"count_if(lines_{period} > 0)"
    first_stage = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in agg_specs.items()
    }
    second_stage = {
        name: f"{agg_func}({name})" for name, (agg_func, _) in agg_specs.items()
    }
    return _AggregateExprs(
        tallies=alias_columns(
            **{name: first_stage[name] for name in _PARTIAL_AGGREGATES}
        ),
        sums=_build_customer_sum_exprs(first_stage),
        per_order=alias_columns(**first_stage),
        sums_of_orders=_build_customer_sum_exprs(
            second_stage, is_one_time="count(*) = 1"
        ),
        order_counts=alias_columns(**order_counts),
    )


def _build_customer_sum_exprs(
    agg_sql: Mapping[str, str], is_one_time: str | None = None
) -> list[Column]:
    """Build the customer-level date and sum expressions from the aggregate SQL for each column."""
    exprs = {
        "analysis_date": f"date_add({agg_sql['last_day']}, {agg_sql['least_age']})",
        "first_order_date": agg_sql["first_day"],
        "last_order_date": agg_sql["last_day"],
        "is_one_time": is_one_time
        or f"{agg_sql['least_order_id']} = {agg_sql['greatest_order_id']}",
        "line_count": agg_sql["lines"],
        "priced_lines": agg_sql["priced_lines"],
        **{
            f"lifetime_{amount}": amount_from_parts_sql(amount, agg_sql.get)
            for amount in AMOUNT_COLUMNS
        },
    }
    for period, _, _ in policy.PERIODS:
        period_parts = {
            part: agg_sql[f"{part}_{period}"] for part in AMOUNT_PART_COLUMNS
        }
        exprs[f"lines_{period}"] = agg_sql[f"lines_{period}"]
        exprs |= {
            f"{amount}_{period}": amount_from_parts_sql(amount, period_parts.get)
            for amount in AMOUNT_COLUMNS
        }
    return alias_columns(**exprs)


def with_measures(totals: DataFrame) -> DataFrame:
    """Derive the rounded reporting measures from :func:`aggregate_customer_totals` output."""
    return apply_column_steps(
        totals, _cadence_steps(), _value_steps(), _recency_steps(), _change_steps()
    )


def with_score_inputs(totals: DataFrame) -> DataFrame:
    """Add only the measures used by the risk score, none of which needs a distinct order count."""
    return apply_column_steps(totals, _cadence_steps(), _recency_steps())


def with_date_dependent_measures(customers: DataFrame) -> DataFrame:
    """Add only the measures that depend on the analysis date. The input must already have the others."""
    return apply_column_steps(customers, _recency_steps(), _change_steps())


def rounded_period_sum(amount: str, period: policy.Period) -> dict[str, Column]:
    """Round a period's sum to cents. A null sum becomes 0 unless the period covers the customer's whole history."""
    name = f"{amount}_{period.name}"
    return {
        name: round_to_cents(
            F.expr(f"if(lines_{period.name} = line_count, {name}, coalesce({name}, 0))")
        )
    }


@built_once
def _cadence_steps() -> ColumnSteps:
    lifespan = F.datediff("last_order_date", "first_order_date")
    avg_gap = rules.gap_or_default(rules.mean_gap_days(lifespan, F.col("line_count")))
    reorder_days = rules.expected_reorder_days(
        F.col("is_one_time"), F.col("avg_days_between_orders")
    )
    return [
        {"customer_lifespan_days": lifespan, "avg_days_between_orders": avg_gap},
        {"expected_reorder_days": reorder_days},
    ]


@built_once
def _value_steps() -> ColumnSteps:
    sales = F.col("lifetime_sales")
    profit = F.col("lifetime_profit")
    orders = F.col("total_orders")
    derived_measures = {
        "avg_line_sales": divide_rounded(sales, F.col("priced_lines")),
        "avg_order_value": divide_rounded(sales, orders),
        "profit_margin_pct": percent(profit, sales),
        "customer_segment": rules.frequency_segment(orders),
    }
    return [
        derived_measures,
        {
            "lifetime_sales": round_to_cents(sales),
            "lifetime_profit": round_to_cents(profit),
        },
    ]


@built_once
def _recency_steps() -> ColumnSteps:
    became_inactive = F.expr("lines_last_90_days = 0 AND lines_previous_90_days > 0")
    trend = rules.behavior_trend(
        became_inactive, F.col("sales_last_90_days"), F.col("sales_previous_90_days")
    )
    ratio = rules.inactivity_ratio(
        F.col("days_since_last_order"), F.col("expected_reorder_days")
    )
    return [
        {
            "days_since_last_order": F.datediff("analysis_date", "last_order_date"),
            **rounded_period_sum("sales", policy.LAST_PERIOD),
            **rounded_period_sum("sales", policy.PREVIOUS_PERIOD),
            **rounded_period_sum("profit", policy.LAST_PERIOD),
        },
        {"behavior_trend": trend},
        {"inactivity_ratio": ratio},
    ]


@built_once
def _change_steps() -> ColumnSteps:
    changes = (
        rules.change_pct(
            F.col(f"{measure}_last_90_days"), F.col(f"{measure}_previous_90_days")
        )
        for measure in ("orders", "sales", "profit")
    )
    return [
        rounded_period_sum("profit", policy.PREVIOUS_PERIOD)
        | rounded_period_sum("sales", policy.LAST_YEAR),
        dict(zip(CHANGE_COLUMNS, changes)),
    ]


def build_customer_features(
    lines: DataFrame, as_of: AsOf = None, counts_needed: bool = False
) -> DataFrame:
    """Build one wide row of all measures per customer. Unselected columns are pruned and never computed."""
    return with_measures(aggregate_customer_totals(lines, as_of, counts_needed))


def compute_customer_lifetime(lines: DataFrame) -> DataFrame:
    """Compute lifetime measures per customer: dates, orders, sales, profit, averages and margin."""
    return build_customer_features(lines, counts_needed=True).selectExpr(
        *LIFETIME_COLUMNS
    )


def customer_base(lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return each customer's lifetime value, cadence, recency and frequency segment."""
    return build_customer_features(lines, as_of, counts_needed=True).selectExpr(
        *BASE_COLUMNS
    )


def period_activity(lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return orders, sales and profit for the last and previous 90 days, plus 12-month orders and sales."""
    return build_customer_features(lines, as_of, counts_needed=True).selectExpr(
        *ACTIVITY_COLUMNS
    )


def behavior_trend(lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return period activity with period-over-period percent changes and a trend label."""
    return build_customer_features(lines, as_of, counts_needed=True).selectExpr(
        *TREND_COLUMNS
    )
