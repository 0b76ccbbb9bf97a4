"""The nine reporting views as persistent Spark SQL catalog views that reflect the current order table.

The catalog stores views as SQL text, so the rules are reimplemented in SQL here, using the thresholds and labels in
:mod:`lapsewise.policy`. The query plan mirrors :func:`lapsewise.operators.customers.aggregate_customer_totals`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lapsewise import policy, publishing
from lapsewise.functions.amounts import (
    AMOUNT_PART_COLUMNS,
    AMOUNT_COLUMNS,
    amount_from_parts_sql,
    amount_sum_sql,
)
from lapsewise.functions.rounding import EXACT_MONEY_TYPE, MONEY_TYPE
from lapsewise.operators import cohorts, customers, risk, summaries
from lapsewise.schemas import LINE_COLUMNS, require_columns
from lapsewise.sources.relations import read_relation
from lapsewise.sources.storage import create_small_df

# The column summed as each view's control total, a quick check that two readers see the same data.
CONTROL_COLUMNS = {
    publishing.BASE_VIEW: "lifetime_sales",
    publishing.ACTIVITY_VIEW: "sales_last_90_days",
    publishing.TREND_VIEW: "sales_change_pct",
    publishing.RISK_VIEW: "churn_risk_score",
    publishing.KPI_VIEW: "revenue_at_high_risk",
    publishing.RETENTION_VIEW: "retention_rate_pct",
    publishing.DETAIL_VIEW: "days_since_last_order",
    publishing.SEGMENT_VIEW: "lifetime_profit",
    publishing.MONTHLY_VIEW: "total_sales",
}

# The view property that stores the fully qualified name of the order table.
_ORDER_TABLE = "lapsewise.order_table"

_IS_HIGH_RISK = f"churn_risk_score >= {policy.HIGH_RISK.min_score}"


def install_views(spark: SparkSession, table: str, database: str) -> list[str]:
    """Create or replace the nine views over the catalog table ``table`` in ``database``, and return their names."""
    orders = read_relation(spark, table)
    require_columns(orders, LINE_COLUMNS, f"Table {table}")
    lines_sql = _order_lines_sql(table)
    scored_sql = _scored_customers_sql(
        lines_sql, text_ids=orders.select("order_id").dtypes[0][1] == "string"
    )
    view_queries = {
        publishing.BASE_VIEW: _select_sql(customers.BASE_COLUMNS, scored_sql),
        publishing.ACTIVITY_VIEW: _select_sql(customers.ACTIVITY_COLUMNS, scored_sql),
        publishing.TREND_VIEW: _select_sql(customers.TREND_COLUMNS, scored_sql),
        publishing.RISK_VIEW: _select_sql(risk.INDICATOR_COLUMNS, scored_sql),
        publishing.KPI_VIEW: _kpi_summary_sql(
            _quote_identifier(database, publishing.RISK_VIEW)
        ),
        publishing.RETENTION_VIEW: _monthly_retention_sql(lines_sql),
        publishing.DETAIL_VIEW: _select_sql(risk.DETAIL_COLUMNS, scored_sql),
        publishing.SEGMENT_VIEW: _segment_summary_sql(
            _quote_identifier(database, publishing.RISK_VIEW)
        ),
        publishing.MONTHLY_VIEW: _monthly_kpis_sql(lines_sql),
    }
    properties = f"{_ORDER_TABLE!r} = {_resolve_table_name(spark, table)!r}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, query in view_queries.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database, name)} TBLPROPERTIES ({properties}) AS {query}"
        )
    return list(view_queries)


def compute_control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return each view's row count and control total. Works from any session, given only the database name."""
    queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count, "
        f"CAST(coalesce(sum({column}), 0) AS {MONEY_TYPE}) AS control_total FROM {_quote_identifier(database, name)}"
        for name, column in CONTROL_COLUMNS.items()
    )
    with _cache_customer_totals(spark, database):
        totals_df = spark.sql(" UNION ALL ".join(queries))
        return create_small_df(spark, totals_df.collect(), totals_df.schema)


@contextmanager
def _cache_customer_totals(spark: SparkSession, database: str) -> Iterator[None]:
    """Cache the customer totals so that Spark reuses them in the plans of the seven views that depend on them.

    The totals are persisted to executor disk and unpersisted on exit, so the views do not go stale. If the order
    table property is missing, nothing is cached and each view is computed independently.
    """
    properties = dict(
        spark.sql(
            f"SHOW TBLPROPERTIES {_quote_identifier(database, publishing.BASE_VIEW)}"
        ).collect()
    )
    if _ORDER_TABLE not in properties:
        yield
        return
    totals_df = spark.sql(
        _customer_totals_sql(_order_lines_sql(properties[_ORDER_TABLE]))
    ).persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly; otherwise each view would launch its own job to populate it.
        totals_df.count()
        yield
    finally:
        totals_df.unpersist()


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _resolve_table_name(spark: SparkSession, table: str) -> str:
    """Return the fully qualified table name. Format-and-path references are already session-independent."""
    if not spark.catalog.tableExists(table):
        return table
    metadata = spark.catalog.getTable(table)
    return _quote_identifier(
        *filter(None, [metadata.catalog, *metadata.namespace, metadata.name])
    )


def _order_lines_sql(table: str) -> str:
    return f"""(
        SELECT customer_id, customer_name, order_id, date(order_date) AS order_date, segment, region, state, city,
            CAST(sales AS decimal(18,4)) AS sales, CAST(profit AS decimal(18,4)) AS profit
        FROM {table})"""


def _select_sql(columns: Sequence[str], subquery: str) -> str:
    return f"SELECT {', '.join(columns)} FROM ({subquery})"


def _quotient_sql(dividend: str, divisor: str, percent: bool = False) -> str:
    """Build SQL for a division that avoids double rounding; see :func:`lapsewise.functions.rounding.divide_rounded`."""
    shifted = f"try_divide(CAST({dividend} AS {EXACT_MONEY_TYPE}), ({divisor}) * {100 if percent else 10_000}BD)"
    return f"CAST({shifted} * 10000 AS {MONEY_TYPE})"


def _amount_parts_sql(amount: str) -> str:
    """Split an amount as in :mod:`lapsewise.functions.amounts`. Two longs take half the space of a decimal sum."""
    scaled_amount = f"bigint({amount} * 10000)"
    return f"{scaled_amount} div 10000000 AS {amount}_thousands, {scaled_amount} % 10000000 AS {amount}_rest"


def _threshold_label_sql(value: str, buckets: Sequence[tuple]) -> str:
    """Build a CASE expression that maps ``value`` to a label, given ascending ``(threshold, label)`` buckets."""
    (_, default_label), *upper_buckets = buckets
    cases = " ".join(
        f"WHEN {value} >= {threshold} THEN {label!r}"
        for threshold, label in reversed(upper_buckets)
    )
    return f"CASE {cases} ELSE {default_label!r} END"


def _customer_totals_sql(lines_sql: str) -> str:
    """Build SQL for customer totals. Lines are pre-aggregated by order and by day; amounts sum the daily rows."""
    flags, measures = [], []
    for name, min_age, max_age in policy.PERIODS:
        in_period = f"age BETWEEN {min_age} AND {max_age}"
        flags.append(f"bool_or({in_period}) AS {name}")
        measures.append(f"count(order_id) FILTER (WHERE {name}) AS orders_{name}")
        sums = {
            part: f"sum(if({in_period}, {part}, 0)) FILTER (WHERE is_day)"
            for part in AMOUNT_PART_COLUMNS
        }
        measures += [
            f"CAST({amount_from_parts_sql(amount, sums.get)} AS {MONEY_TYPE}) AS {amount}_{name}"
            for amount in AMOUNT_COLUMNS
        ]
    measures += [
        f"{amount_sum_sql(amount, 'FILTER (WHERE is_day)')} AS exact_{amount}"
        for amount in AMOUNT_COLUMNS
    ]
    return f"""
        SELECT
            customer_id, date_add(max(order_date), min(age)) AS analysis_date,
            min(order_date) AS first_order_date, max(order_date) AS last_order_date,
            max(age) - min(age) AS customer_lifespan_days, min(age) AS days_since_last_order,
            count(order_id) AS total_orders, count(order_date) AS active_order_days,
            sum(lines) FILTER (WHERE is_day) AS lines, sum(priced_lines) FILTER (WHERE is_day) AS priced_lines,
            {", ".join(measures)}
        FROM (
            SELECT
                customer_id, order_id, order_date, age, grouping(order_id) = 1 AS is_day, count(*) AS lines,
                count(sales) AS priced_lines, {", ".join(f"sum({part}) AS {part}" for part in AMOUNT_PART_COLUMNS)},
                {", ".join(flags)}
            FROM (
                SELECT
                    *, {", ".join(map(_amount_parts_sql, AMOUNT_COLUMNS))},
                    datediff((SELECT max(order_date) FROM {lines_sql}), order_date) AS age
                FROM {lines_sql})
            GROUP BY GROUPING SETS ((customer_id, order_id), (customer_id, order_date, age)))
        GROUP BY customer_id"""


def _customer_profiles_sql(lines_sql: str, text_ids: bool) -> str:
    text_id_desc = (
        "concat(translate(hex(order_id), '0123456789ABCDEF', 'FEDCBA9876543210'), '~')"
    )
    newest_first = (
        f"-unix_date(order_date), {text_id_desc if text_ids else '~bigint(order_id)'}"
    )
    tie_breakers = ", ".join(
        f"isnull({name}), {name}" for name in customers.PROFILE_TIE_BREAK
    )
    return f"""
        SELECT customer_id, {", ".join(f"line.{name}" for name in customers.PROFILE_COLUMNS)}
        FROM (SELECT customer_id, min(struct({newest_first}, {tie_breakers})) AS line FROM {lines_sql} GROUP BY customer_id)"""


def _scored_customers_sql(lines_sql: str, text_ids: bool) -> str:
    pct_changes = (
        f"{_quotient_sql(f'{measure}_last_90_days - {measure}_previous_90_days', f'{measure}_previous_90_days', True)}"
        f" AS {name}"
        for measure, name in zip(("orders", *AMOUNT_COLUMNS), customers.CHANGE_COLUMNS)
    )
    gap_days = f"coalesce({_quotient_sql('customer_lifespan_days', 'lines - 1')}, {policy.DEFAULT_GAP_DAYS})"
    trend_points = " ".join(
        f"WHEN {label!r} THEN {points}" for label, points in policy.TREND_POINTS.items()
    )
    inactive_days = "days_since_last_order"
    last_sales = "sales_last_90_days"
    previous_sales = "sales_previous_90_days"
    return f"""
        WITH measures AS (
            SELECT
                *, {", ".join(pct_changes)},
                CAST(exact_sales AS {MONEY_TYPE}) AS lifetime_sales, CAST(exact_profit AS {MONEY_TYPE}) AS lifetime_profit,
                {_quotient_sql("exact_sales", "priced_lines")} AS avg_line_sales,
                {_quotient_sql("exact_sales", "total_orders")} AS avg_order_value,
                {_quotient_sql("exact_profit", "exact_sales", percent=True)} AS profit_margin_pct,
                {_threshold_label_sql("total_orders", policy.FREQUENCY_SEGMENTS)} AS customer_segment,
                {gap_days} AS avg_days_between_orders,
                CASE
                    WHEN total_orders = 1 THEN {policy.DEFAULT_GAP_DAYS}
                    ELSE greatest(int(round({gap_days} * {policy.REORDER_GAP_FACTOR})), {policy.MIN_REORDER_DAYS})
                END AS expected_reorder_days,
                CASE
                    WHEN orders_last_90_days = 0 AND orders_previous_90_days > 0 THEN {policy.RECENTLY_INACTIVE!r}
                    WHEN {previous_sales} > 0 AND {last_sales} * 100 <= {previous_sales} * {policy.SHARP_DECLINE_MAX_PCT}
                        THEN {policy.SHARP_DECLINE!r}
                    WHEN {previous_sales} > 0 AND {last_sales} * 100 <= {previous_sales} * {policy.DECLINING_MAX_PCT}
                        THEN {policy.DECLINING!r}
                    WHEN {previous_sales} > 0 AND {last_sales} * 100 >= {previous_sales} * {policy.GROWING_MIN_PCT}
                        THEN {policy.GROWING!r}
                    WHEN {previous_sales} = 0 AND {last_sales} > 0 THEN {policy.NEW_OR_REACTIVATED!r}
                    ELSE {policy.STABLE!r}
                END AS behavior_trend
            FROM ({_customer_totals_sql(lines_sql)}) LEFT JOIN ({_customer_profiles_sql(lines_sql, text_ids)}) USING (customer_id)),
        ratios AS (SELECT *, {_quotient_sql(inactive_days, "expected_reorder_days")} AS inactivity_ratio FROM measures),
        scores AS (
            SELECT
                *,
                {_threshold_label_sql(inactive_days, [(status.min_days, status.points) for status in policy.STATUSES])}
                    + {_threshold_label_sql("inactivity_ratio", policy.RATIO_POINTS)}
                    + CASE behavior_trend {trend_points} ELSE 0 END
                    + if(orders_last_90_days = 0, {policy.NO_RECENT_ORDERS_POINTS}, 0)
                    + if(total_orders = 1, {policy.ONE_TIME_POINTS}, 0)
                    + if(profit_last_90_days < 0, {policy.LOSS_POINTS}, 0) AS churn_risk_score
            FROM ratios)
        SELECT
            *,
            {_threshold_label_sql("churn_risk_score", [(band.min_score, band.name) for band in policy.BANDS])} AS churn_risk_band,
            {_threshold_label_sql(inactive_days, [(status.min_days, status.name) for status in policy.STATUSES])} AS inactivity_status,
            if({_IS_HIGH_RISK} OR {inactive_days} > {policy.LAPSE_DAYS}, 1, 0) AS churn_flag,
            if(behavior_trend IN {policy.DECLINING_TRENDS}, 1, 0) AS declining_behavior_flag,
            {_threshold_label_sql("churn_risk_score", [(band.min_score, band.action) for band in policy.BANDS])}
                AS recommended_retention_action
        FROM scores"""


def _kpi_summary_sql(risk_view: str) -> str:
    def status_count_sql(*statuses: policy.Status) -> str:
        return f"count_if(inactivity_status IN ({', '.join(repr(status.name) for status in statuses)}))"

    high_risk_sales = f"sum(if({_IS_HIGH_RISK}, lifetime_sales, 0))"
    return f"""
        SELECT
            count(*) AS total_customers,
            {status_count_sql(policy.ACTIVE)} AS active_customers,
            {status_count_sql(policy.WATCH, policy.AT_RISK)} AS customers_to_watch,
            {status_count_sql(policy.INACTIVE, policy.CHURNED)} AS inactive_or_churned_customers,
            count_if({_IS_HIGH_RISK}) AS high_risk_customers,
            count_if(churn_flag = 1) AS churned_customers,
            {_quotient_sql("count_if(churn_flag = 1)", "count(*)", percent=True)} AS churn_rate_pct,
            sum(lifetime_sales) AS total_lifetime_sales,
            {high_risk_sales} AS revenue_at_high_risk,
            {_quotient_sql(high_risk_sales, "sum(lifetime_sales)", percent=True)} AS revenue_at_high_risk_pct,
            {_averages_sql("days_since_last_order", "churn_risk_score")}
        FROM {risk_view}"""


def _segment_summary_sql(risk_view: str) -> str:
    group_keys = ", ".join(summaries.SEGMENT_KEYS)
    return f"""
        SELECT
            {group_keys}, count(*) AS customer_count,
            sum(lifetime_sales) AS lifetime_sales, sum(lifetime_profit) AS lifetime_profit,
            {_averages_sql("days_since_last_order", "churn_risk_score", "inactivity_ratio")}
        FROM {risk_view}
        GROUP BY {group_keys}"""


def _averages_sql(*columns: str) -> str:
    return ", ".join(
        f"{_quotient_sql(f'sum({name})', f'count({name})')} AS avg_{name}"
        for name in columns
    )


def _monthly_history_sql(lines_sql: str) -> str:
    return f"""(
        SELECT *, first(order_month) OVER along AS cohort_month, lag(order_month) OVER along AS previous_order_month
        FROM (
            SELECT
                customer_id, trunc(order_date, 'month') AS order_month, count(DISTINCT order_id) AS monthly_orders,
                CAST(sum(sales) AS {MONEY_TYPE}) AS monthly_sales, CAST(sum(profit) AS {MONEY_TYPE}) AS monthly_profit
            FROM {lines_sql}
            GROUP BY ALL)
        WINDOW along AS (PARTITION BY customer_id ORDER BY order_month))"""


def _monthly_kpis_sql(lines_sql: str) -> str:
    measures = ", ".join(
        f"{expression} AS {name}" for name, expression in cohorts.MONTHLY_KPIS.items()
    )
    return f"SELECT order_month, {measures} FROM {_monthly_history_sql(lines_sql)} GROUP BY order_month"


def _monthly_retention_sql(lines_sql: str) -> str:
    return f"""
        SELECT
            cohort_month, activity_month, int(months_between(activity_month, cohort_month)) AS cohort_period_month,
            cohort_customers, retained_customers, cohort_customers - retained_customers AS inactive_from_cohort,
            {_quotient_sql("retained_customers", "cohort_customers", percent=True)} AS retention_rate_pct
        FROM (
            SELECT
                cohort_month, order_month AS activity_month, count(*) AS retained_customers,
                first(count(*)) OVER (PARTITION BY cohort_month ORDER BY order_month) AS cohort_customers
            FROM {_monthly_history_sql(lines_sql)}
            GROUP BY cohort_month, order_month)"""
