"""Fast estimates from sketches and samples, each with a known error."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import (
    array_literal,
    customer_uniform_hash,
    alias_columns,
)
from lapsewise.functions.dates import month_start
from lapsewise.operators.customers import customer_orders, latest_date_subquery
from lapsewise.operators.ranking import VALUE_PERCENTILES, with_priority_score
from lapsewise.operators.risk import score_customers
from lapsewise.operators.skew import find_heavy_keys, lookup_join
from lapsewise.sources.storage import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
TRAILING_WINDOW_MONTHS = (1, 3, 12)

# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
ORDER_VALUE_QUANTILES = {
    "p25_value": 0.25,
    "p50_value": 0.5,
    "p90_value": 0.9,
    "p99_value": 0.99,
}

# A double has 15 significant digits, and amounts need four of them for decimal places.
EXACT_DOUBLE_LIMIT = 10**11

# A grid of 2^10 - 1 quantiles adds at most 0.0005 to the sketch's error and takes ten binary search steps.
GRID_BITS = 10

PREVIEW_METRICS = {
    "churn_rate_pct": "100 * churn_flag",
    "avg_churn_risk_score": "churn_risk_score",
    "avg_days_since_last_order": "days_since_last_order",
}


def build_activity_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active customers per month and region. Sketches merge without double counting."""
    sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS)
    return lines.groupBy(month_start("order_date").alias("order_month"), "region").agg(
        sketch.alias("sketch")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers for each month and its trailing quarter and year, per region and overall."""
    first_month = sketches.agg(F.min("order_month")).scalar()
    last_month = sketches.agg(F.max("order_month")).scalar()
    scoped_sketches = sketches.selectExpr(
        "*", "explode(array(false, true)) AS all_regions"
    ).selectExpr(
        "all_regions",
        "if(all_regions, NULL, region) AS region",
        "order_month",
        "sketch",
    )
    trailing_sketches = (
        scoped_sketches.selectExpr(
            "*",
            f"explode(sequence(0, {max(TRAILING_WINDOW_MONTHS) - 1})) AS months_old",
        )
        .withColumn("order_month", F.add_months("order_month", "months_old"))
        .filter(F.col("order_month") <= last_month)
    )
    month_spine = (
        scoped_sketches.select("all_regions", "region")
        .distinct()
        .withColumn(
            "months", F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
        )
        .selectExpr("all_regions", "region", "explode(months) AS order_month")
    )
    estimate_exprs = {
        f"customers_{window_months}m": f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE months_old < {window_months}))"
        for window_months in TRAILING_WINDOW_MONTHS
    }
    gap_filled = trailing_sketches.unionByName(month_spine, allowMissingColumns=True)
    return gap_filled.groupBy("order_month", "all_regions", "region").agg(
        *alias_columns(**estimate_exprs)
    )


def estimate_priority_score(risk: DataFrame) -> DataFrame:
    """Estimate the priority score from approximate percentiles, avoiding a sort, join or shuffle of customers.

    Each percentile rank is within 0.002 of the exact one, identical for tied values, and non-decreasing in the value.
    """
    customers = materialize(
        risk.select("customer_id", "churn_risk_score", *VALUE_PERCENTILES.values())
    )
    grid_size = 2**GRID_BITS - 1
    probabilities = array_literal(
        ((i + 0.5) / grid_size for i in range(grid_size)), "double"
    )
    grids = customers.agg(
        *(
            F.percentile_approx(
                F.col(column).cast("double"), probabilities, QUANTILE_ACCURACY
            )
            for column in VALUE_PERCENTILES.values()
        )
    ).first()

    def estimate_percentile_rank(column: str, quantiles: list[float] | None) -> Column:
        value = F.col(column).cast("double")
        grid = array_literal(quantiles or (), "double")
        count_below = _binary_search_grid(grid, lambda point: point < value)
        count_at_or_below = _binary_search_grid(grid, lambda point: point <= value)
        return F.when(
            value.isNotNull(), (count_below + count_at_or_below) / (2 * grid_size)
        )

    percentiles = {
        name: estimate_percentile_rank(column, grid)
        for (name, column), grid in zip(VALUE_PERCENTILES.items(), grids)
    }
    return with_priority_score(customers.withColumns(percentiles))


def _binary_search_grid(grid: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading grid points that satisfy ``predicate``, using binary search."""
    strides = array_literal((2**bit for bit in reversed(range(GRID_BITS))), "int")

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            predicate(F.get(grid, count + stride - 1)), count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def estimate_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate order value quantiles by order year and the customer's current risk band."""
    bands = materialize(
        score_customers(lines).select("customer_id", "line_count", "churn_risk_band")
    )
    heavy_keys = find_heavy_keys(bands, ["customer_id"], weight="line_count")
    orders = customer_orders(lines).filter("order_sales IS NOT NULL")
    orders_with_band = lookup_join(
        orders, bands.drop("line_count"), "customer_id", ["order_id"], heavy_keys
    )
    orders_with_year = orders_with_band.withColumn("order_year", F.year("order_date"))
    return aggregate_order_value_quantiles(
        orders_with_year, ["churn_risk_band", "order_year"]
    )


def aggregate_order_value_quantiles(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the order count and approximate quantiles per group. Each quantile is an actual order value.

    The sketch uses doubles. If a quantile is too large for a double to preserve four decimal places, a second
    pass looks up the exact value of the nearest order.
    """
    approx_quantiles = F.percentile_approx(
        "order_sales", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    group_stats = materialize(
        orders.groupBy(*keys).agg(
            *alias_columns(order_count="count(*)", quantiles=approx_quantiles)
        )
    )
    quantile_indices = {name: i for i, name in enumerate(ORDER_VALUE_QUANTILES)}
    if group_stats.filter(
        f"exists(quantiles, value -> abs(value) >= {EXACT_DOUBLE_LIMIT})"
    ).isEmpty():
        return group_stats.select(
            *keys,
            "order_count",
            *alias_columns(
                **{name: f"quantiles[{i}]" for name, i in quantile_indices.items()}
            ),
        )
    nearest_value_exprs = {
        name: f"min_by(order_sales, abs(order_sales - quantiles[{i}]))"
        for name, i in quantile_indices.items()
    }
    return (
        orders.join(group_stats, keys)
        .groupBy(*keys, "order_count")
        .agg(*alias_columns(**nearest_value_exprs))
    )


def estimate_kpis_from_sample(
    lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate three KPIs and their standard errors from a random sample of customers.

    Whole customers are sampled before any shuffle by hashing the id and seed, so the sample is deterministic.
    """
    in_sample = customer_uniform_hash("preview", seed) < fraction
    sample = score_customers(lines.filter(in_sample), as_of=latest_date_subquery(lines))
    metric_structs = (
        f"struct('{metric}' AS metric, count(*) AS sample_customers, avg({expr}) AS estimate, "
        f"try_divide(stddev_samp({expr}), sqrt(count(*))) AS standard_error)"
        for metric, expr in PREVIEW_METRICS.items()
    )
    return sample.agg(
        *alias_columns(metrics=f"array({', '.join(metric_structs)})")
    ).selectExpr("inline(metrics)")
