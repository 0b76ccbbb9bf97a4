"""Feature drift between current customers and the baseline on which the score and models were validated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import alias_columns
from lapsewise.functions.rounding import MONEY_TYPE
from lapsewise.operators.skew import with_preceding_aggregates, with_range_blocks

FEATURES = (
    "days_since_last_order",
    "inactivity_ratio",
    "total_orders",
    "lifetime_sales",
    "profit_margin_pct",
    "sales_last_90_days",
    "churn_risk_score",
)

# PSI bins are the baseline's deciles. Each bin count is smoothed by adding 0.5, so that none is zero.
NUM_BINS = 10


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute drift metrics over each feature's non-null values. Metrics are null if either dataset has none.

    ``largest_gap`` is the Kolmogorov-Smirnov distance, and ``stability_index`` the population stability index (PSI).
    Both are exact. Rows are counted per distinct value, then the counts are accumulated in evenly sized range blocks.
    """
    cast_exprs = [f"CAST({name} AS {MONEY_TYPE}) AS {name}" for name in features]
    combined = baseline.selectExpr("false AS is_current", *cast_exprs).union(
        current.selectExpr("true", *cast_exprs)
    )
    unpivoted = combined.unpivot(
        "is_current", list(features), "feature", "value"
    ).filter("value IS NOT NULL")
    value_counts = unpivoted.groupBy("feature", "value").agg(
        *alias_columns(old="count_if(NOT is_current)", new="count_if(is_current)")
    )
    blocked_counts = with_range_blocks(value_counts, ["feature", "value"])
    cumulative = with_preceding_aggregates(
        blocked_counts,
        ["feature"],
        ["value"],
        old_below=("sum", "old"),
        new_below=("sum", "new"),
    )
    cumulative = cumulative.withColumnsRenamed(
        {"old_below_overall": "baseline_count", "new_below_overall": "current_count"}
    )

    # A value is above the k-th decile if and only if at least k tenths of the baseline are below it.
    bin_expr = (
        f"least(old_below * {NUM_BINS} div nullif(baseline_count, 0), {NUM_BINS - 1})"
    )
    cdf_diff_expr = "abs(try_divide(old_below + old, baseline_count) - try_divide(new_below + new, current_count))"
    group_keys = ("feature", "baseline_count", "current_count")
    bins = cumulative.groupBy(*group_keys, *alias_columns(bin=bin_expr)).agg(
        *alias_columns(old="sum(old)", new="sum(new)", gap=f"max({cdf_diff_expr})")
    )

    psi_expr = f"sum({_psi_term_sql('old', 'new')}) + ({NUM_BINS} - count(*)) * {_psi_term_sql('0', '0')}"
    drift = bins.groupBy(*group_keys).agg(
        *alias_columns(
            largest_gap="max(gap)", stability_index=f"nvl2(max(gap), {psi_expr}, NULL)"
        )
    )
    all_features = baseline.sparkSession.tvf.explode(F.lit(list(features))).toDF(
        "feature"
    )
    return all_features.join(drift, "feature", "left").fillna(
        0, ["baseline_count", "current_count"]
    )


def _psi_term_sql(baseline_bin_count: str, current_bin_count: str) -> str:
    baseline_share = (
        f"(({baseline_bin_count} + 0.5D) / (baseline_count + {NUM_BINS / 2}D))"
    )
    current_share = (
        f"(({current_bin_count} + 0.5D) / (current_count + {NUM_BINS / 2}D))"
    )
    return (
        f"({current_share} - {baseline_share}) * ln({current_share} / {baseline_share})"
    )
