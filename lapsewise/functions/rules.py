"""Churn rules as column functions. Thresholds and labels are defined in :mod:`lapsewise.policy`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions.columns import (
    case_when,
    lookup_threshold_label,
    label_by_threshold,
)
from lapsewise.functions.rounding import divide_days, percent, round_half_even


def mean_gap_days(lifespan_days: Column, purchase_count: Column) -> Column:
    """Return the mean number of days between consecutive purchases, or null for a single purchase.

    The gaps sum to the lifespan, so the mean can be computed without sorting.
    """
    return divide_days(lifespan_days, purchase_count - 1)


def gap_or_default(gap_days: Column) -> Column:
    """Return the observed purchase gap, or the policy default if it is null."""
    return F.coalesce(gap_days, F.lit(policy.DEFAULT_GAP_DAYS))


def expected_reorder_days(is_one_time: Column, gap_days: Column) -> Column:
    """Return the number of days within which the customer is expected to reorder."""
    scaled_gap_days = F.round(gap_days * policy.REORDER_GAP_FACTOR).cast("int")
    return F.when(is_one_time, policy.DEFAULT_GAP_DAYS).otherwise(
        F.greatest(scaled_gap_days, F.lit(policy.MIN_REORDER_DAYS))
    )


def inactivity_ratio(inactive_days: Column, expected_days: Column) -> Column:
    """Return the days since the last order divided by the customer's expected reorder interval."""
    return divide_days(inactive_days, expected_days)


def frequency_segment(total_orders: Column) -> Column:
    """Classify a customer as one-time, repeat or loyal by order count."""
    return label_by_threshold(total_orders, policy.FREQUENCY_SEGMENTS)


def change_pct(last: Column, previous: Column) -> Column:
    """Return the percent change between two periods. The divisor keeps its sign, so -10 to 10 gives -200."""
    return percent(last - previous, previous)


def behavior_trend(
    became_inactive: Column, last_sales: Column, previous_sales: Column
) -> Column:
    """Classify the sales trend from the previous period to the last period."""
    had_sales = previous_sales > 0
    scaled_last_sales = last_sales * 100
    return case_when(
        [
            (became_inactive, policy.RECENTLY_INACTIVE),
            (
                had_sales
                & (scaled_last_sales <= previous_sales * policy.SHARP_DECLINE_MAX_PCT),
                policy.SHARP_DECLINE,
            ),
            (
                had_sales
                & (scaled_last_sales <= previous_sales * policy.DECLINING_MAX_PCT),
                policy.DECLINING,
            ),
            (
                had_sales
                & (scaled_last_sales >= previous_sales * policy.GROWING_MIN_PCT),
                policy.GROWING,
            ),
            ((last_sales > 0) & (previous_sales == 0), policy.NEW_OR_REACTIVATED),
        ],
        policy.STABLE,
    )


def recency_points(inactive_days: Column) -> Column:
    """Return the risk points for the number of days since the last order."""
    return label_by_threshold(
        inactive_days, [(status.min_days, status.points) for status in policy.STATUSES]
    )


def ratio_points(ratio: Column) -> Column:
    """Return the risk points for the inactivity ratio."""
    buckets = [
        (int(threshold * 100), points) for threshold, points in policy.RATIO_POINTS
    ]
    return lookup_threshold_label((ratio * 100).cast("bigint"), buckets)


def trend_points(trend: Column) -> Column:
    """Return the risk points for a declining sales trend."""
    points_by_trend = F.map_from_arrays(
        F.lit(list(policy.TREND_POINTS)), F.lit(list(policy.TREND_POINTS.values()))
    )
    return F.zeroifnull(points_by_trend[trend])


def points_if(condition: Column, points: int) -> Column:
    """Return ``points`` if the condition is true, or 0 if it is false or null."""
    return F.when(condition, points).otherwise(0)


def risk_band(score: Column) -> Column:
    """Return the name of the risk band for a score."""
    return lookup_threshold_label(
        score, [(band.min_score, band.name) for band in policy.BANDS]
    )


def band_level(score: Column) -> Column:
    """Return the risk band as an ordinal, starting at 0 for the lowest risk."""
    return lookup_threshold_label(
        score, [(band.min_score, level) for level, band in enumerate(policy.BANDS)]
    )


def retention_action(score: Column) -> Column:
    """Return the recommended retention action for a score."""
    return lookup_threshold_label(
        score, [(band.min_score, band.action) for band in policy.BANDS]
    )


def is_high_risk(score: Column) -> Column:
    """Return whether the score is in the high or critical risk band."""
    return score >= policy.HIGH_RISK.min_score


def inactivity_status(inactive_days: Column) -> Column:
    """Return the inactivity status for the number of days since the last order."""
    return label_by_threshold(
        inactive_days, [(status.min_days, status.name) for status in policy.STATUSES]
    )


def churn_flag(score: Column, inactive_days: Column) -> Column:
    """Return 1 if the score is high risk or inactivity exceeds ``policy.LAPSE_DAYS``, else 0."""
    return points_if(is_high_risk(score) | (inactive_days > policy.LAPSE_DAYS), 1)


def declining_flag(trend: Column) -> Column:
    """Return 1 for a declining trend, else 0."""
    return points_if(trend.isin(*policy.DECLINING_TRENDS), 1)


def priority_score(
    score: Column, sales_percentile: Column, profit_percentile: Column
) -> Column:
    """Compute outreach priority as a weighted sum of risk and customer value. Null inputs count as 0."""
    return round_half_even(
        F.zeroifnull(score) * policy.PRIORITY_RISK_WEIGHT
        + F.zeroifnull(sales_percentile) * policy.PRIORITY_SALES_WEIGHT
        + F.zeroifnull(profit_percentile) * policy.PRIORITY_PROFIT_WEIGHT
    )


def priority_group(rank: Column) -> Column:
    """Return the priority group for a priority rank."""
    return label_by_threshold(rank, policy.PRIORITY_GROUPS)
