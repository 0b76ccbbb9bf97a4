"""Risk over time: month-end snapshots, band changes, alerts, backtests and forecasts."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions import rules
from lapsewise.functions.columns import alias_columns
from lapsewise.functions.dates import month_ends, month_start
from lapsewise.functions.rounding import percent
from lapsewise.operators.cadence import reorder_waits
from lapsewise.operators.customers import get_date_range, latest_date_subquery
from lapsewise.operators.risk import score_customers
from lapsewise.operators.summaries import kpi_summary
from lapsewise.operators.timeline import (
    CUMULATIVE_WINDOW,
    score_probes,
    build_timeline_with_probes,
    build_timeline_for_dates,
)
from lapsewise.sources.storage import create_small_df

SNAPSHOT_COLUMNS = (
    "snapshot_date",
    "customer_id",
    "days_since_last_order",
    "total_orders",
    "lifetime_sales",
    "behavior_trend",
    "churn_risk_score",
    "churn_risk_band",
    "inactivity_status",
    "churn_flag",
)
NEW_CUSTOMER_BAND = "New"

_SNAPSHOT_WINDOW = "OVER (PARTITION BY customer_id ORDER BY snapshot_date)"


def days_before_latest_date(lines: DataFrame, days: int) -> Column:
    """Return the date ``days`` before the latest order date, for use as ``as_of``."""
    return F.date_sub(latest_date_subquery(lines), days)


def get_snapshot_dates(lines: DataFrame) -> list[date]:
    """Return every month end in the order history, plus the latest order date."""
    date_range = get_date_range(lines)
    return month_ends(*date_range) if date_range else []


def compute_snapshot_fingerprints(lines: DataFrame) -> dict[date, str]:
    """Map each date from :func:`get_snapshot_dates` to a fingerprint of the snapshot's input data up to that date."""
    checksum = "CAST(xxhash64(customer_id, order_id, order_date, isnull(sales), sales, profit) AS decimal(38,0))"
    agg_exprs = alias_columns(
        last_day="max(order_date)", lines="count(*)", checksum=f"sum({checksum})"
    )
    # Safe to collect: there is only one row per month.
    months = (
        lines.groupBy(month_start("order_date").alias("month"))
        .agg(*agg_exprs)
        .orderBy("month")
        .collect()
    )
    fingerprints = {}
    for snapshot_date in (
        month_ends(months[0].month, months[-1].last_day) if months else []
    ):
        months_to_date = [month for month in months if month.last_day <= snapshot_date]
        fingerprints[snapshot_date] = (
            f"{sum(month.lines for month in months_to_date)}_{sum(int(month.checksum) for month in months_to_date):x}"
        )
    return fingerprints


def risk_snapshots(lines: DataFrame, dates: Sequence[date] | None = None) -> DataFrame:
    """Score each customer on each date since their first order. Dates default to :func:`get_snapshot_dates`."""
    scored = score_probes(
        build_timeline_for_dates(
            lines, get_snapshot_dates(lines) if dates is None else sorted(set(dates))
        )
    )
    return scored.withColumnRenamed("analysis_date", "snapshot_date").selectExpr(
        *SNAPSHOT_COLUMNS
    )


def compute_churn_trend(snapshots: DataFrame) -> DataFrame:
    """Compute the executive KPIs as of each snapshot date."""
    return kpi_summary(snapshots, by=["snapshot_date"])


def build_risk_band_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and run of consecutive snapshots in the same band.

    ``valid_to`` is exclusive, and null for the current row.
    """
    band_intervals = (
        snapshots.selectExpr(
            "*",
            f"lag(churn_risk_band) {_SNAPSHOT_WINDOW} <=> churn_risk_band AS stayed",
        )
        .selectExpr("*", f"count_if(NOT stayed) {_SNAPSHOT_WINDOW} AS stay")
        .groupBy("customer_id", "stay", "churn_risk_band")
        .agg(
            *alias_columns(
                valid_from="min(snapshot_date)",
                snapshots="count(*)",
                peak_score="max(churn_risk_score)",
            )
        )
    )
    interval_window = "OVER (PARTITION BY customer_id ORDER BY stay)"
    return band_intervals.selectExpr(
        "customer_id",
        "valid_from",
        f"lead(valid_from) {interval_window} AS valid_to",
        "churn_risk_band",
        f"lag(churn_risk_band) {interval_window} AS previous_band",
        "snapshots",
        "peak_score",
    )


def _score_with_baseline(lines: DataFrame, days: int) -> DataFrame:
    baseline = score_customers(lines, days_before_latest_date(lines, days)).selectExpr(
        "customer_id",
        "churn_risk_band AS previous_band",
        "churn_risk_score AS previous_score",
    )
    return score_customers(lines).join(baseline, "customer_id", "left")


def risk_alerts(lines: DataFrame, days: int = 30) -> DataFrame:
    """Return customers whose risk band is worse than it was ``days`` ago. New customers are excluded."""
    score = F.col("churn_risk_score")
    previous_score = F.col("previous_score")
    band_worsened = previous_score.isNotNull() & (
        rules.band_level(score) > rules.band_level(previous_score)
    )
    return (
        _score_with_baseline(lines, days)
        .filter(band_worsened)
        .selectExpr(
            "customer_id",
            "analysis_date AS alert_date",
            "customer_name",
            "previous_band",
            "previous_score",
            "churn_risk_band",
            "churn_risk_score",
            "lifetime_sales",
            "recommended_retention_action",
        )
    )


def compute_risk_band_migration(lines: DataFrame, days: int = 90) -> DataFrame:
    """Aggregate customer counts and revenue by risk band ``days`` ago and current risk band."""
    group_keys = alias_columns(
        from_band=f"coalesce(previous_band, '{NEW_CUSTOMER_BAND}')",
        to_band="churn_risk_band",
    )
    transitions = (
        _score_with_baseline(lines, days)
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                customer_count="count(*)", lifetime_sales="sum(lifetime_sales)"
            )
        )
    )
    share = percent(
        F.col("customer_count"),
        F.expr("sum(customer_count) OVER (PARTITION BY from_band)"),
    )
    return transitions.select(
        "from_band",
        "to_band",
        "customer_count",
        share.alias("share_pct"),
        "lifetime_sales",
    )


def scores_with_outcome(lines: DataFrame) -> DataFrame:
    """Score customers as of one lapse period before the latest order date and label whether they then ``lapsed``."""
    cutoff = days_before_latest_date(lines, policy.LAPSE_DAYS)
    last_orders = lines.groupBy("customer_id").agg(
        *alias_columns(final_order_date="max(order_date)")
    )
    scored = score_customers(lines, cutoff).join(last_orders, "customer_id")
    return scored.selectExpr("*", "final_order_date <= analysis_date AS lapsed")


def backtest_risk_score(lines: DataFrame) -> DataFrame:
    """Compute each score's lapse rate, and the precision, recall and false positive rate at that threshold."""
    score_counts = (
        scores_with_outcome(lines)
        .groupBy("churn_risk_score")
        .agg(
            *alias_columns(
                customer_count="count(*)", lapsed_customers="count_if(lapsed)"
            )
        )
    )

    def flagged_count(count_expr: str) -> Column:
        return F.expr(f"sum({count_expr}) OVER (ORDER BY churn_risk_score DESC)")

    def flagged_pct(count_expr: str) -> Column:
        return percent(flagged_count(count_expr), F.expr(f"sum({count_expr}) OVER ()"))

    return score_counts.withColumns(
        {
            "lapse_rate_pct": percent(
                F.col("lapsed_customers"), F.col("customer_count")
            ),
            "precision_pct": percent(
                flagged_count("lapsed_customers"), flagged_count("customer_count")
            ),
            "recall_pct": flagged_pct("lapsed_customers"),
            "false_alarm_pct": flagged_pct("customer_count - lapsed_customers"),
        }
    )


def compute_daily_status_counts(lines: DataFrame) -> DataFrame:
    """Count the customers in each recency status on every day of the order history.

    Each reorder interval enters and exits each status on known dates. These deltas are summed per day
    and then turned into running totals, which avoids exploding to one row per customer and day.
    """
    status_columns = (
        "active_customers",
        "watch_customers",
        "at_risk_customers",
        "inactive_customers",
        "lapsed_customers",
    )
    interval_counts = (
        reorder_waits(lines)
        .groupBy(
            "order_date",
            *alias_columns(days_held="if(reordered, wait_days, wait_days + 1)"),
        )
        .count()
    )

    delta_exprs = []
    for i, status in enumerate(policy.STATUSES):
        is_last_status = i == len(policy.STATUSES) - 1
        entry_offset = f"least({status.min_days}, days_held)"
        exit_offset = (
            "days_held"
            if is_last_status
            else f"least({policy.STATUSES[i + 1].min_days}, days_held)"
        )
        delta_exprs += [f"{i}, {entry_offset}, count", f"{i}, {exit_offset}, -count"]
    daily_deltas = (
        interval_counts.selectExpr(
            "order_date",
            f"stack({len(delta_exprs)}, {', '.join(delta_exprs)}) AS (state, after, change)",
        )
        .groupBy(F.date_add("order_date", "after").alias("change_date"))
        .agg(
            *alias_columns(
                **{
                    name: f"sum(if(state = {i}, change, 0))"
                    for i, name in enumerate(status_columns)
                }
            )
        )
    )

    # All open intervals close on the day after the latest order date, the only row for which lead() is null.
    running_totals = daily_deltas.selectExpr(
        "change_date",
        "datediff(lead(change_date) OVER (ORDER BY change_date), change_date) AS days_unchanged",
        *(
            f"sum({name}) OVER (ORDER BY change_date) AS {name}"
            for name in status_columns
        ),
    )
    return running_totals.selectExpr(
        "*", "explode(sequence(0, days_unchanged - 1)) AS later"
    ).selectExpr(
        "date_add(change_date, later) AS status_date",
        f"{' + '.join(status_columns)} AS total_customers",
        *status_columns,
    )


def churn_countdown(lines: DataFrame) -> DataFrame:
    """Project the date on which each unflagged customer will be flagged if they place no more orders.

    A score can change only when the days since the last order or the inactivity ratio cross a threshold, or
    when an order date ages out of one of the two periods. Only those dates are scored, on a timeline of the
    last 180 days. The probe rows carry the lifetime totals, since those no longer change.
    """
    rounding_margin = Decimal("0.005")
    inactive_day_exprs = [
        "days_since_last_order",
        *(str(status.min_days) for status in policy.STATUSES[1:]),
        *(
            f"int(ceil(expected_reorder_days * {ratio - rounding_margin}))"
            for ratio, _ in policy.RATIO_POINTS[1:]
        ),
    ]
    lifetime_columns = ("first_order_date", "line_count", "is_one_time")
    threshold_probes = (
        score_customers(lines)
        .filter(f"days_since_last_order <= {policy.LAPSE_DAYS}")
        .selectExpr("*", f"explode(array({', '.join(inactive_day_exprs)})) AS silence")
        .filter(
            f"silence >= days_since_last_order AND silence <= {policy.CHURNED.min_days}"
        )
        .selectExpr(
            "customer_id",
            "date_add(last_order_date, silence) AS analysis_date",
            *(f"{name} AS final_{name}" for name in lifetime_columns),
        )
    )
    lookback_days = max(policy.PREVIOUS_PERIOD.oldest, policy.LAPSE_DAYS)
    recent_lines = lines.filter(
        F.col("order_date") >= days_before_latest_date(lines, lookback_days)
    )
    exit_ages = (
        f"array({policy.LAST_PERIOD.oldest + 1}, {policy.PREVIOUS_PERIOD.oldest + 1})"
    )
    period_exit_probes = (
        recent_lines.select("customer_id", "order_date")
        .distinct()
        .selectExpr("*", f"explode({exit_ages}) AS age")
        .selectExpr("customer_id", "date_add(order_date, age) AS analysis_date")
        .filter(F.col("analysis_date") > latest_date_subquery(lines))
    )

    timeline = build_timeline_with_probes(
        recent_lines,
        threshold_probes.unionByName(period_exit_probes, allowMissingColumns=True),
    )
    scored = score_probes(
        timeline,
        **{name: f"max(final_{name}) {CUMULATIVE_WINDOW}" for name in lifetime_columns},
    )
    score_struct = (
        "struct(analysis_date, churn_risk_score, days_since_last_order, churn_flag)"
    )
    projections = scored.groupBy("customer_id").agg(
        *alias_columns(
            today=f"min({score_struct})",
            flagged=f"min({score_struct}) FILTER (WHERE churn_flag = 1)",
        )
    )
    return projections.filter("today.churn_flag = 0").selectExpr(
        "customer_id",
        "today.churn_risk_score",
        "today.days_since_last_order",
        "datediff(flagged.analysis_date, today.analysis_date) AS days_left",
        "flagged.analysis_date AS flag_date",
        "flagged.churn_risk_score AS score_on_flag_date",
    )


def band_forecast(lines: DataFrame, months: int = 12) -> DataFrame:
    """Forecast the monthly distribution of current customers and revenue across risk bands with a Markov chain.

    Spark counts the band transitions between month ends; the 5x5 transition matrix is applied on the driver.
    """
    snapshot_dates = get_snapshot_dates(lines)
    latest_date = snapshot_dates[-1] if snapshot_dates else None
    is_latest = F.col("snapshot_date") == F.lit(latest_date)
    transitions = (
        risk_snapshots(lines, snapshot_dates)
        .withColumn("level", rules.band_level(F.col("churn_risk_score")))
        .selectExpr("*", f"lag(level) {_SNAPSHOT_WINDOW} AS level_before")
        .groupBy("level_before", "level")
        .agg(
            *alias_columns(
                moves="count_if(snapshot_date = last_day(snapshot_date))",
                customers=F.count_if(is_latest),
                sales=F.sum(F.when(is_latest, F.col("lifetime_sales"))),
            )
        )
    )

    num_bands = len(policy.BANDS)
    transition_counts, state = np.zeros((num_bands, num_bands)), np.zeros(
        (num_bands, 2)
    )
    for row in transitions.collect():
        state[row.level] += (row.customers, float(row.sales or 0))
        if row.level_before is not None:
            transition_counts[row.level_before, row.level] = row.moves
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    forecast_rows = []
    for months_ahead in range(months + 1):
        forecast_rows += [
            (months_ahead, band.name, *values)
            for band, values in zip(policy.BANDS, state.tolist())
        ]
        state = transition_matrix.T @ state
    schema = "months_ahead int, churn_risk_band string, expected_customers double, expected_lifetime_sales double"
    return create_small_df(lines.sparkSession, forecast_rows, schema)
