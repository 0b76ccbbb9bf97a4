"""Risk history: snapshots, alerts, trends, backtests and projections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import history
from lapsewise.operators.customers import get_date_range
from lapsewise.sources.dated import DatePartitionedTable
from lapsewise.sources.storage import join_path, resolve_output_dir, write_table
from lapsewise.sources.tables import read_lines

_RETIRED = "retired"


def backfill_risk_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    redo_date: date | None = None,
    dates_per_pass: int = 60,
) -> DataFrame:
    """Backfill month-end risk snapshots for every customer and return them.

    A completed partition is skipped if its fingerprint still matches the order lines on or before its date. An
    interrupted backfill therefore resumes, and late-arriving orders only trigger recomputation from the earliest
    affected month onward. Partitions that are no longer snapshot dates, such as the last day of a previous run,
    are truncated. If ``redo_date`` is given, only that snapshot is overwritten.
    """
    lines = read_lines(spark, data_dir)
    table = DatePartitionedTable(
        spark,
        join_path(resolve_output_dir(spark, out_dir, "backfill"), "risk_snapshots"),
        "snapshot_date",
    )
    fingerprints = history.compute_snapshot_fingerprints(lines)
    if redo_date and redo_date not in fingerprints:
        raise ValueError(
            f"{redo_date} is neither a month end of the order history nor its last day"
        )

    pending_dates = [redo_date] if redo_date else table.outdated(fingerprints)
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        table.replace(history.risk_snapshots(lines, batch_dates), batch_dates)
        for snapshot_date in batch_dates:
            table.mark(snapshot_date, fingerprints[snapshot_date])
    if not redo_date:
        for snapshot_date in table.outdated(
            dict.fromkeys(table.stored_dates() - fingerprints.keys(), _RETIRED)
        ):
            table.replace(
                history.risk_snapshots(lines.limit(0), [snapshot_date]), [snapshot_date]
            )
            table.mark(snapshot_date, _RETIRED)
    return (
        table.read(fingerprints).select(*history.SNAPSHOT_COLUMNS)
        if fingerprints
        else history.risk_snapshots(lines, [])
    )


def risk_band_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each customer's risk band history (SCD Type 2), with one row per continuous period in a band."""
    band_history = history.build_risk_band_history(
        history.risk_snapshots(read_lines(spark, data_dir))
    )
    return write_table(
        band_history,
        join_path(
            resolve_output_dir(spark, out_dir, "risk_band_history"), "risk_band_history"
        ),
    )


def risk_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Write and return alerts for customers whose risk band worsened over the last ``days`` days.

    The alert table is partitioned by date. A rerun for the same date overwrites only that partition.
    """
    lines = read_lines(spark, data_dir)
    alerts = history.risk_alerts(lines, days)
    date_range = get_date_range(lines)
    if date_range is None:
        return alerts
    table = DatePartitionedTable(
        spark,
        join_path(resolve_output_dir(spark, out_dir, "risk_alerts"), "risk_alerts"),
        "alert_date",
    )
    _, latest_date = date_range
    table.replace(alerts, [latest_date])
    return table.read([latest_date]).select(*alerts.columns)


def churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate, customer counts by status and revenue at risk at each month end."""
    return history.compute_churn_trend(
        history.risk_snapshots(read_lines(spark, data_dir))
    )


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per day by inactivity status: active, watch, at risk, inactive or churned."""
    return history.compute_daily_status_counts(read_lines(spark, data_dir))


def risk_band_migration(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Summarize customer and revenue transitions between risk bands over the last ``days`` days."""
    return history.compute_risk_band_migration(read_lines(spark, data_dir), days)


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule-based score against observed outcomes at every possible churn flag threshold."""
    return history.backtest_risk_score(read_lines(spark, data_dir))


def churn_countdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the date each unflagged customer will be flagged as churning, assuming no further orders."""
    return history.churn_countdown(read_lines(spark, data_dir))


def band_forecast(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Forecast the risk band distribution of current customers and their revenue over the next ``months`` months."""
    return history.band_forecast(read_lines(spark, data_dir), months)
