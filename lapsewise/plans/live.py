"""Streaming jobs.

By default, each job processes all available files and returns its main table. Setting ``every`` to a trigger
interval, such as ``"5 minutes"``, keeps it running instead. A job restarted with the same ``out_dir`` resumes
from its checkpoint. ``files_per_batch`` limits the number of files per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.storage import resolve_output_dir
from lapsewise.sources.tables import read_lines, stream_table
from lapsewise.streaming.alerts import InactivityAlerts, WinbackAlerts
from lapsewise.streaming.conversions import (
    CampaignConversions,
    union_contacts_and_orders,
)
from lapsewise.streaming.landing import DailyOrders, EventLanding, FileLanding
from lapsewise.streaming.months import RetentionTable
from lapsewise.streaming.risk import RiskDashboard
from lapsewise.streaming.runner import run


def stream_order_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally load order files into the clean table and return the load audit log."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_order_files")
    job = FileLanding(spark, output_dir)
    return run(
        stream_table(spark, data_dir, "order_files", files_per_batch), job, every
    )


def stream_order_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest and deduplicate the order feed, quarantining invalid events and flagging late arrivals."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_order_events")
    job = EventLanding(spark, output_dir)
    return run(stream_table(spark, data_dir, "order_feed", files_per_batch), job, every)


def stream_daily_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain order, buyer and sales totals by day and region for a live dashboard."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_daily_orders")
    job = DailyOrders(spark, output_dir)
    return run(stream_table(spark, data_dir, "order_feed", files_per_batch), job, every)


def stream_risk_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh the dashboard's customer table and KPI cards from the stream of order changes."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_risk_refresh")
    job = RiskDashboard(read_lines(spark, data_dir), output_dir)
    return run(stream_table(spark, data_dir, "order_feed", files_per_batch), job, every)


def stream_cohort_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh cohort retention from the stream of new, backdated and cancelled orders."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_cohort_refresh")
    job = RetentionTable(read_lines(spark, data_dir), output_dir)
    return run(stream_table(spark, data_dir, "order_feed", files_per_batch), job, every)


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert when a customer's inactivity exceeds 30, 60, 90 or 180 days."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_inactivity_alerts")
    job = InactivityAlerts(read_lines(spark, data_dir), output_dir)
    return run(stream_table(spark, data_dir, "order_feed", files_per_batch), job, every)


def stream_winback_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert when a customer flagged as churning places a new order."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_winback_alerts")
    job = WinbackAlerts(read_lines(spark, data_dir), output_dir)
    return run(stream_table(spark, data_dir, "order_feed", files_per_batch), job, every)


def stream_campaign_conversions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match the contact and order streams to track conversions while a campaign is running."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_campaign_conversions")
    job = CampaignConversions(spark, output_dir)
    contact_stream = stream_table(spark, data_dir, "campaign_contacts", files_per_batch)
    order_stream = stream_table(spark, data_dir, "order_feed", files_per_batch)
    return run(union_contacts_and_orders(contact_stream, order_stream), job, every)
