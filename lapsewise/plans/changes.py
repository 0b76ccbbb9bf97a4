"""Scheduled batch jobs that apply the order change feed to stored tables.

The first run bootstraps the table from the order history. Each run then applies only the events newer than
those already processed, so reruns and retries after a failure are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.comparisons import diff_monthly_kpis, diff_risk_tables
from lapsewise.sources.storage import (
    join_path,
    exists,
    intermediates_scope,
    resolve_output_dir,
    read_file,
    write_file,
)
from lapsewise.sources.tables import read_lines, read_table
from lapsewise.streaming.months import MonthlyKpiTable
from lapsewise.streaming.orders import OrderTable
from lapsewise.streaming.risk import RiskTable


def _apply_feed(
    spark: SparkSession, data_dir: str, job: OrderTable | RiskTable | MonthlyKpiTable
) -> tuple[DataFrame, DataFrame]:
    """Process the feed as the job's next batch, and return the table snapshots before and after it.

    Each batch records a fingerprint of its feed. A run that matches the last committed batch's fingerprint is a
    retry and returns that batch's snapshots again, so a crash after the merge does not lose the change report.
    """
    feed = read_table(spark, data_dir, "order_feed")
    # Rows with the same event_id are duplicates, so hashing the ids is enough to fingerprint the content.
    feed_stats = feed.selectExpr(
        "count(*)", "sum(CAST(xxhash64(event_id) AS decimal(38,0)))"
    ).first()
    fingerprint = " ".join(map(str, feed_stats)).encode()

    batch_id = job.table.last_batch()
    last_fingerprint_path, next_fingerprint_path = (
        join_path(job.folder, "feeds_seen", f"batch={n}")
        for n in (batch_id, batch_id + 1)
    )
    if not (
        exists(spark, last_fingerprint_path)
        and read_file(spark, last_fingerprint_path) == fingerprint
    ):
        batch_id += 1
        write_file(spark, next_fingerprint_path, fingerprint)
        with intermediates_scope():
            job.process(feed, batch_id)
    return job.table.read(batch_id - 1), job.table.read(batch_id)


def merge_order_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply placed, amended and cancelled orders to the stored order lines, and return the merged table."""
    job = OrderTable(
        read_lines(spark, data_dir),
        resolve_output_dir(spark, out_dir, "merge_order_changes"),
    )
    _, merged = _apply_feed(spark, data_dir, job)
    return merged


def incremental_risk_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored risk table, including customers with no order changes, and return the diff."""
    job = RiskTable(
        read_lines(spark, data_dir),
        resolve_output_dir(spark, out_dir, "incremental_risk_refresh"),
    )
    return diff_risk_tables(*_apply_feed(spark, data_dir, job))


def restate_monthly_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate the published monthly KPIs for late-arriving and changed orders, and return the changed months."""
    job = MonthlyKpiTable(
        read_lines(spark, data_dir),
        resolve_output_dir(spark, out_dir, "restate_monthly_kpis"),
    )
    return diff_monthly_kpis(*_apply_feed(spark, data_dir, job))
