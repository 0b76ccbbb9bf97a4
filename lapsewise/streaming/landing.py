"""Ingest feed events and delivered files with deduplication, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise.functions.columns import alias_columns
from lapsewise.functions.dates import utc_date
from lapsewise.functions.rounding import exact_sum
from lapsewise.operators.changes import (
    VALID,
    sum_event_amount,
    filter_placed_events,
    with_event_checks,
)
from lapsewise.operators.cleaning import accepted_lines, rejected_lines, validate_orders
from lapsewise.schemas import ORDER_FEED, ORDER_LINES, ORDERS_RAW
from lapsewise.session import run_in_parallel
from lapsewise.sources import deliveries
from lapsewise.sources.batches import AppendTable, KeyedTable
from lapsewise.sources.storage import join_path, materialize

_EVENT_CHECKS_SCHEMA = (
    "status string, line_count bigint, order_sales decimal(38,4), is_late boolean"
)
_LINEAGE_SCHEMA = "file_name string, delivery_id bigint, record_number int"
_LOAD_LOG_SCHEMA = """file_name string, delivery_id bigint, delivered_at timestamp, status string, accepted_lines bigint,
    rejected_lines bigint, malformed_records bigint, accepted_sales decimal(38,4)"""
_PLACED_ORDER_SCHEMA = """event_id bigint, event_date date, region string, customer_id bigint, sales decimal(38,4),
    profit decimal(38,4)"""
_DAILY_ORDERS_SCHEMA = """event_date date, region string, placed_orders bigint, buyers bigint, placed_sales decimal(38,4),
    placed_profit decimal(38,4)"""


class EventLanding:
    """Splits feed events into valid and quarantine tables, deduplicating however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType.fromDDL(f"{ORDER_FEED.toDDL()}, {_EVENT_CHECKS_SCHEMA}")
        self.folder = folder
        self.events = AppendTable(spark, join_path(folder, "order_events"), schema)
        self.quarantine = AppendTable(
            spark, join_path(folder, "invalid_events"), schema
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Append the events that were not ingested by an earlier batch.

        Duplicates have the same ``sent_at``, so the duplicate check can skip files containing only older events.
        """
        min_sent_at = events.agg(F.min("sent_at")).scalar()
        existing_events = self._landed(batch_id - 1).filter(
            F.col("sent_at") >= min_sent_at
        )
        new_events = materialize(
            with_event_checks(
                events.distinct().join(existing_events, "event_id", "anti")
            )
        )
        run_in_parallel(
            events.sparkSession,
            lambda: self.events.append(
                new_events.filter(f"status = '{VALID}'"), batch_id
            ),
            lambda: self.quarantine.append(
                new_events.filter(f"status != '{VALID}'"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return all valid and quarantined events with their validation results."""
        return self._landed(None).select(
            "event_id",
            "order_id",
            "change_type",
            "status",
            "line_count",
            "order_sales",
            "is_late",
        )

    def _landed(self, max_batch_id: int | None) -> DataFrame:
        return self.events.read(max_batch_id).union(self.quarantine.read(max_batch_id))


class DailyOrders:
    """Aggregates placed orders, exact distinct buyers, sales and profit by UTC date and region."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.placed = AppendTable(
            spark,
            join_path(folder, "placed_orders"),
            StructType.fromDDL(_PLACED_ORDER_SCHEMA),
        )
        self.table = KeyedTable(
            spark,
            join_path(folder, "daily_orders"),
            StructType.fromDDL(_DAILY_ORDERS_SCHEMA),
            ["event_date"],
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Append the batch's placed orders and recompute totals for the affected dates only."""
        derived_cols = alias_columns(
            event_date=utc_date("event_time"),
            sales=sum_event_amount("sales"),
            profit=sum_event_amount("profit"),
        )
        new_orders = self.placed.append(
            filter_placed_events(events).select("*", *derived_cols), batch_id
        )
        # Safe to broadcast: there is at most one row per calendar date.
        affected_dates = F.broadcast(new_orders.select("event_date").distinct())
        recent_orders = self.placed.read(batch_id).filter(
            F.col("event_date") >= new_orders.agg(F.min("event_date")).scalar()
        )
        totals = (
            recent_orders.join(affected_dates, "event_date", "semi")
            .distinct()
            .groupBy("event_date", "region")
            .agg(
                *alias_columns(
                    placed_orders="count(*)",
                    buyers="count(DISTINCT customer_id)",
                    placed_sales="sum(sales)",
                    placed_profit="sum(profit)",
                )
            )
        )
        self.table.replace(totals, batch_id)

    def result(self) -> DataFrame:
        """Return one row per date and region with at least one placed order."""
        return self.table.read()


class FileLanding:
    """Loads delivered CSV files into a clean orders table, a quarantine table and a load log."""

    def __init__(self, spark: SparkSession, folder: str):
        def create_table(name: str, schema_ddl: str) -> KeyedTable:
            return KeyedTable(
                spark,
                join_path(folder, name),
                StructType.fromDDL(schema_ddl),
                ["file_name"],
            )

        self.folder = folder
        self.clean = create_table(
            "orders_clean", f"{_LINEAGE_SCHEMA}, {ORDER_LINES.toDDL()}"
        )
        self.quarantine = create_table(
            "quarantine",
            f"{_LINEAGE_SCHEMA}, reason string, record string, {ORDERS_RAW.toDDL()}",
        )
        self.ledger = create_table("load_ledger", _LOAD_LOG_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load each file's latest delivery if it is newer than the logged one, replacing all rows for that file."""
        loaded_deliveries = self.ledger.read(batch_id - 1).selectExpr(
            "file_name", "struct(delivered_at, delivery_id) AS loaded"
        )
        new_deliveries = (
            deliveries.get_latest_deliveries(batch_df)
            .join(loaded_deliveries, "file_name", "left")
            .filter("loaded IS NULL OR struct(delivered_at, delivery_id) > loaded")
        )
        parsed = deliveries.parse_deliveries(
            batch_df.join(new_deliveries.select("delivery_id"), "delivery_id", "semi")
        )
        validated = materialize(validate_orders(parsed))

        files = validated.filter("record_number = 0")
        records = deliveries.filter_well_formed_records(validated)
        lineage_cols = ("file_name", "delivery_id", "record_number")
        rejected = rejected_lines(records, *lineage_cols).withColumnRenamed(
            "reject_reason", "reason"
        )
        quarantined = deliveries.unreadable_records(validated).unionByName(
            rejected, allowMissingColumns=True
        )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self.clean.replace(
                accepted_lines(records, *lineage_cols), batch_id, cleared=files
            ),
            lambda: self.quarantine.replace(quarantined, batch_id, cleared=files),
            lambda: self.ledger.replace(_build_load_log_entries(validated), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the load log, with one row per file name."""
        return self.ledger.read().drop("delivered_at")


def _build_load_log_entries(validated: DataFrame) -> DataFrame:
    is_well_formed = "record_number > 0 AND fault IS NULL"
    return validated.groupBy(*deliveries.DELIVERY_COLUMNS).agg(
        *alias_columns(
            status="if(bool_or(record_number = 0 AND fault IS NOT NULL), 'refused', 'loaded')",
            accepted_lines=f"count_if({is_well_formed} AND reject_reason IS NULL)",
            rejected_lines=f"count_if({is_well_formed} AND reject_reason IS NOT NULL)",
            malformed_records="count_if(record_number > 0 AND fault IS NOT NULL)",
            accepted_sales=exact_sum(f"if({is_well_formed}, accepted.sales, NULL)"),
        )
    )
