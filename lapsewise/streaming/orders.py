"""Apply a change data capture (CDC) feed to order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lapsewise.operators.changes import (
    apply_changes,
    extract_upsert_lines,
    filter_invalid_events,
    filter_newer_changes,
    get_latest_changes,
)
from lapsewise.schemas import ORDER_FEED, ORDER_LINES
from lapsewise.sources.batches import KeyedTable
from lapsewise.sources.storage import join_path


class OrderBook:
    """Tracks order state as an immutable history plus the latest change for each order in the feed.

    Cancellations are retained as tombstones so that an older, late-arriving event cannot restore an order.
    """

    def __init__(self, history: DataFrame, folder: str):
        self.history = history
        self.changes = KeyedTable(
            history.sparkSession,
            join_path(folder, "order_changes"),
            ORDER_FEED,
            ["order_id"],
        )

    def record(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the latest change per order, ignoring changes that are not newer than the stored one."""
        newer_changes = filter_newer_changes(
            get_latest_changes(events), self.changes.read(batch_id - 1)
        )
        return self.changes.replace(newer_changes, batch_id)

    def lines(self, batch_id: int) -> DataFrame:
        """Return all order lines as of ``batch_id``."""
        return apply_changes(self.history, self.changes.read(batch_id))

    def replaced_lines(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the existing order lines that ``changes`` replace or delete in ``batch_id``.

        Order IDs increase with booking time and changes affect recent orders, so filtering on the minimum
        changed ID lets the scan skip most of the history.
        """
        recent_lines = self.lines(batch_id - 1).filter(
            F.col("order_id") >= changes.agg(F.min("order_id")).scalar()
        )
        return recent_lines.join(changes.select("order_id"), "order_id", "semi")


class OrderTable:
    """Maintains a stored order lines table by upserting and deleting whole orders."""

    def __init__(self, history: DataFrame, folder: str):
        spark = history.sparkSession
        self.folder = folder
        self.book = OrderBook(history, folder)
        self.table = KeyedTable(
            spark, join_path(folder, "order_lines"), ORDER_LINES, ["order_id"]
        )
        quarantine_schema = StructType(
            [*ORDER_FEED.fields, StructField("status", StringType())]
        )
        self.quarantine = KeyedTable(
            spark, join_path(folder, "invalid_events"), quarantine_schema, ["event_id"]
        )
        if self.table.last_batch() is None:
            self.table.overwrite(history, 0)

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch of feed events and quarantine the invalid ones."""
        self.quarantine.replace(filter_invalid_events(events), batch_id)
        changes = self.book.record(events, batch_id)
        self.table.replace(
            extract_upsert_lines(changes),
            batch_id,
            cleared=changes.filter("change_type = 'cancelled'"),
        )

    def result(self) -> DataFrame:
        """Return the merged order lines."""
        return self.table.read()
