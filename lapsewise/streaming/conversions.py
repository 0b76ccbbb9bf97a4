"""Streaming campaign conversions: match each retention contact to the customer's next order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise.functions.columns import alias_columns
from lapsewise.operators.campaigns import IS_TREATED
from lapsewise.operators.changes import filter_placed_events
from lapsewise.operators.skew import (
    lookup_join,
    with_preceding_aggregates,
    with_range_blocks,
)
from lapsewise.session import run_in_parallel
from lapsewise.sources.batches import AppendTable, KeyedTable
from lapsewise.sources.storage import join_path, materialize

# Timestamps are microseconds since the Unix epoch.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
CONVERSION_WINDOW_MICROS = 720 * MICROS_PER_HOUR

_CONTACT_SCHEMA = (
    "customer_id bigint, micros bigint, contact_id bigint, campaign_id bigint"
)
_ORDER_SCHEMA = "customer_id bigint, micros bigint, event_id bigint, order_id bigint"
_CONVERSION_SCHEMA = """contact_id bigint, campaign_id bigint, customer_id bigint, event_id bigint, order_id bigint,
    seconds_to_order bigint"""


def union_contacts_and_orders(contacts: DataFrame, feed: DataFrame) -> DataFrame:
    """Union treated contacts and placed orders into one stream so that they share a checkpoint."""
    treated_contacts = contacts.filter(
        f"{IS_TREATED} AND customer_id IS NOT NULL AND contacted_at IS NOT NULL"
    ).selectExpr(
        "customer_id",
        "unix_micros(contacted_at) AS micros",
        "contact_id",
        "campaign_id",
    )
    placed_orders = filter_placed_events(feed).selectExpr(
        "customer_id", "unix_micros(event_time) AS micros", "event_id", "order_id"
    )
    return treated_contacts.unionByName(placed_orders, allowMissingColumns=True)


def filter_candidate_orders(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders placed between a customer's first contact and the end of their last conversion window."""
    bound_exprs = alias_columns(
        opens="min(micros)", closes=f"max(micros) + {CONVERSION_WINDOW_MICROS}"
    )
    start_micros, end_micros = contacts.agg(*bound_exprs).first()
    # The global bounds are pushed down to the scan as literals, so older files are skipped.
    recent_orders = orders.filter(
        F.col("micros").between(F.lit(start_micros), F.lit(end_micros))
    )
    orders_with_bounds = lookup_join(
        recent_orders,
        contacts.groupBy("customer_id").agg(*bound_exprs),
        "customer_id",
        ["event_id"],
    )
    return orders_with_bounds.filter("micros > opens AND micros <= closes").select(
        *orders.columns
    )


def match_contacts_to_next_order(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Match each contact to the customer's next order within the conversion window (a forward as-of join).

    Joining on the customer would produce a per-customer cross product of contacts and orders. Instead, both are
    unioned and sorted by descending time, with a running minimum tracking the next order. On ties the contact
    sorts first, so it never matches an order with the same timestamp.
    """
    placed_orders = orders.selectExpr(
        "customer_id", "micros", "struct(micros, event_id, order_id) AS placed"
    )
    combined = contacts.unionByName(placed_orders, allowMissingColumns=True).selectExpr(
        "*", "-micros AS backwards"
    )
    sort_cols = ["backwards", "placed", "contact_id"]
    range_partitioned = with_range_blocks(combined, ["customer_id", *sort_cols])
    return (
        with_preceding_aggregates(
            range_partitioned, ["customer_id"], sort_cols, next=("min", "placed")
        )
        .filter(
            f"contact_id IS NOT NULL AND next.micros - micros <= {CONVERSION_WINDOW_MICROS}"
        )
        .selectExpr(
            "contact_id",
            "campaign_id",
            "customer_id",
            "next.event_id",
            "next.order_id",
            f"(next.micros - micros) div {MICROS_PER_SECOND} AS seconds_to_order",
        )
    )


class CampaignConversions:
    """Maintains the conversions table. Contacts and orders may arrive out of order and arbitrarily late."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.contacts = AppendTable(
            spark,
            join_path(folder, "treated_contacts"),
            StructType.fromDDL(_CONTACT_SCHEMA),
        )
        self.orders = AppendTable(
            spark, join_path(folder, "placed_orders"), StructType.fromDDL(_ORDER_SCHEMA)
        )
        self.table = KeyedTable(
            spark,
            join_path(folder, "conversions"),
            StructType.fromDDL(_CONVERSION_SCHEMA),
            ["contact_id"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match new contacts, and rematch earlier contacts that a new order may convert."""
        new_contacts, new_orders = run_in_parallel(
            batch_df.sparkSession,
            lambda: self.contacts.append(
                batch_df.filter("contact_id IS NOT NULL").distinct(), batch_id
            ),
            lambda: self.orders.append(
                batch_df.filter("event_id IS NOT NULL").distinct(), batch_id
            ),
        )

        def filter_candidate_contacts(
            contacts: DataFrame, orders: DataFrame
        ) -> DataFrame:
            return contacts.filter(
                F.col("micros")
                >= orders.agg(F.min("micros") - CONVERSION_WINDOW_MICROS).scalar()
            )

        orders = self.orders.read(batch_id)
        buyers = new_orders.select("customer_id").distinct()
        previous_contacts = filter_candidate_contacts(
            self.contacts.read(batch_id - 1), new_orders
        )
        contacts_to_rematch = lookup_join(
            previous_contacts, buyers, "customer_id", ["contact_id"]
        )
        contacts = materialize(
            filter_candidate_contacts(new_contacts, orders)
            .unionByName(contacts_to_rematch)
            .distinct()
        )
        self.table.replace(
            match_contacts_to_next_order(
                contacts, filter_candidate_orders(contacts, orders)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per converted contact."""
        return self.table.read()
