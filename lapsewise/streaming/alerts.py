"""Streaming alerts for customer inactivity and win-backs of churning customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise import policy
from lapsewise.functions.columns import alias_columns
from lapsewise.operators.changes import sum_event_amount, filter_placed_events
from lapsewise.operators.customers import latest_date_subquery
from lapsewise.operators.risk import score_customers
from lapsewise.sources.batches import AppendTable, KeyedTable
from lapsewise.sources.storage import join_path, write_table_if_absent

_INACTIVITY_ALERT_SCHEMA = "customer_id bigint, alert_date date, inactivity_status string, last_order_date date"
_WINBACK_ALERT_SCHEMA = """customer_id bigint, event_id bigint, order_id bigint, order_date date, order_sales decimal(38,4),
    silent_days int, churn_risk_band string, event_time timestamp"""


def _project_status_transitions(
    order_days: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Project the inactivity status transitions that follow each order date, assuming no further orders.

    Only transitions in ``(start_date, end_date]`` are returned. A null ``start_date`` means no lower bound.
    """
    stack_args = ", ".join(
        f"'{status.name}', date_add(order_date, {status.min_days})"
        for status in policy.STATUSES[1:]
    )
    transitions = order_days.selectExpr(
        "*",
        f"stack({len(policy.STATUSES) - 1}, {stack_args}) AS (inactivity_status, alert_date)",
    )
    alert_date = F.col("alert_date")
    return transitions.filter(
        F.coalesce(alert_date > start_date, F.lit(True)) & (alert_date <= end_date)
    )


class InactivityAlerts:
    """Emits an alert for each date on which a customer moves to a more severe inactivity status.

    The as-of date is the latest order date across all customers, so inactive customers trigger alerts without
    events of their own. Only each customer's last historical order date is stored, as earlier ones cannot alert.
    """

    def __init__(self, history: DataFrame, folder: str):
        spark = history.sparkSession
        last_order_dates = history.groupBy("customer_id").agg(
            *alias_columns(order_date="max(order_date)")
        )
        self.folder = folder
        self.history_days = write_table_if_absent(
            last_order_dates, join_path(folder, "history_order_days")
        )
        self.feed_days = AppendTable(
            spark, join_path(folder, "feed_order_days"), last_order_dates.schema
        )
        schema = StructType.fromDDL(_INACTIVITY_ALERT_SCHEMA)
        self.table = KeyedTable(
            spark, join_path(folder, "inactivity_alerts"), schema, ["customer_id"]
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Recompute alerts for customers with a new order or a transition due, retracting any invalidated alerts."""
        new_order_days = self.feed_days.append(
            filter_placed_events(events).select("customer_id", "order_date").distinct(),
            batch_id,
        )
        order_days = self._order_days(batch_id)
        as_of = latest_date_subquery(order_days)
        due_transitions = _project_status_transitions(
            order_days, latest_date_subquery(self._order_days(batch_id - 1)), as_of
        )
        buyers = new_order_days.select("customer_id").distinct()

        affected_days = (
            order_days.join(
                due_transitions.select("customer_id").union(buyers).distinct(),
                "customer_id",
                "semi",
            )
            .distinct()
            .selectExpr(
                "*",
                "lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date",
            )
        )
        transitions = _project_status_transitions(
            affected_days, latest_date_subquery(self.history_days), as_of
        )
        alerts = transitions.filter("next_date IS NULL OR next_date > alert_date")
        self.table.replace(
            alerts.withColumnRenamed("order_date", "last_order_date"),
            batch_id,
            cleared=buyers,
        )

    def result(self) -> DataFrame:
        """Return all alerts that have not been retracted."""
        return self.table.read()

    def _order_days(self, batch_id: int) -> DataFrame:
        return self.history_days.union(self.feed_days.read(batch_id))


class WinbackAlerts:
    """Emits one alert per customer who was flagged as churning at the end of the history and has ordered since.

    The alerts are the only growing state, so state is bounded by the number of flagged customers. Each batch is
    aggregated map-side to one row per customer before any join, so a high-volume customer causes no task skew.
    """

    def __init__(self, history: DataFrame, folder: str):
        flagged = score_customers(history).filter("churn_flag = 1")
        flagged_snapshot = flagged.select(
            "customer_id", "analysis_date", "last_order_date", "churn_risk_band"
        )
        self.folder = folder
        self.flagged = write_table_if_absent(
            flagged_snapshot, join_path(folder, "flagged_customers")
        )
        schema = StructType.fromDDL(_WINBACK_ALERT_SCHEMA)
        self.table = KeyedTable(
            history.sparkSession,
            join_path(folder, "winback_alerts"),
            schema,
            ["customer_id"],
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Upsert each flagged customer's earliest new order, unless an earlier one is already stored."""
        history_end = self.flagged.agg(F.max("analysis_date")).scalar()
        new_orders = filter_placed_events(events).filter(
            F.col("order_date") > history_end
        )
        order_struct = F.struct(
            "event_time",
            "event_id",
            "order_id",
            "order_date",
            *alias_columns(order_sales=sum_event_amount("sales")),
        )
        first_orders = (
            new_orders.groupBy("customer_id")
            .agg(F.min(order_struct).alias("first"))
            .select("customer_id", "first.*")
        )
        existing_alerts = self.table.read(batch_id - 1).selectExpr(
            "customer_id", "struct(event_time, event_id) AS alerted"
        )
        winbacks = first_orders.join(self.flagged, "customer_id").join(
            existing_alerts, "customer_id", "left"
        )
        upserts = winbacks.filter(
            "alerted IS NULL OR struct(event_time, event_id) < alerted"
        )
        self.table.replace(
            upserts.selectExpr(
                "*", "datediff(order_date, last_order_date) AS silent_days"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per won-back customer."""
        return self.table.read().drop("event_time")
