"""The customer risk table, maintained incrementally from order change events."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.operators.changes import extract_upsert_lines
from lapsewise.operators.customers import (
    LIFETIME_COLUMNS,
    PERIOD_COUNTS,
    PERIOD_SUMS,
    PROFILE_COLUMNS,
    additive_days,
    aggregate_customer_totals,
    latest_date_subquery,
    get_latest_profiles,
    compute_lifetime_from_days,
    with_date_dependent_measures,
)
from lapsewise.operators.risk import (
    DETAIL_COLUMNS,
    INDICATOR_COLUMNS,
    score_customers,
    with_risk,
)
from lapsewise.operators.skew import find_heavy_keys, lookup_join
from lapsewise.operators.summaries import kpi_summary, segment_summary
from lapsewise.publishing import TablePublisher
from lapsewise.schemas import LINE_COLUMNS
from lapsewise.session import run_in_parallel
from lapsewise.sources.batches import KeyedTable
from lapsewise.sources.storage import join_path, materialize
from lapsewise.streaming.ledger import CustomerAggregateStore
from lapsewise.streaming.orders import OrderBook

# Columns that depend only on a customer's own order lines, not on the analysis date.
_DATE_INDEPENDENT_COLUMNS = {
    *LIFETIME_COLUMNS,
    *PROFILE_COLUMNS,
    "line_count",
    "customer_lifespan_days",
    "expected_reorder_days",
    "customer_segment",
}


class RiskTable:
    """Maintains risk scores incrementally, matching a full recompute after every batch.

    Lifetime measures are recomputed only for customers whose orders changed, using incrementally maintained daily
    aggregates. If the analysis date is unchanged, only those customers are rescored. Otherwise all customers are
    rescored from their stored lifetime measures and the last 180 days of order lines. Every history scan in a batch
    is bounded by order ID or by date.
    """

    columns: Sequence[str] = INDICATOR_COLUMNS

    def __init__(self, history: DataFrame, folder: str):
        self.folder = folder
        self.book = OrderBook(history, folder)
        self.days = CustomerAggregateStore(
            self.book, join_path(folder, "customer_days"), "order_date", additive_days
        )
        schema = self._scored_history().schema
        self.table = KeyedTable(
            history.sparkSession,
            join_path(folder, "customer_risk"),
            schema,
            ["customer_id"],
        )
        if self.table.last_batch() is None:
            self.table.overwrite(
                self._scored_history(as_of=_get_max_order_date(self.days.load())), 0
            )

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Apply a batch of feed events and update the risk table."""
        affected_ids, _, affected_days = self.days.update(events, batch_id)

        date_independent_cols = [
            name
            for name in self.table.schema.names
            if name in _DATE_INDEPENDENT_COLUMNS
        ]
        previous_scores = self.table.read(batch_id - 1)
        unaffected_customers = previous_scores.selectExpr(*date_independent_cols).join(
            affected_ids, "customer_id", "anti"
        )
        lifetime_measures = materialize(compute_lifetime_from_days(affected_days))
        previous_date, last_order_dates = run_in_parallel(
            previous_scores.sparkSession,
            partial(_get_analysis_date, previous_scores),
            partial(_get_last_order_dates, lifetime_measures),
        )
        analysis_date = max(last_order_dates, default=None)
        # Unaffected customers have no orders after previous_date, so scan them only if no affected customer
        # has an order on or after that date.
        if previous_date and (analysis_date is None or analysis_date < previous_date):
            analysis_date = max(
                filter(None, (analysis_date, _last_day(unaffected_customers))),
                default=None,
            )

        heavy_keys = find_heavy_keys(
            previous_scores, ["customer_id"], weight="line_count"
        )
        latest_lines = self._lines_of_last_days(
            lifetime_measures, last_order_dates, previous_date, heavy_keys, batch_id
        )
        affected_customers = _with_profiles(lifetime_measures, latest_lines).selectExpr(
            *date_independent_cols
        )
        lines = self.book.lines(batch_id)
        if analysis_date == previous_date:
            affected_lines = lookup_join(
                lines, affected_ids, "customer_id", ["order_id"], heavy_keys
            )
            self.table.replace(
                _recompute_risk_scores(
                    affected_customers, affected_lines, analysis_date
                ),
                batch_id,
                cleared=affected_ids,
            )
        else:
            self.table.overwrite(
                _recompute_risk_scores(
                    unaffected_customers.unionByName(affected_customers),
                    lines,
                    analysis_date,
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return one row per customer with at least one order line."""
        return self.table.read().drop("line_count")

    def _scored_history(self, as_of: date | None = None) -> DataFrame:
        return score_customers(self.book.history, as_of, counts_needed=True).selectExpr(
            *self.columns, "line_count"
        )

    def _lines_of_last_days(
        self,
        customers: DataFrame,
        last_order_dates: list[date],
        previous_date: date | None,
        heavy_keys: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return a superset of the order lines on each customer's last order date, as of ``batch_id``.

        The history is filtered to ``customers`` before joining the changed orders, to keep that join small.
        Dates after ``previous_date`` are not looked up in the history, since only this batch has lines on them.
        """
        historical_dates = [
            day for day in last_order_dates if previous_date and day <= previous_date
        ]
        last_orders = customers.select("customer_id", "last_order_date").filter(
            F.col("last_order_date").isin(historical_dates)
        )
        history_lines = self.book.history.filter(
            F.col("order_date").isin(historical_dates)
        )
        customer_lines = lookup_join(
            history_lines, last_orders, "customer_id", ["order_id"], heavy_keys
        )
        changes = self.book.changes.read(batch_id)
        # Use a left outer join because Spark would push an anti join down and run it on the full history.
        joined = customer_lines.alias("line").join(
            changes.alias("change"), F.expr("line.order_id = change.order_id"), "left"
        )
        unchanged_lines = joined.filter(
            "change.order_id IS NULL AND line.order_date = last_order_date"
        ).select("line.*")
        return unchanged_lines.select(*LINE_COLUMNS).union(
            extract_upsert_lines(changes).filter(
                F.col("order_date").isin(last_order_dates)
            )
        )


class RiskDashboard(RiskTable):
    """Maintains the dashboard's customer detail table and publishes its KPI and segment summaries."""

    columns = DETAIL_COLUMNS

    def __init__(self, history: DataFrame, folder: str):
        super().__init__(history, folder)
        self.publisher = TablePublisher(history.sparkSession, folder)
        if self.table.last_batch() == 0:
            self._publish_summaries(0)

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Refresh the customer table and then the two summaries."""
        super().process(events, batch_id)
        self._publish_summaries(batch_id)

    def _publish_summaries(self, batch_id: int) -> None:
        detail = self.table.read(batch_id)
        self.publisher.publish(
            kpi_summary=kpi_summary(detail), segment_summary=segment_summary(detail)
        )


def _with_profiles(customers: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Add name and location columns to ``customers``, using only the lines from their last order dates."""
    return customers.join(get_latest_profiles(latest_lines), "customer_id", "left")


def _get_max_order_date(days: DataFrame) -> date | None:
    """Return the latest order date from the stored daily aggregates, avoiding a scan of the order lines.

    Returns ``None`` if any order date is null, because scoring with an explicit as-of date would exclude those lines.
    """
    null_date_subquery = days.agg(F.bool_or(F.isnull("order_date"))).scalar()
    # Spark merges both scalar subqueries into a single scan.
    max_date, has_null_dates = (
        days.sparkSession.range(1, numPartitions=1)
        .select(latest_date_subquery(days), null_date_subquery)
        .first()
    )
    return None if has_null_dates else max_date


def _get_analysis_date(customers: DataFrame) -> date | None:
    """Return the analysis date of a stored risk table. All rows share it, so reading one is enough."""
    row = customers.select("analysis_date").dropna().first()
    return row.analysis_date if row else None


def _get_last_order_dates(customers: DataFrame) -> list[date]:
    """Collect the distinct last order dates. The result is small, with at most one entry per calendar date."""
    return customers.agg(F.collect_set("last_order_date")).first()[0]


def _last_day(customers: DataFrame) -> date | None:
    return customers.agg(F.max("last_order_date")).first()[0]


def _recompute_risk_scores(
    customers: DataFrame, lines: DataFrame, today: date | None
) -> DataFrame:
    analysis_date = F.lit(today).cast("date")
    recent_lines = lines.filter(
        F.col("order_date") >= F.date_sub(analysis_date, policy.PREVIOUS_PERIOD.oldest)
    )
    totals = aggregate_customer_totals(recent_lines, analysis_date, counts_needed=True)
    period_totals = totals.selectExpr("customer_id", *PERIOD_COUNTS, *PERIOD_SUMS)
    joined = customers.join(period_totals, "customer_id", "left").fillna(
        0, list(PERIOD_COUNTS)
    )
    enriched = joined.withColumns(
        {"analysis_date": analysis_date, "is_one_time": F.expr("total_orders = 1")}
    )
    return with_risk(with_date_dependent_measures(enriched))
