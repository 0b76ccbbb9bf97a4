"""Cohort retention and monthly KPIs, maintained incrementally from order change events.

Both are additive over customers. Each batch subtracts the affected customers' previous contributions and adds
their new ones, which also reassigns a customer's cohort when their first order changes.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lapsewise.functions.amounts import amount_sum_sql
from lapsewise.functions.columns import alias_columns
from lapsewise.functions.rounding import EXACT_MONEY_TYPE, MONEY_TYPE
from lapsewise.operators import cohorts
from lapsewise.operators.comparisons import diff_monthly_kpis
from lapsewise.sources.batches import KeyedTable
from lapsewise.sources.storage import join_path
from lapsewise.streaming.ledger import CustomerAggregateStore, apply_deltas
from lapsewise.streaming.orders import OrderBook


def _create_customer_month_store(
    history: DataFrame, folder: str, agg_exprs: Mapping[str, str]
) -> CustomerAggregateStore:
    def aggregate_lines(lines: DataFrame) -> DataFrame:
        return cohorts.group_by_customer_month(lines).agg(
            *alias_columns(lines="count(*)", **agg_exprs)
        )

    return CustomerAggregateStore(
        OrderBook(history, folder),
        join_path(folder, "customer_months"),
        "order_month",
        aggregate_lines,
    )


class RetentionTable:
    """Maintains the cohort retention table."""

    def __init__(self, history: DataFrame, folder: str):
        self.folder = folder
        self.months = _create_customer_month_store(history, folder, {})
        schema = cohorts.monthly_retention(history).schema
        keys = ["cohort_month", "activity_month"]
        self.table = KeyedTable(
            history.sparkSession, join_path(folder, "monthly_retention"), schema, keys
        )
        if self.table.last_batch() is None:
            self.table.overwrite(
                cohorts.compute_retention_rates(
                    cohorts.aggregate_cohort_cells(self.months.load())
                ),
                0,
            )

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Apply a batch of feed events, dropping cells and cohorts with no remaining customers."""
        update = self.months.update(events, batch_id)
        before = cohorts.aggregate_cohort_cells(update.before)
        after = cohorts.aggregate_cohort_cells(update.after)
        cells = apply_deltas(
            self.table.keys, self.table.read(batch_id - 1), after, before
        )
        self.table.overwrite(
            cohorts.compute_retention_rates(cells.filter("retained_customers > 0")),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per cohort and month with activity."""
        return self.table.read()


class MonthlyKpiTable:
    """Maintains the published monthly KPIs, rewriting only the months that changed in each batch.

    Non-null counts are tracked alongside sums so that a sum reverts to null when its last value is removed.
    """

    _MONTH_SUMS = {
        "monthly_orders": "count(DISTINCT order_id)",
        "sales": f"CAST({amount_sum_sql('sales')} AS {EXACT_MONEY_TYPE})",
        "profit": f"CAST({amount_sum_sql('profit')} AS {EXACT_MONEY_TYPE})",
        "sales_count": "count(sales)",
        "profit_count": "count(profit)",
    }

    def __init__(self, history: DataFrame, folder: str):
        spark = history.sparkSession
        self.folder = folder
        self.months = _create_customer_month_store(history, folder, self._MONTH_SUMS)
        totals = self._totals(self.months.table.read())
        self.totals = KeyedTable(
            spark, join_path(folder, "monthly_totals"), totals.schema, ["order_month"]
        )
        self.table = KeyedTable(
            spark,
            join_path(folder, "monthly_kpis"),
            self._kpis(totals).schema,
            ["order_month"],
        )
        if self.table.last_batch() is None:
            self.table.overwrite(
                self._kpis(self.totals.overwrite(self._totals(self.months.load()), 0)),
                0,
            )

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Apply a batch of feed events and merge the changed months into the published table."""
        update = self.months.update(events, batch_id)
        before = self._totals(update.before)
        after = self._totals(update.after)
        totals = apply_deltas(
            ["order_month"], self.totals.read(batch_id - 1), after, before
        )
        updated_kpis = self._kpis(
            self.totals.overwrite(totals.filter("active_customers > 0"), batch_id)
        )
        changes = diff_monthly_kpis(self.table.read(batch_id - 1), updated_kpis)
        self.table.replace(
            changes.filter("change != 'deleted'"),
            batch_id,
            cleared=changes.filter("change = 'deleted'"),
        )

    def result(self) -> DataFrame:
        """Return one row per month with at least one order line."""
        return self.table.read()

    @staticmethod
    def _totals(customer_months: DataFrame) -> DataFrame:
        rounded = customer_months.selectExpr(
            "*",
            f"CAST(if(sales_count > 0, sales, NULL) AS {MONEY_TYPE}) AS monthly_sales",
            f"CAST(if(profit_count > 0, profit, NULL) AS {MONEY_TYPE}) AS monthly_profit",
        )
        count_exprs = {
            "sales_count": "count(monthly_sales)",
            "profit_count": "count(monthly_profit)",
        }
        months_with_history = cohorts.with_customer_month_history(rounded)
        return months_with_history.groupBy("order_month").agg(
            *alias_columns(**cohorts.MONTHLY_KPIS, **count_exprs)
        )

    @staticmethod
    def _kpis(totals: DataFrame) -> DataFrame:
        amount_exprs = {
            "total_sales": "if(sales_count > 0, total_sales, NULL)",
            "total_profit": "if(profit_count > 0, total_profit, NULL)",
        }
        return totals.select(
            "order_month",
            *alias_columns(
                **{name: amount_exprs.get(name, name) for name in cohorts.MONTHLY_KPIS}
            ),
        )
