"""Additive aggregates per customer and period, maintained incrementally by applying each batch's deltas."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lapsewise.functions.columns import alias_columns
from lapsewise.operators.changes import extract_upsert_lines
from lapsewise.sources.batches import KeyedTable
from lapsewise.sources.storage import materialize
from lapsewise.streaming.orders import OrderBook


class AggregateUpdate(NamedTuple):
    """The affected customer IDs (``touched``) and all their aggregate rows ``before`` and ``after`` a batch."""

    touched: DataFrame
    before: DataFrame
    after: DataFrame


class CustomerAggregateStore:
    """Stores aggregates of the order lines in ``order_store``, keyed by customer and ``period_col``.

    ``aggregate_fn`` must return a ``lines`` count and may add other additive measures. Orders are replaced
    as a whole, so even a distinct order count is additive. Each customer has at most one row per period,
    so a new order from a large account does not require rescanning its earlier orders.
    """

    def __init__(
        self,
        order_store: OrderBook,
        path: str,
        period_col: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        self.book = order_store
        self._keys = ("customer_id", period_col)
        self._totals = aggregate_fn
        self.table = KeyedTable(
            order_store.history.sparkSession,
            path,
            aggregate_fn(order_store.history).schema,
            ["customer_id"],
        )

    def load(self, batch_id: int = 0) -> DataFrame:
        """Rebuild, store and return the aggregates from all order lines as of ``batch_id``."""
        return self.table.overwrite(self._totals(self.book.lines(batch_id)), batch_id)

    def update(self, events: DataFrame, batch_id: int) -> AggregateUpdate:
        """Apply a batch of feed events, running a full load first if the table has never been written."""
        if self.table.last_batch() is None:
            self.load(batch_id - 1)
        changes = self.book.record(events, batch_id)
        retractions = _negate_measures(
            self._totals(self.book.replaced_lines(changes, batch_id)), self._keys
        )
        deltas = materialize(
            self._totals(extract_upsert_lines(changes)).union(retractions)
        )
        affected_ids = deltas.select("customer_id").distinct()
        before = self.table.read(batch_id - 1).join(affected_ids, "customer_id", "semi")
        after = apply_deltas(self._keys, before, deltas).filter("lines > 0")
        return AggregateUpdate(
            affected_ids,
            before,
            self.table.replace(after, batch_id, cleared=affected_ids),
        )


def apply_deltas(
    keys: Sequence[str],
    current: DataFrame,
    added: DataFrame,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Compute ``current + added - removed`` per key for every non-key column of ``added``."""
    measures = [name for name in added.columns if name not in keys]
    combined = current.selectExpr(*keys, *measures).unionByName(added)
    if removed is not None:
        combined = combined.union(_negate_measures(removed, keys))
    return combined.groupBy(*keys).agg(
        *alias_columns(**{name: f"sum({name})" for name in measures})
    )


def _negate_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *keys, *(f"-{name} AS {name}" for name in df.columns if name not in keys)
    )
