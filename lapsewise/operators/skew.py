"""Joins and running totals that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import alias_columns
from lapsewise.sources.storage import materialize

# A heavy key is split into salt buckets of about ROWS_PER_SLICE rows. Only the HEAVY_KEY_LIMIT most frequent
# keys are salted; every other key holds less than 1 / HEAVY_KEY_LIMIT of the rows and is joined unsalted.
ROWS_PER_SLICE = 10_000
MAX_SALT_BUCKETS = 16_384
HEAVY_KEY_LIMIT = 2_000

# Order lines have no primary key and may have millions of duplicates, so the salt includes the input
# partition id. It stays deterministic because a retried task reads the same input split.
LINE_SALT_EXPRS = ("order_id", "spark_partition_id()")

# A million rows with a key and a few small columns take tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

DAYS_PER_BIN = 64

_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the keys with too many rows for one task, each with its salt bucket count in ``slices``.

    If ``df`` is already aggregated to one row per key, ``weight`` names its row count column.
    """
    if weight is None:
        df, weight = df.groupBy(*keys).count(), "count"
    bucket_counts = df.filter(f"{weight} > {ROWS_PER_SLICE}").selectExpr(
        *keys,
        f"int(least(ceil({weight} / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS})) AS slices",
    )
    return bucket_counts.orderBy(F.desc("slices"), *keys).limit(HEAVY_KEY_LIMIT)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    heavy_keys: DataFrame,
    salt_exprs: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` for an inner or left join, salting the heavy keys of ``left``.

    Left rows with a heavy key are bucketed by the hash of ``salt_exprs``, and the matching right rows are
    replicated to every bucket. The hash is deterministic, so a retried task assigns the same buckets.
    ``heavy_keys`` comes from :func:`find_heavy_keys`, whose row limit bounds the broadcast size.
    """
    salt_col = _unique_column_name("slice", left, right)
    num_buckets_col = _unique_column_name("slices", left, right)

    def with_salt(df: DataFrame, bucket_sql: str) -> DataFrame:
        joined = df.join(
            F.broadcast(heavy_keys.withColumnRenamed("slices", num_buckets_col)),
            list(on),
            "left",
        )
        return joined.withColumn(salt_col, F.expr(bucket_sql)).drop(num_buckets_col)

    salted_left = with_salt(
        left, f"coalesce(pmod(hash({', '.join(salt_exprs)}), {num_buckets_col}), 0)"
    )
    replicated_right = with_salt(
        right, f"explode(sequence(0, coalesce({num_buckets_col}, 1) - 1))"
    )
    return salted_left.join(replicated_right, [*on, salt_col], how).drop(salt_col)


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it collides with no column in ``dfs``, ignoring their case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is small enough. Assumes a few fixed-width columns."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_exprs: Sequence[str],
    heavy_keys: DataFrame | None = None,
) -> DataFrame:
    """Inner join ``df`` to a narrow lookup table that is often small.

    Counts ``lookup`` and broadcasts it if it is small, which avoids shuffling ``df``; otherwise falls back
    to a salted join. Pass ``heavy_keys`` if they are already known, to avoid counting ``df``.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key)
    return salted_join(
        df,
        lookup,
        [key],
        find_heavy_keys(df, [key]) if heavy_keys is None else heavy_keys,
        salt_exprs,
    )


def range_join_orders(
    orders: DataFrame, windows: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join each row of ``orders`` to the same customer's windows that contain its ``order_date``.

    A window runs from ``first_day`` to ``last_day`` inclusive, in days since the Unix epoch. Both sides are
    binned by date, so an order is compared only with the few windows that overlap its bin. Heavy bins are
    counted on ``lines``, the source of ``orders``, because it is cheaper to read a second time.
    """
    join_keys = ["customer_id", "bin"]
    order_bin_sql = f"unix_date(order_date) div {DAYS_PER_BIN} AS bin"
    binned_windows = windows.filter("first_day <= last_day").selectExpr(
        "*",
        f"explode(sequence(first_day div {DAYS_PER_BIN}, last_day div {DAYS_PER_BIN})) AS bin",
    )
    heavy_keys = find_heavy_keys(lines.selectExpr("*", order_bin_sql), join_keys)
    candidates = salted_join(
        orders.selectExpr("*", order_bin_sql),
        binned_windows,
        join_keys,
        heavy_keys,
        LINE_SALT_EXPRS,
    )
    matches = candidates.filter(
        "unix_date(order_date) >= first_day AND unix_date(order_date) <= last_day"
    )
    return matches.drop("bin", "first_day", "last_day")


def with_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order``, add the partition id as ``block``, and materialize the result.

    Blocks are about equal in size for any key type and distribution, provided ``order`` is unique per row.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **measures: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over each row's preceding rows in its group, without sorting a group in one task.

    Each measure is ``(function, expression)``, where the function is ``sum``, ``min`` or ``max``. It adds
    ``<name>`` over the preceding rows (an empty sum is 0) and ``<name>_overall`` over the whole group.

    ``df`` needs a ``block`` column that is non-decreasing in ``order``; neither it nor the group columns may
    be null. Blocks are processed in parallel, and only their totals are accumulated per group.
    """
    block_keys = [*group, "block"]
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    in_block_spec = f"PARTITION BY {', '.join(block_keys)} ORDER BY {', '.join(order)}"
    cross_block_spec = (
        f"PARTITION BY {', '.join(group)} ORDER BY block" if group else "ORDER BY block"
    )

    in_block_exprs = {}
    block_total_exprs = {}
    cross_block_exprs = {}
    merged_columns = {}
    for name, (agg_func, value_sql) in measures.items():
        in_block_exprs[name] = (
            f"{agg_func}({value_sql}) OVER ({in_block_spec} {preceding_frame})"
        )
        block_total_exprs[name] = f"{agg_func}({value_sql})"
        cross_block_exprs[f"{name}_carried"] = (
            f"{agg_func}({name}) OVER ({cross_block_spec} {preceding_frame})"
        )
        cross_block_exprs[f"{name}_overall"] = (
            f"{agg_func}({name}) OVER ({cross_block_spec} {unbounded_frame})"
        )
        merged_columns[name] = F.expr(
            _MERGE_TEMPLATES[agg_func].format(f"{name}_carried", name)
        )

    block_offsets = (
        df.groupBy(*block_keys)
        .agg(*alias_columns(**block_total_exprs))
        .select(*block_keys, *alias_columns(**cross_block_exprs))
    )
    return (
        df.select("*", *alias_columns(**in_block_exprs))
        .join(block_offsets, block_keys)
        .withColumns(merged_columns)
    )
