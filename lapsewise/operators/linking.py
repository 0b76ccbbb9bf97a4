"""Entity resolution: link accounts that belong to the same buyer by matching on name and location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise import policy
from lapsewise.functions.columns import alias_columns
from lapsewise.operators.skew import ROWS_PER_SLICE, find_heavy_keys, salted_join
from lapsewise.sources.storage import materialize

IDENTITY_COLUMNS = ["customer_name", "state", "city"]


def build_account_links(lines: DataFrame) -> DataFrame:
    """Link each account to the smallest account id that matches it on all identity columns.

    An identity shared by n accounts produces n - 1 links rather than one per pair.
    """
    has_full_identity = " AND ".join(f"{name} != ''" for name in IDENTITY_COLUMNS)
    account_identities = (
        lines.filter(f"customer_id IS NOT NULL AND {has_full_identity}")
        .select(*IDENTITY_COLUMNS, "customer_id")
        .distinct()
    )
    match_groups = account_identities.groupBy(*IDENTITY_COLUMNS).agg(
        *alias_columns(parent="min(customer_id)", accounts="count(*)")
    )
    match_groups = match_groups.filter("accounts > 1")
    links = salted_join(
        account_identities,
        match_groups,
        IDENTITY_COLUMNS,
        find_heavy_keys(match_groups, IDENTITY_COLUMNS, "accounts"),
        ["customer_id"],
    )
    return links.filter("customer_id != parent").selectExpr(
        "customer_id AS child", "parent"
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each child to the smallest id in its connected component, given links with ``child > parent``.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The number of links never grows, and a chain of n accounts takes about
    log n iterations. Each iteration is materialized, so losing an executor recomputes only part of that iteration.
    """
    while True:
        links = materialize(links.distinct())
        endpoints = links.unpivot([], ["child", "parent"], "role", "account")
        degrees = endpoints.groupBy("account").agg(
            *alias_columns(links="count(*)", is_child="bool_or(role = 'child')")
        )
        # Converged once every child has degree 1, meaning it has one parent and no children of its own.
        not_converged, max_degree = degrees.selectExpr(
            "bool_or(is_child AND links > 1)", "max(links)"
        ).first()
        if not not_converged:
            return links

        is_skewed = max_degree > ROWS_PER_SLICE
        grandparents = _with_min_parent(links, "parent", is_skewed)
        links = grandparents.selectExpr(
            "child", "coalesce(least, parent) AS parent"
        ).distinct()
        links = _with_min_parent(links, "child", is_skewed).selectExpr(
            "if(parent = least, child, parent) AS child", "least AS parent"
        )


def _with_min_parent(links: DataFrame, join_key: str, is_skewed: bool) -> DataFrame:
    """Add ``least``, the smallest parent of the account in each link's ``join_key`` column, or null if it has none."""
    min_parents = (
        links.groupBy("child")
        .agg(*alias_columns(least="min(parent)"))
        .withColumnRenamed("child", join_key)
    )
    if is_skewed:
        return salted_join(
            links,
            min_parents,
            [join_key],
            find_heavy_keys(links, [join_key]),
            ["child", "parent"],
            "left",
        )
    return links.join(min_parents, join_key, "left")


def linked_accounts(lines: DataFrame) -> DataFrame:
    """Group accounts into buyers and flag false churn: lapsed accounts whose buyer is still active on another."""
    components = find_connected_components(
        build_account_links(lines)
    ).withColumnRenamed("child", "customer_id")
    last_orders = lines.groupBy("customer_id").agg(
        *alias_columns(last_order_date="max(order_date)")
    )
    accounts = materialize(
        last_orders.join(components, "customer_id", "left").selectExpr(
            "customer_id",
            "coalesce(parent, customer_id) AS buyer_id",
            "last_order_date",
        )
    )
    buyers = accounts.groupBy("buyer_id").agg(
        *alias_columns(
            linked_count="count(*)", buyer_last_order_date="max(last_order_date)"
        )
    )
    heavy_keys = find_heavy_keys(
        components.selectExpr("parent AS buyer_id"), ["buyer_id"]
    )
    lapse_cutoff = F.date_sub(
        accounts.agg(F.max("last_order_date")).scalar(), policy.LAPSE_DAYS
    )
    false_churn = (F.col("last_order_date") < lapse_cutoff) & (
        F.col("buyer_last_order_date") >= lapse_cutoff
    )
    return salted_join(
        accounts, buyers, ["buyer_id"], heavy_keys, ["customer_id"]
    ).select(
        "customer_id",
        "buyer_id",
        "linked_count",
        "last_order_date",
        "buyer_last_order_date",
        false_churn.alias("false_churn"),
    )
