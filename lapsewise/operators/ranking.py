"""Exact percentiles and the outreach ranking, with no sort of all customers in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions import rules
from lapsewise.functions.columns import named
from lapsewise.operators.skew import heavy_keys, salted_join, with_preceding
from lapsewise.sources.storage import materialize, small_table

VALUE_PERCENTILES = {
    "sales_percentile": "lifetime_sales",
    "profit_percentile": "lifetime_profit",
}
RANKING_INPUTS = ("customer_id", "churn_risk_score", *VALUE_PERCENTILES.values())
PRIORITY_COLUMNS = (
    "retention_priority_score",
    "retention_priority_rank",
    "priority_group",
)
TOP_PRIORITY_COLUMNS = (
    "retention_priority_rank",
    "customer_name",
    "churn_risk_band",
    "inactivity_status",
    "days_since_last_order",
    "lifetime_sales",
    "recommended_retention_action",
)

# Values are ranked in blocks that each span half a percent of their magnitude. That suits skewed
# money, needs no sampling pass, and covers every 38-digit decimal with fewer than 36,000 blocks.
_BLOCKS_PER_LOG_UNIT = 200


def with_positions(
    counts: DataFrame, value: str, group: Sequence[str] = ()
) -> DataFrame:
    """Place distinct values, each with its number of ``ties``, in rising order.

    Adds ``below``, the number of rows with a smaller value, and ``population``, the number with any value.
    """
    block = f"coalesce(int(signum({value}) * log1p(abs({value})) * {_BLOCKS_PER_LOG_UNIT}), 0) AS block"
    placed = with_preceding(
        counts.selectExpr("*", block),
        group,
        [value],
        below=("sum", f"nvl2({value}, ties, 0)"),
    )
    return placed.withColumnRenamed("below_overall", "population")


def with_percentiles(
    customers: DataFrame,
    columns: Mapping[str, str] = VALUE_PERCENTILES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add, for each ``name: column``, the mean rank among ties over the number of non-null values.

    So 10, 20, 20 and 40 give 0.25, 0.625, 0.625 and 1, which neither ``percent_rank`` nor
    ``cume_dist`` does. Ties are counted before anything is sorted, and all columns, which must share a type,
    are ranked and joined back together. ``customers`` has a row per id and is read twice; pass a stored table.
    """
    # Structs compare equal where their fields are null, so null groups and values join like any others.
    scope = "".join(f", {name}" for name in within)
    keys = (
        f"struct(struct({measure} AS measure{scope}) AS scope, {column} AS value)"
        for measure, column in enumerate(columns.values())
    )
    cells = customers.selectExpr("*", f"explode(array({', '.join(keys)})) AS ranked")
    counts = cells.groupBy("ranked").agg(*named(ties="count(*)"))
    heavy = heavy_keys(counts, ["ranked"], weight="ties")
    percentiles = with_positions(
        counts.selectExpr("*", "ranked.*"), "value", ["scope"]
    ).selectExpr(
        "ranked",
        "nvl2(value, try_divide(below + (ties + 1) / 2, population), NULL) AS percentile",
    )
    side_by_side = {
        name: f"max(percentile) FILTER (WHERE ranked.scope.measure = {measure})"
        for measure, name in enumerate(columns)
    }
    carried = {
        name: f"first(`{name}`)" for name in customers.columns if name != "customer_id"
    }
    placed = salted_join(cells, percentiles, ["ranked"], heavy, ["customer_id"], "left")
    return placed.groupBy("customer_id").agg(*named(**carried, **side_by_side))


def with_priority_score(customers: DataFrame) -> DataFrame:
    """Add the priority score to customers that carry a risk score and the two value percentiles."""
    terms = map(F.col, ("churn_risk_score", *VALUE_PERCENTILES))
    return customers.withColumn(
        "retention_priority_score", rules.priority_score(*terms)
    )


def with_priority_rank(customers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add priority score, dense rank and work group, among all customers or per ``within`` group.

    ``customers`` is read several times; pass a stored table. A rounded score has about 10,000
    possible values, so ranks are taken over the distinct scores and joined back.
    """
    scored = with_priority_score(with_percentiles(customers, within=within))
    return _with_ranks(materialize(scored.drop(*VALUE_PERCENTILES)), within)


def _with_ranks(scored: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    keyed = scored.withColumn("ranked", F.struct(*within, "retention_priority_score"))
    best_first = Window.partitionBy(*(f"ranked.{name}" for name in within)).orderBy(
        F.desc("ranked.retention_priority_score")
    )
    scores = keyed.groupBy("ranked").count()
    rank = F.dense_rank().over(best_first).alias("retention_priority_rank")
    group = rules.priority_group(F.col("retention_priority_rank"))
    ranks = scores.select("ranked", rank).withColumn("priority_group", group)
    if not within:
        return keyed.join(F.broadcast(ranks), "ranked").drop("ranked")
    heavy = heavy_keys(scores, ["ranked"], weight="count")
    return salted_join(keyed, ranks, ["ranked"], heavy, ["customer_id"]).drop("ranked")


def priority_order() -> list[Column]:
    """The order in which the team works: by priority, the more valuable customer first."""
    return [
        F.desc("retention_priority_score"),
        F.desc_nulls_last("lifetime_sales"),
        F.asc("customer_id"),
    ]


def ranked_detail(detail: DataFrame) -> DataFrame:
    """:func:`with_priority_rank` for a wide stored table: four columns are ranked, and joined back once.

    The scores need not be stored: the ranks and the join both read the shuffle that gathered the percentiles by id.
    """
    scored = with_priority_score(with_percentiles(detail.select(*RANKING_INPUTS)))
    ranks = _with_ranks(scored.select("customer_id", "retention_priority_score"))
    return ranks.join(detail, "customer_id", "left").selectExpr(
        *detail.columns, *PRIORITY_COLUMNS
    )


def priority_rank(detail: DataFrame) -> DataFrame:
    """All customers with their priority score, rank and group, in outreach order."""
    return ranked_detail(materialize(detail)).orderBy(*priority_order())


def first_priorities(scored: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` of customers that already carry a priority score.

    Every higher score is itself among the first ``k``, so their ranks need no other rows.
    """
    rank = F.dense_rank().over(Window.orderBy(F.desc("retention_priority_score")))
    first = (
        scored.orderBy(*priority_order())
        .limit(k)
        .withColumn("retention_priority_rank", rank)
    )
    return first.orderBy(*priority_order()).select(*TOP_PRIORITY_COLUMNS)


def top_priorities(detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers to contact first. As in :func:`shortlist`, only they are described in full."""
    scored = with_priority_score(
        with_percentiles(materialize(detail.select(*RANKING_INPUTS)))
    )
    first = (
        scored.orderBy(*priority_order())
        .limit(k)
        .select("customer_id", "retention_priority_score")
    )
    rows = first.collect()
    described = detail.filter(
        F.col("customer_id").isin([row.customer_id for row in rows])
    )
    return first_priorities(
        described.join(
            small_table(detail.sparkSession, rows, first.schema), "customer_id"
        ),
        k,
    )


def shortlist(
    customers: DataFrame, pick: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``pick(customers)`` for a top-k ``pick``, without describing the customers who are not picked.

    The first pass covers everybody but computes only the sort keys. In the second, the k ids reach the
    scans, so names, places and distinct counts are worked out from those customers' lines alone.
    """
    picked = [
        row.customer_id for row in pick(customers).select("customer_id").collect()
    ]
    return pick(customers.filter(F.col("customer_id").isin(picked)))
