"""Tests that results stay correct and partitions stay balanced under data skew."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewise.operators import cadence, linking
from lapsewise.operators.changes import apply_changes
from lapsewise.operators.skew import (
    find_heavy_keys,
    salted_join,
    with_preceding_aggregates,
    with_range_blocks,
)
from lapsewise.plans import customers, dashboard
from lapsewise.schemas import LINE_COLUMNS
from lapsewise.sources.orders import to_order_lines
from lapsewise.sources.storage import create_small_df
from lapsewise.streaming.orders import OrderTable
from tests.building import (
    make_feed_event,
    create_order_feed_df,
    make_order_line,
    create_order_lines_df,
)
from tests.comparing import assert_same_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_heavy_key(
    spark, settings, how
):
    settings(SHUFFLE_JOIN_CONF)
    left_df = spark.range(600_000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 999, 0)) AS key"
    )
    right_df = spark.range(1_000).selectExpr("id % 500 AS key", "id AS value")

    salted = salted_join(
        left_df, right_df, ["key"], find_heavy_keys(left_df, ["key"]), ["id"], how
    )

    unsalted = left_df.join(right_df, "key", how)
    checksum_exprs = ("count(*)", "sum(hash(id, key, value))")
    assert (
        salted.selectExpr(*checksum_exprs).first()
        == unsalted.selectExpr(*checksum_exprs).first()
    )
    assert (
        max_partition_fraction(salted) < 0.25 < 0.5 < max_partition_fraction(unsalted)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "in_rows, in_table",
    [("slice", "slices"), ("Slices", "SLICE"), ("slices_", "slices")],
)
def test_salted_join_preserves_columns_that_collide_with_salt_column_names(
    spark, how, in_rows, in_table
):
    left_df = spark.range(40).selectExpr(
        "id % 4 AS key", "id", f"id + 100 AS {in_rows}"
    )
    right_df = spark.range(3).selectExpr("id AS key", f"id + 200 AS {in_table}")
    heavy_keys = create_small_df(spark, [(1, 5)], "key long, slices int")

    salted = salted_join(left_df, right_df, ["key"], heavy_keys, ["id"], how)

    unsalted = left_df.join(right_df, "key", how)
    assert salted.columns == unsalted.columns
    assert_same_rows(salted.collect(), unsalted.collect())


def test_preceding_aggregates_match_window_functions(spark, settings):
    settings(SHUFFLE_JOIN_CONF)
    df = spark.range(3_000).selectExpr(
        "id", "least(id % 9, 2) AS team", "nullif(pmod(hash(id), 999), 7) AS amount"
    )
    blocked_df = with_range_blocks(df, ["team", "id"])

    actual = with_preceding_aggregates(
        blocked_df,
        ["team"],
        ["id"],
        **{name: (name, "amount") for name in ("sum", "min", "max")},
    )

    team_window = Window.partitionBy("team")
    preceding_window = team_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_sum, running_min, running_max = (
        agg_func("amount").over(preceding_window) for agg_func in (F.sum, F.min, F.max)
    )
    expected = df.select(
        "id",
        F.zeroifnull(running_sum),
        running_min,
        running_max,
        F.sum("amount").over(team_window),
    )
    assert_same_rows(
        actual.select("id", "sum", "min", "max", "sum_overall").collect(),
        expected.collect(),
    )
    assert (
        max(row["count"] for row in blocked_df.groupBy("block").count().collect()) < 600
    )


def test_order_sequence_distributes_duplicate_lines_and_assigns_gap_to_only_one(
    spark, settings
):
    settings(SHUFFLE_JOIN_CONF)
    duplicates = (
        create_order_lines_df(spark, [make_order_line(1, 2, 0)])
        .selectExpr("*", "explode(sequence(1, 400001)) AS n")
        .drop("n")
    )

    sequence = cadence.order_sequence(
        duplicates.union(create_order_lines_df(spark, [make_order_line(1, 1, 5)]))
    )

    gap_counts = sequence.groupBy(
        F.datediff("order_date", "previous_order_date")
    ).count()
    assert dict(gap_counts.collect()) == {None: 1, 5: 1, 0: 400_000}
    assert max_partition_fraction(sequence) < 0.3


@pytest.mark.parametrize("path", ["overlay", "stored table"])
def test_applying_changes_uses_aqe_skew_join_for_large_order(
    spark, settings, tmp_path, capsys, path
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    default_columns = dict(zip(LINE_COLUMNS, map(F.lit, make_order_line(1, 1, 0))))
    overrides = {"order_id": F.expr("if(id < 2000, id, -1)"), "sales": "id"}
    history = to_order_lines(spark.range(60_000), default_columns | overrides)
    feed = create_order_feed_df(
        spark,
        [
            make_feed_event(order_id, "cancelled", 1, order_id)
            for order_id in range(100)
        ],
    )
    if path == "overlay":
        merged = apply_changes(history, feed)
    else:
        table = OrderTable(history, str(tmp_path))
        table.process(feed, 1)
        merged = table.result()

    count_df = merged.agg(F.count("sales"))

    assert count_df.collect() == [(59_900,)]
    count_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((1_500, leaf) for leaf in range(1_000, 1_500)),
        *(tuple(rng.sample(range(2_000, 2_300), 2)) for _ in range(200)),
    ]
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(account, {account}) for account in edge))
        components |= dict.fromkeys(merged, merged)

    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "child bigint, parent bigint"
    )

    expected = [
        (account, min(component))
        for account, component in components.items()
        if account != min(component)
    ]
    assert_same_rows(linking.find_connected_components(edges_df).collect(), expected)


def test_kpi_summary_uses_one_hash_shuffle_and_prunes_string_columns(
    spark, small_dir, capsys
):
    dashboard.kpi_summary(spark, small_dir).explain("formatted")

    plan = capsys.readouterr().out
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1
    assert not re.search(r"ReadSchema: .*string|Window|Join", plan)


def test_risk_indicators_use_three_scans_and_three_shuffles(spark, small_dir, capsys):
    customers.risk_indicators(spark, small_dir).explain("formatted")

    plan = capsys.readouterr().out
    assert (plan.count("ReadSchema"), plan.count("Arguments: hashpartitioning")) == (
        3,
        3,
    )


def test_star_schema_kpis_join_source_tables_once(spark, small_dir, written_plans):
    kpis = dashboard.star_schema_kpis(spark, small_dir)

    assert "".join(written_plans).count("lineitem.parquet") == 1
    assert not any("lineitem" in file for file in kpis.inputFiles())
