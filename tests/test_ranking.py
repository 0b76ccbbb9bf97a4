"""Tests for percentile and priority ranking against pandas, and for campaign control group sampling."""

import random
from decimal import Decimal

import pandas as pd
import pytest

from lapsewise.operators import ranking
from lapsewise.operators.campaigns import campaign_audience
from lapsewise.plans import campaigns, dashboard
from lapsewise.plans.sql import render_sql
from lapsewise.schemas import CAMPAIGN_CONTACTS
from lapsewise.sources.storage import materialize, create_small_df
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("within", [[], ["region"]])
def test_priority_ranks_match_pandas_with_many_ties(spark, settings, within):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)

    def generate_amount():
        return rng.choice(
            [
                None,
                Decimal(0),
                Decimal(rng.randrange(-300, 10 ** rng.randint(1, 12))).scaleb(-2),
            ]
        )

    rows = [
        (
            n,
            rng.choice([None, "", "North"]),
            5 * rng.randrange(19),
            generate_amount(),
            generate_amount(),
        )
        for n in range(36_000)
    ]
    schema = (
        "customer_id bigint, region string, churn_risk_score int, "
        "lifetime_sales decimal(38,2), lifetime_profit decimal(38,2)"
    )

    actual = ranking.with_priority_rank(
        materialize(create_small_df(spark, rows, schema)), within
    ).toPandas()

    group_key = (
        actual.region.fillna("unknown") if within else pd.Series(0, index=actual.index)
    )
    percentiles = (
        actual[["lifetime_sales", "lifetime_profit"]]
        .astype(float)
        .groupby(group_key)
        .rank(pct=True)
        .fillna(0)
    )
    expected_scores = (
        actual.churn_risk_score * 0.55
        + percentiles.lifetime_sales * 30
        + percentiles.lifetime_profit * 15
    ).round(2)
    assert sorted(actual.customer_id) == list(range(len(rows)))
    assert (actual.retention_priority_score == expected_scores).all()
    assert (
        actual.retention_priority_rank
        == (-expected_scores).groupby(group_key).rank(method="dense")
    ).all()


def test_regional_priorities_are_partitioned_by_region(spark, awkward_dir, tmp_path):
    ranked = dashboard.regional_priority_rank(spark, awkward_dir, str(tmp_path))

    partitions = [
        pd.read_parquet(path)
        for path in (tmp_path / "regional_priorities").glob("list=*")
    ]
    assert len(partitions) == ranked.select("region").distinct().count()
    assert all(
        df.region.nunique(dropna=False) == 1 and df.retention_priority_rank.min() == 1
        for df in partitions
    )


def test_audience_selects_high_risk_customers_not_recently_treated(spark, awkward_dir):
    audience = campaigns.campaign_audience(spark, awkward_dir)

    _, expected = run_sql(render_sql("campaign_candidates"), awkward_dir)
    assert_same_rows(audience.drop("arm").collect(), expected)
    for _, arms in audience.toPandas().groupby("churn_risk_band").arm:
        assert (arms == "control").sum() == len(arms) // 10


def test_control_group_is_stratified_ten_percent_sample_determined_by_seed(spark):
    ranked = spark.range(4_019).selectExpr(
        "id AS customer_id",
        "DATE '2024-03-30' AS analysis_date",
        "if(id % 2 = 0, 'High Risk', 'Critical Risk') AS churn_risk_band",
        "'Call' AS recommended_retention_action",
        "int(id) AS retention_priority_rank",
    )

    def sample_control_ids(customers, seed):
        audience = campaign_audience(
            customers, create_small_df(spark, [], CAMPAIGN_CONTACTS), seed
        )
        return {row.customer_id for row in audience.where("arm = 'control'").collect()}

    control_ids = sample_control_ids(ranked, seed=1)

    assert [sum(n % 2 == band for n in control_ids) for band in (0, 1)] == [201, 200]
    assert 0.4 < sum(n < 2_010 for n in control_ids) / len(control_ids) < 0.6
    assert sample_control_ids(ranked.repartition(5), seed=1) == control_ids
    assert len(sample_control_ids(ranked, seed=2) & control_ids) < 100
