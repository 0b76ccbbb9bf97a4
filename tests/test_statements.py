"""Tests that each job with a reference SQL query returns exactly the same result as that query."""

from importlib.resources import files

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from lapsewise.operators import cadence, linking, skew
from lapsewise.plans.catalog import JOBS

SQL_JOBS = [
    name
    for name in JOBS
    if files("lapsewise.plans.sql").joinpath(f"{name}.sql").is_file()
]
ORDERED_JOBS = {
    "action_summary",
    "priority_rank",
    "risk_band_exposure",
    "top_priorities",
    "top_revenue_at_risk",
    "top_risk_customers",
}
SPLITTING_JOBS = (
    "campaign_attribution",
    "campaign_lift_by_band",
    "campaign_responses",
    "clean_orders",
    "critical_customer_orders",
    "incremental_risk_refresh",
    "linked_accounts",
    "matched_campaign_effect",
    "order_line_conflicts",
    "order_sequence",
    "outreach_budget_plan",
    "percentile_rank",
    "regional_priority_rank",
    "scan_orders",
    "stream_campaign_conversions",
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def inspecting(spark):
    """Yield a session that checks the physical plan for unscalable operators before each Parquet write."""
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    session.conf.set("tests.inspectWrites", "true")

    def check_plan_and_write(writer, *args, **kwargs):
        if writer._spark.conf.get("tests.inspectWrites", None):
            assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield session


def test_plan_check_rejects_cross_join_write(inspecting, tmp_path):
    with pytest.raises(AssertionError):
        inspecting.range(9).crossJoin(inspecting.range(9).toDF("other")).write.parquet(
            str(tmp_path / "pairs")
        )


@pytest.fixture(scope="class")
def as_on_a_cluster(spark):
    """Yield a session with auto-broadcast and partition coalescing disabled, treating keys with 3+ rows as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        for module in (skew, cadence, linking):
            patch.setattr(module, "ROWS_PER_SLICE", 2)
        patch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
        yield session
