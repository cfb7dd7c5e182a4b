"""Physical plans keep the properties that matter on large inputs."""

from __future__ import annotations

from paneltide.plans import profiling, tiers


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_reads_only_the_columns_it_needs(spark, sf001):
    plan = plan_text(profiling.dataset_summary(spark, sf001))
    assert "ReadSchema: struct<country:string,year:int>" in plan


def test_profiles_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = plan_text(tiers.entity_profiles(spark, sf001))
    assert "partial_avg" in plan and "partial_count" in plan
