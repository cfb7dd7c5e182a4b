"""Saved tiers: nearest kept means, the same tier whoever else is there, and use in a stream."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from paneltide.operators.tier_model import TierModel, learn_tiers
from paneltide.plans.streams import panel_tiers_for_topic, raw_to_reports
from paneltide.plans.tiers import cluster_entities, complete_profiles
from paneltide.session import scratch_path
from paneltide.spec import FEATURES

MODEL = TierModel(
    {0: {"avg_co2": 1.0, "avg_co2_per_capita": 1.0, "avg_population": 5.0}, 2: {"avg_co2": 9.0, "avg_co2_per_capita": 3.0, "avg_population": 5.0}},
    {"avg_co2": 2.0, "avg_co2_per_capita": 0.5, "avg_population": 0.0})


def test_nearest_tier_and_ties(spark):
    rows = [(1.0, 1.0, 900.0, 0), (9.0, 3.0, 0.0, 2), (5.0, 2.0, 5.0, 0), (5.0, 2.01, 5.0, 2), (None, 1.0, 1.0, None)]
    found = spark.createDataFrame(rows, "avg_co2 double, avg_co2_per_capita double, avg_population double, want int")
    assert [r["got"] for r in found.select(MODEL.tier().alias("got")).collect()] == [r[3] for r in rows]
    means = found.withColumn("cluster", MODEL.tier()).select(MODEL.tier_mean("avg_co2").alias("m")).collect()
    assert [r["m"] for r in means] == [1.0, 9.0, 1.0, 9.0, None]


def test_saved_model_is_read_back(spark, sf001):
    complete = complete_profiles(spark, sf001)
    model = learn_tiers(complete)
    path = scratch_path(spark, "model")
    model.save(spark, path)
    assert TierModel.load(spark, path) == model
    few = learn_tiers(complete.limit(2))
    path = scratch_path(spark, "model")
    few.save(spark, path)
    assert TierModel.load(spark, path) == few and few.means == {}
    assert complete.select(few.tier().alias("t")).where("t IS NOT NULL").count() == 0


def record(offset: int, country: str, year: int, co2: float) -> tuple:
    """A made-up topic record of one yearly observation."""
    row = {"country": country, "year": year, "iso_code": country[:3], "population": 5.0, "gdp": 1.0, "co2": co2, "co2_per_capita": co2 / 3}
    return (None, bytearray(json.dumps(row).encode()), "t", 0, offset, dt.datetime(2026, 3, 2), 0)


def test_topic_entities_get_the_nearest_panel_tier(spark, sf001):
    panel = cluster_entities(spark, sf001).toPandas()
    means = panel.groupby("cluster")[list(FEATURES)].mean()
    deviation = panel[list(FEATURES)].std()
    found = panel_tiers_for_topic(spark, sf001).toPandas()
    assert len(found) and not found.duplicated(["country", "iso_code"]).any()
    for row in found.to_dict("records"):
        distance = (((means - [row[c] for c in FEATURES]) / deviation) ** 2).sum(axis=1)
        assert distance[row["cluster"]] == pytest.approx(distance.min())
        assert [row[f"tier_{c}"] for c in FEATURES] == pytest.approx(means.loc[row["cluster"]].tolist())


def test_raw_file_to_report_views(spark, sf001):
    report = raw_to_reports(spark, sf001).collect()
    assert {r["cluster"] for r in report} == {0, 1, 2}
    for cluster in range(3):
        values = [r["avg_co2"] for r in report if r["cluster"] == cluster]
        assert values == sorted(values, reverse=True) and len(values) <= 10
    assert [tuple(r) for r in spark.sql("SELECT * FROM top_emitters_by_cluster").collect()] == [tuple(r) for r in report]
    totals = spark.sql("SELECT cluster, country_count FROM cluster_analysis").collect()
    assert [min(10, r["country_count"]) for r in totals] == [sum(x["cluster"] == c for x in report) for c in range(3)]
