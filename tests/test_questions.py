"""Drivers, gaps, tier shares, tagged records, rebuilt statistics and day tiers, against plain Python on the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from paneltide.operators import trends
from paneltide.plans import streams, tiers
from paneltide.plans.trends import tier_emissions_by_year

PANEL = "country string, year int, iso_code string, population double, gdp double, co2 double, co2_per_capita double"


def test_drivers_of_one_entity(spark):
    rows = [("A", 2000, "a", 10.0, 100.0, 5.0, None), ("A", 2001, "a", 11.0, 130.0, 6.0, None), ("A", 2001, "a", 11.0, 130.0, 6.0, None),
            ("A", 2003, "a", 12.0, 140.0, 7.0, None), ("B", 2000, "b", 1.0, 1.0, 2.0, None), ("B", 2001, "b", 2.0, 1.0, 2.0, None),
            ("C", 2000, "c", 1.0, 0.0, 2.0, None), ("C", 2001, "c", 1.0, 5.0, 3.0, None)]
    (row,) = trends.emission_drivers(spark.createDataFrame(rows, PANEL)).collect()
    weight = 1 / math.log(6 / 5)
    population = weight * math.log(1.1) + 2 * math.log(2)
    wealth = weight * math.log(1.3 / 1.1) + 2 * math.log(1 / 2)
    intensity = weight * math.log((6 / 130) / (5 / 100))
    assert tuple(row) == pytest.approx((2001, 2, 1.0, population, wealth, intensity))
    assert row["population_effect"] + row["wealth_effect"] + row["intensity_effect"] == pytest.approx(row["co2_change"])


def test_gaps_are_filled_on_a_line_and_only_once(spark):
    rows = [("A", year, "a", None, None, value, 1.0) for year, value in ((1949, None), (1950, 10.0), (1951, None), (1953, 40.0), (1954, None))]
    filled = trends.fill_gaps(spark.createDataFrame(rows + [("A", 1951, "b", 1.0, 1.0, 99.0, 1.0)], PANEL), ("population", "gdp", "co2", "co2_per_capita"))
    assert [(r["year"], r["co2"], r["filled"]) for r in filled.where("iso_code = 'a'").orderBy("year").collect()] == [
        (1949, None, 0), (1950, 10.0, 0), (1951, 20.0, 1), (1953, 40.0, 0), (1954, None, 0)]
    again = trends.fill_gaps(filled.drop("filled"), ("population", "gdp", "co2", "co2_per_capita"))
    assert again.drop("filled").exceptAll(filled.drop("filled")).count() == 0 and again.where("filled > 0").count() == 0


def test_tier_shares_add_up(spark, sf001):
    tier = {(r["country"], r["iso_code"]): r["cluster"] for r in tiers.cluster_entities(spark, sf001).collect()}
    totals, seen = defaultdict(float), defaultdict(set)
    for r in set(map(tuple, tiers.clean_panel(spark, sf001).select("country", "iso_code", "year", "co2", "population", "gdp", "co2_per_capita").collect())):
        if r[3] is not None and r[:2] in tier:
            totals[tier[r[:2]], r[2]] += r[3]
            seen[tier[r[:2]], r[2]].add(r[:2])
    found = tier_emissions_by_year(spark, sf001).collect()
    assert {(r["cluster"], r["year"]): r["entities"] for r in found} == {k: len(v) for k, v in seen.items()}
    for r in found:
        whole = sum(v for (_, year), v in totals.items() if year == r["year"])
        assert r["total_co2"] == pytest.approx(totals[r["cluster"], r["year"]])
        assert r["share_pct"] == pytest.approx(100 * r["total_co2"] / whole)


def test_day_tiers_beside_overall_tiers(spark, sf001):
    found = streams.daily_vs_overall_tiers(spark, sf001).collect()
    overall = defaultdict(set)
    for r in found:
        overall[r["country"], r["iso_code"]].add(r["overall_cluster"])
        assert r["agrees"] == (None if r["batch_id"] is None else r["day_cluster"] == r["overall_cluster"])
    assert all(len(c) == 1 and None not in c for c in overall.values())
    assert set(overall) == {(r["country"], r["iso_code"]) for r in streams.stream_clustering(spark, sf001).collect()}
    for day in {r["batch_id"] for r in found} - {None}:
        rows = [r for r in found if r["batch_id"] == day]
        assert rows[0]["agreement_pct"] == pytest.approx(100 * sum(r["agrees"] for r in rows) / len(rows))
