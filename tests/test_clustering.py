"""Clustering properties: fixed point, ordered tiers, sizes, silhouette closed form, degenerate input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paneltide.operators.cluster import cluster_entities, cluster_profiles, kmeans_assign
from paneltide.plans import tiers
from paneltide.spec import PROFILE_COLUMNS


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def assert_fixed_point(rows, feature_cols):
    groups = {}
    for r in rows:
        groups.setdefault(r["cluster"], []).append([r[c] for c in feature_cols])
    means = {c: [sum(v) / len(pts) for v in zip(*pts)] for c, pts in groups.items()}
    for r in rows:
        p = [r[c] for c in feature_cols]
        own = squared(p, means[r["cluster"]])
        assert all(own <= squared(p, m) + 1e-4 for m in means.values())
    return groups


@pytest.mark.parametrize("folder_fixture", ["sf0001", "sf001"])
def test_whole_panel_tiers(spark, folder_fixture, request):
    data_dir = request.getfixturevalue(folder_fixture)
    complete = tiers.complete_profiles(spark, data_dir)
    scaled = {(r["country"], r["iso_code"]): r for r in tiers.scaled_profile_features(spark, data_dir).collect()}
    out = tiers.cluster_entities(spark, data_dir).collect()
    assert len(out) == complete.count()
    assert list(tiers.cluster_entities(spark, data_dir).columns) == [*PROFILE_COLUMNS, "cluster"]
    rows = [dict(r.asDict(), **scaled[(r["country"], r["iso_code"])].asDict()) for r in out]
    groups = assert_fixed_point(rows, ["f_co2", "f_co2_per_capita", "f_population"])
    assert sorted(groups) == [0, 1, 2]
    overview = tiers.tier_overview(spark, data_dir).collect()
    means = [r["avg_co2_cluster"] for r in overview]
    assert means == sorted(means) and len(set(means)) == 3
    assert sum(r["num_countries"] for r in overview) == len(out)
    legend = tiers.tier_legend(spark, data_dir).collect()
    assert [r["tier"] for r in legend] == ["Low", "Mid", "High"]
    top = tiers.top_members(spark, data_dir).collect()
    for c in (0, 1, 2):
        mine = [r for r in top if r["cluster"] == c]
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert len(mine) == min(5, len(groups[c]))
        assert [r["avg_co2"] for r in mine] == sorted((r["avg_co2"] for r in mine), reverse=True)


def test_overlapping_points_reach_a_fixed_point(spark):
    import random

    rnd = random.Random(7)
    pts = [(f"e{i}", f"c{i}", rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)) for i in range(300)]
    df = spark.createDataFrame(pts, "country string, iso_code string, x double, y double, avg_co2 double")
    result = kmeans_assign(df, ["x", "y", "avg_co2"])
    rows = result.assignments.collect()
    groups = assert_fixed_point(rows, ["x", "y", "avg_co2"])
    assert len(groups) == 3
    order = sorted(groups, key=lambda c: sum(p[2] for p in groups[c]) / len(groups[c]))
    assert order == [0, 1, 2]


def test_silhouette_of_small_clusters(spark):
    rows = [("a", "a", 0.0, 0.0), ("b", "b", 2.0, 0.0), ("c", "c", 10.0, 0.0), ("d", "d", 12.0, 0.0), ("e", "e", 100.0, 0.0)]
    df = spark.createDataFrame(rows, "country string, iso_code string, x double, avg_co2 double")
    result = kmeans_assign(df.withColumn("avg_co2", F.col("x")), ["x"])
    sizes = sorted(s.size for s in result.stats)
    assert sizes == [1, 2, 2]
    assert result.silhouette() == pytest.approx((2 * 118 / 122 + 2 * 78 / 82 + 0) / 5, abs=1e-9)


def test_identical_profiles_give_one_cluster(spark):
    prof = spark.createDataFrame(
        [(f"E{i}", f"C{i}", 1.0, 2.0, 3.0, 4.0, 5, 2000, 2020, 1.0) for i in range(5)],
        "country string, iso_code string, avg_co2 double, avg_co2_per_capita double, avg_gdp double, "
        "avg_population double, data_points bigint, first_year int, last_year int, avg_co2_recent double",
    )
    result = cluster_profiles(prof)
    assert result.clusters == 1
    assert result.silhouette() is None
    assert {r["cluster"] for r in result.assignments.collect()} == {0}


def test_fewer_than_k_profiles_give_no_rows(spark):
    prof = spark.createDataFrame(
        [("E1", "C1", 1.0, 2.0, 3.0, 4.0, 5, 2000, 2020, 1.0), ("E2", "C2", 2.0, 2.0, 3.0, 4.0, 5, 2000, 2020, 1.0)],
        "country string, iso_code string, avg_co2 double, avg_co2_per_capita double, avg_gdp double, "
        "avg_population double, data_points bigint, first_year int, last_year int, avg_co2_recent double",
    )
    assert cluster_profiles(prof) is None
    assert cluster_entities(prof).count() == 0
