"""K-means within each group, all groups at once: checked group by group in plain Python."""

from __future__ import annotations

import random
import statistics

from paneltide.operators import grouped_kmeans
from paneltide.operators.grouped_kmeans import kmeans_by_group, scaled_names

FEATURES = ["avg_co2", "avg_co2_per_capita", "avg_population"]


def _points():
    """Made-up groups: a large one, one with only two distinct points, one with a
    constant feature, one with a single far outlier, one below the minimum size,
    and two rows that cannot be placed (no group, a missing feature)."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        centre = [(1, 1, 1), (50, 5, 2), (400, 2, 90)][i % 3]
        rows.append((0, f"a{i}", *[c * (1 + rng.random() * 0.3) for c in centre]))
    rows += [(1, f"b{i}", *((3.0, 1.0, 2.0) if i % 2 else (7.0, 1.0, 2.0))) for i in range(6)]
    rows += [(2, f"c{i}", float(i * i), 4.0, float(i % 3)) for i in range(12)]
    rows += [(3, f"d{i}", 1.0 + i * 0.01, 1.0, 1.0) for i in range(9)] + [(3, "d_far", 1000.0, 50.0, 70.0)]
    rows += [(4, "e0", 1.0, 1.0, 1.0), (4, "e1", 2.0, 2.0, 2.0)]
    rows += [(None, "n0", 1.0, 1.0, 1.0), (0, "n1", None, 1.0, 1.0)]
    return rows


def _check_group(rows):
    scaled = []
    for f in FEATURES:
        vals = [r[f] for r in rows]
        s = statistics.stdev(vals)
        scaled.append([v / s if s > 0 else 0.0 for v in vals])
    pts = list(zip(*scaled))
    clusters = {}
    for r, p in zip(rows, pts):
        clusters.setdefault(r["cluster"], []).append(p)
    means = {c: [sum(x) / len(g) for x in zip(*g)] for c, g in clusters.items()}
    for r, p in zip(rows, pts):
        d = {c: sum((a - b) ** 2 for a, b in zip(p, m)) for c, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-4
    order = sorted(clusters, key=lambda c: statistics.fmean(r["avg_co2"] for r in rows if r["cluster"] == c))
    assert order == list(range(len(clusters)))
    distinct = len(set(pts))
    assert len(clusters) == min(3, distinct)
    return clusters


def test_each_group_is_a_fixed_point_of_its_own(spark):
    df = spark.createDataFrame(_points(), "g int, name string, avg_co2 double, avg_co2_per_capita double, "
                                          "avg_population double").repartition(5)
    result = kmeans_by_group(df, "g", FEATURES, 3, "avg_co2")
    out = result.assignments.collect()
    assert {r["g"] for r in out} == {0, 1, 2, 3}
    assert len(out) == len(_points()) - 4
    assert set(scaled_names(FEATURES)) <= set(result.assignments.columns)
    for g in (0, 1, 2, 3):
        clusters = _check_group([r for r in out if r["g"] == g])
        if g == 0:
            assert sorted(len(c) for c in clusters.values()) == [1000, 1000, 1000]
        if g == 1:
            assert len(clusters) == 2


def test_distributed_centre_table_gives_the_same_labels(spark, monkeypatch):
    df = spark.createDataFrame(_points(), "g int, name string, avg_co2 double, avg_co2_per_capita double, "
                                          "avg_population double")
    local = {(r["g"], r["name"]): r["cluster"] for r in kmeans_by_group(df, "g", FEATURES, 3, "avg_co2")
             .assignments.collect()}
    monkeypatch.setattr(grouped_kmeans, "BROADCAST_GROUPS", 0)
    shuffled = {(r["g"], r["name"]): r["cluster"] for r in kmeans_by_group(df, "g", FEATURES, 3, "avg_co2")
                .assignments.collect()}
    assert local == shuffled


def test_no_group_large_enough_gives_no_rows(spark):
    df = spark.createDataFrame([(1, "x", 1.0, 1.0, 1.0)], "g int, name string, avg_co2 double, "
                                                          "avg_co2_per_capita double, avg_population double")
    assert kmeans_by_group(df, "g", FEATURES, 3, "avg_co2").assignments.count() == 0


def test_labels_do_not_depend_on_how_the_input_is_split(spark):
    schema = "g int, name string, avg_co2 double, avg_co2_per_capita double, avg_population double"
    labels = []
    for parts in (1, 7):
        df = spark.createDataFrame(_points(), schema).repartition(parts)
        labels.append({(r["g"], r["name"]): r["cluster"]
                       for r in kmeans_by_group(df, "g", FEATURES, 3, "avg_co2").assignments.collect()})
    assert labels[0] == labels[1]
