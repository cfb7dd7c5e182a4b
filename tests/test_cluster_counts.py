"""Several numbers of clusters at once: every clustering is settled, and more clusters never cost more."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from paneltide.operators.cluster_counts import compare_cluster_counts

FEATURES = ["avg_co2", "avg_co2_per_capita", "avg_population"]


def made_profiles(spark, points: list[tuple[float, float, float]]):
    frame = pd.DataFrame(points, columns=FEATURES).assign(country=[f"c{i}" for i in range(len(points))], iso_code="x")
    return spark.createDataFrame(frame, "avg_co2 double, avg_co2_per_capita double, avg_population double, country string, iso_code string"), frame


def silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    gaps, scores = ((x[:, None] - x[None]) ** 2).sum(axis=2), []
    for i, own in enumerate(labels):
        if (labels == own).sum() == 1:
            scores.append(0.0)
            continue
        a = gaps[i, labels == own].sum() / ((labels == own).sum() - 1)
        b = min(gaps[i, labels == other].mean() for other in set(labels) - {own})
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return float(np.mean(scores))


@pytest.mark.parametrize("shape", ["groups", "spread", "repeated"])
def test_every_clustering_is_settled(spark, shape):
    draw = random.Random(2)
    if shape == "groups":
        points = [tuple(c + draw.gauss(0, 0.1) for c in center) for center in ((1, 1, 1), (9, 1, 4), (1, 9, 9), (20, 20, 1)) for _ in range(12)]
    elif shape == "spread":
        points = [(draw.lognormvariate(0, 3), draw.random(), draw.lognormvariate(2, 2)) for _ in range(90)]
    else:
        points = [(1.0, 2.0, 3.0)] * 5 + [(2.0, 2.0, 3.0)] * 4 + [(7.0, 2.0, 3.0)] * 3
    profiles, frame = made_profiles(spark, points)
    scaled = frame.set_index("country")[FEATURES] / frame[FEATURES].std().to_numpy()
    scaled = scaled.where(np.isfinite(scaled), 0.0)
    found, costs = compare_cluster_counts(profiles).toPandas(), []
    assert sorted(found["k"].unique()) == [2, 3, 4, 5, 6] and len(found) == 5 * len(points)
    for k, rows in found.groupby("k"):
        labels = rows.set_index("country").loc[scaled.index, "cluster"].to_numpy()
        x = scaled.to_numpy()
        means = np.stack([x[labels == c].mean(axis=0) for c in range(labels.max() + 1)])
        gaps = ((x[:, None] - means[None]) ** 2).sum(axis=2)
        own = gaps[np.arange(len(x)), labels]
        assert (own <= gaps.min(axis=1) + 1e-4).all()
        assert len(means) == min(k, len(set(points)))
        by_co2 = frame.groupby(labels)["avg_co2"].mean()
        assert by_co2.is_monotonic_increasing
        assert rows["cost"].nunique() == 1 and rows["cost"].iloc[0] == pytest.approx(own.sum(), abs=1e-9)
        assert rows["silhouette"].iloc[0] == pytest.approx(silhouette(x, labels), abs=1e-6)
        costs.append(rows["cost"].iloc[0])
    assert costs == sorted(costs, reverse=True)
    best = found[found["best"]]["k"].unique()
    first = found.drop_duplicates("k").sort_values("k")
    assert list(best) == [first.loc[first["silhouette"].idxmax(), "k"]]
    if shape == "groups":
        assert list(best) == [4]


def test_few_profiles(spark):
    profiles, _ = made_profiles(spark, [(1.0, 1.0, 1.0), (2.0, 5.0, 1.0), (9.0, 5.0, 1.0)])
    assert {r["k"] for r in compare_cluster_counts(profiles).collect()} == {2, 3}
    assert compare_cluster_counts(profiles.limit(1)).count() == 0
    same, _ = made_profiles(spark, [(1.0, 1.0, 1.0)] * 4)
    assert {(r["cluster"], r["silhouette"], r["best"]) for r in compare_cluster_counts(same).collect()} == {(0, None, False)}
