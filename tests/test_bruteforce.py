"""Queries without an SQL statement, checked against brute force, round trips or stated bounds."""

from __future__ import annotations

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from paneltide.plans import profiling, streams

from tests.conftest import data_root

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def python_decode(value: bytes | None):
    """Decode one record the slow way: (reason, row)."""
    if value is None:
        return "empty", None
    text = value.decode("utf-8", errors="replace")
    if text.strip() == "":
        return "empty", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    country = obj.get("country")
    if not isinstance(country, str):
        return "no_country", None
    year = obj.get("year")
    if isinstance(year, bool) or not isinstance(year, int) or not INT_MIN <= year <= INT_MAX:
        return "bad_year", None
    code = obj.get("iso_code")
    if isinstance(code, float) and math.isnan(code):
        code = '"NaN"'

    def measure(name):
        v = obj.get(name)
        if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
            return None
        return float(v)

    return None, (country, year, code, measure("population"), measure("gdp"), measure("co2"), measure("co2_per_capita"))


def test_approx_entity_count_is_within_five_percent(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = profiling.approx_entity_count(spark, data_dir).first()
        exact = profiling.dataset_summary(spark, data_dir).first()
        assert got["rows"] == exact["rows"]
        assert abs(got["countries"] - exact["countries"]) <= 0.05 * exact["countries"]


def test_approx_quartiles_rank_bound_on_the_panel(spark, sf001):
    panel = spark.read.parquet(f"{sf001}/emission_panel.parquet").toPandas()
    got = {r["measure"]: r for r in profiling.approx_describe_measures(spark, sf001).collect()}
    exact = {r["measure"]: r for r in profiling.describe_measures(spark, sf001).collect()}
    for m in ("co2_per_capita", "co2", "gdp"):
        values = sorted(v for v in panel[m] if v == v and v is not None)
        n = len(values)
        for p, q in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(p * n)
            v = got[m][q]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n
        for c in ("count", "min", "max"):
            assert got[m][c] == exact[m][c]
        assert got[m]["mean"] == pytest.approx(exact[m]["mean"], rel=1e-12)


def _stored(v, scale=4):
    if v is None:
        return None
    return Decimal(repr(v)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def _assert_batch_fixed_point(rows):
    import statistics

    feats = ["avg_co2", "avg_co2_per_capita", "avg_population"]
    sd = {}
    for f in feats:
        vals = [r[f] for r in rows]
        s = statistics.stdev(vals) if len(vals) > 1 else 0.0
        sd[f] = s if s > 0 else None
    pts = [[(r[f] / sd[f]) if sd[f] else 0.0 for f in feats] for r in rows]
    groups = {}
    for r, p in zip(rows, pts):
        groups.setdefault(r["cluster"], []).append(p)
    means = {c: [sum(v) / len(g) for v in zip(*g)] for c, g in groups.items()}
    for r, p in zip(rows, pts):
        d = {c: sum((a - b) ** 2 for a, b in zip(p, m)) for c, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-4
    co2 = {c: sum(r["avg_co2"] for r in rows if r["cluster"] == c) for c in groups}
    order = sorted(groups, key=lambda c: co2[c] / len(groups[c]))
    assert order == list(range(len(groups)))


def test_raw_to_tiers_clusters_every_complete_reduced_profile(spark, sf001):
    from paneltide.operators.clean import clean_panel
    from paneltide.operators.profiles import complete_profiles, supported_profiles
    from paneltide.sources.raw import raw_scan, reduce_raw

    out = streams.raw_to_tiers(spark, sf001).collect()
    reduced = reduce_raw(raw_scan(spark, f"{sf001}/emissions_wide.parquet"))
    expected = complete_profiles(supported_profiles(clean_panel(reduced))).count()
    assert len(out) == expected
    _assert_batch_fixed_point(out)


def test_daily_batches_against_pandas(spark, sf0001):
    gates = {r["batch_id"]: r for r in streams.daily_batch_gates(spark, sf0001).collect()}
    rec = spark.read.parquet(f"{sf0001}/emission_messages.parquet").toPandas()
    rec["day"] = [
        (pd.Timestamp(t).tz_localize("UTC") if pd.Timestamp(t).tzinfo is None else pd.Timestamp(t)).floor("D")
        for t in rec["timestamp"]
    ]
    origin = pd.Timestamp("2026-03-02", tz="UTC")
    for day, part in rec.groupby("day"):
        b = int((day - origin) / pd.Timedelta(days=1))
        rows = [row for reason, row in map(python_decode, part["value"]) if reason is None]
        clean = [r for r in rows if r[2] is not None and r[2] not in ("NaN", '"NaN"')]
        prof = {}
        for country, year, code, pop, gdp, co2, cpc in clean:
            prof.setdefault((country, code), []).append((year, pop, gdp, co2, cpc))
        supported = complete = 0
        for items in prof.values():
            def mean(i):
                vals = [x[i] for x in items if x[i] is not None]
                return sum(vals) / len(vals) if vals else None
            recent = [x[3] for x in items if x[0] >= 2010 and x[3] is not None]
            if mean(3) is None or mean(4) is None or len(items) < 5:
                continue
            supported += 1
            if mean(1) is not None and mean(2) is not None and recent:
                complete += 1
        g = gates[b]
        assert (g["input_rows"], g["clean_rows"], g["profiles"], g["complete"]) == (len(rows), len(clean), supported, complete)
    out = streams.daily_batch_clustering(spark, sf0001).collect()
    for b in {r["batch_id"] for r in out}:
        batch = [r for r in out if r["batch_id"] == b]
        assert len(batch) == gates[b]["complete"]
        _assert_batch_fixed_point(batch)


def test_stream_batch_log_describes_the_batch(spark, sf0001):
    log = streams.stream_batch_log(spark, sf0001).collect()
    assert len(log) == 1 and log[0]["batch_id"] == 0
    assert log[0]["status"] == "clustered" and log[0]["error"] is None
    clustered = streams.stream_clustering(spark, sf0001).count()
    assert log[0]["entities"] == clustered
    assert log[0]["rows_saved"] <= clustered
    assert 0 < log[0]["silhouette"] <= 1


def _pairwise_silhouette(points, labels):
    scores = []
    for i, (p, c) in enumerate(zip(points, labels)):
        dist = {}
        for j, (q, d) in enumerate(zip(points, labels)):
            if i != j:
                dist.setdefault(d, []).append(sum((x - y) ** 2 for x, y in zip(p, q)))
        if c not in dist:
            scores.append(0.0)
            continue
        a = sum(dist[c]) / len(dist[c])
        b = min(sum(v) / len(v) for k, v in dist.items() if k != c)
        m = max(a, b)
        scores.append(0.0 if m == 0 else (b - a) / m)
    return sum(scores) / len(scores)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_batch_quality_against_pairwise_silhouette(spark, folder):
    import statistics

    data_dir = f"{data_root()}/{folder}"
    feats = ["avg_co2", "avg_co2_per_capita", "avg_population"]
    out = streams.daily_batch_clustering(spark, data_dir).collect()
    quality = {r["batch_id"]: r for r in streams.daily_batch_quality(spark, data_dir).collect()}
    assert set(quality) == {r["batch_id"] for r in out}
    for b, q in quality.items():
        rows = [r for r in out if r["batch_id"] == b]
        sd = {f: statistics.stdev([r[f] for r in rows]) for f in feats}
        pts = [[r[f] / sd[f] if sd[f] > 0 else 0.0 for f in feats] for r in rows]
        labels = [r["cluster"] for r in rows]
        sizes = [labels.count(c) for c in set(labels)]
        assert (q["entities"], q["clusters"]) == (len(rows), len(sizes))
        assert (q["min_cluster_size"], q["max_cluster_size"]) == (min(sizes), max(sizes))
        if len(sizes) < 2:
            assert q["silhouette"] is None
        else:
            assert math.isclose(q["silhouette"], _pairwise_silhouette(pts, labels), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_tier_transitions_against_sorted_neighbours(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    rows = sorted((r["country"], r["iso_code"], r["batch_id"], r["cluster"])
                  for r in streams.daily_batch_clustering(spark, data_dir).collect())
    want = [(a[0], a[1], a[2], b[2], a[3], b[3]) for a, b in zip(rows, rows[1:])
            if a[:2] == b[:2] and a[3] != b[3]]
    got = [tuple(r) for r in streams.daily_tier_transitions(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)
