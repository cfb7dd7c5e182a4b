"""Summary statistics per period bin, checked against a plain-Python computation."""

from __future__ import annotations

import math
import statistics

from paneltide.operators.explore import describe_measures_by_bin


def _rows():
    """Made-up panel rows: the anchor year 1900 (no bin), a NULL year, NaN and NULL values,
    a bin with one value and a bin where one measure has no value at all."""
    nan = float("nan")
    rows = [(1900, 1.0, 2.0), (None, 5.0, 5.0)]
    rows += [(1901 + i % 10, float(i), float(i % 4) if i % 3 else nan) for i in range(40)]
    rows += [(1915, 7.5, None), (1925, nan, 3.0), (1926, None, 4.0), (1931, 2.0, 2.0), (1931, 2.0, 2.0)]
    return rows


def _quantile(vals, p):
    vals = sorted(vals)
    pos = p * (len(vals) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(vals) - 1)
    return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)


def _expected(rows):
    out = {}
    anchor = min(r[0] for r in rows if r[0] is not None)
    for y, a, b in rows:
        if y is None or y <= anchor:
            continue
        lo = anchor + 10 * ((y - anchor - 1) // 10)
        for m, v in (("a", a), ("b", b)):
            if v is not None and not math.isnan(v):
                out.setdefault((lo, m), []).append(v)
    return out


def test_per_bin_statistics_match_brute_force(spark):
    df = spark.createDataFrame(_rows(), "year int, a double, b double").repartition(3)
    got = {(r["bin_lo"], r["measure"]): r for r in describe_measures_by_bin(df, ("a", "b")).collect()}
    want = _expected(_rows())
    assert set(got) == set(want)
    for key, vals in want.items():
        r = got[key]
        assert r["bin_hi"] == key[0] + 10
        assert r["count"] == len(vals)
        assert math.isclose(r["mean"], statistics.fmean(vals), rel_tol=1e-12)
        if len(vals) > 1:
            assert math.isclose(r["std"], statistics.stdev(vals), rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert r["std"] is None
        assert (r["min"], r["max"]) == (min(vals), max(vals))
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert math.isclose(r[name], _quantile(vals, p), rel_tol=1e-12, abs_tol=1e-12)


def test_rows_come_in_bin_then_measure_order(spark):
    df = spark.createDataFrame(_rows(), "year int, a double, b double")
    keys = [(r["bin_lo"], r["measure"]) for r in describe_measures_by_bin(df, ("b", "a")).collect()]
    assert keys == sorted(keys, key=lambda k: (k[0], ("b", "a").index(k[1])))


def test_no_years_gives_no_rows(spark):
    df = spark.createDataFrame([(None, 1.0, 1.0)], "year int, a double, b double")
    assert describe_measures_by_bin(df, ("a", "b")).count() == 0
