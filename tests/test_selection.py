"""Exact quantiles against numpy, with groups above and below the approximation's size."""

from __future__ import annotations

import numpy as np
import pytest

from paneltide.operators.explore import duplicate_count
from paneltide.operators.selection import exact_quantiles

QUANTILES = {"low": 0.0, "q10": 0.1, "q25": 0.25, "q26": 0.26, "q50": 0.5, "q99": 0.99, "high": 1.0}


@pytest.mark.parametrize("accuracy", [10_000, 200])
def test_quantiles_equal_numpy(spark, accuracy):
    draw = np.random.default_rng(4)
    groups = {
        "spread": draw.lognormal(0, 5, 30_001), "repeated": draw.integers(0, 4, 20_000).astype(float), "same": np.full(15_000, 2.5),
        "signs": draw.normal(0, 1e-3, 3_000), "two": np.array([1.0, 4.0]), "one": np.array([7.0]), "wide": np.array([-1e300, 0.0, 5e-324, 1e300]),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("one", None)]
    values = spark.createDataFrame(rows, "g string, value double").repartition(7)
    found = {r["g"]: r for r in exact_quantiles(values, ["g"], QUANTILES, accuracy=accuracy).collect()}
    assert set(found) == set(groups)
    for g, expected in groups.items():
        want = np.quantile(expected, list(QUANTILES.values()))
        assert [found[g][q] for q in QUANTILES] == pytest.approx(want.tolist(), rel=1e-12, abs=1e-300)


def test_duplicates_tell_nulls_and_columns_apart(spark):
    nan = float("nan")
    rows = [("a", None, 1.0), ("a", None, 1.0), (None, "a", 1.0), ("a", "", 1.0), ("", "a", 1.0), (None, None, nan), (None, None, nan),
            (None, None, None), (None, None, 0.0), (None, None, -0.0)]
    table = spark.createDataFrame(rows, "x string, y string, z double")
    assert duplicate_count(table).first()[0] == 3 == table.count() - table.distinct().count()
    assert duplicate_count(table.limit(0)).first()[0] == 0
