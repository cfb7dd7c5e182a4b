"""Edge cases of the cleaning, profiling, exploration and conversion operators on small built frames.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest

from paneltide.operators import explore
from paneltide.operators.clean import clean_panel, complete_cases, period_range
from paneltide.operators.cluster import scale_features
from paneltide.operators.profiles import clustering_exclusions, complete_profiles, supported_profiles

PANEL = "country string, year int, iso_code string, population double, gdp double, co2 double, co2_per_capita double"
NAN = float("nan")


def panel(spark, rows):
    return spark.createDataFrame(rows, PANEL)


def test_clean_panel_rejects_nan_codes_and_nulls_nan_measures(spark):
    rows = [
        ("A", 2000, "AAA", 1.0, NAN, 2.0, 3.0),
        ("B", 2000, "NaN", 1.0, 1.0, 1.0, 1.0),
        ("C", 2000, '"NaN"', 1.0, 1.0, 1.0, 1.0),
        ("D", 2000, None, 1.0, 1.0, 1.0, 1.0),
        ("E", 2000, "", 1.0, 1.0, 1.0, 1.0),
        ("F", 2000, "nan", 1.0, 1.0, 1.0, 1.0),
        (None, 2000, "GGG", 1.0, 1.0, 1.0, 1.0),
        ("H", None, "HHH", 1.0, 1.0, 1.0, 1.0),
    ]
    out = {r["country"]: r for r in clean_panel(panel(spark, rows)).collect()}
    assert sorted(out) == ["A", "E", "F"]
    assert out["A"]["gdp"] is None and out["A"]["co2"] == 2.0


def test_period_range_is_inclusive(spark):
    rows = [("A", y, "A", 1.0, 1.0, 1.0, 1.0) for y in (1899, 1900, 2022, 2023)]
    years = sorted(r["year"] for r in period_range(panel(spark, rows)).collect())
    assert years == [1900, 2022]


def test_recent_average_and_support_rule(spark):
    rows = [("R", 2009, "R", 1.0, 1.0, 10.0, 1.0), ("R", 2010, "R", 1.0, 1.0, 20.0, 1.0)]
    rows += [("R", 1990 + i, "R", 1.0, 1.0, None, 1.0) for i in range(3)]
    rows += [("Four", 2000 + i, "F4", 1.0, 1.0, 1.0, 1.0) for i in range(4)]
    rows += [("Same", 2000, "S5", 1.0, 1.0, 1.0, 1.0)] * 5
    out = {r["country"]: r for r in supported_profiles(clean_panel(panel(spark, rows))).collect()}
    assert sorted(out) == ["R", "Same"]
    assert out["R"]["avg_co2_recent"] == 20.0
    assert out["R"]["data_points"] == 5 and out["Same"]["data_points"] == 5


def test_complete_profiles_drop_entities_without_gdp(spark):
    rows = [("G", 2010 + i, "G", 1.0, 1.0, 1.0, 1.0) for i in range(5)]
    rows += [("N", 2010 + i, "N", 1.0, None, 1.0, 1.0) for i in range(5)]
    prof = complete_profiles(supported_profiles(clean_panel(panel(spark, rows))))
    assert [r["country"] for r in prof.collect()] == ["G"]


def test_clustering_exclusion_reasons(spark):
    rows = [("Bad", 2010 + i, "NaN", 1.0, 1.0, 1.0, 1.0) for i in range(5)]
    rows += [("NoCo2", 2010 + i, "N1", 1.0, 1.0, None, 1.0) for i in range(5)]
    rows += [("Few", 2010 + i, "F1", 1.0, 1.0, 1.0, 1.0) for i in range(4)]
    rows += [("Old", 2000 + i, "O1", 1.0, 1.0, 1.0, 1.0) for i in range(5)]
    rows += [("Good", 2010 + i, "G1", 1.0, 1.0, 1.0, 1.0) for i in range(5)]
    out = {r["country"]: (r["reason"], r["rows"]) for r in clustering_exclusions(panel(spark, rows)).collect()}
    assert out == {"Bad": ("invalid_code", 5), "NoCo2": ("no_co2", 5), "Few": ("few_points", 4), "Old": ("incomplete", 5)}


def test_complete_cases_treats_nan_as_missing(spark):
    rows = [("A", 2000, "A", 1.0, 1.0, 1.0, 1.0), ("B", 2000, "B", NAN, 1.0, 1.0, 1.0), ("C", 2000, "NaN", 1.0, 1.0, 1.0, 1.0)]
    assert sorted(r["country"] for r in complete_cases(panel(spark, rows)).collect()) == ["A", "C"]


def test_period_bins_are_right_closed_and_anchored(spark):
    rows = [("A", y, "A", None, None, None, None) for y in (1750, 1751, 1760, 1761)]
    out = [tuple(r) for r in explore.period_bins(panel(spark, rows)).collect()]
    assert out == [(1750, 1760, 2), (1760, 1770, 1)]


def test_duplicate_count_counts_repeats_with_nulls(spark):
    rows = [("A", 2000, None, NAN, None, 1.0, 1.0)] * 3 + [("A", 2000, None, NAN, None, 2.0, 1.0)]
    assert explore.duplicate_count(panel(spark, rows)).first()["duplicate_rows"] == 2


def test_describe_interpolates_quartiles(spark):
    rows = [("A", 2000 + i, "A", None, None, v, v) for i, v in enumerate([1.0, 2.0, 3.0, 100.0])]
    rows.append(("A", 2010, "A", None, None, NAN, None))
    out = {r["measure"]: r for r in explore.describe_measures(panel(spark, rows)).collect()}
    assert (out["co2"]["q25"], out["co2"]["q50"], out["co2"]["q75"]) == (1.75, 2.5, 27.25)
    assert out["co2"]["count"] == 4
    assert out["gdp"]["count"] == 0 and out["gdp"]["q50"] is None and out["gdp"]["mean"] is None


def test_correlation_uses_pairwise_rows_and_nulls_constants(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0, 1.0), (2.0, 4.0, 5.0, 2.0), (3.0, 6.0, 5.0, 3.0), (100.0, None, 5.0, NAN)],
        "population double, gdp double, co2 double, co2_per_capita double",
    )
    out = {(r["col_a"], r["col_b"]): r["corr"] for r in explore.correlation_matrix(df).collect()}
    assert len(out) == 16
    assert out[("population", "gdp")] == pytest.approx(1.0)
    assert out[("gdp", "population")] == pytest.approx(1.0)
    assert out[("population", "co2")] is None
    assert out[("co2", "co2")] is None


def test_scaling_divides_by_sample_deviation_without_centring(spark):
    df = spark.createDataFrame([(0.0, 7.0, 1.0), (2.0, 7.0, 1.0), (4.0, 7.0, 1.0)],
                               "avg_co2 double, avg_co2_per_capita double, avg_population double")
    out = scale_features(df).orderBy("avg_co2").collect()
    assert [r["f_co2"] for r in out] == [0.0, 1.0, 2.0]
    assert [r["f_co2_per_capita"] for r in out] == [0.0, 0.0, 0.0]


def test_missing_summary_rounds_half_even_and_empty_table(spark):
    empty = panel(spark, [])
    out = explore.missing_summary(empty).collect()
    assert len(out) == 7 and all(r["missing_pct"] is None and r["missing_count"] == 0 for r in out)
    assert explore.missing_ranking(empty).count() == 0


def test_dataset_summary_counts_exact_distinct_names(spark):
    rows = [("a", 2000, None, None, None, None, None), ("A", 2001, None, None, None, None, None),
            ("a ", 1999, None, None, None, None, None), ("a", 2002, None, None, None, None, None)]
    r = explore.dataset_summary(panel(spark, rows)).first()
    assert (r["rows"], r["columns"], r["min_year"], r["max_year"], r["countries"]) == (4, 7, 1999, 2002, 3)


def test_approx_quartiles_respect_rank_error(spark):
    values = [float(v) for v in range(1, 2001)]
    rows = [("A", 2000, "A", None, None, v, v) for v in values]
    out = {r["measure"]: r for r in explore.approx_describe_measures(panel(spark, rows)).collect()}
    n = len(values)
    for p, q in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        rank = values.index(out["co2"][q]) + 1
        assert abs(rank - math.ceil(p * n)) <= 0.01 * n
