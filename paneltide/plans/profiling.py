"""Exploratory profiling queries over the typed panel ``emission_panel``.

They run on every row, with aggregates, repeats and all years kept, so
that they describe the table as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.functions.missing import is_missing
from paneltide.operators import explore
from paneltide.session import read_table

PANEL = "emission_panel"
_DOUBLES = ("population", "gdp", "co2", "co2_per_capita")


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PANEL)


def _missing_sql(col: str) -> str:
    if col in _DOUBLES:
        return f"({col} IS NULL OR isnan({col}))"
    return f"({col} IS NULL)"


_PANEL_TYPES = (
    ("country", "string"), ("year", "int"), ("iso_code", "string"), ("population", "double"),
    ("gdp", "double"), ("co2", "double"), ("co2_per_capita", "double"),
)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel column: position, type name and non-missing count, with the table's shape."""
    return explore.schema_profile(_panel(spark, data_dir))


SCHEMA_PROFILE_SQL = (
    "WITH t AS (SELECT count(*) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE NOT {_missing_sql(c)}) AS v{i}" for i, (c, _) in enumerate(_PANEL_TYPES))
    + " FROM emission_panel)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, v{i} AS non_missing, "
        f"n AS table_rows, 7 AS table_columns FROM t"
        for i, (c, t) in enumerate(_PANEL_TYPES)
    )
)


def missing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of missing values per panel column, highest first, only columns with gaps."""
    return explore.missing_ranking(_panel(spark, data_dir))


_MISSING_COUNTS_SQL = (
    "WITH t AS (SELECT count(*) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE {_missing_sql(c)}) AS m{i}" for i, (c, _) in enumerate(_PANEL_TYPES))
    + " FROM emission_panel), c AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS position, m{i} AS m, n FROM t" for i, (c, _) in enumerate(_PANEL_TYPES)
    )
    + ")\n"
)

MISSING_RANKING_SQL = (
    _MISSING_COUNTS_SQL
    + "SELECT column_name, 100.0 * m / n AS missing_pct FROM c WHERE m > 0 ORDER BY missing_pct DESC, position"
)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every panel column, the missing count and percent (2 places, halves to even)."""
    return explore.missing_summary(_panel(spark, data_dir))


MISSING_SUMMARY_SQL = (
    _MISSING_COUNTS_SQL
    + "SELECT column_name, m AS missing_count, round_even(100.0 * m / nullif(n, 0), 2) AS missing_pct "
    + "FROM c ORDER BY position"
)


def period_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per right-closed ten-year bin anchored at the smallest year."""
    return explore.period_bins(_panel(spark, data_dir))


PERIOD_BINS_SQL = """
WITH m AS (SELECT min(year) AS m FROM emission_panel),
b AS (SELECT m + 10 * CAST(floor((year - m - 1) / 10.0) AS INTEGER) AS bin_lo
      FROM emission_panel, m WHERE year > m)
SELECT bin_lo, bin_lo + 10 AS bin_hi, count(*) AS rows FROM b GROUP BY bin_lo ORDER BY bin_lo
"""


def missing_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of rows with missing population in each ten-year bin."""
    panel = _panel(spark, data_dir)
    return explore.missing_by_bin(panel, is_missing(panel, "population"), F.col("year"))


MISSING_BY_BIN_SQL = """
WITH m AS (SELECT min(year) AS m FROM emission_panel),
b AS (SELECT m + 10 * CAST(floor((year - m - 1) / 10.0) AS INTEGER) AS bin_lo,
             (population IS NULL OR isnan(population)) AS miss
      FROM emission_panel, m WHERE year > m)
SELECT bin_lo, bin_lo + 10 AS bin_hi, 100.0 * count(*) FILTER (WHERE miss) / count(*) AS missing_pct
FROM b GROUP BY bin_lo ORDER BY bin_lo
"""


def keyless_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the entities without a code, and their row counts."""
    return explore.keyless_entities(_panel(spark, data_dir))


KEYLESS_ENTITIES_SQL = """
SELECT country, count(*) AS rows FROM emission_panel WHERE iso_code IS NULL GROUP BY country ORDER BY country
"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats in the panel after each row's first occurrence."""
    return explore.duplicate_count(_panel(spark, data_dir))


DUPLICATE_COUNT_SQL = """
SELECT CAST((SELECT count(*) FROM emission_panel)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM emission_panel)) AS BIGINT) AS duplicate_rows
"""


def coverage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: rows with a known GDP and rows without."""
    return explore.coverage_by_period(_panel(spark, data_dir))


COVERAGE_BY_PERIOD_SQL = """
SELECT year, count(*) AS total,
       count(*) FILTER (WHERE gdp IS NOT NULL AND NOT isnan(gdp)) AS known,
       count(*) - count(*) FILTER (WHERE gdp IS NOT NULL AND NOT isnan(gdp)) AS unknown
FROM emission_panel WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country name, most frequent first."""
    return explore.value_counts(_panel(spark, data_dir))


VALUE_COUNTS_SQL = """
SELECT country, count(*) AS rows FROM emission_panel WHERE country IS NOT NULL
GROUP BY country ORDER BY rows DESC, country
"""


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, interpolated quartiles and max of three measures."""
    return explore.describe_measures(_panel(spark, data_dir))


DESCRIBE_MEASURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN NOT isnan({m}) THEN {m} END AS v FROM emission_panel)"""
    for m in ("co2_per_capita", "co2", "gdp")
)


def describe_measures_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of three measures per ten-year bin, to see how the distributions shift."""
    return explore.describe_measures_by_bin(_panel(spark, data_dir))


DESCRIBE_MEASURES_BY_PERIOD_SQL = """
WITH m AS (SELECT min(year) AS m FROM emission_panel),
b AS (SELECT m + 10 * CAST(floor((year - m - 1) / 10.0) AS INTEGER) AS bin_lo, co2_per_capita, co2, gdp
      FROM emission_panel, m WHERE year > m),
l AS (""" + "\n      UNION ALL\n      ".join(
    f"SELECT bin_lo, {i} AS pos, '{c}' AS measure, CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM b"
    for i, c in enumerate(("co2_per_capita", "co2", "gdp"))
) + """)
SELECT bin_lo, bin_lo + 10 AS bin_hi, measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY bin_lo, pos, measure ORDER BY bin_lo, pos
"""


def approx_describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of three measures with approximate quartiles, in one pass."""
    return explore.approx_describe_measures(_panel(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the four measures, pairwise-complete."""
    return explore.correlation_matrix(_panel(spark, data_dir))


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
FROM (SELECT CASE WHEN NOT isnan({a}) THEN {a} END AS x, CASE WHEN NOT isnan({b}) THEN {b} END AS y
      FROM emission_panel)"""
    for a in _DOUBLES
    for b in _DOUBLES
)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, columns, year range and exact distinct countries."""
    return explore.dataset_summary(_panel(spark, data_dir))


DATASET_SUMMARY_SQL = """
SELECT count(*) AS rows, 7 AS columns, min(year) AS min_year, max(year) AS max_year,
       count(DISTINCT country) AS countries
FROM emission_panel
"""


def approx_entity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and an approximate count of distinct country names."""
    return explore.approx_entity_count(_panel(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five panel rows, all columns ascending with NULLs first."""
    return explore.preview(_panel(spark, data_dir))


PREVIEW_SQL = """
SELECT * FROM emission_panel
ORDER BY country NULLS FIRST, year NULLS FIRST, iso_code NULLS FIRST, population NULLS FIRST,
         gdp NULLS FIRST, co2 NULLS FIRST, co2_per_capita NULLS FIRST
LIMIT 5
"""


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten names with the highest mean CO2, aggregates included."""
    return explore.top_entities(_panel(spark, data_dir))


TOP_ENTITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_co2 DESC NULLS LAST, country) AS INTEGER) AS rank, country, avg_co2
FROM (SELECT country, avg(CASE WHEN NOT isnan(co2) THEN co2 END) AS avg_co2 FROM emission_panel GROUP BY country)
QUALIFY rank <= 10 ORDER BY rank
"""


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-years seen with at least two distinct rows."""
    return explore.conflicting_observations(_panel(spark, data_dir))


CONFLICTING_OBSERVATIONS_SQL = """
WITH d AS (
  SELECT country, year, iso_code, population, gdp, co2, co2_per_capita, count(*) AS n
  FROM emission_panel WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT country, year, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM d GROUP BY country, year HAVING count(*) >= 2
"""

COMPLETE_PANEL_ROWS_SQL = """
SELECT * FROM emission_panel
WHERE country IS NOT NULL AND year IS NOT NULL AND iso_code IS NOT NULL
  AND population IS NOT NULL AND NOT isnan(population) AND gdp IS NOT NULL AND NOT isnan(gdp)
  AND co2 IS NOT NULL AND NOT isnan(co2) AND co2_per_capita IS NOT NULL AND NOT isnan(co2_per_capita)
"""


def complete_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with no missing value in any of the seven columns, repeats kept."""
    from paneltide.operators.clean import complete_cases

    return complete_cases(_panel(spark, data_dir))
