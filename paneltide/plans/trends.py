"""Trend and comparison queries over the cleaned panel and its profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paneltide.operators import trends
from paneltide.operators.clean import clean_panel
from paneltide.operators.profiles import complete_profiles, supported_profiles
from paneltide.plans.tiers import CLEAN_PANEL_SQL, COMPLETE_PROFILES_SQL, ENTITY_PROFILES_SQL, cluster_entities
from paneltide.session import read_table
from paneltide.spec import MEASURES


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(read_table(spark, data_dir, "emission_panel"))


def yearly_global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total CO2 of all coded entities per year, with year-over-year change and a decline flag."""
    return trends.yearly_global_trend(_clean(spark, data_dir))


YEARLY_GLOBAL_TREND_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_PANEL_SQL}) WHERE co2 IS NOT NULL),
y AS (SELECT year, sum(co2) AS total_co2, count(DISTINCT (country, iso_code)) AS entities FROM d GROUP BY year),
l AS (SELECT *, total_co2 - lag(total_co2) OVER (ORDER BY year) AS change,
             lag(total_co2) OVER (ORDER BY year) AS prev FROM y)
SELECT year, total_co2, entities, change,
       CASE WHEN change IS NOT NULL AND prev <> 0 THEN 100.0 * change / prev END AS growth_pct,
       CASE WHEN change IS NOT NULL THEN change < 0 END AS declined
FROM l ORDER BY year
"""


def top_entities_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten coded entities with the largest total CO2."""
    return trends.top_entities_by_total(_clean(spark, data_dir))


TOP_ENTITIES_BY_TOTAL_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_PANEL_SQL})),
t AS (SELECT country, iso_code, sum(co2) AS total_co2 FROM d GROUP BY country, iso_code HAVING count(co2) > 0)
SELECT CAST(row_number() OVER (ORDER BY total_co2 DESC, country, iso_code) AS INTEGER) AS rank,
       country, iso_code, total_co2
FROM t QUALIFY rank <= 10 ORDER BY rank
"""


def top_entities_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten profiled entities with the highest mean CO2 per person."""
    return trends.top_entities_per_capita(supported_profiles(_clean(spark, data_dir)))


TOP_ENTITIES_PER_CAPITA_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_co2_per_capita DESC, country, iso_code) AS INTEGER) AS rank,
       country, iso_code, avg_co2_per_capita, data_points
FROM ({ENTITY_PROFILES_SQL}) QUALIFY rank <= 10 ORDER BY rank
"""


def emission_change_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's CO2 in its first and last year with data, and the change."""
    return trends.emission_change_by_entity(_clean(spark, data_dir))


EMISSION_CHANGE_BY_ENTITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_PANEL_SQL}) WHERE co2 IS NOT NULL),
y AS (SELECT country, iso_code, year, avg(co2) AS co2 FROM d GROUP BY ALL),
e AS (SELECT country, iso_code, min(year) AS first_year, arg_min(co2, year) AS first_co2,
             max(year) AS last_year, arg_max(co2, year) AS last_co2 FROM y GROUP BY country, iso_code)
SELECT country, iso_code, first_year, first_co2, last_year, last_co2, last_co2 - first_co2 AS change,
       CASE WHEN first_co2 <> 0 THEN 100.0 * (last_co2 - first_co2) / first_co2 END AS change_pct
FROM e
"""


def gdp_co2_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and correlation of mean CO2 on mean GDP over complete profiles."""
    return trends.gdp_co2_regression(complete_profiles(supported_profiles(_clean(spark, data_dir))))


GDP_CO2_REGRESSION_SQL = f"""
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(avg_co2, avg_gdp) > 0
            THEN regr_sxy(avg_co2, avg_gdp) / regr_sxx(avg_co2, avg_gdp) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(avg_co2, avg_gdp) > 0
            THEN regr_avgy(avg_co2, avg_gdp)
                 - regr_sxy(avg_co2, avg_gdp) / regr_sxx(avg_co2, avg_gdp) * regr_avgx(avg_co2, avg_gdp) END
            AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(avg_co2, avg_gdp) > 0 AND regr_syy(avg_co2, avg_gdp) > 0
            THEN regr_sxy(avg_co2, avg_gdp) / sqrt(regr_sxx(avg_co2, avg_gdp) * regr_syy(avg_co2, avg_gdp)) END AS r
FROM ({COMPLETE_PROFILES_SQL})
"""


def efficiency_by_wealth_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete profiles in four equal groups by GDP per person, with CO2 per person and per GDP."""
    return trends.efficiency_by_wealth_quartile(complete_profiles(supported_profiles(_clean(spark, data_dir))))


EFFICIENCY_BY_WEALTH_QUARTILE_SQL = f"""
WITH p AS (SELECT *, avg_gdp / avg_population AS gdp_pc FROM ({COMPLETE_PROFILES_SQL}) WHERE avg_population <> 0),
q AS (SELECT *, CAST(ntile(4) OVER (ORDER BY gdp_pc, country, iso_code) AS INTEGER) AS quartile FROM p)
SELECT quartile, count(*) AS entities, min(gdp_pc) AS min_gdp_pc, max(gdp_pc) AS max_gdp_pc,
       avg(avg_co2_per_capita) AS mean_co2_per_capita,
       CASE WHEN sum(avg_gdp) <> 0 THEN sum(avg_co2) / sum(avg_gdp) END AS co2_per_gdp
FROM q GROUP BY quartile ORDER BY quartile
"""


def decoupling_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities whose GDP grew while CO2 fell between their first and last year with both known."""
    return trends.decoupling_entities(_clean(spark, data_dir))


DECOUPLING_ENTITIES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_PANEL_SQL}) WHERE gdp IS NOT NULL AND co2 IS NOT NULL),
y AS (SELECT country, iso_code, year, avg(gdp) AS gdp, avg(co2) AS co2 FROM d GROUP BY ALL),
e AS (SELECT country, iso_code, min(year) AS y0, max(year) AS y1,
             arg_min(gdp, year) AS g0, arg_max(gdp, year) AS g1, arg_min(co2, year) AS c0, arg_max(co2, year) AS c1
      FROM y GROUP BY country, iso_code)
SELECT country, iso_code, y0, y1, g1 - g0 AS gdp_change, c1 - c0 AS co2_change
FROM e WHERE y1 > y0 AND g1 > g0 AND c1 < c0
"""


def emission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives emissions: each year's change in CO2 by population, GDP per person and CO2 per GDP."""
    return trends.emission_drivers(_clean(spark, data_dir))


_ENTITY_YEARS_SQL = f"""
SELECT country, iso_code, year, avg(population) AS population, avg(gdp) AS gdp, avg(co2) AS co2, avg(co2_per_capita) AS co2_per_capita
FROM (SELECT DISTINCT * FROM ({CLEAN_PANEL_SQL})) GROUP BY ALL
"""
EMISSION_DRIVERS_SQL = f"""
WITH y AS (SELECT * FROM ({_ENTITY_YEARS_SQL}) WHERE population > 0 AND gdp > 0 AND co2 > 0 AND isfinite(population) AND isfinite(gdp) AND isfinite(co2)),
p AS (SELECT b.year, a.population AS p0, b.population AS p1, a.gdp AS g0, b.gdp AS g1, a.co2 AS c0, b.co2 AS c1,
             CASE WHEN a.co2 = b.co2 THEN b.co2 ELSE (b.co2 - a.co2) / ln(b.co2 / a.co2) END AS l
      FROM y a JOIN y b ON a.country = b.country AND a.iso_code = b.iso_code AND b.year = a.year + 1)
SELECT year, count(*) AS entities, sum(c1 - c0) AS co2_change, sum(l * ln(p1 / p0)) AS population_effect,
       sum(l * ln((g1 / p1) / (g0 / p0))) AS wealth_effect, sum(l * ln((c1 / g1) / (c0 / g0))) AS intensity_effect
FROM p GROUP BY year ORDER BY year
"""


def fill_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel by entity and year, with gaps in a measure filled from the known years around them."""
    return trends.fill_gaps(_clean(spark, data_dir), MEASURES)


def _filled_sql(m: str) -> str:
    before, after = (
        f"(SELECT {pick}({{}}, k.year) FROM y k WHERE k.country = y.country AND k.iso_code = y.iso_code AND k.{m} IS NOT NULL AND k.year {side} y.year)"
        for pick, side in (("arg_max", "<"), ("arg_min", ">")))
    value, year = f"k.{m}", "k.year"
    return (f"coalesce({m}, {before.format(value)} + ({after.format(value)} - {before.format(value)}) * (year - {before.format(year)}) "
            f"/ ({after.format(year)} - {before.format(year)}))")


FILL_PANEL_GAPS_SQL = f"""
WITH y AS ({_ENTITY_YEARS_SQL}), f AS (
  SELECT country, year, iso_code, {", ".join(f"{_filled_sql(m)} AS {m}, {m} IS NULL AS no_{m}" for m in MEASURES)} FROM y)
SELECT country, year, iso_code, {", ".join(MEASURES)}, {" + ".join(f"CAST(no_{m} AND {m} IS NOT NULL AS INTEGER)" for m in MEASURES)} AS filled FROM f
"""


def tier_emissions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each CO2 tier of the whole panel emitted in every year, and its share of the year's total."""
    return trends.tier_emissions_by_year(_clean(spark, data_dir), cluster_entities(spark, data_dir))
