"""Cleaning, profiling and whole-panel clustering queries over ``emission_panel``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.operators.clean import clean_panel as clean_rows
from paneltide.operators.cluster import (
    cluster_entities as cluster_complete,
    cluster_stats,
    feature_name,
    scale_features,
    tier_legend as legend,
    top_members as top_per_cluster,
)
from paneltide.operators.cluster_counts import compare_cluster_counts as compare_counts
from paneltide.operators.profiles import (
    clustering_exclusions as exclusions,
    complete_profiles as complete,
    supported_profiles,
)
from paneltide.session import checkpoint_root, read_table
from paneltide.spec import DEFAULT_SPEC

PANEL = "emission_panel"


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PANEL)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with a name, a year and a valid code; NaN measures become NULL."""
    return clean_rows(_panel(spark, data_dir))


CLEAN_PANEL_SQL = """
SELECT country, year, iso_code,
       CASE WHEN NOT isnan(population) THEN population END AS population,
       CASE WHEN NOT isnan(gdp) THEN gdp END AS gdp,
       CASE WHEN NOT isnan(co2) THEN co2 END AS co2,
       CASE WHEN NOT isnan(co2_per_capita) THEN co2_per_capita END AS co2_per_capita
FROM emission_panel
WHERE country IS NOT NULL AND year IS NOT NULL AND iso_code IS NOT NULL
  AND iso_code NOT IN ('NaN', '"NaN"')
"""


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per entity of the cleaned panel, after the minimum-support rule."""
    return supported_profiles(clean_rows(_panel(spark, data_dir)))


ENTITY_PROFILES_SQL = f"""
WITH clean AS ({CLEAN_PANEL_SQL})
SELECT country, iso_code, avg(co2) AS avg_co2, avg(co2_per_capita) AS avg_co2_per_capita,
       avg(gdp) AS avg_gdp, avg(population) AS avg_population, count(*) AS data_points,
       min(year) AS first_year, max(year) AS last_year,
       avg(CASE WHEN year >= 2010 THEN co2 END) AS avg_co2_recent
FROM clean GROUP BY country, iso_code
HAVING avg(co2) IS NOT NULL AND avg(co2_per_capita) IS NOT NULL AND count(*) >= 5
"""


def complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity profiles with no missing column: the clustering candidates."""
    return complete(supported_profiles(clean_rows(_panel(spark, data_dir))))


COMPLETE_PROFILES_SQL = f"""
SELECT * FROM ({ENTITY_PROFILES_SQL}) p
WHERE avg_gdp IS NOT NULL AND avg_population IS NOT NULL AND avg_co2_recent IS NOT NULL
"""


def clustering_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity left out of clustering, with the first reason that applies."""
    return exclusions(_panel(spark, data_dir))


CLUSTERING_EXCLUSIONS_SQL = """
WITH r AS (
  SELECT country, year, iso_code,
         CASE WHEN NOT isnan(population) THEN population END AS population,
         CASE WHEN NOT isnan(gdp) THEN gdp END AS gdp,
         CASE WHEN NOT isnan(co2) THEN co2 END AS co2,
         CASE WHEN NOT isnan(co2_per_capita) THEN co2_per_capita END AS co2_per_capita
  FROM emission_panel WHERE country IS NOT NULL AND year IS NOT NULL
), g AS (
  SELECT country, iso_code, count(*) AS n, avg(co2) AS c, avg(co2_per_capita) AS cpc,
         avg(gdp) AS gdp, avg(population) AS pop, avg(CASE WHEN year >= 2010 THEN co2 END) AS rec
  FROM r GROUP BY country, iso_code
), x AS (
  SELECT country, iso_code, n,
         CASE WHEN iso_code IS NULL OR iso_code IN ('NaN', '"NaN"') THEN 'invalid_code'
              WHEN c IS NULL OR cpc IS NULL THEN 'no_co2'
              WHEN n < 5 THEN 'few_points'
              WHEN gdp IS NULL OR pop IS NULL OR rec IS NULL THEN 'incomplete' END AS reason
  FROM g
)
SELECT country, iso_code, reason, n AS rows FROM x WHERE reason IS NOT NULL
"""


def scaled_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete profile's three features divided by their sample deviation, uncentred."""
    profiles = complete(supported_profiles(clean_rows(_panel(spark, data_dir))))
    scaled = scale_features(profiles)
    return scaled.select("country", "iso_code", *[feature_name(c) for c in DEFAULT_SPEC.features])


SCALED_PROFILE_FEATURES_SQL = f"""
WITH p AS ({COMPLETE_PROFILES_SQL}),
s AS (SELECT stddev_samp(avg_co2) AS s1, stddev_samp(avg_co2_per_capita) AS s2,
             stddev_samp(avg_population) AS s3 FROM p)
SELECT country, iso_code,
       CASE WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE avg_co2 / s1 END AS f_co2,
       CASE WHEN s2 IS NULL OR s2 = 0 THEN 0.0 ELSE avg_co2_per_capita / s2 END AS f_co2_per_capita,
       CASE WHEN s3 IS NULL OR s3 = 0 THEN 0.0 ELSE avg_population / s3 END AS f_population
FROM p, s
"""


def cluster_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All complete profiles of the panel clustered into three CO2 tiers as one batch."""
    checkpoint_root(spark)
    # Clustering reads the profiles several times, the panel only once.
    profiles = complete(supported_profiles(clean_rows(_panel(spark, data_dir)))).checkpoint(eager=True)
    return cluster_complete(profiles)


def tier_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CO2 tier of the whole-panel clustering: size and mean CO2, CO2 per person and GDP."""
    return cluster_stats(cluster_entities(spark, data_dir)).orderBy("cluster")


def tier_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier of the whole-panel clustering: its name, size and mean CO2."""
    return legend(cluster_entities(spark, data_dir))


def top_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five members with the highest mean CO2 in each tier of the whole-panel clustering."""
    return top_per_cluster(cluster_entities(spark, data_dir), 5)


def compare_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole panel in two to six clusters, with each number's cost and silhouette, to check the choice of three tiers."""
    checkpoint_root(spark)
    profiles = complete(supported_profiles(clean_rows(_panel(spark, data_dir)))).checkpoint(eager=True)
    return compare_counts(profiles)
