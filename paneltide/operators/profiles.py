"""Entity profiles: one summary row per entity of a cleaned panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltide.spec import DEFAULT_SPEC, PROFILE_COLUMNS, PanelSpec


def recent_average(measure: str = "co2", since: int = 2010, period: str = "year") -> Column:
    """Mean of ``measure`` over periods from ``since`` on; NULL when there is none."""
    return F.avg(F.when(F.col(period) >= since, F.col(measure)))


def profile_aggregates(spec: PanelSpec = DEFAULT_SPEC) -> list:
    """The aggregate expressions of a profile, in one pass.

    Each mean skips its own NULLs.  ``data_points`` counts every row,
    repeats and all-NULL rows included.  ``avg_co2_recent`` is the mean of
    the recent measure over periods from ``recent_since`` on.
    """
    return [
        F.avg("co2").alias("avg_co2"),
        F.avg("co2_per_capita").alias("avg_co2_per_capita"),
        F.avg("gdp").alias("avg_gdp"),
        F.avg("population").alias("avg_population"),
        F.count(F.lit(1)).alias("data_points"),
        F.min(spec.period).alias("first_year"),
        F.max(spec.period).alias("last_year"),
        recent_average(spec.recent_measure, spec.recent_since, spec.period).alias("avg_co2_recent"),
    ]


def entity_profile(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per entity of a cleaned panel: four means, row count, period span and recent mean.

    The aggregate runs partial-then-final, so a hot entity is combined on the
    map side before the shuffle.
    """
    return clean.groupBy(*spec.entity).agg(*profile_aggregates(spec)).select(*PROFILE_COLUMNS)


def min_support(profiles: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep profiles with both CO2 means present and at least ``min_points`` rows."""
    return profiles.where(
        F.col("avg_co2").isNotNull()
        & F.col("avg_co2_per_capita").isNotNull()
        & (F.col("data_points") >= spec.min_points)
    )


def supported_profiles(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Profiles of a cleaned panel after the minimum-support rule."""
    return min_support(entity_profile(clean, spec), spec)


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with no NULL in any column, the ones eligible for clustering."""
    return profiles.na.drop(how="any")


def clustering_exclusions(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Why each entity of a panel is left out of clustering, with its row count.

    Reasons, first match wins: ``invalid_code``, ``no_co2`` (no CO2 or no CO2
    per person), ``few_points`` and ``incomplete`` (no GDP, population or
    recent CO2).  Entities that would be clustered give no row.
    """
    from paneltide.operators.clean import nan_to_null, require_fields

    rows = nan_to_null(require_fields(panel, (spec.name, spec.period)), spec.measures)
    code = F.col(spec.code)
    code_ok = code.isNotNull() & ~code.isin(*spec.invalid_codes)
    grouped = rows.groupBy(*spec.entity).agg(*profile_aggregates(spec))
    reason = (
        F.when(~code_ok, F.lit("invalid_code"))
        .when(F.col("avg_co2").isNull() | F.col("avg_co2_per_capita").isNull(), F.lit("no_co2"))
        .when(F.col("data_points") < spec.min_points, F.lit("few_points"))
        .when(
            F.col("avg_gdp").isNull()
            | F.col("avg_population").isNull()
            | F.col("avg_co2_recent").isNull(),
            F.lit("incomplete"),
        )
    )
    return (
        grouped.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*spec.entity, "reason", F.col("data_points").alias("rows"))
    )
