"""Trend and comparison questions over a cleaned panel and its profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneltide.operators.ranking import equal_groups, with_global_rank


def distinct_rows(clean: DataFrame) -> DataFrame:
    """Exact repeats counted once (repeats merge map-side before the shuffle)."""
    return clean.dropDuplicates()


def yearly_global_trend(clean: DataFrame) -> DataFrame:
    """Total CO2 of all coded entities per year, with change, growth and a decline flag.

    Per-year totals are one row per year, so the year-over-year step runs on
    a result bounded by the calendar, not by the data.
    """
    rows = distinct_rows(clean).where(F.col("co2").isNotNull())
    per_entity = rows.groupBy("year", "country", "iso_code").agg(F.sum("co2").alias("_co2"))
    per_year = per_entity.groupBy("year").agg(
        F.sum("_co2").alias("total_co2"), F.count(F.lit(1)).alias("entities")
    )
    w = Window.orderBy("year")
    prev = F.lag("total_co2").over(w)
    change = F.col("total_co2") - prev
    return (
        per_year.withColumn("change", change)
        .withColumn("_prev", prev)
        .withColumn(
            "growth_pct",
            F.when(F.col("change").isNotNull() & (F.col("_prev") != 0), F.lit(100.0) * F.col("change") / F.col("_prev")),
        )
        .withColumn("declined", F.when(F.col("change").isNotNull(), F.col("change") < 0))
        .select("year", "total_co2", "entities", "change", "growth_pct", "declined")
        .orderBy("year")
    )


def _ranked_top(df: DataFrame, order: list, n: int, cols: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols).orderBy("rank")


def top_entities_by_total(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` coded entities with the largest total CO2 over all their years."""
    totals = (
        distinct_rows(clean)
        .groupBy("country", "iso_code")
        .agg(F.sum("co2").alias("total_co2"))
        .where(F.col("total_co2").isNotNull())
    )
    return _ranked_top(totals, [F.desc("total_co2"), "country", "iso_code"], n,
                       ["country", "iso_code", "total_co2"])


def top_entities_per_capita(profiles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` profiled entities with the highest mean CO2 per person."""
    return _ranked_top(profiles, [F.desc("avg_co2_per_capita"), "country", "iso_code"], n,
                       ["country", "iso_code", "avg_co2_per_capita", "data_points"])


def _yearly_means(clean: DataFrame, measures: list[str]) -> DataFrame:
    rows = distinct_rows(clean)
    for m in measures:
        rows = rows.where(F.col(m).isNotNull())
    return rows.groupBy("country", "iso_code", "year").agg(*[F.avg(m).alias(m) for m in measures])


def emission_change_by_entity(clean: DataFrame) -> DataFrame:
    """Each entity's CO2 in its first and last year with data, and the change.

    One row per entity and year first, then first and last values by
    ``min_by``/``max_by`` in a partial-then-final aggregate.
    """
    yearly = _yearly_means(clean, ["co2"])
    per = yearly.groupBy("country", "iso_code").agg(
        F.min("year").alias("first_year"),
        F.min_by("co2", "year").alias("first_co2"),
        F.max("year").alias("last_year"),
        F.max_by("co2", "year").alias("last_co2"),
    )
    change = F.col("last_co2") - F.col("first_co2")
    return per.select(
        "country", "iso_code", "first_year", "first_co2", "last_year", "last_co2",
        change.alias("change"),
        F.when(F.col("first_co2") != 0, F.lit(100.0) * change / F.col("first_co2")).alias("change_pct"),
    )


def decoupling_entities(clean: DataFrame) -> DataFrame:
    """Entities whose GDP grew while CO2 fell, between their first and last year with both known."""
    yearly = _yearly_means(clean, ["gdp", "co2"])
    per = yearly.groupBy("country", "iso_code").agg(
        F.min("year").alias("y0"),
        F.max("year").alias("y1"),
        F.min_by(F.struct("gdp", "co2"), "year").alias("v0"),
        F.max_by(F.struct("gdp", "co2"), "year").alias("v1"),
    )
    gdp_change = F.col("v1.gdp") - F.col("v0.gdp")
    co2_change = F.col("v1.co2") - F.col("v0.co2")
    return per.where(
        (F.col("y1") > F.col("y0")) & (F.col("v1.gdp") > F.col("v0.gdp")) & (F.col("v1.co2") < F.col("v0.co2"))
    ).select("country", "iso_code", "y0", "y1", gdp_change.alias("gdp_change"), co2_change.alias("co2_change"))


def gdp_co2_regression(profiles: DataFrame, x: str = "avg_gdp", y: str = "avg_co2") -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` and Pearson r over profiles, in one aggregate."""
    agg = profiles.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
        F.regr_avgx(F.col(y), F.col(x)).alias("ax"),
        F.regr_avgy(F.col(y), F.col(x)).alias("ay"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return agg.select(
        "n",
        slope.alias("slope"),
        F.when(ok, F.col("ay") - slope * F.col("ax")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
    )


def efficiency_by_wealth_quartile(profiles: DataFrame, groups: int = 4) -> DataFrame:
    """Profiles split into equal-size groups by GDP per person, with emissions per person and per GDP.

    Group membership comes from global ranks (range-partitioned), not from a
    single-partition ``ntile`` window.
    """
    rows = profiles.where(F.col("avg_population") != 0).withColumn(
        "gdp_pc", F.col("avg_gdp") / F.col("avg_population")
    )
    n = rows.count()
    schema = "quartile int, entities bigint, min_gdp_pc double, max_gdp_pc double, " \
             "mean_co2_per_capita double, co2_per_gdp double"
    if n == 0:
        return profiles.sparkSession.createDataFrame([], schema)
    ranked = with_global_rank(rows, ["gdp_pc", "country", "iso_code"])
    grouped = ranked.withColumn("quartile", equal_groups(F.col("_rank"), n, groups))
    return (
        grouped.groupBy("quartile")
        .agg(
            F.count(F.lit(1)).alias("entities"),
            F.min("gdp_pc").alias("min_gdp_pc"),
            F.max("gdp_pc").alias("max_gdp_pc"),
            F.avg("avg_co2_per_capita").alias("mean_co2_per_capita"),
            F.sum("avg_co2").alias("_co2"),
            F.sum("avg_gdp").alias("_gdp"),
        )
        .select(
            "quartile", "entities", "min_gdp_pc", "max_gdp_pc", "mean_co2_per_capita",
            F.when(F.col("_gdp") != 0, F.col("_co2") / F.col("_gdp")).alias("co2_per_gdp"),
        )
        .orderBy("quartile")
    )


def _entity_years(clean: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """One row per entity and year with the mean of each measure's known values."""
    return distinct_rows(clean).groupBy("country", "iso_code", "year").agg(*[F.avg(m).alias(m) for m in measures])


def emission_drivers(clean: DataFrame) -> DataFrame:
    """Each year's change in CO2, split into the parts of population, wealth and carbon intensity.

    CO2 is population times GDP per person times CO2 per GDP.  The logarithmic
    mean of both years' CO2 weighs the change of each factor, so the parts add
    up to the change without a remainder.  An entity counts in a year if all
    three measures are known and above 0 there and in the year before.
    """
    measures = ("population", "gdp", "co2")
    usable = " AND ".join(f"{m} > 0 AND {m} < CAST('Infinity' AS DOUBLE)" for m in measures)
    # At most one row per year and entity reaches a window.
    before = Window.partitionBy("country", "iso_code").orderBy("year")
    pairs = (
        _entity_years(clean, measures).where(usable)
        .withColumns({f"_{m}": F.lag(m).over(before) for m in (*measures, "year")})
        .where("_year = year - 1")
    )
    growth = {m: F.log(F.col(m)) - F.log(F.col(f"_{m}")) for m in measures}
    weight = F.when(growth["co2"] == 0, F.col("co2")).otherwise(F.try_divide(F.col("co2") - F.col("_co2"), growth["co2"]))
    return pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum(F.col("co2") - F.col("_co2")).alias("co2_change"),
        F.sum(weight * growth["population"]).alias("population_effect"),
        F.sum(weight * (growth["gdp"] - growth["population"])).alias("wealth_effect"),
        F.sum(weight * (growth["co2"] - growth["gdp"])).alias("intensity_effect"),
    ).orderBy("year")


def tier_emissions_by_year(clean: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per tier and year: the entities with CO2 data, their total and its share of all tiers' total.

    ``tiers`` gives every entity one ``cluster``, which holds for all years.
    """
    observed = distinct_rows(clean).where(F.col("co2").isNotNull()).groupBy("country", "iso_code", "year").agg(F.sum("co2").alias("co2"))
    totals = (
        observed.join(tiers.select("country", "iso_code", "cluster"), ["country", "iso_code"])
        .groupBy("cluster", "year").agg(F.count(F.lit(1)).alias("entities"), F.sum("co2").alias("total_co2"))
    )
    whole = F.sum("total_co2").over(Window.partitionBy("year"))  # one row per tier
    return totals.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("total_co2"), whole)).orderBy("cluster", "year")


def fill_gaps(clean: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """One row per entity and year, with unknown measures on the line between the known years around them.

    Known values stay as they are, and nothing is filled before the first or
    after the last one.  ``filled`` counts the row's filled measures.
    """
    order = Window.partitionBy("country", "iso_code").orderBy("year")  # at most one row per year
    so_far, from_here = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    rows = _entity_years(clean, measures)
    around = {}
    for m in measures:
        known = F.when(F.col(m).isNotNull(), F.struct(F.col("year").alias("year"), F.col(m).alias("value")))
        around[f"_a_{m}"] = F.last(known, ignorenulls=True).over(so_far)
        around[f"_b_{m}"] = F.first(known, ignorenulls=True).over(from_here)
    lines = {}
    for m in measures:
        a, b = F.col(f"_a_{m}"), F.col(f"_b_{m}")
        step = F.try_divide(b["value"] - a["value"], b["year"] - a["year"])
        lines[m] = F.when(F.col(m).isNotNull(), F.col(m)).otherwise(a["value"] + step * (F.col("year") - a["year"]))
    filled = sum((F.col(m).isNull() & lines[m].isNotNull()).cast("int") for m in measures)
    return rows.withColumns(around).select(
        "country", "year", "iso_code", *[lines[m].alias(m) for m in measures], filled.alias("filled"))
