"""Exploratory profiling of a table: shape, gaps, repeats, distributions and correlation.

None of these operators filters implicitly; each aggregates in one pass
(one partial and one final aggregate) and reshapes the single result row
into one row per column or measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltide.functions.missing import is_missing
from paneltide.operators.selection import exact_quantiles
from paneltide.spec import PANEL_COLUMNS


def _inline(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, type name and non-missing count, with table shape."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~is_missing(df, c)).alias(f"_v{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_v{i}").alias("non_missing"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(
        _inline(rows),
        F.col("_rows").alias("table_rows"),
        F.lit(len(cols)).alias("table_columns"),
    )


def _missing_counts(df: DataFrame, missing: dict[str, Column]) -> DataFrame:
    cols = list(missing)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing[c]).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"_m{i}").alias("missing_count"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(_inline(rows), "_rows")


def missing_ranking(df: DataFrame, missing: dict[str, Column] | None = None) -> DataFrame:
    """Percent missing per column, unrounded, highest first, only columns with gaps."""
    missing = missing or {c: is_missing(df, c) for c in df.columns}
    counts = _missing_counts(df, missing)
    return (
        counts.where(F.col("missing_count") > 0)
        .select("column_name", "position", (F.lit(100.0) * F.col("missing_count") / F.col("_rows")).alias("missing_pct"))
        .orderBy(F.desc("missing_pct"), "position")
        .select("column_name", "missing_pct")
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """For every column: missing count and percent rounded to 2 places, halves to even."""
    counts = _missing_counts(df, {c: is_missing(df, c) for c in df.columns})
    pct = F.try_divide(F.lit(100.0) * F.col("missing_count"), F.col("_rows").cast("double"))
    return counts.select(
        "column_name", "missing_count", F.bround(pct, 2).alias("missing_pct"), "position"
    ).orderBy("position").drop("position")


def min_value(df: DataFrame, col: str) -> int | None:
    """Smallest non-NULL value of ``col`` (one aggregate row)."""
    return df.agg(F.min(col).alias("m")).first()["m"]


def bin_bounds(year: Column, anchor: int, width: int = 10) -> tuple[Column, Column]:
    """Right-closed bins (anchor + w*i, anchor + w*(i+1)]; the anchor itself gets no bin."""
    lo = F.when(year > anchor, F.lit(anchor) + F.lit(width) * F.floor((year - anchor - 1) / width))
    lo = lo.cast("int")
    return lo, (lo + width).cast("int")


def period_bins(df: DataFrame, col: str = "year", width: int = 10) -> DataFrame:
    """Rows per right-closed bin of ``width`` periods anchored at the smallest period."""
    anchor = min_value(df, col)
    if anchor is None:
        return df.sparkSession.createDataFrame([], "bin_lo int, bin_hi int, rows bigint")
    lo, hi = bin_bounds(F.col(col), anchor, width)
    return (
        df.select(lo.alias("bin_lo"), hi.alias("bin_hi"))
        .where(F.col("bin_lo").isNotNull())
        .groupBy("bin_lo", "bin_hi")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("bin_lo")
    )


def missing_by_bin(df: DataFrame, missing: Column, year: Column, width: int = 10,
                   with_lines: bool = False) -> DataFrame:
    """Percent of rows with ``missing`` true in each right-closed period bin."""
    years = df.select(year.alias("_y"), missing.alias("_miss"))
    anchor = min_value(years, "_y")
    schema = "bin_lo int, bin_hi int, " + ("lines bigint, " if with_lines else "") + "missing_pct double"
    if anchor is None:
        return df.sparkSession.createDataFrame([], schema)
    lo, hi = bin_bounds(F.col("_y"), anchor, width)
    out = (
        years.select(lo.alias("bin_lo"), hi.alias("bin_hi"), "_miss")
        .where(F.col("bin_lo").isNotNull())
        .groupBy("bin_lo", "bin_hi")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_miss").alias("_m"))
        .withColumn("missing_pct", F.lit(100.0) * F.col("_m") / F.col("lines"))
        .orderBy("bin_lo")
    )
    cols = ["bin_lo", "bin_hi"] + (["lines"] if with_lines else []) + ["missing_pct"]
    return out.select(*cols)


def keyless_entities(df: DataFrame, key: str = "iso_code", name: str = "country") -> DataFrame:
    """Distinct names of rows without a code, with their row counts."""
    return df.where(F.col(key).isNull()).groupBy(name).agg(F.count(F.lit(1)).alias("rows")).orderBy(name)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows; NULL equals NULL and NaN equals NaN.

    Rows are told apart by two 64-bit hashes from different starts, so two
    numbers per row are shuffled, however wide the table is.  NULLs count by
    their column, since a hash passes over them.
    """
    columns = [F.col(c) for c in df.columns]
    empty = F.concat(*[c.isNull().cast("int").cast("string") for c in columns])
    digests = df.select(F.xxhash64(empty, *columns).alias("_a"), F.xxhash64(F.lit("row"), empty, *columns).alias("_b"))
    return (
        digests.groupBy("_a", "_b")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
    )


def coverage_by_period(df: DataFrame, col: str = "gdp", period: str = "year") -> DataFrame:
    """Per period: all rows, rows with ``col`` known and rows without."""
    return (
        df.where(F.col(period).isNotNull())
        .groupBy(period)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(~is_missing(df, col)).alias("known"))
        .withColumn("unknown", F.col("total") - F.col("known"))
        .orderBy(period)
    )


def value_counts(df: DataFrame, col: str = "country") -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), col)
    )


def _nan_free(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    return F.when(~is_missing(df, col), c)


def _moment_structs(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    aggs = []
    for i, m in enumerate(measures):
        v = _nan_free(df, m)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    return df.agg(*aggs)


def _quantile_names(quantiles: tuple[float, ...]) -> dict[str, float]:
    return {f"q{round(p * 100)}": p for p in quantiles}


def describe_measures(df: DataFrame, measures: tuple[str, ...] = ("co2_per_capita", "co2", "gdp"),
                      quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per measure.

    Quartiles interpolate linearly between order statistics at position
    p * (n - 1); ``exact_quantiles`` selects them without sorting the table.
    """
    names = _quantile_names(quantiles)
    values = F.inline(F.array(*[F.struct(F.lit(i).alias("_pos"), _nan_free(df, m).alias("value")) for i, m in enumerate(measures)]))
    picked = exact_quantiles(df.select(values), ["_pos"], names)
    moments = _moment_structs(df, measures).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(m).alias("measure"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, m in enumerate(measures)])))
    return moments.join(picked, "_pos", "left").orderBy("_pos").select("measure", "count", "mean", "std", "min", *names, "max")


def describe_measures_by_bin(df: DataFrame, measures: tuple[str, ...] = ("co2_per_capita", "co2", "gdp"),
                             col: str = "year", width: int = 10,
                             quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """``describe_measures`` within each right-closed period bin, for every measure with a value there."""
    names = _quantile_names(quantiles)
    anchor = min_value(df, col)
    if anchor is None:
        return df.sparkSession.createDataFrame(
            [], "bin_lo int, bin_hi int, measure string, count bigint, mean double, std double, min double, "
                + ", ".join(f"{q} double" for q in names) + ", max double")
    lo, hi = bin_bounds(F.col(col), anchor, width)
    values = F.array(*[F.struct(F.lit(i).alias("_pos"), F.lit(m).alias("measure"), _nan_free(df, m).alias("value"))
                       for i, m in enumerate(measures)])
    long = (
        df.select(lo.alias("bin_lo"), hi.alias("bin_hi"), F.inline(values))
        .where(F.col("bin_lo").isNotNull() & F.col("value").isNotNull())
    )
    keys = ["bin_lo", "_pos"]
    moments = long.groupBy(*keys, "bin_hi", "measure").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return moments.join(exact_quantiles(long, keys, names), keys).orderBy(*keys).select(
        "bin_lo", "bin_hi", "measure", "count", "mean", "std", "min", *names, "max")


def approx_describe_measures(df: DataFrame, measures: tuple[str, ...] = ("co2_per_capita", "co2", "gdp"),
                             accuracy: int = 10000) -> DataFrame:
    """As ``describe_measures`` with quartiles from ``percentile_approx`` (rank error <= 1/accuracy).

    Everything is one partial-then-final aggregate over the wide rows.
    """
    aggs = []
    for i, m in enumerate(measures):
        v = _nan_free(df, m)
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    rows = [
        F.struct(
            F.lit(m).alias("measure"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, m in enumerate(measures)
    ]
    return df.agg(*aggs).select(_inline(rows))


def correlation_matrix(df: DataFrame, measures: tuple[str, ...] = ("population", "gdp", "co2", "co2_per_capita")) -> DataFrame:
    """Pearson correlation of every ordered pair, each over the rows where both are present.

    NULL when fewer than two such rows exist or either side is constant there.
    """
    clean = df.select(*[_nan_free(df, m).alias(m) for m in measures])
    aggs, cells = [], []
    for i, a in enumerate(measures):
        for j, b in enumerate(measures):
            if j < i:
                continue
            y, x = F.col(b), F.col(a)
            aggs += [
                F.regr_sxy(y, x).alias(f"sxy{i}_{j}"),
                F.regr_sxx(y, x).alias(f"sxx{i}_{j}"),
                F.regr_syy(y, x).alias(f"syy{i}_{j}"),
            ]
    agg = clean.agg(*aggs)
    for i, a in enumerate(measures):
        for j, b in enumerate(measures):
            lo, hi = min(i, j), max(i, j)
            sxy, sxx, syy = (F.col(f"{p}{lo}_{hi}") for p in ("sxy", "sxx", "syy"))
            corr = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return agg.select(_inline(cells))


def dataset_summary(df: DataFrame, name: str = "country", period: str = "year",
                    columns: int = len(PANEL_COLUMNS)) -> DataFrame:
    """One row: rows, columns, period range and exact distinct names."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(columns).alias("columns"),
        F.min(period).cast("int").alias("min_year"),
        F.max(period).cast("int").alias("max_year"),
        F.count_distinct(F.col(name)).alias("countries"),
    )


def approx_entity_count(df: DataFrame, name: str = "country", rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct names."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(name, rsd).cast("long").alias("countries"),
    )


def preview(df: DataFrame, n: int = 5, order: tuple[str, ...] | None = None) -> DataFrame:
    """The first ``n`` rows in an explicit order (all columns ascending, NULLs first)."""
    order = order or tuple(df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def top_entities(df: DataFrame, measure: str = "co2", name: str = "country", n: int = 10) -> DataFrame:
    """The ``n`` names with the highest mean of ``measure``; missing means sort last."""
    from pyspark.sql import Window

    means = df.groupBy(name).agg(F.avg(_nan_free(df, measure)).alias(f"avg_{measure}"))
    top = means.orderBy(F.desc_nulls_last(f"avg_{measure}"), name).limit(n)
    w = Window.orderBy(F.desc_nulls_last(f"avg_{measure}"), name)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), name, f"avg_{measure}").orderBy("rank")


def conflicting_observations(df: DataFrame, key: tuple[str, ...] = ("country", "year")) -> DataFrame:
    """Keys seen with at least two distinct rows; exact repeats alone do not count.

    Two-level aggregation: whole rows first (which also merges repeats map-side),
    then per key.
    """
    rows = df.where(F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull())
    return (
        rows.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )
