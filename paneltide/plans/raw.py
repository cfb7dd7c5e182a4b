"""Queries over the raw wide file ``emissions_wide``: profiling and the reduction job.

Every cell of the raw file is text.  A cell is missing when it equals one of
the tokens in ``RAW_MISSING_TOKENS``, matched exactly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.functions.missing import raw_cell, raw_is_missing
from paneltide.operators import explore
from paneltide.session import checkpoint_root
from paneltide.sources.raw import csv_sink, raw_scan, raw_year, reduce_raw
from paneltide.spec import RAW_MISSING_TOKENS

log = logging.getLogger(__name__)

RAW = "emissions_wide"

# The raw file's columns, in file order.
RAW_COLUMNS = (
    "country", "year", "iso_code", "population", "gdp", "cement_co2", "coal_co2",
    "flaring_co2", "gas_co2", "oil_co2", "land_use_change_co2", "methane", "nitrous_oxide", "co2",
    "co2_per_capita", "primary_energy_consumption", "share_global_co2", "cumulative_co2",
    "co2_growth_prct", "energy_per_capita", "total_ghg", "trade_co2",
)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_scan(spark, f"{data_dir.rstrip('/')}/{RAW}.parquet")


_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in RAW_MISSING_TOKENS)


def _raw_missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS_SQL}))"


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: position and non-missing cells, with the file's line and column counts."""
    raw = _raw(spark, data_dir)
    cols = raw.columns
    agg = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~raw_is_missing(c)).alias(f"_v{i}") for i, c in enumerate(cols)],
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_v{i}").alias("non_missing"))
        for i, c in enumerate(cols)
    ]
    return agg.select(
        F.inline(F.array(*rows)), F.col("_rows").alias("table_rows"), F.lit(len(cols)).alias("table_columns")
    )


RAW_SCHEMA_PROFILE_SQL = (
    "WITH t AS (SELECT count(*) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE NOT {_raw_missing_sql(c)}) AS v{i}" for i, c in enumerate(RAW_COLUMNS))
    + " FROM emissions_wide)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS position, v{i} AS non_missing, n AS table_rows, "
        f"{len(RAW_COLUMNS)} AS table_columns FROM t"
        for i, c in enumerate(RAW_COLUMNS)
    )
)


def raw_missing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of missing cells per raw column, highest first, only columns with gaps."""
    raw = _raw(spark, data_dir)
    return explore.missing_ranking(raw, {c: raw_is_missing(c) for c in raw.columns})


RAW_MISSING_RANKING_SQL = (
    "WITH t AS (SELECT count(*) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE {_raw_missing_sql(c)}) AS m{i}" for i, c in enumerate(RAW_COLUMNS))
    + " FROM emissions_wide), c AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS position, m{i} AS m, n FROM t" for i, c in enumerate(RAW_COLUMNS)
    )
    + ")\nSELECT column_name, 100.0 * m / n AS missing_pct FROM c WHERE m > 0 ORDER BY missing_pct DESC, position"
)


def raw_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated raw lines after their first occurrence.

    Each cell is compared as a number when it parses as one (so 1.0 equals
    1), else as text; any two missing cells are equal.
    """
    raw = _raw(spark, data_dir)
    keys = []
    for c in raw.columns:
        cell = raw_cell(c)
        num = cell.try_cast("double")
        keys += [num.alias(f"{c}__num"), F.when(num.isNull(), cell).alias(f"{c}__text")]
    return explore.duplicate_count(raw.select(*keys))


RAW_DUPLICATE_COUNT_SQL = (
    "WITH k AS (SELECT "
    + ", ".join(
        f"TRY_CAST(CASE WHEN NOT {_raw_missing_sql(c)} THEN {c} END AS DOUBLE) AS n{i}, "
        f"CASE WHEN NOT {_raw_missing_sql(c)} AND TRY_CAST({c} AS DOUBLE) IS NULL THEN {c} END AS t{i}"
        for i, c in enumerate(RAW_COLUMNS)
    )
    + " FROM emissions_wide)\n"
    + "SELECT CAST((SELECT count(*) FROM k) - (SELECT count(*) FROM (SELECT DISTINCT * FROM k)) AS BIGINT) "
    + "AS duplicate_rows"
)


def raw_missing_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and percent with missing population per ten-year bin of the raw file's years."""
    raw = _raw(spark, data_dir)
    return explore.missing_by_bin(raw, raw_is_missing("population"), raw_year("year"), with_lines=True)


_RAW_YEAR_SQL = (
    f"CASE WHEN NOT {_raw_missing_sql('year')} AND TRY_CAST(year AS DOUBLE) = floor(TRY_CAST(year AS DOUBLE)) "
    "THEN CAST(TRY_CAST(year AS DOUBLE) AS INTEGER) END"
)

RAW_MISSING_BY_BIN_SQL = f"""
WITH y AS (SELECT {_RAW_YEAR_SQL} AS yr, {_raw_missing_sql('population')} AS miss FROM emissions_wide),
m AS (SELECT min(yr) AS m FROM y),
b AS (SELECT m + 10 * CAST(floor((yr - m - 1) / 10.0) AS INTEGER) AS bin_lo, miss FROM y, m WHERE yr > m)
SELECT bin_lo, bin_lo + 10 AS bin_hi, count(*) AS lines,
       100.0 * count(*) FILTER (WHERE miss) / count(*) AS missing_pct
FROM b GROUP BY bin_lo ORDER BY bin_lo
"""


def _measure_sql(c: str) -> str:
    return (
        f"CASE WHEN NOT {_raw_missing_sql(c)} AND NOT isnan(TRY_CAST({c} AS DOUBLE)) "
        f"AND NOT isinf(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"
    )


_REDUCED_COLUMNS_SQL = (
    f"country, {_RAW_YEAR_SQL} AS year, CASE WHEN NOT {_raw_missing_sql('iso_code')} THEN iso_code END AS iso_code, "
    + ", ".join(f"{_measure_sql(c)} AS {c}" for c in ("population", "gdp", "co2", "co2_per_capita"))
)

REDUCE_DATASET_SQL = f"""
SELECT * FROM (SELECT {_REDUCED_COLUMNS_SQL} FROM emissions_wide)
WHERE year BETWEEN 1900 AND 2022 AND iso_code IS NOT NULL
"""

REDUCE_DATASET_FROM_1950_SQL = f"""
SELECT * FROM (SELECT {_REDUCED_COLUMNS_SQL} FROM emissions_wide) WHERE year >= 1950
"""

REDUCED_DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS rows, 7 AS columns, min(year) AS min_year, max(year) AS max_year,
       count(DISTINCT country) AS countries
FROM ({REDUCE_DATASET_SQL})
"""


def run_reduction(spark: SparkSession, raw_path: str, out_path: str, lo: int | None = 1900,
                  hi: int | None = 2022, require_code: bool = True) -> tuple[DataFrame, dict]:
    """The reduction job: read the raw file, reduce it, overwrite ``out_path`` as CSV, summarise.

    Returns the reduced rows and the one-row summary as a dict, which is also
    logged.  The raw file is read once: the rows are checkpointed, and the
    CSV, the summary and the result come from there.
    """
    checkpoint_root(spark)
    reduced = reduce_raw(raw_scan(spark, raw_path), lo, hi, require_code).checkpoint(eager=True)
    csv_sink(reduced, out_path)
    summary = explore.dataset_summary(reduced).first().asDict()
    log.info("reduced dataset written to %s: %s", out_path, summary)
    return reduced, summary


def reduce_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the raw file to the seven panel columns, years 1900-2022 and coded rows, and write it."""
    reduced, _ = run_reduction(spark, f"{data_dir.rstrip('/')}/{RAW}.parquet", f"{checkpoint_root(spark)}/reduced")
    return reduced


def reduce_dataset_from_1950(spark: SparkSession, data_dir: str) -> DataFrame:
    """The other reduction recipe: years from 1950 on, aggregates kept, written as CSV."""
    reduced, _ = run_reduction(
        spark, f"{data_dir.rstrip('/')}/{RAW}.parquet", f"{checkpoint_root(spark)}/reduced-1950",
        lo=1950, hi=None, require_code=False,
    )
    return reduced


def reduced_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for the reduced panel: rows, columns, year range and exact distinct countries."""
    return explore.dataset_summary(reduce_raw(_raw(spark, data_dir)))
