"""The raw wide file: every cell is text, and missing cells are tokens.

The raw file is a CSV with a header.  It is read with every column typed as
a string (no inference scan), so the missing tokens and the numbers are
interpreted by the operators, the same way for a CSV file or for a Parquet
copy of it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.functions.missing import raw_cell
from paneltide.operators.clean import drop_missing_key, period_range, select_columns
from paneltide.spec import RAW_MISSING_TOKENS


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a CSV with a header, every column as text.

    Quoted fields may hold commas and quotes (doubled).  Line breaks inside
    quoted fields need ``multiline=True``, which makes each file a single,
    unsplittable task, so it is off by default.  Empty cells read as NULL,
    which the operators treat like every other missing token.  A missing
    file raises ``FileNotFoundError``.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )
    if columns:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    try:
        df = reader.csv(path)
        df.schema  # resolves the path now, so a missing file is reported here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(f"raw file not found: {path}") from err
        raise
    return df


def raw_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw wide table from a CSV file or from a Parquet copy whose columns are text."""
    if path.endswith(".parquet"):
        try:
            return spark.read.parquet(path)
        except AnalysisException as err:
            raise FileNotFoundError(f"raw file not found: {path}") from err
    return csv_scan(spark, path)


def raw_year(name: str = "year", tokens: tuple[str, ...] = RAW_MISSING_TOKENS) -> Column:
    """The integer value of a year cell; NULL when missing, not a number or not whole."""
    v = raw_cell(name, tokens).try_cast("double")
    return F.when((v == F.floor(v)) & (F.abs(v) < 2**31), v.cast("int"))


def raw_number(name: str, tokens: tuple[str, ...] = RAW_MISSING_TOKENS) -> Column:
    """A measure cell as a double; NULL when missing, not a number or not finite."""
    v = raw_cell(name, tokens).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def typed_panel(raw: DataFrame, tokens: tuple[str, ...] = RAW_MISSING_TOKENS) -> DataFrame:
    """Project the raw wide rows to the seven typed panel columns.

    ``country`` and ``iso_code`` keep their text exactly; missing tokens
    become NULL.  ``year`` becomes an int, the four measures doubles.
    """
    return raw.select(
        F.col("country"),
        raw_year("year", tokens).alias("year"),
        raw_cell("iso_code", tokens).alias("iso_code"),
        raw_number("population", tokens).alias("population"),
        raw_number("gdp", tokens).alias("gdp"),
        raw_number("co2", tokens).alias("co2"),
        raw_number("co2_per_capita", tokens).alias("co2_per_capita"),
    )


def reduce_raw(
    raw: DataFrame,
    lo: int | None = 1900,
    hi: int | None = 2022,
    require_code: bool = True,
    tokens: tuple[str, ...] = RAW_MISSING_TOKENS,
) -> DataFrame:
    """The reduced panel: seven columns, years in ``[lo, hi]``, optionally coded rows only.

    Lines with a missing year are dropped.  Repeated lines stay.  Both
    filters reach the scan as plain predicates on the text columns.
    """
    panel = period_range(typed_panel(raw, tokens), lo, hi)
    return select_columns(drop_missing_key(panel) if require_code else panel)


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a CSV folder: a header, missing values as empty cells."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def panel_csv_scan(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a reduced panel CSV written by ``csv_sink`` back with its seven types."""
    schema = (
        "country string, year int, iso_code string, population double, gdp double, "
        "co2 double, co2_per_capita double"
    )
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .schema(schema)
        .csv(path)
    )
