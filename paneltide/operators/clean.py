"""Projections and filters that clean a panel before it is profiled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.functions.missing import is_missing, nan_to_null_expr, valid_code
from paneltide.spec import DEFAULT_SPEC, MEASURES, PANEL_COLUMNS, PanelSpec


def select_columns(df: DataFrame, cols: tuple[str, ...] = PANEL_COLUMNS) -> DataFrame:
    """Keep the panel columns, in order."""
    return df.select(*cols)


def period_range(df: DataFrame, lo: int | None = 1900, hi: int | None = 2022, col: str = "year") -> DataFrame:
    """Inclusive period range; either bound may be open (``None``)."""
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.where(cond)


def drop_missing_key(df: DataFrame, key: str = "iso_code") -> DataFrame:
    """Drop rows whose key is NULL, which removes aggregates such as regions."""
    return df.where(F.col(key).isNotNull())


def require_fields(df: DataFrame, cols: tuple[str, ...] = ("year", "country")) -> DataFrame:
    """Drop rows lacking any of the required fields."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def nan_to_null(df: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Cast the measures to double and turn NaN into NULL, so averages skip them."""
    return df.withColumns({m: nan_to_null_expr(m) for m in measures})


def valid_entities(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Drop rows whose code is NULL or exactly one of the invalid texts (case-sensitive)."""
    return df.where(valid_code(spec.code, spec.invalid_codes))


def complete_cases(df: DataFrame, subset: tuple[str, ...] | None = None) -> DataFrame:
    """Drop rows with a missing value (NULL, or NaN in a double column) in any listed column."""
    cols = subset or tuple(df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(df, c)
    return df.where(cond)


def clean_panel(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with a name, a period and a valid code, with NaN measures turned into NULL.

    Repeated rows stay and no period range is applied.
    """
    out = require_fields(panel, (spec.name, spec.period))
    out = valid_entities(out, spec)
    return nan_to_null(out, spec.measures)
