"""What "missing" means, as column expressions.

In typed tables a value is missing when it is NULL or, for floating-point
columns, NaN.  In the raw wide file every cell is text, and a cell is
missing when it equals one of ``RAW_MISSING_TOKENS`` exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from paneltide.spec import INVALID_CODES, RAW_MISSING_TOKENS


def is_missing(df: DataFrame, name: str) -> Column:
    """True when ``name`` is NULL, or NaN for a double or float column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_flags(df: DataFrame) -> dict[str, Column]:
    """One "is missing" expression per column of ``df``."""
    return {name: is_missing(df, name) for name in df.columns}


def nan_to_null_expr(name: str) -> Column:
    """The column as a double with NaN (and text that is not a number) turned into NULL."""
    c = F.col(name).try_cast("double")
    return F.when(~F.isnan(c), c)


def valid_code(name: str = "iso_code", invalid: tuple[str, ...] = INVALID_CODES) -> Column:
    """A code is valid when it is not NULL and not exactly one of ``invalid``."""
    c = F.col(name)
    return c.isNotNull() & ~c.isin(*invalid)


def raw_is_missing(name: str, tokens: tuple[str, ...] = RAW_MISSING_TOKENS) -> Column:
    """True when a raw text cell is NULL or one of the missing tokens."""
    c = F.col(name)
    return c.isNull() | c.isin(*tokens)


def raw_cell(name: str, tokens: tuple[str, ...] = RAW_MISSING_TOKENS) -> Column:
    """A raw text cell with missing tokens turned into NULL."""
    return F.when(~raw_is_missing(name, tokens), F.col(name))
