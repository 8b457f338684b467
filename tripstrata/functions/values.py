"""Tests and clean-ups for dirty values: nulls, NaN, infinities and loosely spelled codes."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnull,
    lit,
    nullif,
    rint,
    trim,
    try_divide,
    upper,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

MAX_BIGINT = 2**63 - 1


def quoted(name: str) -> str:
    """A column name as SQL spells it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def is_missing(field: StructField) -> Column:
    """True for null and NaN. Blank text, zero and infinity are present."""
    column = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return expr(f"{column} IS NULL OR isnan({column})")
    return isnull(column)


def finite_or_null(name: str) -> Column:
    """The number, or null in place of NaN and the infinities."""
    column = quoted(name)
    return expr(f"if(abs(double({column})) <= {sys.float_info.max}, {column}, NULL)")


def total(name: str) -> Column:
    """Aggregate: the sum of the finite values to two decimals, 0 if there are none."""
    return F.round(coalesce(F.sum(finite_or_null(name)), lit(0.0)), 2)


def saturate_on_overflow(attempt: Column) -> Column:
    """The result of a `try_` function on non-null input, or the largest bigint on overflow.

    An audit must report a corrupt value, not fail on it.
    """
    return coalesce(attempt, lit(MAX_BIGINT))


def normalize_code(name: str) -> Column:
    """The code in upper case without surrounding spaces; null if nothing is left."""
    return nullif(upper(trim(name)), lit(""))


def is_flag_set(flag: str) -> Column:
    """True for a Y in either case, padded or not; false for anything else, null included."""
    return coalesce(trim(flag).isin("Y", "y"), lit(False))


def percentage(part: str, whole: str) -> Column:
    """`part` in percent of `whole`, to two decimals with ties to even; null if `whole` is 0."""
    return rint(try_divide(part, whole) * 100 * 100) / 100
