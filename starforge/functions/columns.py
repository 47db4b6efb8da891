"""Parsing text into numbers, and telling missing values apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: str | Column, type_name: str) -> Column:
    """Cast that gives NULL instead of failing when a value does not convert."""
    return _col(c).try_cast(type_name)


def parse_int(c: str | Column) -> Column:
    """Text trimmed of spaces and read as a 32-bit integer; NULL if it is not one."""
    return try_cast(F.trim(_col(c)), "int")


def parse_long(c: str | Column) -> Column:
    """Text trimmed of spaces and read as a 64-bit integer; NULL if it is not one."""
    return try_cast(F.trim(_col(c)), "bigint")


def parse_float(c: str | Column) -> Column:
    """Text read as a 32-bit float; NULL if it is not a number."""
    return try_cast(F.trim(_col(c)), "float")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def round_whole(c: str | Column) -> Column:
    """Round half away from zero to a whole ``decimal(18,0)``; NaN gives NULL."""
    return try_cast(F.round(_col(c), 0), "decimal(18,0)")


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a float or double column.

    The NaN test is applied only where the type allows it, so text and date
    columns never raise under ANSI mode.
    """
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()
