"""Null, NaN and blank tests that work for any column name and type.

Names are always back-quoted, so dotted names such as ``contact.email`` are
single columns rather than struct paths.  NaN is only possible in FLOAT and
DOUBLE columns and is tested there alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(name: str) -> Column:
    """The column called ``name``, taken literally (dots and spaces included)."""
    return F.col("`" + name.replace("`", "``") + "`")


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def any_null(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any of the columns is NULL; NaN does not count."""
    names = df.columns if columns is None else columns
    return _any([col_of(c).isNull() for c in names])


def any_null_or_nan(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any column is NULL or any floating column is NaN."""
    names = df.columns if columns is None else columns
    floats = set(floating_columns(df))
    tests = [col_of(c).isNull() for c in names]
    tests += [F.isnan(col_of(c)) for c in names if c in floats]
    return _any(tests)


def blank(column: Column) -> Column:
    """NULL or exactly '' (no trimming): the profile's empty-string test."""
    return column.isNull() | (column == F.lit(""))
