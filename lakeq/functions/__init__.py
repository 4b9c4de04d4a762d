"""Column-level helpers: quoting, completeness tests and time parts."""

from lakeq.functions.columns import (
    any_null,
    any_null_or_nan,
    blank,
    col_of,
    floating_columns,
    string_columns,
)
from lakeq.functions.timeparts import processing_time, time_part, with_time_partitions

__all__ = [
    "any_null",
    "any_null_or_nan",
    "blank",
    "col_of",
    "floating_columns",
    "processing_time",
    "string_columns",
    "time_part",
    "with_time_partitions",
]
