"""Processing-time partition columns.

A run pins one UTC instant and derives its time parts from it, so the output
and the quarantine of one run always land in the same partition.  The instant
may also be a column, which lets one job play several runs at once (each row
carrying the instant of the run that reads it).

Dates and time parts of instants are always those of the UTC clock, whatever
the session's time zone.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeq.config import TIME_PARTS
from lakeq.functions.columns import col_of

log = logging.getLogger(__name__)

_EXTRACTORS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "hour": F.hour,
    "minute": F.minute,
}


def utc_clock(instant: str | Column) -> Column:
    """What a UTC clock shows at an instant, as a TIMESTAMP_NTZ."""
    column = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(column), F.lit("1970-01-01").cast("timestamp_ntz"))


def utc_date(instant: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    column = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86_400).cast("int"))


def processing_time(at: dt.datetime | Column | None = None) -> Column:
    """The run's processing instant as a TIMESTAMP column.

    A naive datetime is read as UTC.  With no value, the query's current
    timestamp is used (one reading per query).
    """
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.lit(at.astimezone(dt.timezone.utc)).cast("timestamp")


def time_part(part: str, at: dt.datetime | Column | None = None) -> Column:
    """Year, month (1-12), day (1-31), hour (0-23) or minute (0-59) of the instant, as INT."""
    # A date is cheaper to work out for every row than a clock.
    clock = utc_clock if part in ("hour", "minute") else utc_date
    return _EXTRACTORS[part](clock(processing_time(at))).cast("int")


def check_partition_columns(df: DataFrame, parts: tuple[str, ...] | list[str]) -> None:
    """Reject repeated names, and names that are neither time parts nor columns."""
    lowered = [p.lower() for p in parts]
    repeated = sorted({p for p in lowered if lowered.count(p) > 1})
    if repeated:
        raise ValueError(f"partition columns named more than once: {repeated}")
    existing = {c.lower() for c in df.columns}
    unknown = [p for p in lowered if p not in TIME_PARTS and p not in existing]
    if unknown:
        raise ValueError(f"partition columns are neither time parts {TIME_PARTS} nor columns: {unknown}")


def with_time_partitions(df: DataFrame, parts: tuple[str, ...] | list[str],
                         at: dt.datetime | Column | None = None) -> DataFrame:
    """Add the requested time parts of the run instant as INT columns.

    An input column named like a requested time part (in any letter case) is
    replaced in place, with a warning.  Parts that are not time parts are left
    alone: they name ordinary data columns to partition by.  Other columns keep
    their positions; new parts are appended in the order requested.
    """
    wanted = [p.lower() for p in parts if p.lower() in TIME_PARTS]
    if not wanted:
        return df
    instant = processing_time(at)
    exprs: list[Column] = []
    replaced: list[str] = []
    placed: set[str] = set()
    for name in df.columns:
        low = name.lower()
        if low in wanted:
            if low in placed:
                replaced.append(name)
                continue
            exprs.append(time_part(low, instant).alias(low))
            placed.add(low)
            replaced.append(name)
        else:
            exprs.append(col_of(name))
    for part in wanted:
        if part not in placed:
            exprs.append(time_part(part, instant).alias(part))
    if replaced:
        log.warning("input columns %s replaced by the run's time partitions", replaced)
    return df.select(*exprs)
