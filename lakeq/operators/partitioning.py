"""Partition columns and partition-pruned reads.

Output is partitioned by processing-time parts (see
``lakeq.functions.timeparts``).  Reading one partition back is a filter on
partition columns, which Spark turns into a ``PartitionFilters`` entry so
only the matching folders are listed and scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeq.functions.timeparts import check_partition_columns, processing_time, time_part, with_time_partitions
from lakeq.sources.files import read_back, write_table

__all__ = ["check_partition_columns", "processing_time", "read_partition", "time_part", "with_time_partitions"]


def read_partition(table: DataFrame, year: int, month: int, day: int | None = None,
                   limit: int | None = None) -> DataFrame:
    """Rows of one month (or day) partition of a table partitioned by year, month[, day]."""
    cond = (F.col("year") == year) & (F.col("month") == month)
    if day is not None:
        cond = cond & (F.col("day") == day)
    rows = table.where(cond)
    return rows.limit(limit) if limit is not None else rows


def backfill_month(rows: DataFrame, target: str, fmt: str, keys: list[str], year: int, month: int) -> None:
    """Rebuild one month of a table partitioned by ``keys`` (time parts, year and month among them) from ``rows``.

    Only the month's partitions are replaced, each once its new files are
    complete.  Those that have no rows any more are emptied last.
    """
    in_month = (F.col("year") == year) & (F.col("month") == month)
    of_month = rows.where(in_month)
    write_table(of_month, target, fmt, "overwrite", keys, dynamic_overwrite=True, rebalance=True)
    standing = read_back(rows.sparkSession, target, fmt, rows.schema).where(in_month).select(*keys).distinct()
    # A month has a bounded number of partitions.
    for stale in standing.subtract(of_month.select(*keys)).collect():
        folder = "/".join(f"{key}={value}" for key, value in stale.asDict().items())
        write_table(rows.drop(*keys).limit(0), f"{target}/{folder}", fmt, "overwrite")
