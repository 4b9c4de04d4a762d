"""What the incremental runs leave behind, read back as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.operators.quality import REPORT_SCHEMA


def consumed_by_file(consumed: DataFrame) -> DataFrame:
    """Per landed file (its key): the day of the run that consumed it and the rows it held."""
    return (consumed.groupBy(F.col("file_key").alias("source_file"))
            .agg(F.min("run_day").alias("run_day"), F.sum("rows_read").cast("long").alias("rows_read")))


def read_reports(spark: SparkSession, report_root: str) -> DataFrame:
    """Every quality report written under ``report_root``."""
    return (spark.read.schema(REPORT_SCHEMA).option("recursiveFileLookup", "true")
            .json(report_root))


def daily_quality(reports: DataFrame) -> DataFrame:
    """One row per run day: the run's table metrics and score."""
    empty = F.aggregate("columns", F.lit(0).cast("long"), lambda acc, c: acc + c["empty_string_count"])
    return reports.select(
        F.to_date(F.to_timestamp("timestamp")).alias("run_day"),
        "total_records", "duplicates", "null_records",
        empty.alias("empty_strings"),
        "quality_score")
