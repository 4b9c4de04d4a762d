"""The quality ETL: profile, clean, stamp and write each raw table.

Per table (``run_table``):

1. Reject a bad partition list before anything is read or written.
2. With quality checks on, group the table by all columns once and persist
   that weighted table; the report, the quarantine and the clean output are
   all derived from it, so the input is scanned and shuffled once.
3. Skip a table with no rows: no report, no write, older output stays.
4. Write the report of the uncleaned input as JSON, then the quarantine
   (surplus copies) and the output, both stamped with the run instant's time
   parts and written in the same format, mode and partitioning.

Flags combine as: checks off -> every row written, no report; checks on and
filtering off -> report, every row written; both on -> report, quarantine,
distinct complete rows written.

``run_tables`` runs that for every table of a database with a prefix (a
few tables at a time), or only on what is new in each if bookmarks are on; a failing table does not stop the others, and the
error raised at the end names the failed ones and carries the summary.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.config import EtlConfig, utc_now
from lakeq.functions.timeparts import check_partition_columns, with_time_partitions
from lakeq.operators.clean import clean_table
from lakeq.operators.quality import REPORT_SCHEMA, iso_instant, profile, weighted_rows
from lakeq.sources import catalog
from lakeq.sources.files import write_table

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("quarantined", T.LongType()),
    T.StructField("dropped", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("report_path", T.StringType()),
    T.StructField("output_path", T.StringType()),
    T.StructField("error", T.StringType()),
])


@dataclasses.dataclass
class TableResult:
    table_name: str
    status: str
    rows_in: int | None = None
    quarantined: int | None = None
    dropped: int | None = None
    rows_out: int | None = None
    report_path: str | None = None
    output_path: str | None = None
    error: str | None = None

    def as_tuple(self) -> tuple:
        return dataclasses.astuple(self)


class EtlFailure(RuntimeError):
    """Raised after all tables ran when some failed; carries the run summary."""

    def __init__(self, failed: list[str], summary: DataFrame):
        super().__init__(f"ETL failed for tables: {', '.join(failed)}")
        self.failed = failed
        self.summary = summary


def write_report(report: DataFrame, target: str, folders: list[str] | tuple[str, ...] = ()) -> str | None:
    """Save a report as JSON at ``target``; a rerun replaces it; a failure only warns.

    ``folders`` names columns that get a folder, and so a file, for each value; several tasks share these.
    """
    try:
        cores = report.sparkSession.sparkContext.defaultParallelism
        files = report.repartition(cores, *folders) if folders else report.coalesce(1)
        files.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy(*folders).json(target)
        return target
    except Exception as exc:
        log.warning("could not write quality report to %s: %s", target, exc)
        return None


def _write_mode(config: EtlConfig) -> str:
    return "append" if config.partition_columns else "overwrite"


def run_table(spark: SparkSession, df: DataFrame, table: str, config: EtlConfig,
              at: dt.datetime | None = None) -> TableResult:
    """Run the ETL on one table; see the module documentation for the steps."""
    at = at or utc_now()
    parts = list(config.partition_columns)
    check_partition_columns(df, parts)
    collisions = [c for c in df.columns if c.lower() in parts]
    if collisions:
        log.warning("table %s: input columns %s will be replaced by run-time partitions", table, collisions)
    out_dir = config.output_dir(table)
    mode = _write_mode(config)

    if not config.enable_quality_checks:
        if config.filter_bad_data:
            log.warning("filter_bad_data is ignored because quality checks are off")
        if df.isEmpty():
            log.info("table %s has no rows; skipped", table)
            return TableResult(table, "skipped", 0, 0, 0, 0)
        counter = Observation(f"rows_{table}")
        stamped = with_time_partitions(df.observe(counter, F.count(F.lit(1)).alias("n")), parts, at)
        write_table(stamped, out_dir, config.output_format, mode, parts)
        n = int(counter.get["n"])
        return TableResult(table, "processed", n, 0, 0, n, None, out_dir)

    weighted = weighted_rows(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics = profile(df, weighted=weighted).collect()[0]
        total = int(metrics["total_records"])
        if total == 0:
            log.info("table %s has no rows; skipped", table)
            return TableResult(table, "skipped", 0, 0, 0, 0)
        report = spark.createDataFrame(
            [(table, iso_instant(at), total, metrics["columns"], metrics["duplicates"],
              metrics["null_records"], metrics["quality_score"])], REPORT_SCHEMA)
        report_path = write_report(report, config.report_dir(table))
        duplicates = int(metrics["duplicates"])
        if not config.filter_bad_data:
            write_table(with_time_partitions(df, parts, at), out_dir, config.output_format, mode, parts)
            return TableResult(table, "processed", total, 0, 0, total, report_path, out_dir)
        cleaned = clean_table(df, weighted=weighted)
        dropped = int(metrics["incomplete_distinct"])
        if duplicates > 0:
            write_table(with_time_partitions(cleaned.surplus, parts, at), config.quarantine_dir(table),
                        config.output_format, mode, parts)
        write_table(with_time_partitions(cleaned.kept, parts, at), out_dir, config.output_format, mode, parts)
        rows_out = total - duplicates - dropped
        log.info("table %s: %d rows in, %d surplus copies quarantined, %d incomplete rows dropped, %d written",
                 table, total, duplicates, dropped, rows_out)
        return TableResult(table, "processed", total, duplicates, dropped, rows_out, report_path, out_dir)
    finally:
        weighted.unpersist()


def summary_frame(spark: SparkSession, results: list[TableResult]) -> DataFrame:
    return spark.createDataFrame([r.as_tuple() for r in results], SUMMARY_SCHEMA)


def run_bookmarked(spark: SparkSession, table: str, config: EtlConfig, at: dt.datetime) -> TableResult:
    """Run the ETL on what landed in a registered table since its bookmark, read as the table is declared."""
    from lakeq.streaming.incremental import IncrementalEtl, IncrementalSource  # it builds on this module

    rows = catalog.read_table(spark, config.input_database, table)
    place = catalog.table_storage(spark, config.input_database, table)
    source = IncrementalSource(place["location"], rows.schema, place["provider"].lower(), recursive=False,
                               options=place.get("storage_properties", {}))
    return IncrementalEtl(spark, table, source, config, config.bookmark_dir(table), at).run(config.bookmark)


def run_tables(spark: SparkSession, config: EtlConfig, at: dt.datetime | None = None,
               raise_on_failure: bool = True, parallelism: int = 4) -> DataFrame:
    """Run the ETL on every permanent table of the input database with the prefix.

    Returns the summary (one row per table).  If any table failed and
    ``raise_on_failure``, raises ``EtlFailure`` after all tables ran.
    """
    from lakeq.streaming.incremental import has_bookmark  # it builds on this module

    at = at or utc_now()
    tables = catalog.list_tables(spark, config.input_database, config.input_table_prefix)

    def one(table: str) -> TableResult:
        try:
            catalog.check_location(spark, config.input_database, table)
            if config.bookmark != "disable" or has_bookmark(spark, config.bookmark_dir(table)):
                return run_bookmarked(spark, table, config, at)
            return run_table(spark, catalog.read_table(spark, config.input_database, table), table, config, at)
        except Exception as exc:
            log.error("table %s failed: %s", table, exc)
            return TableResult(table, "failed", error=str(exc))

    # Tables are independent: their Spark jobs may run side by side, which
    # keeps the cluster busy while a small table's job leaves cores idle.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, tables))
    summary = summary_frame(spark, results)
    failed = [r.table_name for r in results if r.status == "failed"]
    log.info("ETL summary: %d found, %d processed, %d skipped, %d failed", len(results),
             sum(r.status == "processed" for r in results), sum(r.status == "skipped" for r in results),
             len(failed))
    if failed and raise_on_failure:
        raise EtlFailure(failed, summary)
    return summary


def run_job(spark: SparkSession, arguments: dict[str, str], run_id: str | None = None,
            at: dt.datetime | None = None, bookmark: str = "disable") -> DataFrame:
    """Entry point from the eleven string arguments and the bookmark mode; validates them before reading."""
    config = EtlConfig.from_arguments(arguments, run_id=run_id, bookmark=bookmark)
    return run_tables(spark, config, at)
