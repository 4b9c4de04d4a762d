"""Bookmarked ETL: each run processes only the landed files not yet consumed.

The bookmark is a Structured Streaming checkpoint over a file source: a run
is one ``availableNow`` trigger, which reads every file that arrived since
the last successful run (each file once; files rewritten in place are not
read again) and then stops.  The checkpoint only advances after the batch's
writes returned, so a run killed midway is replayed with exactly the same
files when the job starts again.

Each batch is one cleaning run: the quality report, the quarantine and the
clean output of ``lakeq.plans.etl``, from one persisted weighted table.  A
replayed batch must replace what it wrote before and nothing else, on
whatever day it is replayed.  So its run instant and a unique name are stored
before anything is written, and output and quarantine get a last folder level
``etl_batch=<name>``, which a replay overwrites.  Any number of runs may thus
write to the same time partition.  Readers see the batch name as a column
and may drop it.

The run instant may be one instant per run (the normal case) or a column
computed from each row, which replays a series of earlier runs at once: rows
are then grouped by their run instant, and copies never collapse across runs.

Runs of all modes write the same folder levels, so they may alternate over one
output.  A job that starts to use bookmarks needs a new output folder.

Modes: ``enable`` (the above), ``disable`` (read everything, append; a
rerun writes the same rows again) and ``pause`` (read what arrived since
the bookmark and write it, but store nothing, so the next enabled run reads
it again).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.config import BOOKMARK_MODES, EtlConfig, utc_now
from lakeq.functions.columns import any_null_or_nan, col_of
from lakeq.functions.timeparts import check_partition_columns, processing_time, utc_date, with_time_partitions
from lakeq.operators.clean import clean_table
from lakeq.operators.quality import WEIGHT, quality_report, weighted_rows
from lakeq.plans import etl
from lakeq.sources.files import READ_OPTIONS, write_table

log = logging.getLogger(__name__)

RUN_AT = "_lakeq_run_at"
INPUT_FILE = "_lakeq_input_file"
BATCH = "etl_batch"

CONSUMED_SCHEMA = T.StructType([
    T.StructField("input_file", T.StringType()),
    T.StructField("file_key", T.StringType()),
    T.StructField("run_day", T.DateType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("rows_read", T.LongType()),
])


@dataclasses.dataclass(frozen=True)
class IncrementalSource:
    """Where the landed files are and how to read them."""

    path: str
    schema: T.StructType
    fmt: str = "parquet"
    file_column: str | None = None   # data column naming the landed file, if the data carries one
    recursive: bool = True           # any folders; if False, ``name=value`` folders are partition columns
    options: dict[str, str] | None = None  # reader options instead of the format's own, as a declared table states them

    def reader(self, spark: SparkSession, stream: bool = False):
        start = spark.readStream if stream else spark.read
        options = READ_OPTIONS.get(self.fmt, {}) if self.options is None else self.options
        return (start.format(self.fmt).schema(self.schema).options(**options)
                .option("recursiveFileLookup", str(self.recursive).lower()))


@dataclasses.dataclass(frozen=True)
class StatePaths:
    """The bookmark of one table: streaming checkpoint, batches begun and consumed-files record."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def consumed(self) -> str:
        return f"{self.root}/consumed"

    def batch(self, batch_id: str) -> str:
        return f"{self.root}/batches/{batch_id}"


def has_bookmark(spark: SparkSession, state_root: str) -> bool:
    """Whether a bookmarked run ever began there."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{state_root}/batches")
        return True
    except AnalysisException:
        return False


class IncrementalEtl:
    """The bookmarked ETL of one table."""

    def __init__(self, spark: SparkSession, table: str, source: IncrementalSource, config: EtlConfig,
                 state_root: str,
                 run_instant: dt.datetime | Callable[[DataFrame], Column] | None = None):
        self.spark = spark
        self.table = table
        self.source = source
        self.config = config
        self.state = StatePaths(state_root.rstrip("/"))
        self.run_instant = run_instant

    # ------------------------------------------------------------ one batch

    def begin(self, batch_id: str) -> tuple[dt.datetime, str]:
        """The run instant and unique name of a batch, as stored when it was first begun."""
        path, schema = self.state.batch(batch_id), "run_at string, name string"
        try:
            begun = self.spark.read.schema(schema).json(path).first()
        except AnalysisException:  # the batch is new
            begun = None
        if begun is None:
            at = self.run_instant if isinstance(self.run_instant, dt.datetime) else utc_now()
            begun = (at.isoformat(), f"{batch_id}-{uuid4().hex}")
            self.spark.createDataFrame([begun], schema).coalesce(1).write.mode("overwrite").json(path)
        return dt.datetime.fromisoformat(begun[0]), begun[1]

    def process(self, batch: DataFrame, at: dt.datetime, name: str) -> etl.TableResult:
        """Clean one batch of landed rows and write its report, quarantine and output."""
        config, parts = self.config, list(self.config.partition_columns)
        data = batch.drop(INPUT_FILE)
        check_partition_columns(data, parts)
        instant = self.run_instant(batch) if callable(self.run_instant) else processing_time(at)
        data = data.withColumn(RUN_AT, instant)
        out, report_path = config.output_dir(self.table), None

        def write(rows: DataFrame, target: str, n_rows: int) -> None:
            stamped = with_time_partitions(rows, parts, F.col(RUN_AT)).withColumn(BATCH, F.lit(name))
            self.write(stamped.select(*[col_of(c) for c in stamped.columns if c != RUN_AT]), target, n_rows)

        weighted = weighted_rows(data, by=[RUN_AT]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            total, distinct, dropped = weighted.agg(
                F.coalesce(F.sum(WEIGHT), F.lit(0)), F.count("*"), F.count_if(any_null_or_nan(data))).first()
            if not total:
                log.info("%s has no new rows", self.table)
                return etl.TableResult(self.table, "skipped", 0, 0, 0, 0)
            if config.enable_quality_checks:
                report = quality_report(data, self.table, at=F.col(RUN_AT), by=[RUN_AT], weighted=weighted)
                report_path = etl.write_report(report.withColumn("run_day", utc_date(RUN_AT)).drop(RUN_AT),
                                               f"{config.report_dir(self.table).removesuffix('.json')}_{name}.json", ["run_day"])
            if not (config.enable_quality_checks and config.filter_bad_data):
                write(data, out, total)
                return etl.TableResult(self.table, "processed", total, 0, 0, total, report_path, out)
            cleaned = clean_table(data, weighted=weighted, by=[RUN_AT])
            write(cleaned.kept, out, distinct - dropped)
            if total > distinct:
                write(cleaned.surplus, config.quarantine_dir(self.table), total - distinct)
            return etl.TableResult(self.table, "processed", total, total - distinct, dropped, distinct - dropped, report_path, out)
        finally:
            weighted.unpersist()

    def write(self, rows: DataFrame, target: str, n_rows: int) -> None:
        """Write a batch's rows; a replay replaces the folders of its own batch."""
        write_table(rows, target, self.config.output_format, "overwrite", [*self.config.partition_columns, BATCH],
                    dynamic_overwrite=True, n_rows=n_rows, one_folder=not callable(self.run_instant))

    def _record(self, batch: DataFrame, at: dt.datetime, batch_id: str) -> None:
        key = col_of(self.source.file_column) if self.source.file_column else F.col(INPUT_FILE)
        instant = self.run_instant(batch) if callable(self.run_instant) else processing_time(at)
        record = (batch.select(F.col(INPUT_FILE).alias("input_file"), key.cast("string").alias("file_key"), instant.alias("run_at"))
                  .groupBy("input_file", "file_key")
                  .agg(F.min(utc_date("run_at")).alias("run_day"), F.min("run_at").alias("run_at"), F.count("*").alias("rows_read")))
        record.write.mode("overwrite").parquet(f"{self.state.consumed}/batch={batch_id}")

    # ------------------------------------------------------------ runs

    def run(self, mode: str = "enable") -> etl.TableResult:
        """One run in the given bookmark mode; returns what it did."""
        if mode not in BOOKMARK_MODES:
            raise ValueError(f"unknown bookmark mode {mode!r}; use one of {BOOKMARK_MODES}")
        return {"enable": self._run_enabled, "pause": self._run_paused, "disable": self._run_disabled}[mode]()

    def _run_enabled(self) -> etl.TableResult:
        results = []

        def one(batch: DataFrame, number: int) -> None:
            at, name = self.begin(f"b{number}")
            results.append(self.process(batch, at, name))
            self._record(batch, at, f"b{number}")

        stream = (self.source.reader(self.spark, stream=True).load(self.source.path)
                  .select("*", F.col("_metadata.file_path").alias(INPUT_FILE)))
        query = (stream.writeStream.foreachBatch(one).option("checkpointLocation", self.state.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        done = [r for r in results if r.status == "processed"]  # a replay and new files make two batches
        if not done:
            return etl.TableResult(self.table, "skipped", 0, 0, 0, 0)
        sums = {f: sum(getattr(r, f) for r in done) for f in ("rows_in", "quarantined", "dropped", "rows_out")}
        return dataclasses.replace(done[-1], **sums)

    def _run_paused(self) -> etl.TableResult:
        """Process the files that arrived since the bookmark, and store nothing about it."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.source.path)
                 .select(F.col("_metadata.file_path").alias("input_file")))
        try:
            files = files.join(self.consumed_files(), "input_file", "left_anti")
        except AnalysisException:  # nothing was consumed yet
            pass
        # Spark's own file listing is held by the driver in the same way.
        new = [r["input_file"] for r in files.collect()]
        if not new:
            return etl.TableResult(self.table, "skipped", 0, 0, 0, 0)
        rows = (self.source.reader(self.spark).option("basePath", self.source.path).load(new)
                .select("*", F.col("_metadata.file_path").alias(INPUT_FILE)))
        at = self.run_instant if isinstance(self.run_instant, dt.datetime) else utc_now()
        return self.process(rows, at, f"pause-{uuid4().hex}")

    def _run_disabled(self) -> etl.TableResult:
        """Process all input, in the same layout as the other modes."""
        at = self.run_instant if isinstance(self.run_instant, dt.datetime) else utc_now()
        return self.process(self.source.reader(self.spark).load(self.source.path), at, f"all-{uuid4().hex}")

    # ------------------------------------------------------------ state

    def consumed_files(self) -> DataFrame:
        """The bookmark's record: one row per consumed input file and run."""
        schema = T.StructType(CONSUMED_SCHEMA.fields + [T.StructField("batch", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.state.consumed)
