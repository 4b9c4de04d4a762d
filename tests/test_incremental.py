"""Bookmark modes of the incremental ETL."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeq.config import EtlConfig
from lakeq.plans import etl
from lakeq.session import fresh_database
from lakeq.sources import catalog
from lakeq.streaming.incremental import IncrementalEtl, IncrementalSource

AT = dt.datetime(2024, 1, 25, 23, 0, tzinfo=dt.timezone.utc)
SCHEMA = "a bigint"


def _job(spark, workdir, at=AT, kind=IncrementalEtl):
    source = IncrementalSource(f"{workdir}/landing", spark.createDataFrame([], SCHEMA).schema)
    return kind(spark, "t", source, EtlConfig(output_root=f"{workdir}/lake"), f"{workdir}/state", run_instant=at)


def _land(spark, workdir, values):
    spark.createDataFrame([(v,) for v in values], SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")


def _written(spark, job, quarantine=False):
    """Value, day of the run and count of what stands in the output."""
    config = job.config
    rows = spark.read.parquet(config.quarantine_dir("t") if quarantine else config.output_dir("t"))
    return sorted((r.a, r.day) for r in rows.collect())


def test_two_runs_on_one_day_read_each_file_once(spark, workdir):
    _land(spark, workdir, [1, 2])
    job = _job(spark, workdir)
    assert job.run("enable").rows_out == 2
    _land(spark, workdir, [3])
    assert _job(spark, workdir, AT + dt.timedelta(minutes=5)).run("enable").rows_in == 1
    assert _job(spark, workdir).run("enable").status == "skipped"
    assert _written(spark, job) == [(1, 25), (2, 25), (3, 25)]
    assert job.consumed_files().groupBy().sum("rows_read").first()[0] == 3


def test_pause_stores_nothing_and_an_enabled_run_on_the_same_day_reads_again(spark, workdir):
    _land(spark, workdir, [1, 2])
    job = _job(spark, workdir)
    assert job.run("pause").rows_in == 2
    job.run("enable")
    _land(spark, workdir, [3])
    assert job.run("pause").rows_in == 1
    assert job.run("enable").rows_in == 1
    assert job.run("pause").status == "skipped"
    assert _written(spark, job) == [(1, 25), (1, 25), (2, 25), (2, 25), (3, 25), (3, 25)]


def test_disable_reads_everything(spark, workdir):
    _land(spark, workdir, [1, 2])
    job = _job(spark, workdir)
    job.run("disable")
    job.run("disable")
    assert len(_written(spark, job)) == 4


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_run_stopped_while_writing_and_restarted_on_the_next_day_writes_each_row_once(spark, workdir, stop_at):
    class Stopped(IncrementalEtl):
        writes = 0

        def write(self, rows, target, n_rows):
            self.writes += 1
            if self.writes == stop_at:
                super().write(rows.where("a < 3"), target, n_rows)
                raise InterruptedError("stopped while writing")
            super().write(rows, target, n_rows)

    _land(spark, workdir, [9])
    _job(spark, workdir).run("enable")
    _land(spark, workdir, [1, 2, 2, 3, 4, 4])
    with pytest.raises(StreamingQueryException):
        _job(spark, workdir, kind=Stopped).run("enable")
    job = _job(spark, workdir, AT + dt.timedelta(days=1))
    job.run("enable")
    assert _written(spark, job) == [(1, 25), (2, 25), (3, 25), (4, 25), (9, 25)]
    assert _written(spark, job, quarantine=True) == [(2, 25), (4, 25)]


def test_bookmarks_of_all_tables_of_a_job(spark, workdir):
    db = fresh_database(spark, "bookmarks")
    for table, values in (("raw_a", [1, 1, None]), ("raw_b", [5])):
        spark.createDataFrame([(v,) for v in values], SCHEMA).write.parquet(f"{workdir}/{table}")
        catalog.register_table(spark, db, table, f"{workdir}/{table}", "parquet")
    config = EtlConfig(input_database=db, output_root=f"{workdir}/lake", bookmark="enable")
    runs = [[tuple(r) for r in etl.run_tables(spark, config, AT).select("status", "rows_in", "quarantined", "dropped", "rows_out").collect()]
            for _ in range(2)]
    assert runs == [[("processed", 3, 1, 1, 1), ("processed", 1, 0, 0, 1)], [("skipped", 0, 0, 0, 0)] * 2]


@pytest.mark.parametrize("fmt,options", [("csv", {"sep": ";", "header": "false"}), ("csv", {"sep": "|", "header": "true"}),
                                         ("json", {"allowUnquotedFieldNames": "true"})])
def test_every_mode_reads_a_table_as_it_is_declared(spark, workdir, fmt, options):
    db = fresh_database(spark, "declared")
    lines = {"csv": [f"{i}{options.get('sep')}x y" for i in range(3)], "json": [f'{{a: {i}, b: "x y"}}' for i in range(3)]}[fmt]
    head = [f"a{options['sep']}b"] if options.get("header") == "true" else []
    spark.createDataFrame([("\n".join(head + lines),)], "value string").coalesce(1).write.text(f"{workdir}/landed")
    catalog.register_table(spark, db, "raw_t", f"{workdir}/landed", fmt, schema="a int, b string", options=options)
    for run, mode in enumerate(("pause", "enable", "disable"), 1):
        config = EtlConfig(input_database=db, output_root=f"{workdir}/lake", bookmark=mode)
        summary = etl.run_tables(spark, config, AT).first()
        assert (summary.status, summary.rows_in, summary.rows_out) == ("processed", 3, 3)
        written = spark.read.parquet(config.output_dir("raw_t"))
        assert sorted((r.a, r.b) for r in written.collect()) == sorted([(0, "x y"), (1, "x y"), (2, "x y")] * run)


def test_rows_of_one_run_instant_are_computed_once_when_written(spark, workdir):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(value):
        computed.add(1)
        return value

    parts = {"year": F.lit(2024), "month": F.lit(1), "day": F.lit(25), "etl_batch": F.lit("b0")}
    rows = spark.range(50).select(counted("id").alias("a")).withColumns(parts)
    job = _job(spark, workdir)
    job.write(rows, job.config.output_dir("t"), 50)
    assert computed.value == 50
    assert _written(spark, job) == [(v, 25) for v in range(50)]
