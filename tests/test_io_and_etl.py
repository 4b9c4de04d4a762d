"""Format round trips, the ETL's flag combinations and the catalog."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeq.config import OUTPUT_FORMATS, EtlConfig
from lakeq.operators.partitioning import read_partition
from lakeq.plans import etl
from lakeq.plans.etl_jobs import run_and_read_back
from lakeq.session import fresh_database
from lakeq.sources import catalog, crawler
from lakeq.sources.files import read_back, read_merged, write_table
from tests.helpers import multiset, spark_rows

AT = dt.datetime(2024, 1, 25, 13, 45, 30, tzinfo=dt.timezone.utc)
FINE = dt.datetime(2024, 1, 2, 3, 4, 5, 778549, tzinfo=dt.timezone.utc)

# Awkward text values, made up for the test.
AWKWARD = [
    (1, "", FINE), (2, None, FINE), (3, "  padded  ", None), (4, "line\nbreak", FINE),
    (5, 'say "hi"', FINE), (6, "a,b", FINE), (7, "back\\slash", FINE), (8, "é ü 漢", FINE),
]


@pytest.mark.parametrize("fmt", OUTPUT_FORMATS)
def test_awkward_text_round_trip(spark, workdir, fmt):
    df = spark.createDataFrame(AWKWARD, "i int, v string, ts timestamp")
    write_table(df, f"{workdir}/{fmt}", fmt, "overwrite")
    back = read_back(spark, f"{workdir}/{fmt}", fmt, schema=df.schema)
    assert multiset(spark_rows(back)) == multiset(spark_rows(df))


def test_nan_survives_json_and_csv(spark, workdir):
    df = spark.createDataFrame([(1, float("nan")), (2, -1.5), (3, None)], "i int, x double")
    for fmt in ("json", "csv"):
        write_table(df, f"{workdir}/{fmt}", fmt, "overwrite")
        assert multiset(spark_rows(read_back(spark, f"{workdir}/{fmt}", fmt, schema=df.schema))) == \
            multiset(spark_rows(df))


def test_many_rows_are_computed_once_to_be_written_to_their_folders(spark, workdir):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def folder(i):
        computed.add(1)
        return i % 3

    df = spark.range(60).withColumn("folder", folder("id"))
    write_table(df, f"{workdir}/out", "parquet", "append", ["folder"], n_rows=2_000_000)
    assert computed.value == 60
    back = read_back(spark, f"{workdir}/out", "parquet")
    assert multiset(spark_rows(back)) == multiset((i, i % 3) for i in range(60))


@pytest.fixture()
def sales(spark):
    rows = [(1, "a", 10)] * 3 + [(2, None, 20)] * 2 + [(3, "", 30), (4, " ", 30), (5, "", None)]
    return spark.createDataFrame(rows, "customer_id int, product_name string, sales int")


def test_etl_writes_report_quarantine_and_partitioned_output(spark, workdir, sales):
    config = EtlConfig(output_root=workdir, run_id="jr_abc")
    result = etl.run_table(spark, sales, "raw_sales", config, AT)
    assert (result.status, result.rows_in, result.quarantined, result.dropped, result.rows_out) == \
        ("processed", 8, 3, 2, 3)
    out = spark.read.parquet(config.output_dir("raw_sales"))
    assert out.count() == 3
    assert {tuple(r) for r in out.select("year", "month", "day").distinct().collect()} == {(2024, 1, 25)}
    assert spark.read.parquet(config.quarantine_dir("raw_sales")).count() == 3
    report = spark.read.json(config.report_dir("raw_sales")).collect()[0]
    assert report.total_records == 8 and report.duplicates == 3


def test_etl_flag_combinations(spark, workdir, sales):
    off = EtlConfig(output_root=f"{workdir}/off", enable_quality_checks=False)
    assert run_and_read_back(spark, sales, "t", off, AT).count() == 8
    keep = EtlConfig(output_root=f"{workdir}/keep", filter_bad_data=False)
    assert run_and_read_back(spark, sales, "t", keep, AT).count() == 8
    spark_path = keep.quarantine_dir("t")
    with pytest.raises(Exception):
        spark.read.parquet(spark_path).count()


def test_unpartitioned_runs_overwrite(spark, workdir, sales):
    config = EtlConfig(output_root=workdir, enable_partitioning=False)
    etl.run_table(spark, sales, "t", config, AT)
    etl.run_table(spark, sales, "t", config, AT)
    assert spark.read.parquet(config.output_dir("t")).count() == 3


def test_partitioned_reruns_append(spark, workdir, sales):
    config = EtlConfig(output_root=workdir)
    etl.run_table(spark, sales, "t", config, AT)
    etl.run_table(spark, sales, "t", config, AT)
    assert spark.read.parquet(config.output_dir("t")).count() == 6


def test_bad_partition_key_rejected_before_writing(spark, workdir, sales):
    config = EtlConfig(output_root=workdir, partition_columns=("year", "week"))
    with pytest.raises(ValueError):
        etl.run_table(spark, sales, "t", config, AT)


def test_mixed_database_summary_and_failure(spark, workdir, sales):
    db = fresh_database(spark, "mixed_test")
    write_table(sales, f"{workdir}/good", "parquet", "overwrite")
    catalog.register_table(spark, db, "raw_good", f"{workdir}/good", "parquet")
    write_table(sales.limit(0), f"{workdir}/empty", "parquet", "overwrite")
    catalog.register_table(spark, db, "raw_empty", f"{workdir}/empty", "parquet", schema=sales.schema)
    write_table(sales, f"{workdir}/bad", "parquet", "overwrite")
    catalog.register_table(spark, db, "raw_bad", f"{workdir}/bad", "csv", schema="x int",
                           options={"mode": "FAILFAST", "header": "false"})
    catalog.register_table(spark, db, "other", f"{workdir}/good", "parquet")
    config = EtlConfig(input_database=db, output_root=f"{workdir}/out")
    with pytest.raises(etl.EtlFailure) as failure:
        etl.run_tables(spark, config, AT)
    summary = {r.table_name: r for r in failure.value.summary.collect()}
    assert set(summary) == {"raw_good", "raw_empty", "raw_bad"}
    assert summary["raw_good"].status == "processed" and summary["raw_good"].rows_out == 3
    assert summary["raw_empty"].status == "skipped" and summary["raw_empty"].rows_in == 0
    assert summary["raw_bad"].status == "failed" and summary["raw_bad"].error
    assert "raw_bad" in str(failure.value)


def test_prefix_scan_skips_temporary_views(spark, workdir, sales):
    db = fresh_database(spark, "prefix_test")
    write_table(sales, f"{workdir}/s", "parquet", "overwrite")
    catalog.register_table(spark, db, "raw_s", f"{workdir}/s", "parquet")
    catalog.register_table(spark, db, "other_raw_s", f"{workdir}/s", "parquet")
    sales.createOrReplaceTempView("raw_view_for_test")
    assert catalog.list_tables(spark, db, "raw_") == ["raw_s"]
    assert catalog.list_tables(spark, db, "nothing_") == []


def test_partitioned_table_needs_recovery_and_prunes(spark, workdir):
    df = spark.createDataFrame([(1, 2024, 1, 25), (2, 2024, 1, 26), (3, 2024, 2, 1)],
                               "v int, year int, month int, day int")
    df.write.partitionBy("year", "month", "day").parquet(f"{workdir}/p")
    db = fresh_database(spark, "part_test")
    table = catalog.register_table(spark, db, "p", f"{workdir}/p", "parquet",
                                   schema="v int, year int, month int, day int",
                                   partition_keys=["year", "month", "day"])
    assert table.count() == 3
    day = read_partition(table, 2024, 1, 25)
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day#" in plan.split("PartitionFilters")[1]
    assert [r.v for r in day.collect()] == [1]
    assert read_partition(table, 2024, 1, limit=1).count() == 1


def test_crawl_and_recrawl_adds_column(spark, workdir):
    old = spark.createDataFrame([(1, "a")], "id long, name string")
    old.write.parquet(f"{workdir}/raw/customers")
    spark.createDataFrame([(5,)], "n int").write.json(f"{workdir}/raw/Store Visits")
    result = crawler.crawl(spark, f"{workdir}/raw", prefix="raw_")
    assert sorted(result.registered) == ["raw_customers", "raw_store_visits"]
    new = spark.createDataFrame([(2, "b", "active")], "id long, name string, status string")
    new.write.mode("append").parquet(f"{workdir}/raw/customers")
    changes = crawler.recrawl(spark, f"{workdir}/raw", result.database, prefix="raw_").collect()
    assert [(c.table_name, c.column_name, c.change) for c in changes] == [("raw_customers", "status", "added")]
    rows = sorted(spark_rows(catalog.read_table(spark, result.database, "raw_customers")))
    assert rows == [(1, "a", None), (2, "b", "active")]


def test_merged_read_pads_missing_columns(spark, workdir):
    spark.createDataFrame([(1,)], "a long").write.parquet(f"{workdir}/m")
    spark.createDataFrame([(2, "x")], "a long, b string").write.mode("append").parquet(f"{workdir}/m")
    assert sorted(spark_rows(read_merged(spark, f"{workdir}/m"))) == [(1, None), (2, "x")]


def test_format_round_trips_on_raw_tables(spark, sf0001):
    from lakeq.plans.etl_jobs import format_round_trips
    rows = format_round_trips(spark, sf0001).collect()
    assert len(rows) == 32
    assert all(r.matches for r in rows)
