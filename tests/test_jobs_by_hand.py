"""Jobs and operators on small tables whose results are written out by hand."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeq.config import EtlConfig
from lakeq.functions.timeparts import time_part, utc_date
from lakeq.operators import analytics, clean, landing, quality, versions
from lakeq.operators.partitioning import backfill_month
from lakeq.plans import etl, etl_jobs, reports
from lakeq.session import fresh_database
from lakeq.sources import catalog, crawler, results
from lakeq.sources.files import read_back, write_table
from tests.helpers import multiset, spark_rows

AT = dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc)


def rows(df):
    return {tuple(r) for r in df.collect()}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


# ---------------------------------------------------------------- profiles

def test_problem_columns_take_one_pass_without_wide_shuffle(spark):
    df = spark.createDataFrame([(1, "", "x"), (2, None, "y"), (None, "a", "z")], "a int, b string, c string")
    found = quality.problem_columns(df)
    assert rows(found) == {("a", 1, 0), ("b", 1, 2)}
    assert "hashpartitioning" not in plan(found) and "Expand" not in plan(found)


def test_column_profile_does_not_group_whole_rows(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (None, "")], "a int, b string")
    found = quality.column_profile(df)
    assert rows(found.select("position", "column_name", "null_count", "distinct_count", "empty_string_count")) == {
        (1, "a", 1, 2, 0), (2, "b", 0, 2, 1)}
    assert quality.WEIGHT not in plan(found) or "hashpartitioning(a" not in plan(found)


def test_approximate_distinct_counts_the_empty_string(spark):
    df = spark.createDataFrame([("", "x"), ("a", None), ("a", "x")], "b string, c string")
    assert rows(quality.approx_column_profile(df).select("column_name", "approx_distinct")) == {("b", 2), ("c", 1)}


def test_dates_are_utc_in_any_session(spark):
    customers = spark.sql("SELECT 1L AS customer_id, TIMESTAMP '2024-03-31 23:30:00Z' AS created_at, TIMESTAMP '2024-04-01 00:00:00Z' AS ingested_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows(analytics.monthly_customer_counts(customers)) == {(dt.date(2024, 3, 1), 1)}
            parts = customers.select(time_part("day", AT), time_part("hour", F.col("created_at")), utc_date("created_at"))
            assert rows(parts) == {(31, 23, dt.date(2024, 3, 31))}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_dates_at_the_edges_of_days(spark):
    edges = spark.sql("SELECT explode(array(TIMESTAMP '1969-12-31 23:59:59.999999Z', TIMESTAMP '1970-01-01 00:00:00Z', "
                      "TIMESTAMP '1900-02-28 23:59:59.999999Z', TIMESTAMP '2024-02-29 23:59:59.999999Z', NULL)) AS at")
    assert rows(edges.select(utc_date("at"), time_part("day", F.col("at")))) == {
        (dt.date(1969, 12, 31), 31), (dt.date(1970, 1, 1), 1), (dt.date(1900, 2, 28), 28), (dt.date(2024, 2, 29), 29), (None, None)}


# ---------------------------------------------------------------- rows and versions

def test_replicate_spreads_the_copies_of_one_row(spark):
    df = spark.createDataFrame([("hot", 25), ("once", 1), ("none", 0)], "name string, n int")
    out = clean.replicate(df, "n", chunk=4)
    assert multiset(spark_rows(out)) == multiset([("hot",)] * 25 + [("once",)])
    assert out.select(F.spark_partition_id()).distinct().count() > 1


def test_merging_a_wave_again_changes_nothing(spark):
    schema = "id int, landed int, value string"
    first = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (2, 1, "c")], schema)
    second = spark.createDataFrame([(1, 3, "new"), (2, 0, "old"), (3, 1, None)], schema)
    expected = {(1, 3, "new"), (2, 1, "c"), (3, 1, None)}
    merged = versions.merge_latest(first, second, ["id"], ["landed"])
    assert rows(merged) == expected
    assert rows(versions.merge_latest(merged, first, ["id"], ["landed"])) == expected


# ---------------------------------------------------------------- landing log and crawler

def test_landed_objects_group_into_tables(spark):
    log = [("Store Visits/a.CSV", "put", 5), ("Store Visits/b.txt", "put", 6), ("store-visits/c.csv", "put", 1), ("mixed/a.csv", "put", 2),
           ("mixed/b.json", "put", 3), ("gone/a.csv", "put", 4), ("gone/a.csv", "delete", None), ("prices.orc", "put", 7),
           ("sales/_SUCCESS", "put", 0), ("sales/x.tmp", "put", 9)]
    events = spark.createDataFrame([(i, f"raw/{p}", kind, size, i) for i, (p, kind, size) in enumerate(log)],
                                   "event_id long, file_path string, event_type string, size_bytes long, landed_at long")
    plan_rows = landing.plan_tables(landing.objects_under(landing.current_objects(events), "raw"))
    assert rows(plan_rows) == {
        ("Store Visits", "raw_store_visits", "csv", 2, 11, "name_collision"), ("store-visits", "raw_store_visits", "csv", 1, 1, "name_collision"),
        ("mixed", "raw_mixed", None, 2, 5, "mixed_formats"), ("prices", "raw_prices", "orc", 1, 7, "ok")}


def test_loose_files_survive_a_second_crawl_and_are_inferred(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("name,price\nlamp,3\n")
    (tmp_path / "visits").mkdir()
    (tmp_path / "visits" / "a.json").write_text('{"store": 1, "visitors": 12}\n')
    (tmp_path / "visits" / "b.csv").write_text("store,visitors\n2,12.5\n")
    root = f"file://{tmp_path}"
    db = crawler.crawl(spark, root).database
    assert rows(catalog.read_table(spark, db, "raw_prices")) == {("lamp", 3)}
    assert crawler.recrawl(spark, root, db).collect() == []
    inferred = crawler.infer_table_schemas(spark, root).select("table_name", "column_name", "data_type")
    assert rows(inferred) == {("raw_prices", "name", "string"), ("raw_prices", "price", "int"),
                              ("raw_visits", "store", "bigint"), ("raw_visits", "visitors", "double")}


def test_decimals_widen_to_hold_whole_numbers(spark):
    types = {f.name: f.dataType for f in spark.sql("SELECT 1.25BD AS d, 1L AS l, 1 AS i").schema.fields}
    assert crawler.widen_type(types["d"], types["l"]).simpleString() == "decimal(22,2)"
    assert crawler.widen_type(types["i"], types["d"]).simpleString() == "decimal(12,2)"


def test_a_backfill_empties_days_without_rows(spark, workdir):
    keys, schema = ["year", "month", "day"], "n int, year int, month int, day int"
    first = spark.createDataFrame([(1, 2024, 1, 5), (2, 2024, 1, 6), (3, 2024, 2, 5)], schema)
    write_table(first, f"{workdir}/t", "parquet", "append", keys)
    for _ in range(2):
        backfill_month(spark.createDataFrame([(4, 2024, 1, 5), (5, 2024, 1, 7), (6, 2024, 2, 5)], schema), f"{workdir}/t", "parquet", keys, 2024, 1)
        assert rows(read_back(spark, f"{workdir}/t", "parquet", schema)) == {(4, 2024, 1, 5), (5, 2024, 1, 7), (3, 2024, 2, 5)}


def test_a_preview_shows_rows_of_the_table(spark, sf0001):
    shown = Counter(spark_rows(reports.preview_customers(spark, sf0001)))
    assert shown.total() == 10 and shown <= Counter(spark_rows(spark.read.parquet(f"{sf0001}/raw_customers.parquet")))


# ---------------------------------------------------------------- saved results and jobs

def test_results_are_found_wherever_they_were_saved(spark, workdir):
    for location, enforced, by in ((None, False, "workgroup"), (f"{workdir}/mine", False, "client"), (f"{workdir}/mine", True, "workgroup")):
        query_id = results.run_query(spark, "SELECT 7 AS n", f"{workdir}/results", "team", location=location, enforced=enforced)
        assert rows(results.query_result(spark, f"{workdir}/results", query_id)) == {(7,)}
        assert results.saved_at(spark, f"{workdir}/results", query_id)[1] == by


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json", "orc"])
def test_job_over_a_database_with_a_missing_folder(spark, workdir, fmt):
    db = fresh_database(spark, "jobs")
    good = spark.createDataFrame([(1, "a"), (1, "a"), (2, "line\nend"), (3, None)], "n int, name string")
    good.write.parquet(f"{workdir}/good")
    catalog.register_table(spark, db, "raw_good", f"{workdir}/good", "parquet")
    catalog.register_table(spark, db, "raw_lost", f"{workdir}/never", "parquet", schema="n int")
    arguments = {"input_database": db, "input_table_prefix": "raw_", "output_bucket": workdir, "output_path": "out", "output_format": fmt,
                 "enable_quality_checks": "true", "quality_report_path": "reports", "bad_data_path": "bad", "filter_bad_data": "TRUE",
                 "enable_partitioning": "true", "partition_columns": "month, hour"}
    with pytest.raises(etl.EtlFailure) as failure:
        etl.run_job(spark, arguments, "jr_one", AT)
    summary = {r.table_name: r for r in failure.value.summary.collect()}
    assert (summary["raw_good"].rows_in, summary["raw_good"].quarantined, summary["raw_good"].dropped, summary["raw_good"].rows_out) == (4, 1, 1, 2)
    assert summary["raw_lost"].status == "failed" and "PATH_NOT_FOUND" in summary["raw_lost"].error
    for folder, expected in (("out", {(1, "a", 3, 23), (2, "line\nend", 3, 23)}), ("bad", {(1, "a", 3, 23)})):
        assert rows(read_back(spark, f"{workdir}/{folder}/raw_good", fmt, "n int, name string, month int, hour int")) == expected
    report = spark.read.schema(quality.REPORT_SCHEMA).json(f"{workdir}/reports/raw_good_one.json").first()
    assert (report.total_records, report.duplicates, report.null_records) == (4, 1, 1)
    assert EtlConfig(output_root=workdir, quality_report_path="reports", run_id="jr_one").report_dir("raw_good").endswith("reports/raw_good_one.json")


def test_text_copies_of_a_round_trip_are_compressed(spark, sf0001, workdir, monkeypatch):
    monkeypatch.setattr(etl_jobs, "run_folder", lambda *_: workdir)
    assert etl_jobs.format_round_trips(spark, sf0001).where("NOT matches").isEmpty()
    names = [r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(workdir).select("path").collect()]
    text = [n for n in names if ".csv" in n or ".json" in n]
    assert text and all(n.endswith(".gz") for n in text)
