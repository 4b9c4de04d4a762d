"""History, matching, references, keys, drift, layout and replay against SQL or plain versions."""

import datetime as dt
import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeq.operators import drift, history, matching
from lakeq.plans import buckets
from lakeq.plans.buckets import BucketedTable, id_ranges
from lakeq.plans.replay import ReplayableTable
from lakeq.session import fresh_database
from lakeq.sources import catalog, layout
from lakeq.sources.files import write_table
from tests.helpers import multiset, spark_rows
from tests.test_reports_against_sql import _naive, duckdb_rows

CONTENT = ["transaction_id", "customer_id", "product_id", "amount", "transaction_date"]


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such copy of the tables")
    return folder


def same(spark, df, data_dir, sql):
    assert multiset(_naive(spark_rows(df)), digits=4) == multiset(duckdb_rows(data_dir, sql), digits=4)


def test_versions_of_the_day_itself_count_and_later_ones_do_not(spark):
    sales = spark.sql("SELECT id, IF(id = 3, NULL, 1L) AS k, DATE '2024-01-02' + CAST(id AS INT) AS day FROM range(4)")
    versions = spark.sql("SELECT * FROM VALUES (1L, TIMESTAMP '2024-01-03 23:59:59Z', 'a'), (1L, TIMESTAMP '2024-01-03 23:59:59Z', NULL), "
                         "(1L, TIMESTAMP '2024-01-04 00:00:00Z', NULL), (NULL, TIMESTAMP '2023-01-01 00:00:00Z', 'x') AS t(k, at, name)")
    got = {r.id: (r.version_landed_at is not None, r.name) for r in history.join_as_of(sales, versions, "k", "day", "at", ["name"]).collect()}
    assert got == {0: (False, None), 1: (True, "a"), 2: (True, None), 3: (False, None)}


def test_chains_of_shared_marks_form_one_group(spark):
    rows = [(i, f"name {i // 2}", f"m{(i + 1) // 2}@example.com ") for i in range(40)] + [(90, "x", None), (91, None, ""), (None, "x", None)]
    found = matching.merge_candidates(spark.createDataFrame(rows, "customer_id long, name string, email string")).collect()
    assert {(r.group_id, r.customer_id, r.group_size) for r in found} == {(0, i, 40) for i in range(40)} and len(found) == 40


def test_equal_months_do_not_drift(spark):
    df = spark.sql("SELECT CAST(id % 3 AS INT) AS m, IF(id % 7 < 2, NULL, CAST(id % 7 AS STRING)) AS v FROM range(0, 21 * 5)")
    assert spark_rows(drift.column_drift(df, df["m"], "v")) == [(1, 35, 0.0), (2, 35, 0.0)]


@pytest.mark.parametrize("rows_per_file", [7, 1000])
def test_compaction_leaves_full_files_and_all_rows(spark, workdir, rows_per_file):
    db = fresh_database(spark, "compact")
    rows = spark.sql("SELECT id % 10 AS v, CAST(id % 3 AS INT) AS year, IF(id % 3 = 0, 'a b', 'c') AS area FROM range(90)")
    rows.repartition(13).write.partitionBy("year", "area").parquet(f"{workdir}/before")
    catalog.register_table(spark, db, "t", f"{workdir}/before", "parquet")
    assert layout.compact_partitions(spark, db, "t", f"{workdir}/after", rows_per_file).count() == 3
    table = catalog.read_table(spark, db, "t")
    assert Counter(spark_rows(table)) == Counter(spark_rows(rows))
    assert {(r.row_count, r.files) for r in layout.files_per_partition(table, ["year", "area"]).collect()} == {(30, -(-30 // rows_per_file))}
    assert layout.compact_partitions(spark, db, "t", f"{workdir}/again", rows_per_file).count() == 0


@pytest.mark.parametrize("stopped_in", ["_note", "_publish", None])
def test_a_stopped_replay_returns_no_row_twice_and_loses_none(spark, workdir, monkeypatch, stopped_in):
    schema = "a int, b int, year int"
    rows = [(1, 1, 1), (1, 1, 1), (2, None, 1), (2, None, 1), (2, None, 2), (None, 3, 2)]
    table = ReplayableTable(spark, workdir, spark.createDataFrame([], schema).schema, ["year"])
    data = spark.createDataFrame(rows, schema)
    table.first_load(data, F.expr("a IS NOT NULL AND b IS NOT NULL"))
    if stopped_in:
        def stop(*_):
            raise InterruptedError("stopped")
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(ReplayableTable, stopped_in, stop)
            table.replay("one", F.col("a").isNotNull())
    assert Counter(spark_rows(table.replay("one", F.col("a").isNotNull()))) == Counter([(2, None, 1), (2, None, 2)])
    assert table.replay("two", F.col("a").isNotNull()).count() == 0
    assert Counter(spark_rows(table.processed())) == Counter([(1, 1, 1), (2, None, 1), (2, None, 2)])
    assert Counter(spark_rows(table.processed())) + Counter(spark_rows(table.quarantined())) == Counter(rows)


def test_latest_versions_equal_sql_after_merges_in_any_order(spark, data_dir, workdir):
    rows = spark.read.parquet(f"{data_dir}/raw_transactions.parquet")
    order = ["ingested_at", "source_file"]
    spread = rows.agg(F.max("transaction_id") - F.min("transaction_id")).first()[0]
    table = BucketedTable(spark, workdir, rows.schema, ["transaction_id"], order, id_ranges("transaction_id", spread // 5))
    for wave in ("month > 8", "false", "coalesce(month <= 8, true)", "year = 2023"):
        table.merge(rows.where(wave))
    rest = [c for c in rows.columns if c not in ("transaction_id", *order)]
    ranks = ", ".join(f"{c} DESC NULLS LAST" for c in order + rest)
    same(spark, table.rows(), data_dir,
         f"SELECT * FROM raw_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {ranks}) = 1")


def test_a_merge_shows_as_a_whole_or_not_at_all(spark, workdir, monkeypatch):
    schema = "id long, v int, at int"
    frame = lambda *rows: spark.createDataFrame(rows, schema)
    table = BucketedTable(spark, workdir, frame().schema, ["id"], ["at"], id_ranges("id", 10))
    assert table.rows().collect() == [] and table.merge(frame()) == 0
    assert table.merge(frame((1, 1, 1), (2, 1, 1), (25, 1, 1), (None, 1, 1))) == 3
    before, files = table.rows(), set(table.rows().inputFiles())

    def stop(*_, **__):
        raise InterruptedError("stopped")
    update = frame((2, 2, 2), (31, 2, 2), (1, 0, 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "createDataFrame", stop)  # the merge is written, its note is not
        table.merge(update)
    assert set(table.rows().inputFiles()) == files
    assert table.merge(update) == 2 and table.buckets() == 4
    assert Counter(spark_rows(table.rows())) == Counter([(1, 1, 1), (2, 2, 2), (25, 1, 1), (31, 2, 2), (None, 1, 1)])
    assert len(files & set(table.rows().inputFiles())) == 2
    assert Counter(spark_rows(before)) == Counter([(1, 1, 1), (2, 1, 1), (25, 1, 1), (None, 1, 1)])


def test_a_first_load_groups_the_rows_once(spark, workdir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(i):
        read.add(1)
        return i

    rows = spark.range(0, 50, 1, 2).select(counted("id").alias("id"), F.lit(1).alias("part"))
    table = ReplayableTable(spark, workdir, rows.schema, ["part"])
    table.first_load(rows, F.col("id") < 30)
    assert read.value == 50
    assert {r.id for r in table.processed().collect()} == {*range(30)} and {r.id for r in table.quarantined().collect()} == {*range(30, 50)}


def test_a_merge_deals_out_the_rows_of_its_buckets_once(spark, workdir, monkeypatch):
    plans = []

    def write(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write_table(rows, *args, **kwargs)

    monkeypatch.setattr(buckets, "write_table", write)
    rows = spark.range(20).select("id", F.lit(1).alias("version"))
    table = BucketedTable(spark, workdir, rows.schema, ["id"], ["version"], id_ranges("id", 10))
    table.merge(rows)
    table.merge(rows.where("id < 15").withColumn("version", F.lit(2)))
    assert plans[1].partition("Union")[0].count("Exchange") == 1
    assert {tuple(r) for r in table.rows().collect()} == {(i, 2 if i < 15 else 1) for i in range(20)}
