"""Profiler and cleaning rules on small hand-built tables."""

import math

import pytest
from pyspark.sql import functions as F

from lakeq.operators import clean, quality
from tests.helpers import multiset, spark_rows

# The dirty sales table: (customer_id, product_name, sales), with its copies.
DIRTY_SALES = (
    [(1, "a", 10)] * 3 + [(2, None, 20)] * 2 + [(3, "", 30), (4, " ", 30), (5, "", None), (6, "", 40), (7, "b", None)]
)


@pytest.fixture()
def dirty_sales(spark):
    return spark.createDataFrame(DIRTY_SALES, "customer_id int, product_name string, sales int")


def test_dirty_sales_report(dirty_sales):
    row = quality.quality_report(dirty_sales, "dirty_sales").collect()[0]
    assert row.total_records == 10
    assert row.duplicates == 3
    assert row.null_records == 4
    assert row.quality_score == pytest.approx(61.0)
    cols = {c.column_name: c for c in row.columns}
    assert [c.column_name for c in row.columns] == ["customer_id", "product_name", "sales"]
    assert (cols["customer_id"].null_count, cols["customer_id"].distinct_count) == (0, 7)
    assert (cols["product_name"].null_count, cols["product_name"].null_percentage,
            cols["product_name"].distinct_count, cols["product_name"].empty_string_count) == (2, 20.0, 5, 5)
    assert (cols["sales"].null_count, cols["sales"].distinct_count, cols["sales"].empty_string_count) == (2, 5, 0)
    assert cols["customer_id"].data_type == "IntegerType()"


def test_dirty_sales_cleaning(dirty_sales):
    result = clean.clean_table(dirty_sales)
    assert sorted(spark_rows(result.kept)) == [(1, "a", 10), (3, "", 30), (4, " ", 30), (6, "", 40)]
    assert sorted(spark_rows(result.surplus), key=str) == sorted([(1, "a", 10), (1, "a", 10), (2, None, 20)], key=str)
    assert result.incomplete.count() == 3


def test_cleaning_laws(dirty_sales):
    result = clean.clean_table(dirty_sales)
    kept, surplus, incomplete = result.kept.count(), result.surplus.count(), result.incomplete.count()
    assert kept + surplus + incomplete == dirty_sales.count()
    again = clean.clean_table(result.kept)
    assert again.kept.count() == kept and again.surplus.count() == 0
    # input = surplus + one copy of each distinct row
    distinct = clean.deduplicate(dirty_sales)
    assert multiset(spark_rows(dirty_sales)) == multiset(spark_rows(result.surplus.unionByName(distinct)))


def test_nan_is_not_null_but_is_dropped(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (1.0,), (None,)], "x double")
    row = quality.profile(df).collect()[0]
    assert (row.null_records, row.duplicates) == (1, 1)
    assert row.columns[0].distinct_count == 3
    assert [r.x for r in clean.clean_rows(df).collect()] == [1.0]
    assert clean.drop_incomplete(df).count() == 1


def test_score_clamps_at_zero(spark):
    df = spark.createDataFrame([(None, None, None)], "a string, b string, c string")
    assert quality.profile(df).collect()[0].quality_score == 0.0


def test_empty_table_scores_zero_without_columns(spark):
    df = spark.createDataFrame([], "a string, b int")
    row = quality.quality_report(df, "empty").collect()[0]
    assert (row.total_records, row.quality_score, row.columns) == (0, 0.0, [])


def test_dotted_name_and_map_column(spark):
    # made-up rows for the test
    df = spark.createDataFrame(
        [(1, "x@example.invalid", {"k": "v"}), (1, "x@example.invalid", {"k": "v"}), (2, None, None)],
        "id int, `contact.email` string, attrs map<string,string>")
    row = quality.profile(df).collect()[0]
    cols = {c.column_name: c for c in row.columns}
    assert cols["contact.email"].empty_string_count == 1
    assert cols["attrs"].distinct_count == 2
    assert row.duplicates == 1
    assert clean.clean_rows(df).count() == 1
    assert clean.surplus_duplicates(df).count() == 1


def test_distinct_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "s string")
    prof = quality.column_profile(df).collect()[0]
    assert prof.distinct_count == 2
    assert prof.empty_string_count == 2
    assert prof.position == 1


def test_hot_row_replication_is_split(spark):
    df = spark.createDataFrame([("hot", 25), ("cold", 3)], "k string, n long")
    out = clean.replicate(df, "n", chunk=4)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"hot": 25, "cold": 3}


def test_blank_rows_do_not_trim(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("a",)], "p string")
    assert clean.blank_rows(df, "p").count() == 2
    assert clean.null_rows(df, "p").count() == 1


def test_approx_profile_is_close(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("a"), F.lit(None).cast("string").alias("s"))
    rows = {r.column_name: r for r in quality.approx_column_profile(df).collect()}
    assert abs(rows["a"].approx_distinct - 5000) / 5000 < 0.05
    assert rows["s"].approx_distinct == 0 and rows["s"].empty_string_count == 20000


def test_profile_runs_as_one_job_without_python(spark, dirty_sales):
    plan = quality.profile(dirty_sales)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert not math.isnan(quality.profile(dirty_sales).collect()[0].quality_score)
