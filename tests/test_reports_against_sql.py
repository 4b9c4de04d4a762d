"""Each report against its reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from lakeq.plans import reports
from lakeq.streaming.incremental import IncrementalSource
from lakeq.streaming.mart import RevenueMart
from tests.helpers import multiset, spark_rows

TABLES = ("raw_transactions", "raw_customers", "raw_sales", "raw_sales_data", "landed_files")

CASES = [
    (reports.customer_sales_rows, reports.CUSTOMER_SALES_ROWS_SQL),
    (reports.customer_spend_totals, reports.CUSTOMER_SPEND_TOTALS_SQL),
    (reports.top_spenders, reports.TOP_SPENDERS_SQL),
    (reports.customers_per_month, reports.CUSTOMERS_PER_MONTH_SQL),
    (reports.revenue_per_month, reports.REVENUE_PER_MONTH_SQL),
    (reports.product_totals, reports.PRODUCT_TOTALS_SQL),
    (reports.spend_per_customer_month, reports.SPEND_PER_CUSTOMER_MONTH_SQL),
    (reports.blank_product_names, reports.BLANK_PRODUCT_NAMES_SQL),
    (reports.orphan_customer_ids, reports.ORPHAN_CUSTOMER_IDS_SQL),
    (reports.status_spellings, reports.STATUS_SPELLINGS_SQL),
    (reports.late_rows, reports.LATE_ROWS_SQL),
    (reports.id_conflicts, reports.ID_CONFLICTS_SQL),
    (reports.landed_objects_now, reports.LANDED_OBJECTS_NOW_SQL),
    (reports.transaction_surplus_copies, reports.TRANSACTION_SURPLUS_COPIES_SQL),
    (reports.distinct_sales_extract, reports.DISTINCT_SALES_EXTRACT_SQL),
    (reports.complete_point_of_sale_rows, reports.COMPLETE_POINT_OF_SALE_ROWS_SQL),
    (reports.incomplete_customer_rows, reports.INCOMPLETE_CUSTOMER_ROWS_SQL),
    (reports.rejected_transaction_rows, reports.REJECTED_TRANSACTION_ROWS_SQL),
    (reports.transaction_duplicate_groups, reports.TRANSACTION_DUPLICATE_GROUPS_SQL),
    (reports.customer_file_quality, reports.CUSTOMER_FILE_QUALITY_SQL),
    (reports.products_by_channel, reports.PRODUCTS_BY_CHANNEL_SQL),
    (reports.landing_reconciled, reports.LANDING_RECONCILED_SQL),
    (reports.january_backfilled, reports.JANUARY_BACKFILLED_SQL),
]


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    rows = con.sql(sql).fetchall()
    out = []
    for row in rows:
        fixed = []
        for v in row:
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            fixed.append(v)
        out.append(tuple(fixed))
    return out


def _naive(rows):
    return [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in rows]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_report_matches_sql(spark, data_root, report, sql, scale):
    data_dir = os.path.join(data_root, scale)
    got = multiset(_naive(spark_rows(report(spark, data_dir))), digits=4)
    want = multiset(duckdb_rows(data_dir, sql), digits=4)
    assert got == want


@pytest.mark.parametrize("report,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_report_matches_sql_on_odd_rows(spark, data_root, report, sql):
    data_dir = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd-rows copy of the tables")
    got = multiset(_naive(spark_rows(report(spark, data_dir))), digits=4)
    want = multiset(duckdb_rows(data_dir, sql), digits=4)
    assert got == want


def test_column_history_matches_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    history = reports.column_history(spark, data_dir).where("table_name = 'raw_transactions' AND column_name = 'amount'")
    got = multiset(spark_rows(history.select("run_day", "total_records", "null_count")))
    assert got == multiset(duckdb_rows(data_dir, reports.COLUMN_HISTORY_AMOUNT_SQL))


def test_revenue_mart_matches_sql_in_any_order_of_landings(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{data_dir}/raw_transactions.parquet")
    mart = RevenueMart(spark, IncrementalSource(f"{workdir}/landing", rows.schema), f"{workdir}/mart")
    for wave in ("year = 2024 AND month > 6", "year = 2023", "year = 2024 AND month <= 6 OR year > 2024", "year = 2023"):
        rows.where(wave).write.mode("append").parquet(f"{workdir}/landing")
        mart.update()
    mart.update()
    assert multiset(spark_rows(mart.summary()), digits=4) == multiset(duckdb_rows(data_dir, reports.REVENUE_MART_SQL), digits=4)
