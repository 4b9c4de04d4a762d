"""Ready-made reports over the raw zone, each a function of (spark, data_dir).

``data_dir`` holds the raw tables as ``<name>.parquet``.  Reports that write
(ETL runs, saved results) do so under a fresh folder of the shared
checkpoint root and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.config import EtlConfig
from lakeq.functions.columns import any_null_or_nan
from lakeq.functions.timeparts import utc_date
from lakeq.operators import analytics, clean, landing, quality
from lakeq.operators.partitioning import backfill_month
from lakeq.plans import etl
from lakeq.plans.buckets import BucketedTable, id_ranges
from lakeq.plans.lake import (CUSTOMERS, LANDING_LOG, POINT_OF_SALE, RAW_TABLES, RUN_AT, RUN_ID,
                              SALES_EXTRACT, TRANSACTIONS, dataset, register_datasets)
from lakeq.session import run_folder
from lakeq.sources import catalog, results
from lakeq.sources.files import read_back, write_table


# ---------------------------------------------------------------- previews

def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the registered customer table, unordered."""
    db = register_datasets(spark, data_dir, [CUSTOMERS])
    return catalog.read_table(spark, db, CUSTOMERS).limit(10)


# ---------------------------------------------------------------- analytics

def _clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_rows(dataset(spark, data_dir, TRANSACTIONS))


def customer_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions joined to current customers on customer_id."""
    return analytics.customer_sales(dataset(spark, data_dir, CUSTOMERS), _clean_sales(spark, data_dir))


def customer_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clean spend per customer, with the customer's current name."""
    return analytics.customer_spend(dataset(spark, data_dir, CUSTOMERS), _clean_sales(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest spenders, computed from the cleaned, partitioned and registered transactions.

    The transactions go through the cleaning ETL (Parquet partitioned by the
    run instant), the output is registered as a table with its partitions and
    the ranking runs on that table.
    """
    root = run_folder(spark, "top_spenders")
    config = EtlConfig(output_root=root, run_id=RUN_ID)
    etl.run_table(spark, dataset(spark, data_dir, TRANSACTIONS), TRANSACTIONS, config, RUN_AT)
    db = register_datasets(spark, data_dir, [CUSTOMERS])
    catalog.register_table(spark, db, "processed_transactions", config.output_dir(TRANSACTIONS), "parquet")
    sales = catalog.read_table(spark, db, "processed_transactions")
    spend = analytics.customer_spend(catalog.read_table(spark, db, CUSTOMERS), sales)
    return analytics.top_customers(spend, 10)


def customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers created per calendar month, newest first."""
    return analytics.monthly_customer_counts(dataset(spark, data_dir, CUSTOMERS))


def revenue_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean revenue and row count per month of the sale date."""
    return analytics.monthly_revenue(_clean_sales(spark, data_dir))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per product name as typed."""
    return analytics.product_sales_totals(clean.clean_rows(dataset(spark, data_dir, SALES_EXTRACT)))


def spend_per_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean spend per known customer and sale month."""
    return analytics.customer_monthly_spend(_clean_sales(spark, data_dir), dataset(spark, data_dir, CUSTOMERS))


def blank_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales extract rows whose product name is NULL or ''."""
    return clean.blank_rows(dataset(spark, data_dir, SALES_EXTRACT), "product_name")


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per customer id that no customer record has."""
    return analytics.orphan_transactions(dataset(spark, data_dir, TRANSACTIONS), dataset(spark, data_dir, CUSTOMERS))


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of the customer status as landed, with rows and customers."""
    return analytics.value_spellings(dataset(spark, data_dir, CUSTOMERS), "status", "customer_id")


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing partition, transactions whose sale month is earlier than the partition's."""
    return analytics.late_rows_by_partition(dataset(spark, data_dir, TRANSACTIONS))


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids landed with differing contents."""
    return analytics.transaction_id_conflicts(dataset(spark, data_dir, TRANSACTIONS))


def landed_objects_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects present in the store according to the landing log."""
    return landing.current_objects(dataset(spark, data_dir, LANDING_LOG))


def raw_sources_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the present objects under raw/ group into raw_ tables, with their format and status."""
    objects = landing.objects_under(landing.current_objects(dataset(spark, data_dir, LANDING_LOG)), "raw")
    return landing.plan_tables(objects, prefix="raw_")


# ---------------------------------------------------------------- versions

def _merge_in_waves(spark: SparkSession, rows: DataFrame, key: str, order: list[str],
                    wave_col: F.Column, name: str) -> DataFrame:
    """Upsert ``rows`` into a bucketed table in two waves."""
    table = BucketedTable(spark, run_folder(spark, name), rows.schema, [key], order, id_ranges(key))
    table.merge(rows.where(wave_col))
    table.merge(rows.where(~wave_col | wave_col.isNull()))
    return table.rows()


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction id's last-landed version, merged file batch by file batch."""
    tx = dataset(spark, data_dir, TRANSACTIONS)
    return _merge_in_waves(spark, tx, "transaction_id", ["ingested_at", "source_file"],
                           F.col("year") < 2024, "latest_transactions")


def current_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's last-landed version, merged batch by batch into a current table."""
    customers = dataset(spark, data_dir, CUSTOMERS).drop("source_file")
    return _merge_in_waves(spark, customers, "customer_id", ["ingested_at"],
                           F.col("ingested_at") < F.lit("2024-01-01").cast("timestamp"), "current_customers")


# ---------------------------------------------------------------- quality

def quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested quality record of each raw_ table, saved like the ETL does and read back."""
    config = EtlConfig(output_root=run_folder(spark, "quality_reports"), run_id=RUN_ID)
    for t in RAW_TABLES:
        etl.write_report(quality.quality_report(dataset(spark, data_dir, t), t, RUN_AT), config.report_dir(t))
    return spark.read.schema(quality.REPORT_SCHEMA).json([config.report_dir(t) for t in RAW_TABLES])


def customer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column statistics of the raw customer records."""
    return quality.column_profile(dataset(spark, data_dir, CUSTOMERS))


def raw_problem_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each raw_ table holding NULLs or empty strings."""
    frames = []
    for t in RAW_TABLES:
        prof = quality.problem_columns(dataset(spark, data_dir, t))
        frames.append(prof.select(F.lit(t).alias("table_name"), "column_name", "null_count", "empty_string_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def transaction_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the transactions with approximate distinct counts."""
    return quality.approx_column_profile(dataset(spark, data_dir, TRANSACTIONS))


def profile_and_clean(df: DataFrame) -> DataFrame:
    """Per-column NULL, distinct and empty counts plus the rows cleaning keeps, in one aggregation.

    Works for any column names (dots included) and for map columns, which
    compare by their entries.
    """
    prof = quality.profile(df)
    kept = (F.col("distinct_rows") - F.col("incomplete_distinct")).alias("kept_rows")
    return (prof.select(F.explode("columns").alias("c"), kept)
            .select("c.column_name", "c.null_count", "c.distinct_count", "c.empty_string_count", "kept_rows"))


def customer_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each landed customer file."""
    customers = dataset(spark, data_dir, CUSTOMERS)
    # Grouped by a copy of the column, so that the column itself is profiled like any other.
    prof = quality.profile(customers.withColumn("file", F.col("source_file")), by=["file"], columns=False)
    return prof.select(F.col("file").alias("source_file"), "total_records", "duplicates", "null_records",
                       F.col("empty_strings"), "quality_score")


# ---------------------------------------------------------------- cleaning steps

def transaction_surplus_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of repeated transaction rows, written to the quarantine and read back."""
    rows = dataset(spark, data_dir, TRANSACTIONS)
    config = EtlConfig(output_root=run_folder(spark, "quarantine"), run_id=RUN_ID, enable_partitioning=False)
    target = config.quarantine_dir(TRANSACTIONS)
    write_table(clean.surplus_duplicates(rows), target, config.output_format, "overwrite")
    return read_back(spark, target, config.output_format, rows.schema)


def distinct_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct sales extract row."""
    return clean.deduplicate(dataset(spark, data_dir, SALES_EXTRACT))


def complete_point_of_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-sale rows with no NULL and no NaN, repeats kept."""
    return clean.drop_incomplete(dataset(spark, data_dir, POINT_OF_SALE))


def incomplete_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with a NULL in any column."""
    return clean.incomplete_rows(dataset(spark, data_dir, CUSTOMERS))


def rejected_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transaction rows the cleaning step does not keep: the incomplete ones."""
    tx = dataset(spark, data_dir, TRANSACTIONS)
    return clean.deduplicate(tx.where(any_null_or_nan(tx)))


def transaction_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated whole transaction rows with their number of copies."""
    return clean.duplicate_groups(dataset(spark, data_dir, TRANSACTIONS))


# ---------------------------------------------------------------- saved results

MONTHLY_LANDINGS_SQL = (
    "SELECT year, month, COUNT(*) AS row_count FROM raw_transactions GROUP BY year, month"
)


def saved_monthly_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly landing count as a saved query and read its result back by id."""
    db = register_datasets(spark, data_dir, [TRANSACTIONS])
    root = run_folder(spark, "query_results")
    query_id = results.run_query(spark, MONTHLY_LANDINGS_SQL, root, "primary", database=db)
    return results.query_result(spark, root, query_id)


UTC_MONTHS_SQL = """
SELECT trunc(CAST(timestampadd(MICROSECOND, unix_micros(created_at), TIMESTAMP_NTZ '1970-01-01 00:00:00') AS DATE), 'month') AS month,
       count(*) AS customer_count
FROM raw_customers GROUP BY 1
"""


def results_by_workgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One query in two workgroups, with and without a location of the client's choice, fetched back by id."""
    db = register_datasets(spark, data_dir, [CUSTOMERS])
    root = run_folder(spark, "workgroup_results")
    frames = []
    for workgroup, enforced in (("primary", False), ("governed", True)):
        for location in (None, f"{root}/client"):
            query_id = results.run_query(spark, UTC_MONTHS_SQL, f"{root}/results", workgroup, db, location, enforced)
            frames.append(results.query_result(spark, f"{root}/results", query_id).select(
                F.lit(workgroup).alias("workgroup"), F.lit(location is not None).alias("client_location"),
                F.lit(results.saved_at(spark, f"{root}/results", query_id)[1]).alias("saved_at"), "month", "customer_count"))
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- over time and across sources

def column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and empty shares of each column day by day, from one saved quality report per table and landing day."""
    config = EtlConfig(output_root=run_folder(spark, "column_history"), run_id=RUN_ID)
    landed = {TRANSACTIONS: utc_date("ingested_at"), CUSTOMERS: utc_date("ingested_at"),
              POINT_OF_SALE: F.make_date("year", "month", "day")}
    for table, day in landed.items():
        rows = dataset(spark, data_dir, table).withColumn("run_day", day)
        report = quality.quality_report(rows, table, F.timestamp_seconds(F.unix_date("run_day") * 86_400), by=["run_day"])
        etl.write_report(report, config.report_dir(table), ["run_day"])
    saved = [spark.read.schema(T.StructType([*quality.REPORT_SCHEMA.fields, T.StructField("run_day", T.DateType())]))
             .json(config.report_dir(table)) for table in landed]
    return (reduce(DataFrame.unionByName, saved)
            .select("table_name", "run_day", "total_records", F.explode("columns").alias("c"))
            .select("table_name", "run_day", "c.column_name", "total_records", "c.null_count", "c.null_percentage",
                    "c.empty_string_count", (F.col("c.empty_string_count") / F.col("total_records") * 100).alias("empty_percentage")))


def products_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each product in the extract and at the point of sale."""
    return analytics.product_sales_by_channel(clean.clean_rows(dataset(spark, data_dir, SALES_EXTRACT)),
                                              clean.clean_rows(dataset(spark, data_dir, POINT_OF_SALE)))


def landing_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that were never ingested, and rows from files that are deleted or unknown to the landing log."""
    tables = [dataset(spark, data_dir, t) for t in (TRANSACTIONS, CUSTOMERS)]
    return landing.reconcile(dataset(spark, data_dir, LANDING_LOG), tables, ["raw/transactions", "raw/customers"])


def january_backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-sale records processed on time, with January 2024 rebuilt to include its late ones."""
    rows = clean.clean_rows(dataset(spark, data_dir, POINT_OF_SALE))
    target, keys = f"{run_folder(spark, 'backfill')}/{POINT_OF_SALE}", ["year", "month", "day"]
    write_table(rows.where(F.col("date") == F.make_date(*keys)), target, "parquet", "append", keys, rebalance=True)
    backfill_month(rows, target, "parquet", keys, 2024, 1)
    return read_back(spark, target, "parquet", rows.schema, rows.columns)


# ---------------------------------------------------------------- reference SQL
# Independent statements of what the reports above return, in plain SQL over
# the raw tables registered as views under their own names (DuckDB dialect).
# The test suite compares each report with its statement.

_CLEAN_TRANSACTIONS_SQL = """
SELECT DISTINCT * FROM raw_transactions
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND transaction_date IS NOT NULL
  AND ingested_at IS NOT NULL AND source_file IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
"""

_CURRENT_CUSTOMERS_SQL = """
SELECT * FROM raw_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, name DESC NULLS LAST,
        email DESC NULLS LAST, created_at DESC NULLS LAST, status DESC NULLS LAST,
        source_file DESC NULLS LAST) = 1
"""

CUSTOMER_SALES_ROWS_SQL = f"""
WITH s AS ({_CLEAN_TRANSACTIONS_SQL}), c AS ({_CURRENT_CUSTOMERS_SQL})
SELECT s.customer_id, c.name, s.transaction_id, s.amount, s.transaction_date
FROM s JOIN c ON s.customer_id = c.customer_id
"""

CUSTOMER_SPEND_TOTALS_SQL = f"""
WITH s AS ({_CLEAN_TRANSACTIONS_SQL}), c AS ({_CURRENT_CUSTOMERS_SQL})
SELECT s.customer_id, c.name, SUM(s.amount) AS total_spent
FROM s JOIN c ON s.customer_id = c.customer_id GROUP BY s.customer_id, c.name
"""

TOP_SPENDERS_SQL = f"""
WITH t AS ({CUSTOMER_SPEND_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, total_spent
FROM t ORDER BY total_spent DESC, customer_id LIMIT 10
"""

CUSTOMERS_PER_MONTH_SQL = f"""
WITH c AS ({_CURRENT_CUSTOMERS_SQL})
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(*) AS customer_count
FROM c GROUP BY 1
"""

REVENUE_PER_MONTH_SQL = f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS sale_year, CAST(month(transaction_date) AS INTEGER) AS sale_month,
       COUNT(*) AS row_count, SUM(amount) AS revenue
FROM ({_CLEAN_TRANSACTIONS_SQL}) GROUP BY 1, 2
"""

PRODUCT_TOTALS_SQL = """
SELECT product_name, COUNT(*) AS row_count, CAST(SUM(sales) AS BIGINT) AS total_sales
FROM (SELECT DISTINCT * FROM raw_sales
      WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND sales IS NOT NULL)
GROUP BY product_name
"""

SPEND_PER_CUSTOMER_MONTH_SQL = f"""
SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       COUNT(*) AS row_count, SUM(amount) AS amount_sum
FROM ({_CLEAN_TRANSACTIONS_SQL})
WHERE customer_id IN (SELECT customer_id FROM raw_customers)
GROUP BY 1, 2
"""

BLANK_PRODUCT_NAMES_SQL = "SELECT * FROM raw_sales WHERE product_name IS NULL OR product_name = ''"

ORPHAN_CUSTOMER_IDS_SQL = """
SELECT customer_id, COUNT(*) AS row_count, SUM(amount) AS amount_sum
FROM raw_transactions
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

STATUS_SPELLINGS_SQL = """
SELECT status, COUNT(*) AS row_count, COUNT(DISTINCT customer_id) AS customers
FROM raw_customers GROUP BY status
"""

LATE_ROWS_SQL = """
SELECT year, month, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE transaction_date IS NOT NULL
                        AND year(transaction_date) * 12 + month(transaction_date) < year * 12 + month) AS late_rows,
       CAST(MAX(CASE WHEN transaction_date IS NOT NULL
                      AND year(transaction_date) * 12 + month(transaction_date) < year * 12 + month
                     THEN CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) - transaction_date END) AS INTEGER) AS max_lag_days
FROM raw_transactions GROUP BY year, month
"""

ID_CONFLICTS_SQL = """
SELECT transaction_id, COUNT(DISTINCT (customer_id, product_id, amount, transaction_date)) AS versions,
       MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at
FROM raw_transactions GROUP BY transaction_id
HAVING COUNT(DISTINCT (customer_id, product_id, amount, transaction_date)) >= 2
"""

LANDED_OBJECTS_NOW_SQL = """
SELECT file_path, size_bytes, landed_at, puts FROM (
  SELECT *, COUNT(*) FILTER (WHERE event_type = 'put') OVER (PARTITION BY file_path) AS puts,
         row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, event_id DESC) AS rn
  FROM landed_files)
WHERE rn = 1 AND event_type = 'put'
"""

TRANSACTION_SURPLUS_COPIES_SQL = """
SELECT * FROM raw_transactions EXCEPT ALL SELECT DISTINCT * FROM raw_transactions
"""

DISTINCT_SALES_EXTRACT_SQL = "SELECT DISTINCT * FROM raw_sales"

COMPLETE_POINT_OF_SALE_ROWS_SQL = """
SELECT * FROM raw_sales_data
WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  AND product IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
"""

INCOMPLETE_CUSTOMER_ROWS_SQL = """
SELECT * FROM raw_customers
WHERE customer_id IS NULL OR name IS NULL OR email IS NULL OR created_at IS NULL OR status IS NULL
   OR ingested_at IS NULL OR source_file IS NULL
"""

REJECTED_TRANSACTION_ROWS_SQL = f"""
SELECT DISTINCT * FROM raw_transactions EXCEPT SELECT * FROM ({_CLEAN_TRANSACTIONS_SQL})
"""

TRANSACTION_DUPLICATE_GROUPS_SQL = """
SELECT *, COUNT(*) AS copies FROM raw_transactions GROUP BY ALL HAVING COUNT(*) >= 2
"""

CUSTOMER_FILE_QUALITY_SQL = """
WITH g AS (SELECT source_file, COUNT(*) AS n,
                  COUNT(*) - COUNT(DISTINCT (customer_id, name, email, created_at, status, ingested_at)) AS duplicates,
                  COUNT(*) FILTER (WHERE customer_id IS NULL OR name IS NULL OR email IS NULL OR created_at IS NULL
                                   OR status IS NULL OR ingested_at IS NULL) AS null_records,
                  COUNT(*) FILTER (WHERE name IS NULL OR name = '') + COUNT(*) FILTER (WHERE email IS NULL OR email = '')
                  + COUNT(*) FILTER (WHERE status IS NULL OR status = '') AS empty_strings
           FROM raw_customers GROUP BY source_file)
SELECT source_file, n AS total_records, duplicates, null_records, empty_strings,
       GREATEST(0.0, 100 - null_records / n * 50 - duplicates / n * 30 - empty_strings / n * 20) AS quality_score
FROM g
"""

CLEAN_POINT_OF_SALE = """SELECT DISTINCT * FROM raw_sales_data WHERE transaction_id IS NOT NULL AND date IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND product IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"""

PRODUCTS_BY_CHANNEL_SQL = f"""
WITH extract AS (SELECT DISTINCT * FROM raw_sales WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND sales IS NOT NULL),
     named AS (SELECT nfc_normalize(lower(trim(product_name, ' '))) AS product, 1 AS e, sales AS s, 0 AS p, 0.0::DOUBLE AS a FROM extract
               UNION ALL
               SELECT nfc_normalize(lower(trim(product, ' '))), 0, 0, 1, amount FROM ({CLEAN_POINT_OF_SALE}))
SELECT product, sum(e)::BIGINT, sum(s)::BIGINT, sum(p)::BIGINT, sum(a) FROM named GROUP BY product
"""

LANDING_RECONCILED_SQL = """
WITH rows AS (SELECT source_file AS f FROM raw_transactions UNION ALL SELECT source_file FROM raw_customers),
     counted AS (SELECT f, count(*) AS n FROM rows GROUP BY f),
     latest AS (SELECT file_path, event_type FROM landed_files
                QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, event_id DESC) = 1),
     files AS (SELECT f FROM counted UNION
               SELECT file_path FROM latest WHERE regexp_matches(file_path, '^raw/(transactions|customers)/(.*/)?[^_./][^/]*$')),
     joined AS (SELECT files.f AS file_path, CASE event_type WHEN 'put' THEN 'present' WHEN 'delete' THEN 'deleted' ELSE 'not_logged' END AS state,
                       coalesce(n, 0) AS n
                FROM files LEFT JOIN counted ON files.f = counted.f LEFT JOIN latest ON files.f = latest.file_path)
SELECT file_path, state, n::BIGINT, (state = 'present' AND n > 0) OR (state = 'deleted' AND n = 0) FROM joined
"""

JANUARY_BACKFILLED_SQL = f"""
SELECT * FROM ({CLEAN_POINT_OF_SALE}) WHERE (year = 2024 AND month = 1) OR date = make_date(year, month, day)
"""

COLUMN_HISTORY_AMOUNT_SQL = """
SELECT ingested_at::DATE AS run_day, count(*) AS total_records, count(*) - count(amount) AS null_count
FROM raw_transactions GROUP BY 1
"""

REVENUE_MART_SQL = """
WITH complete AS (SELECT * FROM raw_transactions WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
                  AND amount IS NOT NULL AND NOT isnan(amount) AND transaction_date IS NOT NULL AND ingested_at IS NOT NULL
                  AND source_file IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL),
     latest AS (SELECT * FROM complete QUALIFY row_number() OVER (
                PARTITION BY transaction_id ORDER BY ingested_at DESC, source_file DESC, amount DESC, transaction_date DESC) = 1)
SELECT date_trunc('month', transaction_date)::DATE, count(*), sum(amount) FROM latest GROUP BY 1
"""
