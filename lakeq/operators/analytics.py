"""Analytics over cleaned sales and current customers.

Sales facts are aggregated *before* they meet the customer dimension: the
walk-in account alone can hold a tenth of all sales, and a per-customer
partial aggregate turns that hot key into one row per map task instead of
one overloaded join task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.functions.columns import col_of
from lakeq.functions.timeparts import utc_date
from lakeq.operators.versions import latest_by_key
from lakeq.session import keep_table


def current_customers(customers: DataFrame, key: str = "customer_id",
                      version: str = "ingested_at") -> DataFrame:
    """Each customer's last-landed version, values as landed (no trimming, NULLs stay)."""
    return latest_by_key(customers, [key], [version])


def customer_sales(customers: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Inner join of current customers to clean sales on customer_id, one row per matched sale."""
    # Written first: Spark then knows its size and sends it to the sales if it is small.  If not, the join
    # deals out both sides itself, and adaptive execution can split the customers with most sales.
    names = keep_table(current_customers(customers.select("customer_id", "ingested_at", "name")), "customer_names")
    return (clean_sales.join(names, "customer_id", "inner")
            .select("customer_id", "name", "transaction_id", "amount", "transaction_date"))


def customer_spend(customers: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Total amount per customer with at least one clean sale, with the current name."""
    spend = (clean_sales.groupBy("customer_id")
             .agg(F.sum("amount").alias("total_spent")))
    names = current_customers(customers.select("customer_id", "ingested_at", "name")).select("customer_id", "name")
    return spend.join(names, "customer_id", "inner").select("customer_id", "name", "total_spent")


def top_customers(spend: DataFrame, k: int = 10) -> DataFrame:
    """The k highest spenders, ties broken by lower customer_id, ranked 1..k."""
    top = spend.orderBy(F.desc("total_spent"), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_spent"), F.asc("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "name", "total_spent")


def month_start(date) -> F.Column:
    """First day of a date's month."""
    return F.trunc(date, "month")


def monthly_customer_counts(customers: DataFrame) -> DataFrame:
    """Customers created per calendar month (current versions), newest first, NULL month last."""
    current = current_customers(customers)
    return (current.groupBy(month_start(utc_date("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.desc_nulls_last("month")))


def monthly_revenue(clean_sales: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Row count and amount per (year, month) of the sale date."""
    return (clean_sales.groupBy(F.year(date_col).cast("int").alias("sale_year"),
                                F.month(date_col).cast("int").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("revenue")))


def product_sales_totals(clean_extract: DataFrame) -> DataFrame:
    """Rows and sales per product name exactly as stored."""
    return (clean_extract.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("sales").cast("long").alias("total_sales")))


@F.pandas_udf(T.StringType())
def united_name(names: pd.Series) -> pd.Series:
    """A name without outer spaces, in lower case, with accents in composed form."""
    return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n.strip(" ").lower()))


def product_sales_by_channel(clean_extract: DataFrame, clean_point_of_sale: DataFrame) -> DataFrame:
    """What each product sold in the extract and at the point of sale, all spellings of its name together.

    Both channels are summed up per spelling first, so only distinct spellings are normalised.
    """
    extract = clean_extract.groupBy(F.col("product_name").alias("name")).agg(
        F.count("*").alias("extract_rows"), F.sum("sales").cast("long").alias("extract_sales"))
    sold = clean_point_of_sale.groupBy(F.col("product").alias("name")).agg(
        F.count("*").alias("pos_rows"), F.sum("amount").alias("pos_amount"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (
        ("extract_rows", "long"), ("extract_sales", "long"), ("pos_rows", "long"), ("pos_amount", "double"))]
    return (extract.unionByName(sold, allowMissingColumns=True)
            .groupBy(united_name("name").alias("product")).agg(*totals))


def customer_monthly_spend(clean_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend per known customer and sale month.

    Aggregated per (customer, month) first, then semi-joined to the distinct
    customer ids, so the join sees one row per customer-month.
    """
    monthly = (clean_sales.groupBy("customer_id", month_start(F.col("transaction_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("amount_sum")))
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return monthly.join(known, "customer_id", "left_semi").select("customer_id", "month", "row_count", "amount_sum")


def orphan_transactions(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id unknown to the customer table: its rows and amount sum.

    NULL ids are not orphans.  The sum is NaN if any amount is NaN and NULL
    if all are NULL.
    """
    per_id = (sales.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("amount_sum")))
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return per_id.join(known, "customer_id", "left_anti")


def value_spellings(df: DataFrame, column: str, key: str) -> DataFrame:
    """Each distinct value exactly as stored (NULL its own row), with rows and distinct keys."""
    return (df.groupBy(col_of(column))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(col_of(key)).alias("customers")))


def late_rows_by_partition(sales: DataFrame) -> DataFrame:
    """Per landing (year, month): rows, rows whose sale month is earlier, and their largest lag in days."""
    sale_month = F.year("transaction_date") * 12 + F.month("transaction_date")
    part_month = F.col("year") * 12 + F.col("month")
    late = F.col("transaction_date").isNotNull() & (sale_month < part_month)
    lag = F.datediff(utc_date("ingested_at"), F.col("transaction_date"))
    return (sales.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(late).cast("long").alias("late_rows"),
                 F.max(F.when(late, lag)).cast("int").alias("max_lag_days")))


def transaction_id_conflicts(sales: DataFrame, id_col: str = "transaction_id",
                             content: tuple[str, ...] = ("customer_id", "product_id", "amount", "transaction_date"),
                             landed: str = "ingested_at") -> DataFrame:
    """Ids arriving with differing contents: number of versions and first/last landing instants."""
    version = F.struct(*[F.col(c) for c in content])
    return (sales.groupBy(id_col)
            .agg(F.count_distinct(version).alias("versions"),
                 F.min(landed).alias("first_ingested_at"),
                 F.max(landed).alias("last_ingested_at"))
            .where(F.col("versions") >= 2))
