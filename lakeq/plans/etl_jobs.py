"""Ready-made ETL runs over the raw zone, each a function of (spark, data_dir).

Each run writes under a fresh folder of the shared checkpoint root with a
pinned run instant and returns its output read back from storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.config import OUTPUT_FORMATS, EtlConfig, parse_partition_list
from lakeq.functions.columns import col_of
from lakeq.functions.timeparts import with_time_partitions
from lakeq.plans import etl
from lakeq.plans.lake import (CUSTOMERS, LANDING_LOG, NEXT_RUN_AT, POINT_OF_SALE, RAW_TABLES, RUN_AT,
                              RUN_ID, SALES_EXTRACT, TRANSACTIONS, dataset, register_datasets)
from lakeq.session import run_folder
from lakeq.sources import crawler
from lakeq.sources.files import read_back, write_table

COPY = "_lakeq_copy"

# Text takes several times the room of Parquet, so copies that only Spark reads again are compressed; each file is one task's.
COMPRESSED = {"csv": {"compression": "gzip"}, "json": {"compression": "gzip"}}


def written_schema(df: DataFrame, parts: list[str] | tuple[str, ...], at: dt.datetime) -> T.StructType:
    """Schema of the rows the ETL writes for ``df``: time parts replaced or appended."""
    return with_time_partitions(df.limit(0), parts, at).schema


def run_and_read_back(spark: SparkSession, df: DataFrame, table: str, config: EtlConfig,
                      at: dt.datetime = RUN_AT) -> DataFrame:
    """Run the ETL on one table and read its output folder back in the written column order."""
    etl.run_table(spark, df, table, config, at)
    schema = written_schema(df, config.partition_columns, at)
    return read_back(spark, config.output_dir(table), config.output_format, schema=schema,
                     columns=schema.fieldNames())


def _config(spark: SparkSession, name: str, **changes) -> EtlConfig:
    return EtlConfig(output_root=run_folder(spark, name), run_id=RUN_ID, **changes)


def clean_transactions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality ETL of the transactions: report, quarantine, clean partitioned Parquet."""
    return run_and_read_back(spark, dataset(spark, data_dir, TRANSACTIONS), TRANSACTIONS,
                             _config(spark, "etl_transactions"))


def transactions_without_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL with quality checks off: every row written with run-time partitions."""
    config = _config(spark, "etl_no_checks", enable_quality_checks=False, filter_bad_data=True)
    return run_and_read_back(spark, dataset(spark, data_dir, TRANSACTIONS), TRANSACTIONS, config)


def sales_extract_checked_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL with checks on and filtering off: report written, every row kept."""
    config = _config(spark, "etl_no_filter", filter_bad_data=False)
    return run_and_read_back(spark, dataset(spark, data_dir, SALES_EXTRACT), SALES_EXTRACT, config)


def transactions_overwritten_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL with partitioning off run twice: the second run replaces the first's output."""
    config = _config(spark, "etl_overwrite", enable_partitioning=False)
    df = dataset(spark, data_dir, TRANSACTIONS)
    etl.run_table(spark, df, TRANSACTIONS, config, RUN_AT)
    return run_and_read_back(spark, df, TRANSACTIONS, config, NEXT_RUN_AT)


# The partition argument as a user typed it: names are trimmed and lower-cased.
CUSTOM_PARTITION_ARGUMENT = " Year,MONTH , hour"


def point_of_sale_custom_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL partitioned by a user-given list (year, month, hour of the run instant)."""
    config = _config(spark, "etl_custom_keys", partition_columns=parse_partition_list(CUSTOM_PARTITION_ARGUMENT))
    return run_and_read_back(spark, dataset(spark, data_dir, POINT_OF_SALE), POINT_OF_SALE, config)


def customers_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer records written as headed CSV and read back with the table's schema."""
    config = _config(spark, "etl_csv", output_format="csv")
    return run_and_read_back(spark, dataset(spark, data_dir, CUSTOMERS), CUSTOMERS, config)


def point_of_sale_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean point-of-sale records written as JSON Lines and read back."""
    config = _config(spark, "etl_json", output_format="json")
    return run_and_read_back(spark, dataset(spark, data_dir, POINT_OF_SALE), POINT_OF_SALE, config)


def sales_extract_to_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales extract written as ORC and read back."""
    config = _config(spark, "etl_orc", output_format="orc")
    return run_and_read_back(spark, dataset(spark, data_dir, SALES_EXTRACT), SALES_EXTRACT, config)


def sales_extract_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs without a bookmark append the same clean rows twice."""
    config = _config(spark, "etl_rerun")
    df = dataset(spark, data_dir, SALES_EXTRACT)
    etl.run_table(spark, df, SALES_EXTRACT, config, RUN_AT)
    return run_and_read_back(spark, df, SALES_EXTRACT, config, RUN_AT)


def _job_arguments(db: str, root: str) -> dict[str, str]:
    return {
        "input_database": db,
        "input_table_prefix": "raw_",
        "output_bucket": root,
        "output_path": "processed/",
        "output_format": "parquet",
        "enable_quality_checks": "true",
        "quality_report_path": "quality-reports/",
        "bad_data_path": "bad-data/",
        "filter_bad_data": "true",
        "enable_partitioning": "true",
        "partition_columns": "year,month,day",
    }


def all_raw_tables_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL over every raw_ table of a database holding the raw zone; returns the run summary."""
    db = register_datasets(spark, data_dir, list(RAW_TABLES) + [LANDING_LOG])
    root = run_folder(spark, "etl_all")
    summary = etl.run_job(spark, _job_arguments(db, root), run_id=RUN_ID, at=RUN_AT)
    return summary.select("table_name", "status", "rows_in", "quarantined", "dropped", "rows_out")


def processed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two ETL runs on different days, then the output crawled: rows per table and partition."""
    root = run_folder(spark, "crawl_processed")
    config = EtlConfig(output_root=root, run_id=RUN_ID)
    for at in (RUN_AT, NEXT_RUN_AT):
        for t in (TRANSACTIONS, POINT_OF_SALE):
            etl.run_table(spark, dataset(spark, data_dir, t), t, config, at)
    db = crawler.crawl(spark, config.outputs_root, prefix="", db=None).database
    return crawler.partition_row_counts(spark, db)


def format_round_trips(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Each raw table through every pair of formats and back; rows and an exact-match flag.

    The writes of one stage are independent Spark jobs and run side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = run_folder(spark, "format_round_trips")
    sources = {table: dataset(spark, data_dir, table) for table in (CUSTOMERS, POINT_OF_SALE)}

    def first(job):
        table, fmt = job
        write_table(sources[table], f"{root}/{table}/{fmt}", fmt, "overwrite", **COMPRESSED.get(fmt, {}))

    def second(job):
        table, fmt1, fmt2 = job
        once = read_back(spark, f"{root}/{table}/{fmt1}", fmt1, schema=sources[table].schema)
        write_table(once, f"{root}/{table}/{fmt1}-{fmt2}", fmt2, "overwrite", **COMPRESSED.get(fmt2, {}))

    firsts = [(t, f) for t in sources for f in OUTPUT_FORMATS]
    seconds = [(t, f1, f2) for t, f1 in firsts for f2 in OUTPUT_FORMATS]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(first, firsts))
        list(pool.map(second, seconds))
    frames = [_compare(table, source, [
        (fmt1, fmt2, read_back(spark, f"{root}/{table}/{fmt1}-{fmt2}", fmt2, schema=source.schema))
        for name, fmt1, fmt2 in seconds if name == table]) for table, source in sources.items()]
    return reduce(DataFrame.unionByName, frames)


def _compare(table: str, original: DataFrame, copies: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows of each copy, and whether it holds every row as often as the original (NULL-safe, NaN equal).

    All copies are grouped together, so the table is shuffled once for all of them.
    """
    tagged = [df.withColumn(COPY, F.lit(i)) for i, df in enumerate([original, *(c for _, _, c in copies)])]
    every = reduce(DataFrame.unionByName, tagged)
    held = [F.count_if(F.col(COPY) == i).alias(f"held_{i}") for i in range(len(tagged))]
    counts = every.groupBy(*[col_of(c) for c in original.columns]).agg(*held).select(*[f"held_{i}" for i in range(len(tagged))])
    results = [F.struct(F.lit(table).alias("table_name"), F.lit(fmt1).alias("first_format"), F.lit(fmt2).alias("second_format"),
                        F.coalesce(F.sum(f"held_{i}"), F.lit(0)).alias("rows_read"),
                        (F.count_if(F.col(f"held_{i}") != F.col("held_0")) == 0).alias("matches"))
               for i, (fmt1, fmt2, _) in enumerate(copies, 1)]
    return counts.agg(F.array(*results).alias("results")).select(F.inline("results"))
