"""Opening the raw zone: the raw tables as datasets, registered in a database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeq.session import fresh_database
from lakeq.sources import catalog
from lakeq.sources.files import read_dataset

# The raw zone's tables.
TRANSACTIONS = "raw_transactions"
CUSTOMERS = "raw_customers"
SALES_EXTRACT = "raw_sales"
POINT_OF_SALE = "raw_sales_data"
LANDING_LOG = "landed_files"
RAW_TABLES = (TRANSACTIONS, CUSTOMERS, SALES_EXTRACT, POINT_OF_SALE)

# Run instants used by the ready-made jobs, so their outputs are reproducible;
# both lie after the last landing of the raw zone.
RUN_AT = dt.datetime(2025, 1, 2, 6, 30, 15, 123456, tzinfo=dt.timezone.utc)
NEXT_RUN_AT = dt.datetime(2025, 1, 3, 6, 30, 15, 123456, tzinfo=dt.timezone.utc)
RUN_ID = "jr_20250102063015lakeq"


def dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_dataset(spark, data_dir, name)


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def register_datasets(spark: SparkSession, data_dir: str, names: tuple[str, ...] | list[str],
                      db: str | None = None) -> str:
    """Register datasets of ``data_dir`` as external tables of one database (no copy)."""
    db = db or fresh_database(spark, "lake")
    for name in names:
        catalog.register_table(spark, db, name, dataset_path(data_dir, name), "parquet")
    return db
