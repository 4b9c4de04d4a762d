"""The table catalog: databases, declared tables, partitions and prefix scans.

Tables are external: registering one never moves or copies files, and
dropping one keeps them.  A newly declared partitioned table reads no rows
until its partitions are recovered, so every registration that has
partition keys recovers them.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Table property that marks tables the crawler registered (and may update).
CRAWLED_PROPERTY = "lakeq.crawled"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(db: str, table: str) -> str:
    return f"{quote(db)}.{quote(table)}"


def ensure_database(spark: SparkSession, db: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}")
    return db


def sql_text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, db: str, name: str, location: str, fmt: str,
                   schema: T.StructType | str | None = None,
                   partition_keys: list[str] | tuple[str, ...] = (),
                   options: dict[str, str] | None = None,
                   properties: dict[str, str] | None = None,
                   replace: bool = False) -> DataFrame:
    """Declare an external table over files in place and return it.

    ``schema`` lists data columns and, if any, the partition keys (typed);
    without a schema it is inferred from the files, including partition
    folders.  Partitions are recovered after declaring.
    """
    ensure_database(spark, db)
    full = qualified(db, name)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    cols = f"({_columns_ddl(schema)})" if schema is not None else ""
    parts = f"PARTITIONED BY ({', '.join(quote(k) for k in partition_keys)})" if partition_keys else ""
    opts = dict(options or {})
    opt_sql = f"OPTIONS ({', '.join(f'{sql_text(k)} {sql_text(v)}' for k, v in opts.items())})" if opts else ""
    props = dict(properties or {})
    prop_sql = f"TBLPROPERTIES ({', '.join(f'{sql_text(k)} = {sql_text(v)}' for k, v in props.items())})" if props else ""
    spark.sql(f"CREATE TABLE {full} {cols} USING {fmt} {opt_sql} {parts} "
              f"LOCATION {sql_text(location)} {prop_sql}")
    if partition_columns(spark, db, name):
        spark.catalog.recoverPartitions(f"{db}.{name}")
    return spark.table(full)


def partition_columns(spark: SparkSession, db: str, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(f"{quote(db)}.{quote(name)}") if c.isPartition]


def recover_partitions(spark: SparkSession, db: str, name: str) -> None:
    """Make partition folders written since the declaration readable."""
    if partition_columns(spark, db, name):
        spark.catalog.recoverPartitions(f"{db}.{name}")
    spark.catalog.refreshTable(f"{db}.{name}")


def table_exists(spark: SparkSession, db: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{quote(db)}.{quote(name)}")


def table_properties(spark: SparkSession, db: str, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(db, name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_storage(spark: SparkSession, db: str, table: str) -> dict:
    """What the catalog says about a table's files: among others ``location``, ``provider`` and ``storage_properties``."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(db, table)} AS JSON").first()[0])


def check_location(spark: SparkSession, db: str, table: str) -> None:
    """Raise if the table's folder is gone; reading the table would find no rows instead."""
    location = table_storage(spark, db, table).get("location")
    if location:
        spark.read.format("binaryFile").load(location)  # looks the path up, reads nothing


def read_table(spark: SparkSession, db: str, table: str) -> DataFrame:
    """Read a registered table by name, whatever its format."""
    return spark.table(qualified(db, table))


def list_tables(spark: SparkSession, db: str, prefix: str = "") -> list[str]:
    """Permanent tables of ``db`` whose names start with ``prefix`` (literal, case-sensitive).

    Temporary views, which SHOW TABLES also lists, are excluded.
    """
    rows = spark.sql(f"SHOW TABLES IN {quote(db)}").collect()
    return sorted(r["tableName"] for r in rows
                  if not r["isTemporary"] and r["tableName"].startswith(prefix))


def read_tables(spark: SparkSession, db: str, prefix: str = "") -> dict[str, DataFrame]:
    """Open every permanent table of ``db`` with the prefix; no match gives an empty dict."""
    return {t: read_table(spark, db, t) for t in list_tables(spark, db, prefix)}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Rows per table, as one Spark job over all of them."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in sorted(tables.items())]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_columns(spark: SparkSession, db: str, tables: list[str]) -> DataFrame:
    """One row per column of each table: table_name, column_name, data_type, position, is_partition.

    Catalog metadata only; no data is read.
    """
    rows = []
    for t in tables:
        for pos, c in enumerate(spark.catalog.listColumns(f"{quote(db)}.{quote(t)}"), start=1):
            rows.append((t, c.name, c.dataType, pos, bool(c.isPartition)))
    schema = "table_name string, column_name string, data_type string, position int, is_partition boolean"
    return spark.createDataFrame(rows, schema)
