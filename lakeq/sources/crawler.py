"""The crawler: discover tables in a folder tree and register them.

Files are listed by Spark itself (the ``binaryFile`` source without its
content column, so nothing but file metadata is read), grouped into tables
by first-level folder (see ``lakeq.operators.landing``) and each table whose
files share one format is registered over its folder, in place, with the
schema Spark infers from the files (partition folders included).

A re-crawl compares each table's registered columns with the files' current
schema, adds new columns in place, re-registers tables whose column types
changed, and logs (but keeps) tables whose files vanished.  Tables that the
crawler did not register itself are never replaced.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.operators.landing import plan_tables
from lakeq.session import fresh_database
from lakeq.sources import catalog
from lakeq.sources.files import READ_OPTIONS

log = logging.getLogger(__name__)

# Reader options used when registering crawled tables of each format; Parquet
# and ORC merge the schemas of all files so added columns are seen.
CRAWL_OPTIONS = {
    "parquet": {"mergeSchema": "true"},
    "orc": {"mergeSchema": "true"},
    "json": {**READ_OPTIONS["json"], "inferTimestamp": "true"},
    "csv": {**READ_OPTIONS["csv"], "inferSchema": "true"},
}


@dataclasses.dataclass
class CrawlResult:
    database: str
    plan: DataFrame          # one row per source: source_name, table_name, format, ..., status
    registered: list[str]    # tables registered or updated by this crawl
    rejected: list[str]      # sources that were not registered, with the reason


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every visible file under ``root``: file_path (relative to root), size_bytes, modified_at.

    Hidden files (names starting with '_' or '.') are skipped by the listing.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(root).select("path", "length", "modificationTime"))
    base = root.rstrip("/")
    tail = F.regexp_extract(F.col("path"), r"^(?:.*?)" + _escape(_strip_scheme(base)) + r"/(.*)$", 1)
    return listing.select(tail.alias("file_path"), F.col("length").alias("size_bytes"),
                          F.col("modificationTime").alias("modified_at"))


def _strip_scheme(path: str) -> str:
    """The path behind the scheme; ``file:///a`` is listed as ``file:/a``."""
    rest = path.split(":", 1)[1] if ":" in path.split("/", 1)[0] else path
    return "/" + rest.lstrip("/") if rest.startswith("///") else rest


def _escape(text: str) -> str:
    import re
    return re.escape(text)


def loose_files(files: DataFrame) -> dict[str, str]:
    """Files directly under the root, by the name of the table each one forms."""
    rows = files.where(F.instr("file_path", "/") == 0).select("file_path").collect()
    return {r["file_path"].rsplit(".", 1)[0]: r["file_path"] for r in rows}


def crawl(spark: SparkSession, root: str, prefix: str = "raw_", db: str | None = None) -> CrawlResult:
    """Register every table found under ``root`` in ``db`` (a new database if None).

    A loose file becomes a table of its own.  Sources with mixed formats or
    clashing names are reported and not registered; a table that exists and
    was not registered by the crawler is left untouched.
    """
    db = db or fresh_database(spark, "crawl")
    catalog.ensure_database(spark, db)
    files = list_files(spark, root)
    plan = plan_tables(files, prefix=prefix).cache()
    rows = plan.collect()
    loose = loose_files(files)
    registered, rejected = [], []
    for r in rows:
        if r["status"] != "ok":
            rejected.append(f"{r['source_name']}: {r['status']}")
            continue
        table, fmt = r["table_name"], r["format"]
        location = f"{root.rstrip('/')}/{loose.get(r['source_name'], r['source_name'])}"
        if catalog.table_exists(spark, db, table):
            props = catalog.table_properties(spark, db, table)
            if props.get(catalog.CRAWLED_PROPERTY) != "true":
                rejected.append(f"{r['source_name']}: {table} is a declared table")
                continue
            catalog.recover_partitions(spark, db, table)
            registered.append(table)
            continue
        catalog.register_table(spark, db, table, location, fmt, options=CRAWL_OPTIONS[fmt],
                               properties={catalog.CRAWLED_PROPERTY: "true",
                                           "lakeq.format": fmt})
        registered.append(table)
    for msg in rejected:
        log.warning("crawl of %s: not registered: %s", root, msg)
    return CrawlResult(db, plan, registered, rejected)


def _infer_schema(spark: SparkSession, location: str, fmt: str) -> T.StructType:
    return spark.read.format(fmt).options(**CRAWL_OPTIONS[fmt]).load(location).schema


def recrawl(spark: SparkSession, root: str, db: str, prefix: str = "raw_") -> DataFrame:
    """Crawl again and update registered schemas; returns the column changes found.

    Output: table_name, column_name, change ('added', 'type_changed' or
    'removed').  New columns are added in place; a changed type re-registers
    the table (its files stay).  Tables whose folder vanished are kept.
    """
    changes: list[tuple[str, str, str]] = []
    files = list_files(spark, root)
    loose = loose_files(files)
    present = {r["table_name"]: r for r in plan_tables(files, prefix=prefix).where(F.col("status") == "ok").collect()}
    for table in catalog.list_tables(spark, db, prefix):
        props = catalog.table_properties(spark, db, table)
        if props.get(catalog.CRAWLED_PROPERTY) != "true":
            continue
        if table not in present:
            log.warning("files of table %s.%s vanished; the table is kept", db, table)
            continue
        fmt = present[table]["format"]
        source = present[table]["source_name"]
        location = f"{root.rstrip('/')}/{loose.get(source, source)}"
        old = {c.name: c for c in spark.catalog.listColumns(f"{catalog.quote(db)}.{catalog.quote(table)}")}
        new_schema = _infer_schema(spark, location, fmt)
        new = {f.name: f for f in new_schema.fields}
        added = [f for f in new_schema.fields if f.name not in old]
        retyped = [n for n, f in new.items() if n in old and not old[n].isPartition
                   and old[n].dataType != f.dataType.simpleString()]
        removed = [n for n in old if n not in new]
        changes += [(table, f.name, "added") for f in added]
        changes += [(table, n, "type_changed") for n in retyped]
        changes += [(table, n, "removed") for n in removed]
        if retyped or removed:
            catalog.register_table(spark, db, table, location, fmt, options=CRAWL_OPTIONS[fmt],
                                   properties={catalog.CRAWLED_PROPERTY: "true", "lakeq.format": fmt},
                                   replace=True)
        elif added:
            cols = ", ".join(f"{catalog.quote(f.name)} {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {catalog.qualified(db, table)} ADD COLUMNS ({cols})")
        catalog.recover_partitions(spark, db, table)
    crawl(spark, root, prefix, db)
    return spark.createDataFrame(changes, "table_name string, column_name string, change string")


def partition_row_counts(spark: SparkSession, db: str, prefix: str = "") -> DataFrame:
    """Rows per partition of every partitioned table of ``db`` with the prefix, read through the tables."""
    frames = []
    for table in catalog.list_tables(spark, db, prefix):
        keys = catalog.partition_columns(spark, db, table)
        if not keys:
            continue
        df = catalog.read_table(spark, db, table)
        frames.append(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), *keys, "row_count"))
    if not frames:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def table_summaries(spark: SparkSession, db: str, prefix: str = "") -> DataFrame:
    """Rows and partitions readable through each table of ``db`` with the prefix."""
    frames = []
    for table in catalog.list_tables(spark, db, prefix):
        keys = catalog.partition_columns(spark, db, table)
        df = catalog.read_table(spark, db, table)
        parts = (F.count_distinct(F.struct(*[F.col(k) for k in keys])) if keys else F.lit(0)).cast("long")
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count"), parts.alias("partition_count"))
                      .select(F.lit(table).alias("table_name"), "row_count", "partition_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Order in which column types widen when files of one table disagree: a type
# widens to the later of the two in its family; across families, to string.
_NUMERIC_ORDER = ("tinyint", "smallint", "int", "bigint", "float", "double")
_TIME_ORDER = ("date", "timestamp_ntz", "timestamp")


def widen_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds values of both types (string when none does)."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    names = (a.simpleString(), b.simpleString())
    for order in (_NUMERIC_ORDER, _TIME_ORDER):
        if names[0] in order and names[1] in order:
            return a if order.index(names[0]) >= order.index(names[1]) else b
    whole = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 20}  # digits that hold every value
    sized = [T.DecimalType(whole[x.simpleString()], 0) if x.simpleString() in whole else x for x in (a, b)]
    if all(isinstance(x, T.DecimalType) for x in sized):
        scale = max(x.scale for x in sized)
        digits = max(x.precision - x.scale for x in sized) + scale
        return T.DecimalType(digits, scale) if digits <= 38 else T.DoubleType()
    if isinstance(a, T.DecimalType) and names[1] in _NUMERIC_ORDER[4:]:
        return b
    if isinstance(b, T.DecimalType) and names[0] in _NUMERIC_ORDER[4:]:
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return widen_schema(a, b)
    return T.StringType()


def widen_schema(a: T.StructType, b: T.StructType) -> T.StructType:
    """Merge two schemas: columns of ``a`` in order, then new columns of ``b``; shared ones widened."""
    fields = {f.name: f for f in b.fields}
    out = [T.StructField(f.name, widen_type(f.dataType, fields[f.name].dataType) if f.name in fields else f.dataType)
           for f in a.fields]
    out += [f for f in b.fields if f.name not in {x.name for x in a.fields}]
    return T.StructType(out)


def infer_table_schemas(spark: SparkSession, root: str, prefix: str = "raw_") -> DataFrame:
    """One schema per table under ``root``, inferred from the content of all its files.

    Files of one format are inferred together by Spark's reader (which
    already widens across files); the schemas of a table's formats are then
    widened into one.  Output: table_name, column_name, data_type, position,
    formats (the formats the table's files use).
    """
    files = list_files(spark, root)
    kept = files.withColumn("format", F.lower(F.regexp_extract("file_path", r"\.([^./]*)$", 1)))
    kept = kept.withColumn("format", F.when(F.col("format") == "txt", "csv").otherwise(F.col("format")))
    kept = kept.where(F.col("format").isin("csv", "json", "parquet", "orc"))
    groups = (kept.withColumn("source", F.substring_index("file_path", "/", 1))
              .groupBy("source", "format").agg(F.count(F.lit(1)).alias("files"))
              .orderBy("source", "format").collect())
    loose = {path: name for name, path in loose_files(files).items()}
    schemas: dict[str, T.StructType] = {}
    formats: dict[str, list[str]] = {}
    for g in groups:
        glob = "*.{csv,txt,CSV,TXT}" if g["format"] == "csv" else f"*.{{{g['format']},{g['format'].upper()}}}"
        schema = (spark.read.format(g["format"]).options(**CRAWL_OPTIONS[g["format"]])
                  .option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
                  .load(f"{root.rstrip('/')}/{g['source']}").schema)
        name = g["source"]
        if name in loose:
            name = loose[name]
        schemas[name] = widen_schema(schemas[name], schema) if name in schemas else schema
        formats.setdefault(name, []).append(g["format"])
    from lakeq.config import table_name_for
    rows = [(table_name_for(src, prefix), f.name, f.dataType.simpleString(), pos, ",".join(formats[src]))
            for src, schema in sorted(schemas.items()) for pos, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int, formats string")
