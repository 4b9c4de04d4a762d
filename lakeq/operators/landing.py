"""The object-store landing log and how landed objects group into tables.

A landing log has one row per storage event (put or delete) with the
object's path, size and instant.  The current state of an object is its
latest event (greatest instant, then greatest event id); an object is
present when that event is a put.

Objects group into tables by folder: each first-level folder under the raw
root, or each loose file, is one source.  Its table name is the prefix plus
the lower-cased source name with characters outside ``a-z0-9_`` turned into
``_``; its format comes from the file extensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Extensions the crawler reads, and the format each one means.
FORMAT_OF_EXTENSION = {"csv": "csv", "txt": "csv", "json": "json", "parquet": "parquet", "orc": "orc"}


def current_objects(log: DataFrame, path: str = "file_path", instant: str = "landed_at",
                    event_id: str = "event_id", event_type: str = "event_type",
                    size: str = "size_bytes") -> DataFrame:
    """Objects present now: one row per path whose latest event is a put.

    Columns: file_path, size_bytes and landed_at of the latest event, and
    puts, the number of put events of the path (more than 1: rewritten).
    """
    latest = F.max(F.struct(F.col(instant), F.col(event_id), F.col(event_type), F.col(size))).alias("_e")
    grouped = log.groupBy(F.col(path).alias("file_path")).agg(
        latest, F.count_if(F.col(event_type) == "put").cast("long").alias("puts"))
    return (grouped.where(F.col("_e").getField(event_type) == "put")
            .select("file_path",
                    F.col("_e").getField(size).alias("size_bytes"),
                    F.col("_e").getField(instant).alias("landed_at"),
                    "puts"))


def file_format(path_col) -> F.Column:
    """Format of a file from its extension (any case), NULL when not readable."""
    ext = F.lower(F.regexp_extract(path_col, r"\.([^./]*)$", 1))
    mapping = F.create_map(*[F.lit(x) for kv in FORMAT_OF_EXTENSION.items() for x in kv])
    return mapping[ext]


def plan_tables(objects: DataFrame, prefix: str = "raw_", path: str = "file_path",
                size: str = "size_bytes") -> DataFrame:
    """Group objects (paths relative to the raw root) into tables.

    Objects whose file name starts with '_' or '.' or whose extension is not
    readable are ignored.  One row per source: source_name, table_name,
    format (NULL when mixed), file_count, total_bytes, status (ok,
    mixed_formats, or name_collision when two sources map to one name).
    """
    rel = F.col(path)
    file_name = F.regexp_extract(rel, r"([^/]*)$", 1)
    kept = (objects
            .select(rel.alias("rel"), file_name.alias("file_name"), F.col(size).alias("size"))
            .withColumn("format", file_format(F.col("rel")))
            .where(F.col("format").isNotNull()
                   & ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith(".")))
    in_folder = F.instr(F.col("rel"), "/") > 0
    source = F.when(in_folder, F.substring_index(F.col("rel"), "/", 1)).otherwise(
        F.regexp_replace(F.col("file_name"), r"\.[^.]*$", ""))
    per_source = (kept.withColumn("source_name", source)
                  .groupBy("source_name")
                  .agg(F.count(F.lit(1)).alias("file_count"),
                       F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes"),
                       F.min("format").alias("_fmin"), F.max("format").alias("_fmax")))
    table = F.concat(F.lit(prefix), F.regexp_replace(F.lower(F.col("source_name")), "[^a-z0-9_]", "_"))
    by_name = Window.partitionBy("table_name")
    planned = (per_source.withColumn("table_name", table)
               .withColumn("_sources", F.count(F.lit(1)).over(by_name)))
    status = (F.when(F.col("_sources") > 1, "name_collision")
              .when(F.col("_fmin") != F.col("_fmax"), "mixed_formats")
              .otherwise("ok"))
    return planned.select(
        "source_name", "table_name",
        F.when(F.col("_fmin") == F.col("_fmax"), F.col("_fmin")).alias("format"),
        F.col("file_count").cast("long").alias("file_count"), "total_bytes",
        status.alias("status"))


def objects_under(objects: DataFrame, root_segment: str, path: str = "file_path") -> DataFrame:
    """Objects whose path starts with ``root_segment/``, with that part removed from the path."""
    head = root_segment.rstrip("/") + "/"
    return (objects.where(F.col(path).startswith(head))
            .withColumn(path, F.expr(f"substring({path}, {len(head) + 1})")))


def reconcile(log: DataFrame, ingested: list[DataFrame], folders: list[str]) -> DataFrame:
    """Compare the landing log with the rows that were ingested from each file.

    ``ingested`` are tables with a ``source_file``; ``folders`` are the parts of
    the log that should have been ingested.  One row per file: file_path,
    state (``present``, ``deleted`` or ``not_logged``), rows_ingested, and
    consistent: a present file has rows, a deleted one has none.
    """
    rows = reduce(DataFrame.unionByName, [df.select(F.col("source_file").alias("file_path")) for df in ingested])
    counts = rows.groupBy("file_path").agg(F.count("*").alias("rows_ingested"))
    latest = log.groupBy("file_path").agg(F.max(F.struct("landed_at", "event_id", "event_type")).alias("event")).select(
        "file_path", F.when(F.col("event.event_type") == "put", "present").otherwise("deleted").alias("state"))
    files = counts.unionByName(latest, allowMissingColumns=True).groupBy("file_path").agg(
        F.coalesce(F.max("state"), F.lit("not_logged")).alias("state"),
        F.coalesce(F.sum("rows_ingested"), F.lit(0)).alias("rows_ingested"))
    name = F.substring_index("file_path", "/", -1)
    expected = reduce(Column.__or__, [F.col("file_path").startswith(f.rstrip("/") + "/") for f in folders])
    return (files.where((F.col("rows_ingested") > 0) | (expected & ~name.startswith("_") & ~name.startswith(".")))
            .withColumn("consistent", ((F.col("state") == "present") & (F.col("rows_ingested") > 0))
                        | ((F.col("state") == "deleted") & (F.col("rows_ingested") == 0))))
