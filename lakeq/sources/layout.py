"""The files behind tables: merge small ones, and lay rows out so that lookups read few."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.functions.columns import col_of
from lakeq.session import keep_table
from lakeq.sources import catalog

FILE = "_metadata.file_path"


def files_per_partition(table: DataFrame, keys: list[str]) -> DataFrame:
    """Partition keys, ``row_count``, ``files``, and ``largest``, the most rows of one file."""
    per_file = table.groupBy(*keys, F.col(FILE).alias("file")).agg(F.count("*").alias("n"))
    return per_file.groupBy(*keys).agg(F.sum("n").alias("row_count"), F.count("*").alias("files"), F.max("n").alias("largest"))


def compact_partitions(spark: SparkSession, db: str, table: str, target: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Merge the small files of a partitioned Parquet table; returns the partitions rewritten, as they were before.

    A partition is left alone if it has less than twice the files it needs and
    none is too large.  The others are written anew under the new folder
    ``target``, and then the catalog is told, one partition at a time.  So
    readers of the table see the old files or the new ones, a run that fails
    changes nothing they see, and the old files stay for those still reading.
    """
    keys, rows = catalog.partition_columns(spark, db, table), catalog.read_table(spark, db, table)
    needed = F.ceil(F.col("row_count") / rows_per_file)
    chosen = keep_table(files_per_partition(rows, keys).where(
        (F.col("files") >= 2 * needed) | (F.col("largest") > rows_per_file)), "partitions_to_compact")
    touched = chosen.collect()  # of the size of the catalog's own list
    if not touched:
        return chosen
    # The place of each row in its partition says which of the new files gets it.
    order = Window.partitionBy(*keys).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = keep_table(rows.groupBy(*keys, F.col(FILE).alias("file")).agg(F.count("*").alias("n")).join(chosen.select(*keys), keys, "left_semi")
                        .withColumn("start", F.coalesce(F.sum("n").over(order), F.lit(0)))
                        .select("file", "start"), "file_starts")
    placed = (rows.select("*", F.col(FILE).alias("file"), F.col("_metadata.row_index").alias("at")).join(starts, "file")
              .withColumn("part", F.floor((F.col("start") + F.col("at")) / rows_per_file)))
    n_files = sum(-(-r["row_count"] // rows_per_file) for r in touched)
    (placed.repartition(n_files, *keys, "part").drop("file", "start", "at", "part")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy(*keys).parquet(target))
    for r in touched:
        values = {k: r[k] for k in keys}
        spec = ", ".join(f"{catalog.quote(k)} = {v if isinstance(v, int) else catalog.sql_text(v)}" for k, v in values.items())
        folder = "/".join(f"{k}={v}" for k, v in values.items())
        spark.sql(f"ALTER TABLE {catalog.qualified(db, table)} PARTITION ({spec}) SET LOCATION {catalog.sql_text(f'{target}/{folder}')}")
    spark.catalog.refreshTable(f"{db}.{table}")
    return chosen


def _number(df: DataFrame, column: str) -> Column:
    """A date as its number of days, a number as it is."""
    return F.unix_date(column) if isinstance(df.schema[column].dataType, T.DateType) else F.col(column).cast("double")


def _below(value: Column) -> Callable[[Column], Column]:
    return lambda edge: edge < value


def _holds(value: Column) -> Callable[[Column], Column]:
    return lambda span: value.between(span["least"], span["greatest"])


def write_clustered(df: DataFrame, target: str, columns: list[str], files: int = 96, bits: int = 5) -> None:
    """Write ``files`` files of near rows, so that a lookup by any of the number or date ``columns`` reads few of them.

    Each column is cut into ``2 ** bits`` bands with about equally many rows,
    and cells of the grid are ordered along a Z-shaped curve, which takes one
    bit of each column in turn.  Files are ranges of that order.
    """
    cuts = [i / 2 ** bits for i in range(1, 2 ** bits)]
    edges = df.agg(*[F.percentile_approx(_number(df, c), cuts, 10_000).alias(c) for c in columns]).first()
    curve = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        band = F.coalesce(F.array_size(F.filter(F.lit(sorted(set(edges[c] or [0]))), _below(_number(df, c)))), F.lit(0))
        for bit in range(bits):
            place = bit * len(columns) + i
            curve = curve.bitwiseOR(F.shiftleft(F.shiftright(band, bit).bitwiseAND(F.lit(1)).cast("long"), place))
    (df.withColumn("_curve", curve).repartitionByRange(files, "_curve", *columns, F.xxhash64(*[col_of(c) for c in df.columns]))
     .drop("_curve").write.parquet(target))


def lookup_costs(table: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows, files, distinct values, and the mean share of files whose range holds a value."""
    out = None
    for c in columns:
        ranges = table.groupBy(F.col(FILE).alias("file")).agg(F.min(c).alias("least"), F.max(c).alias("greatest"), F.count("*").alias("n"))
        held = ranges.agg(F.collect_list(F.struct("least", "greatest")).alias("ranges"), F.sum("n").alias("row_count"))  # a row per file
        reads = F.size(F.filter("ranges", _holds(F.col(c))))
        cost = (table.select(c).where(F.col(c).isNotNull()).distinct().join(F.broadcast(held))
                .groupBy("row_count", F.size("ranges").cast("long").alias("file_count"))
                .agg(F.count("*").alias("value_count"), F.sum(reads).alias("reads"))
                .select(F.lit(c).alias("column_name"), "row_count", "file_count", "value_count",
                        (F.col("reads") / F.col("value_count") / F.col("file_count")).alias("mean_share_read")))
        out = cost if out is None else out.unionByName(cost)
    return out
