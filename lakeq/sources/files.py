"""File formats: reading and writing tables as Parquet, ORC, JSON Lines or CSV.

Text formats are configured so values survive a round trip unchanged:

* CSV: a header row; NULL is written as an empty field and '' as a quoted
  empty field, and the reader tells them apart; leading and trailing spaces
  are kept; embedded quotes, commas and newlines are quoted; timestamps carry
  six fractional digits and an offset.  Large files are read by many tasks.
  Fields that may hold line ends need ``multiLine="true"``, with which a file
  is read by one task; ``read_back`` sets it, as any table may hold them.  A row whose only column is NULL is an
  empty line, which CSV readers skip: single-column tables with NULLs need
  another format.
* JSON: NULL fields are written (not omitted); timestamps carry six digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.config import OUTPUT_FORMATS
from lakeq.functions.columns import col_of

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# What the CSV reader reports for an unquoted empty field, before it is
# turned into NULL.  A quoted empty field reads as ''.
CSV_NULL_MARK = "\u0000"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": CSV_NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}

JSON_READ_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "allowNonNumericNumbers": "true",
}

# Rows that one task writes at most, about, where their number is known.
ROWS_PER_TASK = 1_000_000

READ_OPTIONS = {"csv": CSV_READ_OPTIONS, "json": JSON_READ_OPTIONS, "parquet": {}, "orc": {}}
WRITE_OPTIONS = {"csv": CSV_WRITE_OPTIONS, "json": JSON_WRITE_OPTIONS, "parquet": {}, "orc": {}}


def check_format(fmt: str) -> str:
    fmt = fmt.strip().lower()
    if fmt not in OUTPUT_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {OUTPUT_FORMATS}")
    return fmt


def reader(spark: SparkSession, fmt: str, schema: T.StructType | str | None = None,
           **options: str) -> DataFrameReader:
    fmt = check_format(fmt)
    r = spark.read.format(fmt).options(**READ_OPTIONS[fmt]).options(**options)
    if schema is not None:
        r = r.schema(schema)
    elif fmt == "csv":
        r = r.option("inferSchema", "true")
    return r


def read_files(spark: SparkSession, path: str | list[str], fmt: str,
               schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """Read a folder tree (or files) of one format; CSV types are inferred unless a schema is given."""
    paths = [path] if isinstance(path, str) else list(path)
    return reader(spark, fmt, schema, **options).load(paths)


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, target: str, fmt: str, mode: str = "append",
                partition_by: list[str] | tuple[str, ...] = (), dynamic_overwrite: bool = False,
                rebalance: bool = False, n_rows: int | None = None, one_folder: bool = False, **options: str) -> None:
    """Write ``df`` under ``target`` in one of the four formats.

    Partition folders are ``name=value`` in the order given.  With
    ``dynamic_overwrite`` an overwrite replaces only the partitions this write
    touches, which makes re-running a partition's write idempotent.
    ``rebalance`` gathers the rows of each partition folder in few tasks, and
    so in few files; a large folder still gets several.  If the number of rows
    is known, ``n_rows`` does the same with all cores at work, however small
    the folders are; up to ``ROWS_PER_TASK`` rows are computed twice for that,
    more only once.  ``one_folder`` says that all rows share their partition
    values: then nothing needs gathering, and the rows are not shuffled.
    """
    fmt = check_format(fmt)
    if n_rows is not None and partition_by:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
        if one_folder:
            df = df.coalesce(tasks)
        elif n_rows > ROWS_PER_TASK:  # enough for all cores without looking at the rows first
            df = df.hint("rebalance", *[col_of(c) for c in partition_by])
        else:
            # Ranges of folders, where a hash of the row splits the large ones.
            hashed = [col_of(f.name) for f in df.schema if "map<" not in f.dataType.simpleString()]
            df = df.repartitionByRange(tasks, *[col_of(c) for c in partition_by], F.xxhash64(*hashed))
    elif rebalance and partition_by:
        df = df.hint("rebalance", *[col_of(c) for c in partition_by])
    w = df.write.format(fmt).mode(mode).options(**WRITE_OPTIONS[fmt]).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic_overwrite:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.save(target)


def read_back(spark: SparkSession, target: str, fmt: str, schema: T.StructType | None = None,
              columns: list[str] | None = None) -> DataFrame:
    """Read a written table again, optionally with a known schema and column order.

    Partition folders are discovered; with a schema, partition columns are
    typed by it.
    """
    df = reader(spark, fmt, schema, **({"multiLine": "true"} if fmt == "csv" else {})).load(target)
    if columns:
        df = df.select(*[col_of(c) for c in columns])
    return df


def read_merged(spark: SparkSession, path: str, fmt: str = "parquet",
                column_order: list[str] | None = None) -> DataFrame:
    """Read files written before and after columns were added as one table.

    Schemas of all files are merged; a column missing from a file reads as
    NULL.  ``column_order`` puts the merged columns in a given order.
    """
    df = reader(spark, fmt, None, mergeSchema="true").load(path)
    if column_order:
        rest = [c for c in df.columns if c not in column_order]
        df = df.select(*[col_of(c) for c in list(column_order) + rest])
    return df
