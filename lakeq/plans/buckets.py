"""A table that upserts change bucket by bucket.

Every bucket is a folder of Parquet files.  A merge reads only the buckets that
its rows fall into, writes them anew into a folder of its own, and then notes in
one file which buckets are found there now.  Readers go by these notes, so they
see a merge as a whole or not at all, and those still reading keep their files.
A merge that stops before its note is written has changed nothing and can be
repeated.  Merges run one after the other.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.functions.columns import col_of
from lakeq.operators.versions import latest_by_key
from lakeq.sources.files import write_table

BUCKET = "in_bucket"
PART = "in_file"
NOTE = "merge long, bucket long, folder string"
IDS_PER_BUCKET = 10_000_000
FILES_PER_BUCKET = 8  # written side by side, as a merge may touch a single bucket


def id_ranges(column: str, width: int = IDS_PER_BUCKET) -> Column:
    """Buckets of ``width`` neighbouring ids.

    Where ids rise with time, new rows and their corrections share few buckets,
    while a hash would spread each merge over all of them.
    """
    return F.coalesce(F.floor(col_of(column) / width), F.lit(-1)).cast("long")


class BucketedTable:
    """The latest version of each key, under one root folder; ``bucket`` depends on the keys only."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], order: list[str], bucket: Column):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.order, self.bucket = keys, order, bucket

    def _places(self) -> tuple[int, dict[int, str]]:
        """Number of the latest merge, and the folder of each bucket after it."""
        try:
            notes = self.spark.read.schema(NOTE).parquet(f"{self.root}/notes")
        except AnalysisException:  # nothing was merged yet
            return 0, {}
        latest = notes.groupBy("bucket").agg(F.max("merge").alias("merge"), F.max_by("folder", "merge").alias("folder")).collect()
        return max(r.merge for r in latest), {r.bucket: r.folder for r in latest}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def merge(self, updates: DataFrame) -> int:
        """Take in new and changed rows; returns how many buckets were rewritten.

        Older versions are ignored, so the same rows may come again and in any order.
        """
        number, folders = self._places()
        touched = [r[0] for r in updates.select(self.bucket).distinct().collect()]  # no longer than the list of buckets
        if touched:
            written = f"merges/{uuid.uuid4().hex}"
            # The updates are reduced to a row per key first.  Then all rows are dealt out once, as their files need it,
            # and versions of a key meet there.
            latest = latest_by_key(updates.select(*[col_of(f.name) for f in self.schema]), self.keys, self.order)
            part = F.pmod(F.xxhash64(*[col_of(k) for k in self.keys]), F.lit(FILES_PER_BUCKET))
            dealt = (self._read([folders[b] for b in touched if b in folders]).unionByName(latest)
                     .withColumn(BUCKET, self.bucket).withColumn(PART, part).repartition(BUCKET, PART))
            write_table(latest_by_key(dealt, [BUCKET, PART, *self.keys], self.order).drop(PART),
                        f"{self.root}/{written}", "parquet", partition_by=[BUCKET])
            note = pa.table({"merge": [number + 1] * len(touched), "bucket": touched, "folder": [f"{written}/{BUCKET}={b}" for b in touched]})
            # One file, so that it appears as a whole.
            self.spark.createDataFrame(note, NOTE).coalesce(1).write.mode("append").parquet(f"{self.root}/notes")
        return len(touched)

    def buckets(self) -> int:
        """How many buckets the table has."""
        return len(self._places()[1])

    def rows(self) -> DataFrame:
        """All rows as of the latest merge."""
        return self._read(list(self._places()[1].values()))
