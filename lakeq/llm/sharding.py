"""Deal documents to weighted shards by rendezvous hashing.

Every shard scores a record's key, and the highest score wins.  Adding a
shard therefore moves only the records that the new shard wins, and a shard
with twice the weight gets twice the records.

Defined results: a NULL key is a key like any other; rows with equal keys
share a shard; slots number the rows of a shard without gaps, in no promised
order; columns of the input that bear the name of an added column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeq.llm.common import materialise, text_of, with_columns


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard with the best score for the key: ``-weight / ln(u)``, ``u`` a hash in (0, 1)."""
    def score(shard: int, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.lit(-float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard"))

    return F.greatest(*[score(i, w) for i, w in enumerate(weights)])["shard"] if len(weights) > 1 else F.lit(0)


def number_in_shards(placed: DataFrame) -> DataFrame:
    """Add ``slot``: 0, 1, 2 and so on within each ``shard``.

    Rows are first written with the number of the task that wrote them.  Rows
    are then numbered per shard and writing task, so no task numbers more than
    one task's worth of rows, and each such run starts where the last ended.
    """
    written = materialise(placed.select(F.struct("*").alias("row"), "shard", F.spark_partition_id().alias("run")), "shards")
    runs = written.groupBy("shard", "run").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "run", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "run").orderBy(F.lit(0))) - 1
    numbered = written.withColumn("own", own).join(starts, ["shard", "run"])
    return with_columns(numbered.select("row", (F.col("start") + F.col("own")).cast("long").alias("slot")), "row", ["slot"])


def assign_shards(docs: DataFrame, key: str, weights: list[float]) -> DataFrame:
    """Each row with its ``shard`` and its ``slot`` within it."""
    placed = docs.select(F.struct("*").alias("row"), rendezvous_shard(F.col(key), weights).alias("shard"))
    return number_in_shards(with_columns(placed, "row", ["shard"]))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = docs.select("doc_id", (F.octet_length(text_of()) + 1).cast("long").alias("size"),
                         F.crc32(text_of().cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                         rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return assign_shards(digest, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
