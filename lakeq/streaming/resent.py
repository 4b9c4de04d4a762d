"""Drop rows that were sent again in later files, with a bounded memory.

Each run takes in the files that are new.  Beside its output it writes what it
must remember: for each content the latest landing, as long as that lies within
the window.  Output and memory are written under the number of the batch, so a
batch that is repeated after a stop starts from the same memory and replaces its
own files.  Files must arrive in the order of their landing; how many of them
one run reads makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeq.session import keep_table
from lakeq.streaming.incremental import IncrementalSource


class ResentFilter:
    """Rows whose ``content`` columns did not land within ``days`` before; NULL equals NULL, and NaN equals NaN.

    ``landed`` is the landing instant.  Of equal contents that landed at one
    instant, the row with the least ``tie`` stays.
    """

    def __init__(self, spark: SparkSession, source: IncrementalSource, root: str, content: list[str], landed: str, tie: str, days: int = 30):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.content, self.landed, self.tie, self.days = content, landed, tie, days

    def _filter(self, batch: DataFrame, number: int) -> None:
        known = F.struct(*self.content)
        rest = [c for c in batch.columns if c not in (*self.content, self.landed, self.tie)]
        # One row per content and landing, so that a content has few rows however often it was sent.
        first = keep_table(batch.groupBy(*self.content, self.landed).agg(F.min(F.struct(self.tie, *rest)).alias("row")), "landed_contents")
        seen = first.select(*self.content, self.landed, "row", F.lit(True).alias("new"))
        if number:
            memory = self.spark.read.parquet(f"{self.root}/memory/{number - 1}")
            seen = seen.unionByName(memory.withColumn("new", F.lit(False)), allowMissingColumns=True)
        before = F.lag(self.landed).over(Window.partitionBy(known).orderBy(self.landed, "new"))
        again = F.coalesce(F.col(self.landed) <= before + F.expr(f"INTERVAL {self.days * 24} HOURS"), F.lit(False))
        kept = seen.withColumn("again", again).where("new AND NOT again").select(*self.content, self.landed, "row.*").select(batch.columns)
        kept.write.mode("overwrite").parquet(f"{self.root}/kept/batch={number}")
        latest = seen.agg(F.max(self.landed)).first()[0]
        since = F.lit(latest) - F.expr(f"INTERVAL {self.days * 24} HOURS")
        (seen.groupBy(*self.content).agg(F.max(self.landed).alias(self.landed)).where(F.col(self.landed) >= since)
         .write.mode("overwrite").parquet(f"{self.root}/memory/{number}"))

    def update(self) -> None:
        """Take in the files that landed since the last update."""
        stream = self.source.reader(self.spark, stream=True).load(self.source.path)
        (stream.writeStream.foreachBatch(self._filter).option("checkpointLocation", f"{self.root}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def kept(self) -> DataFrame:
        """All rows kept so far."""
        return self.spark.read.schema(self.source.schema).parquet(f"{self.root}/kept").select(self.source.schema.names)
