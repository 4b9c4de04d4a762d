"""A monthly revenue table that follows the landing of transaction files.

Each run reads the files that are new, merges their complete rows into the
current version of every transaction, and sums these up again by month.  A
correction thus replaces what it corrects, and the order of files doesn't
matter.  The versions lie in buckets of ids, of which a batch rewrites those it
touches.  A batch that is replayed after a stop merges the same rows again,
which changes nothing, and replaces its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.operators.analytics import month_start
from lakeq.operators.clean import drop_incomplete
from lakeq.plans.buckets import BucketedTable, id_ranges
from lakeq.streaming.incremental import IncrementalSource

ORDER = ["ingested_at", "source_file", "amount", "transaction_date"]


class RevenueMart:
    """The stored summary and what it is built from, under one root folder."""

    def __init__(self, spark: SparkSession, source: IncrementalSource, root: str):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.versions = BucketedTable(spark, f"{self.root}/versions", source.schema, ["transaction_id"], ORDER, id_ranges("transaction_id"))

    def _merge(self, batch: DataFrame, number: int) -> None:
        self.versions.merge(drop_incomplete(batch))
        (self.versions.rows().groupBy(month_start(F.col("transaction_date")).alias("month"))
         .agg(F.count("*").alias("sales"), F.sum("amount").alias("revenue")).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/summary/batch={number}"))

    def update(self) -> None:
        """Take in the files that landed since the last update."""
        stream = self.source.reader(self.spark, stream=True).load(self.source.path)
        (stream.writeStream.foreachBatch(self._merge).option("checkpointLocation", f"{self.root}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def summary(self) -> DataFrame:
        """Month, counted sales and their revenue, as of the last update."""
        every = self.spark.read.parquet(f"{self.root}/summary")
        return every.where(F.col("batch") == every.agg(F.max("batch")).first()[0]).select("month", "sales", "revenue")
