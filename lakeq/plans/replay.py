"""A processed table and its quarantine, from which a corrected rule can bring rows back.

The first load writes accepted rows to the processed table and all others to
the quarantine.  A replay never rewrites the quarantine: it records which rows
it moves in a ledger, then appends them to the processed table.  What is still
quarantined is the quarantine less the ledger, copy by copy.

A replay may stop anywhere.  Until its name is in the list of commits its moves
don't count, and the next replay makes them anew; from then on the next replay
first publishes them again, into the same folder.  So no row comes back twice,
and none is lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.functions.columns import col_of
from lakeq.operators.clean import replicate
from lakeq.operators.quality import WEIGHT, weighted_rows
from lakeq.sources.files import write_table

LOAD = "load"


class ReplayableTable:
    """Processed rows, quarantine and ledger under one root folder; ``keys`` name the partition columns."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, keys

    def _read(self, part: str, where: Column | None = None) -> DataFrame:
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(LOAD, T.StringType())])).parquet(f"{self.root}/{part}")
        return (rows if where is None else rows.where(where)).select(*[col_of(f.name) for f in self.schema])

    def _write(self, rows: DataFrame, part: str, load: str) -> None:
        """Write the rows of one load; doing so again replaces them."""
        write_table(rows.withColumn(LOAD, F.lit(load)), f"{self.root}/{part}", "parquet", "overwrite", [*self.keys, LOAD],
                    dynamic_overwrite=True, rebalance=True)

    def _names(self, part: str) -> list[str]:
        try:
            return sorted(r.name for r in self.spark.read.schema("name string").json(f"{self.root}/{part}").collect())
        except AnalysisException:  # nothing was written yet
            return []

    def _note(self, name: str, part: str) -> None:
        self.spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").json(f"{self.root}/{part}")

    def first_load(self, rows: DataFrame, accepts: Column) -> None:
        """One copy of each distinct accepted row is processed; refused rows and surplus copies go to the quarantine."""
        # Kept, so that the rows are grouped once for both.
        weighted = (weighted_rows(rows).withColumn("_accepted", F.coalesce(accepts, F.lit(False)).cast("int"))
                    .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            self._write(weighted.where("_accepted = 1").drop("_accepted", WEIGHT), "processed", "first")
            aside = weighted.withColumn(WEIGHT, F.col(WEIGHT) - F.col("_accepted")).drop("_accepted")
            self._write(replicate(aside, WEIGHT), "quarantine", "first")
        finally:
            weighted.unpersist()

    def processed(self) -> DataFrame:
        return self._read("processed")

    def _waiting(self) -> DataFrame:
        """Distinct rows still quarantined, with their copies."""
        moved = self._names("commits")
        rows = self._read("quarantine").withColumn("_change", F.lit(1))
        if moved:
            rows = rows.unionByName(self._read("ledger", F.col(LOAD).isin(moved)).withColumn("_change", F.lit(-1)))
        return rows.groupBy(*[col_of(f.name) for f in self.schema]).agg(F.sum("_change").alias(WEIGHT)).where(f"{WEIGHT} > 0")

    def quarantined(self) -> DataFrame:
        """Rows that are still quarantined."""
        return replicate(self._waiting(), WEIGHT)

    def replay(self, name: str, accepts: Column) -> DataFrame:
        """Return the quarantined rows that ``accepts`` lets pass and the processed table lacks; a repeated name moves nothing new."""
        published = self._names("published")
        for earlier in self._names("commits"):
            if earlier not in published:
                self._publish(earlier)
        if name not in self._names("commits"):
            waiting = self._waiting().where(F.coalesce(accepts, F.lit(False))).drop(WEIGHT)
            self._write(waiting.subtract(self.processed()), "ledger", name)
            self._note(name, "commits")
            self._publish(name)
        return self._read("ledger", F.col(LOAD) == name)

    def _publish(self, name: str) -> None:
        self._write(self._read("ledger", F.col(LOAD) == name), "processed", name)
        self._note(name, "published")
