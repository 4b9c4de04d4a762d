"""From raw documents to training sequences.

Five stages, each over everything the one before it kept: reject documents of
poor quality, delete passages that earlier documents have, keep one document
of each group of near duplicates, mix the sources to their target weights,
and pack the mix into training sequences.  Every stage is written as Parquet
and read back, so a lost executor never repeats an earlier stage.  Columns that
the documents have beside the usual ones pass all stages, whatever their names;
only ``text`` and ``n_chars`` change.  An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.llm import linededup, mixing, neardup, packing, quality
from lakeq.llm.common import WORD, materialise


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the quality rules of their language and source."""
    packed = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    return quality.apply_rules(packed, ["row", "lang", "source"]).where("kept").select("row.*")


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those that were copies throughout go."""
    rest = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"])
    cut = linededup.delete_repeated_lines(docs.select("doc_id", "text", rest.alias("row")))
    changed = F.col("n_removed") > 0
    now = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return (cut.where(~changed | F.rlike("text", F.lit(WORD)))
            .select(*[now.get(c, F.col("row")[c]).alias(c) for c in docs.columns]))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its wording."""
    return neardup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out until the sources have their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences, with their texts and places."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", delete_repeated_passages),
    ("near duplicates", keep_one_near_duplicate),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
