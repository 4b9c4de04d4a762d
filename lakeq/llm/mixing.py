"""Mix sources to target weights by repeating and thinning their documents.

Each source gets a share of the words of the mix in proportion to its weight,
but never more than a fixed number of repeats of itself; what a capped source
cannot take goes to the others.  A document then appears ``floor(rate)``
times, and once more with the probability of the remaining fraction, decided
by a hash of the document, so that reruns give the same mix.  Of several seeds
each source takes the one whose draws come nearest to its target.

Defined results: a NULL text has no words; a NULL source is a source of its
own, ordered last; rows that repeat an id together with its text share one
draw; an empty table gives an empty mix; columns of the input that bear the
name of an added column are replaced.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeq.llm.common import materialise, n_words, text_of, with_columns


@dataclasses.dataclass(frozen=True)
class MixRules:
    """Weights go to the sources in code point order, and start again after the last."""

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    share: float = 1.5          # words of the mix, as a multiple of all words
    max_repeats: float = 2.0    # words taken of a source, as a multiple of its own
    seed: int = 20_240_601
    seeds: int = 32             # seeds that each source tries


def source_targets(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Size and target of each source, in words; ``docs`` have ``source`` and ``size``.

    The windows below run over one row per source, not over documents.
    """
    totals = materialise(docs.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    ranks = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, rules.weights))
    weighed = totals.select("source", "source_size",
                            weights[(F.row_number().over(ranks) - 1) % len(rules.weights)].alias("weight"),
                            (F.col("source_size") * rules.max_repeats).alias("cap"))
    # The sources with the lowest cap for their weight reach it first.  One is capped
    # if the rest of the mix, shared by weight from this source on, would exceed its cap.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    taken, used = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("cap", "weight"))
    total = F.sum("source_size").over(everything) * rules.share
    level = (total - taken) / (F.sum("weight").over(everything) - used)
    capped = weighed.select("*", total.alias("total"), (F.col("cap") <= level * F.col("weight")).alias("full"))
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return capped.select("source", "source_size",
                         F.when(F.col("full"), F.col("cap"))
                         .otherwise(F.try_divide(rest * F.col("weight"), open_weight)).alias("target"))


def _copies(seed: Column) -> Column:
    """Copies of a document (``key``) in the mix: the whole part of its source's rate, and one more by chance."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(seed, "key"), 11) / float(1 << 53)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def source_plans(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Size, target and ``seed`` of each source (named ``of``)."""
    sized = materialise(docs.select("source", n_words(text_of()).alias("size"), F.xxhash64("doc_id", "text").alias("key")), "document-sizes")
    targets = materialise(source_targets(sized, rules), "source-targets").withColumnRenamed("source", "of")
    tried = [F.lit(rules.seed + i) for i in range(rules.seeds)]
    drawn = (sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "source_size", "target")
             .agg(F.array(*[F.sum(F.col("size") * _copies(seed)) for seed in tried]).alias("taken")))
    nearest = F.array_min(F.transform("taken", lambda n, i: F.struct(F.abs(n - F.col("target")).alias("off"), (i + rules.seed).alias("seed"))))
    return materialise(drawn.select("of", "source_size", "target", nearest["seed"].alias("seed")), "source-plans")


def plan_mix(docs: DataFrame, keep: list[str] | None = None, rules: MixRules = MixRules()) -> DataFrame:
    """Each document with its size, its source's size and target, and its number of ``copies`` in the mix."""
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in (keep or docs.columns)]).alias("row"), "source",
                        n_words(text_of()).alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    joined = sized.join(source_plans(docs, rules), F.col("source").eqNullSafe(F.col("of")), "left")
    return with_columns(joined.select("row", "size", "source_size", "target", _copies(F.col("seed")).alias("copies")), "row",
                        ["size", "source_size", "target", "copies"])


def mix(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """The mixed corpus: every document as often as the plan says, with the columns of the input."""
    planned = plan_mix(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"), ["row"], rules)
    return (planned.where(F.col("copies") > 0)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    planned = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
