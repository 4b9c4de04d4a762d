"""Score documents for quality with a factorisation machine.

The machine sees a text's words, hashed and scaled to length one, next to
traits of its structure (marks, capitals, repetition, lengths) and numeric
metadata, each as one of a few levels.  It learns a weight per input and a
short vector per input; the product of two vectors weighs that pair, so that
combinations count which training showed rarely.  A score takes time in
proportion to the words, since the sum over all pairs of inputs equals half
the difference between the square of their sum and the sum of their squares.

Training uses up to ``ClassifierRules.sample`` labelled documents, picked by
a hash of their id.  Scoring reads every text whole and runs within the JVM.

Defined results: a NULL text counts as empty, and empty texts get a score from
their traits; repeated rows get equal scores; a repeated label trains as often
as it comes, and NULL labels don't; without any labelled document every score
is 0.5; an empty table stays empty; an input column named ``score`` is replaced.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.llm.common import let, materialise, text_of, with_columns, words


@dataclasses.dataclass(frozen=True)
class ClassifierRules:
    """``metadata`` names numeric columns of the documents; ``good`` is the score from which a document counts as good."""

    sample: int = 8_000
    word_buckets: int = 1024
    trait_buckets: int = 512
    factors: int = 4
    rounds: int = 30
    step: float = 0.1
    penalty: float = 1e-4
    seed: int = 7
    metadata: tuple[str, ...] = ("n_chars",)
    good: float = 0.7


def _level(name: str, value: Column) -> Column:
    """A trait as a word of its own: its name and the size of its value, in powers of two."""
    return F.concat(F.lit(f"{name}="), F.floor(F.log2(1 + F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)))).cast("string"))


def _traits(text: Column, tokens: Column, metadata: tuple[str, ...]) -> Column:
    """Structure of a text, mostly as percentages, and the metadata of its document."""
    n_words, n_chars = F.greatest(F.size(tokens), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    return F.array(
        _level("words", F.size(tokens)),
        _level("word length", 4 * n_chars / n_words),
        _level("marks", 100 * F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")) / n_words),
        _level("capitals", 100 * F.regexp_count(text, F.lit(r"\p{Lu}")) / n_chars),
        _level("repeated words", 100 * (n_words - F.size(F.array_distinct(tokens))) / n_words),
        *[_level(name, F.col(f"`{name}`").cast("double")) for name in metadata])


def _inputs(docs: DataFrame, rules: ClassifierRules) -> DataFrame:
    """Each document as the struct ``row``, with its words and traits."""
    return docs.select(
        F.struct("*").alias("row"),
        let(words(text_of()), lambda w: F.struct(w.alias("words"), _traits(text_of(), w, rules.metadata).alias("traits"))).alias("i"),
    ).select("row", "i.words", "i.traits")


def fit(docs: DataFrame, labels: DataFrame, rules: ClassifierRules = ClassifierRules()) -> PipelineModel | None:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1); None if no document has a label."""
    picked = (labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("of"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("of"), "label").limit(rules.sample))
    rows = materialise(_inputs(docs.join(picked, F.col("doc_id") == F.col("of")), rules)
                       .select("words", "traits", "row.label"), "classifier-sample")
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=rules.word_buckets),
        Normalizer(inputCol="counts", outputCol="direction"),
        HashingTF(inputCol="traits", outputCol="levels", numFeatures=rules.trait_buckets, binary=True),
        VectorAssembler(inputCols=["direction", "levels"], outputCol="features"),
        FMClassifier(factorSize=rules.factors, maxIter=rules.rounds, stepSize=rules.step, regParam=rules.penalty, seed=rules.seed),
    ]).fit(rows)


def score(docs: DataFrame, model: PipelineModel | None, rules: ClassifierRules = ClassifierRules()) -> DataFrame:
    """Add ``score``, the likelihood that a document is good."""
    if model is None:
        return with_columns(docs.select(F.struct("*").alias("row"), F.lit(0.5).alias("score")), "row", ["score"])
    scored = model.transform(_inputs(docs, rules)).select("row", vector_to_array("probability")[1].alias("score"))
    return with_columns(scored, "row", ["score"])


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels only test the classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    rules = ClassifierRules()
    return score(docs, fit(docs, labels, rules), rules).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= rules.good).cast("int").alias("predicted"))
