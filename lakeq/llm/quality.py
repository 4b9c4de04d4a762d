"""Quality rules whose thresholds follow the corpus instead of being fixed.

Every document is measured, quantile sketches of the measures are kept per
language and source, and a document is rejected when a measure lies far
outside the quartiles of its own group.  Sketches merge, so tasks summarise
their rows before anything is shuffled.  The fewer documents a group has, the
more its quantiles lean on those of its language, and these on the corpus.

Defined results: a NULL text counts as empty; NULL languages and sources are
groups of their own; repeated rows are judged alike; columns of the input
that bear the name of an added column are replaced; an empty table stays empty;
very long texts are measured whole.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.llm.common import let, materialise, text_of, with_columns, words

SYMBOL = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclasses.dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    A measure is far out when it exceeds the upper quartile by ``reach`` times
    the distance between the quartiles (or falls as far below the lower one,
    for the word length), plus the small slack of the measure.  Most documents
    of a group may have no symbols or repetitions at all, which leaves the
    quartiles no distance; there the documents beyond them widen the range, as
    long as they follow without a gap.  A group of ``lean`` documents counts as
    much as what it leans on; the weight changes with the square of its size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 4.0
    lean: int = 50
    sketch_k: int = 400


def _share(count: str, allowed: int, weight: int = 1) -> Column:
    """Share of the words beyond a few occurrences, which say nothing about a short text."""
    return F.greatest(F.col(count) - allowed, F.lit(0)) * weight / F.col("n_words")


# Per measure: its value from the counts, and the slack, without which a group of equal documents would accept no other.
MEASURES = {
    "word_length": (lambda: F.col("word_chars") / F.col("n_words"), 0.25),
    "symbol_share": (lambda: _share("n_symbols", 2), 0.02),
    "dup_line_share": (lambda: _share("n_dup_lines", 2, 10), 0.05),
    "repeat_share": (lambda: _share("n_repeat_words", 30), 0.05),
}
# Ranks beyond the upper quartile that may widen the range of a share.
TAILS = (0.9, 0.95)


def _repeated_words(tokens: Column) -> Column:
    """Words that stand in a 3-word window which the text holds at least twice."""
    windows = F.transform(F.slice(tokens, 3, F.greatest(F.size(tokens) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(tokens[i], tokens[i + 1], w))

    def covered(starts: Column) -> Column:
        # Each window covers three words, less where the next repeated window begins earlier.
        steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def starts(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i)["h"] == x["h"], F.lit(False))
        repeated = F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(ranked, starts), covered))

    return let(windows, count).cast("long")


def count_text(text: Column) -> dict[str, Column]:
    """The five counts of a text, each over the whole of it."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return {
        "n_words": let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("r"))),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def measure(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the counts of each document's text; ``keep`` names the input columns to carry on."""
    carried = F.struct(*[F.col(f"`{c}`") for c in (keep or docs.columns)])
    counted = docs.select(carried.alias("row"), *[c.alias(n) for n, c in count_text(text_of()).items()])
    split = counted.select("row", F.col("n_words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
                           F.col("n_words.r").alias("n_repeat_words"))
    return with_columns(split, "row", COUNTS)


def base_failed(rules: QualityRules = QualityRules()) -> Column:
    """True for texts too short or too repetitive to be judged by their group."""
    return ((F.col("n_words") < rules.min_words)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeat_percent))


def sketches(measured: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One mergeable quantile sketch per measure, for each language and source."""
    return measured.where(~base_failed(rules)).groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(value(), F.lit(rules.sketch_k)).alias(name) for name, (value, _) in MEASURES.items()])


def _with_reach(middle: Column, reach: float, slack: float) -> Callable[[Column], Column]:
    """A value of the tail, and the bound it leads to if it belongs to the group."""
    return lambda tail: F.struct(tail.alias("tail"), (tail + (tail - middle) * reach + slack).alias("bound"))


def _widen(bound: Column, next_: Column) -> Column:
    """Move a bound outwards if the next part of the tail lies within it; junk lies beyond a gap."""
    return F.when(next_["tail"] <= bound, F.greatest(bound, next_["bound"])).otherwise(bound)


def _leaning_quantile(measure: str, rank: float, lean: int) -> Column:
    """A quantile of a group, drawn to that of its language, which is drawn to that of the corpus."""
    of = lambda sketch: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(rank))
    weight = lambda n: F.col(n).cast("double") ** 2 / (F.col(n).cast("double") ** 2 + lean ** 2)
    wider = of(f"lang_{measure}") * weight("lang_n") + of(f"all_{measure}") * (1 - weight("lang_n"))
    return of(measure) * weight("n") + wider * (1 - weight("n"))


def fences(groups: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The accepted range of each measure per language and source."""
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    renamed = lambda df, tag: df.select(*[F.col(c).alias(c if c == "lang" else f"{tag}_{c}") for c in df.columns])
    by_lang = renamed(groups.groupBy("lang").agg(*merged), "lang")
    overall = renamed(groups.agg(*merged), "all")
    joined = (groups.join(by_lang.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
              .join(F.broadcast(overall)))  # one row
    bounds = []
    for name, (_, slack) in MEASURES.items():
        low, middle, high, *tails = (_leaning_quantile(name, q, rules.lean) for q in (0.25, 0.5, 0.75, *TAILS))
        margin = (high - low) * rules.reach + slack
        if name == "word_length":
            bounds += [(high + margin).alias(f"max_{name}"), (low - margin).alias(f"min_{name}")]
        else:
            widest = F.transform(F.array(*tails), _with_reach(middle, rules.reach, slack))
            bounds.append(F.aggregate(widest, high + margin, _widen).alias(f"max_{name}"))
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *bounds)


def judge(measured: DataFrame, limits: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``base_failed`` and ``kept`` by joining each document with the range of its group."""
    inside = F.col("word_length_now") >= F.col("min_word_length")
    for name in MEASURES:
        inside &= F.col(f"{name}_now") <= F.col(f"max_{name}")
    packed = measured.select(
        F.struct("*").alias("row"), "lang", "source", base_failed(rules).alias("base_failed"),
        *[F.when(F.col("n_words") > 0, value()).alias(f"{name}_now") for name, (value, _) in MEASURES.items()])
    judged = packed.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                         & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return with_columns(judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))),
                        "row", ["base_failed", "kept"])


def apply_rules(docs: DataFrame, keep: list[str] | None = None, rules: QualityRules = QualityRules()) -> DataFrame:
    """Each document with its counts and the verdict ``kept``.

    The measured table is written once, since both the sketches and the
    verdict read it.  So are the fences (one row per language and source):
    Spark then knows their size and sends them to the documents if they are small.
    """
    measured = materialise(measure(docs, keep), "quality-measured")
    limits = materialise(fences(sketches(measured, rules), rules), "quality-fences")
    return judge(measured, limits, rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = apply_rules(docs, keep=["doc_id", "lang", "source"])
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
