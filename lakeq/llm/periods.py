"""Find periodic runs of words, and shorten them to their first period.

A run is a stretch of consecutive words that repeats itself with period ``p``
at least four times over, cannot be extended on either side, and has no
smaller period.  Documents are cut into overlapping tiles, one set for short
periods and one for each further octave (periods from ``2^k`` to below
``2^(k+1)``), whose tiles are longer in proportion.  Tiles are searched
independently: in the Z-function of a boundary, which says how many words
after it come again ``p`` words later, each run of the octave stands out at
one boundary at least.  The parts that tiles find are then shuffled by text
and period and stitched together where they overlap by a period.

Work grows with the length of a text times the number of its octaves, and no
group holds more than the parts of one text.

Defined results: a NULL or empty text has no words and no runs; equal texts
share their runs, so repeated rows get equal results; an empty table stays
empty; input columns named like the added ones are replaced.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeq.llm.common import materialise, text_of, with_columns, words


@dataclasses.dataclass(frozen=True)
class RunRules:
    """``short`` periods (a power of two, exclusive) share one set of tiles; ``min_words`` is the least length of a run."""

    repeats: int = 4
    min_words: int = 6
    short: int = 256


def _agree(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal those one period later."""
    total, size = 0, 64
    while True:
        low = at if step > 0 else at - size + 1
        high = min(low + size, len(words) - period)
        low = max(low, 0)
        same = words[low:high] == words[low + period:high + period]
        different = np.flatnonzero(~same[::step])
        if len(different):
            return total + int(different[0])
        total += max(high - low, 0)
        if high - low < size:
            return total
        at, size = at + step * size, 2 * size


def runs_of(words: np.ndarray, lowest: int, highest: int, repeats: int = 4) -> Iterator[tuple[int, int, int]]:
    """Runs (start, end, period) in an array of numbers, for periods from ``lowest`` to below ``highest``."""
    span = 1
    # A hash of the words [i, i + 2 * span) at each i; equal stretches have equal hashes.
    hashes = _joined(words.astype(np.uint64), 1)
    while span < highest and len(hashes) > span:
        if span >= lowest:
            # Row j holds the boundary j * span and the places after it; periods lead to the row below.
            rows = hashes[:len(hashes) // span * span].reshape(-1, span)
            tail = np.resize(hashes[len(rows) * span:], span) if len(hashes) % span else None
            below = rows[1:] if tail is None else np.vstack([rows[1:], tail])
            again = below == rows[:len(below), :1]
            if tail is not None:
                again[-1, len(hashes) % span:] = False
            found = np.flatnonzero(again.any(axis=1))
            period = span + again[found].argmax(axis=1)
            # Neighbouring boundaries with the same period lie in the same run.
            first = np.ones(len(found), dtype=bool)
            first[1:] = (np.diff(found) > 1) | (np.diff(period) != 0)
            for at, p in zip((found[first] * span).tolist(), period[first].tolist(), strict=True):
                if (hashes[at + 1:at + span] == hashes[at]).any():
                    continue  # the words have a smaller period
                start = at - _agree(words, at - 1, p, -1)
                end = at + _agree(words, at, p, 1) + p
                if end - start >= repeats * p:
                    yield start, end, p
        hashes = _joined(hashes, 2 * span)
        span *= 2


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of stretches twice as long: of each one with that ``width`` words later."""
    left, right = hashes[:-width], hashes[width:]
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def _tiles(numbers: Column, lowest: Column, rules: RunRules) -> Column:
    """The tiles of a text for the periods from ``lowest`` on; two neighbours share enough words to hold any run whole or in part."""
    highest = F.when(lowest == 1, rules.short).otherwise(2 * lowest)
    shared = highest * rules.repeats
    starts = F.sequence(F.lit(0), F.greatest(F.size(numbers) - shared - 1, F.lit(0)), 3 * shared)
    return F.transform(starts, lambda start: F.struct(
        lowest.alias("lowest"), highest.alias("highest"), start.alias("start"), F.slice(numbers, start + 1, 4 * shared).alias("words")))


def _parts(texts: DataFrame, rules: RunRules) -> DataFrame:
    """What the tiles of each text hold of its runs: ``text_key``, ``period``, ``start`` and ``end``."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, lowest, highest, start, words in batch.itertuples(index=False):
                found = [(key, p, start + a, start + b) for a, b, p in runs_of(words, lowest, highest, rules.repeats)]
                if found:
                    yield pd.DataFrame(found, columns=["text_key", "period", "start", "end"])

    numbers = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    octaves = F.filter(F.array(F.lit(1), *[F.lit(1 << k) for k in range(rules.short.bit_length() - 1, 26)]),
                       lambda lowest: lowest * F.lit(rules.repeats).cast("long") <= F.size("numbers"))
    return (texts.select(F.md5("text").alias("text_key"), numbers.alias("numbers"))
            .select("text_key", "numbers", F.explode(octaves).alias("lowest"))
            .select("text_key", F.explode(_tiles(F.col("numbers"), F.col("lowest"), rules)).alias("tile"))
            .select("text_key", "tile.lowest", "tile.highest", "tile.start", "tile.words")
            .mapInPandas(search, "text_key string, period long, start long, end long"))


def _stitched(parts: DataFrame, rules: RunRules) -> DataFrame:
    """Whole runs from their parts: two parts with the same period belong together if they share a period."""
    before = Window.partitionBy("text_key", "period").orderBy("start")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (parts.groupBy("text_key", "period", "start").agg(F.max("end").alias("end"))
            .withColumn("new", F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(before))
            .groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .where(F.col("end") - F.col("start") >= rules.min_words))


def collapse_runs(docs: DataFrame, column: str = "text", rules: RunRules = RunRules()) -> DataFrame:
    """Add ``runs`` and ``collapsed``: the words that no run holds after its first period, joined by spaces.

    ``runs`` has the ``start``, ``period`` and ``length`` of each run, in this order.
    """
    whole = materialise(_stitched(_parts(docs.select(text_of(column).alias("text")), rules), rules), "periodic-runs")
    # Between the stretches to drop, which may overlap, lie those to keep.
    drops = Window.partitionBy("text_key").orderBy("from", "end").rowsBetween(Window.unboundedPreceding, -1)
    per_text = (whole.withColumn("from", F.col("start") + F.col("period"))
                .withColumn("kept", F.coalesce(F.max("end").over(drops), F.lit(0)))
                .groupBy(F.col("text_key").alias("of"))
                .agg(F.sort_array(F.collect_list(F.struct("start", "period", (F.col("end") - F.col("start")).alias("length")))).alias("runs"),
                     F.sort_array(F.collect_list(F.when(F.col("from") > F.col("kept"), F.struct("kept", "from")))).alias("between"),
                     F.max("end").alias("last")))
    joined = (docs.select(F.struct("*").alias("row"), F.md5(text_of(column)).alias("text_key"))
              .join(per_text, F.col("text_key") == F.col("of"), "left")
              .withColumn("words", words(text_of(F.col("row")[column]))))
    piece = lambda first, end: F.slice("words", (first + 1).cast("int"), F.greatest(end - first, F.lit(0)).cast("int"))
    kept = F.concat(F.flatten(F.transform("between", lambda b: piece(b["kept"], b["from"]))), piece(F.col("last"), F.size("words")))
    added = joined.select("row", F.coalesce("runs", F.array().cast(per_text.schema["runs"].dataType)).alias("runs"),
                          F.array_join(F.coalesce(kept, "words"), " ").alias("collapsed"))
    return with_columns(added, "row", ["runs", "collapsed"])
