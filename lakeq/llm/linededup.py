"""Delete passages that an earlier document already has, line by line.

A passage is a run of lines with enough words.  Runs of shared lines are
hashed, just long enough to be a passage, and each hash points to the earliest
document that holds it, so a passage in a million documents gives a million
pairs and not their square.  Lines of such a passage go from the later
document; the first holder keeps its text.

An earlier document may also have further lines in between.  Therefore each
shared line points to its first holder too, and each such pair is aligned like
a patience diff: lines that occur once in the later document must follow the
order of the earlier one, and repeated lines join an aligned neighbour.  Blocks
aligned with one holder go if they have enough words.

Documents are ordered by id; NULL ids come first, equal ids go by a hash of
the text.  Defined results: a NULL text stays NULL; rows that repeat an id
together with its text are one document and keep the same lines; a document
that is all copied ends with no words; blank lines are never a match; an
empty table gives an empty result; columns of the input that bear the name
of an added column are replaced.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.llm.common import WORD, let, materialise, n_words, text_of, with_columns

# Fewer words in a row are ordinary phrases, headings or notices, which stay.
MIN_BLOCK_WORDS = 20


def _document() -> Column:
    """Order and identity of a document."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))


def _has_word(line: Column) -> Column:
    return F.rlike(line, F.lit(WORD))


def shared_lines(docs: DataFrame) -> DataFrame:
    """Lines that stand more than once in the corpus, by document, and where the first holder has them.

    Lines are numbered without the blank ones.  ``total`` is the number of words of the document;
    ``holder`` is NULL in the first holder itself.
    """
    # Two selects: next to posexplode, the count of the whole text would be repeated for each line.
    lines = (docs.select(_document().alias("doc"), n_words(text_of()).alias("total"),
                         F.filter(F.split(text_of(), "\n"), _has_word).alias("lines"))
             .select("doc", "total", F.posexplode("lines").alias("at", "line"))
             .select("doc", "total", "at", F.xxhash64(F.btrim("line", F.lit(" \t\r"))).alias("line_hash"),
                     n_words(F.col("line")).cast("int").alias("size")))
    # Written, so that the join deals out both of its sides itself and can split a very common line.
    first = materialise(lines.groupBy(F.col("line_hash").alias("of")).agg(
        F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).where("n > 1"), "first-holders")
    return lines.join(first, F.col("line_hash") == F.col("of")).select(
        "doc", "total", "at", "size", "line_hash",
        F.when(F.col("doc") != F.col("first.doc"), F.xxhash64("first.doc")).alias("holder"), F.col("first.at").alias("holder_at"))


def runs(at: list[int], size: list[int]) -> set[tuple[int, int]]:
    """First and last index of each run of neighbouring lines that is just long enough, and of all shorter ones.

    A run is just long enough if it has too few words without its last line, or without its first.
    Together these cover each line of any longer passage.
    """
    found = set()
    for step in (1, -1):
        for i in range(len(at)):
            k, words = i, 0
            while 0 <= k < len(at) and at[k] - at[i] == k - i and words < MIN_BLOCK_WORDS:
                words += size[k]
                found.add((min(i, k), max(i, k)))
                k += step
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[list] = [[] for _ in range(5)]
        for i in range(batch.num_rows):
            total, at, size, line = (batch.column(c)[i].as_py() for c in ("total", "at", "size", "line"))
            for first, last in sorted(runs(at, size)):
                words = sum(size[first:last + 1])
                for column, value in zip(out, (i, at[first], at[last], line[first:last + 1],
                                               words >= MIN_BLOCK_WORDS or words == total), strict=True):
                    column.append(value)
        rows = pa.array(out[0], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(rows), batch.column("hash").take(rows), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int32()),
             pa.array(out[3], pa.list_(pa.int64())), pa.array(out[4], pa.bool_())],
            ["id", "hash", "start", "stop", "lines", "enough"])


def held_passages(shared: DataFrame) -> DataFrame:
    """``passages`` of each document that an earlier one holds, as numbers of their first and last lines."""
    found = materialise(shared.select("id", "hash", "total", "at", "size", "line").mapInArrow(
        _runs, "id long, hash long, start int, stop int, lines array<long>, enough boolean").select(
        F.struct("id", "hash").alias("doc"), "start", "stop", F.xxhash64("lines").alias("run"), "enough"), "runs")
    first = materialise(found.groupBy(F.col("run").alias("of")).agg(F.min("doc").alias("first"), F.count("*").alias("n"))
                        .where("n > 1"), "first-passages")
    return (found.where("enough").join(first, F.col("run") == F.col("of")).where(F.col("doc") != F.col("first"))
            .groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("passages")))


def _longest_rise(values: list[int]) -> list[int]:
    """Indices of a longest strictly rising subsequence."""
    ends: list[int] = []
    tails: list[int] = []
    back = [-1] * len(values)
    for i, value in enumerate(values):
        k = bisect.bisect_left(ends, value)
        if k:
            back[i] = tails[k - 1]
        if k == len(ends):
            ends.append(value)
            tails.append(i)
        else:
            ends[k], tails[k] = value, i
    out = []
    i = tails[-1] if tails else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def aligned_lines(at: list[int], line: list[int], holder: list[int], holder_at: list[int]) -> set[int]:
    """The line numbers of one document that align with one of its earlier holders; ``at`` rises."""
    times = Counter(line)
    matches = defaultdict(list)
    for i, h in enumerate(holder):
        matches[h].append(i)
    aligned: set[int] = set()
    for rows in matches.values():
        once = [i for i in rows if times[line[i]] == 1] or rows
        found = {at[once[k]] for k in _longest_rise([holder_at[i] for i in once])}
        for step in (rows, rows[::-1]):  # repeated lines extend a block down, then up
            for i in step:
                if times[line[i]] > 1 and (at[i] - 1 in found or at[i] + 1 in found):
                    found.add(at[i])
        aligned |= found
    return aligned


def aligned_blocks(total: int, at: list[int], size: list[int], line: list[int], holder: list[int | None],
                   holder_at: list[int]) -> set[int]:
    """The line numbers in blocks of enough words that align with one and the same earlier document."""
    by_holder = defaultdict(list)
    for i, h in enumerate(holder):
        if h is not None:
            by_holder[h].append(i)
    words_of = dict(zip(at, size, strict=True))
    out: set[int] = set()
    for rows in by_holder.values():
        block: list[int] = []
        for k in [*sorted(aligned_lines(*([c[i] for i in rows] for c in (at, line, holder, holder_at)))), None]:
            if block and k != block[-1] + 1:
                words = sum(words_of[b] for b in block)
                if words >= MIN_BLOCK_WORDS or words == total:
                    out.update(block)
                block = []
            block.append(k)
    return out


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed = []
        columns = [batch.column(c) for c in ("total", "at", "size", "line", "holder", "holder_at", "passages")]
        for i in range(batch.num_rows):
            *lines, passages = (c[i].as_py() for c in columns)
            out = aligned_blocks(*lines)
            for passage in passages or []:
                out.update(range(passage["start"], passage["stop"] + 1))
            removed.append(sorted(out))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("hash"), pa.array(removed, pa.list_(pa.int32()))],
                                         ["id", "hash", "removed"])


def repeated_blocks(docs: DataFrame) -> DataFrame:
    """Per document with something to delete: ``doc`` and the numbers of the lines to delete."""
    fields = ("at", "size", "line_hash", "holder", "holder_at")
    # A set, so that copies of a row collapse before the shuffle; what is gathered is one document's lines.
    grouped = (shared_lines(docs).groupBy("doc", "total")
               .agg(F.sort_array(F.collect_set(F.struct(*fields))).alias("lines")))
    shared = materialise(grouped.select(
        F.col("doc.id").alias("id"), F.col("doc.hash").alias("hash"), F.col("lines.at").alias("at"),
        F.col("lines.size").alias("size"), F.col("lines.line_hash").alias("line"), F.col("lines.holder").alias("holder"),
        F.col("lines.holder_at").alias("holder_at"), "total"), "shared-lines")
    held = held_passages(shared)
    both = shared.join(held, F.struct("id", "hash") == F.col("doc"), "left").drop("doc")
    found = both.mapInArrow(_removed, "id long, hash long, removed array<int>")
    return found.where(F.size("removed") > 0).select(F.struct("id", "hash").alias("doc"), "removed")


def delete_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the passages that earlier documents hold, and ``n_removed``, the lines deleted."""
    packed = docs.select(F.struct("*").alias("row"), _document().alias("doc"))
    joined = packed.join(repeated_blocks(docs), "doc", "left")

    def remaining(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        deleted = let(F.filter(numbers, lambda i: _has_word(lines[i])),
                      lambda solid: F.transform("removed", lambda k: solid[k]))
        return F.array_join(F.transform(F.array_except(numbers, deleted), lambda i: lines[i]), "\n")

    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(let(F.split("row.text", "\n"), remaining))
    out = joined.select("row", text.alias("text"),
                        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed"))
    order = [c for c in docs.columns if c.lower() != "n_removed"]
    return with_columns(out, "row", ["text", "n_removed"]).select(*[f"`{c}`" for c in order], "n_removed")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text less the passages that earlier documents hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return delete_repeated_lines(docs).select("doc_id", "text", "n_removed")
