"""Pack documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces.  Pieces are
packed best-fit in order of decreasing length: each goes into the open
sequence that it leaves the least room in.  If none fits, a sequence of the
length with the least cost per word is opened.  In the end each sequence
shrinks to the shortest permitted length that holds what is in it.

Tasks pack their rows in batches of bounded size, so no task needs more
memory when the corpus grows; a batch leaves at most a few sequences
partly filled.

Defined results: texts without words (NULL, empty) have nothing to train on
and yield no piece; repeated rows are packed as often as they come; an empty
table gives an empty result; columns of the input that bear the name of an
added column are replaced.
"""

from __future__ import annotations

import bisect
import dataclasses
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeq.llm.common import WORD

PIECE_COLUMNS = T.StructType([
    T.StructField("sequence_id", T.LongType()), T.StructField("sequence_length", T.IntegerType()),
    T.StructField("position", T.IntegerType()), T.StructField("piece", T.IntegerType()),
    T.StructField("n_words", T.IntegerType())])


@dataclasses.dataclass(frozen=True)
class PackRules:
    """Lengths are in words.  A sequence costs its length, a fixed overhead, and attention that grows with the square."""

    lengths: tuple[int, ...] = (512, 1024, 2048, 4096)
    overhead: float = 64.0
    attention_span: float = 16_384.0
    batch_chars: int = 16_000_000

    def cost(self, length: int) -> float:
        return self.overhead + length + length * length / self.attention_span


def best_fit(sizes: list[int], rules: PackRules) -> list[tuple[int, int, int]]:
    """Sequence number, its final length and the position in it for each size; no size exceeds the longest length."""
    lengths = sorted(rules.lengths)
    room: list[tuple[int, int]] = []  # of the open sequences: room left, number
    held: list[list[int]] = []
    left = sum(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        at = bisect.bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            # What the remaining pieces cannot fill is wasted, so it does not lower the cost per word.
            free = min((n for n in lengths if n >= size), key=lambda n: rules.cost(n) / min(n, left))
            number = len(held)
            held.append([])
        held[number].append(item)
        if free > size:
            bisect.insort(room, (free - size, number))
        left -= size
    placed: list[tuple[int, int, int]] = [(0, 0, 0)] * len(sizes)
    for number, items in enumerate(held):
        used = sum(sizes[i] for i in items)
        final = next(n for n in lengths if n >= used)
        for position, i in enumerate(items):
            placed[i] = (number, final, position)
    return placed


def pack(docs: DataFrame, keep: list[str] | None = None, rules: PackRules = PackRules()) -> DataFrame:
    """One row per piece of a document: its sequence, the sequence's length, and its place in the sequence.

    ``text``, if kept, holds the piece's own part of the text; the pieces of a
    document joined in order give back the text from its first word on.
    """
    names = [c for c in (keep or docs.columns) if c.lower() not in {f.name for f in PIECE_COLUMNS}]
    schema = T.StructType([docs.schema[c] for c in names] + PIECE_COLUMNS.fields)
    longest = max(rules.lengths)
    space = WORD.replace("[^", "[")
    pieces_of = re.compile(f"(?:{WORD}{space[:-1]}*){{1,{longest}}}")
    word = re.compile(WORD)
    carried = [n for n in names if n != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held: list[pa.Table] = []
        chars = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            if held:
                rows = pa.concat_tables(held)
                placed = best_fit(rows["n_words"].to_pylist(), rules)
                rows = (rows.append_column("sequence_id", pa.array([first + p[0] for p in placed], pa.int64()))
                        .append_column("sequence_length", pa.array([p[1] for p in placed], pa.int32()))
                        .append_column("position", pa.array([p[2] for p in placed], pa.int32())))
                first += 1 + max(p[0] for p in placed)
                held.clear()
                yield from rows.select(schema.names).to_batches()

        for batch in batches:
            source, piece, counts, texts = [], [], [], []
            column = batch.column("text")
            for at in range(batch.num_rows):
                text = column[at].as_py()
                if not text:
                    continue
                n = len(word.findall(text))
                parts = [text] if 0 < n <= longest else pieces_of.findall(text) if n else []
                for i, part in enumerate(parts):
                    source.append(at)
                    piece.append(i)
                    counts.append(min(longest, n - i * longest))
                    texts.append(part)
                chars += len(text)
            if source:
                # Other columns are copied for each piece as they are; of the text, a piece has its own part.
                rows = batch.select(carried).take(pa.array(source))
                made = {"text": pa.array(texts, column.type), "piece": pa.array(piece, pa.int32()),
                        "n_words": pa.array(counts, pa.int32())}
                held.append(pa.table(dict(zip(carried, rows.columns, strict=True)) | made))
            if chars >= rules.batch_chars:
                yield from flush()
                chars = 0
        yield from flush()

    needed = list(dict.fromkeys([*names, "text"]))
    return docs.select(*[f"`{c}`" for c in needed]).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and place of every document."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
