"""Helpers the corpus operators share: words, bound expressions, written tables, split groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeq.session import run_folder

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str | Column = "text") -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def n_words(text: Column) -> Column:
    """The number of words of a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the cluster's shared folder and read it back.

    This cuts the lineage: what follows survives the loss of executors without
    repeating the work before, and always sees the same rows.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, row: str, added: list[str]) -> DataFrame:
    """Unpack the struct column ``row`` and append ``added``, which replace columns of the same name."""
    names = {a.lower() for a in added}
    kept = [F.col(row)[f.name].alias(f.name) for f in df.schema[row].dataType if f.name.lower() not in names]
    return df.select(*kept, *added)


def pair_blocks(members: DataFrame, group: str, order: str, size: int, weight: Column) -> DataFrame:
    """Spread each group over tasks such that every two of its members meet in exactly one task.

    A group whose members weigh ``n`` together falls into ``ceil(n / size)``
    blocks by a hash of ``order``; a task gets one block, or two different
    ones.  Adds ``block`` (the row's own), ``left`` and ``right`` (the task's
    two blocks).  However large a group is, a task holds about two blocks of it.
    """
    # Written, so that the join deals out both of its sides itself and can split a large group.
    counts = materialise(members.groupBy(F.col(group).alias("of")).agg(
        F.ceil(F.sum(weight) / size).cast("int").alias("blocks")), "group-sizes")
    return (members.join(counts, F.col(group) == F.col("of")).drop("of")
            .withColumn("block", F.pmod(F.xxhash64(order), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .drop("blocks", "other"))
