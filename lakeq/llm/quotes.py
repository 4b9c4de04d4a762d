"""Rebuild conversations from messages that quote each other.

Lines that begin with ``>`` are quoted, one level per sign.  What a message
quotes at one level is normalised and hashed as one passage, and so is what
each author wrote themselves; a reply belongs to the latest earlier message
that wrote the passage it quotes.  Where only part of a message is quoted, its
single lines are looked up, each among those who wrote it first, and the
message with the most of them counts.  If the lowest level is missing from the
archive, deeper ones lead to the nearest ancestor that is there.  Replies then
form trees, and each message keeps only what its author wrote.

Passages and lines that very many messages have are spread over tasks like any
others.

Defined results: a NULL text is empty; messages that quote nothing known
begin a conversation; a message never replies to one that came later or to
itself; messages of a NULL channel belong to one channel of their own; rows
that repeat an id get the same place; other columns are ignored; an empty table
stays empty; texts of any length are read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeq.llm.common import let, materialise, text_of
from lakeq.operators.components import follow_parents

QUOTED = r"^\s*(?:>\s?)+"
# A line that ends like this and stands right before a quotation introduces it ("On Monday Ann wrote:").
INTRODUCTION = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió)\s*:\s*$"


def parse_levels(text: Column) -> Column:
    """Each line of a text with its quote ``level`` and its ``body`` without quote signs; introductions have level -1."""
    level = lambda line: F.regexp_count(F.regexp_extract(line, QUOTED, 0), F.lit(">"))

    def parse(lines: Column) -> Column:
        def entry(line: Column, i: Column) -> Column:
            introduces = F.rlike(line, F.lit(INTRODUCTION)) & (level(F.coalesce(F.get(lines, i + 1), F.lit(""))) > level(line))
            return F.struct(F.when(introduces, -1).otherwise(level(line)).alias("level"),
                            F.regexp_replace(line, QUOTED, "").alias("body"))

        return F.transform(lines, entry)

    return let(F.split(text, r"\r?\n"), parse)


def _normal(body: Column) -> Column:
    """Letters and digits in lower case: quoting programs change spaces, line ends and quotation marks."""
    return F.lower(F.regexp_replace(body, r"[^\p{L}\p{N}]+", " "))


def _passages(lines: Column) -> Column:
    """What a message has at each level from its own text (0) on, as one normalised passage."""
    def passage(level: Column) -> Column:
        bodies = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["body"])
        return F.struct(level.alias("level"), F.btrim(_normal(F.array_join(bodies, " "))).alias("body"))

    return F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])), passage)


def _parts(parsed: DataFrame, parts: Column) -> DataFrame:
    """``message``, ``level``, hash and size of the passages or lines of each message."""
    return (parsed.select("channel", F.struct("sent_at", "message_id").alias("message"), F.explode(parts).alias("part"))
            .where((F.col("part.level") >= 0) & (F.col("part.body") != ""))
            .select("message", "part.level", F.xxhash64("channel", F.isnull("channel"), "part.body").alias("passage"),
                    F.length("part.body").alias("size")))


def latest_writers(passages: DataFrame) -> DataFrame:
    """Per quoted passage: ``message``, ``level``, ``size`` and ``original``, the latest earlier message that wrote it.

    Passages are dealt out in ranges by hash and time, so one that very many
    messages wrote spans tasks; each range then starts from what the ranges
    before it know of its first passage.
    """
    tasks = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = F.when(F.col("level") == 0, F.col("message"))
    ranges = materialise(passages.repartitionByRange(tasks, "passage", "message").select(
        "*", writer.alias("writer"), F.spark_partition_id().alias("range")), "passages")
    # A message that quotes its own words asks before it writes.
    before = Window.partitionBy("range", "passage").orderBy("message", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("of").orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    carried = materialise(ranges.groupBy(F.col("passage").alias("of"), F.col("range").alias("in")).agg(F.max("writer").alias("last"))
                          .withColumn("known", F.max("last").over(earlier)).where("known IS NOT NULL").drop("last"), "carried-passages")
    found = ranges.withColumn("near", F.last("writer", ignorenulls=True).over(before)).where("level > 0")
    return (found.join(carried, (F.col("passage") == F.col("of")) & (F.col("range") == F.col("in")), "left")
            .select("message", "level", "size", F.coalesce("near", "known").alias("original")).where("original IS NOT NULL"))


def find_parents(parsed: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of each message that quotes an earlier one of its ``channel``; ``lines`` are parsed."""
    whole = latest_writers(_parts(parsed, _passages(F.col("lines")))).withColumn("whole", F.lit(True))
    single = F.transform("lines", lambda x: F.struct(x["level"].alias("level"), F.btrim(_normal(x["body"])).alias("body")))
    lines = _parts(parsed, single)
    first = materialise(lines.where("level = 0").groupBy(F.col("passage").alias("written")).agg(F.min("message").alias("original")), "first-lines")
    partly = (lines.where("level > 0").join(first, F.col("passage") == F.col("written")).where(F.col("original") < F.col("message"))
              .groupBy("message", "level", "original").agg(F.sum("size").alias("size"))
              .select("message", "level", "size", "original", F.lit(False).alias("whole")))
    best = F.max_by("original", F.struct(-F.col("level"), "whole", "size", "original"))
    return whole.unionByName(partly).groupBy("message").agg(best.alias("original")).select(
        F.col("message.message_id").alias("message_id"), F.col("original.message_id").alias("parent_id"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Per message: ``parent_id``, ``conversation_id`` (its first message), ``depth`` and ``text`` without quotes.

    ``messages`` has ``channel``, a long ``message_id``, ``sent_at`` (anything
    that orders) and ``text``.  The result is sorted: a conversation's
    messages stand together, replies after what they reply to.
    """
    parsed = materialise(messages.select("channel", "message_id", "sent_at", parse_levels(text_of()).alias("lines")), "parsed-messages")
    parents = materialise(find_parents(parsed), "replies").groupBy("message_id").agg(F.min("parent_id").alias("parent_id"))
    parents = materialise(parents, "parents")
    roots = follow_parents(parents.select(F.col("message_id").alias("node"), F.col("parent_id").alias("parent")))
    placed = materialise(parents.join(roots, F.col("message_id") == F.col("node")).select(
        F.col("message_id").alias("of"), "parent_id", F.col("parent").alias("root"), F.col("steps").alias("depth")), "places")
    own = F.filter("lines", lambda x: x["level"] == 0)
    text = F.btrim(F.array_join(F.transform(own, lambda x: x["body"]), "\n"), F.lit(" \t\r\n"))
    return (parsed.select("channel", "message_id", "sent_at", text.alias("text"))
            .join(placed, F.col("message_id") == F.col("of"), "left")
            .select(F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "sent_at", "message_id", "parent_id", "channel", "text")
            .orderBy("conversation_id", "depth", "sent_at", "message_id"))
