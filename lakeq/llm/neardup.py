"""Join documents that share most of their five-word shingles, through a forest of MinHash prefixes.

Every distinct text gets a MinHash signature, cut into trees.  Texts that
agree on a prefix of a tree's part of the signature stand below one node of
that tree's prefix trie.  The search begins with long prefixes, which only
very similar texts share.  A link of similarity ``s`` is found with a known
probability, so the least similar link found says how short the prefixes must
be to reach the target recall for links like it.  They are shortened to that,
until no link calls for more.  The recall so holds for links of every
similarity, however many closer ones a large group of copies adds.

Nothing is emitted per pair.  The texts below a trie node are compared with
one of them, the hub, and carried on as differences from it.  From these, all
similarities within the group follow exactly, and each text sums up its links.
Large groups, and groups of long texts that differ much, are split so that
every two members meet in one task.

Defined results: texts without words (NULL, empty) link with nothing; shorter
texts than a shingle count as one shingle; equal texts are always linked; NULL
ids count as documents but never name a group unless all ids in it are NULL;
columns of the input that bear the name of an added column are replaced.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.llm.common import materialise, pair_blocks, text_of, with_columns, words
from lakeq.operators.components import connected_components


@dataclasses.dataclass(frozen=True)
class JoinRules:
    """``depth`` is the longest prefix, ``trees`` the number of tries; the signature has their product.

    A block of a large group holds about ``block`` texts, and fewer where they
    differ from their hub by more than ``differing`` shingles each.
    """

    similarity: float = 0.8
    shingle: int = 5
    trees: int = 16
    depth: int = 8
    target_recall: float = 0.999
    block: int = 512
    differing: int = 4096
    seed: int = 7

    def recall(self, similarity: float, depth: int) -> float:
        """Probability that two texts of this similarity share a prefix of this length in some tree."""
        return 1 - (1 - similarity ** depth) ** self.trees

    def sufficient_depth(self, similarity: float) -> int:
        """The longest prefix that finds links of this similarity with the target recall."""
        return next((d for d in range(self.depth, 1, -1) if self.recall(similarity, d) >= self.target_recall), 1)


CHUNK_WORDS = 60_000  # signatures are computed over so many words at a time, which fit the processor's cache


def shingles(hashes: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts given as word hashes one after the other, and the number of shingles of each text."""
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    begin = np.repeat(starts, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.repeat(ends, counts)
    value = np.zeros(len(begin), dtype=np.uint64)
    for k in range(width):
        at = begin + k
        inside = at < last  # only texts shorter than a shingle end before
        word = np.where(inside, hashes[np.minimum(at, max(len(hashes) - 1, 0))], np.uint64(k)) if len(hashes) else value
        value = (value ^ (value >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32)), counts


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and lengths of a list column of 64-bit hashes."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0]:offsets[-1]].view(np.uint64), np.diff(offsets).astype(np.int64)


def signatures(hashes: np.ndarray, lengths: np.ndarray, rules: JoinRules) -> np.ndarray:
    """MinHash signature of each text; no text is empty."""
    size = rules.trees * rules.depth
    draw = np.random.default_rng(rules.seed)
    factors = draw.integers(1, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    terms = draw.integers(0, 1 << 63, size, dtype=np.uint64)
    out = np.empty((len(lengths), size), dtype=np.uint32)
    ends = np.cumsum(lengths)
    first = 0
    while first < len(lengths):
        begin = ends[first] - lengths[first]
        after = max(first + 1, int(np.searchsorted(ends, begin + CHUNK_WORDS, "right")))
        value, counts = shingles(hashes[begin:ends[after - 1]], lengths[first:after], rules.shingle)
        starts = np.cumsum(counts) - counts
        for k in range(size):
            mixed = ((value * factors[k] + terms[k]) >> np.uint64(32)).astype(np.uint32)
            out[first:after, k] = np.minimum.reduceat(mixed, starts)
        first = after
    return out


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _text_key() -> Column:
    return F.unhex(F.md5(text_of().cast("binary")))


def distinct_texts(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """One row per distinct text with words: ``node``, its ``text_key``, least ``doc_id``, ``copies`` and ``signature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lengths = _lists(batch.column("hashes"))
            signed = signatures(hashes, lengths, rules).view(np.int32)
            offsets = np.arange(len(lengths) + 1, dtype=np.int32) * signed.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("doc_id"), pa.ListArray.from_arrays(offsets, signed.ravel())],
                ["text_key", "doc_id", "signature"])

    hashed = docs.select(_text_key().alias("text_key"), F.col("doc_id").cast("long"), _word_hashes(text_of()).alias("hashes"))
    signed = hashed.where(F.size("hashes") > 0).mapInArrow(run, "text_key binary, doc_id long, signature array<int>")
    return materialise(signed.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-texts")


def hub_edges(texts: DataFrame, depth: int, rules: JoinRules = JoinRules()) -> DataFrame:
    """``node`` and ``hub`` for texts below one trie node at this depth; the hub is the least of them."""
    prefixes = F.array(*[F.xxhash64(F.lit(t), F.slice("signature", t * rules.depth + 1, depth)) for t in range(rules.trees)])
    below = texts.select("node", F.explode(prefixes).alias("prefix"))
    hubs = below.groupBy("prefix").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return below.join(hubs, "prefix").where("node != hub").select("node", "hub").distinct()


def _differences(rules: JoinRules):
    """Turns the word hashes of a text and its hub into what distinguishes their shingle sets."""
    def sets(column: pa.Array) -> list[np.ndarray]:
        value, counts = shingles(*_lists(column), rules.shingle)
        return [np.unique(x) for x in np.split(value, np.cumsum(counts)[:-1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            other, removed, added, size = [], [], [], []
            for first in range(0, batch.num_rows, 64):  # shingles take several times the memory of the words
                part = batch.slice(first, 64)
                for own, hub in zip(sets(part.column("own")), sets(part.column("theirs")), strict=True):
                    less, more = np.setdiff1d(hub, own, True), np.setdiff1d(own, hub, True)
                    other.append(np.concatenate([less, more]).view(np.int64))
                    removed.append(len(less))
                    added.append(len(more))
                    size.append(len(hub))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("hub"), *[pa.array(x, pa.int32()) for x in (size, removed, added)],
                 pa.array(other, pa.list_(pa.int64()))],
                ["node", "hub", "hub_size", "removed", "added", "difference"])

    return run


def compare_members(hub: int, rows: pd.DataFrame, across: bool, rules: JoinRules) -> pd.DataFrame:
    """Links among texts that are given by their difference from one hub.

    Returns for each text its number of linked documents, the least text it is
    connected with here, its share of the linked pairs, and the similarity of
    its weakest link (1 without any).  With ``across``, only texts of different
    blocks are compared.  Two texts that share several hubs are compared below
    the least of them only.
    """
    n = len(rows)

    def common(lists: list[np.ndarray]) -> np.ndarray:
        """How many values each two lists share."""
        total = np.zeros((n, n), dtype=np.float32)
        owner = np.repeat(np.arange(n), [len(x) for x in lists])
        if len(owner):
            _, column, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
            several = times > 1
            number = np.cumsum(several) - 1
            keep = several[column]
            owner, column = owner[keep], number[column[keep]]
            order = np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            for low in range(0, int(several.sum()), 4096):
                a, b = np.searchsorted(column, [low, low + 4096])
                block = np.zeros((n, 4096), dtype=np.float32)
                block[owner[a:b], column[a:b] - low] = 1
                total += block @ block.T
        return total

    removed, added = (rows[c].to_numpy(dtype=np.float64) for c in ("removed", "added"))
    hub_size = float(rows["hub_size"].iloc[0])
    size = hub_size - removed + added
    both = hub_size - removed[:, None] - removed[None, :] + common(rows["difference"].tolist())
    similarity = both / (size[:, None] + size[None, :] - both)
    linked = similarity >= rules.similarity
    linked &= common([np.asarray(x)[np.asarray(x) < hub] for x in rows["hubs"]]) == 0
    np.fill_diagonal(linked, False)
    if across:
        block = rows["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    node = rows["node"].to_numpy()
    least = node.copy()
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == least).all():
            break
        least = lower
    return pd.DataFrame({"node": node, "links": linked @ rows["copies"].to_numpy(dtype=np.int64), "least": least,
                         "pairs": linked.sum(axis=1) / 2, "weakest": np.where(linked, similarity, 1).min(axis=1)})


def verified_links(texts: DataFrame, hashed: DataFrame, edges: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """For each text with candidates: its exact number of links, by group it was compared in."""
    own = edges.join(hashed.select("node", F.col("text").alias("own")), "node")
    both = own.join(hashed.select(F.col("node").alias("hub"), F.col("text").alias("theirs")), "hub")
    compared = both.select("node", "hub", *[_word_hashes(F.col(c)).alias(c) for c in ("own", "theirs")]).mapInArrow(
        _differences(rules), "node long, hub long, hub_size int, removed int, added int, difference array<long>")
    compared = materialise(compared, "differences")
    itself = compared.groupBy("hub").agg(F.first("hub_size").alias("hub_size")).select(
        F.col("hub").alias("node"), "hub", "hub_size", F.lit(0).alias("removed"), F.lit(0).alias("added"),
        F.array().cast("array<long>").alias("difference"))
    members = compared.unionByName(itself)
    hubs = members.groupBy("node").agg(F.collect_set("hub").alias("hubs"))  # one per tree at most, and itself
    members = members.join(hubs, "node").join(texts.select("node", "copies"), "node")
    fields = ["node", "block", "copies", "hub_size", "removed", "added", "difference", "hubs"]
    # Long texts that differ much weigh more, so that the memory of a task is bounded and not just its number of texts.
    weight = F.greatest(F.lit(1.0), F.size("difference") / rules.differing)
    groups = (pair_blocks(members, "hub", "node", rules.block, weight).groupBy("hub", "left", "right")
              .agg(F.collect_list(F.struct(*fields)).alias("members"))
              .select("hub", (F.col("left") != F.col("right")).alias("across"), *[F.col("members")[c].alias(c) for c in fields]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frames = [compare_members(row.hub, pd.DataFrame({c: list(getattr(row, c)) for c in fields}), row.across, rules)
                      for row in batch.itertuples(index=False)]
            if frames:
                yield pd.concat(frames)

    return groups.mapInPandas(run, "node long, links long, least long, pairs double, weakest double")


def near_duplicates(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """Per distinct text with words: ``text_key``, ``doc_id`` (least), ``n_links`` and ``class_id``.

    ``n_links`` counts the other documents linked with each document of this
    text; ``class_id`` is the least id among all documents reachable by links.
    """
    texts = distinct_texts(docs, rules)
    depth = rules.depth
    while True:
        edges = materialise(hub_edges(texts, depth, rules), "candidates")
        needed = edges.select("node").union(edges.select("hub")).distinct()
        wanted = texts.join(needed, "node", "left_semi").select("node", "text_key", F.col("doc_id").alias("of"))
        # The representative's own row brings the text; a row that is repeated brings it once.
        hashed = materialise(docs.select(_text_key().alias("text_key"), "text", F.col("doc_id").cast("long"))
                             .join(wanted, ["text_key"]).where(F.col("doc_id").eqNullSafe(F.col("of")))
                             .select("node", "text").dropDuplicates(["node"]), "candidate-texts")
        links = materialise(verified_links(texts, hashed, edges, rules), "links")
        pairs, weakest = links.agg(F.coalesce(F.sum("pairs"), F.lit(0.0)), F.coalesce(F.min("weakest"), F.lit(1.0))).first()
        # Few links prove nothing: one unseen right at the threshold would already spoil the recall.
        if pairs * (1 - rules.target_recall) < 1 - rules.recall(rules.similarity, depth):
            weakest = rules.similarity
        if depth <= rules.sufficient_depth(weakest):
            break
        depth = rules.sufficient_depth(weakest)
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classed = (texts.drop("signature").join(counts, "node", "left").join(groups, "node", "left")
               .select("text_key", "doc_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component")))
    classed = materialise(classed, "classes")
    names = classed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return classed.join(names, "component").drop("component")


def keep_one_of_each(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """The documents less all but the one with the least id of each group of near duplicates.

    Documents without words belong to no group and stay.  A row that is repeated as a whole stays once.
    """
    classes = near_duplicates(docs, rules)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("text_key", F.col("doc_id").alias("of"))
    keyed = docs.select(F.struct("*").alias("row"), _text_key().alias("text_key"), F.col("doc_id").cast("long").alias("id"))
    wordless = docs.where(F.size(words(text_of())) == 0)
    one = (keyed.join(kept, (keyed["text_key"] == kept["text_key"]) & F.col("id").eqNullSafe(F.col("of")))
           .select("row", keyed["text_key"], "id").dropDuplicates(["text_key", "id"]))
    return one.select("row.*").unionByName(wordless)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to, and its number of links."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = near_duplicates(docs).drop("doc_id")
    return (docs.select("doc_id", _text_key().alias("text_key")).join(found, "text_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
