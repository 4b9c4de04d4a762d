"""Find near-duplicate embeddings with an inverted file of product-quantised residuals.

Vectors go to the list of their nearest coarse centroid; what the centroid
leaves over is stored as one code per subspace.  A vector looks for partners
in the lists nearest to it: table lookups estimate the cosine with every code
there, and what comes close enough is checked with the exact cosine in double
precision.  How many lists to probe, and how close an estimate must come, is
fitted such that pairs right at the wanted cosine are still found.

Centroids and codes are fitted on a bounded sample (``IndexRules.sample``
distinct vectors, picked by hash); every vector is indexed and searched.
Equal vectors are collapsed first, and large lists are split into blocks that
are searched in tasks of their own.

Defined results: NULL and zero vectors, and vectors with NULL or non-finite
components, link with nothing; vectors link only with others of their length;
repeated rows count as vectors of their own; an empty table stays empty;
columns other than the id and the embedding are ignored.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.llm.common import materialise
from lakeq.operators.components import connected_components


@dataclasses.dataclass(frozen=True)
class IndexRules:
    """``target`` is the wanted share of pairs at exactly the threshold that probing and estimating let through."""

    cosine: float = 0.9
    sample: int = 20_000
    subspaces: int = 8
    codes: int = 64
    target: float = 0.999
    block: int = 1024
    seed: int = 11


@dataclasses.dataclass(frozen=True)
class Index:
    """What the sample taught: coarse centroids, codebooks, lists to probe, and the least estimate to check."""

    centroids: np.ndarray   # lists x dimension
    codebooks: np.ndarray   # subspaces x codes x width
    probes: int
    least_estimate: float

    def nearest(self, unit: np.ndarray) -> np.ndarray:
        """The lists to probe for each unit vector, its own first."""
        distance = (self.centroids ** 2).sum(axis=1) - 2 * unit @ self.centroids.T
        return np.argsort(distance, axis=1, kind="stable")[:, :self.probes].astype(np.int32)

    def encode(self, unit: np.ndarray, home: np.ndarray) -> np.ndarray:
        """One code per subspace for what the home centroid leaves over."""
        parts = np.split(unit - self.centroids[home], len(self.codebooks), axis=1)
        return np.stack([_closest(p, b) for p, b in zip(parts, self.codebooks, strict=True)], axis=1).astype(np.int16)

    def estimate(self, queries: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Estimated cosine of each query with each coded vector of one list, by table lookup."""
        total = np.repeat((queries @ self.centroids[home])[:, None], len(codes), axis=1)
        width = self.codebooks.shape[2]
        for m, book in enumerate(self.codebooks):
            table = queries[:, m * width:(m + 1) * width] @ book.T
            total += table[:, codes[:, m]]
        return total


def _closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _k_means(points: np.ndarray, k: int, draw: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[draw.choice(len(points), k, replace=len(points) < k)].copy()
    for _ in range(rounds):
        owner = _closest(points, centres)
        counts = np.bincount(owner, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def fit_index(sample: np.ndarray, n_vectors: int, rules: IndexRules = IndexRules()) -> Index:
    """Fit on unit vectors; the dimension is padded to a multiple of the subspaces by the caller."""
    draw = np.random.default_rng(rules.seed)
    lists = max(1, min(int(math.sqrt(n_vectors)), len(sample) // 16))
    centroids = _k_means(sample, lists, draw)
    home = _closest(sample, centroids)
    residual = np.split(sample - centroids[home], rules.subspaces, axis=1)
    books = np.stack([_k_means(r, rules.codes, draw) for r in residual])
    every = Index(centroids, books, lists, -1.0)
    # Partners at exactly the wanted cosine, in random directions: how far down the
    # list of nearest centroids is their home, and how low does their estimate fall?
    some = sample[draw.choice(len(sample), min(len(sample), 4000), replace=False)]
    aside = draw.standard_normal(some.shape)
    aside -= (aside * some).sum(axis=1, keepdims=True) * some
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    partner = rules.cosine * some + math.sqrt(1 - rules.cosine ** 2) * aside
    there = _closest(partner, centroids)
    rank = (every.nearest(some) == there[:, None]).argmax(axis=1)
    back = (every.nearest(partner) == _closest(some, centroids)[:, None]).argmax(axis=1)
    probes = int(np.quantile(np.minimum(rank, back), rules.target)) + 1  # one direction is enough
    codes = every.encode(partner, there)
    decoded = centroids[there] + np.concatenate([b[codes[:, m]] for m, b in enumerate(books)], axis=1)
    return Index(centroids, books, min(lists, probes), float(np.quantile((some * decoded).sum(axis=1), 1 - rules.target)))


def _unit(vectors: pd.Series, length: int, subspaces: int) -> np.ndarray:
    """Unit vectors as rows, filled up with zeros to ``length`` and on to a multiple of the subspaces."""
    padded = np.zeros((len(vectors), length + -length % subspaces))
    for i, v in enumerate(vectors):
        padded[i, :len(v)] = v
    padded = padded / np.abs(padded).max(axis=1, keepdims=True)  # so that the norm cannot overflow
    return padded / np.linalg.norm(padded, axis=1, keepdims=True)


def link_members(home: int, rows: pd.DataFrame, index: Index, rules: IndexRules) -> pd.DataFrame:
    """Links of vectors that probe one list (``stored`` is false) with vectors that live in it (``stored`` is true).

    A pair that two lists would find counts in the lower one, and a pair of
    one list where the lower number probes.
    """
    unit = np.stack(rows["unit"].tolist())
    lists = np.stack(rows["lists"].tolist())
    node, copies, stored, size = (rows[c].to_numpy() for c in ("node", "copies", "stored", "size"))
    members, probing = np.flatnonzero(stored), np.flatnonzero(~stored)
    codes = np.stack(rows["codes"].tolist())[members]
    edges = [np.empty((2, 0), dtype=np.int64)]
    for low in range(0, len(probing) if len(members) else 0, 256):
        some = probing[low:low + 256]
        query, found = np.nonzero(index.estimate(unit[some], home, codes) >= index.least_estimate)
        query, found = some[query], members[found]
        keep = (lists[query, 0] != home) | (node[query] < node[found])
        query, found = query[keep], found[keep]
        for at in range(0, len(query), 100_000):
            a, b = query[at:at + 100_000], found[at:at + 100_000]
            linked = ((unit[a] * unit[b]).sum(axis=1) >= rules.cosine) & (size[a] == size[b])
            elsewhere = (lists[b] == lists[a, :1]).any(axis=1) & (lists[a, 0] < home)
            edges.append(np.stack([a, b])[:, linked & ~elsewhere])
    a, b = np.concatenate(edges, axis=1)
    links = np.zeros(len(rows), dtype=np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    least, before = node.copy(), None
    while before is None or (least != before).any():
        before = least.copy()
        lower = np.minimum(least[a], least[b])
        np.minimum.at(least, a, lower)
        np.minimum.at(least, b, lower)
    return pd.DataFrame({"node": node, "links": links, "least": least})[links > 0]


def linked_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding",
                   rules: IndexRules = IndexRules()) -> DataFrame:
    """Per row: the id, ``n_links``, ``component_id`` (least id reachable by links) and ``kept`` (it is the row's own)."""
    rows = vectors.select(F.col(id_column), F.col(column).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = materialise(rows.where(usable).groupBy("vector").agg(F.min(id_column).alias("id"), F.count("*").alias("copies"))
                           .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    picked = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(rules.sample).toPandas()["vector"]
    length = distinct.agg(F.max(F.size("vector"))).first()[0]
    linked = distinct.select("id", "copies", "vector", F.lit(None).cast("long").alias("component"), F.lit(0).alias("links"))
    if length:
        sample = _unit(picked, length, rules.subspaces)
        shared = vectors.sparkSession.sparkContext.broadcast(fit_index(sample, distinct.count(), rules))

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    unit = _unit(batch["vector"], length, rules.subspaces)
                    lists = shared.value.nearest(unit)
                    codes = shared.value.encode(unit, lists[:, 0])
                    yield pd.DataFrame({"node": batch["node"], "copies": batch["copies"], "size": batch["vector"].map(len), "unit": list(unit),
                                        "lists": list(lists), "codes": list(codes)})

        placed = (distinct.select("node", "copies", "vector")
                  .mapInPandas(place, "node long, copies long, size int, unit array<double>, lists array<int>, codes array<short>"))
        probing = materialise(placed, "placed-vectors").withColumn("list", F.explode("lists"))
        blocks = materialise(probing.groupBy(F.col("list").alias("of")).agg(
            F.ceil(F.count_if(F.col("lists")[0] == F.col("list")) / rules.block).cast("int").alias("store_blocks"),
            F.ceil(F.count("*") / rules.block).cast("int").alias("probe_blocks")).where("store_blocks > 0"), "list-sizes")
        sized = probing.join(blocks, F.col("list") == F.col("of"))
        own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        columns = ["list", "node", "copies", "size", "unit", "lists", "codes"]
        # Each block of stored vectors meets each block of probing ones in a task of its own.
        met = (sized.where(F.col("lists")[0] == F.col("list"))
               .select(*columns, F.lit(True).alias("stored"), own("store_blocks").alias("store"), every("probe_blocks").alias("probe"))
               .unionByName(sized.select(*columns, F.lit(False).alias("stored"), own("probe_blocks").alias("probe"),
                                         every("store_blocks").alias("store"))))

        def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            return link_members(key[0], rows, shared.value, rules)

        links = materialise(met.groupBy("list", "store", "probe")
                            .applyInPandas(compare, "node long, links long, least long"), "vector-links")
        groups = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
        counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        linked = (distinct.join(counts, "node", "left").join(groups, "node", "left")
                  .select("id", "copies", "vector", F.coalesce("component", "node").alias("component"),
                          F.coalesce("links", F.lit(0)).alias("links")))
    linked = materialise(linked, "vector-classes")
    names = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = materialise(linked.join(names, linked["component"].eqNullSafe(names["component"]))
                          .select("vector", (F.col("links") + F.col("copies") - 1).cast("long").alias("n_links"), "component_id"),
                          "vector-names")
    return (rows.withColumn("key", F.when(usable, F.col("vector")))
            .join(classes.withColumnRenamed("vector", "key"), "key", "left")
            .select(id_column, F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", id_column).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def deduplicated_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
