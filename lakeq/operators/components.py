"""Trees and connected components of graphs whose edges are rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeq.session import keep_table


def follow_parents(parents: DataFrame) -> DataFrame:
    """Replace each ``parent`` of a ``node`` by the root above it, ``steps`` away.

    The distance covered doubles each round, so a chain of a million nodes
    takes twenty rounds, and only nodes still on their way take part in the
    next one.  Parents must not form a cycle.
    """
    moving, arrived = parents.select("node", "parent", F.lit(1).alias("steps")), None
    while True:
        known = moving.withColumn("final", F.lit(False))
        known = known if arrived is None else known.unionByName(arrived.withColumn("final", F.lit(True)))
        above = known.select(F.col("node").alias("at"), F.col("parent").alias("above"), F.col("steps").alias("further"), "final")
        moved = keep_table(moving.join(above, F.col("parent") == F.col("at"), "left").select(
            "node", F.coalesce("above", "parent").alias("parent"),
            (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps"),
            F.coalesce("final", F.lit(True)).alias("done")), "roots")  # a parent without a parent is a root
        there = moved.where("done").drop("done")
        arrived = there if arrived is None else arrived.unionByName(there)
        moving = moved.where("NOT done").drop("done")
        if moving.isEmpty():
            return arrived


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with; ``edges`` has the long columns ``a`` and ``b``.

    Nodes without an edge to another node are left out.  Each round hangs
    every node below its least neighbour and contracts the trees that result,
    so the number of rounds grows with the logarithm of the longest path.
    Rounds are written tables: nothing is held by the driver or one executor.
    """
    def ordered(a: str | Column, b: str | Column, pairs: DataFrame) -> DataFrame:
        return keep_table(pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                           .where("node != other").distinct(), "edges")

    rest = ordered("a", "b", edges)
    found = rest.select("node", F.col("node").alias("component")).limit(0)
    while not rest.isEmpty():
        roots = follow_parents(rest.groupBy("node").agg(F.min("other").alias("parent")))

        def lifted(table: DataFrame, column: str) -> DataFrame:
            up = roots.select(F.col("node").alias("from"), F.col("parent").alias("to"))
            return table.join(up, F.col(column) == F.col("from"), "left").withColumn(column, F.coalesce("to", column)).drop("from", "to")

        found = keep_table(lifted(found, "component").unionByName(roots.select("node", F.col("parent").alias("component"))), "components")
        rest = ordered("node", "other", lifted(lifted(rest, "node"), "other"))
    return found
