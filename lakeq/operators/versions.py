"""Record versions: latest version per key, and upserts built on it.

"Latest" is the greatest value of the ordering columns; remaining ties are
broken by the other columns, so the result is deterministic.  The choice is
made with ``max`` over a struct, an aggregate with map-side partial
aggregation: a key with millions of versions is reduced on each map task
before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeq.functions.columns import col_of


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (then greatest other columns)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[col_of(c) for c in order], *[col_of(c) for c in rest])).alias("_latest")
    picked = df.groupBy(*[col_of(k) for k in keys]).agg(best)
    return picked.select(*[col_of(k) for k in keys],
                         *[F.col("_latest").getField(c).alias(c) for c in order + rest]).select(
        *[col_of(c) for c in df.columns])


def merge_latest(target: DataFrame | None, updates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Upsert: ids with a later version are updated, new ids inserted, older versions ignored.

    Being a maximum, the merge is idempotent and order-free: applying the same
    updates again, or batches in another order, gives the same table.
    """
    combined = updates if target is None else target.unionByName(updates)
    return latest_by_key(combined, keys, order)
