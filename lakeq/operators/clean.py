"""Cleaning: deduplicate, set surplus copies aside, drop incomplete rows.

All three outputs of the cleaning step come from the same weighted table
(see ``lakeq.operators.quality.weighted_rows``): kept rows are the complete
distinct rows, the quarantine repeats each row ``copies - 1`` times.  Rows
compare as whole rows, NULL equal to NULL and NaN equal to NaN.

Cleaning removes rows holding a NULL in any column or a NaN in any floating
column.  Empty or space-only strings are *not* incomplete: they lower the
quality score but survive cleaning.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeq.functions.columns import any_null, any_null_or_nan, blank, col_of
from lakeq.operators.quality import WEIGHT, weighted_rows

# Copies of one row that are made together; a row with more is spread over tasks in chunks of this size.
REPLICATION_CHUNK = 100_000


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(col_of(column).isNull())


def blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where a string column is NULL or exactly '' (no trimming)."""
    return df.where(blank(col_of(column)))


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with a NULL in any top-level column, copies included (NaN is not NULL)."""
    return df.where(any_null(df))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows with a NULL in any column or NaN in a floating column; repeats stay."""
    return df.where(~any_null_or_nan(df))


def deduplicate(df: DataFrame) -> DataFrame:
    """One copy of each distinct whole row; NULLs compare equal, maps by their entries."""
    return weighted_rows(df).drop(WEIGHT)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right`` (EXCEPT DISTINCT, NULL-safe)."""
    return left.subtract(right)


def replicate(df: DataFrame, count_col: str, chunk: int = REPLICATION_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column.

    Every row is first cut into chunks of copies, which are dealt out evenly,
    so no task makes all copies of a row that holds much of the table.
    """
    rest = [c for c in df.columns if c != count_col]
    kept = [col_of(c) for c in rest]
    n = F.col(count_col)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (df.where(n > 0)
              .select(*kept, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))).alias("_chunk"))
              .select(*kept, F.least(F.lit(chunk), F.col("_n") - F.col("_chunk") * chunk).cast("int").alias("_copies")))
    return (chunks.repartition(tasks)
            .select(*kept, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy"))


def surplus_from_weighted(weighted: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """The n - 1 surplus copies of each row seen n times, from a weighted table."""
    dup = weighted.where(F.col(weight) > 1).withColumn(weight, F.col(weight) - 1)
    return replicate(dup, weight)


def surplus_duplicates(df: DataFrame) -> DataFrame:
    """Surplus copies: a whole row seen n times appears n - 1 times; rows seen once are absent.

    Rows holding NULL or NaN are set aside like any other.  The input equals
    this output plus one copy of each distinct row, as multisets.
    """
    return surplus_from_weighted(weighted_rows(df))


def duplicate_groups(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each distinct whole row seen at least twice, with its number of copies."""
    return (weighted_rows(df).where(F.col(WEIGHT) >= 2)
            .withColumnRenamed(WEIGHT, copies))


def clean_rows(df: DataFrame) -> DataFrame:
    """Distinct complete rows: what the cleaning step keeps.

    Filtering first lets Spark skip incomplete rows before the shuffle.
    """
    return deduplicate(drop_incomplete(df))


@dataclasses.dataclass
class Cleaned:
    """The three outputs of cleaning one table, all lazy views of one weighted table."""

    weighted: DataFrame
    kept: DataFrame
    surplus: DataFrame
    incomplete: DataFrame


def clean_table(df: DataFrame, weighted: DataFrame | None = None,
                by: list[str] | tuple[str, ...] = ()) -> Cleaned:
    """Deduplicate, set the surplus aside and drop incomplete rows, in one grouping.

    ``weighted`` may pass an already computed (and persisted) weighted table.
    ``by`` names keys that scope duplicates (rows in different groups never
    count as copies); they stay on the outputs.
    """
    g = weighted if weighted is not None else weighted_rows(df, by)
    data_cols = [c for c in df.columns if c not in by]
    view = g.select(*[col_of(c) for c in data_cols])
    bad = any_null_or_nan(view, data_cols)
    ordered = [col_of(c) for c in df.columns]
    kept = g.where(~bad).select(*ordered)
    incomplete = g.where(bad).select(*ordered)
    surplus = surplus_from_weighted(g.select(*ordered, F.col(WEIGHT))).select(*ordered)
    return Cleaned(weighted=g, kept=kept, surplus=surplus, incomplete=incomplete)
