"""Quality profiling: row, column and table metrics in one pass.

Every metric of the quality report is taken from one *weighted* table: the
input grouped by all of its columns, each distinct row carrying the number
of copies it had.  That grouping is the one unavoidable shuffle (exact
duplicate counts need it); partial aggregation collapses repeated rows on
the map side, so even a row repeated billions of times costs one row per
map task.  Counts of NULLs and empty strings are weighted sums over it, the
duplicate count is ``sum(w) - count(*)`` and per-column distinct counts are
unaffected by the grouping.  The whole report is one query of two
aggregations over the weighted table (sums, and the per-column distinct
counts), whatever the number of columns.

Definitions (kept as the job has always computed them):

* ``empty_string_count`` counts ``''`` *and* NULL in STRING columns, 0 for
  other types; ``' '`` is not empty.
* ``distinct_count`` counts NULL as one value (NaN is one value too).
* ``null_records`` counts rows with a NULL in any column; NaN is not NULL.
* ``quality_score = max(0, 100 - null_records/N*50 - duplicates/N*30
  - empty_strings/N*20)``, 0 when N = 0.  The empty-string penalty divides
  cells by rows, so it can pass 20; hence the clamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeq.functions.columns import any_null, any_null_or_nan, blank, col_of
from lakeq.functions.timeparts import utc_clock

WEIGHT = "_lakeq_copies"

COLUMN_STATS = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("null_percentage", T.DoubleType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("empty_string_count", T.LongType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("columns", T.ArrayType(COLUMN_STATS)),
    T.StructField("duplicates", T.LongType()),
    T.StructField("null_records", T.LongType()),
    T.StructField("quality_score", T.DoubleType()),
])


def _comparable(df: DataFrame, name: str) -> Column:
    """The column in a form that groups and compares by value.

    Maps become their entries sorted by key, so maps holding the same entries
    are equal whatever their insertion order.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(col_of(name)))
    return col_of(name)


def weighted_rows(df: DataFrame, by: list[str] | tuple[str, ...] = (), weight: str = WEIGHT) -> DataFrame:
    """One row per distinct whole row (NULL equals NULL, NaN equals NaN) with its copy count.

    ``by`` names extra grouping keys that are not part of the row (such as a
    run or batch key); rows are then counted within each key.
    """
    maps = {f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)}
    keys = [_comparable(df, c).alias(c) for c in df.columns]
    extra = [k for k in by if k not in df.columns]
    grouped = df.groupBy(*keys, *[col_of(k) for k in extra]).agg(F.count(F.lit(1)).alias(weight))
    if maps:
        grouped = grouped.select(*[
            F.map_from_entries(col_of(c)).alias(c) if c in maps else col_of(c)
            for c in grouped.columns
        ])
    return grouped


def _safe_ratio(part: Column, total: Column) -> Column:
    return F.try_divide(part.cast("double"), total.cast("double"))


def score(total: Column, null_records: Column, duplicates: Column, empty_strings: Column) -> Column:
    """The 0-100 quality score, in the job's operation order; 0 for an empty input."""
    raw = (F.lit(100.0)
           - _safe_ratio(null_records, total) * 50
           - _safe_ratio(duplicates, total) * 30
           - _safe_ratio(empty_strings, total) * 20)
    return F.when(total > 0, F.greatest(F.lit(0.0), raw)).otherwise(F.lit(0.0))


def profile(df: DataFrame, by: list[str] | tuple[str, ...] = (), columns: bool = True,
            weighted: DataFrame | None = None) -> DataFrame:
    """Table and column metrics of ``df``, one row per ``by`` group (one row overall if none).

    Output columns: the ``by`` keys, total_records, distinct_rows, duplicates,
    null_records, empty_strings, incomplete_distinct (distinct rows holding a
    NULL or a NaN, i.e. rows the cleaning step drops), quality_score and, if
    ``columns``, the per-column statistics as an array in schema order.
    ``weighted`` may pass an already computed ``weighted_rows(df, by)``.
    """
    by = [k for k in by]
    data_cols = [c for c in df.columns if c not in by]
    g = weighted if weighted is not None else weighted_rows(df, by)
    w = F.col(WEIGHT)
    view = g.select(*[col_of(c) for c in g.columns])
    data_view = view.select(*[col_of(c) for c in data_cols])
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name in data_cols}

    def wsum(test: Column) -> Column:
        return F.coalesce(F.sum(F.when(test, w).otherwise(F.lit(0))), F.lit(0)).cast("long")

    aggs = [
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("total_records"),
        F.count(F.lit(1)).alias("distinct_rows"),
        wsum(any_null(data_view, data_cols)).alias("null_records"),
        F.count_if(any_null_or_nan(data_view, data_cols)).cast("long").alias("incomplete_distinct"),
    ]
    for i, c in enumerate(data_cols):
        aggs.append(wsum(col_of(c).isNull()).alias(f"_n{i}"))
        if c in strings:
            aggs.append(wsum(blank(col_of(c))).alias(f"_e{i}"))
    grouped = view.groupBy(*[col_of(k) for k in by]).agg(*aggs) if by else view.agg(*aggs)
    if columns:
        # Distinct counts run as their own aggregation: mixed with the sums
        # above, every expanded row would carry all their inputs too.
        distinct = [F.count_distinct(_comparable(view, c)).alias(f"_c{i}") for i, c in enumerate(data_cols)]
        if by:
            counts = view.groupBy(*[col_of(k).alias(f"_k{j}") for j, k in enumerate(by)]).agg(*distinct)
            cond = [col_of(k).eqNullSafe(F.col(f"_k{j}")) for j, k in enumerate(by)]
            grouped = grouped.join(counts, cond, "inner").drop(*[f"_k{j}" for j in range(len(by))])
        else:
            grouped = grouped.crossJoin(view.agg(*distinct))
        for i, c in enumerate(data_cols):
            with_null = F.when(F.col(f"_n{i}") > 0, 1).otherwise(0)
            grouped = grouped.withColumn(f"_d{i}", (F.col(f"_c{i}") + with_null).cast("long"))

    total = F.col("total_records")
    empties = [F.col(f"_e{i}") for i, c in enumerate(data_cols) if c in strings]
    empty_sum = sum(empties[1:], empties[0]) if empties else F.lit(0).cast("long")
    out = [col_of(k) for k in by] + [
        total,
        F.col("distinct_rows"),
        (total - F.col("distinct_rows")).alias("duplicates"),
        F.col("null_records"),
        empty_sum.cast("long").alias("empty_strings"),
        F.col("incomplete_distinct"),
    ]
    if columns:
        stats = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(str(df.schema[c].dataType)).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
                (_safe_ratio(F.col(f"_n{i}"), total) * 100).alias("null_percentage"),
                F.col(f"_d{i}").alias("distinct_count"),
                (F.col(f"_e{i}") if c in strings else F.lit(0).cast("long")).alias("empty_string_count"),
            )
            for i, c in enumerate(data_cols)
        ]
        array = F.array(*stats) if stats else F.array().cast(T.ArrayType(COLUMN_STATS))
        out.append(F.when(total > 0, array)
                   .otherwise(F.filter(array, lambda x: F.lit(False))).alias("columns"))
    result = grouped.select(*out)
    return result.withColumn(
        "quality_score",
        score(F.col("total_records"), F.col("null_records"), F.col("duplicates"), F.col("empty_strings")))


def iso_instant(at: dt.datetime) -> str:
    """ISO-8601 text of a UTC instant, without offset."""
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return at.isoformat()


def quality_report(df: DataFrame, table_name: str, at: dt.datetime | Column | None = None,
                   by: list[str] | tuple[str, ...] = (), weighted: DataFrame | None = None) -> DataFrame:
    """The nested quality record of a table (one row, or one per ``by`` group).

    Columns: table_name, timestamp (run instant, ISO-8601 UTC without offset),
    total_records, columns, duplicates, null_records, quality_score.
    """
    metrics = profile(df, by=by, weighted=weighted)
    if isinstance(at, Column):
        stamp = F.replace(utc_clock(at).cast("string"), F.lit(" "), F.lit("T"))
    else:
        stamp = F.lit(iso_instant(at or dt.datetime.now(dt.timezone.utc)))
    return metrics.select(
        *[col_of(k) for k in by],
        F.lit(table_name).alias("table_name"),
        stamp.alias("timestamp"),
        "total_records", "columns", "duplicates", "null_records", "quality_score",
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, type, nulls, null share, distincts, empties."""
    # Nothing here asks for duplicates, so rows are counted as they are, without grouping them.
    report = profile(df, weighted=df.withColumn(WEIGHT, F.lit(1)))
    return (report.select(F.posexplode("columns").alias("pos", "c"))
            .select((F.col("pos") + 1).cast("int").alias("position"), "c.*"))


def problem_columns(df: DataFrame) -> DataFrame:
    """The columns that hold NULLs or empty strings, with both counts, from one pass over the table."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    counts = [F.struct(F.lit(c).alias("column_name"), F.count_if(col_of(c).isNull()).alias("null_count"),
                       (F.count_if(blank(col_of(c))) if c in strings else F.lit(0).cast("long")).alias("empty_string_count"))
              for c in df.columns]
    return (df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
            .where((F.col("null_count") > 0) | (F.col("empty_string_count") > 0)))


# Sketch size of the approximate profile: 2^12 buckets, a relative standard
# error of about 1.6%, so estimates lie within 5% of the exact count with
# high probability.
SKETCH_LG_K = 12


def _sketch_input(df: DataFrame, name: str) -> Column:
    """The column in a type the HLL sketch takes (INT, BIGINT, STRING or BINARY)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return col_of(name)
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return col_of(name).cast("int")
    if isinstance(dtype, (T.MapType, T.ArrayType, T.StructType)):
        return F.to_json(_comparable(df, name))
    return col_of(name).cast("string")


def approx_column_profile(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Column profile without the whole-row shuffle: exact NULL and empty counts,
    HyperLogLog sketch estimates of distinct non-NULL values.

    One scan with map-side partial aggregation; each task keeps one small
    sketch per column, and sketches merge, so the cost does not grow with
    the number of distinct values.  For tables where exact distinct counts
    cost too much.
    """
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(col_of(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count(col_of(c)).alias(f"_v{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k)).alias(f"_a{i}"))
        if c in strings:
            aggs.append(F.count_if(blank(col_of(c))).alias(f"_e{i}"))
    row = df.agg(*aggs)
    total = F.col("_total")
    stats = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").cast("long").alias("null_count"),
            (_safe_ratio(F.col(f"_n{i}"), total) * 100).alias("null_percentage"),
            # The sketch passes over the empty string, which is a value too.
            F.when(F.col(f"_v{i}") > 0, F.greatest(
                F.col(f"_a{i}") + (F.when(F.col(f"_e{i}") > F.col(f"_n{i}"), 1).otherwise(0) if c in strings else 0), F.lit(1)))
             .otherwise(F.lit(0)).cast("long").alias("approx_distinct"),
            (F.col(f"_e{i}") if c in strings else F.lit(0)).cast("long").alias("empty_string_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return row.select(F.inline(F.array(*stats)))
