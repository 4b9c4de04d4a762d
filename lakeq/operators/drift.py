"""How far the values of a column shift from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeq.functions.columns import col_of
from lakeq.session import keep_table


def column_drift(df: DataFrame, month: Column, column: str) -> DataFrame:
    """Per month but the first: ``month``, ``row_count``, and ``drift`` against the latest month before that has rows.

    Drift is the greatest distance between the two cumulative distributions,
    from 0 (equal) to 1 (disjoint); NULL comes first and NaN last.  Values are
    counted first and dealt out in ranges, so that the running sums of a column
    with very many values are spread over tasks too.
    """
    counts = df.groupBy(month.alias("month"), col_of(column).alias("value")).agg(F.count("*").alias("n"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = keep_table(counts.repartitionByRange(tasks, "value").withColumn("range", F.spark_partition_id()), "value_counts")
    in_time = Window.orderBy("month")  # a row per month
    months = counts.groupBy("month").agg(F.sum("n").alias("row_count")).select(
        "month", "row_count", F.lag("row_count").over(in_time).alias("rows_before"), F.lead("month").over(in_time).alias("next"))
    own = counts.select("month", "range", "value", F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    earlier = counts.join(F.broadcast(months.select("month", "next")), "month").where("next IS NOT NULL").select(
        F.col("next").alias("month"), "range", "value", F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
    both = own.unionByName(earlier).groupBy("month", "range", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    lower = Window.partitionBy("month").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = both.groupBy("month", "range").agg(F.sum("now").alias("now"), F.sum("before").alias("before")).select(
        "month", "range", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_below") for c in ("now", "before")])
    up_to = Window.partitionBy("month", "range").orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0)
    running = both.select("month", "range", *[F.sum(c).over(up_to).alias(c) for c in ("now", "before")])
    return (running.join(offsets, ["month", "range"]).join(F.broadcast(months.drop("next")), "month").where("rows_before IS NOT NULL")
            .groupBy("month").agg(F.max("row_count").alias("row_count"), F.max(F.abs(
                (F.col("now") + F.col("now_below")) / F.col("row_count")
                - (F.col("before") + F.col("before_below")) / F.col("rows_before"))).alias("drift")))
