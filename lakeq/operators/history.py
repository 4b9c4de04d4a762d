"""Join events to the version of a record that stood on their day.

Many events may share a key (one account can have a tenth of all sales), but
only so many days.  So versions are looked up once per key and day, which
bounds what any task holds, and the events fetch them by key and day, which
spreads a busy key over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeq.functions.timeparts import utc_date


def join_as_of(events: DataFrame, versions: DataFrame, key: str, day: str, landed: str, carried: list[str]) -> DataFrame:
    """Add the columns ``carried`` and ``version_landed_at`` of the version that was latest at the end of each event's day.

    ``day`` is a date of the events, ``landed`` the instant of the versions;
    days are UTC.  Of versions with one instant the greatest counts, by the
    carried columns in their order, NULL lowest.  Events without an earlier
    version get NULLs.
    """
    version = F.struct(F.col(landed).alias("version_landed_at"), *carried)
    changes = versions.groupBy(key, utc_date(landed).alias(day)).agg(F.max(version).alias("version"))
    asked = events.select(key, day).distinct()
    # On one day a change comes before the question.
    order = Window.partitionBy(key).orderBy(day, F.col("version").isNull())
    known = (changes.unionByName(asked.withColumn("version", F.lit(None).cast(changes.schema["version"].dataType)))
             .withColumn("standing", F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .where("version IS NULL").select(key, day, "standing"))
    return (events.join(known, [key, day], "left")
            .select(*events.columns, "standing.version_landed_at", *[F.col("standing")[c].alias(c) for c in carried]))
