"""Records that may describe the same customer.

Customers that share an email address or a name form a block.  A block links
its customers through the least of them, so it costs as many links as it has
members, and groups follow from the links however long their chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeq.operators.analytics import united_name
from lakeq.operators.components import connected_components
from lakeq.session import keep_table


def merge_candidates(customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Customers in groups of two or more: group_id (least id), id, group_size, shares_email, shares_name.

    Emails compare without outer spaces and letter case; names also by composed
    Unicode form and with runs of spaces as one.  Every version of a customer
    counts; what is NULL or empty matches nothing.
    """
    trimmed = lambda c: F.trim(F.regexp_replace(c, " +", " "))
    names = customers.select("name").distinct().select("name", united_name(trimmed(F.col("name"))).alias("value"))
    marks = (customers.select(key, F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value"))
             .unionByName(customers.join(names, "name").select(key, F.lit("name").alias("kind"), "value")))
    marks = keep_table(marks.where(F.col(key).isNotNull() & (F.col("value") != "")).distinct(), "customer_marks")
    blocks = keep_table(marks.groupBy("kind", "value").agg(F.min(key).alias("least"), F.count("*").alias("members")).where("members > 1"),
                        "customer_blocks")
    shared = keep_table(marks.join(blocks, ["kind", "value"]).groupBy(key, "least").agg(
        F.bool_or(F.col("kind") == "email").alias("email"), F.bool_or(F.col("kind") == "name").alias("name")), "shared_marks")
    groups = connected_components(shared.select(F.col(key).cast("long").alias("a"), F.col("least").cast("long").alias("b")))
    # The least customer of a group hangs below none.
    groups = groups.select(F.col("component").alias("node"), "component").distinct().unionByName(groups).distinct()
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    flags = shared.groupBy(key).agg(F.bool_or("email").alias("shares_email"), F.bool_or("name").alias("shares_name"))
    return (groups.join(sizes, "component").join(flags, F.col("node") == F.col(key))
            .select(F.col("component").alias("group_id"), key, "group_size", "shares_email", "shares_name"))
