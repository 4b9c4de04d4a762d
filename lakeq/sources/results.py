"""Saved query results: run SQL, keep the result under the results location, fetch it by id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECORD = "location string, chosen_by string"


def _record(results_root: str, query_id: str) -> str:
    return f"{results_root.rstrip('/')}/queries/{query_id}"


def result_path(results_root: str, workgroup: str, query_id: str) -> str:
    return f"{results_root.rstrip('/')}/{workgroup}/{query_id}"


def run_query(spark: SparkSession, sql: str, results_root: str, workgroup: str = "primary",
              database: str | None = None, location: str | None = None, enforced: bool = False) -> str:
    """Run ``sql`` (names resolve in ``database``), save the result and return its query id.

    The result is written as Parquet under ``<results_root>/<workgroup>/<id>/``,
    or in a folder of its own under ``location`` if that is given and the
    workgroup doesn't insist on its own place (``enforced``).  A small record
    under the results root remembers where.
    """
    query_id = uuid.uuid4().hex
    chosen = location is not None and not enforced
    target = f"{location.rstrip('/')}/{query_id}" if chosen else result_path(results_root, workgroup, query_id)
    previous = spark.catalog.currentDatabase()
    if database:
        spark.catalog.setCurrentDatabase(database)
    try:
        result = spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    result.write.mode("errorifexists").parquet(target)
    spark.createDataFrame([(target, "client" if chosen else "workgroup")], RECORD).coalesce(1).write.json(
        _record(results_root, query_id))
    return query_id


def saved_at(spark: SparkSession, results_root: str, query_id: str) -> tuple[str, str]:
    """The folder of a saved result, and who chose it: ``client`` or ``workgroup``."""
    return tuple(spark.read.schema(RECORD).json(_record(results_root, query_id)).first())


def query_result(spark: SparkSession, results_root: str, query_id: str) -> DataFrame:
    """Read a saved result back by its query id."""
    return spark.read.parquet(saved_at(spark, results_root, query_id)[0])
