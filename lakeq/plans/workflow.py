"""The lake workflow: raw files to queryable tables in one application.

Stages run in order, each only if the previous one succeeded:

1. crawl the raw root and register each source folder as ``raw_<name>``;
2. run the quality ETL on every ``raw_`` table;
3. crawl only the ETL's output path and register each output folder as a
   table of the folder's name, with its partitions.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from lakeq.config import EtlConfig
from lakeq.plans import etl
from lakeq.sources import crawler

log = logging.getLogger(__name__)


@dataclasses.dataclass
class LakeRun:
    raw_database: str
    processed_database: str | None
    etl_summary: DataFrame | None
    tables: DataFrame | None     # table_name, row_count, partition_count of the processed tables
    failed_stage: str | None


def run_lake(spark: SparkSession, raw_root: str, config: EtlConfig, at: dt.datetime | None = None,
             raw_database: str | None = None, processed_database: str | None = None) -> LakeRun:
    """Crawl raw files, run the ETL on all raw_ tables, crawl the output; stop after a failed stage."""
    try:
        raw = crawler.crawl(spark, raw_root, prefix=config.input_table_prefix, db=raw_database)
    except Exception as exc:
        log.error("raw crawl failed: %s", exc)
        return LakeRun(raw_database or "", None, None, None, "crawl_raw")
    run_config = config.replace(input_database=raw.database)
    try:
        summary = etl.run_tables(spark, run_config, at)
    except etl.EtlFailure as exc:
        log.error("%s", exc)
        return LakeRun(raw.database, None, exc.summary, None, "etl")
    processed = crawler.crawl(spark, run_config.outputs_root, prefix="", db=processed_database)
    return LakeRun(raw.database, processed.database, summary,
                   crawler.table_summaries(spark, processed.database), None)
