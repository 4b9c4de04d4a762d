"""lakeq: a Spark-native data-quality lake pipeline.

Raw files are discovered and registered as tables, profiled into quality
reports, deduplicated (surplus copies go to a quarantine), stripped of
incomplete rows, stamped with processing-time partitions and written in
Parquet, ORC, JSON or CSV, then registered again for SQL analytics.

Every operator is a function from DataFrames to DataFrames; I/O happens at
the edges (``lakeq.sources``) and the jobs that tie them together live in
``lakeq.plans`` and ``lakeq.streaming``.
"""

__version__ = "0.1.0"
