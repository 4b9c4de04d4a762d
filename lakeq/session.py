"""Session settings and per-run working folders.

Jobs that write intermediate tables put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder.  Only a local-mode session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every lakeq job relies on: UTC wall clock for time partitions and
# adaptive execution for shuffle sizing, skew splitting and join re-planning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "lakeq", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings lakeq expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC clock, AQE)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    If it is unset and the session runs in local mode, a fresh folder is
    created and installed as the checkpoint folder.  On a cluster an unset
    checkpoint folder is an error, since local folders are not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lakeq-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakeq/{name}-{uuid.uuid4().hex[:12]}"


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the shared root and read it back: its work is never repeated."""
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_database(spark: SparkSession, name: str) -> str:
    """Create a new database with a unique name and return that name."""
    db = f"{name}_{uuid.uuid4().hex[:10]}".lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    return db
