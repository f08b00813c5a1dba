"""Session settings and the shared working folder.

Jobs that write tables (snapshots, model inputs, stored models, run logs)
or cut lineage write under one shared folder: the one the cluster names in
``spark.checkpoint.dir``.  Only when a local session has none (a laptop, a
test) do we create a fresh private folder and register it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on (UTC wall time,
    AQE, dynamic partition overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    work_dir(spark)
    return spark


def build_local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tarmac") -> SparkSession:
    """A local session for development and tests; clusters bring their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, stored models and checkpoints.

    This is the folder that ``spark.checkpoint.dir`` names, itself: what one
    application stores there under a stable name, the next one finds.  When
    the session has none, a local session gets a private folder; a cluster
    session fails, since its machines share no temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not path:
        registered = context.getCheckpointDir()
        if registered:
            path = os.path.dirname(registered.rstrip("/"))
        elif context.master == "local" or context.master.startswith("local["):
            path = tempfile.mkdtemp(prefix="tarmac-work-")
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the working folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, *inputs: object) -> str:
    """The folder under the working folder that every run of a job over the
    same inputs shares, so that a later run finds what an earlier one stored."""
    digest = hashlib.sha256("|".join(map(str, inputs)).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder: survives executor loss
    and bounds the plan of iterative jobs."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared
    working folder and return the table read back: later stages start from
    stored rows instead of recomputing the plan."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
