"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the operators are planned for: adaptive execution re-plans joins
# from runtime sizes (broadcasting small sides it has measured) and splits
# skewed shuffle partitions, such as the online store's. A join keeps rows where
# they are if they were dealt by some of its keys already. Small shuffle partitions
# keep the memory of a grouping task the same however large the tables are.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "hierforecast", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Written tables and checkpoints go below it, so that every executor can
    read them back after a failure. It is read from the session, never made up.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder for one run's output."""
    return f"{work_dir(spark)}/hierforecast/{name}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, job: Callable, values: Iterable) -> list:
    """`job` of each value, all at once, so that the small jobs of one fill the others' pauses; results in order."""
    values = list(values)
    with ThreadPoolExecutor(max(len(values), 1)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job), v) for v in values]]
