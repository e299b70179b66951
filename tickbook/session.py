"""Session helpers: Spark settings for these jobs and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: UTC session time, adaptive execution with
# skew-join splitting, and RocksDB for the state of de-duplicating streams.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tickbook",
                  extra: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied (and ``extra`` on top)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Durable job state (cursors, stored books, streaming checkpoints) lives
    under it so that any executor or a restarted driver can reach it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def work_folder(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder under the checkpoint root; ``unique`` appends a fresh id."""
    path = "/".join([checkpoint_root(spark), "tickbook", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path
