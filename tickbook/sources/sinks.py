"""Writers for message folders, partitioned logs and small job state.

Nothing here overwrites or deletes: every table version and every appended
batch goes to a new folder whose name carries a fresh attempt id, and a job
records the folders it committed in its state file. A run repeated after a
failure writes a new attempt; the abandoned one is never read, so outputs are
exactly once without removing any file.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VALUE_UPDATES_SUBJECT = "mvupdates"


def write_messages(formatted: DataFrame, subject: str = VALUE_UPDATES_SUBJECT) -> DataFrame:
    """Market value texts as messages: (subject, payload bytes, ts, trigger, owner, symbol, seq).

    One message per input row, duplicates kept; the payload is the UTF-8
    encoding of the text.
    """
    return formatted.select(
        F.lit(subject).alias("subject"),
        F.col("text").cast("binary").alias("payload"),
        "ts", "trigger", "owner", "symbol", "seq",
    )


def attempt_path(folder: str, name: str) -> str:
    """A new folder ``<folder>/<name>-<attempt id>`` for one write attempt."""
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def append_batch(df: DataFrame, folder: str, batch_id: str | int) -> str:
    """Write one batch of ``df`` into a new attempt folder under ``folder``.

    Returns the folder, for the caller to record once the batch is committed.
    An empty batch still leaves a file carrying the schema.
    """
    path = attempt_path(folder, f"batch={batch_id}")
    df.write.mode("errorifexists").parquet(path)
    return path


def read_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The union of committed batch folders."""
    return spark.read.parquet(*paths)


def write_table(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table in ``folder`` (which must not exist) and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def read_state(spark: SparkSession, folder: str) -> dict | None:
    """Latest JSON job state in ``folder`` (a cursor, a version), or None."""
    base, fs = _hadoop_path(spark, folder)
    if not fs.exists(base):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(base)
                   if st.getPath().getName().startswith("state-")
                   and st.getPath().getName().endswith(".json"))
    if not names:
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(base, names[-1]))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))


def write_state(spark: SparkSession, folder: str, state: dict) -> None:
    """Commit ``state`` as ``state-<version>.json`` in ``folder``.

    The file is written under a temporary name and renamed, so a reader sees
    either the previous state or the complete new one. Earlier states are kept.
    """
    version = int(state["version"])
    jvm = spark.sparkContext._jvm
    base, fs = _hadoop_path(spark, folder)
    fs.mkdirs(base)
    final = jvm.org.apache.hadoop.fs.Path(base, f"state-{version:012d}.json")
    tmp = jvm.org.apache.hadoop.fs.Path(base, f".state-{version:012d}.json.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps(state, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not commit job state {final}")


def folder_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))
