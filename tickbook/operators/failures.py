"""Value updates that never reached their readers, to be published again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.operators.parse import with_value_update
from tickbook.sources.messages import decode_utf8


def read_attempts(publishes: DataFrame) -> DataFrame:
    """Publish attempts with ``update``, what their payload says, or null if it isn't a value update.

    ``body`` keeps the stored bytes.
    """
    return with_value_update(publishes.select("seq", "ts", "writer", F.coalesce("acked", F.lit(False)).alias("acked"), F.col("payload").alias("body"),
                                              decode_utf8(F.col("payload")).alias("payload"))).drop("payload")


def last_attempts(attempts: DataFrame) -> DataFrame:
    """Per owner and symbol, the last attempt and, as ``reached``, the last one that was acknowledged."""
    attempt = F.struct("ts", "seq", "acked", F.col("update.value").alias("value"), F.col("body").alias("payload"))
    return (attempts.where("update is not null").groupBy(F.col("update.owner").alias("owner"), F.col("update.symbol").alias("symbol"))
            .agg(F.max(attempt).alias("last"), F.max(F.when(F.col("acked"), F.struct("ts", "seq", F.col("update.value").alias("value")))).alias("reached")))


def failed_updates(attempts: DataFrame, failed: DataFrame) -> DataFrame:
    """Holdings whose last attempt failed, with that attempt and the number of ``failures`` since one succeeded.

    ``failed`` holds those of :func:`last_attempts` whose last attempt wasn't
    acknowledged. Pass a stored table: its size then lets adaptive execution
    broadcast it, or spread a holding with very many attempts.
    """
    place = F.struct("ts", "seq")
    open_ = failed.select(F.col("owner").alias("_owner"), F.col("symbol").alias("_symbol"), F.struct("reached.ts", "reached.seq").alias("_since"), F.col("reached").isNull().alias("_never"))
    since = (attempts.where("update is not null and not acked").select("update.owner", "update.symbol", place.alias("_place"))
             .join(open_, (F.col("owner") == F.col("_owner")) & (F.col("symbol") == F.col("_symbol")))
             .where("_never or _place > _since").groupBy("owner", "symbol").agg(F.count(F.lit(1)).alias("failures")))
    return failed.join(since, ["owner", "symbol"]).select(
        "owner", "symbol", "last.seq", "last.ts", "last.value", "last.payload", F.col("reached.value").alias("acked_value"), "failures")
