"""Drop later copies of messages from a stream, whatever micro-batch they come in.

What was seen is kept as one compressed bitmap for each range of 65,536 numbers, and
as a mere flag once the range is complete. The state thus grows with the gaps in
``seq`` and not with the messages; gaps of equal size compress to almost nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

RANGE_BITS = 16
RANGE = 1 << RANGE_BITS


def mark_seen(seen: bytes | None, seqs: np.ndarray) -> tuple[bytes | None, np.ndarray]:
    """The bitmap with ``seqs`` of its range added, and which of them are new to it.

    Of equal numbers in ``seqs`` only the first is new. A complete bitmap is None.
    """
    if seen is None:
        return None, np.zeros(len(seqs), bool)
    bits = np.unpackbits(np.frombuffer(seen, np.uint8)).astype(bool)
    places = seqs & (RANGE - 1)
    new = np.zeros(len(seqs), bool)
    new[np.unique(places, return_index=True)[1]] = True
    new &= ~bits[places]
    bits[places] = True
    return None if bits.all() else np.packbits(bits).tobytes(), new


def _new_messages(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    stored = state.get[0] if state.exists else zlib.compress(bytes(RANGE // 8))
    seen = None if stored is None else zlib.decompress(stored)
    for frame in frames:
        seen, new = mark_seen(seen, frame["seq"].to_numpy(np.int64))
        yield frame[new].drop(columns="_range")
    state.update((None if seen is None else zlib.compress(seen),))


def first_copies(stream: DataFrame) -> DataFrame:
    """The first message of every ``seq`` on the stream; no message is too late to count.

    Times cross to Python as microseconds, so that no time zone touches them.
    """
    times = [f.name for f in stream.schema if isinstance(f.dataType, TimestampType)]
    plain = stream.withColumns({c: F.unix_micros(c) for c in times})
    schema = StructType([StructField(f.name, LongType() if f.name in times else f.dataType) for f in stream.schema])
    new = (plain.withColumn("_range", F.shiftright("seq", RANGE_BITS)).groupBy("_range")
           .applyInPandasWithState(_new_messages, schema, "seen binary", "append", GroupStateTimeout.NoTimeout))
    return new.withColumns({c: F.timestamp_micros(c) for c in times})
