"""Whole columns of text as NumPy arrays: UTF-8 bytes, words and word shingles.

The operators of this package read texts in Arrow batches and work on the
batch's bytes at once instead of on Python strings. Nulls count as empty texts.
Words are runs of bytes other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickbook.session import work_folder
from tickbook.sources.sinks import write_table

CHUNK_BYTES = 1 << 19
CHUNK_TEXTS = 10_000

#: Class 0 for white space, 1 for bytes of words.
WORD = np.ones(256, np.uint8)
WORD[[9, 10, 11, 12, 13, 32]] = 0
_MULTIPLIER = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
_BYTES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_powers: dict[int, np.ndarray] = {}


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage."""
    return write_table(df, work_folder(df.sparkSession, "llm", name, unique=True))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets at which its texts begin and end."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``limit`` bytes together: (first, last + 1, bytes, offsets)."""
    data, offsets = utf8(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n, first + CHUNK_TEXTS)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def fold_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the accented capitals of Latin-1 made small."""
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] != 0x97)
    return data + (capital * np.uint8(32))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(factor: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(factor))
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + (1 << 16)), factor, np.uint64)
        steps[0] = 1
        known = _powers[int(factor)] = np.multiply.accumulate(steps)
    return known


def run_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of bytes of one class, and for each text the number of runs before it.

    ``classes`` gives each byte's class; runs of class 0 are left out.
    """
    kinds = classes[data]
    new = np.ones(len(data), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=new[1:])
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    bounds = np.flatnonzero(new)
    stops = np.append(bounds[1:], len(data))[:len(bounds)]
    kept = kinds[bounds] > 0
    starts, stops = bounds[kept], stops[kept]
    return starts, stops, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the given byte spans; ``fold_case`` ignores the case of A to Z."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTES)[data] * _power_table(_MULTIPLIER, n)[:n], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts] + (stops - starts).astype(np.uint64))


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, with A to Z in either case alike.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none. Returns the hashes, for each text the number of
    hashes before it, and for each text its number of words.
    """
    starts, stops, before = run_spans(data, offsets, WORD)
    words = span_hashes(data, starts, stops, fold_case=True)
    counts = np.diff(before)
    n = max(0, len(words) - size + 1)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(size):
        rolled[:n] = rolled[:n] * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[i])
        for w in words[before[i]:before[i + 1]]:
            value = np.uint64((int(value) * 0x9E3779B97F4A7C15 + int(w)) & 0xFFFFFFFFFFFFFFFF)
        rolled[before[i]] = value
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    after = np.concatenate([[0], np.cumsum(kept)])
    where = np.arange(after[-1]) + np.repeat(before[:-1] - after[:-1], kept)
    return mix(rolled[where]), after, counts
