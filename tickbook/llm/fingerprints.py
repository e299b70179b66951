"""Document fingerprints from statistically improbable byte windows.

Every window of 32 bytes is ranked by how unusual its entropy is for text. A
window is selected if it is the most unusual of its surroundings for many
positions, which picks the same features in any copy of a passage. Selected
features go into a chain of Bloom filters in text order. Two fingerprints are as
alike as their filters' bits overlap beyond what chance explains.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tickbook.llm.texts import chunks, mix

WINDOW = 32
#: A feature is the rarest window of at least this many of the 32 neighbourhoods around it.
POPULAR = 8
FILTER_BITS = 2048
FILTER_FEATURES = 128
HASHES = 4
CHUNK_BYTES = 1 << 20

#: Scaled sum of c * log2(c) over the byte counts c of a window; typical text has 3.9 bits of entropy a window.
_TERMS = np.array([0] + [round(1000 * c * np.log2(c)) for c in range(1, WINDOW + 1)], np.int64)
_TYPICAL = round(1000 * WINDOW * (np.log2(WINDOW) - 3.9))


def rarity(data: np.ndarray) -> np.ndarray:
    """For every window of ``data``, how far its entropy lies from that of typical text."""
    n = len(data) - WINDOW + 1
    earlier, later = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for gap in range(1, WINDOW):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        earlier[gap:] += same
        later[:-gap] += same
    growth = np.diff(_TERMS)
    sums = np.empty(n, np.int64)
    sums[0] = _TERMS[np.bincount(data[:WINDOW])].sum()
    np.cumsum(growth[earlier[WINDOW:]] - growth[later[:n - 1]], out=sums[1:])
    sums[1:] += sums[0]
    return np.abs(sums - _TYPICAL)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the selected windows in text order, and the text that each belongs to."""
    lengths = np.diff(offsets)
    short = np.flatnonzero((lengths > 0) & (lengths < WINDOW))
    found = [np.frombuffer(data[offsets[i]:offsets[i + 1]].tobytes().ljust(WINDOW, b"\0"), np.uint64) for i in short]
    texts, places = short, -np.ones(len(short), np.int64)
    if len(data) >= WINDOW and (lengths >= WINDOW).any():
        key = (rarity(data) << 32) + (1 << 32) - 1 - np.arange(len(data) - WINDOW + 1)
        most = np.minimum(np.maximum(lengths - WINDOW + 1, 0), WINDOW)
        best = key
        for step in (1, 2, 4, 8, 16):
            best = np.maximum(best[:-step], best[step:]) if len(best) > step else best[:0]
        around = np.where(most == WINDOW, lengths - 2 * WINDOW + 2, 0)
        at = np.arange(around.sum()) + np.repeat(offsets[:-1] - np.cumsum(around) + around, around)
        winners, of = (1 << 32) - 1 - (best[at] & (1 << 32) - 1), np.repeat(np.arange(len(lengths)), around)
        few = np.flatnonzero((most > 0) & (most < WINDOW))
        lone = np.array([(1 << 32) - 1 - (int(key[offsets[i]:offsets[i] + most[i]].max()) & (1 << 32) - 1) for i in few], np.int64)
        starts = np.flatnonzero(np.diff(winners, prepend=-1) != 0)
        counts = np.diff(np.append(starts, len(winners)))
        owner = of[starts]
        top = np.zeros(len(lengths), np.int64)
        np.maximum.at(top, owner, counts)
        keep = counts >= np.minimum(POPULAR, top[owner])
        chosen = np.concatenate([winners[starts[keep]], lone])
        texts, places = np.concatenate([texts, owner[keep], few]), np.concatenate([places, chosen])
        found.append(data[chosen[:, None] + np.arange(WINDOW)].view(np.uint64).ravel())
    hashes = np.zeros(len(texts), np.uint64)
    if found:
        for column in np.concatenate(found).reshape(-1, WINDOW // 8).T:
            hashes = mix(hashes ^ column) + np.uint64(1)
    order = np.lexsort((places, texts))
    hashes, texts = hashes[order], texts[order]
    _, first = np.unique(np.stack([texts.astype(np.uint64), hashes], axis=1), axis=0, return_index=True) if len(hashes) else (None, order)
    first = np.sort(first)
    return hashes[first], texts[first]


def fingerprints(column: pa.Array) -> pa.Array:
    """The fingerprint of each text: its Bloom filters in base 64; an empty one for a null or empty text."""
    out = []
    for first, last, data, offsets in chunks(column, CHUNK_BYTES):
        hashes, texts = features(data, offsets)
        counts = np.bincount(texts, minlength=last - first)
        filters = -(-counts // FILTER_FEATURES)
        before = np.concatenate([[0], np.cumsum(filters)])
        rank = np.arange(len(texts)) - (np.cumsum(counts) - counts)[texts]
        bits = np.zeros((before[-1], FILTER_BITS), np.uint8)
        for k in range(HASHES):
            bits[before[texts] + rank // FILTER_FEATURES, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = 1
        packed = np.packbits(bits, axis=1).tobytes()
        size = FILTER_BITS // 8
        out += [base64.b64encode(packed[size * a:size * b]).decode() for a, b in zip(before[:-1], before[1:], strict=True)]
    return pa.array(out, pa.string())


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1.

    Each filter of the shorter chain counts with its best match in the other, by
    its bits. Overlap up to three standard deviations over chance counts as
    none. Two empty fingerprints are equal; an empty one is unlike any other.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((one, other), key=lambda x: (len(x), x)))
    nb = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = score = 0.0
    for row in a:
        n = int(np.bitwise_count(row).sum())
        both = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = n * nb / FILTER_BITS
        least = chance + 3 * np.sqrt(chance * (1 - n / FILTER_BITS) * (1 - nb / FILTER_BITS))
        most = np.minimum(n, nb)
        score += n * float(np.clip((both - least) / np.maximum(most - least, 1), 0, 1).max())
        total += n
    return score / total


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Column function: the fingerprint of a text."""
    return fingerprints(text)


@F.arrow_udf(DoubleType())
def fingerprint_likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Column function: the likeness of two fingerprints; null counts as empty."""
    return pa.array([likeness(a or "", b or "") for a, b in zip(one.to_pylist(), other.to_pylist(), strict=True)], pa.float64())
