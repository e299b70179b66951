"""Find benchmark items in documents by SimHash fingerprints of item-sized windows.

A document can only hold an item if it has one of the item's rarest shingles of five
words, those that together weigh more than the share that may be missing. Where it
does, the item's shingles align windows of the item's size with the document, and
windows that can't hold enough of them are dropped. The others get a 64-bit SimHash
of their shingles, weighted as in the similarity. The expected distance between
fingerprints at the least similarity, plus three deviations, is the search radius.
Fingerprints are split into eight blocks: two within the radius differ in few bits of
at least one block, so looking up each block and its neighbours finds every item
within the radius. Only these are compared exactly, by the weighted share of the
item's shingles that the window holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.texts import chunks, fold_latin, shingle_hashes, utf8

WORDS = 5
SIMILARITY = 0.8
#: Benchmark text that one scan of the documents looks for; more is looked for in further scans.
BLOCK_BYTES = 16 << 20

_FILTER_BITS = 22
_BYTE = np.arange(256, dtype=np.uint8)


def search_radius(similarity: float) -> int:
    """Bits in which fingerprints of texts this similar differ at most, but for about one pair in a thousand."""
    differ = math.acos(similarity) / math.pi
    return math.ceil(64 * differ + 3 * math.sqrt(64 * differ * (1 - differ)))


def simhash(shingles: np.ndarray, weights: np.ndarray) -> np.uint64:
    """64-bit SimHash of weighted shingle hashes."""
    bits = np.unpackbits(shingles[:, None].view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * (weights @ bits) > weights.sum()).view(np.uint64)[0]


class FingerprintIndex:
    """Finds all fingerprints within ``radius`` bits of a given one."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        blocks = prints[:, None].view(np.uint8).reshape(-1, 8)
        self.order = np.argsort(blocks, axis=0, kind="stable")
        self.edges = [np.searchsorted(np.sort(blocks[:, k]), np.arange(257)) for k in range(8)]

    def near(self, fingerprint: np.uint64) -> np.ndarray:
        """Positions of the fingerprints within the radius, in ascending order."""
        found = []
        for k, value in enumerate(np.array([fingerprint]).view(np.uint8)):
            values = np.flatnonzero(np.bitwise_count(_BYTE ^ value) <= self.radius // 8)
            found.append(self.order[_ranges(self.edges[k][values], self.edges[k][values + 1]), k])
        some = np.unique(np.concatenate(found))
        return some[np.bitwise_count(self.prints[some] ^ fingerprint) <= self.radius]


@dataclass
class BenchmarkIndex:
    """Benchmark items by fingerprint and by shingle.

    ``shingles``, ``positions`` (where each occurs first) and ``weights`` hold the
    distinct shingles of item after item, divided at ``edges``. ``known`` are the
    shingles of all items in order, and ``masses`` their weights in fingerprints.
    ``anchors`` are the rarest shingles of the items in ``anchored``, in order.
    """

    similarity: float
    item_ids: np.ndarray
    sizes: np.ndarray
    edges: np.ndarray
    shingles: np.ndarray
    positions: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    masses: np.ndarray
    anchors: np.ndarray
    anchored: np.ndarray
    prints: FingerprintIndex | None = None

    def __post_init__(self):
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.anchors >> np.uint64(64 - _FILTER_BITS)] = True
        self.parts = [slice(a, b) for a, b in pairwise(self.edges.tolist())]
        self.total = np.array([self.weights[p].sum() for p in self.parts])

    def fingerprint(self, shingles: np.ndarray) -> np.uint64:
        """SimHash of a text's shingles, of which only those that items have count."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return simhash(shingles, np.where(self.known[at] == shingles, self.masses[at], 0))


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to before its stop, one range after the other."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def build_index(item_ids: list[int], texts: pa.Array, similarity: float = SIMILARITY) -> BenchmarkIndex:
    """Index benchmark items; a shingle weighs less the more items have it."""
    data, offsets = utf8(texts)
    every, after, sizes = shingle_hashes(fold_latin(data), offsets, WORDS)
    owners = np.repeat(np.arange(len(item_ids)), np.diff(after))
    order = np.lexsort((every, owners))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(owners[order]) != 0) | (every[order][1:] != every[order][:-1])
    rows, repeats = order[new], np.diff(np.append(np.flatnonzero(new), len(order)))
    owner, shingles = owners[rows], every[rows]
    known, inverse, items_with = np.unique(shingles, return_inverse=True, return_counts=True)
    rarity = np.log1p(len(item_ids) / items_with)
    weights = rarity[inverse] * repeats
    edges = np.searchsorted(owner, np.arange(len(item_ids) + 1))
    # each item's rarest shingles, up to the one with which they weigh more than may be missing
    rarest = np.lexsort((rows, -rarity[inverse], owner))
    before = np.cumsum(weights[rarest]) - weights[rarest]
    before -= before[edges[owner]]
    anchors = rarest[before <= (1 - similarity + 1e-6) * np.bincount(owner, weights, len(item_ids))[owner]]
    anchors = anchors[np.argsort(shingles[anchors], kind="stable")]
    # with square roots the product of two vectors adds up the weights of what both have
    masses = np.rint(1000 * np.sqrt(rarity)).astype(np.int64)
    index = BenchmarkIndex(similarity, np.array(item_ids), sizes, edges, shingles, rows - after[owner], weights, known, masses, shingles[anchors], owner[anchors])
    prints = [index.fingerprint(every[a:b]) if b > a else 0 for a, b in pairwise(after.tolist())]
    index.prints = FingerprintIndex(np.array(prints, np.uint64), search_radius(similarity))
    return index


def _aligned_windows(index: BenchmarkIndex, item: int, shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where windows begin that the item's shingles align and that may hold enough of them; ``order`` sorts ``shingles``."""
    part = index.parts[item]
    left, right = (np.searchsorted(shingles, index.shingles[part], side, sorter=order) for side in ("left", "right"))
    at, row = order[_ranges(left, right)], np.repeat(np.arange(len(left)), right - left)
    begin = np.unique(np.maximum(at - index.positions[part][row], 0))
    by_place = np.argsort(at, kind="stable")
    weight_before = np.concatenate([[0], np.cumsum(index.weights[part][row][by_place])])
    end = begin + max(1, index.sizes[item] - WORDS + 1)
    most = np.subtract(*(weight_before[np.searchsorted(at, place, sorter=by_place)] for place in (end, begin)))
    return begin[most >= (index.similarity - 1e-6) * index.total[item]]


def _search_text(index: BenchmarkIndex, shingles: np.ndarray, items: np.ndarray) -> dict[int, tuple[float, int]]:
    """Similarity and start of the best window for each of ``items`` that the text holds."""
    order = np.argsort(shingles, kind="stable")
    begins = [_aligned_windows(index, i, shingles, order) for i in items.tolist()]
    item, begin = np.repeat(items, [len(b) for b in begins]), np.concatenate(begins)
    by_window = np.lexsort((item, index.sizes[item], begin))
    item, begin = item[by_window], begin[by_window]
    size = index.sizes[item]
    best: dict[int, tuple[float, int]] = {}
    new = np.ones(len(item) + 1, bool)
    new[1:-1] = (np.diff(begin) != 0) | (np.diff(size) != 0)
    for a, b in pairwise(np.flatnonzero(new).tolist()):
        start = int(begin[a])
        held = shingles[start:start + max(1, int(size[a]) - WORDS + 1)]
        for i in np.intersect1d(index.prints.near(index.fingerprint(held)), item[a:b]).tolist():
            part = index.parts[i]
            share = float(index.weights[part][np.isin(index.shingles[part], held)].sum() / index.total[i])
            if share >= index.similarity - 1e-9 and share > best.get(i, (0.0,))[0]:
                best[i] = (share, start)
    return best


def find_items(index: BenchmarkIndex, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, int, int]]:
    """Best window (similarity, first word, number of words) for each text and item that match."""
    shingles, after, counts = shingle_hashes(fold_latin(data), offsets, WORDS)
    hits = np.flatnonzero(index.maybe[shingles >> np.uint64(64 - _FILTER_BITS)])
    left, right = (np.searchsorted(index.anchors, shingles[hits], side) for side in ("left", "right"))
    hits, left, right = hits[right > left], left[right > left], right[right > left]
    text = np.searchsorted(after, hits, "right") - 1
    best = {}
    for a, b in pairwise(np.flatnonzero(np.diff(text, prepend=-1, append=-1)).tolist()):
        t = int(text[a])
        items = np.unique(index.anchored[_ranges(np.unique(left[a:b]), np.unique(right[a:b]))])
        for i, (share, start) in _search_text(index, shingles[after[t]:after[t + 1]], items).items():
            best[t, i] = (share, start, int(min(index.sizes[i], counts[t] - start)))
    return best


def benchmark_blocks(benchmark: DataFrame, similarity: float) -> Iterator[BenchmarkIndex]:
    """Indexes of all benchmark items with text, each of about ``BLOCK_BYTES`` at most."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    n = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1)
    for k in range(n):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).distinct().toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
        yield build_index(some["item_id"].to_pylist(), some["text"].combine_chunks(), similarity)


def _pairs(index: BenchmarkIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in chunks(batch.column("text")):
                found = [(batch.column("doc_id")[first + t].as_py(), int(index.item_ids[i]), *window) for (t, i), window in find_items(index, data, offsets).items()]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()), strict=True)],
                                                     names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return run


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    Returns ``doc_id``, ``item_id``, ``similarity`` (weighted share of the
    item's five-word shingles in the document's most similar window of the
    item's size, Latin letters in either case alike), ``first_word`` and ``n_words`` of
    that window. Null or empty texts match nothing; repeated rows are searched
    one by one; an item of under five words matches a text that is the same.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for index in benchmark_blocks(benchmark, similarity):
        part = docs.mapInArrow(_pairs(index), "doc_id long, item_id long, similarity double, first_word long, n_words long")
        found = part if found is None else found.unionByName(part)
    return found


def _clean(index: BenchmarkIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(len(batch), bool)
            for first, _, data, offsets in chunks(batch.column(batch.schema.get_field_index("text"))):
                keep[[first + t for t, _ in find_items(index, data, offsets)]] = False
            yield batch.filter(pa.array(keep))

    return run


def without_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose texts contain no benchmark item, with all their columns."""
    for index in benchmark_blocks(benchmark, similarity):
        docs = docs.mapInArrow(_clean(index), docs.schema)
    return docs
