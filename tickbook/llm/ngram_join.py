"""Exact Jaccard join of documents on word n-grams, as a blocked sparse matrix product.

Documents are rows and n-grams columns of an incidence matrix. The rows are cut
into blocks of texts and the columns into ranges of n-gram hashes. Meeting in a
column block, the row blocks learn which of their n-grams occur elsewhere and
how often; n-grams of one document alone can't add to any overlap and go no
further. A document whose shared n-grams are fewer than any partner needs is
done. Among the rest, overlap counts are accumulated for pairs that share one of
their rarest n-grams, and pairs below the bound that their sizes set are
discarded.

Large groups of copies don't cost all their pairs: every n-gram's documents are
first compared with the most central one, linked documents merge, and only pairs
of different components are compared after that, less those that the triangle
inequality of Jaccard distance excludes. No link between components is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.components import connected_components
from tickbook.llm.texts import chunks, mix, shingle_hashes, store

WORDS = 5
SIMILARITY_PERCENT = 80
COLUMN_BLOCK_BYTES = 12 << 20
ROW_BLOCK_BYTES = 8 << 20
ROW_BLOCK_DOCS = 30_000

_PIECE = "dest int, block long, hashes binary, owners binary, counts binary, doc_ids array<long>, sizes binary, keys binary"
_SET = "doc_id long, n_shingles long, set_key binary, n_alone long, shared binary"


def _arrow(kind: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, types[t]) for name, t in (c.split() for c in kind.split(", "))])


def _bytes(values: np.ndarray, kind: type) -> bytes:
    return values.astype(kind).tobytes()


def _packed(grams: np.ndarray) -> bytes:
    """N-grams, by 48 bits of their hashes, in six bytes each."""
    return _bytes(grams >> np.uint64(16), np.uint32) + _bytes(grams & np.uint64(0xFFFF), np.uint16)


def _unpacked(data: bytes) -> np.ndarray:
    n = len(data) // 6
    return np.frombuffer(data, np.uint32, n).astype(np.uint64) << np.uint64(16) | np.frombuffer(data, np.uint16, n, 4 * n)


def distinct_sets(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, the owner of each, and the sizes of the sets."""
    owners = np.repeat(np.arange(len(before) - 1), np.diff(before))
    if len(hashes):
        hashes = np.concatenate([np.sort(hashes[a:b]) for a, b in zip(before[:-1], before[1:], strict=True)])
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[new], owners[new]
    return hashes, owners, np.bincount(owners, minlength=len(before) - 1)


def set_keys(hashes: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """128 bits for each set, equal for equal sets only."""
    keys = np.zeros((len(sizes), 2), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        keys[full, 0] = np.add.reduceat(mix(hashes ^ np.uint64(0x243F6A8885A308D3)), starts)
        keys[full, 1] = np.add.reduceat(mix(hashes ^ np.uint64(0x13198A2E03707344)), starts)
    return keys


def _row_block(block: int, n_columns: int, ids: list, hashes: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row block's own part, and its n-grams for each column block."""
    keys = set_keys(hashes, owners, sizes)
    lead = np.zeros(len(sizes), bool)
    lead[np.unique(keys, axis=0, return_index=True)[1]] = True
    lead &= sizes > 0
    grams, owners = hashes[lead[owners]] >> np.uint64(16), owners[lead[owners]]
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    values, starts, counts = np.unique(grams, return_index=True, return_counts=True)
    alone = np.where(counts == 1, owners[starts], -counts)
    many = np.repeat(counts > 1, counts)
    yield pa.RecordBatch.from_arrays([
        pa.array([int(block % n_columns)], pa.int32()), pa.array([block], pa.int64()),
        pa.array([_packed(grams[many])]), pa.array([_bytes(owners[many], np.int16)]), pa.array([None], pa.binary()), pa.array([ids], pa.list_(pa.int64())),
        pa.array([_bytes(np.where(lead | (sizes == 0), sizes, -sizes), np.int64)]), pa.array([keys.tobytes()]),
    ], schema=_arrow(_PIECE))
    edges = np.searchsorted(values, np.array([(k << 48) // n_columns for k in range(1, n_columns)], np.uint64))
    for column, (a, b) in enumerate(zip([0, *edges], [*edges, len(values)], strict=True)):
        if b > a:
            yield pa.RecordBatch.from_arrays([
                pa.array([column], pa.int32()), pa.array([block], pa.int64()), pa.array([_packed(values[a:b])]), pa.array([_bytes(alone[a:b], np.int16)]),
                *(pa.array([None], t) for t in (pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary())),
            ], schema=_arrow(_PIECE))


def _row_blocks(n_columns: int, words: int):
    """Cut documents into row blocks and send each part to its column block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = (TaskContext.get().partitionId() + 1) << 32
        ids, parts, volume = [], [], 0
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1)):
                if parts and (volume + len(data) > ROW_BLOCK_BYTES or len(ids) + last - first > ROW_BLOCK_DOCS):
                    yield from _row_block(block, n_columns, ids, *map(np.concatenate, zip(*parts, strict=True)))
                    block, ids, parts, volume = block + 1, [], [], 0
                hashes, owners, sizes = distinct_sets(*shingle_hashes(data, offsets, words)[:2])
                parts.append((hashes, owners + len(ids), sizes))
                ids += batch.column(0).slice(first, last - first).to_pylist()
                volume += len(data)
        if parts:
            yield from _row_block(block, n_columns, ids, *map(np.concatenate, zip(*parts, strict=True)))

    return run


def _column_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each row block which of its n-grams other documents have, and how many have them."""
    blocks, hashes, owners = [], [], []
    for batch in batches:
        own = batch.column("doc_ids").is_valid()
        if own.true_count:
            yield from pa.Table.from_batches([batch]).filter(own).to_batches()
        for i in np.flatnonzero(~own.to_numpy(zero_copy_only=False)):
            blocks.append(batch.column("block")[i].as_py())
            hashes.append(_unpacked(batch.column("hashes")[i].as_py()))
            owners.append(np.frombuffer(batch.column("owners")[i].as_py(), np.int16))
    if not blocks:
        return
    lengths = [len(x) for x in hashes]
    everything = np.concatenate(hashes)
    order = np.argsort(everything, kind="stable")
    ranked = everything[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    held = np.concatenate(owners)
    total = np.minimum(np.add.reduceat(np.where(held < 0, -held.astype(np.int64), 1)[order], starts), 0xFFFF)
    counts = np.empty(len(everything), np.uint16)
    counts[order] = np.repeat(total, np.diff(np.concatenate([starts, [len(ranked)]])))
    at = 0
    for block, h, o, n in zip(blocks, hashes, owners, lengths, strict=True):
        c = counts[at:at + n]
        at += n
        shared = c > 1
        if shared.any():
            yield pa.RecordBatch.from_arrays([
                pa.array([0], pa.int32()), pa.array([block], pa.int64()),
                pa.array([_packed(h[shared])]), pa.array([o[shared].tobytes()]), pa.array([c[shared].tobytes()]),
                *(pa.array([None], t) for t in (pa.list_(pa.int64()), pa.binary(), pa.binary())),
            ], schema=_arrow(_PIECE))


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's first elements must hold one of any similar set's, in one order for all."""
    return sizes + (-percent * sizes) // 100 + 1


def _gather_rows(percent: int):
    """Put each row block together again and keep the sets that may have partners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                rows[row["block"]].append(row)
        for parts in rows.values():
            own = next(r for r in parts if r["doc_ids"] is not None)
            told = [r for r in parts if r["doc_ids"] is None]
            sizes = np.frombuffer(own["sizes"], np.int64)
            hashes = np.concatenate([_unpacked(r["hashes"]) for r in told] or [np.zeros(0, np.uint64)])
            owners, counts = (np.concatenate([np.frombuffer(r[k], t) for r in told] or [np.zeros(0, t)]) for k, t in (("owners", np.int16), ("counts", np.uint16)))
            order = np.argsort(hashes)
            hashes, owners, counts = hashes[order], owners[order], counts[order]
            many, of = _unpacked(own["hashes"]), np.frombuffer(own["owners"], np.int16)
            single = owners >= 0
            counts = np.concatenate([counts[single], counts[np.searchsorted(hashes, many)] if len(many) else counts[:0]])
            hashes, owners = np.concatenate([hashes[single], many]), np.concatenate([owners[single], of])
            order = np.lexsort((hashes, counts, owners))
            hashes, owners = hashes[order], owners[order]
            shared = np.bincount(owners, minlength=len(sizes))
            before = np.concatenate([[0], np.cumsum(shared)])
            alone = np.abs(sizes) - shared
            open_ = (sizes > 0) & (alone < prefix_length(np.abs(sizes), percent))
            keys = own["keys"]
            yield pa.RecordBatch.from_arrays([
                pa.array(own["doc_ids"], pa.int64()), pa.array(np.abs(sizes)),
                pa.array([keys[16 * i:16 * i + 16] if n else None for i, n in enumerate(sizes)], pa.binary()), pa.array(alone),
                pa.array([_packed(hashes[before[i]:before[i + 1]]) if x else None for i, x in enumerate(open_)], pa.binary()),
            ], schema=_arrow(_SET))

    return run


def _prefixes(percent: int):
    """A row for each of a set's rarest n-grams that another set has, up to the prefix length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, alone = batch.column("n_shingles").to_numpy(), batch.column("n_alone").to_numpy()
            keep = prefix_length(sizes, percent) - alone
            hashes = [_unpacked(x.as_py())[:n].astype(np.int64) for x, n in zip(batch.column("shared"), keep, strict=True)]
            lengths = np.array([len(h) for h in hashes], np.int64)
            of = np.repeat(np.arange(len(hashes)), lengths)
            position = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*hashes, np.zeros(0, np.int64)])), batch.column("set_key").take(pa.array(of)),
                pa.array(sizes[of]), pa.array(alone[of]), pa.array(position + alone[of]),
            ], schema=_arrow("gram long, set_key binary, n long, alone long, position long"))

    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [len(np.intersect1d(_unpacked(x.as_py()), _unpacked(y.as_py()), assume_unique=True))
                  for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "na", "nb")), pa.array(counts, pa.int64())],
                                         schema=_arrow("a binary, b binary, na long, nb long, overlap long"))


def _compared(pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """Overlap counts of the given pairs (a, b) of sets."""
    x = sets.select(F.col("set_key").alias("a"), F.col("n_shingles").alias("na"), F.col("shared").alias("x"))
    y = sets.select(F.col("set_key").alias("b"), F.col("n_shingles").alias("nb"), F.col("shared").alias("y"))
    return store(pairs.join(x, "a").join(y, "b").select("a", "b", "na", "nb", "x", "y")
                 .mapInArrow(_overlaps, "a binary, b binary, na long, nb long, overlap long"), name)


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose sets of ``words``-word n-grams are similar.

    Two documents link when 100 * intersection >= ``percent`` * union of their
    sets (A to Z in either case alike). Returns a row per row of ``docs``:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable over links. Null or wordless texts have empty sets and link with
    nothing; repeated rows link as equal texts do; a null ``doc_id`` gets its
    group's id. Other columns of ``docs`` are ignored. ``docs`` must come from a
    stored table, so that a task run again sees the same rows in the same order.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_columns = int(max(8, -(-volume // COLUMN_BLOCK_BYTES)))
    members = store(
        docs.mapInArrow(_row_blocks(n_columns, words), _PIECE)
        .repartitionById(n_columns, "dest").mapInArrow(_column_blocks, _PIECE)
        .repartition(n_columns, "block").mapInArrow(_gather_rows(percent), _SET), "ngram-sets")
    sets = store(members.where("shared is not null").dropDuplicates(["set_key"])
                 .select("set_key", "n_shingles", "n_alone", "shared"), "ngram-open-sets")

    labels = _linked(sets, percent)
    members = members.select("doc_id", "n_shingles", "set_key")
    grouped = store(members.where("set_key is not null").join(labels, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("component")), "ngram-members")
    # stored, so that the join below can split a large group over several tasks
    least = store(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")), "ngram-group-ids")
    return grouped.join(least, "component").select("doc_id", "n_shingles", "component_id").unionByName(
        members.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _linked(sets: DataFrame, percent: int) -> DataFrame:
    """Components of the sets that are linked."""
    similar = f"100 * overlap >= {percent} * (na + nb - overlap)"
    fits = f"100 * least(na, nb) >= {percent} * greatest(na, nb)"
    grams = sets.mapInArrow(_prefixes(percent), "gram long, set_key binary, n long, alone long, position long")
    centres = grams.groupBy("gram").agg(F.min(F.struct((F.col("alone") / F.col("n")).alias("r"), "set_key", "n")).alias("c"), F.count("*").alias("k")).where("k > 1")
    grams = store(grams.join(centres.select("gram", F.col("c.set_key").alias("centre"), F.col("c.n").alias("nc")), "gram"), "ngram-prefixes")

    stars = _compared(grams.where("set_key != centre").select(F.col("set_key").alias("a"), F.col("centre").alias("b"), F.col("n").alias("na"), F.col("nc").alias("nb"))
                      .where(fits).select("a", "b").distinct(), sets, "ngram-central-overlaps")
    links = stars.where(similar).select("a", "b")
    labels = store(connected_components(links), "ngram-components")

    # d_low and d_high bound each set's distance from the centre of the n-gram.
    known = stars.select(F.col("a").alias("set_key"), F.col("b").alias("centre"), (1 - F.col("overlap") / (F.col("na") + F.col("nb") - F.col("overlap"))).alias("d"))
    placed = (grams.join(known, ["set_key", "centre"], "left")
              .join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
              .join(labels.select(F.col("node").alias("centre"), F.col("component").alias("central")), "centre", "left")
              .select("gram", "set_key", "n", "position", F.coalesce("component", "set_key").alias("component"), F.coalesce("central", "centre").alias("central"),
                      F.expr("case when set_key = centre then 0d else coalesce(d, 1 - least(n, nc) / greatest(n, nc)) end").alias("d_low"),
                      F.expr("case when set_key = centre then 0d else coalesce(d, 1d) end").alias("d_high")))
    placed = store(placed, "ngram-placed")
    outside = placed.where("component != central")
    x = outside.select("gram", *(F.col(c).alias(f"x_{c}") for c in ("set_key", "n", "position", "component", "d_low", "d_high")))
    y = placed.join(outside.select("gram").distinct(), "gram", "left_semi")
    left = (1 - percent / 100) + 1e-9
    pairs = x.join(y, "gram").where("x_component != component").where(
        f"100 * least(x_n, n) >= {percent} * greatest(x_n, n)"
        f" and greatest(x_d_low - d_high, d_low - x_d_high) <= {left}"
        f" and {100 + percent} * least(x_n - x_position, n - position) >= {percent} * (x_n + n)")
    rest = _compared(pairs.select(F.least("x_set_key", "set_key").alias("a"), F.greatest("x_set_key", "set_key").alias("b")).distinct()
                     .join(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"), sets, "ngram-other-overlaps").where(similar)
    if rest.isEmpty():
        return labels
    return connected_components(links.unionByName(rest.select("a", "b")))
