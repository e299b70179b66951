"""Ranked search for many items at once, with an index split by terms.

Documents lie in shards. For each shard a bundle of items sets out with no
scores and visits the owners of its terms one after another. An owner adds its
terms' integer contributions to the bundle's scores, which are kept only for
documents met so far, and passes the bundle on. Owners of rare terms come first,
so that the scores stay few until the last stage, which selects the best
documents of the shard at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.texts import chunks, run_spans, span_hashes, store

TOP = 10
SHARD_DOCUMENTS = 4096
BUNDLE_ITEMS = 256
#: An owner's terms occur in up to this share of the documents.
OWNERS = (0.002, 0.05, 1.0)
#: Terms are looked up in this many slots before their exact hashes are compared.
SLOT_BITS = 20

#: Terms consist of digits, Latin letters and all characters beyond ASCII.
_TERM = np.zeros(256, np.uint8)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

_NO_ID = -(1 << 63)
_LISTS = "shard long, term long, places array<int>, counts array<int>, ids array<long>"
_BUNDLE = "shard long, bundle int, items int, ids array<long>, norms array<long>, cells array<int>, scores array<long>"


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For some texts at a time: the first one, the last + 1, hashes of their terms, and the terms before each text."""
    for first, last, data, offsets in chunks(column):
        starts, stops, before = run_spans(data, offsets, _TERM)
        yield first, last, span_hashes(data, starts, stops, fold_case=True), before


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, terms, before in _terms(batch.column("text")):
            row = pa.array(np.repeat(np.arange(first, last), np.diff(before)))
            yield pa.RecordBatch.from_arrays([batch.column("bundle").take(row), batch.column("item").take(row), pa.array(terms.view(np.int64))], names=["bundle", "item", "term"])


def _lists(numbers: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers, pa.int32()))


def _shard(shard: int, ids: list, lengths: list, places: list, terms: list) -> Iterator[pa.RecordBatch]:
    """A shard's documents with their lengths, and for each wanted term its documents and occurrences."""
    lengths, place, term = (np.concatenate(x) for x in (lengths, places, terms))
    names = [c.split()[0] for c in _LISTS.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([None], pa.int64()), pa.array([None], pa.list_(pa.int32())),
                                      _lists(lengths, np.array([0, len(lengths)])), pa.array([ids], pa.list_(pa.int64()))], names=names)
    order = np.lexsort((place, term))
    place, term = place[order], term[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (place[1:] != place[:-1])
    at = np.flatnonzero(new)
    counts, place, term = np.diff(at, append=len(term)), place[at], term[at]
    first = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])[:len(term)])
    ends = np.append(first, len(term))
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), shard)), pa.array(term[first].view(np.int64)), _lists(place, ends), _lists(counts, ends),
                                      pa.nulls(len(first), pa.list_(pa.int64()))], names=names)


def _posting_lists(slots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        held = ids, lengths, places, terms = [], [], [], []
        for batch in batches:
            for first, last, found, before in _terms(batch.column("text")):
                n = np.diff(before)
                wanted = slots[found >> np.uint64(64 - SLOT_BITS)]
                places.append((np.repeat(np.arange(len(n)), n) + len(ids))[wanted])
                terms.append(found[wanted])
                lengths.append(n)
                ids += batch.column("doc_id").slice(first, last - first).to_pylist()
                if len(ids) >= SHARD_DOCUMENTS:
                    yield from _shard(shard, *held)
                    shard += 1
                    held = ids, lengths, places, terms = [], [], [], []
        if ids:
            yield from _shard(shard, *held)

    return run


def _values(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _add_contributions(bundle: pa.Table, lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of the bundle after one owner, a row for each item, with the documents' ids and norms."""
    ids, norms = _values(bundle, "ids"), _values(bundle, "norms")
    scores = np.zeros(bundle.column("items")[0].as_py() * len(ids), np.int64)
    scores[_values(bundle, "cells")] = _values(bundle, "scores")
    scores = scores.reshape(-1, len(ids))
    for batch in lists.to_batches():
        columns = [batch.column(c) for c in ("weight", "places", "counts", "wanted_by")]
        for weight, places, counts, wanted_by in zip(*columns, strict=True):
            at, tf = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            added = weight.as_py() * (1_000_000_000 * tf // (1000 * tf + 8 * norms[at]))
            for item in wanted_by.as_py():
                scores[item["item"], at] += item["repeats"] * added
    return scores, ids, norms


def _visit(bundle: pa.Table, lists: pa.Table) -> pa.Table:
    if not bundle.num_rows or not lists.num_rows:
        return bundle
    scores, _, _ = _add_contributions(bundle, lists)
    cells = np.flatnonzero(scores)
    new = {"cells": _lists(cells, np.array([0, len(cells)])), "scores": pa.ListArray.from_arrays(pa.array([0, len(cells)], pa.int32()), pa.array(scores.ravel()[cells]))}
    return pa.table([new.get(c, bundle.column(c)) for c in bundle.column_names], names=bundle.column_names)


def _finish(top: int):
    def run(bundle: pa.Table, lists: pa.Table) -> pa.Table:
        scores, ids, _ = _add_contributions(bundle, lists)
        item, at = np.nonzero(scores)
        score, doc_id = scores[item, at], ids[at]
        order = np.lexsort((doc_id, -score, item))
        item, score, doc_id = item[order], score[order], doc_id[order]
        kept = np.arange(len(item)) - np.searchsorted(item, item) < top
        return pa.table({"bundle": pa.array(np.full(kept.sum(), bundle.column("bundle")[0].as_py()), pa.int32()), "item": pa.array(item[kept], pa.int32()), "doc_id": doc_id[kept], "score": score[kept]})

    return run


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Scores are BM25 sums in whole numbers over the item's terms, repeats
    included. Only documents with a score above 0 are ranked, equal scores by
    ascending ``doc_id`` with a missing id first. Null texts have no terms. Rows
    of ``docs`` are separate documents even if they share an id; equal rows of
    ``items`` count once, and other rows that share an ``item_id`` are ranked each
    by itself. Terms are told apart by 64-bit hashes.
    """
    items = items.select("item_id", "text").distinct()
    bundles = -(-items.count() // BUNDLE_ITEMS) or 1
    bundle = F.pmod(F.xxhash64("item_id", "text"), F.lit(bundles)).cast("int")
    numbered = store(items.withColumn("bundle", bundle).withColumn("item", F.row_number().over(Window.partitionBy("bundle").orderBy("item_id", "text")) - 1), "search-items")
    wanted = numbered.mapInArrow(_item_terms, "bundle int, item int, term long")
    # at most 2 ** SLOT_BITS numbers, whatever the number of items
    taken = wanted.select(F.shiftrightunsigned("term", 64 - SLOT_BITS).alias("slot")).distinct().toPandas()["slot"].to_numpy(int)
    slots = np.zeros(1 << SLOT_BITS, bool)
    slots[taken] = True

    lists = store(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text").mapInArrow(_posting_lists(slots), _LISTS), "posting-lists")
    shards, lists = lists.where("term is null"), lists.where("term is not null")
    with_terms, length = shards.select(F.explode("counts").alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()
    with_terms, length = with_terms or 0, length or 1
    weight = F.floor(1000 * F.log((2 * F.lit(with_terms) + 2).cast("double") / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * with_terms).cast("int") for share in OWNERS[:-1])
    terms = lists.groupBy("term").agg(F.sum(F.size("places")).alias("df")).select("term", weight.alias("weight"), owner.alias("owner"))
    wanted = (wanted.groupBy("bundle", "term", "item").agg(F.count(F.lit(1)).cast("int").alias("repeats"))
              .groupBy("bundle", "term").agg(F.collect_list(F.struct("item", "repeats")).alias("wanted_by")))
    lists = store(lists.drop("ids").join(wanted.join(terms.where("weight > 0"), "term"), "term"), "weighted-lists")

    norm = F.transform("counts", lambda n: F.expr("25L") + F.call_function("div", 75 * n.cast("long") * F.lit(with_terms), F.lit(length)))
    sizes = numbered.groupBy("bundle").agg(F.count(F.lit(1)).cast("int").alias("items"))
    travelling = (shards.select("shard", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "ids", norm.alias("norms"))
                  .join(sizes, "bundle").select("shard", "bundle", "items", "ids", "norms", F.array().cast("array<int>").alias("cells"), F.array().cast("array<long>").alias("scores")))
    for stage in range(len(OWNERS)):
        owned = lists.where(F.col("owner") == stage).select("shard", "bundle", "weight", "places", "counts", "wanted_by")
        meeting = travelling.groupBy("shard", "bundle").cogroup(owned.groupBy("shard", "bundle"))
        if stage < len(OWNERS) - 1:
            travelling = meeting.applyInArrow(_visit, _BUNDLE)
    best = meeting.applyInArrow(_finish(top), "bundle int, item int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("bundle", "item").orderBy(F.desc("score"), "doc_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= top).join(numbered.drop("text"), ["bundle", "item"])
            .select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
