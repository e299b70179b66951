"""What each filter of a chain removes, in every order in which the chain may run.

The sets of filters already applied form a lattice: an edge adds one filter to
a set, and an order of the chain is a path from the empty set to the full one.
What an edge removes depends on the set alone, so the few edges are counted once
and every order reads its steps from them. The number of orders that reach an
edge times the number that lead on from it weights the edge in the filter's
Shapley value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.llm.texts import WORD, chunks, run_spans, span_hashes

#: Fewest words, fewest distinct words and most capitals, both in percent.
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 50, 65, 5
SYMBOLS = b"#$%&*|"
#: Few words, repeated words, capitals, symbols, copy of an earlier document.
TEXT_FILTERS = "ABCDE"

_CAPITAL = np.zeros(256, np.int64)
_CAPITAL[65:91] = 1
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(SYMBOLS)] = 1
_CHARACTER = np.ones(256, np.int64)
_CHARACTER[0x80:0xC0] = 0  # bytes that continue a character


def lattice(n: int) -> list[tuple[int, int, int]]:
    """Edges of the subset lattice of ``n`` filters: (set before, filter, number of orders through the edge).

    Sets are bit masks. Orders reaching a set are counted from the empty set on,
    orders leaving it from the full set back.
    """
    full = (1 << n) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(n) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << f] for f in range(n) if not state >> f & 1)
    return [(s, f, reach[s] * leave[s | 1 << f]) for s in range(full + 1) for f in range(n) if not s >> f & 1]


def audit_filters(outcomes: DataFrame, filters: str) -> DataFrame:
    """Effects of ``filters``, one letter each, in all their orders, for each ``part``.

    ``outcomes`` has ``part``, ``failed`` (bit k set: fails the k-th filter) and
    the numbers ``documents``, ``good`` and ``toxic``; rows add up. Returns a row
    per part, ``filter_order`` and ``step`` with ``kept`` (after the step),
    ``removed``, ``redundant`` (failing the step's filter but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost``, ``toxic_lost`` and
    ``shapley`` (what the filter removes, summed over all orders). Parts are those
    in ``outcomes``; a null part counts as the empty string. Every filter doubles
    the lattice, so chains are meant to be short.
    """
    spark = outcomes.sparkSession
    counts = outcomes.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))
    edges = F.explode(F.array(*(F.struct(F.lit(s).alias("before"), F.lit(f).alias("filter"), F.lit(ways).alias("ways")) for s, f, ways in lattice(len(filters)))))
    present = F.col("failed").bitwiseAND(F.col("before")) == 0
    fails = F.expr("failed & shiftleft(1, filter)") != 0

    def total(of: str, condition):
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    removed = (counts.withColumn("edge", edges).select("*", "edge.*").groupBy("part", "before", "filter", "ways")
               .agg(total("documents", present & ~fails).alias("kept"), total("documents", present & fails).alias("removed"),
                    total("documents", ~present & fails).alias("redundant"), total("documents", F.expr("failed = shiftleft(1, filter)")).alias("unique_fails"),
                    total("good", present & fails).alias("good_lost"), total("toxic", present & fails).alias("toxic_lost"))
               .withColumn("shapley", F.sum(F.col("removed") * F.col("ways")).over(Window.partitionBy("part", "filter"))))
    steps = [(sum(1 << f for f in order[:k]), order[k], "".join(filters[f] for f in order), k + 1)
             for order in permutations(range(len(filters))) for k in range(len(filters))]
    orders = spark.createDataFrame(steps, "before int, filter int, filter_order string, step int")
    return removed.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _failed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed = []
        for _, _, data, offsets in chunks(batch.column("text")):
            def per_text(values, offsets=offsets):
                return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])

            starts, stops, before = run_spans(data, offsets, WORD)
            words = np.diff(before)
            text, word = np.repeat(np.arange(len(words)), words), span_hashes(data, starts, stops)
            order = np.lexsort((word, text))
            text, word = text[order], word[order]
            new = np.ones(len(word), bool)
            new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
            distinct = np.bincount(text[new], minlength=len(words))
            failed.append((words < MIN_WORDS) + 2 * (100 * distinct < MIN_DISTINCT * words)
                          + 4 * (100 * per_text(_CAPITAL[data]) > MAX_CAPITALS * per_text(_CHARACTER[data])) + 8 * (per_text(_SYMBOL[data]) > 0))
        yield batch.drop_columns("text").append_column("failed", pa.array(np.concatenate([*failed, np.zeros(0, int)]), pa.int32()))


def filter_outcomes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of ``TEXT_FILTERS`` the documents fail, as :func:`audit_filters` takes it, by ``source``.

    A document fails the last filter when a document of smaller ``doc_id`` has the
    same text; a missing id is smaller than all others, and rows that share id and
    text aren't copies of each other. Null texts count as empty ones. Labels count
    where any row of the id has the value 1. Copies of a text fail the same other
    filters, so only the first of each text is looked for: no document is joined
    with its copies.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("long")).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))))
    text = F.coalesce("text", F.lit(""))
    kinds = ["part", "failed", "good", "toxic"]
    rows = (docs.select("doc_id", F.col("source").cast("string").alias("part"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
            .mapInArrow(_failed, "doc_id long, part string, digest binary, failed int")
            .join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
            .groupBy("digest", "doc_id", *kinds).agg(F.count(F.lit(1)).alias("documents")))
    firsts = (rows.groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*kinds, "documents")).alias("rows"))
              .groupBy("digest").agg(F.min(F.struct("doc_id", "rows")).getField("rows").alias("rows"))
              .select(F.inline("rows")))
    copy = F.col("failed").bitwiseOR(F.lit(1 << TEXT_FILTERS.index("E")))
    return (rows.select(*kinds, "documents").withColumn("failed", copy)
            .unionByName(firsts.withColumn("failed", copy).withColumn("documents", -F.col("documents")))
            .unionByName(firsts)
            .select("part", "failed", "documents", (F.col("good") * F.col("documents")).alias("good"), (F.col("toxic") * F.col("documents")).alias("toxic")))
