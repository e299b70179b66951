"""Text quality classifier on random-indexing word vectors.

Every word has a fixed random index vector, derived from its hash. A word's
vector is the sum of the index vectors around it in the training texts, so words
in like surroundings get like vectors. A document pools the vectors of its words
and of their shapes (letter case, length, punctuation), and a two-layer network
turns the pool into a probability, calibrated by a temperature that is fitted on
rows kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickbook.llm.texts import chunks, mix, run_spans, span_hashes

TRAINING_ROWS = 8000
TRAINING_CHARS = 20_000
ACCEPT_FROM = 0.3
WORD_BUCKETS = 1 << 15
SHAPES = 512
DIMENSIONS = 48
HIDDEN = 24
FEATURES = 3

#: Space 0, letters 1, digits 2, punctuation 3.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[65:91] = _KINDS[97:123] = _KINDS[128:] = 1
_KINDS[48:58] = 2


@dataclass
class QualityModel:
    """First-layer input of every word and shape, and the layers that follow."""

    vectors: np.ndarray
    extra: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: float


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and shape of every run of letters, digits or punctuation, the number of runs before each text,
    and each text's features besides: the log of its length, and how often a word repeats the last or the last but one."""
    starts, stops, before = run_spans(data, offsets, _KINDS)
    hashes = span_hashes(data, starts, stops)
    first, second = data[starts], data[np.minimum(starts + 1, stops - 1)] if len(starts) else data[:0]
    upper = ((first > 64) & (first < 91)).astype(np.int64) + 2 * ((second > 64) & (second < 91) & (stops - starts > 1))
    shape = ((_KINDS[first].astype(np.int64) * 4 + upper) * 32 + np.minimum(stops - starts, 31)) % SHAPES
    counts = np.maximum(np.diff(before), 1)
    features = [np.log1p(np.diff(offsets)) / 10]
    for gap in (1, 2):
        same = np.zeros(len(hashes) + 1)
        same[1:][gap:] = np.cumsum(hashes[gap:] == hashes[:-gap])
        features.append((same[before[1:]] - same[before[:-1]]) / counts)
    items = np.stack([(hashes >> np.uint64(49)).astype(np.int32), (WORD_BUCKETS + shape).astype(np.int32)], axis=1)
    return items, before, np.stack(features, axis=1)


def pooled(vectors: np.ndarray, items: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words and shapes; zeros for a text without words."""
    out = np.zeros((len(before) - 1, vectors.shape[1]), np.float64)
    full = np.flatnonzero(np.diff(before))
    if len(full):
        out[full] = np.add.reduceat(vectors[items[:, 0]] + vectors[items[:, 1]], before[:-1][full], axis=0)
    return out / np.maximum(np.diff(before), 1)[:, None]


def word_vectors(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], window: int = 2) -> np.ndarray:
    """Random-indexing vectors: sums of the neighbours' index vectors, of length one, plus the word's own."""
    n = WORD_BUCKETS + SHAPES
    bits = mix(np.arange(n * DIMENSIONS, dtype=np.uint64)).reshape(n, DIMENSIONS)
    index = np.where(bits % np.uint64(8) == 0, 1.0, np.where(bits % np.uint64(8) == 1, -1.0, 0.0)).astype(np.float32)
    sums = np.zeros((n, DIMENSIONS))
    for items, before, _ in parts:
        text = np.repeat(np.arange(len(before) - 1), np.diff(before))
        for gap in range(1, window + 1):
            near = text[gap:] == text[:-gap]
            a, b = items[:-gap][near], items[gap:][near]
            for k in (0, 1):
                for x, y in ((a[:, k], b[:, 0]), (b[:, k], a[:, 0])):
                    for d in range(DIMENSIONS):
                        sums[:, d] += np.bincount(x, index[y, d], n)
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return (sums + index / np.maximum(np.linalg.norm(index, axis=1, keepdims=True), 1)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: pa.Array, good: np.ndarray, steps: int = 3000, seed: int = 11) -> QualityModel:
    """Train on labelled texts; every fifth one only calibrates."""
    parts = [tokens(data, offsets) for _, _, data, offsets in chunks(texts)]
    vectors = word_vectors(parts)
    if not parts:
        return QualityModel(np.zeros((len(vectors), HIDDEN), np.float32), np.zeros((FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0)
    x = np.concatenate([np.concatenate([pooled(vectors, items, before), extra], axis=1) for items, before, extra in parts])
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    rng = np.random.default_rng(seed)
    rows = np.arange(len(x))
    train, check = rows[rows % 5 != 0], rows[rows % 5 == 0]
    train = train if len(train) else rows
    weights = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        batch = rng.choice(train, 64)
        hidden = np.tanh(x[batch] @ weights[0] + weights[1])
        error = (_sigmoid(hidden @ weights[2] + weights[3]) - good[batch]) / len(batch)
        back = error[:, None] * weights[2] * (1 - hidden**2)
        slopes = [x[batch].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for w, m, v, g in zip(weights, first, second, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.003 * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    hidden_in = weights[0] / scale[:, None]
    raw = np.tanh(x[check] @ weights[0] + weights[1]) @ weights[2] + weights[3]
    heat = min(np.geomspace(0.3, 10, 60), key=lambda t: -np.log(np.where(good[check] > 0, _sigmoid(raw / t), _sigmoid(-raw / t)) + 1e-9).mean())
    return QualityModel((vectors @ hidden_in[:DIMENSIONS]).astype(np.float32), hidden_in[DIMENSIONS:], weights[1] - mean @ hidden_in, weights[2] / heat, float(weights[3][0] / heat))


def scores(model: QualityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text."""
    items, before, extra = tokens(data, offsets)
    return _sigmoid(np.tanh(pooled(model.vectors, items, before) + extra @ model.extra + model.bias) @ model.output + model.output_bias)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents, drawn by a hash of ``doc_id``.

    Texts over ``TRAINING_CHARS`` characters are left out, so the sample fits the driver.
    """
    drawn = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64(F.lit("quality"), "doc_id"), "doc_id", "quality").limit(rows)
    sample = (docs.where(F.length("text") <= TRAINING_CHARS).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending"), ("text", "ascending")]))
    return fit(sample["text"].combine_chunks(), (sample["quality"].to_numpy() > 0).astype(float))


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for first, last, data, offsets in chunks(batch.column(at)):
                yield batch.slice(first, last - first).append_column("quality_score", pa.array(scores(model, data, offsets)))

    return run


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1 (an existing one is replaced).

    Null and empty texts get the score that the network gives to a text without words.
    """
    docs = docs.drop("quality_score")
    return docs.mapInArrow(_score(model), StructType([*docs.schema, StructField("quality_score", DoubleType())]))


def classify_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Learn quality from ``labels`` (``doc_id``, ``quality`` 0 or 1) and score every row of ``docs``.

    Rows where ``held_out`` (a condition on ``doc_id``) is true are not learned
    from. Returns for each row ``doc_id``, ``held_out``, ``score`` (probability
    of label 1) and ``predicted`` (1 from ``ACCEPT_FROM``). Without labels every
    score is 0.5.
    """
    held_out = F.coalesce(held_out, F.lit(False)) if held_out is not None else F.lit(False)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = train(docs, labels.where(~held_out))
    return with_quality_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= ACCEPT_FROM).cast("int").alias("predicted"))
