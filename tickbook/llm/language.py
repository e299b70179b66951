"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams, and a
linear softmax turns it into language probabilities. Both layers are trained by
stochastic gradient descent. A temperature fitted on rows kept out of training
calibrates the probabilities, and the same rows set the probability below which
a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.llm.texts import chunks, fold_latin, mix

UNDETERMINED = "und"
TRAINING_ROWS_PER_LANGUAGE = 1000
TRAINING_CHARS = 20_000
BUCKETS = 1 << 15
DIMENSIONS = 16
GRAMS = (2, 3, 4)

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Languages, each n-gram bucket's share in their logits, the bias, and the rejection limit."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    reject_below: float


def letter_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams, and for each text the number of them before it.

    Case is folded (A to Z and the Latin-1 letters), and everything else in
    ASCII counts as one space between words.
    """
    letters = _LETTERS[fold_latin(data)]
    keep = letters != 32
    keep[1:] |= letters[:-1] != 32
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    letters = letters[keep].astype(np.uint64)
    ends = np.repeat(kept[1:], np.diff(kept))
    position = np.arange(len(letters))
    found, code = [], letters.copy()
    for n in range(2, max(GRAMS) + 1):
        code = code[:-1] | letters[n - 1:] << np.uint64(8 * (n - 1))
        if n in GRAMS:
            inside = position[:len(code)] + n <= ends[:len(code)]
            found.append((np.where(inside, (mix(code + np.uint64(n << 56)) >> np.uint64(49)).astype(np.int32), BUCKETS)))
    rows = np.full((len(letters), len(GRAMS)), BUCKETS, np.uint16)
    for i, x in enumerate(found):
        rows[:len(x), i] = x
    return rows.ravel(), kept * len(GRAMS)


def _sums(table: np.ndarray, items: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each text the sum of the table's rows of its items."""
    out = np.zeros((len(before) - 1, table.shape[1]), np.float64)
    full = np.flatnonzero(np.diff(before))
    if len(full):
        out[full] = np.add.reduceat(table[items], before[:-1][full], axis=0)
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: pa.Array, languages: list[str], steps: int = 1500, grams_per_text: int = 400, seed: int = 5) -> LanguageModel:
    """Train on labelled texts; every fifth one only calibrates."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(1), 0.0)
    label = np.array([names.index(x) for x in languages])
    parts = [letter_grams(data, offsets) for _, _, data, offsets in chunks(texts)]
    items = np.concatenate([p[0] for p in parts])
    counts = np.concatenate([np.diff(p[1]) for p in parts])
    before = np.concatenate([[0], np.cumsum(counts)])
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    weight, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    full = np.flatnonzero(counts)
    train, check = full[full % 5 != 0], full[full % 5 == 0]
    for step in range(steps):
        rate = 0.5 * (1 - step / steps)
        batch = rng.choice(train, 32) if len(train) else full
        pick = before[batch][:, None] + (rng.random((len(batch), grams_per_text)) * counts[batch][:, None]).astype(np.int64)
        grams = items[pick]
        mean = embed[grams].mean(axis=1)
        error = softmax(mean @ weight + bias).astype(np.float32)
        error[np.arange(len(batch)), label[batch]] -= 1
        error /= len(batch)
        back = error @ weight.T / grams_per_text
        weight -= rate * mean.T @ error
        bias -= rate * error.sum(axis=0)
        np.add.at(embed, grams.ravel(), np.repeat(-rate * grams_per_text * back, grams_per_text, axis=0))
    embed[BUCKETS] = 0
    model = LanguageModel(names, (embed @ weight).astype(np.float32), bias.astype(np.float64), 0.0)
    held = check if len(check) else full
    if not len(held):
        return model
    raw = (np.concatenate([_sums(model.logits, *p) for p in parts]) / np.maximum(counts, 1)[:, None])[held] + model.bias
    heat = min(np.geomspace(0.02, 5, 60), key=lambda t: -np.log(softmax(raw / t)[np.arange(len(held)), label[held]] + 1e-9).mean())
    model.logits, model.bias = (model.logits / heat).astype(np.float32), model.bias / heat
    chances = softmax(raw / heat)
    top, right = chances.max(axis=1), chances.argmax(axis=1) == label[held]
    order = np.argsort(-top)
    good = np.flatnonzero(np.cumsum(right[order]) >= 0.99 * np.arange(1, len(order) + 1))
    model.reject_below = float(top[order][good[-1]]) if len(good) else 1.0
    return model


def train(docs: DataFrame, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample: about ``rows_per_language`` labelled texts of each language.

    Rows are drawn by a hash of ``doc_id``; texts over ``TRAINING_CHARS``
    characters are not drawn, so the sample fits the driver.
    """
    usable = docs.where("lang is not null and text is not null").where(F.length("text") <= TRAINING_CHARS)
    counts = {r["lang"]: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return fit(pa.array([], pa.string()), [])
    share = F.create_map(*(F.lit(x) for pair in ((k, rows_per_language / n) for k, n in counts.items()) for x in pair))
    drawn = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    sample = usable.where(drawn).select("doc_id", "lang", "text").toArrow().sort_by("doc_id")
    return fit(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def _classify(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.languages)
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("text")):
                part = batch.slice(first, last - first)
                items, before = letter_grams(data, offsets)
                raw = _sums(model.logits, items, before) / np.maximum(np.diff(before), 1)[:, None] + model.bias
                chances = softmax(raw)
                best, top = chances.argmax(axis=1), chances.max(axis=1)
                ascii_letters = np.concatenate([[0], np.cumsum((_LETTERS[data] != 32) & (data < 128))])[offsets]
                blank = np.diff(ascii_letters) == 0
                for i in np.flatnonzero(blank):
                    blank[i] = not any(c.isalpha() for c in part.column("text")[int(i)].as_py() or "")
                found = names.take(pa.array(best)).to_pylist()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("held_out"),
                    pa.array([UNDETERMINED if b else x for x, b in zip(found, blank, strict=True)]),
                    pa.array(np.where(blank, 0.0, top)), pa.array(~blank & (top >= model.reject_below)),
                ], names=["doc_id", "held_out", "lang_pred", "score", "accepted"])

    return run


def identify_languages(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Learn from the labelled rows of ``docs`` and predict the language of every row.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows where ``held_out`` is
    true are not learned from. Returns for each row ``doc_id``, ``held_out``,
    ``lang_pred`` (the likeliest language learned, or ``und`` if the text is
    null or has no letter), ``score`` (its calibrated probability, 0 for
    ``und``) and ``accepted`` (false if the score is too low to rely on).
    Without any labelled row every prediction is ``und``.
    """
    held_out = F.coalesce(held_out, F.lit(False)) if held_out is not None else F.lit(False)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", held_out.alias("held_out"))
    model = train(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        _classify(model), "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean")
