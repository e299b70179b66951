"""Byte-pair encoding with a SentencePiece model, and back to text.

Encoding starts from characters and merges, again and again, the best-ranked
pair of neighbours that together are a piece of the vocabulary. Many words are
merged side by side in flat arrays: each round finds the best rank within every
word and merges all places where it occurs. A word's ids never depend on the
words around it, because no piece runs from one word into the next, so every
distinct word is merged once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Remembered words, counted in characters; beyond that they are forgotten and met anew.
KNOWN_CHARACTERS = 8 << 20
ROWS_AT_ONCE = 256
_CODES = 0x110000
_NONE = np.iinfo(np.int32).max


def _leftmost(picked: np.ndarray) -> np.ndarray:
    """Every second index of each run of consecutive ones, from its first on."""
    order = np.arange(len(picked))
    new = np.ones(len(picked), bool)
    new[1:] = picked[1:] != picked[:-1] + 1
    return picked[(order - np.maximum.accumulate(np.where(new, order, 0))) % 2 == 0]


class PieceCodec:
    """Ids of texts and texts of ids for one model, given as the bytes of its file.

    Works for models of the byte-pair kind that keep texts as they are, put one
    space before them, and spell unknown characters in bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        if reader.normalize(" ﬁ  a ") != f"{SPACE * 2}ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError("the model changes texts before it splits them")
        pieces = [reader.id_to_piece(i) for i in range(reader.get_piece_size())]
        plain = {p: i for i, p in enumerate(pieces) if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i))}
        if any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("the model has pieces that hold several words")
        self.end, self.size = reader.eos_id(), len(pieces)
        self.bytes = np.array([reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        scores = np.array([reader.get_score(i) for i in range(self.size)])
        levels, ranks = np.unique(-scores[list(plain.values())], return_inverse=True)
        rank = dict(zip(plain.values(), ranks.tolist(), strict=True))
        self.shared = np.bincount(ranks, minlength=len(levels)) > 1
        self.symbols = np.arange(_CODES) + self.size
        for p, i in plain.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        pairs, bigrams = {}, set()
        for p, i in plain.items():
            bigrams.update(zip(p, p[1:], strict=False))
            for k in range(1, len(p)):
                left, right = (plain.get(x, self.size + ord(x) if len(x) == 1 else None) for x in (p[:k], p[k:]))
                if left is not None and right is not None:
                    pairs[self._pair(left, right)] = (i, rank[i])
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged, self.ranks = np.array([pairs[k] for k in self.pairs.tolist()], np.int64).reshape(-1, 2).T
        self.bigrams = np.array(sorted(ord(a) * _CODES + ord(b) for a, b in bigrams), np.int64)
        #: A run of spaces is cut after each longest piece of spaces; the last one may belong to the next word.
        widest = max((len(p) for p in plain if not p.strip(SPACE)), default=1)
        self.words = re.compile(f" {{{widest}}}(?= )| {{1,{widest}}}[^ ]*")
        surfaces = [p.replace(SPACE, " ").encode() if i in rank else b"" for i, p in enumerate(pieces)]
        for b, i in enumerate(self.bytes.tolist()):
            surfaces[i] = bytes([b])
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.lengths = np.array([len(s) for s in surfaces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _pair(self, left, right):
        return left * (self.size + _CODES) + right

    def _look_up(self, symbol: np.ndarray, part: np.ndarray, at: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the symbols ``at`` with their next ones; the rank is ``_NONE`` where there is no such piece."""
        following = np.minimum(np.arange(1, len(symbol) + 1)[at], len(symbol) - 1)
        pair = self._pair(symbol[at], symbol[following])
        row = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = (self.pairs[row] == pair) & (part[at] == part[following])
        found[-1:] &= following[-1:] > np.arange(len(symbol))[at][-1:]
        return np.where(found, self.ranks[row], _NONE), self.merged[row]

    def _spell(self, symbols: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Ids of words of so many symbols each, with bytes for characters that aren't pieces."""
        unknown = symbols >= self.size
        characters = "".join(map(chr, (symbols[unknown] - self.size).tolist())).encode("utf-32-le")
        codes = np.frombuffer(characters, "<u4")
        lengths = np.ones(len(symbols), np.int64)
        lengths[unknown] = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        ids = np.repeat(symbols, lengths)
        ids[np.repeat(unknown, lengths)] = self.bytes[np.frombuffer(characters.decode("utf-32-le").encode(), np.uint8)]
        data = ids.astype("<i4").tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])] * 4
        return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, with ``SPACE`` for its spaces, as little-endian 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # characters that are neighbours in no piece are never merged: a word falls into parts between them
        near = codes[:-1] * _CODES + codes[1:]
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = (word[1:] != word[:-1]) | (self.bigrams[np.minimum(np.searchsorted(self.bigrams, near), len(self.bigrams) - 1)] != near)
        final, alive = self.symbols[codes], np.ones(len(codes), bool)

        place, part = np.flatnonzero(~(cut[:-1] & cut[1:])), np.cumsum(cut[:-1])
        symbol, part = final[place], part[place]
        rank, piece = self._look_up(symbol, part)
        while len(place):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(part)))
            picked = _leftmost(np.flatnonzero((rank == best) & (best < _NONE)))
            # where several pieces share a rank, a merge may bring up the same rank again: one at a time
            later = np.zeros(len(picked), bool)
            later[1:] = (part[picked[1:]] == part[picked[:-1]]) & self.shared[best[picked[1:]]]
            picked = picked[~later]
            symbol[picked] = final[place[picked]] = piece[picked]
            alive[place[picked + 1]] = False
            changed = np.zeros(len(place), bool)
            changed[picked] = changed[picked[picked > 0] - 1] = True
            kept = best < _NONE
            kept[picked + 1] = False
            place, part, symbol, rank, piece, changed = (x[kept] for x in (place, part, symbol, rank, piece, changed))
            at = np.flatnonzero(changed)
            rank[at], piece[at] = self._look_up(symbol, part, at)
        return self._spell(final[alive], np.bincount(word[alive], minlength=len(words)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text and the end id, as little-endian 32-bit integers."""
        split = [self.words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if self.held > KNOWN_CHARACTERS:
            self.known, self.held = {}, 0
        new = list(set().union(*split).difference(self.known))
        self.held += sum(map(len, new))
        self.known.update(zip(new, self.merge([w.replace(" ", SPACE) for w in new]), strict=True))
        end, ids = self.end.to_bytes(4, "little"), self.known.__getitem__
        return [b"".join(map(ids, words)) + end for words in split]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of the ids between each two ``offsets``; bytes that aren't UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        before = np.concatenate([[0], np.cumsum(lengths)])
        data = self.surfaces[np.repeat(self.starts[ids] - before[:-1], lengths) + np.arange(before[-1])].tobytes()
        ends = before[offsets].tolist()
        return [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


@cache
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: the ids of its whole text, then the end id.

    A null or empty text has the end id alone. Rows are encoded one by one, so
    repeated ids stay separate rows, and nothing is shuffled.
    """
    model = _model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = codec.encode(part.column(1).to_pylist())
                offsets = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of :func:`encode_pieces` with their ``text`` read back from the ids; null ids give an empty text."""
    model = _model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = part.column(1).fill_null([])
                values = ids.flatten().to_numpy(zero_copy_only=False)
                offsets = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
                texts = pa.array(codec.decode(values, offsets), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
