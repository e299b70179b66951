"""Cost-balanced packing of tokenized documents into training sequences.

Each document ends with a separator and is cut only where needed. What exceeds
whole sequences is packed in descending length: a piece goes to the sequence of
lowest estimated cost that has room for it, the cost being linear in a piece's
tokens plus quadratic for its attention. A piece that fits nowhere whole is cut
to fill the emptiest sequence. Documents are packed as they are read, in groups of
some million tokens, so nothing is shuffled and memory is bounded.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 4 << 20
SEPARATOR_ID = 1
#: Attention costs as much as the rest of the model at six times its width.
MODEL_WIDTH = 1024
#: Remembered chunks and words; beyond that the half met last, which is rarer, is forgotten.
KNOWN_CHUNKS, KNOWN_WORDS = 300_000, 400_000

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long")
_WORD_AND_MARKS = re.compile(r"([a-zA-Z]+|[^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    The tokenizer splits texts at white space before it looks at words, so a
    text's ids are those of its chunks between spaces, and each chunk is encoded
    once. Words are remembered without the punctuation that follows them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers

        self.tokenizer, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])  # small letters of ASCII are normal already
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.chunks) > KNOWN_CHUNKS:
            self.chunks = dict(islice(self.chunks.items(), KNOWN_CHUNKS // 2))
        if len(self.words) > KNOWN_WORDS:
            self.words = dict(islice(self.words.items(), KNOWN_WORDS // 2))
        parts = {}
        for chunk in set().union(*split).difference(self.chunks):
            m = _WORD_AND_MARKS.fullmatch(chunk)
            word, marks = m.groups() if m else (chunk, "")
            parts[chunk] = (word.lower() if word.isascii() and word.isalpha() else word, marks)
        new = {w for pair in parts.values() for w in pair if w not in self.words}
        plain = [w for w in new if w.isascii() and w.isalpha() and w.islower()]
        for words, tokenizer in ((plain, self.plain), (list(new.difference(plain)), self.tokenizer)):
            for i in range(0, len(words), 4096):
                some = words[i:i + 4096]
                for w, e in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                    self.words[w] = np.array(e.ids, "<u4").tobytes()
        for chunk, (word, marks) in parts.items():
            self.chunks[chunk] = self.words[word] + self.words[marks]
        ids = self.chunks.__getitem__
        return [b"".join(map(ids, x)) for x in split]


@cache
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def cost(tokens: int, width: int = MODEL_WIDTH) -> float:
    """Estimated cost of training on one piece, in tokens of a very short one."""
    return tokens + tokens * tokens / (6 * width)


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    At most one sequence's worth of room stays empty in all.
    """
    pieces, rest = [], []
    sequences = 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - size + 1, size):
            pieces.append((doc, start, size, sequences, 0))
            sequences += 1
        if n % size:
            rest.append((n % size, doc, n - n % size))
    room = np.full(-(-sum(n for n, _, _ in rest) // size), size)
    costs = np.zeros(len(room))
    for n, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while n:
            at = int(np.where(room >= n, costs, np.inf).argmin())
            if room[at] < n:
                at = int(room.argmax())
            part = min(n, int(room[at]))
            pieces.append((doc, start, part, sequences + at, size - int(room[at])))
            room[at] -= part
            costs[at] += cost(part)
            n, start = n - part, start + part
    return pieces


def _pack_rows(definition: str, size: int, separator: int):
    def packed(ids: list, texts: list[bytes], first: int) -> pa.RecordBatch:
        rows = [(ids[d], start, n, zlib.crc32(memoryview(texts[d])[4 * start:4 * (start + n)]), len(texts[d]) // 4, first + s, offset)
                for d, start, n, s, offset in pack([len(t) // 4 for t in texts], size)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=[c.split()[0] for c in _PIECES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(definition), separator.to_bytes(4, "little")
        first = TaskContext.get().partitionId() << 36
        ids, texts, held = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for doc_id, encoded in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    ids.append(doc_id)
                    texts.append(encoded + end)
                    held += len(texts[-1]) // 4
                if held >= GROUP_TOKENS:
                    out = packed(ids, texts, first)
                    first = out.column("sequence_id").to_numpy().max() + 1
                    yield out
                    ids, texts, held = [], [], 0
        if texts:
            yield packed(ids, texts, first)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID) -> DataFrame:
    """Pack all texts of ``docs`` into sequences of at most ``size`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``doc_tokens`` (of the whole document with its separator),
    ``sequence_id`` and ``offset`` in that sequence. A null or empty text is a
    separator alone. Rows are packed one by one, so repeated ids are separate
    documents. ``tokenizer_path`` is a file of the ``tokenizers`` library whose
    pre-tokenizer splits at white space.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack_rows(definition, size, separator), _PIECES)
