"""Secret scan by novelty under zstandard compression.

Known forms of secrets are found by pattern. Besides them, strings that follow
words such as "password" or "token" are judged by how many bytes they add to a
compressed copy of their surroundings, with the compressor primed by those
surroundings and by the identifiers most common around such strings in the whole
table. Ordinary words and identifiers add little; strings that add about as much
as random ones of their length and alphabet are reported.
"""

from __future__ import annotations

import hashlib
import random
import re
import string as ascii_
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.llm.texts import chunks, run_spans, store

#: Kinds of known forms, in the order in which spans with one start are listed, and the least length of each.
KINDS = ("assign", "access", "hex")
NOVEL = "novel"
_FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
_SENSITIVE_WORDS = ("pass", "secret", "token", "key", "auth", "bearer", "credential", "signature")
#: The string may begin on the next line, and goes on over the lines of a wrapped key. Public keys are no secrets.
_SENSITIVE = re.compile(rf"(?<!BEGIN PUBLIC )(?<!BEGIN RSA PUBLIC )({'|'.join(_SENSITIVE_WORDS)})[a-z_-]*[^A-Za-z0-9]{{1,8}}"
                        r"([A-Za-z0-9+/_=-]{12,}(?:(?<=[A-Za-z0-9+/]{60})\r?\n\x20*[A-Za-z0-9+/=]+)*)", re.ASCII | re.IGNORECASE)
_HEX = np.zeros(256, np.uint8)
_HEX[48:58] = _HEX[97:103] = 1

#: Added bytes per character from which a string counts as novel, as a share of what a random string adds if that is less than one.
NOVELTY = 0.9
_ALPHABETS = (ascii_.digits, ascii_.ascii_lowercase, ascii_.ascii_uppercase)
_HEX_ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF")
CONTEXT_CHARS = 200
IDENTIFIERS = 2000

_CANDIDATES = "doc_id long, kinds array<string>, starts array<long>, ends array<long>, found array<string>, around array<string>"
_SPANS = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, novelty array<double>"


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the known forms, by start and then by kind."""
    spans = [(kind, m.start(), m.end()) for kind in KINDS for pattern, group, least in [_FORMS[kind]]
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[str, int, int, str, str]]:
    """Known spans and strings in sensitive places, each with its string and the text around it."""
    spans = known_spans(text)
    covered = [(a, b) for _, a, b in spans]
    for m in _SENSITIVE.finditer(text):
        if not any(a <= m.start(2) and m.end(2) <= b for a, b in covered):
            spans.append((NOVEL, m.start(2), m.end(2)))
    return [(kind, a, b, text[a:b], text[max(0, a - CONTEXT_CHARS):a] + "\n" + text[b:b + CONTEXT_CHARS]) for kind, a, b in spans]


def _may_hold(column: pa.Array) -> np.ndarray:
    """Texts that hold a run of hexadecimal digits long enough, or one of the words that come before secrets."""
    out = np.zeros(len(column), bool)
    for first, _, data, offsets in chunks(column):
        starts, stops, _ = run_spans(data, offsets, _HEX)
        long = starts[stops - starts >= 16]
        out[first + np.searchsorted(offsets, long, "right") - 1] = True
        # one search over the joined bytes is enough unless it finds something
        joined = data.tobytes()
        small = joined.lower()
        for word, source in [*((w.encode(), small) for w in _SENSITIVE_WORDS), (b"AKIA", joined)]:
            at = source.find(word)
            while at >= 0:
                i = int(np.searchsorted(offsets, at, "right")) - 1
                out[first + i] = True
                at = source.find(word, int(offsets[i + 1]))
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        found = [[] for _ in range(len(batch))]
        for i in np.flatnonzero(_may_hold(texts)).tolist():
            found[i] = candidates(texts[i].as_py() or "")
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([[c[k] for c in x] for x in found], pa.list_(t)) for k, t in enumerate((pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())))],
                                         names=["doc_id", "kinds", "starts", "ends", "found", "around"])


def novelty(string: str, around: str, identifiers: bytes) -> float:
    """Bytes that ``string`` adds to its compressed surroundings, per byte of it."""
    import zstandard

    context = around.encode()
    primed = zstandard.ZstdCompressionDict(identifiers + context, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False).compress
    value = string.encode()
    return (len(compress(context + value)) - len(compress(context))) / len(value)


def random_novelty(string: str, around: str, identifiers: bytes) -> float:
    """The least novelty of some random strings with the length and alphabet of ``string``."""
    used = set(string)
    alphabet = next((a for a in _HEX_ALPHABETS if used <= set(a)), None) or "".join(
        [*(a for a in _ALPHABETS if used & set(a)), *sorted(used.difference(*_ALPHABETS) - set("=\r\n\x20"))]) or string
    rng = random.Random(len(string))
    return min(novelty("".join(rng.choices(alphabet, k=len(string))), around, identifiers) for _ in range(3))


def _judge(identifiers: bytes, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                spans = []
                for kind, a, b, string, around in zip(r["kinds"], r["starts"], r["ends"], r["found"], r["around"], strict=True):
                    new = novelty(string, around, identifiers)
                    if kind != NOVEL or new >= least or new >= least * random_novelty(string, around, identifiers):
                        spans.append((a, (*KINDS, NOVEL).index(kind), f"{kind}:{a}:{b}", new))
                spans.sort()
                base = [s for s in spans if s[1] < len(KINDS)]
                rows.append((r["doc_id"], *(sum(s[1] == k for s in base) for k in range(len(KINDS))),
                             hashlib.sha256(",".join(s[2] for s in base).encode()).hexdigest(), ",".join(s[2] for s in spans), [s[3] for s in spans]))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(pa.float64())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=[c.split()[0] for c in _SPANS.split(", ")])

    return run


def find_secrets(docs: DataFrame, least_novelty: float = NOVELTY) -> DataFrame:
    """Find secrets in every text of ``docs``.

    Returns for each row ``doc_id``; the numbers ``n_assign``, ``n_access`` and
    ``n_hex`` of known forms; ``base_sha256`` of their spans; ``spans``, all
    spans as ``kind:start:end`` in code points, by start, joined by commas, with
    incompressible strings in sensitive places as kind ``novel``; and
    ``novelty``, the added bytes per byte of each span. Null and empty texts have
    no spans; repeated rows are scanned one by one.
    """
    found = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, _CANDIDATES), "secret-candidates")
    words = (found.where("size(around) > 0").select(F.explode(F.array_distinct(F.flatten(F.transform("around", lambda a: F.regexp_extract_all(a, F.lit("[A-Za-z_]{3,}"), F.lit(0)))))).alias("word"))
             .groupBy("word").count().orderBy(F.desc("count"), "word").limit(IDENTIFIERS))
    identifiers = " ".join(r["word"] for r in reversed(words.collect())).encode()
    return found.mapInArrow(_judge(identifiers, least_novelty), _SPANS)
