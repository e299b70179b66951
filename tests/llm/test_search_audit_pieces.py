"""Ranked search, the filter audit and piece ids on small tables, against plain Python."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re

import pytest

from tickbook.llm import filter_audit, lexical_search, pieces

DOCS = "doc_id long, text string, lang string, source string, bundle string, term string, ids string, failed string, digest string"
SYLLABLES = ["the", "Re", "sta", "ñe", "ON", "li", "世", "1", "K2", "z"]


def documents(spark, rows):
    """Rows of (doc_id, text, source), with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, s, "b", "t", "i", "f", "d") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)

    def text(n):
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3]))) for _ in range(n))

    texts = [text(rng.randint(1, 120)) for _ in range(80)]
    texts += [None, "", "  \n", "#", "\x00 a\tb", "x" * 50_000, " " * 40 + "the  end ", "word " * 20_000]
    texts += texts[:12] + texts[:3] + [None]
    out = [(i * 3 % 101, t, f"s{i % 3}" if i % 10 else None) for i, t in enumerate(texts)]
    return [*out, out[5], (out[6][0], "another text with a shared id", "s1"), (None, texts[0], "s2")]


def search(rows, items, top):
    def terms(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return collections.Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded))

    docs = [(i, terms(t)) for i, t, _ in rows]
    n, total = sum(bool(t) for _, t in docs), sum(t.total() for _, t in docs)
    found = collections.Counter(w for _, t in docs for w in t)
    out = []
    for item, text in set(items):
        scores = []
        for i, tf in docs:
            m = 25 + 75 * tf.total() * n // total if total else 0
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * found[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m))
                        for w, k in terms(text).items() if w in tf)
            if score > 0:
                scores.append((-score, i is not None, i))
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores)[:top])]
    return collections.Counter(out)


def test_search_equals_scoring_every_document(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 20)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 4)
    items = [(k, " ".join(random.Random(k).choices(SYLLABLES, k=6))) for k in range(10)] + [(10, None), (11, "unheard"), (12, "the the THE li"), (12, "the the THE li"), (None, "on")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.rank_documents(documents(spark, rows).repartition(3), table, 7)
    assert collections.Counter(map(tuple, got.collect())) == search(rows, items, 7)


def audit(rows, labels):
    first, parts, out = {}, collections.defaultdict(list), collections.Counter()
    for i, t, _ in rows:
        key = -1 if i is None else i
        first[t or ""] = min(first.get(t or "", key), key)
    for i, t, s in rows:
        text, words = t or "", re.findall("[^\x20\x09-\x0D]+", t or "")
        checks = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  bool(re.search("[#$%&*|]", text)), first[text] < (-1 if i is None else i)]
        parts[s or ""].append(({c for c, x in zip("ABCDE", checks, strict=True) if x}, *labels.get(i, (0, 0))))
    for part, docs in parts.items():
        lines, totals = [], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for k, c in enumerate(order):
                gone, left = [d for d in left if c in d[0]], [d for d in left if c not in d[0]]
                totals[c] += len(gone)
                lines.append((part, "".join(order), k + 1, len(left), len(gone), sum(c in d[0] for d in docs) - len(gone), sum(d[0] == {c} for d in docs),
                              sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        out.update((*x, totals[x[1][x[2] - 1]]) for x in lines)
    return out


def test_audit_equals_running_every_order(spark, rows):
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, 101, 4)}
    table = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in labels.items()] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    outcomes = filter_audit.filter_outcomes(documents(spark, rows), table)
    got = filter_audit.audit_filters(outcomes, filter_audit.TEXT_FILTERS)
    assert collections.Counter(map(tuple, got.collect())) == audit(rows, labels)


@pytest.mark.parametrize("n", [1, 3, 5])
def test_every_order_runs_through_one_edge_per_step(n):
    ways = collections.Counter()
    for before, _, orders in filter_audit.lattice(n):
        ways[before.bit_count()] += orders
    assert ways == {k: math.factorial(n) for k in range(n)}


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_piece_ids_equal_the_librarys(spark, rows, model):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = pieces.decode_pieces(pieces.encode_pieces(documents(spark, rows), model), model).collect()
    expected = collections.Counter()
    for i, text, _ in rows:
        ids = library.encode(text or "", add_eos=True)
        expected[i, tuple(ids), library.decode(ids)] += 1
    assert collections.Counter((r.doc_id, tuple(r.ids), r.text) for r in got) == expected


def test_merging_equals_the_librarys_on_random_strings(model):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as f:
        codec = pieces.PieceCodec(f.read())
    rng = random.Random(3)
    vocabulary = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = ["".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(2000)]
    texts += ["".join(rng.choices("abeinorst  \n▁é😀", k=rng.randint(1, 80))) for _ in range(2000)]
    texts += [end + " " * n + start for n in range(70) for end, start in (("", ""), ("a", "the"), ("a", "😀"))] + ["ab" * 20_000, "a" * 30_001]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert [int.from_bytes(ids[k:k + 4], "little") for k in range(0, len(ids), 4)] == library.encode(text, add_eos=True)


def test_empty_tables_give_no_rows(spark, model):
    docs = documents(spark, [])
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert lexical_search.rank_documents(docs, items).collect() == []
    assert lexical_search.rank_documents(documents(spark, [(1, "the", None)]), items.limit(0)).collect() == []
    assert filter_audit.audit_filters(filter_audit.filter_outcomes(docs, labels), filter_audit.TEXT_FILTERS).collect() == []
    assert pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect() == []
