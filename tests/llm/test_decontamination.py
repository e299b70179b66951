"""Benchmark items found through fingerprints, against an exact search of every window."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickbook.llm import decontamination
from tickbook.llm.texts import utf8


def plain_search(items, text, similarity=0.8):
    """Items of which some window of ``text`` holds enough, by weighted shingles of five words."""
    def shingles(words):
        return [tuple(words[k:k + 5]) for k in range(len(words) - 4)]

    items_with = Counter(s for item in items for s in set(shingles(item.split())))
    words, found = text.split(), set()
    for i, item in enumerate(items):
        own = [(s, math.log1p(len(items) / items_with[s])) for s in shingles(item.split())]
        enough = (similarity - 1e-9) * sum(w for _, w in own)
        size = len(item.split())
        if any(sum(w for s, w in own if s in held) >= enough
               for held in (set(shingles(words[k:k + size])) for k in range(len(words)))):
            found.add(i)
    return found


@pytest.fixture(scope="module")
def case():
    """Made-up items, half of which share a passage, and texts that hold truncated or edited ones."""
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(2000)]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    shared = prose(25)
    items = [prose(rng.randint(15, 40)) + (shared if k % 2 else []) + prose(10) for k in range(60)]
    texts = []
    for item in items:
        kept = item[:int(len(item) * rng.uniform(0.7, 1))]
        if rng.random() < 0.5:
            kept[rng.randrange(len(kept))] = "edited"
        texts.append(" ".join(prose(12) + kept + prose(30) + shared))
    return [" ".join(item) for item in items], texts


def search(items, texts):
    index = decontamination.build_index(list(range(len(items))), pa.array(items))
    return set(decontamination.find_items(index, *utf8(pa.array(texts))))


def test_truncated_and_edited_items_equal_exact_search(case):
    items, texts = case
    expected = {(t, i) for t, text in enumerate(texts) for i in plain_search(items, text)}
    assert 20 < len(expected) < 60
    assert search(items, texts) == expected


def test_only_fingerprints_name_candidates(case, monkeypatch):
    items, _ = case
    assert search(items, items) >= {(i, i) for i in range(len(items))}
    monkeypatch.setattr(decontamination.FingerprintIndex, "near", lambda self, fingerprint: np.zeros(0, np.int64))
    assert search(items, items) == set()


def test_lookup_finds_every_fingerprint_within_the_radius():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    index = decontamination.FingerprintIndex(prints, decontamination.search_radius(0.8))
    for wanted in prints[:50] ^ np.uint64(0x0103070F):
        distances = np.array([bin(int(p) ^ int(wanted)).count("1") for p in prints])
        assert index.near(wanted).tolist() == np.flatnonzero(distances <= index.radius).tolist()


def test_items_that_only_share_a_passage_make_no_windows(monkeypatch):
    rng = random.Random(3)
    shared = [f"s{k}" for k in range(30)]
    items = [" ".join(shared + [f"w{rng.randrange(5000)}" for _ in range(30)]) for _ in range(500)]
    text = " ".join(" ".join(shared) + f" between {k}" for k in range(40))
    fingerprints = []
    index = decontamination.build_index(list(range(500)), pa.array(items))
    monkeypatch.setattr(decontamination, "simhash", lambda *a: fingerprints.append(a))
    assert decontamination.find_items(index, *utf8(pa.array([text]))) == {}
    assert fingerprints == []


def test_short_and_missing_texts():
    items = ["one two three", "", None, "a a a a a a a a"]
    assert search(items, ["ONE two three", "one two three four", None, "", "a " * 50]) == {(0, 0), (4, 3)}
    assert search([], ["some text"]) == set() == search([None, ""], ["some text", ""])
