"""The similarity join against all pairs."""

import random

import numpy as np
import pytest

from motorlens.llm import shingle_join
from motorlens.llm.shingle_join import Bands, linked, shingles, similar_groups


def _texts():
    pick = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = pick.choices(words, k=pick.choice([4, 30, 200]))
        for _ in range(12):  # copies with a few changed words, near the threshold
            copy = list(base)
            for _ in range(pick.randint(0, max(len(base) // 40, 1))):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    return texts + ["", "  ", "One", "one", "one two", "TWO one", "W1  w2\tw3", "w1 w2 w3", "w1 w2 w3"]


def _components(texts, words, percent):
    sets = []
    for text in texts:
        tokens = text.lower().split()
        size = min(words, len(tokens))
        sets.append({tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} if tokens else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_same_groups_as_all_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(shingle_join, "TILE_ROWS", 3)  # large groups take several tiles
    texts = _texts()
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)],
                                  "doc_id long, text string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table, words, percent).collect()}
    assert [got[i] for i in range(len(texts))] == _components(texts, words, percent)


def test_linked_sets_always_share_a_part():
    random_sets = np.random.default_rng(3)
    bands = Bands(90)
    for size in [1, 2, 9, 10, 11, 20, 57, 140, 900]:
        for _ in range(40):
            a = np.unique(random_sets.integers(0, 2 ** 63, size).astype(np.uint64))
            b = a[: len(a) - random_sets.integers(0, len(a) // 10 + 1)]
            b = np.unique(np.append(b, random_sets.integers(0, 2 ** 63, random_sets.integers(0, size // 20 + 1)).astype(np.uint64)))
            if linked(a, b, 90):
                assert np.intersect1d(bands.keys(a), bands.keys(b)).size


def test_odd_rows(spark):
    text = "a b c d e f g h"
    rows = [(None, text), (5, text), (7, text), (7, text), (8, None), (None, None), (9, "x " * 40_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_groups(table).collect())
    assert got == [(0, 0, 0), (0, 4, 5), (5, 4, 5), (7, 4, 5), (7, 4, 5), (8, 0, 8), (9, 1, 9)]
    assert similar_groups(table.limit(0)).count() == 0
    assert len(shingles("A a A a A a", 3)) == 1
