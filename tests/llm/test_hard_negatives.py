"""Hard negatives and the recursive product against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.llm import tiles
from motorlens.llm.hard_negatives import Heaps, mine_negatives, product


@pytest.mark.parametrize("shape", [(70, 65, 131), (64, 64, 64), (3, 200, 90), (129, 257, 80), (1, 1, 1)])
def test_product_is_exact(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-999, 999, shape[:2]), draw.integers(-999, 999, shape[1:])
    assert (product(a, b) == a @ b).all()
    big = draw.integers(-2 ** 29, 2 ** 29, shape[:2])  # beyond what doubles hold
    assert (product(big, b << 15) == big @ (b << 15)).all()


def test_heaps_keep_ties_by_id_and_drop_repeated_rows():
    heaps = Heaps(2, 3)
    scores = np.array([[5] * 40, [*range(40)]])
    ids = np.arange(40)[::-1] // 2
    heaps.push(0, scores, np.ones(scores.shape, bool), ids)
    heaps.push(0, np.array([[5, 6], [0, 39]]), np.array([[True, True], [True, False]]), np.array([0, 7]))
    owner, score, found = heaps.kept
    assert list(zip(owner, score, found)) == [(0, 6, 7), (0, 5, 0), (0, 5, 1), (1, 39, 0), (1, 38, 0), (1, 37, 1)]


def _expected(rows, every):
    whole = [(i, np.floor(256 * np.array(vector)).astype(np.int64), label) for i, vector, label in rows]
    out = []
    for anchor, vector, label in whole:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ other), i, own) for i, other, own in whole if i != anchor)
        for minus, positive, _ in [entry for entry in scored if entry[2] == label][:5]:
            fitting = [entry for entry in scored if entry[2] != label and 30 * -minus <= 100 * -entry[0] <= 90 * -minus]
            out += [(anchor, positive, rank, i, -minus, -score)
                    for rank, (score, i, _) in enumerate(fitting[:10], 1)]
    return sorted(out)


def test_same_as_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(400, 80)).astype(np.float32) / 8 + draw.normal(size=80).astype(np.float32) / 9
    vectors[50:90] = vectors[50]  # ties
    vectors[120] = 0
    rows = [(i, vector.tolist(), i % 3) for i, vector in enumerate(vectors)]
    rows.append((400, vectors[7].tolist(), 9))  # a label of its own: no positives
    odd = [(500, None, 1), (505, [float("nan")] * 80, 1), (510, [None] * 80, 1), (515, vectors[1].tolist(), None),
           (None, vectors[1].tolist(), 1), (520, [1.0, 2.0], 1)]
    table = spark.createDataFrame([(*row, 1) for row in rows + rows[:60] + odd],
                                  "vec_id long, embedding array<float>, label int, score int")
    expected = _expected(rows, 5)
    assert expected
    # Few queries at a time and small tiles, so that heaps are merged.
    monkeypatch.setattr(tiles.past_all_rows, "__defaults__", (30, 64))
    found = mine_negatives(table.repartition(4).withColumn("is_anchor", F.col("vec_id") % 5 == 0))
    assert sorted(map(tuple, found.collect())) == expected
    assert mine_negatives(table.limit(0).withColumn("is_anchor", F.lit(True))).count() == 0
