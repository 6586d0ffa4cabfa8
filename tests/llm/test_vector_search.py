"""Both vector searches against brute force, with ties and unusable vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.llm import impact_search, tiles
from motorlens.llm.block_neighbours import nearest_neighbours
from motorlens.llm.impact_search import top_scores


def _table(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 16)).astype(np.float32)
    vectors[40:80] = vectors[40]  # many equal vectors tie
    vectors[90] *= 50
    rows = [(i * 3, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    rows += [(1001, None, None), (1002, [1.0, None] * 8, "x"), (1005, [float("nan")] * 16, "x"),
             (1010, [float("inf")] * 16, "x"), (None, [1.0] * 16, "x"), (1020, [0.0] * 16, "x"), (1025, [], "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"), {
        i * 3: vector.astype(np.float64) for i, vector in enumerate(vectors)}


def _expected(vectors, k, every):
    out = {}
    for query in (i for i in vectors if i % every == 0):
        scored = sorted((-float(other @ vectors[query]), i) for i, other in vectors.items() if i != query)
        out[query] = [(i, -score) for score, i in scored[:k]]
    return out


@pytest.mark.parametrize("search, k, integers", [(top_scores, 10, True), (nearest_neighbours, 20, False)])
def test_same_as_brute_force(spark, monkeypatch, search, k, integers):
    table, vectors = _table(spark)
    if integers:
        vectors = {i: np.floor(1024 * v) for i, v in {**vectors, 1020: np.zeros(16)}.items()}
    # Small blocks, so that tiles are merged.
    monkeypatch.setattr(tiles.search_tiles, "__defaults__", (70, 9))
    found = {}
    for row in search(table, F.col("vec_id") % 5 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    want = _expected(vectors, k, 5)
    assert found.keys() == want.keys()
    for query, neighbours in want.items():
        assert [i for i, _ in found[query]] == [i for i, _ in neighbours]
        assert np.allclose([s for _, s in found[query]], [s for _, s in neighbours], rtol=1e-12)


@pytest.mark.parametrize("search", [top_scores, nearest_neighbours])
def test_repeated_rows_count_once(spark, search):
    table, _ = _table(spark)
    query = F.col("vec_id") % 5 == 0
    want = sorted(map(tuple, search(table, query, 10).collect()))
    assert sorted(map(tuple, search(table.union(table), query, 10).collect())) == want
    # A second vector of the same id has its own ranking.
    two = spark.createDataFrame([(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [1.0, 0.5]), (2, [0.5, 1.0])],
                                "vec_id long, embedding array<float>")
    found = sorted((r.rank, r.vec_id) for r in search(two, F.col("vec_id") == 0, 2).collect())
    assert found == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0])], "vec_id long, embedding array<float>")
    got = top_scores(table, F.col("vec_id") == 0, 10)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, impact_search.SCALE ** 2 // 2)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
