"""Nearest neighbours by a block matrix join with 8-bit products.

Vectors are rounded to 8-bit integers with a scale of their own.  A matrix
product of two blocks gives every inner product within a proven rounding
error.  Only pairs that can still enter a query's heap of best neighbours
are computed again from the original vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.tiles import kth_largest, search_tiles

QUERIES_AT_ONCE = 256
CANDIDATES_AT_ONCE = 4096


class Rounded:
    """Vectors as 8-bit integers, with what the rounding can change."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors.astype(np.float64)
        self.scale = np.abs(self.exact).max(axis=1, keepdims=True) / 127
        self.codes = np.round(self.exact / self.scale).astype(np.int8)
        near = self.codes * self.scale
        self.length = np.sqrt((self.exact ** 2).sum(1))
        self.near_length = np.sqrt((near ** 2).sum(1))
        self.error = np.sqrt(((self.exact - near) ** 2).sum(1))


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest candidates in one block for every query, if they score at least ``reached``."""
    ask, own = Rounded(queries), Rounded(vectors)
    heaps: list[list[tuple[float, int, int]]] = [[] for _ in queries]
    for at in range(0, len(ids), CANDIDATES_AT_ONCE):
        block = slice(at, at + CANDIDATES_AT_ONCE)
        codes = own.codes[block].T.astype(np.float32) * own.scale[block].T.astype(np.float32)
        for first in range(0, len(queries), QUERIES_AT_ONCE):
            rows = slice(first, first + QUERIES_AT_ONCE)
            # Inner products in units of the query's scale, and how far off they can be.
            about = ask.codes[rows].astype(np.float32) @ codes
            slack = (ask.length[rows] * own.error[block].max()
                     + ask.error[rows] * own.near_length[block].max()) / ask.scale[rows, 0]
            worst = np.maximum(reached[rows], [heap[0][0] if len(heap) == k else -np.inf for heap in heaps[rows]])
            bound = worst / ask.scale[rows, 0] - slack
            if np.isinf(bound).any():  # k others, the query's own row aside, are surely as near
                bound = np.maximum(bound, kth_largest(about, k + 1)[:, 0] - 2 * slack)
            # Single precision adds an error in proportion to the vectors' lengths.
            bound -= 1e-5 * ask.length[rows] / ask.scale[rows, 0] * own.near_length[block].max()
            query, near = (about >= bound[:, None].astype(np.float32)).nonzero()
            other = query_ids[query + first] != ids[near + at]
            query, near = query[other], near[other]
            score = np.einsum("ij,ij->i", ask.exact[query + first], own.exact[near + at])
            for number, other, value in zip((query + first).tolist(), (near + at).tolist(), score.tolist()):
                heap, entry = heaps[number], (value, -int(ids[other]), other)
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
    kept = [(number, other, value) for number, heap in enumerate(heaps) for value, _, other in heap]
    query, found, score = zip(*kept) if kept else ((), (), ())
    return np.array(query, int), np.array(found, int), np.array(score, float)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of every query's ``k`` largest inner products.

    Every candidate is compared, so nothing near is missed.  Vectors of
    zeros take no part; see :func:`motorlens.llm.tiles.search_tiles` for
    other rows that don't.
    """
    pointing = F.exists("embedding", lambda x: x != 0)
    return search_tiles(vectors.where(pointing), is_query, k, search_block, "double")
