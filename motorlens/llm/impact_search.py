"""Exact top-k inner products from an impact-ordered index, score at a time.

Components become integers.  Every dimension has posting segments: the
candidates whose component has the same quantised impact there.  Segments
are processed from the largest impact down, level by level.  After each
level every candidate's score is known within a proven bound, and later
segments skip the candidates that no query can rank any more.  Processing
ends once few possible members of the top k are left, and these are scored
exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from motorlens.llm.tiles import kth_largest, search_tiles

SCALE = 1024
LEVELS = 4
# The k-th best score so far is taken from this many candidates at least.
PROBED = 2048
QUERIES_AT_ONCE = 128


class ImpactIndex:
    """Posting segments of one block, in order of falling impact."""

    def __init__(self, vectors: np.ndarray):
        size = np.abs(vectors)
        top = max(int(size.max(initial=0)), 1)
        left = vectors.astype(np.float64)
        self.rows = len(vectors)
        self.levels = []  # (posting segments, length of what remains unknown of every candidate)
        above = np.inf
        for level in range(LEVELS):
            floor = top / 2 ** (level + 1) if level < LEVELS - 1 else 0
            step = max((floor or above) / 8, 1)
            member, dimension = ((size >= floor) & (size < above)).nonzero()
            impact = np.round(vectors[member, dimension] / step)
            left[member, dimension] -= impact * step
            self.levels.append((_segments(member[impact != 0], dimension[impact != 0], impact[impact != 0], step),
                                np.sqrt((left ** 2).sum(1))))
            above = floor

    def possible(self, queries: np.ndarray, hidden: np.ndarray, k: int, reached: np.ndarray) -> np.ndarray:
        """[query, candidate] -> may be among the k best and score at least ``reached``; ``hidden`` pairs never are."""
        by_dimension = np.ascontiguousarray(queries.T, np.float64)
        length = np.sqrt((by_dimension ** 2).sum(0))
        known = np.zeros((self.rows, len(queries)))
        wanted = np.ones(self.rows, bool)
        sure = reached
        for segments, unknown in self.levels:
            for dimension, impact, members in segments:
                known[members[wanted[members]]] += impact * by_dimension[dimension]
            error = unknown[:, None] * length
            # Any k candidates, the query's own row aside, prove a lower bound.
            some = wanted.nonzero()[0]
            some = some[::max(len(some) // PROBED, 1)]
            sure = np.maximum(sure, kth_largest((known[some] - error[some]).T, k + 1)[:, 0])
            maybe = (known + error >= sure - 1e-6 * (1 + abs(sure))) & wanted[:, None]
            wanted = maybe.any(1)
            if np.count_nonzero(maybe) <= maybe.size / 64:
                break
        return maybe.T & ~hidden


def _segments(member: np.ndarray, dimension: np.ndarray, impact: np.ndarray,
              step: float) -> list[tuple[int, float, np.ndarray]]:
    """(dimension, impact, candidates) of one level's postings, the largest impacts first."""
    order = np.lexsort((impact, dimension, -np.abs(impact)))
    member, dimension, impact = member[order], dimension[order], impact[order]
    starts = np.flatnonzero((np.diff(dimension, prepend=-1) != 0) | (np.diff(impact, prepend=0) != 0))
    return [(dimension[at], impact[at] * step, members)
            for at, members in zip(starts, np.split(member, starts[1:]))]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates in one block for every query, with integer scores."""
    whole = [np.floor(SCALE * part.astype(np.float64)).astype(np.int64) for part in (queries, vectors)]
    index = ImpactIndex(whole[1])
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        part = whole[0][at:at + QUERIES_AT_ONCE]
        maybe = index.possible(part, query_ids[at:at + len(part), None] == ids, k, reached[at:at + len(part)])
        for number, row in enumerate(maybe):
            near = row.nonzero()[0]
            score = whole[1][near] @ part[number]
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), at + number), near[best], score[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of every query's ``k`` highest integer scores.

    A component x counts as floor(1024 * x).  The result is exact; scores
    must fit a long.  See :func:`motorlens.llm.tiles.search_tiles` for rows
    that take no part.
    """
    return search_tiles(vectors, is_query, k, search_block, "long")
