"""Mine hard negatives: rows of other labels that score almost as high as a positive.

Components become integers, so all scores are exact.  Products of anchors
and candidates are computed tile by tile with Strassen's seven recursive
products.  A first pass keeps a heap of the best rows with the anchor's own
label; these are its positives.  A second pass keeps, for every positive, a
heap of the best rows of other labels inside a window below its score.
Heaps of different tasks are merged by their order alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.llm.tiles import matrix, past_all_rows, usable
from motorlens.session import written_once

# Products with all sides at least this long are split.
SPLIT = 64
ANCHORS_AT_ONCE = 512
LOWEST = np.iinfo(np.int64).min


def _quarters(a: np.ndarray) -> tuple[np.ndarray, ...]:
    """The four quarters, after an odd side got a row or column of zeros."""
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    row, column = a.shape[0] // 2, a.shape[1] // 2
    return a[:row, :column], a[:row, column:], a[row:, :column], a[row:, column:]


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, as long as its entries fit."""
    if min(*a.shape, *b.shape) < SPLIT:
        largest = [int(np.abs(side).max(initial=0)) for side in (a, b)]
        if largest[0] * largest[1] * a.shape[1] < 1 << 53:  # every partial sum is a whole double
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a1, a2, a3, a4 = _quarters(a)
    b1, b2, b3, b4 = _quarters(b)
    p1 = product(a1 + a4, b1 + b4)
    p2 = product(a3 + a4, b1)
    p3 = product(a1, b2 - b4)
    p4 = product(a4, b3 - b1)
    p5 = product(a1 + a2, b4)
    p6 = product(a3 - a1, b1 + b2)
    p7 = product(a2 - a4, b3 + b4)
    whole = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return whole[:a.shape[0], :b.shape[1]]


class Heaps:
    """The ``k`` highest scores of every owner, ties to the smaller id."""

    def __init__(self, owners: int, k: int):
        self.k, self.worst = k, np.full(owners, LOWEST)
        self.kept = (np.zeros(0, np.int64),) * 3  # owner, score, id

    def push(self, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Scores [owner, row] for the owners from ``first`` on; only ``allowed`` ones count."""
        owners = slice(first, first + len(scores))
        allowed = allowed & (scores >= self.worst[owners, None])
        many = np.flatnonzero(allowed.sum(axis=1) > 4 * self.k)
        if len(many):  # most of them can't stay; rows can be repeated, so they must differ
            own = np.where(allowed[many], scores[many], LOWEST)
            top = np.partition(own, own.shape[1] - 4 * self.k, axis=1)[:, -4 * self.k:]
            top.sort(axis=1)
            new = np.ones(top.shape, bool)
            new[:, :-1] = top[:, 1:] != top[:, :-1]
            place = new[:, ::-1].cumsum(axis=1)[:, ::-1]
            bound = np.where(place >= self.k, top, LOWEST).max(axis=1)
            allowed[many] &= scores[many] >= bound[:, None]
        owner, row = allowed.nonzero()
        self._keep(owner + first, scores[owner, row], ids[row])

    def _keep(self, *more: np.ndarray) -> None:
        owner, score, found = (np.concatenate(pair) for pair in zip(self.kept, more))
        order = np.lexsort((found, -score, owner))
        owner, score, found = owner[order], score[order], found[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (score[1:] != score[:-1]) | (found[1:] != found[:-1])
        owner, score, found = owner[new], score[new], found[new]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = place < self.k
        last = place == self.k - 1
        self.worst[owner[last]] = score[last]
        self.kept = owner[kept], score[kept], found[kept]


def _scores(queries: pa.Table, tiles: Iterator[pa.Table]) -> Iterator[tuple]:
    """(first query, scores, whether labels agree, whether ids differ, the rows' ids), tile by tile."""
    anchors, labels, own = (matrix(queries["vector"]), queries["label"].to_numpy(), queries["vec_id"].to_numpy())
    for tile in tiles:
        rows, ids = matrix(tile["vector"]).T, tile["vec_id"].to_numpy()
        other = tile["label"].to_numpy()
        for first in range(0, len(anchors), ANCHORS_AT_ONCE):
            part = slice(first, first + ANCHORS_AT_ONCE)
            yield (first, product(anchors[part], rows), labels[part, None] == other, own[part, None] != ids, ids)


def _positives(k: int):
    def search(queries: pa.Table, tiles: Iterator[pa.Table]) -> pa.Table:
        heaps = Heaps(len(queries), k)
        for first, scores, same, apart, ids in _scores(queries, tiles):
            heaps.push(first, scores, same & apart, ids)
        owner, score, found = heaps.kept
        return pa.table({"anchor": queries["anchor"].to_numpy()[owner], "positive_id": found, "score": score})
    return search


def _negatives(k: int, most: int, low: int, high: int):
    def search(queries: pa.Table, tiles: Iterator[pa.Table]) -> pa.Table:
        given = queries["positive_scores"].to_pylist()
        goal = np.full((len(given), most), -1)
        for row, scores in zip(goal, given):
            row[:len(scores)] = scores
        goal = np.ascontiguousarray(goal.T)
        heaps = [Heaps(len(queries), k) for _ in range(most)]
        for first, scores, same, _, ids in _scores(queries, tiles):
            for number, heap in enumerate(heaps):
                # Negative scores have no window: its lower end would lie above the upper one.
                positive = goal[number, first:first + len(scores), None]
                window = (scores >= -(-low * positive // 100)) & (scores <= high * positive // 100)
                heap.push(first, scores, window & ~same & (positive >= 0), ids)
        found = [(queries["anchor"].to_numpy()[owner], np.full(len(owner), number), ids, score)
                 for number, (owner, score, ids) in enumerate(heap.kept for heap in heaps)]
        return pa.table([np.concatenate(column) for column in zip(*found)],
                        ["anchor", "positive", "negative_id", "score"])
    return search


def mine_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 10, scale: int = 256,
                   low: int = 30, high: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding, label and the boolean is_anchor.  A
    component x counts as floor(scale * x); scores are integer inner products,
    ties go to the smaller vec_id.  Each anchor has its ``positives`` best
    other rows of the same label; for each of them the ``negatives`` best
    rows of other labels between ``low`` and ``high`` percent of its score are
    ranked.  A row without an id, label or usable vector takes no part, and
    vectors of another length than the anchor's aren't compared with it.
    Repeated rows count once.  An id with several different vectors has a
    ranking for each.
    """
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    rows = written_once(vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"), "is_anchor"), "whole-vectors")
    anchors = rows.where("is_anchor").select(
        F.xxhash64("vec_id", "label", "vector").alias("anchor"), "vec_id", "label", "vector").distinct()

    results = []
    for length in sorted(row[0] for row in anchors.select(F.size("vector")).distinct().collect()):
        alike, own = (table.where(F.size("vector") == length) for table in (rows, anchors))
        candidates = alike.select("vec_id", "label", "vector")
        best = Window.partitionBy("anchor").orderBy(F.desc("score"), "positive_id")
        chosen = past_all_rows(candidates, own, _positives(positives), "anchor long, positive_id long, score long")
        chosen = written_once(chosen.distinct().withColumn("positive", F.row_number().over(best) - 1).where(
            F.col("positive") < positives), "positives")
        asked = own.join(chosen.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(
            F.struct("positive", "score"))), lambda pair: pair["score"]).alias("positive_scores")), "anchor")
        found = past_all_rows(candidates, asked, _negatives(negatives, positives, low, high),
                              "anchor long, positive long, negative_id long, score long")
        best = Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative_id")
        results.append(
            found.withColumnRenamed("score", "negative_score").distinct()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .join(chosen.withColumnRenamed("score", "positive_score"), ["anchor", "positive"])
            .join(own.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
    empty = vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, "
                                                 "negative_id long, positive_score long, negative_score long")
    for result in results:
        empty = empty.union(result)
    return empty
