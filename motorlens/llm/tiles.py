"""Nearest rows of a query set among all rows, tile by tile.

Blocks of queries are sent past the candidates, which stay where they are
read.  A task compares a block with its candidates, tile by tile, and keeps
the best few per query; Spark then merges these short lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from motorlens.session import shared_dir, written_once

# (query ids, query vectors, candidate ids, candidate vectors, k, each query's k-th best score so far)
# -> positions of queries, positions of candidates, scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int, np.ndarray],
                  tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))), F.lit(False))


def search_tiles(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str,
                 block_rows: int = 32768, query_rows: int = 16384) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best candidates of every query.

    ``vectors`` has the columns vec_id and embedding; rows without an id or
    with an unusable vector take no part.  A query's candidates are all rows
    with another id and a vector of the same length.  Equal scores are
    ordered by vec_id.  Repeated rows count once, as query and as candidate.
    An id with several different vectors has a ranking for each of them.

    Candidates stay in the task that reads them; see :func:`past_all_rows`.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.withColumn("vector", F.xxhash64("embedding"))
    queries = written_once(rows.where("is_query").select(
        F.xxhash64("vec_id", "vector").alias("anchor"), "vec_id", "embedding").dropDuplicates(["anchor"]), "queries")
    fields = f"anchor long, query_id long, vec_id long, vector long, score {score_type}"
    best = vectors.sparkSession.createDataFrame([], fields)
    for length in sorted(row[0] for row in queries.select(F.size("embedding")).distinct().collect()):
        alike = F.size("embedding") == length
        best = best.union(past_all_rows(rows.where(alike).drop("is_query"), queries.where(alike),
                                        _best_of_all(search, k), fields, query_rows, block_rows))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
    return (
        best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _best_of_all(search: Search, k: int) -> Callable[[pa.Table, Iterator[pa.Table]], pa.Table]:
    """The ``k`` best rows of all tiles for every query, each tile starting from the scores before it."""
    def run(queries: pa.Table, tiles: Iterator[pa.Table]) -> pa.Table:
        own, asked = queries["vec_id"].to_numpy(), matrix(queries["embedding"])
        reached = np.full(len(own), -np.inf)
        kept = pd.DataFrame({"query": [], "vec_id": [], "vector": [], "score": []}, dtype="int64")
        for tile in tiles:
            rows = tile.select(["vec_id", "vector"]).to_pandas()
            once = ~rows.duplicated().to_numpy()
            rows = rows[once]
            query, found, score = search(
                own, asked, rows["vec_id"].to_numpy(), matrix(tile["embedding"])[once], k, reached)
            more = rows.iloc[found].assign(query=query, score=score)
            kept = (pd.concat([kept, more]) if len(kept) else more).drop_duplicates(["query", "vec_id", "vector"])
            kept = kept.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
            place = kept.groupby("query").cumcount()
            last = kept[place == k - 1]
            reached[last["query"]] = last["score"]
            kept = kept[place < k]
        at = kept["query"].to_numpy(np.int64)
        return pa.table({"anchor": queries["anchor"].to_numpy()[at], "query_id": own[at], "vec_id": kept["vec_id"],
                         "vector": kept["vector"], "score": kept["score"]})
    return run


def kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Of every row; minus infinity for rows with fewer than ``k`` values."""
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, values.shape[1] - k, axis=1)[:, -k, None]


def past_all_rows(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, Iterator[pa.Table]], pa.Table],
                  fields: str, query_rows: int = 16384, tile_rows: int = 8192) -> DataFrame:
    """What ``search`` finds when all ``rows`` pass by every block of ``queries``.

    Every task keeps its own rows and gets blocks of about ``query_rows``
    queries, one job after the other, so no row is copied or shuffled and
    what is sent does not grow with the tables.  ``search`` takes one block of
    queries and an iterator over tiles of rows; it returns the columns
    ``fields``.  ``queries`` needs a column ``anchor`` with a hash of the row.
    """
    spark = rows.sparkSession
    folder = shared_dir(spark, "found")
    blocks = queries.count() // query_rows + 1
    for block in range(blocks):
        sent = spark.sparkContext.broadcast(
            queries.where(F.pmod(F.hash("anchor"), F.lit(blocks)) == block).toArrow())
        rows.mapInArrow(_searching(sent, search, fields, tile_rows), fields).write.parquet(f"{folder}/block={block}")
        sent.unpersist()
    return spark.read.schema(fields).parquet(*(f"{folder}/block={block}" for block in range(blocks)))


def _searching(sent, search: Callable, fields: str, tile_rows: int) -> Callable:
    schema = to_arrow_schema(T.StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(sent.value):
            yield from search(sent.value, _tiles(batches, tile_rows)).cast(schema).combine_chunks().to_batches()
    return run


def _tiles(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``rows`` rows at least, save the last one."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    flat = vectors.combine_chunks()
    return np.asarray(flat.flatten()).reshape(len(flat), -1) if len(flat) else np.zeros((0, 0))
