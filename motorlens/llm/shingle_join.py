"""Groups of documents whose word n-grams overlap, by an exact similarity join.

Two sets are linked when their Jaccard similarity reaches a threshold.

1. Sets are dealt into bands of similar size.  In a band the hashed
   shingles are split into so many parts that two linked sets must agree
   on at least one whole part; that part's hash brings them together.
2. Sets that share a part share its first set too.  The sets of each first
   one are compared in tiles, by hashed bitmaps that bound the overlap from
   above.  This gives clusters of sets that could be similar.
3. Only for those the texts are read again.  The sets of a cluster are
   intersected exactly, as sorted arrays, wherever their bitmaps allow it.
4. Where sets are too many for one tile, each is compared with the first set
   before.  If that connects all of them, no tile is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.llm.batches import with_computed
from motorlens.operators.graph import smallest_reachable
from motorlens.session import shared_dir, written_once

BITMAP_WORDS = 64
TILE_ROWS = 1024
# Texts of which a task knows that it described them already.
COPIES_KNOWN = 1 << 18
# Bits of the filter that keeps most texts without a partner out of the shuffle.
FILTER_BITS = 1 << 24


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    Words are separated by ASCII white space; A-Z count as a-z.  A shorter
    text is one shingle, a text without words none.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    total = np.full(len(tokens) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(total)


@dataclass(frozen=True)
class Bands:
    """Bands of set sizes, and how a set is split so that no link is missed.

    Linked sets differ in at most (100 - percent) / (100 + percent) of their
    summed sizes, so with more parts than that one part is equal.  Spare
    parts make up for empty ones, which say nothing.
    """

    percent: int

    def keys(self, found: np.ndarray) -> np.ndarray:
        """Hashes of the parts of one set, for every band where a linked set can be."""
        keys, low = [], 1
        while found.size * 100 >= self.percent * low:
            following = max(low + 1, low * 5 // 4)
            if found.size < following:
                keys.append(self._parts(found, low, 2 * (following - 1)))
            low = following
        return np.concatenate(keys) if keys else np.zeros(0, np.uint64)

    def _parts(self, found: np.ndarray, band: int, most: int) -> np.ndarray:
        differing = (100 - self.percent) * most // (100 + self.percent)
        spare = 1 + differing // 16 if differing else 0
        parts = differing + 1 + spare
        of = (found % np.uint64(parts)).astype(np.int64)
        order = of.argsort(kind="stable")
        filled, starts = np.unique(of[order], return_index=True)
        sums = np.zeros(parts, np.uint64)
        sums[filled] = np.add.reduceat(mix(found[order]), starts)
        if parts - len(filled) <= spare:
            sums = sums[filled]
        else:
            filled = np.arange(parts)
        return mix(sums + mix(filled.astype(np.uint64) + (np.uint64(band) << np.uint64(32))))


def bitmap(found: np.ndarray) -> np.ndarray:
    """A set as BITMAP_WORDS * 64 bits, one for each hashed shingle."""
    bits = np.zeros(BITMAP_WORDS * 64, np.uint8)
    bits[(mix(found) % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def most_common(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Upper bound of the intersection: a bit that only one set has is a missing shingle."""
    only_a = np.bitwise_count(a & ~b).sum(-1, dtype=np.int64)
    only_b = np.bitwise_count(b & ~a).sum(-1, dtype=np.int64)
    return np.minimum(size_a - only_a, size_b - only_b)


def similar(common: np.ndarray | int, size_a: np.ndarray | int, size_b: np.ndarray | int,
            percent: int) -> np.ndarray | bool:
    return 100 * common >= percent * (size_a + size_b - common)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return bool(len(a) and len(b) and similar(int((both[1:] == both[:-1]).sum()), len(a), len(b), percent))


def link_tile(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected between two lists of sets.

    ``group`` tells which sets are known to be connected; such pairs are
    not compared again.  Sets without ``shingles`` are judged by their
    bitmaps alone, which link every pair that could be similar.
    """
    if left.empty or right.empty:
        return []
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    sides = []
    for part in (left, right):
        exact = part["shingles"].notna().all()
        sets = [np.asarray(x, np.int64).view(np.uint64) for x in part["shingles"]] if exact else [None] * len(part)
        bits = [bitmap(x) for x in sets] if exact else [np.frombuffer(x, np.uint64) for x in part["bits"]]
        sides.append((part["id"].tolist(), part["group"].tolist(), sets, np.array(bits), part["size"].to_numpy()))
    ids, groups, sets, bits, sizes = sides[1]
    links = []
    for own, group, found, own_bits, size in zip(*sides[0]):
        bound = most_common(own_bits, size, bits, sizes)
        for i in similar(bound, size, sizes, percent).nonzero()[0].tolist():
            if root(group) != root(groups[i]) and (found is None or linked(found, sets[i], percent)):
                parent[root(group)] = root(groups[i])
                links.append((own, ids[i]))
    return links


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``documents``.

    ``component_id`` is the smallest doc_id that can be reached by links, the
    row's own included.  Texts without words are linked with nothing.  Rows
    without a doc_id take part and get the smallest doc_id of their group,
    NULL if it has none.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("id"))

    def start():
        bands, seen = Bands(percent), set()

        def describe(ids: list[int], batch: list[str | None]):
            out = []
            for number, text in zip(ids, batch):
                out.append(np.zeros(0, np.int64) if number in seen else bands.keys(shingles(text, words)).view(np.int64))
                if len(seen) < COPIES_KNOWN:
                    seen.add(number)
            return (out,)
        return describe

    # Parts are as large as the texts: they are shuffled once and never stored.
    folder = shared_dir(spark, "shingles")
    parts = with_computed(texts, ["id"], ["id", "text"], "parts array<long>", start).select(
        "id", F.explode("parts").alias("part"))
    pairs = parts.select("id", F.min("id").over(Window.partitionBy("part")).alias("first")).where(
        "id != first").select("first", "id").distinct()
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    def measure():
        def describe(batch: list[str | None]):
            sets = [shingles(text, words) for text in batch]
            return [*map(len, sets)], [bitmap(found).tobytes() for found in sets]
        return describe

    with_computed(texts, ["doc_id", "id"], ["text"], "n_shingles long, bits binary", measure).write.option(
        "compression", "zstd").parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    # Clusters of sets that their bitmaps don't tell apart.  Only their texts are read again.
    maybe = _links(pairs, sizes.where("n_shingles > 0").dropDuplicates(["id"]).select(
        "id", F.col("n_shingles").alias("size"), "bits", F.lit(None).cast("array<long>").alias("shingles")), percent)
    maybe.write.parquet(f"{folder}/maybe")
    clusters = smallest_reachable(spark.read.parquet(f"{folder}/maybe").toDF("a", "b")).select(
        F.col("smallest").alias("first"), F.col("node").alias("id"))
    clusters.write.parquet(f"{folder}/clusters")
    clusters = spark.read.parquet(f"{folder}/clusters")

    sets = with_computed(_likely(texts, clusters.select("id")), ["id"], ["text"], "shingles array<long>",
                         lambda: lambda batch: ([shingles(text, words).view(np.int64) for text in batch],)).groupBy(
        "id").agg(F.first("shingles").alias("shingles"))
    links = _links(clusters.where("id != first"), sets.select(
        "id", F.size("shingles").cast("long").alias("size"), F.lit(None).cast("binary").alias("bits"), "shingles"), percent)
    links.write.parquet(f"{folder}/links")
    reached = smallest_reachable(spark.read.parquet(f"{folder}/links").toDF("a", "b"))

    # From texts to the smallest document of everything they are linked with.
    groups = sizes.where("n_shingles > 0").select("doc_id", "id").join(
        reached.select(F.col("node").alias("id"), "smallest"), "id", "left",
    ).select("doc_id", "id", F.coalesce("smallest", "id").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    by_text = groups.select("id", "group").distinct().join(smallest, "group").select("id", "component_id")
    return sizes.join(by_text, "id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """All texts with one of ``ids``, and few others.

    The ids set bits in one array of FILTER_BITS bits, which every task gets.
    Its size is fixed; with very many ids it lets more texts pass.
    """
    at = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.floor(at / 64).cast("int"), (at % 64).cast("int")
    words = ids.groupBy(word.alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int))")).alias("bits"))
    whole = ids.sparkSession.range(FILTER_BITS // 64).join(words, F.col("id") == F.col("word"), "left").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))),
                    lambda entry: entry["bits"]).alias("all_bits"))
    return texts.join(F.broadcast(whole), F.getbit(F.get("all_bits", word), bit) == 1, "left_semi")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the sets of every group as far as they are similar.

    ``pairs`` holds the group, named by its first set, and its other sets.
    """
    groups = pairs.join(pairs.groupBy("first").agg(F.count(F.lit(1)).alias("n")), "first")
    small = groups.where(F.col("n") < TILE_ROWS)
    members = small.select("first", "id").union(small.select("first", "first").distinct()).select(
        "first", F.lit(1).alias("blocks"), "id", F.col("id").alias("group"))
    large = groups.where(F.col("n") >= TILE_ROWS).select("first", "id")
    if large.isEmpty():
        return _links_in_tiles(members, sets, percent)
    compared = written_once(_compared_with_first(large, sets, percent), "compared")
    return compared.where("linked and id != first").select("first", "id").union(
        _links_in_tiles(members.union(_unsettled(compared)), sets, percent))


def _compared_with_first(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """first, id and whether the two sets are linked."""
    columns = ["id", "size", "bits", "shingles"]

    def start():
        def compare(*values: list) -> tuple[list[bool]]:
            rows = pd.DataFrame(dict(zip([f"{side}{name}" for side in ("", "first_") for name in columns], values)))
            own, first = rows[columns].assign(group=0), rows[[f"first_{name}" for name in columns]].set_axis(
                columns, axis=1).assign(group=1)
            return ([bool(link_tile(own[i:i + 1], first[i:i + 1], percent)) for i in range(len(rows))],)
        return compare

    both = pairs.join(sets, "id").join(sets.select(*(F.col(name).alias(f"first_{name}") for name in columns)),
                                       F.col("first") == F.col("first_id"))
    return with_computed(both, ["first", "id"], [*columns, *(f"first_{name}" for name in columns)],
                         "linked boolean", start)


def _unsettled(compared: DataFrame) -> DataFrame:
    """Members of large groups in which some set is not linked with the first one."""
    groups = compared.groupBy("first").agg(
        F.count(F.lit(1)).alias("n"), F.min("linked").alias("_all"),
    ).where("not _all").select("first", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("blocks"))
    return compared.join(groups, "first").select(
        "first", "blocks", "id", F.when(F.col("linked"), F.col("first")).otherwise(F.col("id")).alias("group"))


def _links_in_tiles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the members of every group as far as they are similar."""
    members = members.withColumn("_own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).join(sets, "id")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    tiles = members.withColumn("_other", F.explode(every)).select(
        "first", F.least("_own", "_other").alias("row"), F.greatest("_own", "_other").alias("column"),
        F.col("_own").alias("own"), "id", "group", "size", "bits", "shingles")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        first = tile["own"] == tile["row"].iloc[0]
        right = tile if tile["row"].iloc[0] == tile["column"].iloc[0] else tile[~first]
        return pd.DataFrame(link_tile(tile[first], right, percent), columns=["a", "b"], dtype="int64")

    return tiles.groupBy("first", "row", "column").applyInPandas(compare, "a long, b long")
