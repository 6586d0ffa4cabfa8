"""Find passages of test items in a corpus with a positional inverted index.

1. The index is split by documents: each of its rows holds the postings of
   one block of documents, so a word that a third of all documents use is as
   spread out as the documents.  It is stored once and serves any test set.
2. A test item is cut into windows of consecutive words.  Within a block the
   posting lists of a window's words are intersected, the rarest word first,
   each list shifted by the word's place in the window.
3. With a distance instead of places, the same lists tell where all words of
   a window stand close together in any order.

Test items are sent to all tasks in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from motorlens.llm.shingle_join import mix
from motorlens.session import shared_dir

# Text in one row of the index; a longer document has a row of its own.
BLOCK_BYTES = 2 << 20
# Rows that are written or read at once; the usual number would be hundreds of megabytes.
ROWS_AT_ONCE = 4
# Words of test items that every task holds at the same time.
ITEM_WORDS = 1 << 21
CANDIDATES_AT_ONCE = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
# Bytes of words after that: 0-9, a-z and all of characters beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[0x30:0x3A] = IN_WORD[0x61:0x7B] = IN_WORD[0x80:] = True


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and 64-bit hash of every word; A-Z count as a-z."""
    found = []
    start = 0
    while start < len(text):
        stop = min(start + BLOCK_BYTES, len(text))
        data = LOWER[np.frombuffer(text, np.uint8, stop - start, start)]
        inside = IN_WORD[data]
        if stop < len(text) and inside[-1] and not inside.all():  # end between words
            stop -= int(inside[::-1].argmin())
            data, inside = data[:stop - start], inside[:stop - start]
        elif stop < len(text) and inside[-1]:  # one word fills the piece: take all of it
            stop += next((i for i, byte in enumerate(memoryview(text)[stop:]) if not IN_WORD[LOWER[byte]]),
                         len(text) - stop)
            data = LOWER[np.frombuffer(text, np.uint8, stop - start, start)]
            inside = IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, sizes = edges[::2], edges[1::2] - edges[::2]
        if len(first):
            begins = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) - np.repeat(begins, sizes)
            letters = data[inside].astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1) << np.uint64(8))
            found.append((first + start, mix(np.add.reduceat(mix(letters), begins)).view(np.int64)))
        start = stop
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found))


def build_index(documents: DataFrame) -> DataFrame:
    """The stored index of all documents, one row for each block of them.

    ``docs`` lists each document's doc_id and number of words, ``terms`` the
    sorted hashes of words, ``ends`` where each one's postings end in
    ``positions``.  Positions count the words of the block; one is left out
    after each document, so that no phrase crosses two.  A missing text has
    no words.  Other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (f"docs array<struct<doc_id: {id_type}, n_words: int>>, terms array<long>, "
              "ends array<int>, positions array<int>")
    types = to_arrow_schema(T.StructType.fromDDL(schema))

    def postings(ids: list, block: list[bytes]) -> pa.RecordBatch:
        joined = b"\0".join(block)
        starts, hashes = word_hashes(joined)
        last = np.cumsum([len(text) + 1 for text in block])
        document = np.searchsorted(last, starts, side="right")
        order = hashes.argsort(kind="stable")
        terms, first = np.unique(hashes[order], return_index=True)
        docs = [{"doc_id": i, "n_words": n}
                for i, n in zip(ids, np.bincount(document, minlength=len(block)).tolist())]
        return pa.RecordBatch.from_pydict({
            "docs": [docs], "terms": [terms], "ends": [np.append(first, len(order))[1:]],
            "positions": [(np.arange(len(order)) + document)[order]]}, types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, block, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if block and size + len(text.as_buffer()) > BLOCK_BYTES:
                    yield postings(ids, block)
                    ids, block, size = [], [], 0
                ids.append(i)
                block.append(text.as_py())
                size += len(block[-1])
        if block:
            yield postings(ids, block)

    path = shared_dir(documents.sparkSession, "phrase-index")
    texts.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id()).write.options(
        **{"compression": "zstd", "parquet.block.row.count.limit": ROWS_AT_ONCE}).parquet(path)
    return documents.sparkSession.read.parquet(path)


class Windows:
    """Distinct runs of words of some test items, and the items that hold them."""

    def __init__(self, items: list[tuple[str | None, bytes]], words: int):
        self.names = [name for name, _ in items]
        by_size: dict[int, tuple[list, list]] = {}
        for number, (_, text) in enumerate(items):
            hashes = word_hashes(text)[1]
            if size := min(words, len(hashes)):
                runs = np.lib.stride_tricks.sliding_window_view(hashes, size)
                rows, owners = by_size.setdefault(size, ([], []))
                rows.append(runs)
                owners.append(np.full(len(runs), number))
        self.terms = np.unique(np.concatenate([np.zeros(0, np.int64), *(
            run.ravel() for rows, _ in by_size.values() for run in rows)]))
        # For each size: the windows as numbers of terms, and their items as (first, last, list).
        self.groups = []
        for rows, owners in by_size.values():
            distinct, which = np.unique(np.searchsorted(self.terms, np.concatenate(rows)), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1)
            bounds = np.searchsorted(pairs[0], np.arange(len(distinct) + 1))
            self.groups.append((distinct, bounds, pairs[1]))


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 0, 3: the rows 0 0 2 2 2 and the places 0 1 0 1 2."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


class Postings:
    """One row of the index, for looking up the windows' terms."""

    def __init__(self, known: np.ndarray, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray):
        at = np.searchsorted(terms, known)
        present = at < len(terms)
        present[present] = terms[at[present]] == known[present]
        starts = np.append(0, ends[:-1]).astype(np.int64)
        self.first = np.where(present, starts[at * present], 0) if len(terms) else np.zeros(len(known), np.int64)
        self.count = np.where(present, (ends - starts)[at * present], 0) if len(terms) else self.first
        self.positions = positions.astype(np.int64)
        # Term and position as one sorted key.
        self.span = int(positions.max(initial=0)) + 2
        self.rank = at
        self.keys = np.repeat(np.arange(len(terms)), np.diff(ends, prepend=0)) * self.span + positions

    def following(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The term's first position from the given one on, or one out of reach."""
        low = self.rank[term] * self.span
        at = np.searchsorted(self.keys, low + np.clip(position, 0, self.span - 1))
        found = self.keys[np.minimum(at, len(self.keys) - 1)] - low
        return np.where((at < len(self.keys)) & (found < self.span), found, 1 << 40)

    def candidates(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows whose words all occur, each with its words from rare to common and the rarest one's positions."""
        alive = np.flatnonzero((self.count[windows] > 0).all(axis=1))
        rare = self.count[windows[alive]].argsort(axis=1, kind="stable")
        lead = windows[alive, rare[:, 0]] if len(alive) else alive
        part = np.cumsum(self.count[lead]) // CANDIDATES_AT_ONCE
        for number in np.unique(part):
            rows = np.flatnonzero(part == number)
            row, place = spread(self.count[lead[rows]])
            yield alive[rows][row], rare[rows][row], self.positions[self.first[lead[rows]][row] + place]

    def phrases(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window, position) of every place where a window's words follow each other."""
        for window, rare, position in self.candidates(windows):
            start = position - rare[:, 0]
            for i in range(1, windows.shape[1]):
                place = start + rare[:, i]
                same = (place >= 0) & (self.following(windows[window, rare[:, i]], place) == place)
                window, rare, start = window[same], rare[same], start[same]
            yield window, start

    def close(self, windows: np.ndarray, within: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window, position) where ``within`` words from there on hold all of a window's words."""
        for window, rare, position in self.candidates(windows):
            for i in range(1, windows.shape[1]):  # each word must stand near the rarest one
                near = self.following(windows[window, rare[:, i]], position - within + 1) < position + within
                window, rare, position = window[near], rare[near], position[near]
            for back in range(within):
                start, some = position - back, np.flatnonzero(position >= back)
                for i in range(windows.shape[1]):
                    term = windows[window[some], i]
                    some = some[self.following(term, start[some]) < start[some] + within]
                yield window[some], start[some]


def find_items(index: DataFrame, items: DataFrame, words: int = 10, within: int | None = None) -> DataFrame:
    """block, number, item_id, start and stop of every passage shared with a test item.

    ``items`` has item_id and text.  Every run of ``words`` consecutive words
    of an item is looked for; an item with fewer words is one run, an item
    without words is never found.  Runs of one item that overlap or touch are
    one passage, from word ``start`` to before word ``stop``.  With
    ``within``, a passage holds all words of a run within so many words, in
    any order.  ``block`` and ``number`` name the document: its place in the
    index.  ``item_id`` is given as text, NULL for an item without one;
    repeated rows count once.
    """
    spark = index.sparkSession
    if within is not None and within < words:
        raise ValueError("the distance must have room for all words")
    texts = items.select(F.col("item_id").cast("string").alias("item_id"),
                         F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    # A word and the break after it take two bytes at least.
    parts = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // (2 * ITEM_WORDS) + 1
    folder = shared_dir(spark, "passages")
    texts = texts.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    for part in range(parts):
        rows = [(row["item_id"], bytes(row["text"])) for row in texts.where(F.col("part") == part).collect()]
        sent = spark.sparkContext.broadcast(Windows(rows, words))
        _search(index, sent, within).write.parquet(f"{folder}/part={part}")
        sent.unpersist()
    return spark.read.parquet(folder).select("block", "number", "item_id", "start", "stop")


def _search(index: DataFrame, sent, within: int | None) -> DataFrame:
    def passages(docs: np.ndarray, lists: Postings, windows: Windows) -> Iterator[tuple]:
        ends = np.cumsum(docs + 1)  # the position left out after each document
        for runs, bounds, items in windows.groups:
            size = within or runs.shape[1]
            found = lists.close(runs, within) if within else lists.phrases(runs)
            window, start = (np.concatenate(column) for column in zip(
                (np.zeros(0, np.int64),) * 2, *found))
            document = np.searchsorted(ends, start, side="right")
            stop = np.minimum(start + size, ends[np.minimum(document, len(ends) - 1)] - 1)
            if within:  # what a document's end cuts off must hold all words too
                whole = np.ones(len(start), bool)
                for i in range(runs.shape[1]):
                    whole &= lists.following(runs[window, i], start) < stop
                window, start, stop, document = window[whole], start[whole], stop[whole], document[whole]
            row, place = spread(bounds[window + 1] - bounds[window])
            item = items[bounds[window[row]] + place]
            order = np.lexsort((start[row], item))
            yield item[order], document[row][order], start[row][order], stop[row][order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Windows = sent.value
        for batch in batches:
            for i in range(batch.num_rows):
                docs = batch["docs"][i].values.field("n_words").to_numpy()
                lists = Postings(windows.terms, *(
                    batch[name][i].values.to_numpy() for name in ("terms", "ends", "positions")))
                item, document, start, stop = (np.concatenate(column) for column in zip(*(
                    passages(docs, lists, windows) if len(lists.keys) else ()), (np.zeros(0, np.int64),) * 4))
                # A run begins a passage unless it touches one of the same item and document.
                new = np.ones(len(item), bool)
                new[1:] = (item[1:] != item[:-1]) | (document[1:] != document[:-1]) | (start[1:] > stop[:-1])
                first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(new)) - 1
                begin = (np.cumsum(docs + 1) - docs - 1)[document[first]]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([batch["block"][i].as_py()] * len(first), pa.int64()),
                    "number": document[first].astype(np.int32),
                    "item_id": pa.array([windows.names[number] for number in item[first]], pa.string()),
                    "start": (start[first] - begin).astype(np.int32),
                    "stop": (stop[last[:len(first)]] - begin).astype(np.int32)})

    return index.mapInArrow(run, "block long, number int, item_id string, start int, stop int")


def contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """doc_id, n_words, hit words, and the items found, for every document of the index.

    ``n_hit`` counts the words in any passage, ``items`` lists the distinct
    item_ids in text order.  Documents without a passage have zero and an
    empty list.
    """
    documents = index.select("block", F.posexplode("docs").alias("number", "_doc")).select(
        "block", "number", "_doc.doc_id", "_doc.n_words")
    covered = F.flatten(F.collect_list(F.sequence("start", F.col("stop") - 1)))
    found = passages.groupBy("block", "number").agg(
        F.size(F.array_distinct(covered)).alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    return documents.join(found, ["block", "number"], "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))

