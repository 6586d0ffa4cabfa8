"""Find and remove long byte strings that occur more than once in a corpus.

1. Anchors: of all short substrings inside a window as long as the shortest
   repeat, the one with the smallest hash is its anchor.  Equal windows have
   equal anchors, so a repeat can only lie around an anchor that occurs
   twice.
2. For every such anchor the text after it forms a suffix array.  One scan
   over the lengths of common prefixes with a stack yields the tree of
   common-prefix intervals: all occurrences that continue alike.
3. An interval is a repeat as far as its occurrences also agree to the left.
   Where they do not all agree, the left extensions are ordered too, which
   separates the maximal repeats with all their occurrences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.llm.batches import ROWS_AT_ONCE, with_computed
from motorlens.llm.shingle_join import mix
from motorlens.session import shared_dir

ANCHOR_BYTES = 48
# Occurrences of one anchor that one task compares.
GROUP_ROWS = 20_000
CHUNK = 1 << 20


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows of ``length`` bytes."""
    found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, max(len(text) - length + 1, 0), CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - start), start)
        # Hashes of all substrings of ANCHOR_BYTES by doubling.
        hashes, size = part.astype(np.uint64) + np.uint64(1), 1
        while size < ANCHOR_BYTES:
            step = min(size, ANCHOR_BYTES - size)
            hashes = mix(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
            size += step
        # The position in the low bits makes the leftmost of equal hashes win.
        low = np.uint64(CHUNK * 2 - 1)
        least, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
        windows = length - ANCHOR_BYTES + 1
        while span < windows:
            step = min(span, windows - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least & low).astype(np.int64)
        at = at[np.append(True, at[1:] != at[:-1])]
        found[0].append(at + start)
        found[1].append(hashes[at])
    positions, first = np.unique(np.concatenate(found[0]), return_index=True)
    return positions, np.concatenate(found[1])[first]


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of every interval of the common-prefix tree.

    ``common[i]`` is the common prefix of suffixes i - 1 and i.  Children
    come before their parents.
    """
    stack = [(0, 0)]  # (length, first suffix)
    for i in range(1, len(common) + 1):
        now, first = (common[i] if i < len(common) else -1), i - 1
        while stack and stack[-1][0] > now:
            length, first = stack.pop()
            if length > 0:
                yield length, first, i - 1
        if now >= 0 and (not stack or stack[-1][0] < now):
            stack.append((now, first))


def maximal_repeats(left: list[bytes], right: list[bytes], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """(bytes before, bytes from the anchor on, occurrences) of every maximal repeat.

    ``left`` holds what stands before each occurrence of one anchor, read
    backwards, and ``right`` what follows from the anchor on.  Only repeats
    of at least ``length`` bytes are given.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    common = [0, *(_common(right[a], right[b]) for a, b in zip(order, order[1:]))]
    for ahead, first, last in intervals(common):
        members = order[first:last + 1]
        before = _common(min(left[i] for i in members), max(left[i] for i in members))
        if before + ahead >= length:
            yield before, ahead, members
        # All agree on that much; those that agree on more form repeats of their own.
        if before < max(len(left[i]) for i in members):
            members = sorted(members, key=left.__getitem__)
            deeper = [0, *(_common(left[a], left[b]) for a, b in zip(members, members[1:]))]
            for more, start, end in intervals(deeper):
                if more > before and more + ahead >= length:
                    yield more, ahead, members[start:end + 1]


def repeated_around(left: list[bytes], right: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every occurrence, how many bytes before and from the anchor on are in a repeat."""
    before, ahead = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    for more, onward, members in maximal_repeats(left, right, length):
        before[members] = np.maximum(before[members], more)
        ahead[members] = np.maximum(ahead[members], onward)
    return before, ahead


def distinct_texts(documents: DataFrame, length: int, folder: str) -> DataFrame:
    """text_id, text and copies of every text that can hold a repeat.

    Written once and bucketed by text_id, so that later joins on it leave
    the texts where they are.
    """
    spark = documents.sparkSession
    name = f"texts_{folder.rsplit('-', 1)[-1]}"
    texts = (
        documents.where(F.octet_length("text") >= length).select("text", F.xxhash64("text").alias("text_id"))
        .groupBy("text_id").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts.write.bucketBy(buckets, "text_id").option("path", f"{folder}/texts").option(
        "compression", "zstd").saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name; the files belong to this run
    return written


def _occurrences(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """One row for every place of an anchor that occurs more than once in the corpus.

    ``left`` is what stands before it, read backwards, and ``right`` what
    follows.  In periodic text the same surroundings return again and again;
    from the third time on they are left out, since a repeat is proven.
    ``crowded`` tells whether the anchor occurs more than ``crowd`` times.
    """
    def start():
        def count(batch: list[str]):
            found = [np.unique(anchors(text.encode(), length)[1].view(np.int64), return_counts=True)
                     for text in batch]
            return [anchor for anchor, _ in found], [times for _, times in found]
        return count

    own = with_computed(texts, ["text_id"], ["text"], "anchor array<long>, times array<long>", start).select(
        "text_id", F.inline(F.arrays_zip("anchor", "times")))
    repeated = own.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1")
    wanted = own.select("text_id", "anchor").join(repeated, "anchor").groupBy("text_id").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list(F.col("n") > crowd).alias("crowded"))
    columns = ["text_id", "position", "anchor", "crowded", "before", "ahead", "left", "right"]

    def places(text_id: int, text: bytes, crowded: dict[int, bool]) -> Iterator[tuple]:
        seen = Counter()
        positions, found = anchors(text, length)
        for at, anchor in zip(positions.tolist(), found.view(np.int64).tolist()):
            if anchor in crowded:
                left = text[max(at - length + ANCHOR_BYTES, 0):at][::-1]
                right = text[at:at + length]
                seen[anchor, left, right] += 1
                sides = (left, right) if seen[anchor, left, right] < 3 else (None, None)
                yield text_id, at, anchor, crowded[anchor], len(left), len(right), *sides

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = chain.from_iterable(
                places(text_id, text.encode(), dict(zip(hashes.tolist(), crowded.tolist())))
                for text_id, text, hashes, crowded in batch.itertuples(index=False))
            while rows := list(islice(found, ROWS_AT_ONCE)):
                yield pd.DataFrame(rows, columns=columns)

    return texts.select("text_id", "text").join(wanted, "text_id").mapInPandas(
        cut, "text_id long, position long, anchor long, crowded boolean, before int, ahead int, "
             "left binary, right binary")


def _compared(occurrences: DataFrame, length: int) -> DataFrame:
    """text_id, position, before and ahead of repeats, found by interval trees."""
    columns = ["text_id", "position", "before", "ahead"]

    def finish(rows: list[tuple]) -> list[tuple]:
        before, ahead = repeated_around([row[3] for row in rows], [row[4] for row in rows], length)
        return [(*row[:2], b, a) for row, b, a in zip(rows, before.tolist(), ahead.tolist()) if a]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group: list[tuple] = []
        for batch in batches:
            out: list[tuple] = []
            for row in batch.itertuples(index=False, name=None):
                if group and row[2] != group[0][2]:
                    out += finish(group)
                    group = []
                group.append(row)
            yield pd.DataFrame(out, columns=columns)
        yield pd.DataFrame(finish(group) if group else [], columns=columns)

    return (
        occurrences.select("text_id", "position", "anchor", "left", "right")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(scan, "text_id long, position long, before int, ahead int")
    )


def _counted(occurrences: DataFrame, length: int) -> DataFrame:
    """As :func:`_compared`, for anchors with any number of occurrences.

    Equal surroundings are merged first.  Then every window of ``length``
    bytes around an anchor is counted by its hash; Spark adds the counts up
    before and after the shuffle, so no group meets in one task.
    """
    around = F.xxhash64("left", "right").alias("around")
    merged = occurrences.groupBy("anchor", around).agg(
        F.first("left").alias("left"), F.first("right").alias("right"), F.count(F.lit(1)).alias("n"))
    before = F.col("before")
    windows = merged.withColumn("before", F.explode(F.filter(
        F.sequence(F.lit(0), F.length("left")), lambda size: size + F.length("right") >= length,
    ))).select("anchor", "around", "n", "before", F.xxhash64(
        F.substr("left", F.lit(1), before), F.substr("right", F.lit(1), length - before)).alias("window"))
    key = ["anchor", "before", "window"]
    repeated = windows.groupBy(*key).agg(F.sum("n").alias("n")).where("n > 1").select(*key)
    reach = windows.join(repeated, key).groupBy("anchor", "around").agg(
        F.max("before").alias("before"), (length - F.min("before")).alias("ahead"))
    return occurrences.select("text_id", "position", "anchor", around).join(
        reach, ["anchor", "around"]).select("text_id", "position", "before", "ahead")


def find_repeats(documents: DataFrame, length: int = 200, crowd: int = GROUP_ROWS) -> DataFrame:
    """text_id, copies, spans and kept for every distinct text of at least ``length`` bytes.

    ``spans`` are the maximal runs of bytes covered by strings of ``length``
    bytes that start anywhere else in the corpus too, ``kept`` is the rest.
    Texts count as UTF-8; strings are judged on the whole input and never
    cross texts.  Of a text with several copies nothing is kept.  ``text_id``
    is ``xxhash64(text)``.  Anchors with more than ``crowd`` occurrences are
    counted across tasks instead of compared in one.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"repeats must have {ANCHOR_BYTES} bytes at least")
    spark = documents.sparkSession
    folder = shared_dir(spark, "repeats")
    texts = distinct_texts(documents, length, folder)
    _occurrences(texts, length, crowd).write.option("compression", "zstd").parquet(f"{folder}/occurrences")
    occurrences = spark.read.parquet(f"{folder}/occurrences").where(F.col("before") + F.col("ahead") >= length)
    own = occurrences.where("left is not null")
    reach = (
        _compared(own.where("not crowded"), length).union(_counted(own.where("crowded"), length))
        .union(occurrences.where("left is null").select("text_id", "position", "before", "ahead"))
    )
    spans = reach.groupBy("text_id").agg(
        F.collect_list(F.col("position") - F.col("before")).alias("starts"),
        F.collect_list(F.col("position") + F.col("ahead")).alias("stops"))

    def start():
        def cut(batch, copies, starts, stops):
            rows = [remove(text.encode(), [(0, None)] if n > 1 else list(zip(first or (), last or ())))
                    for text, n, first, last in zip(batch, copies, starts, stops)]
            return list(zip(*rows)) if rows else ([], [])
        return cut

    return with_computed(
        texts.join(spans, "text_id", "left"), ["text_id", "copies"], ["text", "copies", "starts", "stops"],
        "spans array<struct<start: long, stop: long>>, kept binary", start)


def remove(text: bytes, spans: list[tuple[int, int | None]]) -> tuple[list[tuple[int, int]], bytes]:
    """The spans in order, with those that touch made one, and the text without them."""
    merged: list[list[int]] = []
    for start, stop in sorted((start, len(text) if stop is None else stop) for start, stop in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    edges = [0, *chain.from_iterable(merged), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return [tuple(span) for span in merged], kept
