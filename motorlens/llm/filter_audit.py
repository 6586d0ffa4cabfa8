"""What each filter of a chain removes, in every order the filters can have.

The sets of filters already applied form a lattice.  An edge adds one filter
to such a set, and what it removes depends on the set alone, not on the order
in which it came about.  So every edge is counted once; all orders read their
steps from the same edges.  The number of orders that reach an edge's set,
times the number that go on from its end, weighs the edge in the filter's
Shapley value.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.session import written_once

# All orders of eight filters are 40,320; more would not be read by anybody.
MOST_FILTERS = 8

WORD_BREAK = r"[\x20\x09-\x0D]+"


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For every set of filters, as bits: orders that reach it and orders that leave it."""
    sets = range(1 << filters)
    reach, leave = [1] + [0] * (len(sets) - 1), [0] * (len(sets) - 1) + [1]
    for applied in sets[1:]:
        reach[applied] = sum(reach[applied & ~(1 << i)] for i in range(filters) if applied >> i & 1)
    for applied in sets[-2::-1]:
        leave[applied] = sum(leave[applied | 1 << i] for i in range(filters) if not applied >> i & 1)
    return reach, leave


def later_copies(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, digest and more) with ``copied``: a smaller doc_id has the digest.

    Rows without a doc_id are never copies.  The first document is joined by
    digest and doc_id, so that a text with very many copies stays spread out.
    """
    first = documents.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where(
        "doc_id is not null").withColumn("_first", F.lit(True))
    return documents.join(first, ["digest", "doc_id"], "left").withColumn(
        "copied", F.col("doc_id").isNotNull() & F.col("_first").isNull()).drop("_first")


def text_failures(documents: DataFrame) -> DataFrame:
    """doc_id, lang and one boolean for each of five common filters of web text.

    ``short``: under 200 words.  ``repetitive``: under half of the words are
    distinct.  ``shouting``: over 3 % of the characters are A-Z.
    ``symbols``: any of ``#$%&*|``.  ``copied``: the text of a document with
    a smaller doc_id.  A missing text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", WORD_BREAK), "")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    judged = documents.select("doc_id", "lang", text.alias("text")).select(
        "doc_id", "lang", F.unhex(F.md5("text")).alias("digest"), F.length("text").alias("_chars"),
        words.alias("_words"), capitals.alias("_capitals"), F.col("text").rlike(r"[#$%&*|]").alias("symbols"),
    ).select(
        "doc_id", "lang", "digest", "symbols", (F.size("_words") < 200).alias("short"),
        (100 * F.size(F.array_distinct("_words")) < 50 * F.size("_words")).alias("repetitive"),
        (100 * F.col("_capitals") > 3 * F.col("_chars")).alias("shouting"))
    return later_copies(written_once(judged, "failures")).select(
        "doc_id", "lang", "short", "repetitive", "shouting", "symbols", "copied")


def audit_filters(judged: DataFrame, part: str, filters: Mapping[str, str],
                  marks: Mapping[str, str]) -> DataFrame:
    """One row for each part, order of the filters and step, zeros included.

    ``filters`` maps a filter's letter to the boolean column of ``judged``
    that tells whether a document fails it; NULL counts as passed.  ``marks``
    maps a result column to a boolean column: how many of the removed
    documents have it.  Further columns: ``kept`` after the step, ``removed``
    in it, ``redundant``: failing its filter but removed before,
    ``unique_fails``: failing this filter only, ``shapley``: removed by this
    filter, summed over all orders.  Rows with equal values all count.  A
    table without rows has no parts and gives no rows.
    """
    spark, letters = judged.sparkSession, list(filters)
    if not 1 <= len(letters) <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be audited")
    failed = reduce(Column.bitwiseOR, (
        F.when(F.col(column), F.lit(1 << i)).otherwise(F.lit(0)) for i, column in enumerate(filters.values())))
    counted = judged.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(column).alias(name) for name, column in marks.items()))

    # Every edge of the lattice, with what it does to documents that fail a given set of filters.
    reach, leave = path_counts(len(letters))
    edges = spark.createDataFrame(
        [(failed, applied, i, reach[applied] * leave[applied | 1 << i])
         for failed in range(len(reach)) for applied in range(len(reach))
         for i in range(len(letters)) if not applied >> i & 1],
        "failed int, applied int, filter int, paths long")
    bit = F.expr("shiftleft(1, filter)")
    fails, before = F.col("failed").bitwiseAND(bit) != 0, F.col("failed").bitwiseAND(F.col("applied")) != 0

    def total(condition: Column, value: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(F.lit(0)))

    steps = counted.join(F.broadcast(edges), "failed").groupBy("part", "applied", "filter").agg(
        total(~before & ~fails).alias("kept"), total(~before & fails).alias("removed"),
        total(before & fails).alias("redundant"), total(F.col("failed") == bit).alias("unique_fails"),
        *(total(~before & fails, name).alias(name) for name in marks), F.first("paths").alias("_paths"))
    values = steps.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("_paths")).alias("shapley"))

    orders = spark.createDataFrame(
        [("".join(letters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
         for order in permutations(range(len(letters))) for step in range(len(letters))],
        "filter_order string, step int, applied int, filter int")
    return steps.join(values, [steps["part"].eqNullSafe(values["part"]), steps["filter"] == values["filter"]]).drop(
        values["part"], values["filter"]).join(F.broadcast(orders), ["applied", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks, "shapley")
