"""Mix sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson distribution says whose
mean is the repetition rate of its source.  The draw comes from a hash of
the document, so a retried task repeats it exactly, and no document has to
know how many others there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.operators.joins import broadcast_if_small


def tempered_weights(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """source and weight: the source's number of documents to a power.

    An exponent below 1 raises small sources and lowers large ones.
    """
    counts = documents.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("source", F.pow("n", F.lit(exponent)).alias("weight"))


def repetition_rates(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """source and rate: copies per document that give every source its weight.

    The mixture is expected to have as many rows as ``documents``.  Sources
    without a positive weight get rate 0; a NULL source is a source.
    """
    counts = documents.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    wanted = weights.select(F.col("source").alias("_source"), "weight")
    joined = counts.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "n", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias("weight"))
    total = joined.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights"))
    return joined.join(F.broadcast(total)).select(
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("rows"), F.col("weights") * F.col("n")),
                             F.lit(0.0)).alias("rate"))


def cumulative_poisson(rate: Column) -> Column:
    """[P(0 copies), P(at most 1), ...] up to where the rest no longer matters."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    first = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("below"))

    def step(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k)
        return F.struct(log.alias("log"), F.array_append(
            state["below"], F.element_at(state["below"], -1) + F.exp(log)).alias("below"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), first, step)["below"]).otherwise(
        F.array(F.lit(1.0)))


def replicate(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The documents, each repeated by its source's rate, in random order.

    Columns stay as they are, with ``copy`` (from 1) added or replaced.
    Documents whose source has no rate go.  The number of copies depends on
    doc_id, text and ``seed``; equal rows are repeated equally often.  The
    order is random across the whole result, and the same in every run with
    the same number of partitions.
    """
    steps = broadcast_if_small(rates.select(
        F.col("source").alias("_source"), cumulative_poisson(F.col("rate")).alias("_below")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0 ** 53)
    copies = F.size(F.filter("_below", lambda below: below <= F.col("_draw")))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy")
    return (
        documents.withColumn("_draw", draw)
        .join(steps, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies).where("_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .drop("_draw", "_source", "_below", "_copies")
        .withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
    )
