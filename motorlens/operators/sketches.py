"""Approximate aggregates and sampling for dashboards over the whole history."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.columns import date_text_to_date
from motorlens.operators.market import counts_below


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile PLN price per producer.

    Spark's Greenwald-Khanna summary merges per task; relative rank error
    is at most 1 / accuracy (0.01% by default, well inside 1%).
    """
    q = F.percentile_approx("price_PLN", [0.5, 0.9], accuracy)
    return (
        listings.where(F.col("price_PLN").isNotNull())
        .groupBy("producer")
        .agg(F.count(F.lit(1)).alias("offers"), q.alias("_q"))
        .select("producer", "offers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_offers(listings: DataFrame, bits: int = 14) -> DataFrame:
    """Approximate number of distinct urls per producer and month, for dashboards.

    Tasks send one sketch of at most 2 ** ``bits`` bytes a group instead of
    urls.  With 14 bits the standard error is below 1 %; groups of up to about
    1,500 urls are kept as lists of hashes and counted all but exactly.
    """
    month = F.trunc(date_text_to_date("extract_date"), "month")
    return listings.groupBy("producer", month.alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", bits)).alias("offers_estimate"))


def approx_top_models(listings: DataFrame, k: int = 20) -> DataFrame:
    """The k most-listed (producer, model) pairs with their row counts.

    Counting pairs is a map-side combined aggregation whose output is one
    row per pair, so exact counts cost no more than a sketch here; the
    estimate is therefore exact.  Only the ranked pairs reach the limit.
    """
    counts = listings.groupBy("producer", "model").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.orderBy(F.col("rows_estimate").desc(), "producer", "model").limit(k)


def stratified_offer_sample(listings: DataFrame, fraction: float = 0.01,
                            seed: int | None = None) -> DataFrame:
    """A uniform random sample of each producer's distinct urls.

    Every url gets a random key from a seeded hash of the url; each
    producer keeps its max(1, round(fraction x m)) urls with the smallest
    keys, m being its number of urls.  Every url of a stratum is equally
    likely to be chosen, whatever its price, and the sample size is fixed
    rather than random.  Keys depend only on the url and the seed, so
    recomputed tasks choose the same urls; ranks come from
    range-partitioned running counts, so a large producer spans tasks.
    """
    seed = random.randrange(1 << 30) if seed is None else seed
    key = F.xxhash64(F.col("url"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    population = listings.select("producer", "url").distinct().select(
        "producer", F.struct(key.alias("k"), F.col("url").alias("u")).alias("_order"),
        F.lit(1).alias("_w"))
    ranked = counts_below(population, ["producer"], "_order", "_w")
    take = F.greatest(F.lit(1), F.round(F.col("total") * fraction)).cast("long")
    return ranked.where(F.col("below") < take).select("producer", F.col("_order.u").alias("url"))
