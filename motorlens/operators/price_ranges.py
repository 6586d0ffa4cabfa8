"""Answers to year and price ranges from sums kept for blocks of prices.

Prices of one producer, model and year are kept in blocks of 1, 4, 16, 64 ...
steps.  Any price range is made of few whole blocks, so a request reads
some prepared sums instead of the listing rows within its bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE = ["producer", "model", "year"]
BOUNDS = ["min_year", "max_year", "min_price", "max_price"]
# Whole prices from here on share one step; no real price comes near it.
TOP_PRICE = 2 ** 60


def _price_blocks(listings: DataFrame) -> tuple[DataFrame, int]:
    """Offers, their prices and lowest mileage of every block, and the largest level.

    Whole prices have even steps and prices between them odd ones, so bounds
    in whole PLN always fall between two steps.
    """
    priced = listings.where(F.col("year").isNotNull() & (F.col("price_PLN") >= 0))
    prices = (
        priced.groupBy(*LINE, "price_PLN", "mileage").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*LINE, "price_PLN").agg(
            F.sum("n").alias("offers"),
            F.min(F.when(F.col("mileage").isNotNull(), F.struct("mileage", "n"))).alias("nearest"))
    )
    whole = F.floor(F.least("price_PLN", F.lit(float(TOP_PRICE)))).cast("bigint")
    steps = prices.withColumn("step", 2 * whole + (F.col("price_PLN") > whole).cast("bigint"))
    top_price = priced.agg(F.max("price_PLN")).first()[0] or 0
    levels = ((2 * int(min(top_price, TOP_PRICE)) + 1).bit_length() + 1) // 2
    # A price goes into a block of every level, but only of its own line.  With
    # lines dealt out before, those many rows are summed where they are made; the
    # number of tasks is set because the few prices don't show how many they get.
    tasks = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal lowest mileages of several prices are counted together first.
    blocks = (
        steps.repartition(tasks, *LINE)
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
        .withColumn("block", F.expr("shiftright(step, 2 * level)"))
        .groupBy(*LINE, "level", "block", "nearest.mileage").agg(
            F.sum("offers").alias("offers"), F.sum("nearest.n").alias("n"),
            F.sum(F.col("price_PLN") * F.col("offers")).alias("value"), F.max("price_PLN").alias("highest"),
            F.min(F.struct("price_PLN", "offers")).alias("cheapest"))
        .groupBy(*LINE, "level", "block").agg(
            F.sum("offers").alias("offers"), F.min("cheapest").alias("cheapest"),
            F.sum("value").alias("value"), F.max("highest").alias("highest"),
            F.min(F.when(F.col("mileage").isNotNull(), F.struct("mileage", "n"))).alias("nearest"))
    )
    return blocks, levels


def _blocks_of_ranges(ranges: DataFrame, levels: int) -> DataFrame:
    """Each different range with the whole blocks its prices are made of, one a row.

    At each level these are the whole blocks whose four together are not whole,
    at most three at either end.
    """
    end = F.lit(4 ** levels)
    ends = F.array_distinct(F.expr("array(low, low + 1, low + 2, high - 3, high - 2, high - 1)"))

    def largest(block: Column) -> Column:
        four = block - block % 4
        return (block >= F.col("low")) & (block < F.col("high")) & (
            (four < F.col("low")) | (four + 4 > F.col("high")))

    return (
        ranges.select("producer", *BOUNDS).distinct()
        .withColumn("first", F.least(2 * F.least("min_price", F.lit(TOP_PRICE)), end))
        .withColumn("end", F.when(F.col("max_price") > F.greatest("min_price", F.lit(0)), F.least(
            2 * F.least("max_price", F.lit(TOP_PRICE)) + 1, end)).when(F.col("max_price").isNotNull(), end))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
        .withColumn("low", F.expr("shiftright(first + shiftleft(1L, 2 * level) - 1, 2 * level)"))
        .withColumn("high", F.expr("shiftright(end, 2 * level)"))
        .select("producer", *BOUNDS, "level", F.explode(F.filter(ends, largest)).alias("block"))
    )


def totals_in_ranges(listings: DataFrame, ranges: DataFrame) -> DataFrame:
    """What each model of a producer offers within year and price bounds.

    ``ranges`` has the columns producer and :data:`BOUNDS`.  Every different
    range gives one row for each model with an offer in it: ``offers``, and
    how many of them are at the lowest price (``cheapest``) and at the lowest
    mileage (``nearest``, 0 if none is known), their mean, lowest and highest
    price, and their first and last year.  Years are inclusive; max_price only
    counts when it is above min_price.  NULL bounds, years and prices match
    nothing.
    """
    blocks, levels = _price_blocks(listings)
    key = ["producer", *BOUNDS]
    # Blocks without offers are never looked up model by model and year by year.
    # Requests take many blocks each, which Spark doesn't count when it chooses
    # what to broadcast: the merge join keeps them off every executor's memory.
    found = _blocks_of_ranges(ranges, levels).hint("merge").join(blocks, ["producer", "level", "block"]).where(
        F.col("year").between(F.col("min_year"), F.col("max_year")))
    request = Window.partitionBy(*key, "model")
    lowest = found.withColumn("low_price", F.min("cheapest.price_PLN").over(request)).withColumn(
        "low_mileage", F.min("nearest.mileage").over(request))
    # The lowest price is taken from the blocks, not from the window: who asks for
    # no counts at the lowest price or mileage gets a plan without the window.
    return lowest.groupBy(*key, "model").agg(
        F.sum("offers").alias("offers"),
        F.sum(F.when(F.col("cheapest.price_PLN") == F.col("low_price"), F.col("cheapest.offers"))).alias("cheapest"),
        F.coalesce(F.sum(F.when(F.col("nearest.mileage") == F.col("low_mileage"), F.col("nearest.n"))),
                   F.lit(0)).alias("nearest"),
        (F.sum("value") / F.sum("offers")).alias("mean_price"),
        F.min("cheapest.price_PLN").alias("lowest_price"), F.max("highest").alias("highest_price"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )
