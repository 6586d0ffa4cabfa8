"""Connected components of offers that share vehicle details or long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.session import checkpoint_root

VEHICLE_KEY = ["producer", "model", "year", "mileage", "color"]


def shared_keys(listings: DataFrame, min_mileage: int = 1000,
                min_text_length: int = 200) -> DataFrame:
    """(url, key) edges of the url-key graph.

    A key is either the vehicle description (producer, model, year,
    mileage, color) of rows with a year and at least ``min_mileage``, or a
    version text longer than ``min_text_length`` characters.  Keys are
    digests, so long texts never travel through shuffles.  Keys held by a
    single url cannot link anything and are dropped.
    """
    vehicle = (
        listings.where(F.col("year").isNotNull() & (F.col("mileage") >= min_mileage))
        .select("url", F.concat(F.lit("v:"), F.sha2(F.to_json(F.struct(*VEHICLE_KEY)), 256)).alias("key"))
    )
    text = (
        listings.where(F.length("version") > min_text_length)
        .select("url", F.concat(F.lit("t:"), F.sha2(F.col("version"), 256)).alias("key"))
    )
    edges = vehicle.unionByName(text).distinct()
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("key")
    return edges.join(shared, "key", "left_semi")


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """node and smallest for every node of an undirected graph.

    ``edges`` has the columns a and b; loops only make their node known.
    Alternates large-star rounds, which point a node's larger neighbours to
    the smallest one, and small-star rounds, which do so with the smaller
    ones.  Paths halve each time, so long chains need few rounds.  Every
    round is checkpointed in the session's checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    # Every edge points from its larger to its smaller end.
    stars = edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        centre = both.groupBy("a").agg(F.min("b").alias("_least")).select(
            "a", F.least("a", "_least").alias("_least"))
        large = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        large = large.distinct()
        centre = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(centre, "a").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b")).where("a != b")
        stars = small.distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(stars.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("smallest"))


def duplicate_vehicle_components(spark: SparkSession, listings: DataFrame) -> DataFrame:
    """Urls in components of at least two urls: url, component, size."""
    edges = shared_keys(listings)
    # Every url of a key is tied to the key's smallest one.
    smallest = edges.groupBy("key").agg(F.min("url").alias("a"))
    labels = smallest_reachable(edges.join(smallest, "key").select("a", F.col("url").alias("b")))
    sizes = labels.groupBy("smallest").agg(F.count(F.lit(1)).alias("size"))
    return (
        labels.join(sizes, "smallest")
        .where(F.col("size") >= 2)
        .select(F.col("node").alias("url"), F.col("smallest").alias("component"), "size")
    )
