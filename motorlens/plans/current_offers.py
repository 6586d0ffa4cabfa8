"""Current offers: one row per url, from sightings stored crawl day by crawl day.

The stored table holds the different sightings of every url, partitioned
by day.  A merge appends those it doesn't have yet, so old days are never
rewritten, rows that arrive late for an old day count, and rows applied
twice, or again after a stop, change nothing.  The current offers are one
aggregation over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.functions.columns import date_text_to_date
from motorlens.plans.listings import priced_listings
from motorlens.session import shared_dir
from motorlens.sources.storage import list_dirs

# Offer attributes kept from the newest sighting of a url.
CURRENT_COLUMNS = ["producer", "model", "year", "price", "price_currency", "mileage", "price_PLN"]


def current_offers(sightings: DataFrame) -> DataFrame:
    """First and last day, days seen and newest attributes of every url.

    Of several rows of a url's last day, the greatest is taken, so the choice
    doesn't depend on the order of the rows.
    """
    return sightings.groupBy("url").agg(
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen"),
        F.count_distinct("day").alias("days_seen"), F.max(F.struct("day", *CURRENT_COLUMNS)).alias("newest"),
    ).select("url", "first_seen", "last_seen", "days_seen", *[f"newest.{c}" for c in CURRENT_COLUMNS])


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current offers, or None before the first merge."""
    return current_offers(spark.read.parquet(root)) if list_dirs(spark, root) else None


def apply_crawl_days(spark: SparkSession, rows: DataFrame, root: str,
                     days: list[str] | None = None) -> DataFrame | None:
    """Merge priced listing rows into the table at ``root`` and return the current offers.

    ``days`` restricts the merge to those extract_dates (default: all rows).
    Rows without a readable day are left out.
    """
    if days is not None:
        rows = rows.where(F.col("extract_date").isin(days))
    columns = ["url", *CURRENT_COLUMNS, "day"]
    new = rows.withColumn("day", date_text_to_date("extract_date")).where("day is not null").select(*columns)
    if list_dirs(spark, root):
        # Only stored files of these days are read.
        merged_days = [r.day for r in new.select("day").distinct().collect()]
        new = new.subtract(spark.read.parquet(root).where(F.col("day").isin(merged_days)).select(*columns))
    new.distinct().hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(root)
    return read_current(spark, root)


def listings_incremental_upsert(spark: SparkSession, tables_dir: str,
                                root: str | None = None) -> DataFrame:
    """Current offers keyed by url, merged from every landed crawl day."""
    root = root or shared_dir(spark, "current-offers")
    return apply_crawl_days(spark, priced_listings(spark, tables_dir), root)
