"""Repairing the history of raw records: missing details and missing sightings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.operators.cleaning import empty_as_missing
from motorlens.schemas import RAW_COLUMNS

# What describes the vehicle and so holds on other days too, unlike its price.
LASTING_DETAILS = [name for name in RAW_COLUMNS if name not in ("price", "price_currency", "url", "extract_date")]


def complete_details(raw: DataFrame) -> DataFrame:
    """Raw records with missing details taken from other sightings of the same url.

    A detail comes from the same day if a row of that day states it, else from
    the nearest earlier day, else from the nearest later one; of several values
    of a day the smallest is taken.  Only values that were scraped are passed
    on.  A missing ``no_accident`` beside a stated ``isUsed`` means that nothing
    was declared, and stays missing.  ``filled`` lists the completed columns.

    Empty strings count as missing.  Every row is kept, repeated ones too.
    Rows of a url are first reduced to one a day, so that a url seen in very
    many rows costs no task more than its days.
    """
    raw = empty_as_missing(raw)
    day = Window.partitionBy("url").orderBy("extract_date")
    earlier = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = raw.groupBy("url", "extract_date").agg(
        F.count(F.lit(1)).alias("_rows"), *(F.min(name).alias(name) for name in LASTING_DETAILS))
    known = days.select("*", *(
        F.coalesce(F.last(name, ignorenulls=True).over(earlier), F.first(name, ignorenulls=True).over(later))
        .alias(f"_{name}") for name in LASTING_DETAILS))
    missing = {name: F.col(name).isNull() for name in LASTING_DETAILS}
    missing["no_accident"] &= F.col("isUsed").isNull()
    fills = {name: gap & F.col(f"_{name}").isNotNull() for name, gap in missing.items()}
    # Only days that can be completed are joined: those that lack a detail known
    # from another day, and those of several rows, which may complete each other.
    known = known.where(reduce(Column.__or__, fills.values(), F.col("_rows") > 1)).select(
        F.col("url").alias("_url"), F.col("extract_date").alias("_day"), *(f"_{name}" for name in LASTING_DETAILS))
    filled = F.filter(F.array(*(F.when(fill, F.lit(name)) for name, fill in fills.items())), lambda c: c.isNotNull())
    return raw.join(known, (F.col("url") == F.col("_url")) & (F.col("extract_date") == F.col("_day")), "left").select(
        *(F.when(fills[name], F.col(f"_{name}")).otherwise(F.col(name)).alias(name) if name in fills else name
          for name in RAW_COLUMNS), filled.alias("filled"))


def lost_sightings(raw: DataFrame, scanned: DataFrame) -> DataFrame:
    """Page records of every url and day that has a titled page but no raw record.

    ``scanned`` holds page records with fetch_id, fetched_at and extract_date.
    The day's last fetch with a title gives the record.
    """
    days = raw.select("url", "extract_date").distinct()
    return (
        scanned.where(F.col("producer") != "")
        .join(days, ["url", "extract_date"], "left_anti")
        .groupBy("url", "extract_date")
        .agg(F.max_by(F.struct(*(name for name in RAW_COLUMNS if name not in ("url", "extract_date"))),
                      F.struct("fetched_at", "fetch_id")).alias("_last"))
        .select("url", "extract_date", "_last.*").select(*RAW_COLUMNS)
    )
