"""Vehicle details over time, and against the pages they were read from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.operators.cleaning import MISSING_TEXT
from motorlens.schemas import CLEAN_COLUMNS

NUMBERS = {"price", "year", "mileage"}
VEHICLE_DETAILS = [name for name in CLEAN_COLUMNS if name not in ("price", "price_currency", "url", "extract_date")]
RECORD_FIELDS = [name for name in CLEAN_COLUMNS if name not in ("url", "extract_date")]


def stated(name: str) -> Column:
    """The column's value, NULL where a text says nothing."""
    return F.col(name) if name in NUMBERS else F.when(~F.col(name).isin("", MISSING_TEXT), F.col(name))


def detail_changes(clean: DataFrame) -> DataFrame:
    """url, field, extract_date, previous_date, old_value and new_value of every change.

    A day's value is its smallest stated one, texts in lower case.  It is
    compared with the value of the url's last day that states one, so a field
    that vanishes for some days and comes back unchanged is no change.
    Repeated rows and their order don't matter.
    """
    days = clean.groupBy("url", "extract_date").agg(*(
        F.min(stated(name) if name in NUMBERS else F.lower(stated(name))).cast("string").alias(name)
        for name in VEHICLE_DETAILS))
    before = Window.partitionBy("url").orderBy("extract_date").rowsBetween(Window.unboundedPreceding, -1)

    def last(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(before)

    compared = days.select("url", "extract_date", F.array(*(
        F.struct(F.lit(name).alias("field"),
                 last(F.when(F.col(name).isNotNull(), F.col("extract_date"))).alias("previous_date"),
                 last(F.col(name)).alias("old_value"), F.col(name).alias("new_value"))
        for name in VEHICLE_DETAILS)).alias("_fields"))
    changed = F.filter("_fields", lambda field: field["old_value"] != field["new_value"])
    return compared.select("url", "extract_date", F.inline(changed)).select(
        "url", "field", "extract_date", "previous_date", "old_value", "new_value")


def record_conflicts(records: DataFrame, page_records: DataFrame) -> DataFrame:
    """url, extract_date, field, record_value and page_value where two sources disagree.

    Both sides are cleaned rows.  Rows of one url and day belong together; a
    field disagrees when both sides state values and share none.  The
    smallest value of each side is given.  Repeated rows change nothing.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("url", "extract_date").agg(*(
            F.collect_set(stated(name)).alias(f"{side}_{name}") for name in RECORD_FIELDS))

    both = values(records, "record").join(values(page_records, "page"), ["url", "extract_date"])
    fields = F.array(*(F.when(
        (F.size(f"record_{name}") > 0) & (F.size(f"page_{name}") > 0)
        & ~F.arrays_overlap(f"record_{name}", f"page_{name}"),
        F.struct(F.lit(name).alias("field"), F.array_min(f"record_{name}").cast("string").alias("record_value"),
                 F.array_min(f"page_{name}").cast("string").alias("page_value"))) for name in RECORD_FIELDS))
    return both.select("url", "extract_date", F.inline(F.filter(fields, lambda field: field.isNotNull())))
