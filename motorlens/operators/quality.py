"""Data-quality profiles and catalogs of offer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.columns import date_text_to_date, has_ascii_digit, is_integer_text, trim_ascii_space
from motorlens.schemas import RAW_COLUMNS


# Longer texts are compared by their MD5 digests when distinct values are counted.
DIGEST_CHARS = 32


def raw_listing_quality(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, blank, padded, distinct and unparsable values.

    One pass counts everything but the distinct values, for which only short
    texts and digests of long ones are shuffled.
    """
    def profile(name: str) -> F.Column:
        v = F.col(name)
        no_number = ~has_ascii_digit(v)
        unparsable = {"price": no_number, "mileage": no_number, "year": v.isNotNull() & ~is_integer_text(v)}
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(v.isNull()).alias("nulls"),
            F.count_if(trim_ascii_space(v) == "").alias("blank"),
            F.count_if(trim_ascii_space(v) != v).alias("padded"),
            (F.count_if(unparsable[name]) if name in unparsable else F.lit(None).cast("bigint")).alias("unparsable"),
        )

    counts = raw.agg(F.array(*map(profile, RAW_COLUMNS)).alias("profile")).select(F.inline("profile"))
    short = [F.when(F.length(c) > DIGEST_CHARS, F.md5(c)).otherwise(F.col(c)).alias(c) for c in RAW_COLUMNS]
    different = (
        raw.select(*short).unpivot([], RAW_COLUMNS, "column_name", "value").where("value is not null").distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return counts.where("rows > 0").join(different, "column_name", "left").select(
        "column_name", "rows", "nulls", "blank", "padded",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "unparsable")


ATTRIBUTES = ["price_currency", "doors", "seats", "color", "isUsed", "no_accident",
              "origin", "mileage_unit"]


def attribute_value_counts(clean: DataFrame) -> DataFrame:
    """Rows and distinct urls per value of each descriptive attribute."""
    long = clean.select("url", *ATTRIBUTES).unpivot(["url"], ATTRIBUTES, "attribute", "value")
    return long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("urls"))


def producer_model_catalog(clean: DataFrame) -> DataFrame:
    """Producer, model and version combinations with volume and time span."""
    day = date_text_to_date("extract_date")
    return clean.groupBy("producer", "model", "version").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("urls"),
        F.min(day).alias("first_seen"), F.max(day).alias("last_seen"),
    )


def partition_layout_stats(curated: DataFrame) -> DataFrame:
    """Rows per (year, producer) partition and their share of all rows."""
    counts = curated.groupBy("year", "producer").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "year", "producer", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def currency_mix(priced: DataFrame) -> DataFrame:
    """Rows, distinct urls and converted rows per quoted currency."""
    return priced.groupBy("price_currency").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("urls"),
        F.count("price_PLN").alias("converted"),
    )


def title_model_mismatch(raw: DataFrame) -> DataFrame:
    """Raw records whose model is not one of the title's space-separated words."""
    return (
        raw.where(F.col("producer").isNotNull() & F.col("model").isNotNull())
        .where(~F.array_contains(F.split(F.col("producer"), " "), F.col("model")))
        .select("url", "extract_date", F.col("producer").alias("title"), "model")
    )
