"""Cleaning raw offer records into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.columns import (
    ascii_digits_to_long,
    first_word,
    has_ascii_digit,
    is_integer_text,
    last_word,
    text_to_int,
)
from motorlens.schemas import CLEAN_COLUMNS, RAW_COLUMNS

MISSING_TEXT = "N/A"


def drop_untitled(df: DataFrame) -> DataFrame:
    """Drop rows without a producer; the empty string is kept."""
    return df.where(F.col("producer").isNotNull())


def fill_missing_text(df: DataFrame, value: str = MISSING_TEXT) -> DataFrame:
    """NULL becomes ``value`` in string columns; numeric NULLs stay."""
    return df.na.fill(value)


def empty_as_missing(raw: DataFrame) -> DataFrame:
    """Raw records as they come back from CSV, which has no empty strings."""
    return raw.select(*(F.nullif(F.col(name), F.lit("")).alias(name) for name in RAW_COLUMNS))


def clean_listings(raw: DataFrame, *extra: str) -> DataFrame:
    """Typed offer rows from raw page text, one per titled raw row.

    * producer: the title's text before its first space (the brand);
    * price, mileage: every ASCII digit of the text as a bigint;
    * year: the text as an int after trimming surrounding white space;
    * mileage_unit: text after the last space of the raw mileage;
    * every remaining NULL text becomes 'N/A'.

    Units are not converted and decimal marks are not interpreted:
    '45 900,50' becomes 4590050.  ``extra`` columns are carried along.
    """
    typed = raw.select(*RAW_COLUMNS, *extra).withColumns({
        "producer": first_word("producer"),
        "price": ascii_digits_to_long("price"),
        "year": text_to_int("year"),
        "mileage_unit": last_word("mileage"),
        "mileage": ascii_digits_to_long("mileage"),
    })
    return fill_missing_text(drop_untitled(typed)).select(*CLEAN_COLUMNS, *extra)


# Reasons a raw record cannot be fully typed or priced, in report order.
QUARANTINE_REASONS = [
    "no_title", "price_no_digits", "year_not_integer", "mileage_no_digits",
    "missing_currency", "unknown_currency",
]


def quarantine_reasons(raw: DataFrame, rates: DataFrame,
                       home_currency: str = "PLN") -> DataFrame:
    """Raw rows with every reason they fail, as an ordered ``reasons`` array.

    ``rates`` holds the usable currency codes (column ``code``); it is a
    small dimension and is joined by broadcast.
    """
    codes = rates.select(F.col("code").alias("_code")).where("_code IS NOT NULL").distinct()
    joined = raw.join(F.broadcast(codes), raw["price_currency"] == codes["_code"], "left")
    checks = [
        ("no_title", F.col("producer").isNull()),
        ("price_no_digits", F.col("price").isNull() | ~has_ascii_digit("price")),
        ("year_not_integer", F.col("year").isNull() | ~is_integer_text("year")),
        ("mileage_no_digits", F.col("mileage").isNull() | ~has_ascii_digit("mileage")),
        ("missing_currency", F.col("price_currency").isNull()),
        ("unknown_currency", F.col("price_currency").isNotNull()
         & (F.col("price_currency") != F.lit(home_currency))
         & F.col("_code").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return (
        joined.select(*RAW_COLUMNS, reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )
