"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Raw offer record: the fifteen page-text fields in the order the scraper
# writes them to CSV.
RAW_COLUMNS = [
    "producer", "price", "price_currency", "year", "model", "version",
    "doors", "seats", "color", "isUsed", "mileage", "no_accident", "origin",
    "url", "extract_date",
]

RAW_LISTING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
)

# The thirteen fields that are read out of an offer page.
EXTRACTED_FIELDS = RAW_COLUMNS[:13]

_TYPED = {"price": T.LongType(), "year": T.IntegerType(), "mileage": T.LongType()}

CLEAN_COLUMNS = RAW_COLUMNS + ["mileage_unit"]

CLEAN_LISTING_SCHEMA = T.StructType(
    [T.StructField(c, _TYPED.get(c, T.StringType()), True) for c in CLEAN_COLUMNS]
)

LISTING_COLUMNS = CLEAN_COLUMNS + ["price_PLN"]

LISTING_SCHEMA = T.StructType(
    CLEAN_LISTING_SCHEMA.fields + [T.StructField("price_PLN", T.DoubleType(), True)]
)

# Curated listings are stored partitioned by these columns.
PARTITION_COLUMNS = ["year", "producer"]

OFFER_RECORD_SCHEMA = T.StructType(
    [T.StructField("fetch_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
)

DISPLAY_COLUMNS = [
    "producer", "model", "version", "production_year", "mileage", "price", "url",
]
