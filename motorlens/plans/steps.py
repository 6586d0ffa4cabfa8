"""Single steps of the transform, crawl and report jobs, run over whole tables.

Each function applies one building block to every row of the landed
tables, so a step can be inspected, tested and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.functions import columns as C
from motorlens.functions.html import DETAIL_TEST_IDS, HEADLINE_CLASS_FRAGMENTS
from motorlens.operators import cleaning, extraction
from motorlens.operators.criteria import ReportFilter
from motorlens.plans.listings import cleaned_listings, curated_listings, current_rates
from motorlens.plans.reporting import DASHBOARD_FILTER
from motorlens.sources import rates, tables


def _raw(spark, tables_dir):
    return tables.raw_listings(spark, tables_dir)


def producer_from_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The brand of every raw title: its text before the first space."""
    return _raw(spark, tables_dir).select(
        "url", "extract_date", F.col("producer").alias("title"),
        C.first_word("producer").alias("producer"))


def parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw price text with its digits as a bigint."""
    return _raw(spark, tables_dir).select(
        "url", "extract_date", F.col("price").alias("price_text"),
        C.ascii_digits_to_long("price").alias("price"))


def parse_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw production-year text with its integer value."""
    return _raw(spark, tables_dir).select(
        "url", "extract_date", F.col("year").alias("year_text"), C.text_to_int("year").alias("year"))


def mileage_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw mileage text with its unit: the text after its last space."""
    return _raw(spark, tables_dir).select(
        "url", "extract_date", F.col("mileage").alias("mileage_text"),
        C.last_word("mileage").alias("mileage_unit"))


def parse_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw mileage text with its digits as a bigint; units are kept apart."""
    return _raw(spark, tables_dir).select(
        "url", "extract_date", F.col("mileage").alias("mileage_text"),
        C.ascii_digits_to_long("mileage").alias("mileage"))


def fill_missing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with every missing text field set to 'N/A'."""
    return cleaning.fill_missing_text(_raw(spark, tables_dir))


def drop_untitled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that have a title (the empty title is kept)."""
    return cleaning.drop_untitled(_raw(spark, tables_dir))


def rates_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rate entry of every usable response's first table."""
    parsed = rates.parse_payloads(tables.rate_payloads(spark, tables_dir)).where("valid")
    return parsed.select("payload_id", "rate_table", F.explode("entries").alias("_e")).select(
        "payload_id", "rate_table",
        F.try_variant_get("_e", "$.code", "string").alias("code"),
        rates.entry_mid(F.col("_e")).alias("mid"))


def rate_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned offers with the current daily mid of their currency (NULL if none)."""
    clean = cleaned_listings(spark, tables_dir)
    rate = current_rates(spark, tables_dir).select(F.col("code").alias("_code"), "mid")
    return clean.join(F.broadcast(rate), clean["price_currency"] == rate["_code"], "left").drop("_code")


def _fields(spark, tables_dir, names):
    scanned = extraction.scanned_offer_pages(extraction.offer_pages(tables.html_pages(spark, tables_dir)))
    return scanned.select("fetch_id", "url", *names)


def headline_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, price and currency text of every landed offer page."""
    return _fields(spark, tables_dir, list(HEADLINE_CLASS_FRAGMENTS))


def detail_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten specification fields of every landed offer page."""
    return _fields(spark, tables_dir, list(DETAIL_TEST_IDS))


def _filtered(spark, tables_dir, cond) -> DataFrame:
    return curated_listings(spark, tables_dir).where(cond)


def filter_producer(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER) -> DataFrame:
    """Curated offers of the chosen producer (exact match)."""
    return _filtered(spark, tables_dir, f.producer_condition())


def filter_model(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER) -> DataFrame:
    """Curated offers of the chosen producer and model."""
    return _filtered(spark, tables_dir, f.model_condition())


def filter_price(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER) -> DataFrame:
    """Curated offers within the PLN price bounds."""
    return _filtered(spark, tables_dir, f.price_condition())


def filter_year(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER) -> DataFrame:
    """Curated offers within the production-year bounds."""
    return _filtered(spark, tables_dir, f.year_condition())


def filter_all(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER) -> DataFrame:
    """Curated offers passing the full report filter."""
    return _filtered(spark, tables_dir, f.full_condition())
