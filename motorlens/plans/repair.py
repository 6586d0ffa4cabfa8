"""Transform jobs that first repair gaps in the scraped history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.functions.columns import utc_date
from motorlens.operators import extraction
from motorlens.operators.cleaning import clean_listings, empty_as_missing
from motorlens.operators.currency import convert_prices
from motorlens.operators.recovery import complete_details, lost_sightings
from motorlens.plans.listings import export_raw_csv, required_rates
from motorlens.session import shared_dir
from motorlens.sources import tables
from motorlens.sources.curated import read_curated, write_partitioned


def _store(spark: SparkSession, raw: DataFrame, rates: DataFrame, path: str, extra: str) -> DataFrame:
    """Clean, price and store raw records with one more column; return the dataset."""
    column = raw.schema[extra]
    write_partitioned(convert_prices(clean_listings(raw, extra), rates), path)
    return read_curated(spark, path, column)


def run_completed_listings(spark: SparkSession, raw: DataFrame, payloads: DataFrame, output_path: str) -> DataFrame:
    """Complete missing details from an offer's other sightings, then clean, price and store.

    Replaces the dataset at ``output_path``; without valid rates the job fails
    before it writes.  ``filled`` names the completed columns of each row.
    """
    rates = required_rates(spark, payloads)
    return _store(spark, complete_details(raw), rates, output_path, "filled")


def run_lost_listing_recovery(spark: SparkSession, raw: DataFrame, pages: DataFrame, payloads: DataFrame,
                              output_path: str, recovered_csv: str) -> DataFrame:
    """Store all raw records and those that only landed pages still hold.

    The recovered records are written to ``recovered_csv`` as the scraper would
    have, so they can be added to the raw records; another run then recovers
    nothing.  Both outputs replace what was there; without valid rates the job
    fails before it writes.  ``source`` tells 'crawl' rows from 'page' rows.
    """
    rates = required_rates(spark, payloads)
    scanned = extraction.scanned_offer_pages(extraction.offer_pages(pages)).withColumn(
        "extract_date", utc_date("fetched_at").cast("string"))
    recovered = export_raw_csv(spark, lost_sightings(raw, scanned), recovered_csv)
    every = empty_as_missing(raw).withColumn("source", F.lit("crawl")).unionByName(
        recovered.withColumn("source", F.lit("page")))
    return _store(spark, every, rates, output_path, "source")


# -- jobs over the landed tables --------------------------------------------

def completed_listings(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The whole transform with details completed, to ``output_path`` or a fresh folder."""
    return run_completed_listings(
        spark, tables.raw_listings(spark, tables_dir), tables.rate_payloads(spark, tables_dir),
        output_path or shared_dir(spark, "completed-listings") + "/curated")


def lost_listing_recovery(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The history rebuilt from records and pages, to ``output_path`` or a fresh folder."""
    root = shared_dir(spark, "lost-listings")
    return run_lost_listing_recovery(
        spark, tables.raw_listings(spark, tables_dir), tables.html_pages(spark, tables_dir),
        tables.rate_payloads(spark, tables_dir), output_path or f"{root}/curated", f"{root}/recovered")
