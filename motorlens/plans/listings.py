"""Transform jobs: raw offer records to curated, PLN-priced listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.operators.cleaning import clean_listings as _clean
from motorlens.operators.cleaning import empty_as_missing, quarantine_reasons
from motorlens.operators.currency import convert_prices as _convert
from motorlens.session import checkpoint_root, shared_dir
from motorlens.sources import tables
from motorlens.sources.curated import as_read_back, read_curated, write_partitioned
from motorlens.sources.raw_csv import read_raw_csv, write_raw_csv
from motorlens.sources.rates import rate_table_rates

DAILY_TABLE = "a"


class NoValidRates(RuntimeError):
    """No usable exchange-rate payload exists for the requested table."""


def current_rates(spark: SparkSession, tables_dir: str, table: str = DAILY_TABLE) -> DataFrame:
    return rate_table_rates(tables.rate_payloads(spark, tables_dir), table)


def titles_of_producer(producer: str):
    """A raw-title predicate that keeps every title whose brand is ``producer``.

    The brand is the title's first word, which a Parquet scan cannot
    compute; equality or a 'brand ' prefix on the raw title can be pushed
    to the scan.  It may keep a few more rows (a brand containing a space),
    never fewer; the exact brand filter still applies afterwards.
    """
    return (F.col("producer") == producer) | F.col("producer").startswith(producer + " ")


def cleaned_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(tables.raw_listings(spark, tables_dir))


def priced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with price_PLN from the current daily rate table."""
    return _convert(cleaned_listings(spark, tables_dir), current_rates(spark, tables_dir))


def curated_listings(spark: SparkSession, tables_dir: str, producer: str | None = None) -> DataFrame:
    """The rows the curated dataset holds, derived without writing it.

    Equal to what :func:`run_listing_etl` writes and reads back; reports
    use this form so that an ad-hoc question does not rewrite Parquet.
    With ``producer``, only raw titles that can carry that brand are read.
    """
    raw = tables.raw_listings(spark, tables_dir)
    if producer is not None:
        raw = raw.where(titles_of_producer(producer))
    return as_read_back(_convert(_clean(empty_as_missing(raw)), current_rates(spark, tables_dir)))


def required_rates(spark: SparkSession, payloads: DataFrame, table: str = DAILY_TABLE) -> DataFrame:
    """The current rates of one table; :class:`NoValidRates` if there are none.

    The rates are few and used several times: they are parsed once and kept
    in the checkpoint folder, which survives lost executors.
    """
    checkpoint_root(spark)
    rates = rate_table_rates(payloads, table).checkpoint()
    if rates.isEmpty():
        raise NoValidRates(f"no valid exchange-rate payload for table {table!r}")
    return rates


def run_listing_etl(spark: SparkSession, raw_csv_path: str, payloads: DataFrame,
                    output_path: str, table: str = DAILY_TABLE) -> DataFrame:
    """Read raw CSV, clean, convert to PLN and write the curated dataset.

    Fails with :class:`NoValidRates` before anything is written when the
    rate table has no valid payload.  The whole previous dataset at
    ``output_path`` is replaced.  Returns the dataset read back.
    """
    rates = required_rates(spark, payloads, table)
    raw = read_raw_csv(spark, raw_csv_path)
    write_partitioned(_convert(_clean(raw), rates), output_path)
    return read_curated(spark, output_path)


def export_raw_csv(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write raw records as CSV, replacing earlier output; return the read-back."""
    write_raw_csv(records, path)
    return read_raw_csv(spark, path)


# -- jobs over the landed tables --------------------------------------------

def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw offer records as typed columns (brand, numbers, unit, 'N/A' text)."""
    return cleaned_listings(spark, tables_dir)


def convert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned offers with their price in PLN at the current daily rates."""
    return priced_listings(spark, tables_dir)


def raw_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records written as a CSV folder and read back with the fixed schema."""
    path = shared_dir(spark, "raw-csv") + "/raw"
    return export_raw_csv(spark, tables.raw_listings(spark, tables_dir), path)


def listing_etl(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The whole transform: raw CSV to the curated, partitioned dataset.

    The raw records are handed over as CSV (as the crawl writes them),
    then cleaned, priced and written partitioned by year and producer, to
    ``output_path`` or a fresh folder.
    """
    root = shared_dir(spark, "listing-etl")
    write_raw_csv(tables.raw_listings(spark, tables_dir), f"{root}/raw")
    return run_listing_etl(spark, f"{root}/raw", tables.rate_payloads(spark, tables_dir),
                           output_path or f"{root}/curated")


def bad_listing_quarantine(spark: SparkSession, tables_dir: str,
                           output_path: str | None = None) -> DataFrame:
    """Raw records that cannot be fully typed or priced, with every reason.

    The quarantined rows are written to their own Parquet table (a fresh
    folder unless ``output_path`` is given) and returned from there.
    """
    bad = quarantine_reasons(tables.raw_listings(spark, tables_dir),
                             current_rates(spark, tables_dir))
    path = output_path or shared_dir(spark, "listing-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
