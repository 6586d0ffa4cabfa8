"""Landed tables, one Parquet dataset per name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HTML_PAGES = "html_pages"
RAW_LISTINGS = "raw_listings"
RATE_PAYLOADS = "rate_payloads"
SAVED_SEARCHES = "saved_searches"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def html_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed fetches: fetch_id, url, html, fetched_at, http_status."""
    return read_table(spark, tables_dir, HTML_PAGES)


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped offer records: fifteen page-text strings."""
    return read_table(spark, tables_dir, RAW_LISTINGS)


def rate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed exchange-rate responses: payload_id, rate_table, status, body, fetched_at."""
    return read_table(spark, tables_dir, RATE_PAYLOADS)


def saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report requests as typed into the report form."""
    return read_table(spark, tables_dir, SAVED_SEARCHES)
