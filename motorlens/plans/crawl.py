"""Crawl jobs over landed pages: link lists, frontiers, extraction, health."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.operators import crawl, details, extraction
from motorlens.operators.cleaning import clean_listings
from motorlens.schemas import RAW_COLUMNS
from motorlens.session import shared_dir
from motorlens.sources import tables
from motorlens.sources.raw_csv import write_raw_csv
from motorlens.sources.storage import is_committed


def _pages(spark, tables_dir):
    return tables.html_pages(spark, tables_dir)


def offer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer link on landed pages, duplicates kept, as written."""
    return extraction.offer_links(_pages(spark, tables_dir))


def distinct_offer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct offer link strings across all landed pages: the fetch list."""
    return extraction.offer_links(_pages(spark, tables_dir)).select(
        F.col("href").alias("url")).distinct()


def offer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw fifteen-field record per landed offer page."""
    return extraction.offer_records(_pages(spark, tables_dir))


def run_crawl_extract(spark: SparkSession, pages: DataFrame, output_root: str,
                      run_id: str | None = None) -> DataFrame:
    """Search pages -> distinct offer links -> one record per linked, landed url.

    Records are staged as Parquet under ``output_root`` and then written as
    the raw CSV folder ``output_root/raw_csv`` (header, replacing earlier
    output).  A call with the ``run_id`` of a stopped run resumes it: pages
    are not scanned again if the records were staged.  Without one, every
    call is a new crawl.
    """
    staged = f"{output_root}/records-{run_id or uuid.uuid4().hex}"
    if not is_committed(spark, staged):
        links = (
            extraction.offer_links(extraction.search_pages(pages))
            .select(F.col("href").alias("url")).distinct()
        )
        scanned = extraction.scanned_offer_pages(pages.where(F.col("html").isNotNull()).where(
            F.col("url").contains(extraction.OFFER_PAGE_MARKER)))
        latest = extraction.latest_per_url(scanned).join(links, "url", "left_semi")
        extraction.with_extract_date(latest).select(*RAW_COLUMNS).write.mode(
            "overwrite").parquet(staged)
    records = spark.read.parquet(staged)
    write_raw_csv(records, f"{output_root}/raw_csv")
    return records.select(*RAW_COLUMNS)


def crawl_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole extraction job over the landed pages, into a fresh folder."""
    return run_crawl_extract(spark, _pages(spark, tables_dir), shared_dir(spark, "crawl-extract"))


def page_frontier(spark: SparkSession, tables_dir: str,
                  base_url: str = crawl.SEARCH_BASE_URL,
                  n: int = crawl.SEARCH_PAGE_COUNT) -> DataFrame:
    """Search-page urls to fetch, flagged when already landed."""
    return crawl.page_frontier(spark, _pages(spark, tables_dir), base_url, n)


def recrawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked offer urls without a successful landing yet."""
    return crawl.recrawl_frontier(_pages(spark, tables_dir))


def offer_link_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linking search pages and link occurrences per offer url."""
    return crawl.offer_link_in_degree(_pages(spark, tables_dir))


def crawl_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fetches, failures, empty pages and non-200 answers per page kind."""
    return crawl.crawl_fetch_health(_pages(spark, tables_dir))


def extraction_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of offer pages missing each extracted field."""
    return crawl.extraction_field_coverage(extraction.offer_records(_pages(spark, tables_dir)))


def repeated_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls fetched more than once, with span and content change."""
    return crawl.repeated_landings(_pages(spark, tables_dir))


def search_page_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer links per search-page fetch and how many have landed."""
    return crawl.search_page_yield(_pages(spark, tables_dir))


def record_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields in which a stored record and the page landed on the same day disagree."""
    return details.record_conflicts(clean_listings(tables.raw_listings(spark, tables_dir)),
                                    clean_listings(extraction.offer_records(_pages(spark, tables_dir))))


def page_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled field on landed offer pages, extracted or not."""
    return extraction.page_field_inventory(_pages(spark, tables_dir))
