"""From landed pages to a fresh curated dataset, in place of the stored one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from motorlens.plans.crawl import run_crawl_extract
from motorlens.plans.listings import required_rates, run_listing_etl
from motorlens.session import shared_dir
from motorlens.sources import tables
from motorlens.sources.curated import read_curated
from motorlens.sources.storage import put_in_place


def run_market_refresh(spark: SparkSession, pages: DataFrame, payloads: DataFrame, output_path: str,
                       work_dir: str) -> DataFrame:
    """Extract linked offers, clean and price them, and replace the dataset at ``output_path``.

    The new dataset is written beside the old one and takes its place only
    when it is complete; readers never see half of it, and after any failure
    the old one is still there.  Without valid rates the job fails before it
    scans a page.  The replaced dataset is kept under a name of its own
    (``<output_path>.replaced-<id>``) until the caller removes it.
    """
    required_rates(spark, payloads)
    run_crawl_extract(spark, pages, work_dir)
    run = uuid.uuid4().hex[:12]
    complete = f"{output_path.rstrip('/')}.next-{run}"
    run_listing_etl(spark, f"{work_dir}/raw_csv", payloads, complete)
    put_in_place(spark, complete, output_path, f"{output_path.rstrip('/')}.replaced-{run}")
    return read_curated(spark, output_path)


def market_refresh(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The whole refresh over the landed pages, to ``output_path`` or a fresh folder."""
    root = shared_dir(spark, "market-refresh")
    return run_market_refresh(spark, tables.html_pages(spark, tables_dir), tables.rate_payloads(spark, tables_dir),
                              output_path or f"{root}/curated", root)
