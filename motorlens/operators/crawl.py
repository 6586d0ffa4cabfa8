"""Crawl bookkeeping over landed pages: frontiers, link graph, fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.functions.columns import normalize_offer_url, page_kind, utc_date
from motorlens.operators.extraction import offer_links, search_pages
from motorlens.schemas import EXTRACTED_FIELDS

SEARCH_BASE_URL = "https://cars.example/osobowe?page="
SEARCH_PAGE_COUNT = 8500


def landed_successes(pages: DataFrame) -> DataFrame:
    """Distinct urls with a successful fetch: status 200 and non-empty html."""
    return (
        pages.where((F.col("http_status") == 200) & (F.length("html") > 0))
        .select("url").distinct()
    )


def page_frontier(spark: SparkSession, pages: DataFrame,
                  base_url: str = SEARCH_BASE_URL, n: int = SEARCH_PAGE_COUNT) -> DataFrame:
    """Numbered search-page urls 1..n, flagged when already landed successfully."""
    frontier = spark.range(1, max(n, 0) + 1).select(
        F.col("id").alias("page"),
        F.concat(F.lit(base_url), F.col("id").cast("string")).alias("url"),
    )
    own = pages.where(F.col("url").startswith(base_url))
    landed = landed_successes(own).withColumn("landed", F.lit(True))
    return frontier.join(landed, "url", "left").select(
        "page", "url", F.coalesce("landed", F.lit(False)).alias("landed")
    )


def search_links(pages: DataFrame) -> DataFrame:
    """Offer links of search pages with their normalised url."""
    return offer_links(search_pages(pages)).withColumn("url", normalize_offer_url("href"))


def recrawl_frontier(pages: DataFrame) -> DataFrame:
    """Normalised offer urls linked from search pages with no successful landing."""
    counts = search_links(pages).groupBy("url").agg(F.count(F.lit(1)).alias("links"))
    return counts.join(landed_successes(pages), "url", "left_anti")


def offer_link_in_degree(pages: DataFrame) -> DataFrame:
    """Per normalised offer url: distinct linking search-page urls and link count."""
    return search_links(pages).groupBy("url").agg(
        F.count_distinct("page_url").alias("pages"),
        F.count(F.lit(1)).alias("links"),
    )


def search_page_yield(pages: DataFrame) -> DataFrame:
    """Per fetched search page: links, distinct normalised links, and landed ones."""
    landed = landed_successes(pages).withColumn("_landed", F.lit(1))
    per_page = (
        search_links(pages).groupBy("fetch_id", "url").agg(F.count(F.lit(1)).alias("_n"))
        .join(landed, "url", "left")
        .groupBy("fetch_id")
        .agg(F.sum("_n").alias("links"), F.count(F.lit(1)).alias("distinct_links"),
             F.count("_landed").alias("landed"))
    )
    return search_pages(pages).select("fetch_id", "url").join(per_page, "fetch_id", "left").select(
        "fetch_id", "url",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("links", "distinct_links", "landed")))


def fetch_health_parts(pages: DataFrame) -> DataFrame:
    """Per-fetch flags behind the health counts: fetch_date, kind, url and 0/1 flags."""
    return pages.select(
        utc_date("fetched_at").alias("fetch_date"),
        page_kind("url").alias("kind"),
        "url",
        F.col("html").isNull().cast("int").alias("failed"),
        (F.col("html") == "").cast("int").alias("empty"),
        (F.col("http_status").isNull() | (F.col("http_status") != 200)).cast("int").alias("non_200"),
    )


def crawl_fetch_health(pages: DataFrame) -> DataFrame:
    """Per UTC fetch date and page kind: fetches, failures, empty pages, non-200, urls."""
    return fetch_health_parts(pages).groupBy("fetch_date", "kind").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.coalesce(F.sum("empty"), F.lit(0)).cast("bigint").alias("empty"),
        F.sum("non_200").cast("bigint").alias("non_200"),
        F.count_distinct("url").alias("urls"),
    )


def extraction_field_coverage(records: DataFrame) -> DataFrame:
    """How often each of the thirteen fields is missing from offer records.

    One global aggregate (partial per task) gives all thirteen counts, and
    the single result row is unpivoted.
    """
    totals = records.agg(
        F.count(F.lit(1)).alias("pages"),
        *[F.count_if(F.col(n).isNull()).alias(n) for n in EXTRACTED_FIELDS],
    )
    long = totals.unpivot("pages", EXTRACTED_FIELDS, "field", "missing")
    return long.select(
        "field", "pages", F.col("missing").cast("bigint").alias("missing"),
        F.when(F.col("pages") > 0, F.col("missing") / F.col("pages")).alias("missing_share"),
    )


def repeated_landings(pages: DataFrame) -> DataFrame:
    """Urls fetched at least twice, with span and whether their content changed.

    Content is compared by SHA-256 digest, so page markup never moves
    through the shuffle.
    """
    ok = F.col("html").isNotNull() & (F.length("html") > 0)
    digest = F.when(ok, F.sha2("html", 256))
    return (
        pages.groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(ok).alias("successes"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
            (F.min(digest) != F.max(digest)).alias("_changed"),
        )
        .where(F.col("fetches") >= 2)
        .select("url", "fetches", "successes", "first_fetch", "last_fetch",
                F.coalesce("_changed", F.lit(False)).alias("changed"))
    )
