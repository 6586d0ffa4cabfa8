"""Offer links and offer records from landed pages.

HTML is the one input Spark's built-in functions cannot read (nesting
needs a tree, and pages are not well-formed XML), so the page scan runs
in Python inside ``mapInArrow``: each task receives Arrow batches of
pages and returns Arrow batches of links or records.  Everything before
and after the scan — filtering, de-duplication, choosing the latest
fetch — is ordinary Spark work.  Only the columns the scan needs are
sent to Python, and pages are never shuffled with their markup.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

import motorlens
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions import html as page_html
from motorlens.functions.columns import utc_date
from motorlens.schemas import EXTRACTED_FIELDS

# Executors need the scan code even when they cannot import this package,
# so the package's functions travel with the task.
cloudpickle.register_pickle_by_value(motorlens)

SEARCH_PAGE_MARKER = "/osobowe?page="
OFFER_PAGE_MARKER = "/osobowe/oferta/"

LINK_SCHEMA = "fetch_id bigint, page_url string, href string"

# Pages whose findings are collected before they are handed back to Spark.
PAGES_AT_ONCE = 256


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _markup(batch: pa.RecordBatch) -> Iterator[str | None]:
    """The pages' markup, of which only one page at a time is a Python string."""
    return (page.as_py() for page in batch.column("html"))


def _scan_links(batches, marker=page_html.OFFER_LINK_MARKER):
    for batch in _few_pages(batches):
        ids, urls, hrefs = [], [], []
        for fid, url, doc in zip(batch.column("fetch_id").to_pylist(),
                                 batch.column("url").to_pylist(),
                                 _markup(batch)):
            if doc is None:
                continue
            for href in page_html.offer_links(doc, marker):
                ids.append(fid)
                urls.append(url)
                hrefs.append(href)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(urls, pa.string()),
             pa.array(hrefs, pa.string())],
            names=["fetch_id", "page_url", "href"],
        )


def _scan_fields(batches):
    for batch in _few_pages(batches):
        columns = {name: [] for name in EXTRACTED_FIELDS}
        for doc in _markup(batch):
            fields = page_html.offer_fields(doc)
            for name in EXTRACTED_FIELDS:
                columns[name].append(fields[name])
        arrays = [batch.column(n) for n in ("fetch_id", "url", "fetched_at")]
        arrays += [pa.array(columns[n], pa.string()) for n in EXTRACTED_FIELDS]
        yield pa.RecordBatch.from_arrays(
            arrays, names=["fetch_id", "url", "fetched_at"] + EXTRACTED_FIELDS
        )


def _scan_labels(batches):
    for batch in _few_pages(batches):
        rows, test_ids, readable = [], [], []
        for row, doc in enumerate(_markup(batch)):
            for test_id, has_value in page_html.labelled_fields(doc).items():
                rows.append(row)
                test_ids.append(test_id)
                readable.append(has_value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(test_ids, pa.string()), pa.array(readable, pa.bool_()),
             batch.column("day").take(pa.array(rows, pa.int32()))],
            names=["test_id", "readable", "day"],
        )


def spread_for_scan(pages: DataFrame) -> DataFrame:
    """Pages as the table's own splits deal them out, which moves no markup.

    For a table that arrives in too few splits, the session setting
    ``motorlens.scan.tasks`` names a number of tasks to spread them over.
    """
    tasks = pages.sparkSession.conf.get("motorlens.scan.tasks", None)
    return pages.repartition(int(tasks)) if tasks else pages


def offer_links(pages: DataFrame) -> DataFrame:
    """One row per <a href> containing the offer marker, duplicates kept.

    Columns: fetch_id, page_url, href (decoded, untrimmed, unresolved).
    """
    return spread_for_scan(
        pages.where(F.col("html").isNotNull()).select("fetch_id", "url", "html")
    ).mapInArrow(_scan_links, LINK_SCHEMA)


def search_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").contains(SEARCH_PAGE_MARKER) & F.col("html").isNotNull())


def offer_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").contains(OFFER_PAGE_MARKER) & F.col("html").isNotNull())


def scanned_offer_pages(pages: DataFrame) -> DataFrame:
    """Each page with its thirteen fields, keeping fetch_id, url and fetched_at."""
    ts_type = dict(pages.dtypes).get("fetched_at", "timestamp")
    schema = (f"fetch_id bigint, url string, fetched_at {ts_type}, "
              + ", ".join(f"{n} string" for n in EXTRACTED_FIELDS))
    return spread_for_scan(pages.select("fetch_id", "url", "fetched_at", "html")).mapInArrow(
        _scan_fields, schema)


def with_extract_date(scanned: DataFrame) -> DataFrame:
    """Raw record columns: fetch_id, the thirteen fields, url, extract_date."""
    return scanned.select(
        "fetch_id", *EXTRACTED_FIELDS, "url",
        utc_date("fetched_at").cast("string").alias("extract_date"),
    )


def offer_records(pages: DataFrame) -> DataFrame:
    """One raw record per landed offer page (url has the marker, html not NULL)."""
    return with_extract_date(scanned_offer_pages(offer_pages(pages)))


def page_field_inventory(pages: DataFrame) -> DataFrame:
    """Every test id on landed offer pages: where it is, when, and whether records use it.

    ``pages`` counts the fetches with the test id on any element, ``readable``
    those whose first <div> of that test id has a second paragraph, the place
    that offer records read.
    """
    labels = spread_for_scan(offer_pages(pages).select("html", utc_date("fetched_at").alias("day"))).mapInArrow(
        _scan_labels, "test_id string, readable boolean, day date")
    return labels.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("readable").alias("readable"),
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen"),
    ).withColumn("extracted", F.col("test_id").isin(page_html.EXTRACTED_TEST_IDS))


def latest_per_url(scanned: DataFrame) -> DataFrame:
    """The record of each url's latest fetch (fetched_at, then fetch_id).

    A hash aggregate with map-side partial results, so a url fetched very
    often is reduced before the shuffle.
    """
    order = F.struct("fetched_at", "fetch_id")
    other = [c for c in scanned.columns if c != "url"]
    return (
        scanned.groupBy("url")
        .agg(F.max_by(F.struct(*other), order).alias("_latest"))
        .select("url", "_latest.*")
    )
