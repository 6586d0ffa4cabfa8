"""Completed details, recovered sightings and the inventory of page fields."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from motorlens.functions.html import labelled_fields
from motorlens.operators import extraction
from motorlens.operators.recovery import complete_details
from motorlens.plans import crawl, listings, listings_sql, repair
from motorlens.schemas import RAW_COLUMNS, RAW_LISTING_SCHEMA
from motorlens.sources import tables
from motorlens.sources.raw_csv import read_raw_csv
from tests.compare import assert_same_rows, rows_of

OFFER = "https://cars.example/osobowe/oferta/"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def raw_row(url, day, **values):
    return tuple({"url": url, "extract_date": day, **values}.get(name) for name in RAW_COLUMNS)


def test_details_come_from_the_nearest_sighting(spark):
    raw = spark.createDataFrame([
        raw_row("a", "2024-01-01", producer="Vendra K2", color="Szary", price="1"),
        raw_row("a", "2024-01-03", producer="", isUsed="Nowy"),
        raw_row("a", "2024-01-04", producer="Vendra K3", color="Czarny", no_accident="Tak", year="2018"),
        raw_row("a", "2024-01-04", producer="Vendra K2 x", color="Biały", price="2"),
        raw_row("a", "2024-01-04"),
        raw_row("a", "2024-01-04"),
        raw_row("b", "2024-01-04", color="Szary"),
    ], RAW_LISTING_SCHEMA)
    got = sorted((r.url, r.extract_date, r.producer or "", r.color, r.year, r.no_accident or "", r.price or "",
                  " ".join(r.filled)) for r in complete_details(raw).collect())
    every = "producer year color isUsed no_accident"
    assert got == [
        ("a", "2024-01-01", "Vendra K2", "Szary", "2018", "Tak", "1", "year isUsed no_accident"),
        # Beside a stated isUsed a missing no_accident was not declared.
        ("a", "2024-01-03", "Vendra K2", "Szary", "2018", "", "", "producer year color"),
        ("a", "2024-01-04", "Vendra K2 x", "Biały", "2018", "Tak", "", every),
        ("a", "2024-01-04", "Vendra K2 x", "Biały", "2018", "Tak", "", every),
        ("a", "2024-01-04", "Vendra K2 x", "Biały", "2018", "Tak", "2", "year isUsed no_accident"),
        ("a", "2024-01-04", "Vendra K3", "Czarny", "2018", "Tak", "", "isUsed"),
        ("b", "2024-01-04", "", "Szary", None, "", "", ""),
    ]


def test_rows_without_url_or_day_are_kept_as_they_are(spark):
    rows = [raw_row(None, "2024-01-01", producer="Vendra K2", color="Szary"), raw_row(None, "2024-01-01"),
            raw_row("a", None, producer="Vendra K2", color="Szary"), raw_row("a", None, producer="Vendra K2"),
            raw_row("a", "2024-01-02", year=""), raw_row("a", "2024-01-02", year="")]
    got = sorted((r.url or "", r.extract_date or "", r.color or "", " ".join(r.filled))
                 for r in complete_details(spark.createDataFrame(rows, RAW_LISTING_SCHEMA)).collect())
    assert got == [("", "2024-01-01", "", ""), ("", "2024-01-01", "Szary", ""),
                   ("a", "", "", ""), ("a", "", "Szary", ""),
                   ("a", "2024-01-02", "Szary", "producer color"), ("a", "2024-01-02", "Szary", "producer color")]


def test_days_that_nothing_completes_are_not_joined(spark):
    raw = spark.createDataFrame([
        raw_row("whole", "2024-01-01", color="Szary"), raw_row("whole", "2024-01-02", color="Szary"),
        raw_row("gap", "2024-01-01", color="Szary"), raw_row("gap", "2024-01-02"),
        raw_row("declared", "2024-01-01", isUsed="Nowy", no_accident="Tak"),
        raw_row("declared", "2024-01-02", isUsed="Nowy"),
        raw_row("twice", "2024-01-01", color="Szary"), raw_row("twice", "2024-01-01"),
    ], RAW_LISTING_SCHEMA)
    plan = complete_details(raw)._jdf.queryExecution().analyzed()
    while "Join" not in plan.nodeName():
        plan = plan.children().head()
    joined = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, plan.right())
    assert sorted((r.getString(0), r.getString(1)) for r in joined.collectAsList()) == [
        ("gap", "2024-01-02"), ("twice", "2024-01-01")]


def test_completed_listings_match_sql(spark, sf_tiny):
    done = repair.completed_listings(spark, sf_tiny)
    assert done.where("size(filled) > 0").count() > 0
    assert_same_rows(done, sf_tiny, listings_sql.COMPLETED_LISTINGS_SQL)


def test_nothing_is_written_without_rates(spark, sf_tiny, folder):
    raw, pages = tables.raw_listings(spark, sf_tiny), tables.html_pages(spark, sf_tiny)
    none = tables.rate_payloads(spark, sf_tiny).where("rate_table != 'a'")
    with pytest.raises(listings.NoValidRates):
        repair.run_completed_listings(spark, raw, none, f"{folder}/curated")
    with pytest.raises(listings.NoValidRates):
        repair.run_lost_listing_recovery(spark, raw, pages, none, f"{folder}/curated", f"{folder}/csv")
    assert os.listdir(folder) == []


def test_lost_sightings_come_back_once(spark, sf_tiny, folder):
    def page(fetch_id, slug, hour, title, day=1):
        html = title and f"<h1 class='offer-title'>{title}</h1><h3 class='offer-price__number'>{fetch_id} 000</h3>"
        return fetch_id, OFFER + slug, html, dt.datetime(2024, 1, day, hour), 200

    pages = spark.createDataFrame([
        page(1, "kept", 5, "Vendra K2"),
        page(2, "lost", 5, "Vendra old"), page(3, "lost", 7, "Vendra tie"), page(4, "lost", 7, "Vendra last"),
        page(5, "lost", 9, ""), page(6, "lost", 9, None),
        page(7, "lost", 1, "Vendra next day", day=2),
        page(8, "untitled", 5, ""),
    ], "fetch_id bigint, url string, html string, fetched_at timestamp, http_status int")
    raw = spark.createDataFrame([raw_row(OFFER + "kept", "2024-01-01", producer="")] * 2
                                + [raw_row(OFFER + "kept", "2024-01-02", producer="Vendra K2")] * 2, RAW_LISTING_SCHEMA)
    payloads = tables.rate_payloads(spark, sf_tiny)
    stored = repair.run_lost_listing_recovery(spark, raw, pages, payloads, f"{folder}/curated", f"{folder}/csv")
    assert sorted((r.source, r.url.rsplit("/")[-1], r.extract_date, r.price or 0) for r in stored.collect()) == [
        ("crawl", "kept", "2024-01-02", 0), ("crawl", "kept", "2024-01-02", 0),
        ("page", "lost", "2024-01-01", 4000), ("page", "lost", "2024-01-02", 7000)]
    whole = raw.union(read_raw_csv(spark, f"{folder}/csv"))
    again = repair.run_lost_listing_recovery(spark, whole, pages, payloads, f"{folder}/again", f"{folder}/none")
    assert again.where("source = 'page'").count() == 0 and again.count() == 4


def test_sightings_of_many_pages_in_one_file_come_back(spark, sf_tiny, folder):
    size = 2 * extraction.PAGES_AT_ONCE + 3
    pages = spark.range(size).select(
        F.col("id").alias("fetch_id"), F.concat(F.lit(OFFER), "id").alias("url"),
        F.concat(F.lit("<h1 class='offer-title'>Vendra "), "id", F.lit("</h1>")).alias("html"),
        F.lit("2024-01-01").cast("timestamp").alias("fetched_at"), F.lit(200).alias("http_status")).coalesce(1)
    raw = spark.createDataFrame([], RAW_LISTING_SCHEMA)
    stored = repair.run_lost_listing_recovery(
        spark, raw, pages, tables.rate_payloads(spark, sf_tiny), f"{folder}/curated", f"{folder}/csv")
    assert stored.count() == stored.select("url").distinct().count() == size


def test_crawled_rows_are_those_of_the_plain_transform(spark, sf_tiny):
    stored = repair.lost_listing_recovery(spark, sf_tiny)
    crawled = stored.where("source = 'crawl'").drop("source")
    assert sorted(map(str, rows_of(crawled))) == sorted(map(str, rows_of(listings.curated_listings(spark, sf_tiny))))


# Made-up page: the first div of 'model' has only a label, 'new' sits on a span.
PAGE = """<div data-testid="year"><p>Rok</p><p>2018</p></div><div data-testid="model"><p>Model</p></div>
<div data-testid="model"><p>Model</p><p>K2</p></div><span DATA-TESTID="new"><p>a</p><p>b</p></span>
<div data-testid="a&amp;b"><p>x<p>y</div><img data-testid><!-- <div data-testid="gone"></div> -->
<script>'<div data-testid="text">'</script>"""


def test_every_labelled_field_is_listed(spark):
    assert labelled_fields(PAGE) == {"year": True, "model": False, "new": False, "a&b": True, "": False}
    assert labelled_fields("") == {}
    pages = spark.createDataFrame([
        (1, OFFER + "a", PAGE, dt.datetime(2024, 1, 2), 200),
        (2, OFFER + "a", "<div data-testid='model'><p>Model</p><p>K2</p></div>", dt.datetime(2024, 1, 5), 200),
        (3, OFFER + "b", None, dt.datetime(2024, 1, 9), None),
        (4, "https://cars.example/osobowe?page=1", PAGE, dt.datetime(2024, 1, 9), 200),
    ], "fetch_id bigint, url string, html string, fetched_at timestamp, http_status int")
    got = {r.test_id: tuple(r)[1:] for r in extraction.page_field_inventory(pages).collect()}
    first, last = dt.date(2024, 1, 2), dt.date(2024, 1, 5)
    assert got == {"year": (1, 1, first, first, True), "model": (2, 1, first, last, True),
                   "new": (1, 0, first, first, False), "a&b": (1, 1, first, first, False),
                   "": (1, 0, first, first, False)}


def test_inventory_agrees_with_the_records(spark, sf_tiny):
    found = {r.test_id: r for r in crawl.page_field_inventory(spark, sf_tiny).collect()}
    records = crawl.offer_records(spark, sf_tiny)
    for field, test_id in (("year", "year"), ("seats", "nr_seats"), ("origin", "country_origin")):
        assert found[test_id].readable == records.where(f"{field} is not null").count()
        assert found[test_id].extracted
