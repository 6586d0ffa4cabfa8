"""HTML scanning, crawl extraction and the raw CSV hand-over."""

import datetime as dt
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motorlens.functions.html import offer_fields, offer_links
from motorlens.operators import crawl, extraction
from motorlens.plans.crawl import run_crawl_extract
from motorlens.schemas import RAW_COLUMNS, RAW_LISTING_SCHEMA
from motorlens.sources.raw_csv import read_raw_csv, write_raw_csv

# Made-up search page with duplicate, relative, commented and scripted links.
SEARCH = """<a href="https://cars.example/osobowe/oferta/1?a=1&amp;b=2">photo</a>
<A class=t HREF='https://cars.example/osobowe/oferta/1?a=1&amp;b=2'>title</A>
<a href="/osobowe/oferta/2">relative</a> <a href="/pomoc">help</a> <a name="top"></a>
<!-- <a href="/osobowe/oferta/3">comment</a> -->
<script>var s = '<a href="/osobowe/oferta/4">';</script>"""

# Made-up offer page: nested spec, label-only spec, spec outside a div.
OFFER = """<h1 class="big offer-title-x1">Opel <b>Astra</b> Kombi</h1><h2 class="offer-title">later match</h2>
<h3 class="offer-price__number">45 900 </h3>
<div data-testid="year"><p>Rok</p><div><p>2018</p></div></div>
<div data-testid="model"><p>Model</p></div><p>outside the div</p>
<div data-testid="version"><p>Wersja</p><p>S &amp; line</p><p>third</p></div>
<span data-testid="color"><p>Kolor</p><p>Czarny</p></span>"""


def test_links_as_a_browser_sees_them():
    assert offer_links(SEARCH) == [
        "https://cars.example/osobowe/oferta/1?a=1&b=2",
        "https://cars.example/osobowe/oferta/1?a=1&b=2",
        "/osobowe/oferta/2",
    ]


def test_offer_fields_follow_the_tree():
    f = offer_fields(OFFER)
    assert f["producer"] == "Opel Astra Kombi"
    assert f["price"] == "45 900 "
    assert f["year"] == "2018" and f["version"] == "S & line"
    assert f["model"] is None and f["color"] is None
    assert sum(v is not None for v in f.values()) == 4
    assert all(v is None for v in offer_fields("").values())


def test_dirty_offer_markup():
    page = ("<DIV data-testid='mileage'><P>Przebieg<P>12&nbsp;000 km</DIV>"
            "<!-- <div data-testid='color'><p>Kolor</p><p>Szary</p></div> -->"
            "<script>document.write('</p><p>x</p>')</script>"
            "<div data-testid='color'><p>Kolor</p><p>Biały</p></div>"
            "<div data-testid='door_count'><p>Drzwi</p><p>5</p></div>"
            "<div data-testid='nr_seats'><p>Miejsca</p></p><p>4</p></div>"
            "<p class='offer-price__currency'>PLN</p>")
    f = offer_fields(page)
    assert f["mileage"] == "12\xa0000 km"      # unclosed <p> closes at the next <p>
    assert f["color"] == "Biały"               # the commented copy is not an element
    assert f["doors"] == "5"                   # door_count when dour_count is absent
    assert f["seats"] == ""                    # a stray </p> makes an empty paragraph
    assert f["price_currency"] == "PLN"


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "fetch_id bigint, url string, html string, fetched_at timestamp, http_status int")


def _offer_html(title, year):
    return (f"<h1 class='offer-title'>{title}</h1>"
            f"<div data-testid='year'><p>Rok</p><p>{year}</p></div>")


def test_crawl_extract_keeps_latest_linked_landing(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    base = "https://cars.example/osobowe/oferta/"
    search = (f"<a href='{base}a-ID1.html'>x</a><a href='{base}b-ID2.html?x=1'>y</a>"
              f"<a href='/osobowe/oferta/c-ID3.html'>z</a><a href='{base}d-ID4.html'>w</a>")
    pages = _pages(spark, [
        (1, "https://cars.example/osobowe?page=1", search, t, 200),
        (2, base + "a-ID1.html", _offer_html("Old", "2010"), t + dt.timedelta(hours=1), 200),
        (3, base + "a-ID1.html", _offer_html("New", "2011"), t + dt.timedelta(hours=2), 200),
        (4, base + "a-ID1.html", None, t + dt.timedelta(hours=3), 500),     # failed refetch
        (5, base + "b-ID2.html", _offer_html("Query", "2012"), t, 200),    # linked only with ?x=1
        (6, base + "c-ID3.html", _offer_html("Rel", "2013"), t, 200),      # linked only relatively
        (7, base + "e-ID5.html", _offer_html("Unlinked", "2014"), t, 200),
        (8, base + "d-ID4.html", "", t + dt.timedelta(days=1), 200),       # empty page
    ])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.url: r for r in run_crawl_extract(spark, pages, root, "first").collect()}
    assert set(got) == {base + "a-ID1.html", base + "d-ID4.html"}
    assert got[base + "a-ID1.html"].producer == "New"
    assert got[base + "a-ID1.html"].extract_date == "2024-01-01"
    assert got[base + "d-ID4.html"].producer is None and got[base + "d-ID4.html"].extract_date == "2024-01-02"
    csv = read_raw_csv(spark, f"{root}/raw_csv")
    assert csv.count() == 2
    # The same run resumes from its committed stage.
    assert run_crawl_extract(spark, pages.limit(0), root, "first").count() == 2
    # Another crawl into the same folder gives its own records.
    later = run_crawl_extract(spark, pages.where("fetch_id < 3"), root)
    assert [r.producer for r in later.collect()] == ["Old"]


def test_links_and_coverage_on_built_pages(spark):
    t = dt.datetime(2024, 1, 1)
    link = "https://cars.example/osobowe/oferta/a-ID1.html"
    pages = _pages(spark, [
        (1, "https://cars.example/osobowe?page=1", f"<a href='{link}'>x</a><a href='{link}'>y</a>"
            f"<textarea><a href='{link}2'>z</a></textarea>", t, 200),
        (2, link, _offer_html("Title", "2010"), t, 200),
        (3, link + "b", "<p>nothing</p>", t, 200),
    ])
    assert [r.href for r in extraction.offer_links(pages).select("href").distinct().collect()] == [link]
    coverage = {r.field: (r.pages, r.missing) for r in crawl.extraction_field_coverage(
        extraction.offer_records(pages)).collect()}
    assert coverage["producer"] == (2, 1) and coverage["year"] == (2, 1) and coverage["color"] == (2, 2)


def test_frontier_and_yield(spark):
    t = dt.datetime(2024, 1, 1)
    base = "https://cars.example/osobowe/oferta/"
    search = f"<a href='/osobowe/oferta/a-ID1.html#top'>x</a><a href='{base}a-ID1.html'>y</a><a href='{base}b-ID2.html'>z</a>"
    pages = _pages(spark, [
        (1, "https://cars.example/osobowe?page=1", search, t, 200),
        (2, "https://cars.example/osobowe?page=1", search, t, 200),
        (3, base + "a-ID1.html", "<p>x</p>", t, 200),
        (4, base + "b-ID2.html", "", t, 200),
    ])
    frontier = {r.url: r.links for r in crawl.recrawl_frontier(pages).collect()}
    assert frontier == {base + "b-ID2.html": 2}
    degree = {r.url: (r.pages, r.links) for r in crawl.offer_link_in_degree(pages).collect()}
    assert degree == {base + "a-ID1.html": (1, 4), base + "b-ID2.html": (1, 2)}
    yields = {r.fetch_id: (r.links, r.distinct_links, r.landed) for r in crawl.search_page_yield(pages).collect()}
    assert yields == {1: (3, 2, 1), 2: (3, 2, 1)}
    landed = {r.page: r.landed for r in crawl.page_frontier(spark, pages, n=2).collect()}
    assert landed == {1: True, 2: False}
    assert crawl.page_frontier(spark, pages, n=0).count() == 0


def test_raw_csv_round_trip_keeps_text(spark):
    # Made-up values with quotes, commas, line breaks, padding and non-ASCII letters.
    tricky = ['19" rims, tow bar', "line one\nline two", " padded ", "Żółty", "45\xa0900", "", None]
    rows = []
    for i, v in enumerate(tricky):
        values = {c: v for c in RAW_COLUMNS}
        values["url"] = f"https://cars.example/osobowe/oferta/x-ID{i}.html"
        values["extract_date"] = "2024-10-01"
        rows.append(tuple(values[c] for c in RAW_COLUMNS))
    df = spark.createDataFrame(rows, RAW_LISTING_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    write_raw_csv(df, path)
    write_raw_csv(df.limit(3), path)       # replaces earlier output
    write_raw_csv(df, path)
    back = read_raw_csv(spark, path)
    want = [tuple(None if x == "" else x for x in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)


def test_offer_records_on_landed_pages(spark, sf_tiny):
    from motorlens.sources import tables
    pages = tables.html_pages(spark, sf_tiny)
    records = extraction.offer_records(pages)
    expected = pages.where(F.col("url").contains("/osobowe/oferta/") & F.col("html").isNotNull()).count()
    assert records.count() == expected
    assert records.select("fetch_id").distinct().count() == expected


@pytest.mark.parametrize("scan, column", [
    (extraction._scan_fields, "price"), (extraction._scan_links, "href")])
def test_findings_of_few_pages_are_held_at_once(scan, column):
    size = 3 * extraction.PAGES_AT_ONCE + 1
    pages = pa.RecordBatch.from_pydict({
        "fetch_id": list(range(size)), "url": ["u"] * size, "fetched_at": [None] * size,
        "html": [f"<h3 class='offer-price__number'>{i}</h3><a href='/osobowe/oferta/{i}'>" for i in range(size)]})
    found = list(scan([pages]))
    assert [len(batch) for batch in found] == [extraction.PAGES_AT_ONCE] * 3 + [1]
    assert [value.rsplit("/")[-1] for batch in found for value in batch[column].to_pylist()] == [
        str(i) for i in range(size)]
