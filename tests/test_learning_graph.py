"""Learning and graph jobs: brute-force checks on built rows, held-out quality."""

import itertools

import pytest

from motorlens.operators import graph
from motorlens.plans.listings import curated_listings
from motorlens.schemas import LISTING_SCHEMA

LONG_TEXT = "Pakiet zimowy, " * 20  # made-up description longer than 200 characters


def _row(url, producer="Vendra", model="K2", year=2018, mileage=50000, color="Biały",
         version="N/A", price=10000.0, day="2024-03-01"):
    values = {c: None for c in LISTING_SCHEMA.fieldNames()}
    values.update(producer=producer, model=model, year=year, mileage=mileage, color=color,
                  version=version, price_PLN=price, url=url, extract_date=day,
                  mileage_unit="km", price_currency="PLN", price=int(price) if price else None)
    return tuple(values[c] for c in LISTING_SCHEMA.fieldNames())


def _components_brute(rows):
    keys = {}
    for r in rows:
        d = dict(zip(LISTING_SCHEMA.fieldNames(), r))
        if d["year"] is not None and d["mileage"] is not None and d["mileage"] >= 1000:
            keys.setdefault(("v", d["producer"], d["model"], d["year"], d["mileage"], d["color"]), set()).add(d["url"])
        if d["version"] is not None and len(d["version"]) > 200:
            keys.setdefault(("t", d["version"]), set()).add(d["url"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for urls in keys.values():
        for a, b in itertools.combinations(sorted(urls), 2):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for u in {dict(zip(LISTING_SCHEMA.fieldNames(), r))["url"] for r in rows}:
        groups.setdefault(find(u), set()).add(u)
    return {(u, min(g), len(g)) for g in groups.values() if len(g) >= 2 for u in g}


def test_components_match_union_find(spark):
    rows = [
        _row("u1"), _row("u2"),                                   # same vehicle
        _row("u2", version=LONG_TEXT, mileage=7), _row("u3", version=LONG_TEXT),  # copied text
        _row("u4", mileage=900), _row("u5", mileage=900),          # too little mileage: no link
        _row("u6", year=None), _row("u7", year=None),              # no year: no link
        _row("u8", producer=None, mileage=1234), _row("u9", producer=None, mileage=1234),
        _row("u10", version="short"), _row("u11", version="short"),
        _row("u12", model="Z1X", mileage=77777), _row("u13", model="Z1X", mileage=77777),
        _row("u13", version=LONG_TEXT + "x"), _row("u14", version=LONG_TEXT + "x"),
    ]
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    got = {tuple(r) for r in graph.duplicate_vehicle_components(spark, df).collect()}
    assert got == _components_brute(rows)
