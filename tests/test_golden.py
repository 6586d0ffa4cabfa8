"""Hand-built rows with the odd cases each rule must handle."""

import tempfile

import pytest
from pyspark.sql import functions as F

from motorlens.operators import reports
from motorlens.operators.cleaning import clean_listings, quarantine_reasons
from motorlens.operators.criteria import InvalidFilter, ReportFilter
from motorlens.operators.currency import convert_prices
from motorlens.schemas import RAW_COLUMNS, RAW_LISTING_SCHEMA
from motorlens.sources.curated import as_read_back, read_curated, write_partitioned
from motorlens.sources.rates import rate_table_rates, validate_payloads

# Made-up offers: (id, title, price, currency, year, model, version, mileage).
RAW = [
    (1, "Opel Astra Kombi", "45 900", "PLN", "2018", "Astra", "Kombi", "120 000 km"),
    (2, "Opel Astra", "10 800", "EUR", "2020", "Astra", None, "60 000 km"),
    (3, "Opel Astra S line", "80 001", "PLN", "2022", "Astra", "S line", None),
    (4, "Opel Corsa", "20 000", "USD", "2019", "Corsa", None, "9 000 mi"),
    (5, "Opel Astra", "Zapytaj", "PLN", "2021", "Astra", None, "5 km"),
    (6, "Opel Astra", "30 000", None, "2017", "Astra", None, "10 km"),
    (7, "Opel Astra", "30 000", "XXX", "2017", "Astra", None, "10km"),
    (8, "Opel Astra", "1 000", "PLN", "brak", "Astra", None, "300 000 km"),
    (9, None, "50 000", "PLN", "2018", "Astra", None, "1 km"),
    (10, "Land Rover Defender", "45 900,50", "PLN", "2015", "Defender", None, "200 000 km"),
    (11, " Fiat 500", "9 000", "PLN", "2012", "500", None, "90 000 km"),
    (12, "Kia Rio", "1 234", "PLN", "2005", "Rio", None, "250 000 km"),
    (13, "Kia Rio", "1 235", "PLN", "2006", "Rio", None, "240 000 km"),
    (14, "Kia Rio", "99999999999999999999", "PLN", " 2019 ", "Rio", None, "1 000 km"),
    (15, "Kia Rio", "1 000", "EUR ", "2019.5", "Rio", None, "1 000 km"),
]

# Made-up rate responses: a usable table, a newer failure, a repeated code,
# a table without mids, a mid given as text, and text that is not JSON.
PAYLOADS = [
    (1, "a", 200, '[{"table":"A","effectiveDate":"2024-01-02","rates":[{"code":"EUR","mid":4.25},'
                  '{"code":"USD","mid":3.875},{"code":"CHF","mid":4.5}]}]', "2024-01-02 12:00:00"),
    (2, "a", 500, "Internal error", "2024-01-03 12:00:00"),
    (3, "a", 200, '[{"rates":[{"code":"EUR","mid":1},{"code":"EUR","mid":2}]}]', "2024-01-04 12:00:00"),
    (4, "c", 200, '[{"effectiveDate":"2024-01-02","rates":[{"code":"EUR","bid":4.2,"ask":4.3}]}]',
     "2024-01-02 12:00:00"),
    (5, "b", 200, '[{"effectiveDate":"2024-01-02","rates":[{"code":"AED","mid":"1.09"}]}]',
     "2024-01-02 12:00:00"),
    (6, "a", 200, "oops", "2024-01-05 12:00:00"),
    (7, "a", 200, "[]", "2024-01-05 12:00:00"),
    (8, "a", 200, '[{"effectiveDate":"2024-01-01","rates":[]}]', "2024-01-05 12:00:00"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for (i, title, price, cur, year, model, version, mileage) in RAW:
        values = dict(producer=title, price=price, price_currency=cur, year=year, model=model,
                      version=version, doors=None, seats=None, color=None, isUsed=None,
                      mileage=mileage, no_accident=None, origin=None,
                      url=f"https://cars.example/osobowe/oferta/x-ID{i}.html",
                      extract_date="2024-10-01")
        rows.append(tuple(values[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_LISTING_SCHEMA)


@pytest.fixture(scope="module")
def payloads(spark):
    df = spark.createDataFrame(PAYLOADS, "payload_id bigint, rate_table string, status int, body string, fetched_at string")
    return df.withColumn("fetched_at", F.to_timestamp("fetched_at"))


@pytest.fixture(scope="module")
def listings(raw, payloads):
    return as_read_back(convert_prices(clean_listings(raw), rate_table_rates(payloads, "a")))


def _id(url):
    return int(url.split("ID")[1].split(".")[0])


def _by_id(df):
    return {_id(r.url): r for r in df.collect()}


def test_cleaning_rules(raw):
    rows = _by_id(clean_listings(raw))
    assert 9 not in rows                                   # no title: dropped
    assert rows[1].producer == "Opel" and rows[1].price == 45900 and rows[1].mileage_unit == "km"
    assert rows[5].price is None                           # no digits
    assert rows[8].year is None                            # 'brak'
    assert rows[10].producer == "Land" and rows[10].price == 4590050
    assert rows[11].producer == ""                         # leading space
    assert rows[7].mileage_unit == "10km" and rows[7].mileage == 10
    assert rows[3].mileage is None and rows[3].mileage_unit == "N/A"
    assert rows[6].price_currency == "N/A" and rows[2].version == "N/A"
    assert rows[14].price is None and rows[14].year == 2019  # overflow; padded year
    assert rows[14].mileage == 1000                        # no-break space is not a digit
    assert rows[15].year is None                           # '2019.5'


def test_conversion_rules(listings):
    rows = _by_id(listings)
    assert rows[1].price_PLN == 45900.0
    assert rows[2].price_PLN == 45900.0                    # 10800 EUR x 4.25
    assert rows[4].price_PLN == 77500.0
    assert rows[6].price_PLN is None                       # missing currency
    assert rows[7].price_PLN is None                       # unknown currency
    assert rows[15].price_PLN is None                      # 'EUR ' with a space
    assert rows[11].producer is None                       # empty producer reads back as NULL
    assert len(rows) == 14


def test_reports_for_one_filter(listings):
    f = ReportFilter("Opel", "Astra")
    assert reports.offer_count(listings, f).first()[0] == 3
    stats = reports.model_statistics(listings, f).collect()
    assert [tuple(r) for r in stats] == [("Opel", "Astra", 2022, 2018, "57,267", "80,001", "45,900", "3")]
    lowest = {_id(r.url) for r in reports.lowest_price_offers(listings, f).collect()}
    assert lowest == {1, 2}
    low_km = reports.lowest_mileage_offers(listings, f).collect()
    assert [(r.mileage, r.price, r.version) for r in low_km] == [("60000 km", "45,900 PLN", "N/A")]
    models = {r.model: tuple(r)[1:] for r in reports.compare_models(listings, f).collect()}
    assert set(models) == {"Astra", "Corsa"}
    assert models["Astra"][0] == pytest.approx((45900 + 45900 + 80001) / 3)
    assert models["Astra"][1:] == (80001.0, 45900.0, 3)
    assert models["Corsa"] == (77500.0, 77500.0, 77500.0, 1)
    producers = {r.producer: tuple(r)[1:] for r in reports.compare_producers(listings, f).collect()}
    assert producers["Kia"] == ("1,234", "1,235", "1,234", "2")   # 1234.5 rounds half to even
    assert producers[None] == ("9,000", "9,000", "9,000", "1")
    assert reports.offer_display(listings).where("url LIKE '%ID3.html'").first().mileage is None


def test_price_bounds(listings):
    def ids(f):
        return {_id(r.url) for r in reports.matching_offers(listings, f).collect()}
    assert ids(ReportFilter("Opel", "Astra", min_price=40000, max_price=50000)) == {1, 2}
    assert ids(ReportFilter("Opel", "Astra", min_price=45900, max_price=45900)) == {1, 2, 3}
    assert ids(ReportFilter("Opel", "Astra", min_year=2018, max_year=2020)) == {1, 2}
    assert ids(ReportFilter("opel", "Astra")) == set()


def test_filter_validation():
    with pytest.raises(InvalidFilter):
        ReportFilter("", "Astra").validate()
    with pytest.raises(InvalidFilter):
        ReportFilter("Opel", "Astra", min_year=2200).validate()
    ReportFilter("Opel", "Astra", min_year=2020, max_year=2010).validate()  # inverted is allowed


def test_payload_verdicts(payloads):
    verdicts = {r.payload_id: (r.verdict, r.rates) for r in validate_payloads(payloads).collect()}
    assert verdicts == {1: ("ok", 3), 2: ("http_error", None), 3: ("repeated_code", 2),
                        4: ("no_mid", 1), 5: ("no_mid", 1), 6: ("not_json", None),
                        7: ("empty", None), 8: ("empty", 0)}
    current = {r.code: r.mid for r in rate_table_rates(payloads, "a").collect()}
    assert current == {"EUR": 4.25, "USD": 3.875, "CHF": 4.5}
    assert rate_table_rates(payloads, "c").collect()[0].mid is None
    assert rate_table_rates(payloads, "z").count() == 0


def test_quarantine_reasons(raw, payloads):
    got = {_id(r.url): r.reasons for r in quarantine_reasons(raw, rate_table_rates(payloads, "a")).collect()}
    assert got[5] == ["price_no_digits"]
    assert got[6] == ["missing_currency"]
    assert got[7] == ["unknown_currency"]
    assert got[8] == ["year_not_integer"]
    assert got[9] == ["no_title"]
    assert got[15] == ["year_not_integer", "unknown_currency"]
    assert 1 not in got and 14 not in got


def test_partitioned_round_trip(spark, listings):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/curated"
    write_partitioned(listings, path)
    back = read_curated(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, listings.collect()), key=repr)
    filtered = back.where("year = 2018 AND producer = 'Opel'")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
