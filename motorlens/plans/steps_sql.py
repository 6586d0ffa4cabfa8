"""Check SQL (DuckDB dialect) for the single-step jobs."""

from motorlens.plans.listings_sql import LISTING_CTES, _EDGE_SPACE, _PAYLOADS

PRODUCER_FROM_TITLE_SQL = """
SELECT url, extract_date, producer AS title, split_part(producer, ' ', 1) AS producer FROM raw_listings"""

PARSE_PRICE_SQL = """
SELECT url, extract_date, price AS price_text,
  TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT) AS price FROM raw_listings"""

PARSE_YEAR_SQL = f"""
SELECT url, extract_date, year AS year_text,
  CASE WHEN regexp_matches(regexp_replace(year, {_EDGE_SPACE}, '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(year, {_EDGE_SPACE}, '', 'g') AS INTEGER) END AS year
FROM raw_listings"""

MILEAGE_UNIT_SQL = """
SELECT url, extract_date, mileage AS mileage_text, split_part(mileage, ' ', -1) AS mileage_unit
FROM raw_listings"""

PARSE_MILEAGE_SQL = """
SELECT url, extract_date, mileage AS mileage_text,
  TRY_CAST(regexp_replace(mileage, '[^0-9]', '', 'g') AS BIGINT) AS mileage FROM raw_listings"""

FILL_MISSING_TEXT_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'N/A') AS {c}" for c in
    ["producer", "price", "price_currency", "year", "model", "version", "doors", "seats", "color",
     "isUsed", "mileage", "no_accident", "origin", "url", "extract_date"]) + " FROM raw_listings"

DROP_UNTITLED_SQL = "SELECT * FROM raw_listings WHERE producer IS NOT NULL"

RATES_FLATTEN_SQL = "WITH " + _PAYLOADS + """
SELECT c.payload_id, c.rate_table, e.code, e.mid
FROM payload_check c JOIN payload_entries e USING (payload_id)
WHERE c.verdict IN ('ok', 'no_mid')"""

RATE_LOOKUP_SQL = LISTING_CTES + """
SELECT c.*, r.mid FROM clean c LEFT JOIN rates_a r ON c.price_currency = r.code"""

_BOUNDS = "year BETWEEN 1900 AND 2999"

FILTER_PRODUCER_SQL = LISTING_CTES + "\nSELECT * FROM curated WHERE producer = 'Vendra'"
FILTER_MODEL_SQL = LISTING_CTES + "\nSELECT * FROM curated WHERE producer = 'Vendra' AND model = 'K2'"
FILTER_PRICE_SQL = LISTING_CTES + "\nSELECT * FROM curated WHERE price_PLN >= 0"
FILTER_YEAR_SQL = LISTING_CTES + f"\nSELECT * FROM curated WHERE {_BOUNDS}"
FILTER_ALL_SQL = LISTING_CTES + (f"\nSELECT * FROM curated WHERE producer = 'Vendra' AND model = 'K2'"
                                 f" AND price_PLN >= 0 AND {_BOUNDS}")
