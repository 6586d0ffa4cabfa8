"""Check SQL (DuckDB dialect) for the dashboard reports.

The filter is the dashboard's opening request: producer 'Vendra', model
'K2', years 1900 to 2999, no price bounds.
"""

from motorlens.plans.listings_sql import LISTING_CTES


def _whole(x: str) -> str:
    """Rounded half to even, grouped by thousands."""
    return f"CASE WHEN {x} IS NOT NULL THEN format('{{:,}}', CAST(round_even({x}, 0) AS BIGINT)) END"


_DISPLAY = f"""producer, model, version, year AS production_year,
  CAST(mileage AS VARCHAR) || ' ' || mileage_unit AS mileage,
  {_whole('price_PLN')} || ' PLN' AS price, url"""

_BOUNDS = "year BETWEEN 1900 AND 2999 AND price_PLN >= 0"
_FULL = f"producer = 'Vendra' AND model = 'K2' AND {_BOUNDS}"

OFFER_DISPLAY_SQL = LISTING_CTES + f"\nSELECT {_DISPLAY} FROM curated"

MATCHING_OFFERS_SQL = LISTING_CTES + f"\nSELECT {_DISPLAY} FROM curated WHERE {_FULL}"

OFFER_COUNT_SQL = LISTING_CTES + f"\nSELECT count(*) AS offer_count FROM curated WHERE {_FULL}"

MODEL_STATISTICS_SQL = LISTING_CTES + f"""
SELECT producer, model, max(year) AS max_year, min(year) AS min_year,
  {_whole('avg(price_PLN)')} AS avg_price, {_whole('max(price_PLN)')} AS max_price,
  {_whole('min(price_PLN)')} AS min_price, {_whole('count(*)')} AS advertisements_amount
FROM curated WHERE {_FULL} GROUP BY producer, model"""

COMPARE_PRODUCERS_SQL = LISTING_CTES + f"""
SELECT producer, {_whole('avg(price_PLN)')} AS avg_price, {_whole('max(price_PLN)')} AS max_price,
  {_whole('min(price_PLN)')} AS min_price, {_whole('count(*)')} AS advertises_amount
FROM curated WHERE {_BOUNDS} GROUP BY producer"""

COMPARE_MODELS_SQL = LISTING_CTES + f"""
SELECT model, avg(price_PLN) AS avg_price, max(price_PLN) AS max_price,
  min(price_PLN) AS min_price, count(*) AS advertises_amount
FROM curated WHERE producer = 'Vendra' AND {_BOUNDS} GROUP BY model"""

LOWEST_PRICE_OFFERS_SQL = LISTING_CTES + f"""
SELECT {_DISPLAY} FROM curated WHERE {_FULL}
  AND price_PLN = (SELECT min(price_PLN) FROM curated WHERE {_FULL})"""

LOWEST_MILEAGE_OFFERS_SQL = LISTING_CTES + f"""
SELECT {_DISPLAY} FROM curated WHERE {_FULL}
  AND mileage = (SELECT min(mileage) FROM curated WHERE {_FULL})"""

REPORT_BUNDLE_SQL = LISTING_CTES + f""",
passing AS (SELECT * FROM curated WHERE {_FULL})
SELECT 'model_statistics' AS report, count(*) AS rows
  FROM (SELECT DISTINCT producer, model FROM passing)
UNION ALL SELECT 'lowest_price', count(*) FROM passing
  WHERE price_PLN = (SELECT min(price_PLN) FROM passing)
UNION ALL SELECT 'lowest_mileage', count(*) FROM passing
  WHERE mileage = (SELECT min(mileage) FROM passing)
UNION ALL SELECT 'compare_models', count(DISTINCT model)
  FROM curated WHERE producer = 'Vendra' AND {_BOUNDS}
UNION ALL SELECT 'matching_offers', count(*) FROM passing"""

_SEARCHES = """,
checked AS (
  SELECT *, CASE
    WHEN producer IS NULL OR producer = '' THEN 'missing_producer'
    WHEN model IS NULL OR model = '' THEN 'missing_model'
    WHEN min_year NOT BETWEEN 1900 AND 2100 THEN 'min_year_range'
    WHEN max_year NOT BETWEEN 1900 AND 2999 THEN 'max_year_range'
    WHEN min_price < 0 OR max_price < 0 THEN 'negative_price' END AS reason
  FROM saved_searches
),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
matched AS (
  SELECT v.search_id, c.* FROM valid v JOIN curated c
    ON c.producer = v.producer AND c.model = v.model
   AND c.year BETWEEN v.min_year AND v.max_year
   AND c.price_PLN >= v.min_price
   AND (NOT (v.max_price > 0 AND v.max_price > v.min_price) OR c.price_PLN <= v.max_price)
)"""

SAVED_SEARCH_VALIDATION_SQL = ("WITH " + _SEARCHES.lstrip(",").split("valid AS")[0].rstrip().rstrip(",")
                               + "\nSELECT search_id, reason IS NULL AS valid, reason FROM checked")

SAVED_SEARCH_COUNTS_SQL = LISTING_CTES + _SEARCHES + """
SELECT v.search_id, count(m.search_id) AS offer_count
FROM valid v LEFT JOIN matched m USING (search_id) GROUP BY v.search_id"""

SAVED_SEARCH_MODEL_STATS_SQL = LISTING_CTES + _SEARCHES + """
SELECT search_id, max(year) AS max_year, min(year) AS min_year, avg(price_PLN) AS avg_price,
  max(price_PLN) AS max_price, min(price_PLN) AS min_price, count(*) AS offers
FROM matched GROUP BY search_id"""

SAVED_SEARCH_CHEAPEST_SQL = LISTING_CTES + _SEARCHES + """
SELECT DISTINCT m.search_id, m.url, m.price_PLN FROM matched m
JOIN (SELECT search_id, min(price_PLN) AS low FROM matched GROUP BY search_id) l
  ON m.search_id = l.search_id AND m.price_PLN = l.low"""

COMPARE_PRODUCERS_NUMERIC_SQL = LISTING_CTES + f"""
SELECT producer, avg(price_PLN) AS avg_price, max(price_PLN) AS max_price,
  min(price_PLN) AS min_price, count(*) AS advertises_amount
FROM curated WHERE {_BOUNDS} GROUP BY producer"""

MODEL_STATISTICS_NUMERIC_SQL = LISTING_CTES + f"""
SELECT producer, model, max(year) AS max_year, min(year) AS min_year, avg(price_PLN) AS avg_price,
  max(price_PLN) AS max_price, min(price_PLN) AS min_price, count(*) AS advertisements_amount
FROM curated WHERE {_FULL} GROUP BY producer, model"""

_CHECKED = "WITH " + _SEARCHES.lstrip(",").split("valid AS")[0].rstrip().rstrip(",")

SAVED_SEARCH_REFUSALS_SQL = _CHECKED + "\nSELECT * FROM checked WHERE reason IS NOT NULL"

# Every unknown request against every pair of names.
SEARCH_NAME_SUGGESTIONS_SQL = LISTING_CTES + _SEARCHES.split(",\nmatched AS")[0] + """,
catalogue AS (
  SELECT producer, model, count(*) AS rows FROM clean
  WHERE producer NOT IN ('', 'N/A') AND model NOT IN ('', 'N/A') GROUP BY ALL
),
unknown AS (
  SELECT search_id, lower(split_part(trim(producer, ' '), ' ', 1)) AS p, lower(trim(model, ' ')) AS m
  FROM valid WHERE (producer, model) NOT IN (SELECT (producer, model) FROM catalogue)
),
compared AS (
  SELECT u.search_id, c.*, levenshtein(u.p, lower(c.producer)) + levenshtein(u.m, lower(trim(c.model, ' '))) AS distance
  FROM unknown u, catalogue c
),
best AS (
  SELECT * FROM compared WHERE distance <= 2
  QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY distance, rows DESC, producer, model) = 1
)
SELECT search_id, b.producer AS suggested_producer, b.model AS suggested_model, CAST(b.distance AS INTEGER) AS distance
FROM unknown LEFT JOIN best b USING (search_id)"""
