"""Check SQL (DuckDB dialect) for the market analytics jobs."""

from motorlens.plans.listings_sql import LISTING_CTES, RATE_HISTORY_CTES, _RATE_HISTORY, _TYPED_LISTINGS

_PRICED_ROWS = "(SELECT * FROM curated WHERE price_PLN IS NOT NULL)"

CHEAPEST_PER_MODEL_TOP3_SQL = LISTING_CTES + f""",
per_url AS (
  SELECT producer, model, url, min(price_PLN) AS min_price_pln
  FROM {_PRICED_ROWS} GROUP BY producer, model, url
),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY producer, model ORDER BY min_price_pln) AS INTEGER) AS rank
  FROM per_url
)
SELECT * FROM ranked WHERE rank <= 3"""

PRICE_RANK_IN_MODEL_SQL = LISTING_CTES + f"""
SELECT url, extract_date, producer, model, price_PLN,
  CASE WHEN count(*) OVER g > 1
       THEN (rank() OVER w - 1) / (count(*) OVER g - 1) ELSE 0.0 END AS pct_rank
FROM {_PRICED_ROWS}
WINDOW w AS (PARTITION BY producer, model ORDER BY price_PLN), g AS (PARTITION BY producer, model)"""

USED_VS_NEW_GAP_SQL = LISTING_CTES + f"""
SELECT producer, model,
  count(*) FILTER (WHERE isUsed = 'Nowy') AS new_offers,
  count(*) FILTER (WHERE isUsed = 'Używany') AS used_offers,
  avg(price_PLN) FILTER (WHERE isUsed = 'Nowy') AS new_avg,
  avg(price_PLN) FILTER (WHERE isUsed = 'Używany') AS used_avg,
  avg(price_PLN) FILTER (WHERE isUsed = 'Nowy') - avg(price_PLN) FILTER (WHERE isUsed = 'Używany') AS gap
FROM {_PRICED_ROWS} WHERE isUsed IN ('Nowy', 'Używany')
GROUP BY producer, model"""

ACCIDENT_FREE_PREMIUM_SQL = LISTING_CTES + f"""
SELECT producer, model,
  count(*) FILTER (WHERE no_accident = 'Tak') AS declared_offers,
  count(*) FILTER (WHERE no_accident IS DISTINCT FROM 'Tak') AS other_offers,
  avg(price_PLN) FILTER (WHERE no_accident = 'Tak') AS declared_avg,
  avg(price_PLN) FILTER (WHERE no_accident IS DISTINCT FROM 'Tak') AS other_avg,
  avg(price_PLN) FILTER (WHERE no_accident = 'Tak')
    - avg(price_PLN) FILTER (WHERE no_accident IS DISTINCT FROM 'Tak') AS premium
FROM {_PRICED_ROWS} GROUP BY producer, model"""

ORIGIN_MIX_SQL = LISTING_CTES + """,
pairs AS (SELECT producer, origin, count(DISTINCT url) AS urls FROM curated GROUP BY producer, origin),
totals AS (SELECT producer, count(DISTINCT url) AS total FROM curated GROUP BY producer)
SELECT p.producer, p.origin, p.urls, p.urls / t.total AS share
FROM pairs p JOIN totals t ON p.producer IS NOT DISTINCT FROM t.producer"""

MILEAGE_BAND_PRICE_PIVOT_SQL = LISTING_CTES + f"""
SELECT producer,
  avg(price_PLN) FILTER (WHERE mileage < 50000) AS km_0_50k,
  avg(price_PLN) FILTER (WHERE mileage >= 50000 AND mileage < 100000) AS km_50_100k,
  avg(price_PLN) FILTER (WHERE mileage >= 100000 AND mileage < 150000) AS km_100_150k,
  avg(price_PLN) FILTER (WHERE mileage >= 150000 AND mileage < 200000) AS km_150_200k,
  avg(price_PLN) FILTER (WHERE mileage >= 200000) AS km_200k_plus
FROM {_PRICED_ROWS} WHERE mileage IS NOT NULL AND mileage_unit = 'km'
GROUP BY producer"""

TOP_PRODUCERS_SQL = LISTING_CTES + """,
offers AS (SELECT producer, count(DISTINCT url) AS offers FROM curated
           WHERE producer IS NOT NULL GROUP BY producer)
SELECT * FROM (SELECT producer, offers, CAST(rank() OVER (ORDER BY offers DESC) AS INTEGER) AS rank
               FROM offers) WHERE rank <= 10"""

PRICE_BY_YEAR_ROLLUP_SQL = LISTING_CTES + """
SELECT CAST(grouping(producer) + grouping(model) + grouping(year) AS INTEGER) AS level,
  producer, model, year, count(*) AS offers, avg(price_PLN) AS avg_price_pln
FROM curated GROUP BY ROLLUP (producer, model, year)"""

DEPRECIATION_CURVE_SQL = LISTING_CTES + """
SELECT producer, model, CAST(year(CAST(extract_date AS DATE)) - year AS INTEGER) AS age,
  count(*) AS offers, median(price_PLN) AS median_price_pln
FROM curated WHERE year IS NOT NULL AND price_PLN IS NOT NULL
GROUP BY producer, model, age"""

_NEAREST_RANK_CTE = """
ordered AS (
  SELECT producer, model, price_PLN,
    row_number() OVER (PARTITION BY producer, model ORDER BY price_PLN) AS pos,
    count(*) OVER (PARTITION BY producer, model) AS n
  FROM curated WHERE price_PLN IS NOT NULL
)"""


def _at(q_tenths_num: int, q_den: int) -> str:
    """Value at 1-based position ceil(q * n), with q = num / den, in integers."""
    return (f"max(price_PLN) FILTER (WHERE pos = (n * {q_tenths_num} + {q_den - 1}) // {q_den})")


PRICE_PERCENTILES_BY_MODEL_SQL = LISTING_CTES + "," + _NEAREST_RANK_CTE + f"""
SELECT producer, model, max(n) AS offers,
  {_at(1, 10)} AS p10, {_at(5, 10)} AS p50, {_at(9, 10)} AS p90
FROM ordered GROUP BY producer, model"""

PRICE_OUTLIERS_SQL = LISTING_CTES + "," + _NEAREST_RANK_CTE + f""",
stats AS (
  SELECT producer, model, {_at(1, 4)} AS q1, {_at(3, 4)} AS q3
  FROM ordered GROUP BY producer, model HAVING max(n) >= 5
),
flagged AS (
  SELECT c.url, c.extract_date, c.price_PLN, c.producer, c.model,
    CASE WHEN c.price_PLN < s.q1 - 3 * (s.q3 - s.q1) THEN 'low'
         WHEN c.price_PLN > s.q3 + 3 * (s.q3 - s.q1) THEN 'high' END AS side
  FROM curated c JOIN stats s ON c.producer IS NOT DISTINCT FROM s.producer AND c.model = s.model
  WHERE c.price_PLN IS NOT NULL
)
SELECT DISTINCT * FROM flagged WHERE side IS NOT NULL"""

DUPLICATE_OFFER_GROUPS_SQL = LISTING_CTES + """
SELECT producer, model, version, year, mileage, mileage_unit, color,
  count(DISTINCT url) AS urls, min(url) AS first_url
FROM curated WHERE year IS NOT NULL AND mileage >= 1000
GROUP BY producer, model, version, year, mileage, mileage_unit, color
HAVING count(DISTINCT url) >= 2"""

DAILY_MARKET_SUMMARY_SQL = LISTING_CTES + """
SELECT CAST(extract_date AS DATE) AS extract_date, producer,
  count(DISTINCT url) AS offers,
  count(DISTINCT url) FILTER (WHERE price_PLN IS NOT NULL) AS priced,
  avg(price_PLN) AS avg_price_pln
FROM (SELECT DISTINCT * FROM curated) GROUP BY 1, 2"""

PRICE_INDEX_MONTHLY_SQL = LISTING_CTES + """,
mp AS (
  SELECT url, date_trunc('month', CAST(extract_date AS DATE)) AS month, min(price_PLN) AS price
  FROM curated WHERE price_PLN > 0 GROUP BY 1, 2
),
links AS (
  SELECT a.month, count(*) AS n, exp(avg(ln(a.price / b.price))) AS link
  FROM mp a JOIN mp b ON a.url = b.url AND b.month = a.month - INTERVAL 1 MONTH
  GROUP BY a.month
),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM mp
)
SELECT m.month, coalesce(l.n, 0) AS urls_linked,
  100 * exp(sum(ln(coalesce(l.link, 1.0))) OVER (ORDER BY m.month)) AS price_index
FROM months m LEFT JOIN links l ON l.month = m.month"""

PARTITION_LAYOUT_STATS_SQL = LISTING_CTES + """
SELECT year, producer, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM curated GROUP BY year, producer"""

CURRENCY_MIX_SQL = LISTING_CTES + """
SELECT price_currency, count(*) AS rows, count(DISTINCT url) AS urls, count(price_PLN) AS converted
FROM priced GROUP BY price_currency"""

ATTRIBUTE_VALUE_COUNTS_SQL = LISTING_CTES + """,
long AS (
  UNPIVOT (SELECT url, price_currency, doors, seats, color, isUsed, no_accident, origin, mileage_unit
           FROM clean)
  ON price_currency, doors, seats, color, isUsed, no_accident, origin, mileage_unit
  INTO NAME attribute VALUE value
)
SELECT attribute, value, count(*) AS rows, count(DISTINCT url) AS urls FROM long GROUP BY 1, 2"""

PRODUCER_MODEL_CATALOG_SQL = LISTING_CTES + """
SELECT producer, model, version, count(*) AS rows, count(DISTINCT url) AS urls,
  min(CAST(extract_date AS DATE)) AS first_seen, max(CAST(extract_date AS DATE)) AS last_seen
FROM clean GROUP BY 1, 2, 3"""

_RAW_COLS = ["producer", "price", "price_currency", "year", "model", "version", "doors",
             "seats", "color", "isUsed", "mileage", "no_accident", "origin", "url",
             "extract_date"]
_SPACE = r"'^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$'"


def _profile(c: str) -> str:
    trimmed = f"regexp_replace({c}, {_SPACE}, '', 'g')"
    if c in ("price", "mileage"):
        bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '[0-9]'))"
    elif c == "year":
        bad = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_matches({trimmed}, '^[+-]?[0-9]+$')"
               f" AND TRY_CAST({trimmed} AS INTEGER) IS NOT NULL))")
    else:
        bad = "CAST(NULL AS BIGINT)"
    return f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {trimmed} = '') AS blank,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {trimmed} <> {c}) AS padded,
  count(DISTINCT {c}) AS distinct_values, {bad} AS unparsable FROM raw_listings"""


RAW_LISTING_QUALITY_SQL = "\nUNION ALL\n".join(_profile(c) for c in _RAW_COLS)

TITLE_MODEL_MISMATCH_SQL = """
SELECT url, extract_date, producer AS title, model FROM raw_listings
WHERE producer IS NOT NULL AND model IS NOT NULL
  AND NOT list_contains(string_split(producer, ' '), model)"""

_DAILY_PRICES = """
WITH priced_rows AS (
  SELECT url, CAST(extract_date AS DATE) AS day,
    TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT) AS price, price_currency
  FROM raw_listings
),
days AS (
  SELECT url, day, min(price) AS price,
    min(price_currency) FILTER (WHERE price_currency IS NOT NULL) AS _c
  FROM priced_rows p WHERE price IS NOT NULL
    AND price = (SELECT min(price) FROM priced_rows q WHERE q.url = p.url AND q.day = p.day)
  GROUP BY url, day
),
day_values AS (SELECT url, day, price, _c AS price_currency FROM days)"""

OFFER_PRICE_HISTORY_SQL = _DAILY_PRICES + """,
marked AS (
  SELECT *, CASE WHEN lag(price) OVER w = price
                  AND lag(price_currency) OVER w IS NOT DISTINCT FROM price_currency
                  AND lag(day) OVER w IS NOT NULL THEN 0 ELSE 1 END AS is_start
  FROM day_values WINDOW w AS (PARTITION BY url ORDER BY day)
),
starts AS (SELECT * FROM marked WHERE is_start = 1)
SELECT url, day AS valid_from, lead(day) OVER w AS valid_to, price, price_currency,
  lead(day) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY url ORDER BY day)"""

PRICE_DROPS_SQL = _DAILY_PRICES + """,
paired AS (
  SELECT url, day, price, price_currency,
    lag(day) OVER w AS previous_date, lag(price) OVER w AS previous_price,
    lag(price_currency) OVER w AS prev_currency
  FROM day_values WINDOW w AS (PARTITION BY url ORDER BY day)
)
SELECT url, day AS extract_date, previous_date, previous_price, price, price_currency,
  100.0 * (previous_price - price) / previous_price AS drop_pct
FROM paired WHERE previous_date IS NOT NULL AND price < previous_price
  AND price_currency IS NOT DISTINCT FROM prev_currency"""

OFFER_LIFECYCLE_SQL = """
SELECT url, min(CAST(extract_date AS DATE)) AS first_seen, max(CAST(extract_date AS DATE)) AS last_seen,
  count(DISTINCT extract_date) AS days_seen,
  max(CAST(extract_date AS DATE)) = (SELECT max(CAST(extract_date AS DATE)) FROM raw_listings) AS active
FROM raw_listings GROUP BY url"""

DAILY_OFFER_FLOW_SQL = """
WITH spans AS (
  SELECT url, min(CAST(extract_date AS DATE)) AS f, max(CAST(extract_date AS DATE)) AS l
  FROM raw_listings GROUP BY url
),
seen AS (
  SELECT CAST(extract_date AS DATE) AS extract_date, count(DISTINCT url) AS seen_offers
  FROM raw_listings GROUP BY 1
)
SELECT s.extract_date, s.seen_offers,
  (SELECT count(*) FROM spans WHERE f = s.extract_date) AS new_offers,
  (SELECT count(*) FROM spans WHERE l = s.extract_date) AS last_offers
FROM seen s"""

ASOF_PRICE_CONVERSION_SQL = ("WITH " + _TYPED_LISTINGS + "," + RATE_HISTORY_CTES[len("WITH "):] + """
SELECT c.url, c.extract_date, c.price, c.price_currency,
  CASE WHEN c.price_currency <> 'PLN' THEN
    (SELECT max(h.effective_date) FROM history h WHERE h.rate_table = 'a'
      AND h.code = c.price_currency AND h.effective_date <= CAST(c.extract_date AS DATE)) END AS rate_date,
  CASE WHEN c.price_currency = 'PLN' THEN CAST(c.price AS DOUBLE)
       ELSE c.price * (SELECT h.mid FROM history h WHERE h.rate_table = 'a' AND h.code = c.price_currency
                       AND h.effective_date <= CAST(c.extract_date AS DATE)
                       ORDER BY h.effective_date DESC LIMIT 1) END AS price_pln_asof
FROM clean c""")

APPROX_DISTINCT_OFFERS_SQL = LISTING_CTES + """
SELECT producer, CAST(date_trunc('month', CAST(extract_date AS DATE)) AS DATE) AS month,
  count(DISTINCT url) AS offers_estimate
FROM curated GROUP BY 1, 2"""

APPROX_TOP_MODELS_SQL = LISTING_CTES + """
SELECT producer, model, count(*) AS rows_estimate FROM curated
GROUP BY producer, model ORDER BY rows_estimate DESC, producer NULLS FIRST, model NULLS FIRST LIMIT 20"""

_URL_MODELS = """
url_models AS (
  SELECT url, arg_max(producer, (extract_date, producer, model)) AS producer,
         arg_max(model, (extract_date, producer, model)) AS model
  FROM clean GROUP BY url
)"""

TIME_ON_MARKET_BY_MODEL_SQL = LISTING_CTES + "," + _URL_MODELS + """,
spans AS (
  SELECT url, min(CAST(extract_date AS DATE)) AS f, max(CAST(extract_date AS DATE)) AS l
  FROM raw_listings GROUP BY url
),
gone AS (
  SELECT url, date_diff('day', f, l) AS days_listed FROM spans
  WHERE l < (SELECT max(CAST(extract_date AS DATE)) FROM raw_listings)
)
SELECT m.producer, m.model, count(*) AS gone_offers, median(g.days_listed) AS median_days_listed,
  avg(g.days_listed) AS avg_days_listed
FROM gone g JOIN url_models m USING (url) GROUP BY m.producer, m.model"""

PRICE_CUT_SHARE_BY_MODEL_SQL = ("WITH drops AS (" + PRICE_DROPS_SQL + "), "
                                + LISTING_CTES[len("WITH "):] + "," + _URL_MODELS + """
SELECT m.producer, m.model, count(*) AS offers,
  count(*) FILTER (WHERE m.url IN (SELECT url FROM drops)) AS cut_offers,
  count(*) FILTER (WHERE m.url IN (SELECT url FROM drops)) / count(*) AS cut_share
FROM url_models m GROUP BY m.producer, m.model""")

FX_EFFECT_BY_CURRENCY_SQL = LISTING_CTES + "," + _RATE_HISTORY + """,
fx_rows AS (
  SELECT p.price_currency, p.price_PLN,
    p.price * (SELECT h.mid FROM history h WHERE h.rate_table = 'a' AND h.code = p.price_currency
               AND h.effective_date <= CAST(p.extract_date AS DATE)
               ORDER BY h.effective_date DESC LIMIT 1) AS pln_asof
  FROM priced p WHERE p.price_currency <> 'PLN'
)
SELECT price_currency, count(*) AS rows, avg(price_PLN) AS avg_pln_today, avg(pln_asof) AS avg_pln_crawl_day,
  avg(100.0 * (price_PLN - pln_asof) / pln_asof) AS avg_diff_pct
FROM fx_rows WHERE price_PLN IS NOT NULL AND pln_asof > 0 GROUP BY price_currency"""

# One row per url, field and day with its stated value; then each against the day before.
OFFER_DETAIL_CHANGES_SQL = "WITH " + _TYPED_LISTINGS + """,
details AS (
  UNPIVOT (SELECT url, extract_date, lower(producer) AS producer, lower(model) AS model, lower(version) AS version,
      lower(doors) AS doors, lower(seats) AS seats, lower(color) AS color, lower(isUsed) AS isUsed,
      lower(nullif(mileage_unit, 'N/A')) AS mileage_unit, lower(no_accident) AS no_accident, lower(origin) AS origin
    FROM (SELECT url, extract_date, mileage_unit,
            nullif(COLUMNS(['producer', 'model', 'version', 'doors', 'seats', 'color', 'isUsed', 'no_accident',
                            'origin']), 'N/A') FROM clean))
  ON COLUMNS(* EXCLUDE (url, extract_date)) INTO NAME field VALUE stated
),
days AS (
  SELECT url, field, extract_date, min(stated) AS stated FROM details WHERE stated <> '' GROUP BY ALL
  UNION ALL
  SELECT url, 'year', extract_date, CAST(min(year) AS VARCHAR) FROM clean WHERE year IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT url, 'mileage', extract_date, CAST(min(mileage) AS VARCHAR) FROM clean WHERE mileage IS NOT NULL GROUP BY ALL
)
SELECT url, field, extract_date,
  lag(extract_date) OVER w AS previous_date, lag(stated) OVER w AS old_value, stated AS new_value
FROM days WINDOW w AS (PARTITION BY url, field ORDER BY extract_date)
QUALIFY old_value <> new_value"""
