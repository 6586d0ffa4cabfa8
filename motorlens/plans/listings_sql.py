"""Check SQL (DuckDB dialect) for the transform jobs.

Each constant is a complete query over the landed tables registered as
views under their own names.  Tests run it next to the Spark job and
compare results; the text also states the rules in a second form.
"""

# Surrounding ASCII white space, as a regular expression.
_EDGE_SPACE = r"'^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$'"

def _listings_of(source: str, typed: str, clean: str, extra: str = "") -> str:
    return f"""
{typed} AS (
  SELECT
    split_part(producer, ' ', 1) AS producer,
    TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS BIGINT) AS price,
    price_currency,
    CASE WHEN regexp_matches(regexp_replace(year, {_EDGE_SPACE}, '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(year, {_EDGE_SPACE}, '', 'g') AS INTEGER) END AS year,
    model, version, doors, seats, color, isUsed,
    TRY_CAST(regexp_replace(mileage, '[^0-9]', '', 'g') AS BIGINT) AS mileage,
    no_accident, origin, url, extract_date,
    split_part(mileage, ' ', -1) AS mileage_unit{extra}
  FROM {source}
),
{clean} AS (
  SELECT producer, price, coalesce(price_currency, 'N/A') AS price_currency, year,
    coalesce(model, 'N/A') AS model, coalesce(version, 'N/A') AS version,
    coalesce(doors, 'N/A') AS doors, coalesce(seats, 'N/A') AS seats,
    coalesce(color, 'N/A') AS color, coalesce(isUsed, 'N/A') AS isUsed, mileage,
    coalesce(no_accident, 'N/A') AS no_accident, coalesce(origin, 'N/A') AS origin,
    url, extract_date, coalesce(mileage_unit, 'N/A') AS mileage_unit{extra}
  FROM {typed} WHERE producer IS NOT NULL
)"""


_TYPED_LISTINGS = _listings_of("raw_listings", "typed", "clean")

# Records that went through CSV have no empty strings.
_STORED_LISTINGS = """
stored AS (SELECT nullif(COLUMNS(*), '') FROM raw_listings),""" + _listings_of("stored", "stored_typed", "stored_clean")

_PAYLOADS = """
payload_doc AS (
  SELECT payload_id, rate_table, status, fetched_at,
         CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM rate_payloads
),
payload_parts AS (
  SELECT *,
    CASE WHEN json_type(doc) = 'ARRAY' AND json_type(doc, '$[0]') = 'OBJECT'
              AND json_type(doc, '$[0].rates') = 'ARRAY'
         THEN json_extract(doc, '$[0].rates') END AS entries,
    CASE WHEN json_type(doc) = 'ARRAY' AND json_type(doc, '$[0]') = 'OBJECT'
         THEN json_extract_string(doc, '$[0].effectiveDate') END AS effective_date
  FROM payload_doc
),
payload_entries AS (
  SELECT payload_id, e,
         json_extract_string(e, '$.code') AS code,
         CASE WHEN json_type(e, '$.mid') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(json_extract(e, '$.mid') AS DOUBLE) END AS mid
  FROM (SELECT payload_id, unnest(json_extract(entries, '$[*]')) AS e
        FROM payload_parts WHERE entries IS NOT NULL)
),
payload_summary AS (
  SELECT payload_id,
         count(code) AS n_codes, count(DISTINCT code) AS n_distinct_codes,
         count(mid) AS n_mid
  FROM payload_entries GROUP BY payload_id
),
payload_check AS (
  SELECT p.payload_id, p.rate_table, p.status, p.fetched_at, p.entries, p.effective_date,
    CASE WHEN p.entries IS NOT NULL THEN json_array_length(p.entries) END AS rates,
    CASE
      WHEN p.status IS NULL OR p.status <> 200 THEN 'http_error'
      WHEN p.doc IS NULL THEN 'not_json'
      WHEN p.entries IS NULL OR json_array_length(p.entries) = 0 THEN 'empty'
      WHEN s.n_distinct_codes < s.n_codes THEN 'repeated_code'
      WHEN coalesce(s.n_mid, 0) = 0 THEN 'no_mid'
      ELSE 'ok' END AS verdict
  FROM payload_parts p LEFT JOIN payload_summary s USING (payload_id)
)"""


def _current_rates(table: str) -> str:
    return f"""
latest_payload AS (
  SELECT payload_id, effective_date FROM payload_check
  WHERE verdict IN ('ok', 'no_mid') AND rate_table = '{table}'
  ORDER BY fetched_at DESC, payload_id DESC LIMIT 1
),
rates_{table} AS (
  SELECT e.code, e.mid, l.effective_date, l.payload_id
  FROM latest_payload l JOIN payload_entries e USING (payload_id)
)"""


def _priced_rows(clean: str) -> str:
    return f"""
  SELECT c.*,
    CASE WHEN c.price_currency = 'PLN' THEN CAST(c.price AS DOUBLE)
         ELSE c.price * r.mid END AS price_PLN
  FROM {clean} c LEFT JOIN rates_a r ON c.price_currency = r.code
"""


_PRICED = f"""
priced AS ({_priced_rows('clean')}),
curated AS (
  SELECT CASE WHEN producer <> '' THEN producer END AS producer,
    price, price_currency, year, model, version, doors, seats, color, isUsed, mileage,
    no_accident, origin, url, extract_date, mileage_unit, price_PLN
  FROM ({_priced_rows('stored_clean')})
)"""

# Common table expressions: typed/clean listings, parsed payloads, current
# table 'a' rates, priced and curated listings.
LISTING_CTES = ("WITH " + _TYPED_LISTINGS + "," + _STORED_LISTINGS + "," + _PAYLOADS + "," + _current_rates("a")
                + "," + _PRICED)

CLEAN_LISTINGS_SQL = LISTING_CTES + "\nSELECT * FROM clean"

CONVERT_PRICES_SQL = LISTING_CTES + "\nSELECT * FROM priced"

CURATED_LISTINGS_SQL = LISTING_CTES + "\nSELECT * FROM curated"

_LASTING_DETAILS = ["producer", "year", "model", "version", "doors", "seats", "color", "isUsed", "mileage",
                    "no_accident", "origin"]


def _from_other_sightings(name: str) -> str:
    stated = f"SELECT min(o.{name}) FROM stored o WHERE o.url = s.url AND o.{name} IS NOT NULL AND o.extract_date"
    other_day = "(SELECT {pick}(o.extract_date) FROM stored o WHERE o.url = s.url AND o.{name} IS NOT NULL {side})"
    earlier = other_day.format(pick="max", name=name, side="AND o.extract_date <= s.extract_date")
    later = other_day.format(pick="min", name=name, side="")
    declared = "s.isUsed IS NULL AND " if name == "no_accident" else ""
    return f"CASE WHEN {declared}s.{name} IS NULL THEN ({stated} = coalesce({earlier}, {later})) END AS {name}"


COMPLETED_LISTINGS_SQL = LISTING_CTES + f""",
fills AS (SELECT s.url, s.extract_date, s AS own, {", ".join(map(_from_other_sightings, _LASTING_DETAILS))} FROM stored s),
completed AS (
  SELECT own.price AS price, own.price_currency AS price_currency, url, extract_date,
    {", ".join(f"coalesce(own.{name}, {name}) AS {name}" for name in _LASTING_DETAILS)},
    list_filter([{", ".join(f"CASE WHEN {name} IS NOT NULL THEN '{name}' END" for name in _LASTING_DETAILS)}],
                lambda x: x IS NOT NULL) AS filled
  FROM fills
),{_listings_of("completed", "completed_typed", "completed_clean", ", filled")}
SELECT CASE WHEN producer <> '' THEN producer END AS producer,
  price, price_currency, year, model, version, doors, seats, color, isUsed, mileage,
  no_accident, origin, url, extract_date, mileage_unit, price_PLN, filled
FROM ({_priced_rows('completed_clean')})"""

RAW_CSV_EXPORT_SQL = "SELECT * FROM raw_listings"

RATE_PAYLOAD_VALIDATION_SQL = ("WITH " + _PAYLOADS + """
SELECT payload_id, rate_table, verdict, CAST(rates AS INTEGER) AS rates, effective_date
FROM payload_check""")

RATE_TABLE_RATES_SQL = ("WITH " + _PAYLOADS + "," + _current_rates("a")
                        + "\nSELECT * FROM rates_a")

_RATE_HISTORY = """
dated AS (
  SELECT *, TRY_CAST(effective_date AS DATE) AS eff_day FROM payload_check
  WHERE verdict IN ('ok', 'no_mid') AND regexp_matches(effective_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
),
latest_dated AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rate_table, eff_day
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM dated WHERE eff_day IS NOT NULL) WHERE rn = 1
),
history AS (
  SELECT l.rate_table, l.eff_day AS effective_date, e.code, e.mid
  FROM latest_dated l JOIN payload_entries e USING (payload_id)
  WHERE e.mid IS NOT NULL
)"""

RATE_HISTORY_CTES = "WITH " + _PAYLOADS + "," + _RATE_HISTORY

RATE_HISTORY_SQL = RATE_HISTORY_CTES + "\nSELECT * FROM history"

RATE_DAILY_CHANGES_SQL = RATE_HISTORY_CTES + """
SELECT code, effective_date, mid,
  lag(effective_date) OVER w AS previous_date,
  lag(mid) OVER w AS previous_mid,
  100.0 * (mid - lag(mid) OVER w) / lag(mid) OVER w AS change_pct
FROM history WHERE rate_table = 'a'
WINDOW w AS (PARTITION BY code ORDER BY effective_date)"""

BAD_LISTING_QUARANTINE_SQL = ("WITH " + _PAYLOADS + "," + _current_rates("a") + """,
flagged AS (
  SELECT r.*, list_filter([
    CASE WHEN producer IS NULL THEN 'no_title' END,
    CASE WHEN price IS NULL OR NOT regexp_matches(price, '[0-9]') THEN 'price_no_digits' END,
    CASE WHEN year IS NULL OR NOT regexp_matches(regexp_replace(year, """ + _EDGE_SPACE + """, '', 'g'), '^[+-]?[0-9]+$')
              OR TRY_CAST(regexp_replace(year, """ + _EDGE_SPACE + """, '', 'g') AS INTEGER) IS NULL
         THEN 'year_not_integer' END,
    CASE WHEN mileage IS NULL OR NOT regexp_matches(mileage, '[0-9]') THEN 'mileage_no_digits' END,
    CASE WHEN price_currency IS NULL THEN 'missing_currency' END,
    CASE WHEN price_currency IS NOT NULL AND price_currency <> 'PLN'
              AND price_currency NOT IN (SELECT code FROM rates_a WHERE code IS NOT NULL)
         THEN 'unknown_currency' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM raw_listings r
)
SELECT * FROM flagged WHERE len(reasons) > 0""")
