"""Check SQL (DuckDB dialect) for the final results of the streaming jobs.

A stream's final result must equal the batch answer over all landed
input, whatever the arrival order, so these restate the batch queries.
"""

from motorlens.plans.crawl_sql import CRAWL_FETCH_HEALTH_SQL
from motorlens.plans.listings_sql import CONVERT_PRICES_SQL, LISTING_CTES, RATE_TABLE_RATES_SQL
from motorlens.plans.market_sql import PRICE_DROPS_SQL

STREAMING_LISTING_INGEST_SQL = "WITH rows AS (" + CONVERT_PRICES_SQL + ") SELECT DISTINCT * FROM rows"

STREAMING_CRAWL_HEALTH_SQL = CRAWL_FETCH_HEALTH_SQL

STREAMING_PRICE_DROP_ALERTS_SQL = PRICE_DROPS_SQL

STREAMING_RATE_UPDATES_SQL = RATE_TABLE_RATES_SQL

STREAMING_DAILY_PRODUCER_COUNTS_SQL = LISTING_CTES + """
SELECT CAST(extract_date AS DATE) AS extract_date, producer, count(*) AS rows,
  count(DISTINCT url) AS urls
FROM clean GROUP BY 1, 2"""
