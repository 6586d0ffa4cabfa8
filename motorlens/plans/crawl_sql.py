"""Check SQL (DuckDB dialect) for crawl jobs that need no HTML parsing."""

_DAY = "CAST(timezone('UTC', fetched_at) AS DATE)"
_KIND = ("CASE WHEN contains(url, '/osobowe?page=') THEN 'search' "
         "WHEN contains(url, '/osobowe/oferta/') THEN 'offer' ELSE 'other' END")

CRAWL_FETCH_HEALTH_SQL = f"""
SELECT {_DAY} AS fetch_date, {_KIND} AS kind, count(*) AS fetches,
  count(*) FILTER (WHERE html IS NULL) AS failed,
  count(*) FILTER (WHERE html = '') AS empty,
  count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS non_200,
  count(DISTINCT url) AS urls
FROM html_pages GROUP BY 1, 2"""

REPEATED_LANDINGS_SQL = """
SELECT url, count(*) AS fetches,
  count(*) FILTER (WHERE html IS NOT NULL AND html <> '') AS successes,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
  coalesce(count(DISTINCT html) FILTER (WHERE html IS NOT NULL AND html <> '') > 1, false) AS changed
FROM html_pages GROUP BY url HAVING count(*) >= 2"""

PAGE_FRONTIER_SQL = """
WITH pages AS (SELECT range AS page FROM range(1, 8501)),
landed AS (SELECT DISTINCT url FROM html_pages WHERE http_status = 200 AND length(html) > 0)
SELECT p.page, 'https://cars.example/osobowe?page=' || CAST(p.page AS VARCHAR) AS url,
  l.url IS NOT NULL AS landed
FROM pages p LEFT JOIN landed l ON l.url = 'https://cars.example/osobowe?page=' || CAST(p.page AS VARCHAR)"""
