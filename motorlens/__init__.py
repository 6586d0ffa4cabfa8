"""motorlens: Spark jobs for a used-car classifieds crawl.

The package turns landed web pages and exchange-rate responses into a
curated, partitioned table of offers priced in PLN, and answers reports
and market analytics over it.  Every job is a DataFrame transformation
that Spark plans and distributes; Python code runs inside tasks only to
parse HTML.

Layout:

* ``sources``    reading and writing tables (raw CSV, curated Parquet, rates)
* ``functions``  column expressions and the per-page HTML helper
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, currency,
                 filters, reports, history, market statistics, learning)
* ``plans``      whole jobs that read the landed tables by path
* ``streaming``  Structured Streaming versions of the ingest and alert jobs
"""

__version__ = "0.1.0"
