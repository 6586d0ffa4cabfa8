"""Whole jobs over the landed tables.

Each public function takes a SparkSession and the folder that holds the
landed tables (``html_pages``, ``raw_listings``, ``rate_payloads``,
``saved_searches``) and returns a DataFrame.  Jobs that write data use a
fresh folder below the session's checkpoint root.
"""
