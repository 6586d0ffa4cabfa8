"""Reports of saved requests, against the reports run one request at a time."""

import itertools
import random
import tempfile

import pytest

from motorlens.operators.criteria import InvalidFilter
from motorlens.operators.reports import report_set
from motorlens.plans import reporting
from motorlens.sources import tables

LISTINGS = ("producer string, model string, version string, year int, mileage bigint, mileage_unit string, "
            "price_PLN double, url string")
SEARCHES = ("search_id bigint, producer string, model string, min_year bigint, max_year bigint, "
            "min_price bigint, max_price bigint")


def test_one_stored_dataset_serves_all_requests(spark, sf_tiny):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/curated"
    sizes = {(r.search_id, r.report): r.rows for r in reporting.saved_search_reports(spark, sf_tiny, path).collect()}
    before = {f for f in spark.read.parquet(path).inputFiles()}
    counts = reporting.saved_search_counts(spark, sf_tiny).collect()
    assert counts and all(sizes[r.search_id, "matching_offers"] == r.offer_count for r in counts)
    chosen = max(counts, key=lambda r: r.offer_count).search_id
    for name, report in reporting.reports_of_search(spark, sf_tiny, chosen, path).items():
        assert report.count() == sizes[chosen, name]
    assert {f for f in spark.read.parquet(path).inputFiles()} == before
    with pytest.raises(LookupError):
        reporting.reports_of_search(spark, sf_tiny, -1, path)
    refused = reporting.saved_search_refusals(spark, sf_tiny).first()
    with pytest.raises(InvalidFilter):
        reporting.reports_of_search(spark, sf_tiny, refused.search_id, path)
    assert tables.saved_searches(spark, sf_tiny).count() >= len(counts)
