"""Replacing the stored dataset, and listings with empty strings."""

import os
import tempfile

import pytest

from motorlens.plans import crawl, listings, refresh, reporting
from motorlens.schemas import RAW_LISTING_SCHEMA
from motorlens.sources import tables
from tests.compare import rows_of


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_refresh_replaces_the_dataset_only_when_complete(spark, sf_tiny, folder):
    stored = f"{folder}/curated"
    extracted = crawl.crawl_extract(spark, sf_tiny).where("producer is not null and producer != ''").count()
    first = rows_of(refresh.market_refresh(spark, sf_tiny, stored))
    assert len(first) == extracted > 0
    pages, payloads = tables.html_pages(spark, sf_tiny), tables.rate_payloads(spark, sf_tiny)
    with pytest.raises(listings.NoValidRates):
        refresh.run_market_refresh(spark, pages, payloads.where("rate_table != 'a'"), stored, f"{folder}/work")
    assert sorted(os.listdir(folder)) == ["curated"]
    # Nothing of the old dataset is left in the new one, which the reports can read.
    few = pages.where("url not like '%oferta%' or fetch_id % 2 = 0")
    second = refresh.run_market_refresh(spark, few, payloads, stored, f"{folder}/work")
    assert 0 < second.count() < len(first)
    assert reporting.offer_display(spark, sf_tiny, stored).count() == second.count()


def test_empty_strings_count_as_missing_from_tables_and_from_the_dataset(spark, sf_tiny, folder):
    def row(title, model, version):
        return (title, "45 900", "PLN", "2018", model, version, "", "5", None, "", "10 km", "", "", "u", "2024-01-01")

    raw = [row("Vendra K2", "K2", ""), row("Vendra K2", "", None), row("", "K2", "x"), row(" Vendra", "K2", "x")]
    spark.createDataFrame(raw, RAW_LISTING_SCHEMA).write.parquet(f"{folder}/raw_listings.parquet")
    tables.rate_payloads(spark, sf_tiny).write.parquet(f"{folder}/rate_payloads.parquet")
    stored = listings.listing_etl(spark, folder, f"{folder}/curated")
    derived = listings.curated_listings(spark, folder)
    assert sorted(map(str, rows_of(stored))) == sorted(map(str, rows_of(derived)))
    assert derived.count() == 3 and derived.where("model = 'N/A'").count() == 1
    for report in (reporting.compare_producers, reporting.compare_models, reporting.lowest_price_offers,
                   reporting.lowest_mileage_offers, reporting.offer_display, reporting.matching_offers):
        assert sorted(map(str, rows_of(report(spark, folder)))) == sorted(
            map(str, rows_of(report(spark, folder, curated_path=f"{folder}/curated"))))
