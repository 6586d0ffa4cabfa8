"""Report and transform jobs against their check SQL."""

import pytest

from motorlens.plans import listings, listings_sql, reporting, reporting_sql
from motorlens.sources import rates, tables
from tests.compare import assert_same_rows

CASES = [
    (listings.clean_listings, listings_sql.CLEAN_LISTINGS_SQL),
    (listings.convert_prices, listings_sql.CONVERT_PRICES_SQL),
    (listings.raw_csv_export, listings_sql.RAW_CSV_EXPORT_SQL),
    (listings.bad_listing_quarantine, listings_sql.BAD_LISTING_QUARANTINE_SQL),
    (reporting.offer_display, reporting_sql.OFFER_DISPLAY_SQL),
    (reporting.matching_offers, reporting_sql.MATCHING_OFFERS_SQL),
    (reporting.offer_count, reporting_sql.OFFER_COUNT_SQL),
    (reporting.model_statistics, reporting_sql.MODEL_STATISTICS_SQL),
    (reporting.compare_producers, reporting_sql.COMPARE_PRODUCERS_SQL),
    (reporting.compare_models, reporting_sql.COMPARE_MODELS_SQL),
    (reporting.lowest_price_offers, reporting_sql.LOWEST_PRICE_OFFERS_SQL),
    (reporting.lowest_mileage_offers, reporting_sql.LOWEST_MILEAGE_OFFERS_SQL),
    (reporting.compare_producers_numeric, reporting_sql.COMPARE_PRODUCERS_NUMERIC_SQL),
    (reporting.model_statistics_numeric, reporting_sql.MODEL_STATISTICS_NUMERIC_SQL),
    (reporting.saved_search_validation, reporting_sql.SAVED_SEARCH_VALIDATION_SQL),
    (reporting.saved_search_counts, reporting_sql.SAVED_SEARCH_COUNTS_SQL),
    (reporting.saved_search_model_stats, reporting_sql.SAVED_SEARCH_MODEL_STATS_SQL),
    (reporting.saved_search_cheapest, reporting_sql.SAVED_SEARCH_CHEAPEST_SQL),
    (reporting.saved_search_refusals, reporting_sql.SAVED_SEARCH_REFUSALS_SQL),
    (reporting.search_name_suggestions, reporting_sql.SEARCH_NAME_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


def test_listing_etl_matches_sql(spark, sf_small):
    assert_same_rows(listings.listing_etl(spark, sf_small), sf_small,
                     listings_sql.CURATED_LISTINGS_SQL)


def test_report_bundle_matches_sql(spark, sf_small):
    assert_same_rows(reporting.report_bundle(spark, sf_small), sf_small,
                     reporting_sql.REPORT_BUNDLE_SQL)


def test_rates_match_sql(spark, sf_small):
    payloads = tables.rate_payloads(spark, sf_small)
    assert_same_rows(rates.validate_payloads(payloads), sf_small,
                     listings_sql.RATE_PAYLOAD_VALIDATION_SQL)
    assert_same_rows(rates.rate_table_rates(payloads, "a"), sf_small,
                     listings_sql.RATE_TABLE_RATES_SQL)
    assert_same_rows(rates.rate_history(payloads), sf_small, listings_sql.RATE_HISTORY_SQL)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_listings_on_other_tables(spark, data_root, sf):
    import os
    d = os.path.join(data_root, sf)
    assert_same_rows(listings.convert_prices(spark, d), d, listings_sql.CONVERT_PRICES_SQL)
    assert_same_rows(reporting.compare_producers(spark, d), d,
                     reporting_sql.COMPARE_PRODUCERS_SQL)
