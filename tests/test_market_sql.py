"""Market, history, quality and crawl-health jobs against their check SQL."""

import pytest

from motorlens.plans import crawl, crawl_sql, listings_sql, market, market_sql, rates
from tests.compare import assert_same_rows

CASES = [
    (market.cheapest_per_model_top3, market_sql.CHEAPEST_PER_MODEL_TOP3_SQL),
    (market.price_rank_in_model, market_sql.PRICE_RANK_IN_MODEL_SQL),
    (market.used_vs_new_gap, market_sql.USED_VS_NEW_GAP_SQL),
    (market.accident_free_premium, market_sql.ACCIDENT_FREE_PREMIUM_SQL),
    (market.origin_mix, market_sql.ORIGIN_MIX_SQL),
    (market.mileage_band_price_pivot, market_sql.MILEAGE_BAND_PRICE_PIVOT_SQL),
    (market.top_producers, market_sql.TOP_PRODUCERS_SQL),
    (market.price_by_year_rollup, market_sql.PRICE_BY_YEAR_ROLLUP_SQL),
    (market.depreciation_curve, market_sql.DEPRECIATION_CURVE_SQL),
    (market.price_percentiles_by_model, market_sql.PRICE_PERCENTILES_BY_MODEL_SQL),
    (market.price_outliers, market_sql.PRICE_OUTLIERS_SQL),
    (market.duplicate_offer_groups, market_sql.DUPLICATE_OFFER_GROUPS_SQL),
    (market.daily_market_summary, market_sql.DAILY_MARKET_SUMMARY_SQL),
    (market.price_index_monthly, market_sql.PRICE_INDEX_MONTHLY_SQL),
    (market.partition_layout_stats, market_sql.PARTITION_LAYOUT_STATS_SQL),
    (market.currency_mix, market_sql.CURRENCY_MIX_SQL),
    (market.attribute_value_counts, market_sql.ATTRIBUTE_VALUE_COUNTS_SQL),
    (market.producer_model_catalog, market_sql.PRODUCER_MODEL_CATALOG_SQL),
    (market.raw_listing_quality, market_sql.RAW_LISTING_QUALITY_SQL),
    (market.title_model_mismatch, market_sql.TITLE_MODEL_MISMATCH_SQL),
    (market.offer_price_history, market_sql.OFFER_PRICE_HISTORY_SQL),
    (market.price_drops, market_sql.PRICE_DROPS_SQL),
    (market.offer_lifecycle, market_sql.OFFER_LIFECYCLE_SQL),
    (market.daily_offer_flow, market_sql.DAILY_OFFER_FLOW_SQL),
    (market.asof_price_conversion, market_sql.ASOF_PRICE_CONVERSION_SQL),
    (market.approx_distinct_offers, market_sql.APPROX_DISTINCT_OFFERS_SQL),
    (market.approx_top_models, market_sql.APPROX_TOP_MODELS_SQL),
    (market.time_on_market_by_model, market_sql.TIME_ON_MARKET_BY_MODEL_SQL),
    (market.price_cut_share_by_model, market_sql.PRICE_CUT_SHARE_BY_MODEL_SQL),
    (market.fx_effect_by_currency, market_sql.FX_EFFECT_BY_CURRENCY_SQL),
    (market.offer_detail_changes, market_sql.OFFER_DETAIL_CHANGES_SQL),
    (crawl.crawl_fetch_health, crawl_sql.CRAWL_FETCH_HEALTH_SQL),
    (crawl.repeated_landings, crawl_sql.REPEATED_LANDINGS_SQL),
    (crawl.page_frontier, crawl_sql.PAGE_FRONTIER_SQL),
    (rates.rate_payload_validation, listings_sql.RATE_PAYLOAD_VALIDATION_SQL),
    (rates.rate_table_rates, listings_sql.RATE_TABLE_RATES_SQL),
    (rates.rate_history, listings_sql.RATE_HISTORY_SQL),
    (rates.rate_daily_changes, listings_sql.RATE_DAILY_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES[:25], ids=[c[0].__name__ for c in CASES[:25]])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    import os
    d = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, d), d, sql)


def test_running_counts_span_tasks(spark):
    """A group split over many range partitions still gets exact counts."""
    from motorlens.operators.market import counts_below
    rows = [("hot", float(p), 1 + p % 3) for p in range(400)] + [("cold", 5.0, 2), ("cold", 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w bigint")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r.g, r.v): (r.below, r.total) for r in counts_below(df, ["g"], "v", "w").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want = {}
    for g, v, _ in rows:
        same = [(v2, w2) for g2, v2, w2 in rows if g2 == g]
        want[(g, v)] = (sum(w2 for v2, w2 in same if v2 < v), sum(w2 for _, w2 in same))
    assert got == want
