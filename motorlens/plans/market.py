"""Market analytics jobs over the curated listings and the raw sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlens.operators import currency, details, history, market, quality, shortlist, similarity, sketches
from motorlens.operators.currency import convert_prices_asof
from motorlens.operators.price_drivers import price_drivers as _drivers
from motorlens.plans.listings import cleaned_listings, curated_listings, priced_listings
from motorlens.session import written_once
from motorlens.sources import rates, tables


def _curated(spark, tables_dir):
    return curated_listings(spark, tables_dir)


def _raw(spark, tables_dir):
    return tables.raw_listings(spark, tables_dir)


def cheapest_per_model_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three cheapest offers (dense rank) of every producer and model."""
    return market.cheapest_per_model_top3(_curated(spark, tables_dir))


def price_rank_in_model(spark, tables_dir) -> DataFrame:
    """Percent rank of each offer's PLN price within its model."""
    return market.price_rank_in_model(_curated(spark, tables_dir))


def used_vs_new_gap(spark, tables_dir) -> DataFrame:
    """Mean PLN price of new against used offers per model."""
    return market.used_vs_new_gap(_curated(spark, tables_dir))


def accident_free_premium(spark, tables_dir) -> DataFrame:
    """Mean PLN price of declared accident-free offers against the rest per model."""
    return market.accident_free_premium(_curated(spark, tables_dir))


def origin_mix(spark, tables_dir) -> DataFrame:
    """Country-of-origin mix of each producer's offers."""
    return market.origin_mix(_curated(spark, tables_dir))


def mileage_band_price_pivot(spark, tables_dir) -> DataFrame:
    """Mean PLN price per producer across kilometre bands."""
    return market.mileage_band_price_pivot(_curated(spark, tables_dir))


def top_producers(spark, tables_dir) -> DataFrame:
    """The ten producers with the most distinct offers, ties kept."""
    return market.top_producers(_curated(spark, tables_dir))


def price_by_year_rollup(spark, tables_dir) -> DataFrame:
    """Counts and mean prices by producer, model and year with subtotals."""
    return market.price_by_year_rollup(_curated(spark, tables_dir))


def depreciation_curve(spark, tables_dir) -> DataFrame:
    """Median PLN price by vehicle age per model."""
    return market.depreciation_curve(_curated(spark, tables_dir))


def price_percentiles_by_model(spark, tables_dir) -> DataFrame:
    """Exact nearest-rank 10th, 50th and 90th percentile prices per model."""
    return market.price_percentiles_by_model(_curated(spark, tables_dir))


def price_outliers(spark, tables_dir) -> DataFrame:
    """Offers priced far outside their model's interquartile range."""
    return market.price_outliers(_curated(spark, tables_dir))


def duplicate_offer_groups(spark, tables_dir) -> DataFrame:
    """Identical vehicle descriptions posted under several urls."""
    return market.duplicate_offer_groups(_curated(spark, tables_dir))


def daily_market_summary(spark, tables_dir) -> DataFrame:
    """Offers and mean PLN price per crawl day and producer."""
    return market.daily_market_summary(_curated(spark, tables_dir))


def price_index_monthly(spark, tables_dir) -> DataFrame:
    """Chained monthly price index from repeat-priced offers."""
    return market.price_index_monthly(_curated(spark, tables_dir))


def partition_layout_stats(spark, tables_dir) -> DataFrame:
    """Rows per (year, producer) partition of the curated dataset."""
    return quality.partition_layout_stats(_curated(spark, tables_dir))


def currency_mix(spark, tables_dir) -> DataFrame:
    """Offers per quoted currency and how many were converted to PLN."""
    return quality.currency_mix(priced_listings(spark, tables_dir))


def attribute_value_counts(spark, tables_dir) -> DataFrame:
    """Value frequencies of the descriptive attributes."""
    return quality.attribute_value_counts(cleaned_listings(spark, tables_dir))


def producer_model_catalog(spark, tables_dir) -> DataFrame:
    """Producer, model and version combinations with volume and span."""
    return quality.producer_model_catalog(cleaned_listings(spark, tables_dir))


def raw_listing_quality(spark, tables_dir) -> DataFrame:
    """Column quality profile of the raw records."""
    return quality.raw_listing_quality(_raw(spark, tables_dir))


def title_model_mismatch(spark, tables_dir) -> DataFrame:
    """Raw records whose model is not a word of the title."""
    return quality.title_model_mismatch(_raw(spark, tables_dir))


def offer_price_history(spark, tables_dir) -> DataFrame:
    """Validity intervals of each offer's asking price."""
    return history.offer_price_history(_raw(spark, tables_dir))


def price_drops(spark, tables_dir) -> DataFrame:
    """Every price cut between consecutive priced crawl days."""
    return history.price_drops(_raw(spark, tables_dir))


def offer_lifecycle(spark, tables_dir) -> DataFrame:
    """First and last sighting, days seen and whether still listed."""
    return history.offer_lifecycle(_raw(spark, tables_dir))


def daily_offer_flow(spark, tables_dir) -> DataFrame:
    """Offers seen, new and last seen per crawl day."""
    return history.daily_offer_flow(_raw(spark, tables_dir))


def asof_price_conversion(spark, tables_dir) -> DataFrame:
    """Prices converted at the rate effective on each crawl day."""
    hist = rates.rate_history(tables.rate_payloads(spark, tables_dir)).where("rate_table = 'a'")
    return convert_prices_asof(cleaned_listings(spark, tables_dir), hist)


def approx_price_quantiles(spark, tables_dir) -> DataFrame:
    """Approximate median and 90th percentile PLN price per producer."""
    return sketches.approx_price_quantiles(_curated(spark, tables_dir))


def approx_distinct_offers(spark, tables_dir) -> DataFrame:
    """Approximate distinct offers per producer and month."""
    return sketches.approx_distinct_offers(_curated(spark, tables_dir))


def approx_top_models(spark, tables_dir) -> DataFrame:
    """The twenty most-listed producer and model pairs."""
    return sketches.approx_top_models(_curated(spark, tables_dir))


def stratified_offer_sample(spark, tables_dir) -> DataFrame:
    """About one percent of each producer's distinct offers, at least one."""
    return sketches.stratified_offer_sample(_curated(spark, tables_dir))


def time_on_market_by_model(spark, tables_dir) -> DataFrame:
    """Median and mean days listed of offers no longer online, per model."""
    return history.time_on_market_by_model(_raw(spark, tables_dir), cleaned_listings(spark, tables_dir))


def price_cut_share_by_model(spark, tables_dir) -> DataFrame:
    """Share of each model's offers that cut their price at least once."""
    return history.price_cut_share_by_model(_raw(spark, tables_dir), cleaned_listings(spark, tables_dir))


def fx_effect_by_currency(spark, tables_dir) -> DataFrame:
    """Difference between today's-rate and crawl-day-rate PLN prices per currency."""
    hist = rates.rate_history(tables.rate_payloads(spark, tables_dir)).where("rate_table = 'a'")
    return currency.fx_effect_by_currency(priced_listings(spark, tables_dir), hist)


def price_drivers(spark, tables_dir) -> DataFrame:
    """What age, mileage and a clean record each do to a producer's prices."""
    return _drivers(_curated(spark, tables_dir))


def offer_detail_changes(spark, tables_dir) -> DataFrame:
    """Every change of an offer's vehicle details between two sightings."""
    return details.detail_changes(cleaned_listings(spark, tables_dir))


def current_prices(spark, tables_dir) -> DataFrame:
    """The newest priced sighting of every offer with a price above zero."""
    return similarity.current_offers(_curated(spark, tables_dir)).where("price_PLN > 0")


def unbeaten_offers(spark, tables_dir) -> DataFrame:
    """A buyer's shortlist: current offers that no other of their model beats."""
    return shortlist.unbeaten_offers(written_once(current_prices(spark, tables_dir), "current-offers"))
