"""Offer histories over crawl days, from raw sightings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.columns import ascii_digits_to_long, date_text_to_date


def priced_sightings(raw: DataFrame) -> DataFrame:
    """Raw rows with a digit price: url, day, price (bigint), price_currency."""
    return raw.select(
        "url", date_text_to_date("extract_date").alias("day"),
        ascii_digits_to_long("price").alias("price"), "price_currency",
    ).where(F.col("price").isNotNull())


def reduce_day_values(sightings: DataFrame) -> DataFrame:
    """One value per (url, day): the smallest price, then the smallest
    non-NULL currency among rows at that price (NULL if none).

    The reduction is a minimum over (price, currency-is-NULL, currency),
    so it can be applied again to partial results of earlier batches and
    gives the same answer in any order.
    """
    lowest = F.min(F.struct("price", F.col("price_currency").isNull().alias("_nul"),
                            "price_currency"))
    return sightings.groupBy("url", "day").agg(lowest.alias("_v")).select(
        "url", "day", F.col("_v.price").alias("price"),
        F.col("_v.price_currency").alias("price_currency"))


def daily_prices(raw: DataFrame) -> DataFrame:
    """One priced value per (url, crawl day): url, day, price, price_currency.

    A plain aggregation, so an offer sighted very often is reduced
    map-side before any per-offer window.
    """
    return reduce_day_values(priced_sightings(raw))


def offer_price_history(raw: DataFrame) -> DataFrame:
    """Validity intervals of each offer's asking price and currency."""
    days = daily_prices(raw)
    w = Window.partitionBy("url").orderBy("day")
    changed = ~(
        (F.col("price") == F.lag("price").over(w))
        & F.col("price_currency").eqNullSafe(F.lag("price_currency").over(w))
    )
    marked = days.withColumn("_start", F.coalesce(changed, F.lit(True)))
    starts = marked.where("_start").select("url", "day", "price", "price_currency")
    w2 = Window.partitionBy("url").orderBy("day")
    nxt = F.lead("day").over(w2)
    return starts.select(
        "url", F.col("day").alias("valid_from"), nxt.alias("valid_to"),
        "price", "price_currency", nxt.isNull().alias("is_current"),
    )


def price_drops(raw: DataFrame) -> DataFrame:
    """Every price cut between consecutive priced days of an offer, same currency."""
    return price_drops_from_days(daily_prices(raw))


def price_drops_from_days(days: DataFrame) -> DataFrame:
    """Price cuts from per-day values (url, day, price, price_currency)."""
    w = Window.partitionBy("url").orderBy("day")
    return (
        days.select(
            "url", "day", "price", "price_currency",
            F.lag("day").over(w).alias("previous_date"),
            F.lag("price").over(w).alias("previous_price"),
            F.lag("price_currency").over(w).alias("_prev_currency"),
        )
        .where(F.col("previous_date").isNotNull()
               & (F.col("price") < F.col("previous_price"))
               & F.col("price_currency").eqNullSafe(F.col("_prev_currency")))
        .select(
            "url", F.col("day").alias("extract_date"), "previous_date", "previous_price",
            "price", "price_currency", drop_percent().alias("drop_pct"),
        )
    )


def drop_percent() -> Column:
    """A price cut in percent of the previous price."""
    return F.lit(100.0) * (F.col("previous_price") - F.col("price")) / F.col("previous_price")


def offer_spans(raw: DataFrame) -> DataFrame:
    """Per url: first_seen, last_seen (dates) and days_seen."""
    day = date_text_to_date("extract_date")
    return raw.groupBy("url").agg(
        F.min(day).alias("first_seen"), F.max(day).alias("last_seen"),
        F.count_distinct(day).alias("days_seen"),
    )


def offer_lifecycle(raw: DataFrame) -> DataFrame:
    """First and last sighting, days seen, and whether the offer is still listed."""
    latest = raw.agg(F.max(date_text_to_date("extract_date"))).scalar()
    return offer_spans(raw).withColumn("active", F.col("last_seen") == latest)


def daily_offer_flow(raw: DataFrame) -> DataFrame:
    """Per crawl day: offers seen, newly appeared and seen for the last time."""
    spans = offer_spans(raw)
    seen = (
        raw.select(date_text_to_date("extract_date").alias("extract_date"), "url").distinct()
        .groupBy("extract_date").agg(F.count(F.lit(1)).alias("seen_offers"))
    )
    new = spans.groupBy(F.col("first_seen").alias("extract_date")).agg(
        F.count(F.lit(1)).alias("new_offers"))
    last = spans.groupBy(F.col("last_seen").alias("extract_date")).agg(
        F.count(F.lit(1)).alias("last_offers"))
    return (
        seen.join(new, "extract_date", "left").join(last, "extract_date", "left")
        .select("extract_date", "seen_offers",
                F.coalesce("new_offers", F.lit(0)).alias("new_offers"),
                F.coalesce("last_offers", F.lit(0)).alias("last_offers"))
    )


def _url_models(clean: DataFrame) -> DataFrame:
    """Each url's producer and model from its newest sighting."""
    newest = F.max_by(F.struct("producer", "model"), F.struct("extract_date", "producer", "model"))
    return clean.groupBy("url").agg(newest.alias("_pm")).select("url", "_pm.producer", "_pm.model")


def time_on_market_by_model(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """How long offers that are no longer listed stayed online, per model.

    An offer is gone when its last sighting is before the newest crawl
    day; days_listed is the number of days from first to last sighting.
    """
    latest = raw.agg(F.max(date_text_to_date("extract_date"))).scalar()
    gone = (
        offer_spans(raw).where(F.col("last_seen") < latest)
        .withColumn("days_listed", F.datediff("last_seen", "first_seen"))
    )
    return (
        gone.join(_url_models(clean), "url")
        .groupBy("producer", "model")
        .agg(F.count(F.lit(1)).alias("gone_offers"),
             F.median("days_listed").alias("median_days_listed"),
             F.avg("days_listed").alias("avg_days_listed"))
    )


def price_cut_share_by_model(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Share of each model's offers that cut their asking price at least once."""
    cut = price_drops(raw).select("url").distinct().withColumn("_cut", F.lit(1))
    return (
        _url_models(clean).join(cut, "url", "left")
        .groupBy("producer", "model")
        .agg(F.count(F.lit(1)).alias("offers"), F.count("_cut").alias("cut_offers"))
        .withColumn("cut_share", F.col("cut_offers") / F.col("offers"))
    )
