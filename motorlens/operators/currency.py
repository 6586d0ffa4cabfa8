"""Prices in PLN from exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.columns import date_text_to_date
from motorlens.operators.joins import broadcast_if_small

HOME_CURRENCY = "PLN"


def convert_prices(listings: DataFrame, rates: DataFrame,
                   home_currency: str = HOME_CURRENCY) -> DataFrame:
    """Append ``price_PLN`` using one rate table (``code``, ``mid``).

    The price itself when the currency is exactly the home currency;
    otherwise price times the mid of the rate whose code equals the
    currency exactly.  No rate, a NULL mid or a NULL price give NULL.
    The row count is unchanged: rate codes are unique in a valid table.
    """
    cols = listings.columns
    rate = broadcast_if_small(
        rates.select(F.col("code").alias("_code"), F.col("mid").alias("_mid"))
    )
    joined = listings.join(rate, listings["price_currency"] == rate["_code"], "left")
    price_pln = F.when(
        F.col("price_currency") == F.lit(home_currency), F.col("price").cast("double")
    ).otherwise(F.col("price") * F.col("_mid"))
    return joined.select(*cols, price_pln.alias("price_PLN"))


def convert_prices_asof(listings: DataFrame, history: DataFrame,
                        home_currency: str = HOME_CURRENCY,
                        extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Price in PLN at the rate effective on each offer's crawl day.

    ``history`` has ``code``, ``effective_date`` (date) and ``mid`` of one
    rate table.  ``extra_columns`` of the input are carried along.  For a
    foreign currency the rate is the history row with the same code and the
    greatest effective date not after the row's extract_date; ``rate_date``
    is that date.  Rows without a readable extract_date get no rate.

    The history is laid out as one row per currency and calendar day, which
    offers join by equality; it is broadcast when it is small enough.
    """
    # One row per currency and calendar day, up to the newest rate's day; later
    # days use that one.  This depends on the rates alone, so its size can be
    # checked without reading a listing.
    newest = history.agg(F.max("effective_date").alias("d")).select("d").scalar()
    following = F.lead("effective_date").over(Window.partitionBy("code").orderBy("effective_date"))
    daily = (
        history.select(F.col("code").alias("_code"), F.col("effective_date").alias("rate_date"),
                       F.col("mid").alias("_mid"), following.alias("_next"), newest.alias("_newest"))
        .select("_code", "rate_date", "_mid", F.explode(F.sequence(
            "rate_date", F.coalesce(F.date_sub("_next", 1), "_newest"))).alias("_day"))
    )
    joined = listings.withColumn("_row_day", F.least(date_text_to_date("extract_date"), newest)).join(
        broadcast_if_small(daily),
        (F.col("price_currency") == F.col("_code")) & (F.col("_row_day") == F.col("_day"))
        & (F.col("price_currency") != F.lit(home_currency)) & date_text_to_date("extract_date").isNotNull(),
        "left",
    )
    is_home = F.col("price_currency") == F.lit(home_currency)
    return joined.select(
        "url", "extract_date", "price", "price_currency", *extra_columns,
        F.when(~is_home, F.col("rate_date")).alias("rate_date"),
        F.when(is_home, F.col("price").cast("double"))
        .otherwise(F.col("price") * F.col("_mid")).alias("price_pln_asof"),
    )


def fx_effect_by_currency(priced: DataFrame, history: DataFrame,
                          home_currency: str = HOME_CURRENCY) -> DataFrame:
    """How far today's rate moves converted prices from the crawl-day rate.

    Over foreign-currency rows priced both ways: rows, the mean PLN price
    at today's rate and at the crawl-day rate, and the mean relative
    difference in percent.
    """
    both = convert_prices_asof(priced, history, home_currency, extra_columns=("price_PLN",))
    both = both.where((F.col("price_currency") != F.lit(home_currency))
                      & F.col("price_PLN").isNotNull() & (F.col("price_pln_asof") > 0))
    return both.groupBy("price_currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("price_PLN").alias("avg_pln_today"),
        F.avg("price_pln_asof").alias("avg_pln_crawl_day"),
        F.avg(F.lit(100.0) * (F.col("price_PLN") - F.col("price_pln_asof")) / F.col("price_pln_asof"))
        .alias("avg_diff_pct"),
    )
