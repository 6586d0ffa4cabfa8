"""Dashboard reports over curated listings for one :class:`ReportFilter`.

Reports are computed on typed columns and formatted last.  None of them
collects to the driver: minima are scalar subqueries that Spark runs
once, with partial aggregation, before the filtering scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.columns import whole_number_text
from motorlens.operators.criteria import ReportFilter


def offer_display(listings: DataFrame) -> DataFrame:
    """The report's display form of each listing row.

    mileage is the number in plain digits, a space and the unit; price is
    the PLN price rounded and grouped, followed by ' PLN'.  A NULL part
    makes the whole column NULL.
    """
    return listings.select(
        "producer", "model", "version",
        F.col("year").alias("production_year"),
        F.concat(F.col("mileage").cast("string"), F.lit(" "), F.col("mileage_unit")).alias("mileage"),
        F.concat(whole_number_text("price_PLN"), F.lit(" PLN")).alias("price"),
        "url",
    )


def matching_offers(listings: DataFrame, f: ReportFilter) -> DataFrame:
    """Every row passing the full filter, in display form, no order or limit."""
    return offer_display(f.by_all(listings))


def offer_count(listings: DataFrame, f: ReportFilter) -> DataFrame:
    """One row: the number of rows passing the full filter."""
    return f.by_all(listings).agg(F.count(F.lit(1)).alias("offer_count"))


def model_statistics(listings: DataFrame, f: ReportFilter, formatted: bool = True) -> DataFrame:
    """Year range, PLN price statistics and count for the chosen model."""
    stats = (
        f.by_all(listings)
        .groupBy("producer", "model")
        .agg(
            F.max("year").alias("max_year"),
            F.min("year").alias("min_year"),
            F.avg("price_PLN").alias("avg_price"),
            F.max("price_PLN").alias("max_price"),
            F.min("price_PLN").alias("min_price"),
            F.count(F.lit(1)).alias("advertisements_amount"),
        )
    )
    if not formatted:
        return stats
    return stats.select(
        "producer", "model", "max_year", "min_year",
        *[whole_number_text(c).alias(c) for c in
          ("avg_price", "max_price", "min_price", "advertisements_amount")],
    )


def _price_stats(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.avg("price_PLN").alias("avg_price"),
        F.max("price_PLN").alias("max_price"),
        F.min("price_PLN").alias("min_price"),
        F.count(F.lit(1)).alias("advertises_amount"),
    )


def compare_producers(listings: DataFrame, f: ReportFilter, formatted: bool = True) -> DataFrame:
    """Price statistics of every producer under the year and price bounds."""
    stats = _price_stats(f.by_price(f.by_year(listings)), "producer")
    if not formatted:
        return stats
    return stats.select(
        "producer",
        *[whole_number_text(c).alias(c) for c in
          ("avg_price", "max_price", "min_price", "advertises_amount")],
    )


def compare_models(listings: DataFrame, f: ReportFilter) -> DataFrame:
    """Numeric price statistics of each model of the chosen producer."""
    return _price_stats(f.by_price(f.by_producer(f.by_year(listings))), "model")


def lowest_by(listings: DataFrame, f: ReportFilter, column: str) -> DataFrame:
    """Rows passing the full filter whose ``column`` equals its minimum.

    All ties and repeated rows are kept; NULLs never match, so an
    all-NULL or empty selection gives no rows.
    """
    passing = f.by_all(listings)
    lowest = passing.agg(F.min(column)).scalar()
    return offer_display(passing.where(F.col(column) == lowest))


def lowest_price_offers(listings: DataFrame, f: ReportFilter) -> DataFrame:
    return lowest_by(listings, f, "price_PLN")


def lowest_mileage_offers(listings: DataFrame, f: ReportFilter) -> DataFrame:
    """Lowest mileage number, whatever its unit says."""
    return lowest_by(listings, f, "mileage")


REPORT_NAMES = [
    "model_statistics", "lowest_price", "lowest_mileage", "compare_models",
    "matching_offers",
]


def report_set(listings: DataFrame, f: ReportFilter) -> dict[str, DataFrame]:
    """The five dashboard reports for one filter."""
    return {
        "model_statistics": model_statistics(listings, f),
        "lowest_price": lowest_price_offers(listings, f),
        "lowest_mileage": lowest_mileage_offers(listings, f),
        "compare_models": compare_models(listings, f),
        "matching_offers": matching_offers(listings, f),
    }
