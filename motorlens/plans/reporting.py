"""Dashboard report jobs and their batch forms over saved searches."""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.operators import reports, saved_searches, suggestions
from motorlens.operators.criteria import ReportFilter
from motorlens.plans.listings import cleaned_listings, curated_listings, listing_etl
from motorlens.session import shared_dir
from motorlens.sources import tables
from motorlens.sources.curated import read_curated
from motorlens.sources.storage import is_committed

# The request the dashboard opens with: the market's largest model.
DASHBOARD_FILTER = ReportFilter(producer="Vendra", model="K2")


def _listings(spark: SparkSession, tables_dir: str, f: ReportFilter | None = None,
              curated_path: str | None = None) -> DataFrame:
    """Curated rows, from the stored dataset at ``curated_path`` if one is given.

    Otherwise they are derived from the landed tables; with a filter, only
    titles of its producer are read.
    """
    if curated_path:
        return read_curated(spark, curated_path)
    return curated_listings(spark, tables_dir, f.producer if f is not None else None)


def offer_display(spark: SparkSession, tables_dir: str, curated_path: str | None = None) -> DataFrame:
    """Every curated offer in display form."""
    return reports.offer_display(_listings(spark, tables_dir, None, curated_path))


def matching_offers(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                    curated_path: str | None = None) -> DataFrame:
    """Offers passing the full filter, in display form."""
    return reports.matching_offers(_listings(spark, tables_dir, f, curated_path), f)


def offer_count(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                curated_path: str | None = None) -> DataFrame:
    """Number of offers passing the full filter."""
    return reports.offer_count(_listings(spark, tables_dir, f, curated_path), f)


def model_statistics(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                     curated_path: str | None = None) -> DataFrame:
    """Year range and formatted price statistics of the chosen model."""
    return reports.model_statistics(_listings(spark, tables_dir, f, curated_path), f)


def compare_producers(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                      curated_path: str | None = None) -> DataFrame:
    """Formatted price statistics of every producer under the year and price bounds."""
    return reports.compare_producers(_listings(spark, tables_dir, None, curated_path), f)


def compare_models(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                   curated_path: str | None = None) -> DataFrame:
    """Numeric price statistics of each model of the chosen producer."""
    return reports.compare_models(_listings(spark, tables_dir, f, curated_path), f)


def lowest_price_offers(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                        curated_path: str | None = None) -> DataFrame:
    """The cheapest offers passing the full filter, ties kept."""
    return reports.lowest_price_offers(_listings(spark, tables_dir, f, curated_path), f)


def lowest_mileage_offers(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                          curated_path: str | None = None) -> DataFrame:
    """The lowest-mileage offers passing the full filter, ties kept."""
    return reports.lowest_mileage_offers(_listings(spark, tables_dir, f, curated_path), f)


@contextmanager
def report_session(curated: DataFrame, f: ReportFilter):
    """The five reports of one request over a cached, pre-filtered input.

    The filter is validated first.  Producer, year and price bounds (the
    part shared by all five reports) are applied before caching, so the
    Parquet scan prunes partitions and the cache holds only candidate
    rows.  The cache is released when the block ends.
    """
    f.validate()
    base = f.by_price(f.by_year(f.by_producer(curated))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield reports.report_set(base, f)
    finally:
        base.unpersist()


def report_bundle(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                  curated_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Dashboard entry: the five reports of one request, and how many rows each has.

    Validates the request, reads the curated Parquet dataset at
    ``curated_path`` (the transform job builds one if none is given) and
    writes every report as Parquet to a folder of its own name below
    ``output_path`` (a fresh folder by default).  The row counts are those
    of the written reports.
    """
    f.validate()
    curated = read_curated(spark, curated_path) if curated_path else listing_etl(spark, tables_dir)
    root = output_path or shared_dir(spark, "reports")
    counts = []
    with report_session(curated, f) as report_tables:
        for name, table in report_tables.items():
            table.write.mode("overwrite").parquet(f"{root}/{name}")
            written = spark.read.parquet(f"{root}/{name}")
            counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)


# -- saved searches ----------------------------------------------------------

def saved_search_validation(spark, tables_dir, refused_path: str | None = None) -> DataFrame:
    """Every saved request with valid and the first rule it breaks.

    Refused requests are also written apart with their reason, to
    ``refused_path`` or a fresh folder.
    """
    checked = saved_searches.validate_searches(tables.saved_searches(spark, tables_dir))
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(
        refused_path or shared_dir(spark, "refused-searches"))
    return checked.select("search_id", "valid", "reason")


def saved_search_refusals(spark, tables_dir, output_path: str | None = None) -> DataFrame:
    """Refused saved requests as they were typed, with the first rule each breaks.

    Written as a table of its own, to ``output_path`` or a fresh folder.
    """
    path = output_path or shared_dir(spark, "refused-searches")
    saved_searches.refused_searches(tables.saved_searches(spark, tables_dir)).drop("valid").write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def search_name_suggestions(spark, tables_dir) -> DataFrame:
    """The closest producer and model on sale for saved requests that name none."""
    return suggestions.suggest_names(tables.saved_searches(spark, tables_dir),
                                     suggestions.name_catalogue(cleaned_listings(spark, tables_dir)))


def saved_search_counts(spark, tables_dir) -> DataFrame:
    """Offer count of every valid saved search."""
    return saved_searches.search_counts(
        _listings(spark, tables_dir), tables.saved_searches(spark, tables_dir))


def saved_search_model_stats(spark, tables_dir) -> DataFrame:
    """Numeric model statistics of every valid saved search with matches."""
    return saved_searches.search_model_stats(
        _listings(spark, tables_dir), tables.saved_searches(spark, tables_dir))


def saved_search_cheapest(spark, tables_dir) -> DataFrame:
    """Offer urls at the lowest matching price of every valid saved search."""
    return saved_searches.search_cheapest(
        _listings(spark, tables_dir), tables.saved_searches(spark, tables_dir))


def _stored_listings(spark, tables_dir, curated_path: str | None) -> DataFrame:
    """The dataset at ``curated_path``; the transform job builds it first if none is stored."""
    if curated_path and is_committed(spark, curated_path):
        return read_curated(spark, curated_path)
    return listing_etl(spark, tables_dir, curated_path)


def saved_search_reports(spark, tables_dir, curated_path: str | None = None) -> DataFrame:
    """How many rows each of the five reports has for every valid saved request.

    All are answered from the one dataset stored at ``curated_path``, which is
    only written when it doesn't exist.  :func:`reports_of_search` gives the
    report tables themselves.
    """
    return saved_searches.search_report_sizes(
        _stored_listings(spark, tables_dir, curated_path), tables.saved_searches(spark, tables_dir))


def reports_of_search(spark, tables_dir, search_id: int,
                      curated_path: str | None = None) -> dict[str, DataFrame]:
    """The five report tables of one saved request.

    Raises ``LookupError`` for an unknown request and ``InvalidFilter`` for one
    that the report form refuses.
    """
    asked = tables.saved_searches(spark, tables_dir).where(F.col("search_id") == search_id).select(
        *ReportFilter.__dataclass_fields__).first()
    if asked is None:
        raise LookupError(f"no saved search {search_id}")
    f = ReportFilter(**asked.asDict()).validate()
    return reports.report_set(_stored_listings(spark, tables_dir, curated_path), f)


def compare_producers_numeric(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                              curated_path: str | None = None) -> DataFrame:
    """Producer price statistics under the year and price bounds, as numbers.

    The same groups as :func:`compare_producers`, unformatted, so that
    callers can sort by price.
    """
    return reports.compare_producers(_listings(spark, tables_dir, None, curated_path), f, formatted=False)


def model_statistics_numeric(spark, tables_dir, f: ReportFilter = DASHBOARD_FILTER,
                             curated_path: str | None = None) -> DataFrame:
    """Year range, price statistics and count of the chosen model, as numbers."""
    return reports.model_statistics(_listings(spark, tables_dir, f, curated_path), f, formatted=False)
