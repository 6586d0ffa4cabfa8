"""The report filter: producer, model, production-year and PLN price bounds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of the report form.
FORM_MIN_YEAR_RANGE = (1900, 2100)
FORM_MAX_YEAR_RANGE = (1900, 2999)


class InvalidFilter(ValueError):
    """The filter would be refused by the report form."""


@dataclass(frozen=True)
class ReportFilter:
    """Parameters of one report request.

    Names match exactly (case and spaces matter).  Years are inclusive.
    ``price_PLN >= min_price`` always applies; the upper bound applies only
    when ``max_price > 0`` and ``max_price > min_price``.  NULL years and
    prices never pass the bounds.
    """

    producer: str
    model: str
    min_year: int = 1900
    max_year: int = 2999
    min_price: int = 0
    max_price: int = 0

    def validate(self) -> "ReportFilter":
        """Raise :class:`InvalidFilter` for a request the form refuses."""
        reason = refusal_reason(self.producer, self.model, self.min_year,
                                self.max_year, self.min_price, self.max_price)
        if reason:
            raise InvalidFilter(f"report filter refused: {reason}")
        return self

    def producer_condition(self) -> Column:
        return F.col("producer") == F.lit(self.producer)

    def model_condition(self) -> Column:
        return self.producer_condition() & (F.col("model") == F.lit(self.model))

    def year_condition(self) -> Column:
        return F.col("year").between(F.lit(self.min_year), F.lit(self.max_year))

    def price_condition(self) -> Column:
        cond = F.col("price_PLN") >= F.lit(self.min_price)
        if self.max_price > 0 and self.max_price > self.min_price:
            cond = cond & (F.col("price_PLN") <= F.lit(self.max_price))
        return cond

    def full_condition(self) -> Column:
        return self.model_condition() & self.price_condition() & self.year_condition()

    # DataFrame forms, for use with DataFrame.transform
    def by_producer(self, df: DataFrame) -> DataFrame:
        return df.where(self.producer_condition())

    def by_model(self, df: DataFrame) -> DataFrame:
        return df.where(self.model_condition())

    def by_price(self, df: DataFrame) -> DataFrame:
        return df.where(self.price_condition())

    def by_year(self, df: DataFrame) -> DataFrame:
        return df.where(self.year_condition())

    def by_all(self, df: DataFrame) -> DataFrame:
        return df.where(self.full_condition())


# Reasons a request is refused, in the order the form checks them.
REFUSAL_REASONS = [
    "missing_producer", "missing_model", "min_year_range", "max_year_range",
    "negative_price",
]


def refusal_reason(producer, model, min_year, max_year, min_price, max_price):
    """The first form rule a request breaks, or None (plain Python values)."""
    if producer is None or producer == "":
        return "missing_producer"
    if model is None or model == "":
        return "missing_model"
    if not FORM_MIN_YEAR_RANGE[0] <= min_year <= FORM_MIN_YEAR_RANGE[1]:
        return "min_year_range"
    if not FORM_MAX_YEAR_RANGE[0] <= max_year <= FORM_MAX_YEAR_RANGE[1]:
        return "max_year_range"
    if min_price < 0 or max_price < 0:
        return "negative_price"
    return None


def refusal_reason_column() -> Column:
    """:func:`refusal_reason` over columns of a saved-search table."""
    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    def outside(c, bounds):
        return ~F.col(c).between(F.lit(bounds[0]), F.lit(bounds[1]))

    return (
        F.when(blank("producer"), F.lit("missing_producer"))
        .when(blank("model"), F.lit("missing_model"))
        .when(outside("min_year", FORM_MIN_YEAR_RANGE), F.lit("min_year_range"))
        .when(outside("max_year", FORM_MAX_YEAR_RANGE), F.lit("max_year_range"))
        .when((F.col("min_price") < 0) | (F.col("max_price") < 0), F.lit("negative_price"))
    )
