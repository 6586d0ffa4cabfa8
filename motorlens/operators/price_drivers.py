"""What age, mileage and an accident-free record do to prices, all else equal."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.columns import date_text_to_date

# A mileage has up to 19 digits; its square is summed in two halves.
_HALF = 10 ** 9


def _determinant(m: list[list]) -> Fraction | int:
    return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
            - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
            + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))


def solve_slopes(n: int, sums: list[int], products: list[list[int]], total: float,
                 with_total: list[float]) -> list[float] | None:
    """Slopes of the least-squares fit on three whole-number features and a constant.

    ``sums`` are the features' sums, ``products`` the sums of their products,
    ``total`` the sum of what is fitted and ``with_total`` the sums of its
    products with the features.  All sums of features are exact, so None,
    for features that depend on each other, is certain too.
    """
    spread = [[n * products[i][j] - sums[i] * sums[j] for j in range(3)] for i in range(3)]
    whole = _determinant(spread)
    if not whole:
        return None
    shared = [n * Fraction(with_total[i]) - sums[i] * Fraction(total) for i in range(3)]
    return [float(_determinant([row[:k] + [shared[i]] + row[k + 1:] for i, row in enumerate(spread)]) / whole)
            for k in range(3)]


def _percent(slope: float) -> float:
    try:
        return 100 * math.expm1(slope)
    except OverflowError:
        return math.inf


def _effects(sums) -> tuple[float, float, float] | None:
    """Effects in percent of a year, of 10,000 km and of no accident, from one producer's sums."""
    whole = {name: int(value) for name, value in sums.asDict().items() if not name.endswith("y")}
    mileage = whole["hh"] * _HALF ** 2 + 2 * whole["hl"] * _HALF + whole["ll"]
    a, m, t, am, at, mt = (whole[name] for name in ("a", "m", "t", "am", "at", "mt"))
    slopes = solve_slopes(whole["n"], [a, m, t], [[whole["aa"], am, at], [am, mileage, mt], [at, mt, t]],
                          sums["y"], [sums["ay"], sums["my"], sums["ty"]])
    return slopes and (_percent(slopes[0]), _percent(10_000 * slopes[1]), _percent(slopes[2]))


def price_drivers(listings: DataFrame) -> DataFrame:
    """producer, offers, year_pct, km_10k_pct and accident_free_pct.

    Per producer the logarithm of the PLN price is fitted by least squares on
    age, mileage and a clean accident record; the results are the price
    change in percent for one more year, 10,000 more km and no accident.
    They are NULL where the rows don't determine them.  Rows without a
    producer, year, mileage in km, positive price or readable crawl day don't
    count; repeated rows do.  Tasks only add up sums, so a producer with very
    many rows is as spread out as the table.
    """
    age = F.year(date_text_to_date("extract_date")) - F.col("year")
    high = F.expr(f"mileage div {_HALF}")
    rows = listings.where(
        F.col("producer").isNotNull() & F.col("mileage").isNotNull() & age.isNotNull()
        & (F.col("price_PLN") > 0) & (F.col("mileage_unit") == "km")
    ).select(
        "producer", F.log("price_PLN").alias("y"), age.cast("decimal(11,0)").alias("a"),
        F.col("mileage").cast("decimal(19,0)").alias("m"),
        F.when(F.col("no_accident") == "Tak", 1).otherwise(0).cast("decimal(1,0)").alias("t"),
        high.cast("decimal(10,0)").alias("h"), (F.col("mileage") % _HALF).cast("decimal(9,0)").alias("l"))

    def total(name: str) -> Column:
        factors = [F.col(letter) for letter in name]
        if "y" in name:
            factors = [factor.cast("double") for factor in factors]
        return F.sum(factors[0] * factors[1] if len(factors) == 2 else factors[0]).alias(name)

    sums = ["a", "m", "t", "y", "aa", "am", "at", "mt", "hh", "hl", "ll", "ay", "my", "ty"]
    effects = F.udf(_effects, "year_pct double, km_10k_pct double, accident_free_pct double")
    return rows.groupBy("producer").agg(F.count(F.lit(1)).alias("n"), *map(total, sums)).select(
        "producer", F.col("n").alias("offers"), effects(F.struct("n", *sums)).alias("_effects")).select(
        "producer", "offers", "_effects.*")
