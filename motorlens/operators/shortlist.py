"""Offers that no other offer of the same model beats on price, mileage and year together."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL = ["producer", "model"]
VALUES = ["mileage", "price_PLN", "year"]


def unbeaten(points: pd.DataFrame) -> pd.DataFrame:
    """The distinct rows that no other one of their producer and model beats.

    In order of mileage, price and falling year everything that beats a row
    stands before it, so the lowest price so far of every year is enough to
    know.
    """
    points = points.drop_duplicates().sort_values(VALUES, ascending=[True, True, False])
    lowest: dict[tuple, dict[int, float]] = {}
    kept = []
    for producer, model, price, year in points[[*MODEL, "price_PLN", "year"]].itertuples(index=False):
        seen = lowest.setdefault((producer, model), {})
        kept.append(not any(low <= price and other >= year for other, low in seen.items()))
        if kept[-1]:
            seen[year] = min(price, seen.get(year, price))
    return points[kept]


def unbeaten_offers(offers: DataFrame) -> DataFrame:
    """url, producer, model, year, mileage and price_pln of every offer that none beats.

    An offer beats another of its producer and model if it is nowhere worse
    and somewhere better.  Equal offers all stay, and so do those without a
    year or mileage, which can't be compared.

    Every task first drops what its own rows beat, so of a model with very
    many offers only the few best of each task are shuffled.
    """
    known = F.col("year").isNotNull() & F.col("mileage").isNotNull()
    offers = offers.select("url", *MODEL, *VALUES)
    points = offers.where(known).select(*MODEL, *VALUES)

    def best_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            best = unbeaten(batch if best is None else pd.concat([best, batch]))
        if best is not None:
            yield best

    best = points.mapInPandas(best_of_task, points.schema).groupBy(*MODEL).applyInPandas(unbeaten, points.schema)
    alike = [offers[name].eqNullSafe(best[name]) for name in (*MODEL, *VALUES)]
    return offers.where(known).join(best, alike, "left_semi").union(offers.where(~known)).select(
        "url", *MODEL, "year", "mileage", F.col("price_PLN").alias("price_pln"))
