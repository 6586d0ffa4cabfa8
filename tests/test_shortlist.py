"""The shortlist against comparing every offer with every other one."""

import random

from motorlens.operators.shortlist import unbeaten_offers
from motorlens.plans import market


def _expected(offers):
    def beats(a, b):
        return (a[1:3] == b[1:3] and None not in (*a[3:], *b[3:]) and a[3] >= b[3] and a[4] <= b[4] and a[5] <= b[5]
                and a[3:] != b[3:])
    return sorted(offer[0] for offer in offers if not any(beats(other, offer) for other in offers))


def test_same_as_comparing_everything(spark):
    draw = random.Random(5)
    offers = [(f"u{i}", draw.choice(["Vendra", "vendra", None]), draw.choice(["K2", "N/A"]),
               draw.choice([None, *range(2010, 2020)]), draw.choice([None, *range(1, 40)]), draw.randint(1, 60) / 2)
              for i in range(600)]
    table = spark.createDataFrame(offers, "url string, producer string, model string, year int, mileage long, price_PLN double")
    for parts in (1, 7):
        assert sorted(row["url"] for row in unbeaten_offers(table.repartition(parts)).collect()) == _expected(offers)
    assert unbeaten_offers(table.limit(0)).count() == 0


def test_every_model_on_sale_is_listed(spark, sf_tiny):
    found = market.unbeaten_offers(spark, sf_tiny)
    assert found.columns == ["url", "producer", "model", "year", "mileage", "price_pln"]
    assert found.select("producer", "model").distinct().count() == market.current_prices(
        spark, sf_tiny).select("producer", "model").distinct().count()
