"""Approximate aggregates and sampling checked against exact answers."""

import math

from pyspark.sql import functions as F

from motorlens.plans import market
from motorlens.plans.listings import curated_listings


def test_quantiles_within_rank_error(spark, sf_small):
    got = {r.producer: r for r in market.approx_price_quantiles(spark, sf_small).collect()}
    prices = {}
    for r in curated_listings(spark, sf_small).where("price_PLN IS NOT NULL").select(
            "producer", "price_PLN").collect():
        prices.setdefault(r.producer, []).append(r.price_PLN)
    assert set(got) == set(prices)
    for producer, values in prices.items():
        n = len(values)
        assert got[producer].offers == n
        for q, v in ((0.5, got[producer].p50), (0.9, got[producer].p90)):
            assert v in values
            below = sum(x <= v for x in values)
            assert abs(below - q * n) <= 0.01 * n + 1e-9 or (
                sum(x < v for x in values) <= q * n <= below)


def test_distinct_estimates_within_five_percent(spark, sf_small):
    est = market.approx_distinct_offers(spark, sf_small)
    cur = curated_listings(spark, sf_small)
    exact = cur.groupBy("producer", F.trunc(F.to_date("extract_date"), "month").alias("month")).agg(
        F.count_distinct("url").alias("n"))
    joined = est.join(exact, [est.producer.eqNullSafe(exact.producer), est.month == exact.month], "full")
    assert joined.where(est.month.isNull() | exact.month.isNull()).count() == 0
    assert joined.where(F.abs(F.col("offers_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_top_models_bounds(spark, sf_small):
    got = {(r.producer, r.model): r.rows_estimate for r in market.approx_top_models(spark, sf_small).collect()}
    counts = curated_listings(spark, sf_small).groupBy("producer", "model").count().collect()
    n = sum(r["count"] for r in counts)
    ordered = sorted((r["count"] for r in counts), reverse=True)
    c20 = ordered[19] if len(ordered) >= 20 else ordered[-1]
    true = {(r.producer, r.model): r["count"] for r in counts}
    assert len(got) <= 20
    assert all(abs(v - true[k]) <= 0.001 * n for k, v in got.items())
    assert all(k in got for k, c in true.items() if c > c20 + 0.002 * n)
    assert all(true[k] >= c20 - 0.002 * n for k in got)


def test_stratified_sample_sizes(spark, sf_small):
    sample = market.stratified_offer_sample(spark, sf_small)
    assert sample.count() == sample.distinct().count()
    population = curated_listings(spark, sf_small).select("producer", "url").distinct()
    assert sample.join(population, [sample.producer.eqNullSafe(population.producer),
                                    sample.url == population.url], "left_anti").count() == 0
    sizes = {r.producer: r["count"] for r in population.groupBy("producer").count().collect()}
    taken = {r.producer: r["count"] for r in sample.groupBy("producer").count().collect()}
    for producer, m in sizes.items():
        e = 0.01 * m
        low, high = max(1, e - 3 * math.sqrt(e) - 1), max(1, e + 3 * math.sqrt(e) + 1)
        assert low <= taken.get(producer, 0) <= high


def test_stratified_sample_is_uniform_within_a_stratum(spark):
    from motorlens.operators.sketches import stratified_offer_sample
    rows = [("Vendra", f"u{i:04d}") for i in range(2000)] + [("Kia", "k1"), (None, "n1"), (None, "n2")]
    df = spark.createDataFrame(rows, "producer string, url string")
    hits = {}
    for seed in range(12):
        got = stratified_offer_sample(df, seed=seed).collect()
        sizes = {}
        for r in got:
            sizes[r.producer] = sizes.get(r.producer, 0) + 1
            hits[r.url] = hits.get(r.url, 0) + 1
        assert sizes == {"Vendra": 20, "Kia": 1, None: 1}
    # Over the seeds, the chosen Vendra urls spread over the whole stratum.
    chosen = [int(u[1:]) for u in hits if u.startswith("u")]
    assert len(chosen) > 150 and min(chosen) < 200 and max(chosen) > 1800
