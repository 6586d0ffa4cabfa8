"""Outputs that jobs write beside their result, and ranks under any plan."""

import tempfile

import pytest
from pyspark.sql import functions as F

from motorlens.operators.market import counts_below
from motorlens.plans import reporting
from motorlens.sources.rates import parse_payloads


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_bundle_delivers_its_five_tables(spark, sf_tiny, folder):
    counts = {r.report: r.rows for r in reporting.report_bundle(spark, sf_tiny, output_path=folder).collect()}
    assert sorted(counts) == ["compare_models", "lowest_mileage", "lowest_price", "matching_offers", "model_statistics"]
    for name, rows in counts.items():
        assert spark.read.parquet(f"{folder}/{name}").count() == rows
    assert counts["model_statistics"] == 1 and counts["matching_offers"] > 1


def test_refused_searches_are_kept_with_their_reason(spark, sf_tiny, folder):
    checked = reporting.saved_search_validation(spark, sf_tiny, folder)
    refused = spark.read.parquet(folder)
    assert refused.count() == checked.where("not valid").count() > 0
    assert refused.where("reason is null").count() == 0


def test_ranks_do_not_depend_on_a_reused_exchange(spark):
    rows = spark.range(400_000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7919 % 400_000).alias("v"), F.lit(1).alias("w"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            ranked = counts_below(rows, ["g"], "v", "w")
            # Values of one group are all even or all odd, so half of them lie below.
            assert ranked.where("below = floor(v / 2) and total = 200000").count() == 400_000
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_text_after_a_json_value_is_refused(spark):
    bodies = ["[1] oops", '[{"rates": []}]', "1, 2", '1, "b": 2', "oops", None]
    rows = spark.createDataFrame([(i, "a", 200, b) for i, b in enumerate(bodies)],
                                 "payload_id long, rate_table string, status int, body string")
    verdicts = [r.verdict for r in parse_payloads(rows).orderBy("payload_id").collect()]
    assert verdicts == ["not_json", "empty", "not_json", "not_json", "not_json", "not_json"]
