"""Current-offers merge: day batches in any order, replays and restarts."""

import random
import tempfile

from pyspark.sql import functions as F

from motorlens.plans import current_offers
from motorlens.plans.listings import priced_listings
from tests.compare import rows_of

KEYS = ["url", "first_seen", "last_seen", "days_seen"]


def _expected(rows):
    day = F.to_date("extract_date")
    return rows.groupBy("url").agg(F.min(day).alias("first_seen"), F.max(day).alias("last_seen"),
                                   F.count_distinct(day).alias("days_seen"))


def test_day_batches_in_any_order_give_one_row_per_url(spark, sf_tiny):
    rows = priced_listings(spark, sf_tiny)
    days = sorted(r[0] for r in rows.select("extract_date").distinct().collect())
    random.Random(7).shuffle(days)
    chunks = [days[i::4] for i in range(4)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    current_offers.apply_crawl_days(spark, rows, root, chunks[0])
    current_offers.apply_crawl_days(spark, rows, root, chunks[2])
    before = rows_of(current_offers.read_current(spark, root))
    current_offers.apply_crawl_days(spark, rows, root, chunks[2])  # replay changes nothing
    assert sorted(rows_of(current_offers.read_current(spark, root)), key=repr) == sorted(before, key=repr)
    current_offers.apply_crawl_days(spark, rows, root, chunks[1])
    table = current_offers.apply_crawl_days(spark, rows, root)  # resume: the rest
    assert sorted(rows_of(table.select(*KEYS)), key=repr) == sorted(rows_of(_expected(rows)), key=repr)
    # Attributes come from a row of the url's newest day.
    newest = rows.withColumn("last_seen", F.to_date("extract_date")).select(
        "url", "last_seen", *current_offers.CURRENT_COLUMNS)
    cond = [table[c].eqNullSafe(newest[c]) for c in ["url", "last_seen"] + current_offers.CURRENT_COLUMNS]
    assert table.join(newest, cond, "left_anti").count() == 0


def test_a_merge_that_stopped_half_way_is_completed(spark, sf_tiny):
    rows = priced_listings(spark, sf_tiny)
    whole, stopped = (tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table" for _ in range(2))
    want = rows_of(current_offers.apply_crawl_days(spark, rows, whole))
    # Some files of the first try were committed, others weren't.
    current_offers.apply_crawl_days(spark, rows.where(F.xxhash64("url") % 3 == 0), stopped)
    table = current_offers.apply_crawl_days(spark, rows, stopped)
    assert sorted(rows_of(table), key=repr) == sorted(want, key=repr)
    assert spark.read.parquet(stopped).count() == spark.read.parquet(whole).count()


def test_late_rows_of_a_merged_day_are_added(spark):
    columns = "url string, extract_date string, " + ", ".join(
        f"{name} {kind}" for name, kind in zip(
            current_offers.CURRENT_COLUMNS,
            ["string", "string", "bigint", "bigint", "string", "bigint", "double"]))
    rows = lambda *keys: spark.createDataFrame(
        [(url, day, "Vendra", "K2", 2018, price, "PLN", 1000, float(price)) for url, day, price in keys], columns)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    current_offers.apply_crawl_days(spark, rows(("a", "2024-01-01", 5), ("a", "2024-01-03", 4)), root)
    late = rows(("b", "2024-01-01", 7), ("a", "2024-01-02", 9), ("c", "no date", 1))
    for _ in range(2):
        table = current_offers.apply_crawl_days(spark, late, root)
        got = {r.url: (str(r.first_seen), str(r.last_seen), r.days_seen, r.price) for r in table.collect()}
        assert got == {"a": ("2024-01-01", "2024-01-03", 3, 4), "b": ("2024-01-01", "2024-01-01", 1, 7)}
