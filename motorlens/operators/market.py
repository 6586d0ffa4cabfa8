"""Market statistics over curated listings (PLN prices)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions.columns import date_text_to_date, month_start
from motorlens.session import written_once

GROUP = ["producer", "model"]


def _priced(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("price_PLN").isNotNull())


def smallest_distinct_values(df: DataFrame, group: list[str], value: str, k: int,
                             salts: int = 64) -> DataFrame:
    """Per group, its k smallest distinct values with their dense rank.

    Skew-safe: distinct values are first spread over ``salts`` sub-groups
    by a hash of the value, each sub-group keeps its own k smallest, and
    only those candidates (at most k x salts per group) are ranked per
    group.  Exact, because a value among the group's k smallest is among
    the k smallest of its sub-group.
    """
    values = df.select(*group, value).where(F.col(value).isNotNull()).distinct()
    salted = values.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(salts)))
    local = Window.partitionBy(*group, "_salt").orderBy(value)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    ranked = candidates.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*group).orderBy(value)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*group, value, "rank")


def cheapest_per_model_top3(listings: DataFrame, k: int = 3) -> DataFrame:
    """Per (producer, model) the urls with the k lowest dense-ranked prices.

    Each url's price is its lowest price_PLN in the group.  The k lowest
    distinct prices are found skew-safely, then joined back to the urls.
    """
    per_url = _priced(listings).groupBy(*GROUP, "url").agg(
        F.min("price_PLN").alias("min_price_pln"))
    top = smallest_distinct_values(per_url, GROUP, "min_price_pln", k)
    top = top.select(*[F.col(c).alias(f"_t_{c}") for c in GROUP + ["min_price_pln"]], "rank")
    cond = (
        F.col("producer").eqNullSafe(F.col("_t_producer"))
        & F.col("model").eqNullSafe(F.col("_t_model"))
        & (F.col("min_price_pln") == F.col("_t_min_price_pln"))
    )
    return per_url.join(top, cond).select(*GROUP, "url", "min_price_pln", "rank")


def counts_below(counts: DataFrame, group: list[str], value: str, weight: str) -> DataFrame:
    """For each (group, value): the total weight of strictly smaller values in
    its group (``below``) and the group's total weight (``total``).

    Skew-safe running sums.  Rows are range-partitioned by (group, value),
    so a very large group spans several tasks; running sums are taken per
    (task, group) chunk, and each chunk is shifted by the totals of the
    same group's chunks in earlier tasks, a table with about one row per
    group plus one per task.  The chunks are written once, so both uses see
    the same ones.
    """
    parts = counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = written_once(counts.repartitionByRange(int(parts), *group, value).withColumn(
        "_chunk", F.spark_partition_id()), "chunks")
    chunk = Window.partitionBy("_chunk", *group)
    local = ranged.select(
        "*",
        F.coalesce(F.sum(weight).over(chunk.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_local"),
        F.sum(weight).over(chunk).alias("_chunk_total"),
    )
    totals = local.select("_chunk", *group, "_chunk_total").distinct()
    by_group = Window.partitionBy(*group)
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in group], F.col("_chunk").alias("_o_chunk"),
        F.coalesce(F.sum("_chunk_total").over(by_group.orderBy("_chunk").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_chunk_total").over(by_group).alias("total"),
    )
    cond = F.col("_chunk") == F.col("_o_chunk")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    return local.join(offsets, cond).select(
        *group, value, (F.col("_local") + F.col("_offset")).alias("below"), "total")


def price_rank_in_model(listings: DataFrame) -> DataFrame:
    """Percent rank of each priced row's price within its producer and model.

    (r - 1) / (n - 1), r being 1 plus the number of cheaper rows in the
    group; 0 for a group of one.  Rows are counted per (group, price),
    ranked with skew-safe running sums, and joined back to the rows.
    """
    priced = _priced(listings)
    counts = priced.groupBy(*GROUP, "price_PLN").agg(F.count(F.lit(1)).alias("_n"))
    ranks = counts_below(counts, GROUP, "price_PLN", "_n").select(
        F.col("producer").alias("_p"), F.col("model").alias("_m"),
        F.col("price_PLN").alias("_price"),
        F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1))
        .otherwise(F.lit(0.0)).alias("pct_rank"),
    )
    cond = (
        F.col("producer").eqNullSafe(F.col("_p")) & (F.col("model") == F.col("_m"))
        & (F.col("price_PLN") == F.col("_price"))
    )
    return priced.join(ranks, cond).select(
        "url", "extract_date", "producer", "model", "price_PLN", "pct_rank")


def _two_way(df: DataFrame, flag, out: list[str]) -> DataFrame:
    """Counts and mean prices of rows with and without ``flag`` per model,
    and the difference of the means; names come from ``out``."""
    yes_n, no_n, yes_avg, no_avg, diff = out
    flag = F.coalesce(flag, F.lit(False))
    return df.groupBy(*GROUP).agg(
        F.count_if(flag).alias(yes_n),
        F.count_if(~flag).alias(no_n),
        F.avg(F.when(flag, F.col("price_PLN"))).alias(yes_avg),
        F.avg(F.when(~flag, F.col("price_PLN"))).alias(no_avg),
    ).withColumn(diff, F.col(yes_avg) - F.col(no_avg))


def used_vs_new_gap(listings: DataFrame) -> DataFrame:
    """Mean PLN price of new ('Nowy') against used ('Używany') offers per model."""
    rows = _priced(listings).where(F.col("isUsed").isin("Nowy", "Używany"))
    return _two_way(rows, F.col("isUsed") == "Nowy",
                    ["new_offers", "used_offers", "new_avg", "used_avg", "gap"])


def accident_free_premium(listings: DataFrame) -> DataFrame:
    """Mean PLN price of offers declared accident-free ('Tak') against the rest."""
    return _two_way(_priced(listings), F.col("no_accident") == "Tak",
                    ["declared_offers", "other_offers", "declared_avg", "other_avg", "premium"])


def origin_mix(listings: DataFrame) -> DataFrame:
    """Distinct urls per producer and origin, and their share of the producer's urls."""
    pairs = listings.select("producer", "origin", "url").distinct()
    per_origin = pairs.groupBy("producer", "origin").agg(F.count(F.lit(1)).alias("urls"))
    per_producer = (
        listings.select("producer", "url").distinct()
        .groupBy("producer").agg(F.count(F.lit(1)).alias("_total"))
        .withColumnRenamed("producer", "_p")
    )
    return per_origin.join(per_producer, F.col("producer").eqNullSafe(F.col("_p"))).select(
        "producer", "origin", "urls", (F.col("urls") / F.col("_total")).alias("share"))


# Kilometre bands of the mileage pivot: (column, lower bound inclusive).
MILEAGE_BANDS = [
    ("km_0_50k", 0),
    ("km_50_100k", 50_000),
    ("km_100_150k", 100_000),
    ("km_150_200k", 150_000),
    ("km_200k_plus", 200_000),
]


def mileage_band_price_pivot(listings: DataFrame) -> DataFrame:
    """Mean PLN price per producer in fixed kilometre bands, one column per band."""
    band = F.lit(MILEAGE_BANDS[0][0])
    for name, low in MILEAGE_BANDS[1:]:
        band = F.when(F.col("mileage") >= low, F.lit(name)).otherwise(band)
    rows = (
        _priced(listings)
        .where(F.col("mileage").isNotNull() & (F.col("mileage_unit") == "km"))
        .withColumn("band", band)
    )
    names = [n for n, _ in MILEAGE_BANDS]
    return rows.groupBy("producer").pivot("band", names).agg(F.avg("price_PLN")).select(
        "producer", *names)


def top_producers(listings: DataFrame, k: int = 10) -> DataFrame:
    """Producers ranked by distinct offers; rank <= k, ties at the cut kept.

    Producers below the k-th largest count go first, so only the ranked ones
    meet in one window.
    """
    offers = (
        listings.where(F.col("producer").isNotNull())
        .select("producer", "url").distinct()
        .groupBy("producer").agg(F.count(F.lit(1)).alias("offers"))
    )
    cut = offers.orderBy(F.desc("offers")).limit(k).agg(F.min("offers").alias("_cut"))
    w = Window.orderBy(F.col("offers").desc())
    return offers.crossJoin(F.broadcast(cut)).where(F.col("offers") >= F.col("_cut")).select(
        "producer", "offers", F.rank().over(w).cast("int").alias("rank"))


def price_by_year_rollup(listings: DataFrame) -> DataFrame:
    """Counts and mean prices by producer, model and year with subtotals.

    level 0 is (producer, model, year), 1 drops year, 2 drops model, 3 is
    the grand total; it tells subtotals from NULL group values.
    """
    return listings.rollup("producer", "model", "year").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.count(F.lit(1)).alias("offers"),
        F.avg("price_PLN").alias("avg_price_pln"),
    ).select("level", "producer", "model", "year", "offers", "avg_price_pln")


def _ranked_prices(priced: DataFrame, group: list[str]) -> DataFrame:
    """Every price of a group once, with the rows below it and the group's rows.

    A group with very many prices spans several tasks.
    """
    counts = priced.groupBy(*group, "price_PLN").agg(F.count(F.lit(1)).alias("_n"))
    return counts_below(counts, group, "price_PLN", "_n")


def _price_at(position: F.Column) -> F.Column:
    """The price at a 1-based position of a group's rows in ascending order."""
    return F.max(F.when(F.col("below") < position, F.col("price_PLN")))


def _nearest_rank(percent: int) -> F.Column:
    """The price at position ceil(percent / 100 * rows)."""
    return _price_at(F.ceil(F.col("total") * percent / F.lit(100)))


def depreciation_curve(listings: DataFrame) -> DataFrame:
    """Median PLN price by vehicle age (crawl year minus production year)."""
    age = (F.year(date_text_to_date("extract_date")) - F.col("year")).cast("int")
    priced = _priced(listings).where(F.col("year").isNotNull()).withColumn("age", age)
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return _ranked_prices(priced, [*GROUP, "age"]).groupBy(*GROUP, "age").agg(
        F.first("total").alias("offers"),
        ((_price_at(lower) + _price_at(upper)) / 2).alias("median_price_pln"),
    )


def price_percentiles_by_model(listings: DataFrame) -> DataFrame:
    """Nearest-rank 10th, 50th and 90th percentile PLN prices per model."""
    return _ranked_prices(_priced(listings), GROUP).groupBy(*GROUP).agg(
        F.first("total").alias("offers"),
        _nearest_rank(10).alias("p10"),
        _nearest_rank(50).alias("p50"),
        _nearest_rank(90).alias("p90"),
    )


def price_outliers(listings: DataFrame, fence: float = 3.0, min_rows: int = 5) -> DataFrame:
    """Rows priced beyond ``fence`` interquartile ranges outside their model's quartiles."""
    priced = _priced(listings)
    stats = (
        _ranked_prices(priced, GROUP).where(F.col("total") >= min_rows)
        .groupBy(*GROUP).agg(_nearest_rank(25).alias("_q1"), _nearest_rank(75).alias("_q3"))
        .select(F.col("producer").alias("_p"), F.col("model").alias("_m"), "_q1", "_q3")
    )
    iqr = F.col("_q3") - F.col("_q1")
    side = (
        F.when(F.col("price_PLN") < F.col("_q1") - fence * iqr, F.lit("low"))
        .when(F.col("price_PLN") > F.col("_q3") + fence * iqr, F.lit("high"))
    )
    cond = F.col("producer").eqNullSafe(F.col("_p")) & (F.col("model") == F.col("_m"))
    return (
        priced.join(stats, cond)
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select("url", "extract_date", "price_PLN", "producer", "model", "side")
        .distinct()
    )


DUPLICATE_KEY = ["producer", "model", "version", "year", "mileage", "mileage_unit", "color"]


def duplicate_offer_groups(listings: DataFrame, min_mileage: int = 1000) -> DataFrame:
    """Identical vehicle descriptions with exact mileage posted under several urls."""
    return (
        listings.where(F.col("year").isNotNull() & (F.col("mileage") >= min_mileage))
        .groupBy(*DUPLICATE_KEY)
        .agg(F.count_distinct("url").alias("urls"), F.min("url").alias("first_url"))
        .where(F.col("urls") >= 2)
    )


def daily_market_summary(listings: DataFrame) -> DataFrame:
    """Per crawl day and producer: distinct offers, priced offers, mean PLN price."""
    rows = listings.distinct()
    return (
        rows.groupBy(date_text_to_date("extract_date").alias("extract_date"), "producer")
        .agg(
            F.count_distinct("url").alias("offers"),
            F.count_distinct(F.when(F.col("price_PLN").isNotNull(), F.col("url"))).alias("priced"),
            F.avg("price_PLN").alias("avg_price_pln"),
        )
    )


def price_index_monthly(listings: DataFrame) -> DataFrame:
    """Chained monthly price index from urls priced in consecutive months.

    A url's month price is its lowest positive price_PLN of the month.  The
    link of a month is the geometric mean of this-month / previous-month
    price ratios over urls priced in both; the index chains the links from
    100 in the first month.  Months without links (gaps included) have a
    link of 1.
    """
    month_prices = (
        listings.where(F.col("price_PLN") > 0)
        .groupBy("url", month_start(date_text_to_date("extract_date")).alias("month"))
        .agg(F.min("price_PLN").alias("_price"))
    )
    prev = month_prices.select(
        "url", F.add_months("month", 1).alias("month"), F.col("_price").alias("_prev"))
    links = (
        month_prices.join(prev, ["url", "month"])
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("urls_linked"),
             F.avg(F.ln(F.col("_price") / F.col("_prev"))).alias("_log_link"))
    )
    bounds = month_prices.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    months = bounds.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        months.join(links, "month", "left")
        .select(
            "month",
            F.coalesce("urls_linked", F.lit(0)).cast("bigint").alias("urls_linked"),
            (F.lit(100.0) * F.exp(F.sum(F.coalesce("_log_link", F.lit(0.0))).over(w)))
            .alias("price_index"),
        )
    )
