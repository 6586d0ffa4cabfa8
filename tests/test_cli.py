"""The command-line runner writes a job's result as Parquet."""

import os
import tempfile

from motorlens.__main__ import main


def test_runner_writes_result(spark, sf_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "compare_models")
    main(["reporting.compare_models", sf_tiny, out])
    written = spark.read.parquet(out)
    assert written.columns == ["model", "avg_price", "max_price", "min_price", "advertises_amount"]
    assert written.count() >= 1


def test_reports_on_a_stored_dataset(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["listings.listing_etl", sf_tiny, f"{root}/curated"])
    files = sorted(os.listdir(f"{root}/curated"))
    assert any(name.startswith("year=") for name in files)
    rows = spark.read.parquet(f"{root}/curated").where("producer = 'Vendra'")
    models = [r.model for r in rows.groupBy("model").count().orderBy("model").limit(2).collect()]
    assert len(models) == 2
    for model in models:
        main(["reporting.offer_count", "/no/such/tables", f"{root}/{model}",
              "--curated", f"{root}/curated", "--producer", "Vendra", "--model", model])
        counted = spark.read.parquet(f"{root}/{model}").first()[0]
        assert counted == rows.where((rows.model == model) & rows.year.between(1900, 2999)
                                      & rows.price_PLN.isNotNull()).count()
    assert sorted(os.listdir(f"{root}/curated")) == files
