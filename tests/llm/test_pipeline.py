"""The corpus pipeline over a small table."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf_tiny):
    documents = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    extra = documents.selectExpr("*", "1 as _score").union(documents.limit(1).selectExpr(
        "null", "null", "null", "null", "null", "1"))
    left = {}
    docs = extra
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_tiny).checkpoint()
        left[name] = docs.count()
        if name != "encode":
            assert docs.columns == corpus_pipeline.COLUMNS
    assert extra.count() > left["keep_good"] > left["drop_near_copies"] == left["replace_personal_data"]
    assert left["encode"] == left["mix_sources"] > 0
    assert docs.where("not same_ids").count() == 0
