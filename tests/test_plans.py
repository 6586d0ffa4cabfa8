"""Physical plan shapes: broadcast rate lookup, pushdown, Python only for HTML."""

import pytest

from motorlens.plans import crawl, listings, market, reporting


def _plan(df) -> str:
    """The formatted physical plan, as DataFrame.explain prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


PYTHON_NODES = ("MapInArrow", "PythonMapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas")


def test_rate_lookup_is_a_broadcast_join(spark, sf_small):
    plan = _plan(listings.convert_prices(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("job", [
    reporting.compare_models, reporting.model_statistics, reporting.matching_offers,
    reporting.saved_search_counts, market.price_rank_in_model, market.offer_price_history,
    market.asof_price_conversion, market.price_index_monthly,
], ids=lambda j: j.__name__)
def test_no_python_outside_html(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_html_scan_is_arrow_batched(spark, sf_small):
    plan = _plan(crawl.offer_records(spark, sf_small))
    assert "MapInArrow" in plan
    assert "ReadSchema: struct<fetch_id:bigint,url:string,html:string,fetched_at:timestamp>" in plan


def test_brand_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(reporting.compare_models(spark, sf_small))
    assert "StringStartsWith(producer,Vendra )" in plan
