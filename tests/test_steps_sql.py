"""Single-step jobs against their check SQL."""

import pytest

from motorlens.plans import steps, steps_sql
from tests.compare import assert_same_rows

CASES = [
    (steps.producer_from_title, steps_sql.PRODUCER_FROM_TITLE_SQL),
    (steps.parse_price, steps_sql.PARSE_PRICE_SQL),
    (steps.parse_year, steps_sql.PARSE_YEAR_SQL),
    (steps.mileage_unit, steps_sql.MILEAGE_UNIT_SQL),
    (steps.parse_mileage, steps_sql.PARSE_MILEAGE_SQL),
    (steps.fill_missing_text, steps_sql.FILL_MISSING_TEXT_SQL),
    (steps.drop_untitled, steps_sql.DROP_UNTITLED_SQL),
    (steps.rates_flatten, steps_sql.RATES_FLATTEN_SQL),
    (steps.rate_lookup, steps_sql.RATE_LOOKUP_SQL),
    (steps.filter_producer, steps_sql.FILTER_PRODUCER_SQL),
    (steps.filter_model, steps_sql.FILTER_MODEL_SQL),
    (steps.filter_price, steps_sql.FILTER_PRICE_SQL),
    (steps.filter_year, steps_sql.FILTER_YEAR_SQL),
    (steps.filter_all, steps_sql.FILTER_ALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


def test_headline_and_detail_fields_agree_with_records(spark, sf_tiny):
    from motorlens.plans import crawl
    records = {r.fetch_id: r for r in crawl.offer_records(spark, sf_tiny).collect()}
    heads = steps.headline_fields(spark, sf_tiny).collect()
    details = steps.detail_fields(spark, sf_tiny).collect()
    assert len(heads) == len(details) == len(records)
    for r in heads:
        assert (r.producer, r.price, r.price_currency) == (
            records[r.fetch_id].producer, records[r.fetch_id].price, records[r.fetch_id].price_currency)
    for r in details:
        assert r.origin == records[r.fetch_id].origin and r.doors == records[r.fetch_id].doors
