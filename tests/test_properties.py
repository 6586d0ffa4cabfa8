"""Properties that tie the jobs together, and a render-then-extract round trip."""

import html

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motorlens.functions.html import DETAIL_TEST_IDS, HEADLINE_CLASS_FRAGMENTS, offer_fields
from motorlens.operators import reports
from motorlens.operators.criteria import ReportFilter
from motorlens.plans.listings import cleaned_listings, curated_listings, priced_listings


def test_conversion_keeps_rows(spark, sf_small):
    assert priced_listings(spark, sf_small).count() == cleaned_listings(spark, sf_small).count()


def test_full_filter_is_the_intersection(spark, sf_small):
    cur = curated_listings(spark, sf_small).withColumn("_id", F.monotonically_increasing_id()).cache()
    f = ReportFilter("Vendra", "K2", min_year=2010, max_year=2022, min_price=20000, max_price=150000)
    def ids(df):
        return {r._id for r in df.select("_id").collect()}
    assert ids(f.by_all(cur)) == ids(f.by_model(cur)) & ids(f.by_price(cur)) & ids(f.by_year(cur))
    count = reports.offer_count(cur, f).first()[0]
    assert count == reports.matching_offers(cur, f).count()
    lowest = {tuple(r) for r in reports.lowest_price_offers(cur, f).collect()}
    assert lowest <= {tuple(r) for r in reports.matching_offers(cur, f).collect()}
    cur.unpersist()


# Page text for the round trip: printable characters, including markup
# characters, quotes, no-break spaces and Polish letters, without line
# breaks (a browser normalises those).
TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cc", "Cs"), blacklist_characters="\r"),
    min_size=0, max_size=30,
) | st.sampled_from(["Żółty", "45\xa0900 ", " padded ", "A & B <i>", '19" rims'])


def _render(record: dict) -> str:
    parts = []
    for field, fragment in HEADLINE_CLASS_FRAGMENTS.items():
        if record[field] is not None:
            parts.append(f'<h2 class="x {fragment}e">{html.escape(record[field])}</h2>')
    for field, test_id in DETAIL_TEST_IDS.items():
        if record[field] is not None:
            parts.append(f'<div data-testid="{test_id}"><p>label</p><p>{html.escape(record[field])}</p></div>')
    return "<html><body>" + "".join(parts) + "</body></html>"


@settings(max_examples=200, deadline=None)
@given(st.fixed_dictionaries({f: st.none() | TEXT for f in
                              list(HEADLINE_CLASS_FRAGMENTS) + list(DETAIL_TEST_IDS)}))
def test_rendered_record_extracts_back(record):
    assert offer_fields(_render(record)) == record
