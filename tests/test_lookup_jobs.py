"""Lookup answers with a rate, and lookups against a freshly loaded serving table."""

from __future__ import annotations

from adlake.operators.serving import traffic_pages
from adlake.plans import quality_reports, serving_load
from tests.compare import assert_same, rows_of
from tests.conftest import tables_dir


def test_rate_of_each_day(spark, sf001):
    plain = {r.request_id: r for r in quality_reports.traffic_lookups(spark, sf001).collect()}
    rated = quality_reports.traffic_lookups_with_rate(spark, sf001).collect()
    assert len(rated) == len(plain) and any(r.days for r in rated)
    for r in rated:
        old = plain[r.request_id]
        assert (r.status, r["count"], r.next, r.days is None) == (old.status, old["count"], old.next, old.days is None)
        assert [(d.day, d.impressions, d.clicks) for d in r.days or []] == [tuple(d) for d in old.days or []]
        assert all(d.clickthrough_rate == d.clicks / (d.impressions + d.clicks) for d in r.days or [])


def test_lookups_see_the_loaded_table(spark):
    tables = tables_dir("sf0.001")
    requests = spark.read.parquet(f"{tables}/lookup_requests.parquet")
    got = rows_of(serving_load.lookups_after_load(spark, tables))
    assert_same(got, rows_of(traffic_pages(serving_load.loaded_serving_table(spark, tables), requests)))
