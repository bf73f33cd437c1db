"""Months of the advertising table are rebuilt together, so that all lake clicks are shuffled once."""

from __future__ import annotations

import datetime as dt

from adlake.plans import advertising, repair
from adlake.plans.lake_jobs import LakePaths, etl_incremental, land_raw
from adlake.session import run_folder
from adlake.sources.lake import read_advertising


def test_one_attribution_for_all_months(spark, monkeypatch):
    paths, at = LakePaths(run_folder(spark, "test-months")), dt.datetime(2026, 7, 1, 0, 5)
    # Made-up events: one impression of each month around a new year and in June; the last one arrives two months too early.
    times = ["2025-12-31 23:59:59", "2026-01-01 00:00:00", "2026-06-30 23:00:00", "2026-09-01 00:00:00"]
    shown = [(f"i{n}", "A", t, at) for n, t in enumerate(times)]
    land_raw(spark.createDataFrame(shown, "impression_id string, ad_id string, occurred_at string, arrived_at timestamp"), paths, "impressions")
    land_raw(spark.createDataFrame([("i1", "c", "A", times[2], at)], "impression_id string, click_id string, ad_id string, occurred_at string, arrived_at timestamp"),
             paths, "clicks")
    for kind in ("impressions", "clicks"):
        etl_incremental(spark, kind, paths)
    calls, attribute = [], advertising.attribute_clicks
    monkeypatch.setattr(advertising, "attribute_clicks", lambda *sides: calls.append(1) or attribute(*sides))
    repair.rebuild_advertising(spark, paths)
    assert len(calls) == 1
    rows = read_advertising(spark, paths.advertising).collect()
    assert sorted((r.year, r.month, r.click_at is not None) for r in rows) == [(2025, 12, False), (2026, 1, True), (2026, 6, False)]
