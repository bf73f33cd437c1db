"""Service levels against the metric points, and from summaries whose points have expired."""

from __future__ import annotations

import datetime as dt

import pytest

from adlake.plans import service_reports
from adlake.plans.sql import reference_query
from adlake.session import run_folder
from tests.compare import plain
from tests.conftest import tables_dir
from tests.expected_sql import duck

POINT = "namespace string, name string, dimensions array<struct<name string, value string>>, at timestamp, value double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_levels_match_the_points(spark, scale):
    folder = tables_dir(scale)
    expected = {tuple(plain(v) for v in r[:3]): r[3:] for r in duck(folder).execute(reference_query("service_level_bounds")).fetchall()}
    rows = service_reports.service_level_report(spark, folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        requests, errors, rate, low, high = expected[tuple(plain(v) for v in row[:3])]
        assert (row.requests, row.errors, row.error_rate) == pytest.approx((requests, errors, rate))
        assert row.p95 is None if low is None else low <= row.p95 <= high


def test_months_outlive_their_points(spark):
    root = f"{run_folder(spark, 'test-levels')}/summaries"

    def day(n: int, latencies: range) -> list[tuple]:
        at = dt.datetime(2026, 6, n, 12)
        return [("Api", "Count", None, at, 10.0), ("Api", "5XXError", None, at, 1.0), ("Api", "Other", None, at, 99.0),
                *[("Api", "Latency", None, at, float(v)) for v in latencies]]

    service_reports.store_summaries(spark.createDataFrame(day(1, range(1, 20_001)), POINT), root)
    for _ in range(2):  # summarising a day again counts it once
        service_reports.store_summaries(spark.createDataFrame(day(2, range(20_001, 30_001)) + day(1, range(5)), POINT), root, [dt.date(2026, 6, 2)])
    levels = {r.period: r for r in service_reports.stored_service_levels(spark, root).collect()}
    assert set(levels) == {"2026-06-01", "2026-06-02", "2026-06"}
    assert (levels["2026-06"].requests, levels["2026-06"].errors, levels["2026-06"].error_rate) == (20, 2, 0.1)
    assert abs(levels["2026-06"].p95 - 28_500) <= 301
    assert abs(levels["2026-06-01"].p95 - 19_000) <= 201


def test_services_without_requests_or_latencies(spark):
    root = f"{run_folder(spark, 'test-levels')}/summaries"
    at = dt.datetime(2026, 6, 1)
    points = [("A", "Errors", None, at, 3.0), ("B", "Duration", [("f", "x")], at, 7.0), ("B", "Count", [], at, 2.0), ("C", "count", None, at, 2.0)]
    service_reports.store_summaries(spark.createDataFrame(points, POINT), root)
    rows = service_reports.stored_service_levels(spark, root).where("length(period) = 7").orderBy("namespace", "requests").collect()
    assert [tuple(r)[3:] for r in rows] == [(0, 3, None, None), (0, 0, None, 7), (2, 0, 0, None)]
