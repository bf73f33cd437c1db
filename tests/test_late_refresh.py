"""Daily counts refreshed with late events: hand-counted changes, and a run day repeated."""

from __future__ import annotations

import datetime as dt

from adlake.operators.late_traffic import traffic_changes
from adlake.plans import late_refresh
from adlake.plans.lake_jobs import LakePaths, etl_incremental, land_raw
from adlake.schemas import EVENT_FIELDS
from adlake.session import run_folder

D1, D2, D3 = (dt.date(2026, 6, n) for n in (28, 29, 30))


def _land(spark, paths, kind, rows):
    schema = ", ".join(f"{f} string" for f in EVENT_FIELDS[kind]) + ", arrived_at timestamp"
    land_raw(spark.createDataFrame(rows, schema), paths, kind)
    etl_incremental(spark, kind, paths)


def test_late_events_change_earlier_days(spark):
    paths = LakePaths(run_folder(spark, "test-refresh"))
    noon = lambda d: dt.datetime.combine(d, dt.time(12))
    # Made-up events: i is shown on the first day and clicked late, twice; j arrives a day late; one impression has no ID.
    _land(spark, paths, "impressions", [("i", "A", "2026-06-28 10:00:00", noon(D1)), (None, "A", "2026-06-28 10:00:00", noon(D1)),
                                        ("x", "A", "2026-06-31 10:00:00", noon(D1)), ("j", "A", "2026-06-28 11:00:00", noon(D2))])
    _land(spark, paths, "clicks", [("i", "c", "A", "2026-06-28 10:01:00", noon(D2)), ("i", "c", "A", "2026-06-28 10:01:00", noon(D3)),
                                   ("i", "d", "B", "2026-06-28 10:01:00", noon(D3))])
    assert late_refresh.arrival_days_of_lake(spark, paths) == [D1, D2, D3]
    log = []
    for day in (D1, D2, D2, D3, D2):
        late_refresh.refresh_day(spark, paths, day)
        log = sorted(tuple(r) for r in late_refresh.change_log(spark, paths).collect())
    assert log == [(D1, "A", "2026-06-28", 0, 0, 2, 0), (D2, "A", "2026-06-28", 2, 0, 2, 1), (D3, "A", "2026-06-28", 2, 1, 2, 2)]
    assert [tuple(r) for r in late_refresh.current_counts(late_refresh.change_log(spark, paths)).collect()] == [("A", "2026-06-28", 2, 2)]


def test_no_rows_change_nothing(spark):
    lake = "impression_id string, ad_id string, occurred_at timestamp, arrival_day date"
    none = spark.createDataFrame([], lake)
    assert traffic_changes(none, none, D1).count() == 0


def test_days_refreshed_together_log_the_same(spark):
    noon = lambda d: dt.datetime.combine(d, dt.time(12))
    # Made-up events: i is shown on two days and clicked late; the click on j has no readable time; k is shown twice.
    impressions = [("i", "A", "2026-06-28 10:00:00", noon(D1)), ("i", "A", "2026-06-29 10:00:00", noon(D3)), (None, "A", "2026-06-28 10:00:00", noon(D2)),
                   ("j", "A", "2026-06-28 11:00:00", noon(D2)), ("k", "B", "2026-06-28 11:00:00", noon(D1)), ("k", "B", "2026-06-28 11:00:00", noon(D3))]
    clicks = [("i", "c", "A", "2026-06-28 10:01:00", noon(D2)), ("j", "d", "A", "no time", noon(D3)), ("k", "e", "B", "2026-06-28 12:00:00", noon(D2))]
    logs = []
    for together in (True, False):
        paths = LakePaths(run_folder(spark, "test-refresh-days"))
        _land(spark, paths, "impressions", impressions)
        _land(spark, paths, "clicks", clicks)
        for days in [[D1, D2, D3]] if together else [[D1], [D2], [D3]]:
            late_refresh.refresh_days(spark, paths, days)
        logs.append(sorted(tuple(r) for r in late_refresh.change_log(spark, paths).collect()))
    assert logs[0] == logs[1]
    assert logs[0] == [(D1, "A", "2026-06-28", 0, 0, 1, 0), (D1, "B", "2026-06-28", 0, 0, 1, 0), (D2, "A", "2026-06-28", 1, 0, 2, 1),
                       (D2, "B", "2026-06-28", 1, 0, 0, 1), (D3, "A", "2026-06-29", 0, 0, 0, 1), (D3, "B", "2026-06-28", 0, 1, 0, 2)]
