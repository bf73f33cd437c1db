"""Lake versions: a repair switches to a new one, and loads go on there."""

from __future__ import annotations

import datetime as dt

from adlake.plans import repair
from adlake.plans.lake_jobs import LakePaths, etl_incremental, land_raw
from adlake.schemas import KINDS
from adlake.session import run_folder
from adlake.sources.lake import read_advertising, read_lake

RAW = {"impressions": "impression_id string, ad_id string, occurred_at string, arrived_at timestamp, batch_id long",
       "clicks": "impression_id string, click_id string, ad_id string, occurred_at string, arrived_at timestamp, batch_id long"}


def test_loads_go_on_after_a_repair(spark):
    paths = LakePaths(run_folder(spark, "test-repair"))
    at = [dt.datetime(2026, 6, 30, 23, 50), dt.datetime(2026, 7, 1, 0, 10)]
    # Made-up events: the first delivery of both kinds is repeated in the next month, the last row is another event.
    shown = [("i", "A", "2026-06-30 23:40:00", at[0], 1), ("i", "A", "2026-06-30 23:40:00", at[1], 1), ("i", "A", "2026-06-30 23:40:00", at[1], 2)]
    clicked = [("i", None, "A", "2026-06-30 23:41:00", t, 7) for t in at]
    for kind, rows in (("impressions", shown), ("clicks", clicked)):
        land_raw(spark.createDataFrame(rows, RAW[kind]), paths, kind, extra=["batch_id", "arrived_at"])
        etl_incremental(spark, kind, paths)
    assert repair.current_version(spark, paths) == paths
    versions = [paths]
    for _ in range(2):  # the second repair finds nothing to remove
        versions.append(repair.remove_repeated_deliveries(spark, paths))
        now = repair.current_version(spark, paths)
        assert now == versions[-1] and now not in versions[:-1]
        assert sorted((r.occurred_at.minute, r.month) for r in read_lake(spark, now.lake("impressions"), "impressions").collect()) == [(40, 6), (40, 7)]
        assert read_lake(spark, now.lake("clicks"), "clicks").count() == 1
        assert read_advertising(spark, now.advertising).count() == 2
    assert read_lake(spark, paths.lake("impressions"), "impressions").count() == 3
    land_raw(spark.createDataFrame([("j", "A", "2026-07-01 00:20:00", at[1], 3)], RAW["impressions"]), now, "impressions", extra=["batch_id", "arrived_at"])
    for kind in KINDS:
        etl_incremental(spark, kind, now)
    assert read_lake(spark, now.lake("impressions"), "impressions").count() == 3
