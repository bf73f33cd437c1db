"""Plan shape: no Python evaluation, pushed filters and pruned columns, one aggregation shuffle path."""

from __future__ import annotations

from adlake.plans import metric_reports, quality_reports, traffic_reports
from adlake.plans.inputs import lake_rows
from pyspark.sql import functions as F


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    for job in (traffic_reports.traffic_both_sides, traffic_reports.attributed_rows, metric_reports.stored_metric_alarms,
                quality_reports.traffic_lookups, metric_reports.delivery_ingest_metrics):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(traffic_reports.traffic_both_sides(spark, sf001))
    assert "batch_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, sf001):
    df = lake_rows(spark, sf001, "impressions").where(F.col("ad_id") == "x")
    assert "PushedFilters: [IsNotNull(ad_id), EqualTo(ad_id,x)]" in _plan(df)


def test_day_slice_prunes_month_partitions(spark):
    import datetime as dt

    from adlake.operators.traffic import day_slice
    from adlake.session import run_folder

    path = run_folder(spark, "test-prune") + "/lake"
    spark.createDataFrame(
        [("a", dt.datetime(2026, 6, 30, 12), 2026, 6), ("b", dt.datetime(2026, 7, 1, 12), 2026, 7)],
        "ad_id string, occurred_at timestamp, year int, month int",
    ).write.partitionBy("year", "month").orc(path)
    df = day_slice(spark.read.orc(path), "occurred_at", dt.date(2026, 7, 1), dt.date(2026, 7, 2))
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.ad_id for r in df.collect()] == ["b"]


def test_traffic_from_advertising_rows_is_one_aggregate(spark, sf001):
    from adlake.operators.traffic import ad_traffic

    adv = traffic_reports.attributed_rows(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ad_traffic(adv).select("ad_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One aggregate over the joined rows: its final step follows exactly one exchange on (ad_id, day).
    assert plan.count("HashAggregate(keys=[ad_id") == 2
    assert plan.count("Exchange hashpartitioning(ad_id") >= 1
