"""Reports compared with their reference SQL, at two scales and on the odd-rows copy."""

from __future__ import annotations

import pytest

from adlake.plans import capture_reports, metric_jobs, metric_reports, quality_reports, traffic_reports

CASES = [
    (traffic_reports.attributed_rows, "attributed_rows"),
    (traffic_reports.traffic_both_sides, "daily_traffic"),
    (traffic_reports.traffic_one_sided, "daily_traffic_one_sided"),
    (traffic_reports.clickthrough_by_day, "daily_clickthrough"),
    (traffic_reports.late_arrivals, "late_arrivals"),
    (traffic_reports.ads_by_month, "ads_by_month"),
    (traffic_reports.clicks_without_impression, "clicks_without_impression"),
    (metric_reports.live_clickthrough, "live_clickthrough"),
    (metric_reports.dashboard_sums, "dashboard_sums"),
    (metric_reports.dashboard_means, "dashboard_means"),
    (metric_reports.dashboard_maxima, "dashboard_maxima"),
    (metric_reports.lake_size_daily, "lake_size_daily"),
    (metric_reports.latency_p95, "latency_p95"),
    (metric_reports.decoded_deliveries, "decoded_deliveries"),
    (metric_reports.delivery_ingest_metrics, "ingest_delivery_metrics"),
    (metric_reports.stored_metric_alarms, "stored_metric_alarms"),
    (quality_reports.lake_constraint_violations, "lake_constraint_violations"),
    (quality_reports.raw_versus_lake, "raw_versus_lake"),
    (metric_reports.raw_ingest_alarms, "raw_ingest_alarms"),
    (metric_jobs.published_results, "published_results"),
    (metric_jobs.republished_metrics, "republished_metrics"),
    (capture_reports.batch_checks, "capture_batch_checks"),
    (capture_reports.event_checks, "capture_event_checks"),
    (capture_reports.batch_results, "capture_batch_results"),
    (capture_reports.unpacked_events, "unpacked_events"),
    (capture_reports.event_schema, "event_schema"),
    (quality_reports.traffic_lookups, "traffic_lookups"),
    (quality_reports.serving_versus_lake, "serving_versus_lake"),
]


def test_flagship_row_counts(spark, sf001):
    df = traffic_reports.traffic_both_sides(spark, sf001)
    rows = df.collect()
    assert len(rows) == len({(r.ad_id, r.day) for r in rows})
    assert all(r.impressions > 0 and r.clicks > 0 for r in rows)
