"""Write-side jobs: round trips, reruns, restarts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from adlake.operators.lake_mapping import to_lake
from adlake.plans.advertising import impression_months, rebuild_month
from adlake.plans.lake_jobs import LakePaths, etl_incremental, land_raw
from adlake.session import run_folder
from adlake.sources.lake import read_advertising, read_lake
from adlake.sources.raw import read_raw
from tests.compare import assert_same, rows_of

RAW_SCHEMA = "impression_id string, ad_id string, occurred_at string, arrived_at timestamp, batch_id long"


def _rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _sample(spark):
    # Made-up raw rows for the test, with the kinds of dirt raw data carries.
    t = dt.datetime(2026, 6, 30, 23, 59, 30)
    return _rows(spark, [
        ("a", "X", "2026-06-30 23:59:00", t, 1),
        ("a", "X", "2026-06-30 23:59:00", t, 1),
        (None, "X", " 2026-06-30 10:00:00.5 ", t, 1),
        ("b", "Y", "2026-06-31 00:00:00", t + dt.timedelta(minutes=1), 2),
        ("c", "Y", "2026-07-01T00:00:00", t + dt.timedelta(hours=2), 3),
        ("d", "Y", "", t + dt.timedelta(days=3), 4),
    ])


def test_raw_round_trip(spark):
    paths = LakePaths(run_folder(spark, "test-raw"))
    src = _sample(spark)
    land_raw(src, paths, "impressions")
    got = read_raw(spark, paths.raw("impressions"), "impressions")
    exp = src.select(
        "impression_id", "ad_id", "occurred_at",
        F.date_format("arrived_at", "yyyy").alias("p0"), F.date_format("arrived_at", "MM").alias("p1"),
        F.date_format("arrived_at", "dd").alias("p2"), F.date_format("arrived_at", "HH").alias("p3"),
    )
    assert_same(rows_of(got), rows_of(exp))


def test_incremental_load_reruns_and_resumes(spark):
    paths = LakePaths(run_folder(spark, "test-etl"))
    src = _sample(spark)
    first, second = src.where("batch_id <= 2"), src.where("batch_id > 2")
    land_raw(first, paths, "impressions")
    etl_incremental(spark, "impressions", paths)
    etl_incremental(spark, "impressions", paths)
    assert read_lake(spark, paths.lake("impressions"), "impressions").count() == first.count()
    land_raw(second, paths, "impressions")
    etl_incremental(spark, "impressions", paths)
    etl_incremental(spark, "impressions", paths)
    got = read_lake(spark, paths.lake("impressions"), "impressions")
    assert_same(rows_of(got), rows_of(to_lake(src, "impressions")))
    nulls = got.where(F.col("occurred_at").isNull()).count()
    assert nulls == 2


def test_reconciliation_counts_stored_lake_rows(spark, monkeypatch):
    from adlake.plans import lake_jobs, quality_reports

    src = _sample(spark)
    clicks = src.withColumn("click_id", F.lit("k"))
    rows = lambda spark, tables, kind: src if kind == "impressions" else clicks
    monkeypatch.setattr(quality_reports, "raw_rows", rows)
    # The load misses one impression of June 30 and repeats every click.
    monkeypatch.setattr(lake_jobs, "raw_rows", lambda spark, tables, kind: (
        src.where("impression_id IS NOT NULL") if kind == "impressions" else clicks.union(clicks)))
    got = {(r.kind, r.arrival_day.isoformat()): tuple(r)[2:] for r in quality_reports.raw_versus_lake(spark, "").collect()}
    assert got == {
        ("impressions", "2026-06-30"): (3, 2, 0, 2), ("impressions", "2026-07-01"): (2, 2, 1, 2),
        ("impressions", "2026-07-03"): (1, 1, 1, 1), ("clicks", "2026-06-30"): (3, 6, 0, 2),
        ("clicks", "2026-07-01"): (2, 4, 2, 2), ("clicks", "2026-07-03"): (1, 2, 2, 1),
    }


def test_month_rebuild_is_rerun_safe(spark, sf001):
    from adlake.plans.lake_jobs import build_lake

    paths = build_lake(spark, sf001, f"test-adv-{uuid.uuid4().hex[:6]}")
    months = impression_months(spark, paths)
    for y, m in months:
        rebuild_month(spark, paths, y, m)
    once = rows_of(read_advertising(spark, paths.advertising))
    rebuild_month(spark, paths, *months[0])
    assert rows_of(read_advertising(spark, paths.advertising)) == once


def test_incremental_load_stopped_midway_resumes_exactly_once(spark):
    import time

    from adlake.plans.lake_jobs import start_etl

    paths = LakePaths(run_folder(spark, "test-etl-stop"))
    src = _sample(spark)
    for b in (1, 2, 3, 4):
        land_raw(src.where(F.col("batch_id") == b), paths, "impressions")
    q = start_etl(spark, "impressions", paths, max_files_per_trigger=1, processing_time="1 second")
    deadline = time.time() + 120
    while not any(p["numInputRows"] > 0 for p in q.recentProgress) and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    partial = read_lake(spark, paths.lake("impressions"), "impressions").count()
    assert 0 < partial < src.count()
    etl_incremental(spark, "impressions", paths)
    assert_same(rows_of(read_lake(spark, paths.lake("impressions"), "impressions")), rows_of(to_lake(src, "impressions")))


def test_each_inference_updates_the_known_schema(spark, monkeypatch, caplog):
    from adlake.plans import capture_reports

    schema = "kind string, field string, json_types array<string>, nullable boolean, events_with_field long"
    runs = [[("clicks", "ad_id", ["string"], False, 5), ("clicks", "source", ["string"], True, 1)],
            [("clicks", "ad_id", ["string"], False, 7), ("clicks", "extra", ["number"], True, 2)]]
    monkeypatch.setattr(capture_reports, "_requests", lambda spark, tables: None)
    tables = f"made-up-{uuid.uuid4().hex}"
    for rows in runs:
        monkeypatch.setattr(capture_reports.capture, "infer_event_schema", lambda _, rows=rows: spark.createDataFrame(rows, schema))
        assert {r.field for r in capture_reports.event_schema(spark, tables).collect()} == {r[1] for r in rows}
    known = {r.field: r.events_with_field for r in capture_reports.known_event_schema(spark, tables).collect()}
    assert known == {"ad_id": 7, "source": 0, "extra": 2}
    assert "field source of clicks events no longer appears" in caplog.text


def test_schema_merge_keeps_vanished_fields(spark):
    from adlake.operators.capture import merge_known_fields

    schema = "kind string, field string, json_types array<string>, nullable boolean, events_with_field long"
    known = spark.createDataFrame([("clicks", "ad_id", ["string"], False, 5), ("clicks", "source", ["string"], True, 1)], schema)
    new = spark.createDataFrame([("clicks", "ad_id", ["number", "string"], False, 7), ("clicks", "extra", [], True, 2)], schema)
    got = {r.field: (tuple(r.json_types), r.nullable, r.events_with_field) for r in merge_known_fields(new, known).collect()}
    assert got == {"ad_id": (("number", "string"), False, 7), "extra": ((), True, 2), "source": (("string",), True, 0)}


def test_bare_hour_folders_read_with_levels(spark):
    from adlake.sources.raw import read_bare_hour_folders

    root = run_folder(spark, "test-bare") + "/raw"
    # Made-up landed events for the test, in folders named only by the arrival hour.
    for folder, rows in {
        "2026/06/30/23": [("a", "X", "2026-06-30 23:59:00")],
        "2026/07/01/00": [("b", "Y", "2026-07-01 00:00:01"), (None, "Y", "bad")],
    }.items():
        spark.createDataFrame(rows, "impression_id string, ad_id string, occurred_at string").coalesce(1).write.json(
            f"{root}/{folder}"
        )
    got = {tuple(r) for r in read_bare_hour_folders(spark, root, "impressions").collect()}
    assert got == {
        ("a", "X", "2026-06-30 23:59:00", "2026", "06", "30", "23"),
        ("b", "Y", "2026-07-01 00:00:01", "2026", "07", "01", "00"),
        (None, "Y", "bad", "2026", "07", "01", "00"),
    }
