"""Streaming jobs: independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

from pyspark.sql import functions as F

from adlake.session import ANY_AGE, run_folder
from adlake.streaming import counters
from adlake.streaming.alarms import live_alarms
from adlake.operators.alarms import threshold_alarms
from tests.compare import assert_same, rows_of

EVENTS = "impression_id string, ad_id string, occurred_at string, arrived_at timestamp, batch_id long, heartbeat boolean"


def _append(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_counter_restart_counts_each_minute_once(spark):
    run = run_folder(spark, "test-counter")
    feed, store, ckpt = f"{run}/feed", f"{run}/store", f"{run}/ckpt"
    t0 = dt.datetime(2026, 6, 25, 10, 0, 5)
    # Made-up arrivals for the test: repeats, a null time and an old event all count.
    chunks = [
        [("a", "X", "2026-06-25 10:00:00", t0, 1, False), ("a", "X", "2026-06-25 10:00:00", t0, 1, False)],
        [("b", "X", None, t0 + dt.timedelta(seconds=50), 2, False), ("c", "X", "2020-01-01 00:00:00", t0 + dt.timedelta(seconds=70), 2, False)],
        [("d", "Y", "bad", t0 + dt.timedelta(minutes=5), 3, False)],
    ]
    schema = spark.createDataFrame([], EVENTS).schema
    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)

    for c in chunks[:2]:
        _append(spark, feed, c, EVENTS)
    counters.start_counter(stream(), "impressions", store, ckpt).awaitTermination()
    _append(spark, feed, chunks[2], EVENTS)
    for m in (17, 18):
        _append(spark, feed, [(None, None, None, t0 + dt.timedelta(minutes=m), None, True)], EVENTS)
    counters.start_counter(stream(), "impressions", store, ckpt).awaitTermination()
    counters.start_counter(stream(), "impressions", store, ckpt).awaitTermination()
    got = {(r.at, r.value) for r in counters.read_store(spark, store).collect()}
    assert got == {(dt.datetime(2026, 6, 25, 10, 0), 3.0), (dt.datetime(2026, 6, 25, 10, 1), 1.0),
                   (dt.datetime(2026, 6, 25, 10, 5), 1.0)}
    assert counters.read_store(spark, store).count() == 3


def test_live_alarms_equal_batch_alarms(spark):
    run = run_folder(spark, "test-live-alarms")
    feed = f"{run}/feed"
    schema = "namespace string, name string, dimensions array<struct<name:string,value:string>>, at timestamp, value double"
    dims = [("DeliveryStreamName", "s")]
    averages = [4100, 4000, 4200, 100, 4300, 100, 100, 5000, 5000]
    base = dt.datetime(2026, 6, 27, 14, 0)
    rows = [("Ingest/Delivery", "IncomingRecords", dims, base + dt.timedelta(minutes=m if m < 7 else m + 3, seconds=s), float(v))
            for m, v in enumerate(averages) for s in (10, 40)]
    for i in range(0, len(rows), 5):
        _append(spark, feed, rows[i:i + 5], schema)
    last = max(r[3] for r in rows)
    for m in range(20, 25):
        _append(spark, feed, [("", "", [], last + dt.timedelta(minutes=m), 0.0)], schema)
    rules = spark.createDataFrame(
        [("r", "Ingest/Delivery", "IncomingRecords", "DeliveryStreamName", "s", "Average", "GreaterThanThreshold",
          4000.0, 60, 5, 3)],
        "rule_id string, namespace string, name string, dimension_name string, dimension_value string, "
        "statistic string, comparison string, threshold double, period_seconds int, evaluation_periods int, "
        "datapoints_to_alarm int",
    )
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(feed)
    q = (live_alarms(stream, rules).writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{run}/ckpt").trigger(availableNow=True).start(f"{run}/out"))
    q.awaitTermination()
    got = spark.read.parquet(f"{run}/out").select("rule_id", "at", "value", "breaches", "alarm")
    batch = threshold_alarms(spark.read.parquet(feed).where(F.col("namespace") != ""), rules)
    assert_same(rows_of(got), rows_of(batch))


def test_event_stream_reader_and_metric_union(spark):
    run = run_folder(spark, "test-read-stream")
    t0 = dt.datetime(2026, 6, 25, 10, 0, 5)
    # Made-up raw JSON lines for the test; the second has no arrival time.
    spark.createDataFrame(
        [("i1", "A", "2026-06-25 10:00:00", t0), ("i2", "A", "2026-06-25 10:00:01", None)],
        "impression_id string, ad_id string, occurred_at string, arrived_at timestamp",
    ).coalesce(1).write.json(f"{run}/feed")
    stream = counters.read_event_stream(spark, f"{run}/feed", "impressions")
    q = stream.writeStream.format("memory").queryName("read_stream_test").trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.table("read_stream_test").collect()
    assert {r.impression_id for r in rows} == {"i1", "i2"} and all(r.arrived_at is not None for r in rows)
    a = spark.createDataFrame([("N", "x", t0, 1.0)], "namespace string, name string, at timestamp, value double")
    assert counters.union_metrics(a, a, a).count() == 3


def test_late_minutes_old_files_and_new_checkpoints(spark):
    """A minute two batches late counts; files with old times load; a new checkpoint neither drops nor doubles minutes."""
    run = run_folder(spark, "test-late")
    feed, store = f"{run}/feed", f"{run}/store"
    t0 = dt.datetime(2026, 6, 25, 10, 0, 5)
    for minute in (1, 3, 5, 1, 30, 31):  # the second arrival of minute 1 comes late
        _append(spark, feed, [("a", "X", None, t0 + dt.timedelta(minutes=minute), 1, minute >= 30)], EVENTS)
    schema = spark.createDataFrame([], EVENTS).schema
    for path in pathlib.Path(feed).glob("*.parquet"):
        os.utime(path, (path.stat().st_mtime - 30 * 86_400,) * 2)
    for checkpoint in ("first", "second"):
        stream = spark.readStream.schema(schema).options(maxFilesPerTrigger=1, maxFileAge=ANY_AGE).parquet(feed)
        counters.start_counter(stream, "impressions", store, f"{run}/{checkpoint}").awaitTermination()
        got = sorted((r.at.minute, r.value) for r in counters.read_store(spark, store).collect())
        assert got == [(1, 2.0), (3, 1.0), (5, 1.0)]
    assert spark.read.parquet(store).count() == 6
