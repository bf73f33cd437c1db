"""Smaller operators: single keyset pages, two-sided reconcile, stream publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlake.operators.metrics import decode_records
from adlake.operators.reconcile import reconcile
from adlake.operators.serving import traffic_page
from adlake.plans import metric_jobs
from adlake.session import run_folder
from adlake.streaming.publisher import read_answers, start_publisher
from tests.compare import assert_same, rows_of
from tests.expected_sql import expected


def test_single_page(spark):
    store = spark.createDataFrame(
        [("a", f"2019-06-{d:02d}", d, 1) for d in range(1, 8)] + [("b", "2019-06-03", 1, 1)],
        "ad_id string, day string, impressions long, clicks long",
    )
    page = [r.day for r in traffic_page(store, "a", "2019-06-02", "2019-06-06", after="2019-06-02", limit=2).collect()]
    assert page == ["2019-06-03", "2019-06-04"]
    rest = [r.day for r in traffic_page(store, "a", "2019-06-02", "2019-06-06", after="2019-06-04", limit=0).collect()]
    assert rest == ["2019-06-05", "2019-06-06"]


def test_reconcile_equals_except_all(spark):
    left = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (4, "w")], "k int, v string")
    got = {tuple(r) for r in reconcile(left, right, ["k", "v"]).collect()}
    assert got == {("left", 1, "x", 1), ("left", 3, "z", 1), ("right", 2, "y", 1), ("right", 4, "w", 1)}
    assert left.exceptAll(right).count() == 2 and right.exceptAll(left).count() == 2


@pytest.mark.parametrize("files_at_once", [1, 100])
def test_stream_publisher_answers_each_delivery_once(spark, sf001, files_at_once):
    run = run_folder(spark, "test-publisher")
    records = spark.read.parquet(f"{sf001}/metric_records.parquet")
    outcomes = spark.read.parquet(f"{sf001}/publish_outcomes.parquet")
    half = F.pmod(F.xxhash64("batch_id"), F.lit(2))
    # The first half is sent again with the second one, after a restart.
    for part in (records.where(half == 0), records):
        part.repartition(3, "batch_id").write.mode("append").parquet(f"{run}/feed")
        stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", files_at_once).parquet(f"{run}/feed")
        start_publisher(stream, outcomes, f"{run}/store", f"{run}/answers", f"{run}/ckpt").awaitTermination()
    assert_same(rows_of(read_answers(spark, f"{run}/answers")), expected(sf001, "answered_deliveries"))
    published = spark.read.parquet(f"{run}/store").drop("delivery")
    exp = decode_records(records).where("well_formed").select("batch_id", "namespace", "name", "at", "value")
    assert_same(rows_of(published), rows_of(exp))


def test_answers_and_published_metrics_keep_input_order(spark):
    # Made-up deliveries: the second is sent in reverse, and its last record is malformed.
    rows = [(2, 1, "b", "{}"), (2, 0, "a", '{"value": 1}'), (2, 2, "c", "{"), (1, 0, "d", '{"value": 2}')]
    records = spark.createDataFrame(rows, "batch_id long, pos int, record_id string, data string")
    outcomes = spark.createDataFrame([(2, "a", "DeliveryFailed"), (1, "d", "Ok")], "batch_id long, record_id string, result string")
    store = run_folder(spark, "test-publish")
    answers = metric_jobs.publish(records, outcomes, store)
    assert [tuple(r)[:3] + (r.result,) for r in answers.collect()] == [(1, 0, "d", "Ok"), (2, 0, "a", "DeliveryFailed"), (2, 1, "b", ""), (2, 2, "c", "Ok")]
    assert [r.value for r in spark.read.parquet(store).where("batch_id = 2").collect()] == [1.0, None]


def test_metrics_are_republished_once(spark):
    # Made-up deliveries: x fails and then succeeds, y fails twice, z has no outcome, w is malformed.
    rows = [(1, 0, "x", '{"value": 1}'), (2, 0, "x", '{"value": 1}'), (1, 1, "y", '{"value": 2}'), (3, 0, "y", '{"value": 3}'), (1, 2, "z", "{}"), (1, 3, "w", "[")]
    records = spark.createDataFrame(rows, "batch_id long, pos int, record_id string, data string")
    outcomes = spark.createDataFrame([(1, "x", "DeliveryFailed"), (2, "x", "Ok"), (1, "y", "ok"), (3, "y", "DeliveryFailed")],
                                     "batch_id long, record_id string, result string")
    store = run_folder(spark, "test-republish")
    for _ in range(2):
        got = metric_jobs.republish(records, outcomes, store).select("record_id", "deliveries", "value").collect()
        assert sorted(map(tuple, got)) == [("y", 2, 3.0), ("z", 1, None)]
