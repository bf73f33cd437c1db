"""Hand-made rows for the attribution, traffic, slicing and alarm rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlake.operators.alarms import threshold_alarms
from adlake.operators.attribution import attribute_clicks
from adlake.operators.metrics import decode_metrics
from adlake.operators.traffic import ad_traffic, ad_traffic_from_lake, daily_ctr, day_slice

D = dt.date(2019, 6, 6)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def lake(spark):
    imp_rows = [
        ("i1", "A", "2019-06-06 00:00:00"), ("i2", "A", "2019-06-06 10:00:00"), ("i3", "A", "2019-06-06 11:00:00"),
        ("i4", "A", "2019-06-06 23:59:59"), ("i5", "A", "2019-06-07 00:00:00"), (None, "A", "2019-06-06 12:00:00"),
        ("i6", "B", "2019-06-06 09:00:00"), ("i7", "C", "2019-06-06 09:00:00"),
    ]
    clk_rows = [
        ("i2", "c1", "A", "2019-06-06 10:00:01"), ("i2", "c2", "A", "2019-06-06 10:00:05"),
        ("i4", "c3", "A", "2019-06-07 00:00:02"), ("i6", "c4", "A", "2019-06-06 09:00:01"),
        ("i7", "c5", "C", "2019-06-06 09:00:01"), ("i9", "c6", "A", "2019-06-06 13:00:00"),
    ]
    imps = spark.createDataFrame(
        [(i, a, ts(t), 2019, 6) for i, a, t in imp_rows],
        "impression_id string, ad_id string, occurred_at timestamp, year int, month int",
    )
    clks = spark.createDataFrame(
        [(i, c, a, ts(t), 2019, 6) for i, c, a, t in clk_rows],
        "impression_id string, click_id string, ad_id string, occurred_at timestamp, year int, month int",
    )
    return imps, clks


def test_attribution_rows(lake):
    imps, clks = lake
    rows = attribute_clicks(imps, clks).collect()
    assert len(rows) == 9
    assert sum(r.click_at is not None for r in rows) == 4


def test_traffic_for_one_day(lake):
    imps, clks = lake
    adv = attribute_clicks(imps, clks)
    day = day_slice(adv.withColumn("year", F.lit(2019)).withColumn("month", F.lit(6)), "impression_at", D,
                    D + dt.timedelta(days=1))
    assert {tuple(r) for r in ad_traffic(day).collect()} == {("A", "2019-06-06", 3, 3)}
    one_sided = {tuple(r) for r in ad_traffic(day, keep_one_sided=True).collect()}
    assert one_sided == {("A", "2019-06-06", 3, 3), ("B", "2019-06-06", 1, 0), ("C", "2019-06-06", 0, 1)}
    (ctr,) = daily_ctr(ad_traffic(day)).collect()
    assert ctr.clickthrough_rate == 0.5


def test_fused_traffic_equals_join_of_pairs(lake):
    imps, clks = lake
    # Repeated rows on both sides and a click without a readable time.
    imps2 = imps.unionByName(imps.where("impression_id = 'i2'"))
    clks2 = clks.unionByName(clks.where("click_id = 'c1'")).unionByName(
        clks.where("click_id = 'c3'").withColumn("occurred_at", F.lit(None).cast("timestamp"))
    )
    for keep in (False, True):
        a = {tuple(r) for r in ad_traffic(attribute_clicks(imps2, clks2), keep_one_sided=keep).collect()}
        b = {tuple(r) for r in ad_traffic_from_lake(imps2, clks2, keep_one_sided=keep).collect()}
        assert a == b


def test_alarm_example(spark):
    dims = [("DeliveryStreamName", "s")]
    averages = [4100, 4000, 4200, 100, 4300, 100, 100]
    points = spark.createDataFrame(
        [("Ingest/Delivery", "IncomingRecords", dims, dt.datetime(2026, 6, 27, 14, m, s), float(v))
         for m, v in enumerate(averages) for s in (10, 40)],
        "namespace string, name string, dimensions array<struct<name:string,value:string>>, at timestamp, value double",
    )
    rules = spark.createDataFrame(
        [("r", "Ingest/Delivery", "IncomingRecords", "DeliveryStreamName", "s", "Average", "GreaterThanThreshold",
          4000.0, 60, 5, 3)],
        "rule_id string, namespace string, name string, dimension_name string, dimension_value string, "
        "statistic string, comparison string, threshold double, period_seconds int, evaluation_periods int, "
        "datapoints_to_alarm int",
    )
    rows = sorted(threshold_alarms(points, rules).collect(), key=lambda r: r.at)
    assert [r.breaches for r in rows] == [1, 1, 2, 2, 3, 2, 2]
    assert [r.alarm for r in rows] == [False, False, False, False, True, False, False]


def test_decode_metrics_rules(spark):
    # Made-up delivery records for the test, one per decoding rule.
    data = [
        '{"namespace": "N", "name": "x", "at": "2026-06-25 00:10:00.000", "value": 3}',
        '{"namespace": "N", "name": "x", "at": "2026-06-25 00:10:00", "value": 1.5, "extra": true}',
        '{"namespace": "N", "name": "x", "value": null}',
        '{"namespace": "N", "name": "x", "at": "2026-06-25 00:10:00.000", "value": "3"}',
        '{"namespace": "N", "name": "x", "at": "2026-13-25 00:10:00"}',
        '{"namespace": "N", "name": "x", "at": "2026-06-25T00:10:00"}',
        '{"namespace": "N", "name": "x"',
        "[1, 2]",
        "",
        "metric x=1",
    ]
    df = spark.createDataFrame([(1, i, str(i), d) for i, d in enumerate(data)],
                               "batch_id long, pos int, record_id string, data string")
    got = {r.pos: (r.at, r.value) for r in decode_metrics(df).collect()}
    assert got == {0: (dt.datetime(2026, 6, 25, 0, 10), 3.0), 1: (dt.datetime(2026, 6, 25, 0, 10), 1.5), 2: (None, None)}


def test_approximate_p95_within_rank_bound(spark, sf001):
    import math
    from collections import defaultdict

    from adlake.plans.metric_reports import latency_p95_approx

    pts = spark.read.parquet(f"{sf001}/metric_points.parquet").where(F.col("name").isin("Latency", "Duration"))
    groups = defaultdict(list)
    for r in pts.select("namespace", "name", F.to_json("dimensions").alias("d"),
                        F.date_trunc("minute", "at").alias("m"), "value").collect():
        groups[(r.namespace, r.name, r.d, r.m)].append(r.value)
    got = latency_p95_approx(spark, sf001).select(
        "namespace", "name", F.to_json("dimensions").alias("d"), "period_start", "value").collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.namespace, r.name, r.d, r.period_start)])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and any(abs(k - 0.95 * n) <= 0.01 * n + 1 for k in ranks), (r, n)
        assert not math.isnan(r.value)


def test_exact_percentile_bracketing_path(spark):
    import numpy as np

    from adlake.operators.metrics import exact_percentile

    rng = np.random.default_rng(7)
    # Made-up values for the test: one crowded group with ties, a small group and a null-keyed group.
    big = [("big", float(v)) for v in np.round(rng.lognormal(3, 1, 20_000), 1)]
    small = [("small", float(v)) for v in (5.0, 1.0, 3.0)]
    nulls = [(None, float(v)) for v in range(50)]
    same = [("same", 7.0)] * 5_000 + [("same", float(v)) for v in range(300)]
    df = spark.createDataFrame(big + small + nulls + same, "g string, value double")
    got = {r.g: r.value for r in exact_percentile(df, ["g"], "value", 0.95, accuracy=50).collect()}
    for g, rows in (("big", big), ("small", small), (None, nulls), ("same", same)):
        assert got[g] == pytest.approx(float(np.percentile([v for _, v in rows], 95)), rel=1e-12), g
