"""Capture jobs: what lands equals the accepted events, by the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlake.operators import capture
from adlake.plans import capture_jobs
from adlake.plans.lake_jobs import LakePaths
from adlake.schemas import EVENT_FIELDS, KINDS
from adlake.session import run_folder
from adlake.sources.raw import write_raw
from adlake.streaming.capture_stream import streamed_capture
from tests import bruteforce as bf
from tests.compare import assert_same, rows_of


def _expected(folder: str, kinds: tuple[str, ...], with_kind: bool) -> Counter:
    exp = Counter()
    df = pd.read_parquet(f"{folder}/capture_requests.parquet")
    for r in df.itertuples():
        if r.kind not in kinds or not bf.batch(r.kind, r.body)[0]:
            continue
        for pos, e in enumerate(bf.body_object(r.body)[r.kind]):
            if not bf.event_valid(r.kind, e):
                continue
            arrived = pd.Timestamp(r.received_at).tz_convert("UTC").tz_localize(None).to_pydatetime()
            fields = [e.get(k) for k in bf.EVENT_FIELDS[r.kind]]
            if with_kind:
                fields = [e.get("impression_id"), e.get("click_id"), e.get("ad_id"), e.get("occurred_at")]
                exp[(r.kind, int(r.request_id), pos, *fields, arrived)] += 1
            else:
                exp[(int(r.request_id), pos, *fields, arrived)] += 1
    return exp


@pytest.mark.parametrize("kind", ["impressions", "clicks"])
def test_capture_job_lands_accepted_events(spark, sf001, kind):
    job = capture_jobs.captured_impressions if kind == "impressions" else capture_jobs.captured_clicks
    assert_same(rows_of(job(spark, sf001)), _expected(sf001, (kind,), False))


def test_streaming_capture_lands_both_kinds(spark, sf001):
    assert_same(rows_of(streamed_capture(spark, sf001)), _expected(sf001, ("impressions", "clicks"), True))


def test_capture_to_traffic_has_no_matching_clicks(spark, sf001):
    # Posted clicks name no posted impression, so no ad-day has both sides.
    assert capture_jobs.captured_traffic(spark, sf001).count() == 0


def test_traffic_from_posted_clicks(spark, tmp_path):
    """Made-up requests: of three impressions on one day, one is clicked twice and one not at all; a late click names the third."""
    ids = {n: f"00000000-0000-4000-8000-00000000000{n}" for n in range(10)}
    shown = [{"impression_id": ids[i], "ad_id": ids[9], "occurred_at": f"2026-07-01 10:00:0{i}"} for i in (1, 2, 3)]
    clicked = [{"impression_id": ids[i], "ad_id": ids[9], "occurred_at": f"2026-07-02 10:00:0{i}"} for i in (1, 1, 3)]
    at = dt.datetime(2026, 7, 2, 12)
    rows = [(1, "impressions", at, json.dumps({"impressions": shown})), (2, "clicks", at, json.dumps({"clicks": clicked})), (3, "clicks", at, "{")]
    spark.createDataFrame(rows, "request_id long, kind string, received_at timestamp, body string").write.parquet(f"{tmp_path}/capture_requests.parquet")
    assert [tuple(r) for r in capture_jobs.captured_traffic(spark, str(tmp_path)).collect()] == [(ids[9], "2026-07-01", 1, 3)]


def test_a_replay_lands_only_what_is_missing(spark, sf001):
    paths = LakePaths(run_folder(spark, "test-replay"))
    saved = spark.read.parquet(f"{sf001}/saved_requests.parquet")
    once = {kind: rows_of(capture.accepted_events(capture.checked_events(saved), kind)) for kind in KINDS}
    # The first run is cut short: half of the requests, and of one more only the first event.
    capture_jobs.run_capture(saved.where("request_id % 2 = 0"), paths)
    one = capture.accepted_events(capture.checked_events(saved.where("request_id % 2 = 1")), "impressions").orderBy("request_id", "pos").limit(1)
    write_raw(one, paths.raw("impressions"), EVENT_FIELDS["impressions"], extra=["request_id", "pos", "arrived_at"])
    for _ in range(2):
        capture_jobs.run_capture(saved, paths, replay=True)
        for kind in KINDS:
            assert_same(rows_of(capture_jobs.landed_events(spark, paths, kind)), once[kind])
            results = spark.read.parquet(capture_jobs.results_path(paths, kind))
            assert_same(rows_of(results), rows_of(capture.capture_results(saved.where(F.col("kind") == kind)).select(results.columns)))
            aside = spark.read.parquet(capture_jobs.refused_path(paths, kind))
            assert aside.count() == aside.select("request_id", "pos").distinct().count()
