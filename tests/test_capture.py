"""Capture batch and event checks against a plain-Python statement of the rules."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlake.operators import capture
from tests import bruteforce as bf
from tests.compare import assert_same, rows_of


@pytest.fixture(scope="module")
def requests_pdf(sf001):
    import pandas as pd

    return pd.read_parquet(f"{sf001}/capture_requests.parquet")


@pytest.fixture(scope="module")
def requests(spark, sf001):
    return spark.read.parquet(f"{sf001}/capture_requests.parquet")


def test_validate_batches(requests, requests_pdf):
    exp = Counter()
    for r in requests_pdf.itertuples():
        valid, count = bf.batch(r.kind, r.body)
        exp[(int(r.request_id), r.kind, valid, count)] += 1
    assert_same(rows_of(capture.validate_batches(requests)), exp)


def test_validate_events_and_results(requests, requests_pdf):
    exp_events, exp_results = Counter(), Counter()
    for r in requests_pdf.itertuples():
        valid, _ = bf.batch(r.kind, r.body)
        if not valid:
            continue
        events = bf.body_object(r.body)[r.kind]
        failed = []
        for pos, e in enumerate(events):
            ok = bf.event_valid(r.kind, e)
            exp_events[(int(r.request_id), pos, ok)] += 1
            if not ok:
                failed.append(pos)
        exp_results[(int(r.request_id), len(events), len(events) - len(failed), len(failed), tuple(failed))] += 1
    got = capture.validate_events(requests).select("request_id", "pos", "valid")
    assert_same(rows_of(got), exp_events)
    codes = capture.validate_events(requests).collect()
    assert all((c.error_code is None) == c.valid for c in codes)
    assert_same(rows_of(capture.capture_results(requests)), exp_results)


def test_unpack_batches(requests, requests_pdf):
    exp = Counter()
    for r in requests_pdf.itertuples():
        obj = bf.body_object(r.body)
        arr = obj.get(r.kind) if obj is not None else None
        if not isinstance(arr, list):
            continue
        for pos, e in enumerate(arr):
            fields = tuple(bf.field_text(e, k) for k in ("impression_id", "click_id", "ad_id", "occurred_at"))
            extra = (
                tuple(sorted(k for k in e if k not in ("impression_id", "click_id", "ad_id", "occurred_at")))
                if isinstance(e, dict)
                else None
            )
            exp[(int(r.request_id), r.kind, pos, *fields, extra)] += 1
    assert_same(rows_of(capture.unpack_batches(requests)), exp)


def test_infer_event_schema(requests, requests_pdf):
    kinds_of = {None: "null", str: "string", bool: "boolean", dict: "object", list: "array", int: "number", float: "number"}
    per_kind = Counter()
    seen: dict[tuple[str, str], dict] = {}
    for r in requests_pdf.itertuples():
        obj = bf.body_object(r.body)
        arr = obj.get(r.kind) if obj is not None else None
        if not isinstance(arr, list):
            continue
        for e in arr:
            if not isinstance(e, dict):
                continue
            per_kind[r.kind] += 1
            for k, v in e.items():
                s = seen.setdefault((r.kind, k), {"types": set(), "n": 0, "nulls": 0})
                s["n"] += 1
                t = kinds_of[type(v) if v is not None else None]
                if t == "null":
                    s["nulls"] += 1
                else:
                    s["types"].add(t)
    exp = Counter()
    for (kind, field), s in seen.items():
        nullable = s["n"] < per_kind[kind] or s["nulls"] > 0
        exp[(kind, field, tuple(sorted(s["types"])), nullable, s["n"])] += 1
    assert_same(rows_of(capture.infer_event_schema(requests)), exp)


def test_handmade_batches(spark):
    # Made-up capture bodies for the test, covering the batch and event rules.
    ad = "b5b4094c-7081-1825-d459-4e6a5a227e49"
    good = {"ad_id": ad, "occurred_at": "2019-06-06 10:00:00"}
    bodies = [
        (1, "impressions", json.dumps({"impressions": [good]})),
        (2, "impressions", json.dumps({"impressions": [good] * 500})),
        (3, "impressions", json.dumps({"impressions": [good] * 501})),
        (4, "impressions", json.dumps({"impressions": []})),
        (5, "impressions", json.dumps({"impressions": [good]}) + " x"),
        (6, "impressions", json.dumps({"impressions": [good]}) + "]"),
        (7, "impressions", json.dumps({"impressions": [good], "source": "x"})),
        (8, "clicks", json.dumps({"impressions": [good]})),
        (9, "impressions", '{"impressions": [{"ad_id": "' + ad + '", "occurred_at": "2019-06-06 10:00:00.123"}'),
        (10, "impressions", "  " + json.dumps({"impressions": [
            {**good, "occurred_at": "2019-06-06 10:00:00.123"},
            {**good, "occurred_at": "2019-06-06T10:00:00"},
            {**good, "occurred_at": "2019-13-06 10:00:00"},
            {**good, "impression_id": None},
            {**good, "impression_id": 12345},
            {**good, "extra": "x"},
            {"occurred_at": "2019-06-06 10:00:00"},
            {**good, "ad_id": "{" + ad + "}"},
            "not an object",
        ]}, indent=2) + "\n"),
        (11, "clicks", None),
        (12, "clicks", "null"),
    ]
    df = spark.createDataFrame(bodies, "request_id long, kind string, body string")
    got = {r.request_id: (r.batch_valid, r.event_count) for r in capture.validate_batches(df).collect()}
    assert got == {
        1: (True, 1), 2: (True, 500), 3: (False, 501), 4: (False, 0), 5: (False, None), 6: (False, None),
        7: (False, 1), 8: (False, None), 9: (False, None), 10: (True, 9), 11: (False, None), 12: (False, None),
    }
    res = {r.request_id: r for r in capture.capture_results(df).collect()}
    assert res[10].failed_positions == [1, 2, 3, 4, 5, 6, 7, 8]
    assert res[10].accepted == 1 and res[1].failed_count == 0 and res[2].events == 500


def test_repeated_key_keeps_its_batch(spark):
    from adlake.functions.capture_json import field_text, with_json_object

    # A made-up body that holds one key twice.
    df = with_json_object(spark.createDataFrame([('{"a": "x", "b": "1", "a": "y"}',)], "body string"), "body", "obj")
    assert [tuple(r) for r in df.select(field_text(F.col("obj"), "a"), field_text(F.col("obj"), "b")).collect()] == [("y", "1")]
