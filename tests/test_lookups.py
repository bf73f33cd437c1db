"""Traffic lookups against a plain-Python statement of the paging rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest

from adlake.operators.serving import traffic_pages, upsert_by_key
from tests import bruteforce as bf
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookups_match_rules(spark, scale):
    from tests.conftest import tables_dir

    folder = tables_dir(scale)
    store_pdf = pd.read_parquet(f"{folder}/traffic_store.parquet")
    req_pdf = pd.read_parquet(f"{folder}/lookup_requests.parquet")
    store = defaultdict(list)
    for r in store_pdf.drop_duplicates().itertuples():
        store[r.ad_id].append((r.day, int(r.impressions), int(r.clicks)))
    exp = Counter()
    for r in req_pdf.to_dict("records"):
        r["requested_at"] = pd.Timestamp(r["requested_at"]).tz_convert("UTC")
        for k in ("start", "end", "page", "limit"):
            if isinstance(r[k], float):
                r[k] = None
        exp[(int(r["request_id"]), *bf.lookup(r, store))] += 1
    got = traffic_pages(
        spark.read.parquet(f"{folder}/traffic_store.parquet").dropDuplicates(),
        spark.read.parquet(f"{folder}/lookup_requests.parquet"),
    )
    assert_same(rows_of(got), exp)


def test_pages_concatenate_to_range(spark):
    # A made-up ad and stored days for the test.
    ad = "b5b4094c-7081-1825-d459-4e6a5a227e49"
    store = spark.createDataFrame(
        [(ad, f"2019-06-{d:02d}", d, 1) for d in range(1, 11)], "ad_id string, day string, impressions long, clicks long"
    )
    seen, after = [], None
    for i in range(10):
        req = spark.createDataFrame(
            [(i, pd.Timestamp("2019-06-20", tz="UTC").to_pydatetime(), ad.upper(), "2019-06-02", "2019-06-09", after, "3")],
            "request_id long, requested_at timestamp, ad_id string, start string, end string, page string, limit string",
        )
        (r,) = traffic_pages(store, req).collect()
        assert r.status == 200
        seen += [d.day for d in r.days]
        if r.next == "":
            break
        after = r.next
    assert seen == [f"2019-06-{d:02d}" for d in range(2, 10)]


def test_upsert_keeps_other_keys(spark):
    cur = spark.createDataFrame([("a", "d1", 1, 1), ("a", "d2", 2, 2), ("b", "d1", 3, 3)],
                                "ad_id string, day string, impressions long, clicks long")
    upd = spark.createDataFrame([("a", "d2", 9, 9), ("c", "d1", 5, 5)], cur.schema)
    got = {tuple(r) for r in upsert_by_key(cur, upd, ["ad_id", "day"]).collect()}
    assert got == {("a", "d1", 1, 1), ("a", "d2", 9, 9), ("b", "d1", 3, 3), ("c", "d1", 5, 5)}
