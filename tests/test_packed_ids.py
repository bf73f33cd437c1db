"""Packed texts: nothing is lost, and different texts stay different."""

from __future__ import annotations

from adlake.functions.ids import packed, unpacked
from adlake.operators.reconcile import multiset_counts


def test_packed_texts_come_back(spark):
    uuid = "1e1e3f2c-5d2d-4524-bddc-eeaeab3aa499"
    texts = [uuid, uuid.upper(), uuid.replace("-", ""), uuid + "\n", "", "sixteen letters.", "é\0", "\\N", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", packed("t").alias("b"))
    assert [r.t for r in rows.select("n", unpacked("b").alias("t")).orderBy("n").collect()] == texts
    assert rows.select("b").where("b IS NOT NULL").distinct().count() == len(texts) - 1
    assert rows.where("octet_length(b) = 16").count() == 1


def test_stores_are_compared_with_one_shuffle(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), (None, 2)], "t string, n int")
    found = multiset_counts({"a": a, "b": a.distinct(), "c": a}, ["t", "n"])
    assert [tuple(r) for r in found.collect()] == [("x", 1, 2, 1, 2)]
    one_side = multiset_counts({"a": a, "b": a, "c": a}, ["t", "n"])
    assert one_side._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
