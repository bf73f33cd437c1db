"""Texts that must be taken exactly: line breaks after a value, outer white space, and CSV staging, on rows made up here."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlake.functions import ids, times
from adlake.session import run_folder
from adlake.sources.warehouse import read_staged_csv, write_staged_csv

UUID = "00000000-0000-4000-8000-000000000001"


def test_nothing_may_follow_a_value(spark):
    row = spark.range(1).select(
        times.wire_time(F.lit("2026-07-01 10:00:00\n")).alias("wire"), times.metric_time(F.lit("2026-07-01 10:00:00\n")).alias("metric"),
        times.day_of(F.lit("2026-07-01\n")).alias("day"), ids.canonical_lookup_id(F.lit(UUID + "\n")).alias("lookup"),
        ids.is_uuid(F.lit(UUID + "\n")).alias("uuid"), ids.is_uuid(F.lit(UUID)).alias("good"),
        times.lake_time(F.lit("\t2026-07-01 10:00:00 \n")).alias("lake")).first()
    assert (row.wire, row.metric, row.day, row.lookup, row.uuid, row.good) == (None, None, None, None, False, True)
    assert row.lake is not None


def test_staged_texts_come_back(spark):
    texts = [" a", "a ", "\ta\t", "two\nlines", "cr\r", 'a "quote"', '"', "back\\slash", "\\N", "", None, "%0A", "50%", "a,b", "\\", "%255C"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    path = run_folder(spark, "test-stage")
    write_staged_csv(rows, path)
    assert sorted(map(tuple, read_staged_csv(spark, path, rows.schema).collect())) == list(enumerate(texts))


def test_month_bounds_do_not_depend_on_the_machine(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        got = spark.range(1).select(*[F.unix_seconds(times.month_start(y, m)) for y, m in ((2026, 6), (9999, 13), (2026, 13))]).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert tuple(got) == (1780272000, 253402300800, 1798761600)
