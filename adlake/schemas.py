"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, TS, I, L, D, B = StringType(), TimestampType(), IntegerType(), LongType(), DoubleType(), BooleanType()

# Event fields per kind, in wire order.
EVENT_FIELDS = {
    "impressions": ["impression_id", "ad_id", "occurred_at"],
    "clicks": ["impression_id", "click_id", "ad_id", "occurred_at"],
}
# Fields an event of each kind must carry.
REQUIRED_FIELDS = {
    "impressions": ["ad_id", "occurred_at"],
    "clicks": ["impression_id", "ad_id", "occurred_at"],
}
KINDS = ("impressions", "clicks")

# Raw landed rows: every field is text, as sent.
RAW_PARTITIONS = ["partition_0", "partition_1", "partition_2", "partition_3"]
RAW_EVENT = {k: _s(*[(f, S) for f in EVENT_FIELDS[k]]) for k in KINDS}
RAW_EVENT_WITH_PARTITIONS = {
    k: _s(*[(f, S) for f in EVENT_FIELDS[k]], *[(p, S) for p in RAW_PARTITIONS]) for k in KINDS
}

# Lake tables, partitioned by arrival year and month.
LAKE = {
    "impressions": _s(("impression_id", S), ("ad_id", S), ("occurred_at", TS), ("year", I), ("month", I)),
    "clicks": _s(
        ("impression_id", S), ("click_id", S), ("ad_id", S), ("occurred_at", TS), ("year", I), ("month", I)
    ),
}
# Lake files also keep the UTC day a row arrived on.
ARRIVAL_DAY = StructField("arrival_day", DateType(), True)
ADVERTISING = _s(("ad_id", S), ("impression_at", TS), ("click_at", TS), ("year", I), ("month", I))
AD_TRAFFIC = _s(("ad_id", S), ("day", S), ("impressions", L), ("clicks", L))

DIMENSIONS = ArrayType(_s(("name", S), ("value", S)))
METRIC = _s(("namespace", S), ("name", S), ("at", TS), ("value", D))
METRIC_WITH_DIMENSIONS = StructType(
    [
        StructField("namespace", S),
        StructField("name", S),
        StructField("dimensions", DIMENSIONS),
        StructField("at", TS),
        StructField("value", D),
    ]
)
# Daily summaries of service levels; ``latency`` is a quantile sketch.
SERVICE_SUMMARY = StructType(
    [
        StructField("namespace", S),
        StructField("dimensions", DIMENSIONS),
        StructField("requests", D),
        StructField("errors", D),
        StructField("latency", BinaryType()),
        StructField("day", DateType()),
    ]
)
# Log of changed daily counts, one part for each run day.
TRAFFIC_CHANGES = _s(
    ("ad_id", S), ("day", S), ("impressions_before", L), ("clicks_before", L), ("impressions", L), ("clicks", L), ("run_day", DateType())
)
DAY_LIST = ArrayType(_s(("day", S), ("impressions", L), ("clicks", L)))
