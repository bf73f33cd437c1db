"""Backfill after an outage: replay saved capture requests and bring everything that depends on them up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.ids import packed
from adlake.operators.lake_mapping import to_lake
from adlake.plans.capture_jobs import arrival_days, landed_events, run_capture
from adlake.plans.lake_jobs import LakePaths, build_lake, etl_incremental
from adlake.plans.serving_load import read_serving, rebuild_months_of, seed_serving, upsert_days
from adlake.schemas import KINDS
from adlake.session import bounded_broadcast
from adlake.sources.lake import read_lake
from adlake.sources.tables import read_table

MAX_BROADCAST_CLICKS = 200_000


def replayed_rows(spark: SparkSession, paths: LakePaths, requests: DataFrame, kind: str) -> DataFrame:
    """Lake form of the events that raw storage holds from ``requests``."""
    landed = landed_events(spark, paths, kind, arrival_days(requests, "received_at"))
    return to_lake(landed.join(requests.select("request_id"), "request_id", "left_semi"), kind)


def affected_days(spark: SparkSession, paths: LakePaths, requests: DataFrame) -> list[dt.date]:
    """Days of the impressions that were replayed or clicked in ``requests``; their number is bounded by the calendar."""
    keys, day = [packed(k).alias(k) for k in ("ad_id", "impression_id")], F.to_date("occurred_at").alias("day")
    # few clicks are sent to all impressions; for many, both sides are shuffled, and packed IDs take half the room
    answers = bounded_broadcast(replayed_rows(spark, paths, requests, "clicks").select(*keys), MAX_BROADCAST_CLICKS)
    clicked = read_lake(spark, paths.lake("impressions"), "impressions").select(*keys, day).join(answers, ["ad_id", "impression_id"], "left_semi")
    shown = replayed_rows(spark, paths, requests, "impressions").select(day).union(clicked.select("day"))
    days = shown.where(F.col("day").isNotNull()).distinct()
    return sorted(row.day for row in days.collect())


def backfill(spark: SparkSession, paths: LakePaths, requests: DataFrame) -> None:
    """Land ``requests`` as the capture jobs do, load the lake, and refresh attribution and serving table where they count.

    Every step leaves out or replaces what an earlier run has done, so a backfill can be run again at any time, also after
    one that stopped halfway.
    """
    run_capture(requests, paths, replay=True)
    for kind in KINDS:
        etl_incremental(spark, kind, paths)
    days = affected_days(spark, paths, requests)
    if days:
        rebuild_months_of(spark, paths, days)
        upsert_days(spark, paths, days)


def backfilled_serving_table(spark: SparkSession, tables: str) -> DataFrame:
    """Load the lake and the serving table, replay all saved requests twice, and read the serving table."""
    paths = build_lake(spark, tables, "backfill")
    seed_serving(read_table(spark, tables, "traffic_store"), paths.serving)
    saved = read_table(spark, tables, "saved_requests")
    for _ in range(2):
        backfill(spark, paths, saved)
    return read_serving(spark, paths.serving)
