"""Capture jobs: validate posted batches, land accepted events, set rejects aside, report results.

Each posted body is parsed once; the checked events are materialized in the
shared checkpoint folder and then feed three writes: accepted events as raw
gzip JSON lines by arrival hour (with the request and position they came
from, and their arrival instant), refused events with their reason, and the
per-request capture results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from adlake.operators import capture
from adlake.operators.traffic import ad_traffic_from_lake
from adlake.plans.lake_jobs import LakePaths, etl_incremental
from adlake.schemas import EVENT_FIELDS, KINDS
from adlake.session import cut_lineage, run_folder, use_utc
from adlake.sources.lake import read_lake
from adlake.sources.raw import folder_day, read_raw, write_raw
from adlake.sources.tables import read_table

# Columns landed with each accepted event besides its fields.
LANDED_EXTRA = StructType(
    [StructField("request_id", LongType()), StructField("pos", IntegerType()), StructField("arrived_at", TimestampType())]
)


def run_capture(requests: DataFrame, paths: LakePaths, kinds: tuple[str, ...] = KINDS, *, replay: bool = False) -> None:
    """Run the capture endpoints over posted ``requests`` and land the results under ``paths``.

    A ``replay`` leaves out what an earlier run has landed or set aside.  Every landed line carries its request and
    position, so raw storage itself tells which events it holds, even if a run stopped while it wrote.
    """
    checked = cut_lineage(capture.checked_events(requests))
    for kind in kinds:
        events, refused, results = checked.where(F.col("kind") == kind), refused_path(paths, kind), results_path(paths, kind)
        accepted, aside = capture.accepted_events(events, kind), events.where(F.col("error_code").isNotNull())
        answers = capture.results_of(events)
        if replay:
            write_raw(accepted.limit(0), paths.raw(kind), EVENT_FIELDS[kind])  # creates the folder, or leaves it as it is
            landed = landed_events(requests.sparkSession, paths, kind, arrival_days(accepted, "arrived_at"))
            accepted = _without(accepted, landed, "request_id", "pos")
            aside, answers = _without(aside, _stored(aside, refused), "request_id", "pos"), _without(answers, _stored(answers, results), "request_id")
        write_raw(accepted, paths.raw(kind), EVENT_FIELDS[kind], extra=["request_id", "pos", "arrived_at"])
        aside.write.mode("append").parquet(refused)
        answers.write.mode("append").parquet(results)


def refused_path(paths: LakePaths, kind: str) -> str:
    return paths.staging(f"rejected/{kind}")


def results_path(paths: LakePaths, kind: str) -> str:
    return paths.staging(f"results/{kind}")


def _without(rows: DataFrame, there: DataFrame, *keys: str) -> DataFrame:
    return cut_lineage(rows.join(there.select(*keys), list(keys), "left_anti").select(rows.columns))


def _stored(like: DataFrame, path: str) -> DataFrame:
    """Rows stored at ``path``; appending no rows first creates it, or leaves it as it is."""
    like.limit(0).write.mode("append").parquet(path)
    return like.sparkSession.read.schema(like.schema).parquet(path)


def arrival_days(rows: DataFrame, arrived_at: str) -> list[dt.date]:
    """The days on which ``rows`` arrived; their number is bounded by the calendar."""
    return [row.day for row in rows.select(F.to_date(arrived_at).alias("day")).distinct().collect()]


def landed_events(spark: SparkSession, paths: LakePaths, kind: str, days: list[dt.date] | None = None) -> DataFrame:
    """Events the capture job landed for ``kind``, read back from the raw folders of the given arrival ``days``, or all."""
    raw = read_raw(spark, paths.raw(kind), kind, extra=LANDED_EXTRA)
    kept = raw if days is None else raw.where(folder_day().isin(days))
    return kept.select("request_id", "pos", *EVENT_FIELDS[kind], "arrived_at")


def _captured(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    use_utc(spark)
    paths = LakePaths(run_folder(spark, f"capture-{kind}"))
    run_capture(read_table(spark, tables, "capture_requests").where(F.col("kind") == kind), paths, (kind,))
    return landed_events(spark, paths, kind)


def captured_impressions(spark: SparkSession, tables: str) -> DataFrame:
    """Capture job for impressions: accepted events landed as raw rows, read back."""
    return _captured(spark, tables, "impressions")


def captured_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Capture job for clicks: accepted events landed as raw rows, read back."""
    return _captured(spark, tables, "clicks")


def captured_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """From posted bodies to daily traffic: capture, land, load the lake, attribute and aggregate."""
    use_utc(spark)
    paths = LakePaths(run_folder(spark, "capture-to-traffic"))
    run_capture(read_table(spark, tables, "capture_requests"), paths)
    for kind in KINDS:
        etl_incremental(spark, kind, paths)
    return ad_traffic_from_lake(
        read_lake(spark, paths.lake("impressions"), "impressions"), read_lake(spark, paths.lake("clicks"), "clicks")
    )


def refused_events(spark: SparkSession, tables: str) -> DataFrame:
    """The events that the capture jobs set aside, read back: (request_id, kind, pos, reason)."""
    use_utc(spark)
    paths = LakePaths(run_folder(spark, "capture-refused"))
    run_capture(read_table(spark, tables, "capture_requests"), paths)
    return spark.read.parquet(*[refused_path(paths, kind) for kind in KINDS]).select(
        "request_id", "kind", "pos", F.col("error_code").alias("reason"))
