"""Daily refresh of the traffic counts with events that arrived late, and the log of every count that changed.

The log is Parquet partitioned by ``run_day`` and keeps the counts between runs as well: an ad-day's current counts stand in
its latest row.  So a run commits one thing only, its own part of the log, and nothing can get out of step if it stops
halfway.  Running a day again finds the same counts before it and leaves the log as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.operators.late_traffic import traffic_changes
from adlake.plans.lake_jobs import LakePaths, build_lake
from adlake.schemas import KINDS, TRAFFIC_CHANGES
from adlake.session import cut_lineage
from adlake.sources.lake import read_lake_arrivals

_AD_DAY = ["ad_id", "day"]
_COUNTS = ["impressions", "clicks"]


def change_log(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Every logged change: ``run_day``, ad-day, counts before and after."""
    spark.createDataFrame([], TRAFFIC_CHANGES).write.mode("append").partitionBy("run_day").parquet(paths.traffic_log)
    return spark.read.schema(TRAFFIC_CHANGES).parquet(paths.traffic_log).select(
        "run_day", *[c for c in TRAFFIC_CHANGES.names if c != "run_day"])


def current_counts(log: DataFrame) -> DataFrame:
    """Daily counts ``(ad_id, day, impressions, clicks)`` as the last run in ``log`` left them."""
    last = F.max_by(F.struct("impressions", "clicks"), "run_day").alias("_last")
    return log.groupBy(*_AD_DAY).agg(last).select(*_AD_DAY, "_last.*")


def refresh_days(spark: SparkSession, paths: LakePaths, days: list[dt.date]) -> None:
    """Count the lake rows that arrived from the first to the last of ``days`` and log, day by day, the ad-days they change.

    The lake is read once for all days, and the log is the same as after one run for each of them in order.
    """
    first, last = min(days), max(days)
    changes = traffic_changes(*[read_lake_arrivals(spark, paths.lake(kind), kind) for kind in KINDS], last, first)
    earlier = current_counts(change_log(spark, paths).where(F.col("run_day") < F.lit(first))).withColumnsRenamed(
        {c: f"_{c}" for c in _COUNTS})
    so_far = Window.partitionBy(*_AD_DAY).orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changes.join(earlier, _AD_DAY, "left").na.fill(0, [f"_{c}" for c in _COUNTS]).select(
        "run_day", *_AD_DAY, *[(F.col(f"_{c}") + F.sum(c).over(so_far)).alias(f"_{c}_now") for c in _COUNTS], *_COUNTS)
    logged = cut_lineage(counted.select(
        "run_day", *_AD_DAY, *[(F.col(f"_{c}_now") - F.col(c)).alias(f"{c}_before") for c in _COUNTS],
        *[F.col(f"_{c}_now").alias(c) for c in _COUNTS]))
    for day in sorted(days):
        logged.where(F.col("run_day") == F.lit(day)).drop("run_day").write.mode("overwrite").parquet(f"{paths.traffic_log}/run_day={day}")


def refresh_day(spark: SparkSession, paths: LakePaths, run_day: dt.date) -> None:
    """Count the lake rows that arrived on ``run_day`` and log each ad-day whose counts they change.  Run days in order."""
    refresh_days(spark, paths, [run_day])


def arrival_days_of_lake(spark: SparkSession, paths: LakePaths) -> list[dt.date]:
    """Days on which lake rows arrived, in order; their number is bounded by the calendar."""
    days = [read_lake_arrivals(spark, paths.lake(kind), kind).select("arrival_day") for kind in KINDS]
    return sorted(row.arrival_day for row in days[0].union(days[1]).where("arrival_day IS NOT NULL").distinct().collect())


def logged_traffic_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Load the lake, refresh the counts for every arrival day, then for the last day again, and read the log."""
    paths = build_lake(spark, tables, "late-refresh")
    days = arrival_days_of_lake(spark, paths)
    if days:
        refresh_days(spark, paths, days)
        refresh_day(spark, paths, days[-1])
    return change_log(spark, paths)
