"""The operations report on service levels, from stored daily summaries that outlive the metric points.

The store is Parquet partitioned by ``day``.  Summarising a day again replaces its summary and no other, so a repeated run
counts once.  A day has to be summarised while all of its points are still there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.service_levels import daily_summaries, service_levels
from adlake.schemas import SERVICE_SUMMARY
from adlake.session import run_folder, use_utc
from adlake.sources.tables import read_table


def store_summaries(points: DataFrame, root: str, days: Collection[dt.date] | None = None) -> None:
    """Summarise the points of ``days`` (all days that have points, if none are named) into the store at ``root``."""
    if days is not None:
        points = points.where(F.to_date("at").isin(*days))
    daily_summaries(points).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(root)


def stored_service_levels(spark: SparkSession, root: str) -> DataFrame:
    """Service levels of every day and month that the store at ``root`` knows."""
    return service_levels(spark.read.schema(SERVICE_SUMMARY).parquet(root))


def service_level_report(spark: SparkSession, tables: str) -> DataFrame:
    """Store a summary of each day of the metric store and report days and months from the summaries alone."""
    use_utc(spark)
    root = f"{run_folder(spark, 'service-levels')}/summaries"
    store_summaries(read_table(spark, tables, "metric_points"), root)
    return stored_service_levels(spark, root)
