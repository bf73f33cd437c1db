"""The scheduled daily batch: lake load, attribution rebuild, serving load, warehouse loads.

For each run day it loads new raw files into the lake, rebuilds the
advertising partition of the day's month, upserts the day's traffic into the
serving table and runs the eight warehouse loads, then reports per day:
advertising rows of that impression day, traffic rows of that day, and
rows the warehouse loads appended and set aside.  Any failure stops the run.

Several days are run as one backfill: each month is rebuilt once and every
load handles all days in one pass, which gives the same tables as running
the days one after another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.plans.lake_jobs import LakePaths, etl_incremental, land_raw
from adlake.plans.inputs import raw_rows
from adlake.plans.serving_load import rebuild_months_of, schedule, seed_serving, upsert_days
from adlake.plans.warehouse_load import load_all
from adlake.schemas import KINDS
from adlake.session import cut_lineage, run_folder
from adlake.sources.lake import read_advertising
from adlake.sources.tables import read_table


def run(spark: SparkSession, paths: LakePaths, days: list[dt.date]) -> DataFrame:
    """Run the daily batch for ``days``; one summary row per day."""
    for kind in KINDS:
        etl_incremental(spark, kind, paths)
    rebuild_months_of(spark, paths, days)
    updates = cut_lineage(upsert_days(spark, paths, days))
    warehouse = load_all(spark, paths, days)
    texts = [d.isoformat() for d in days]
    adv = (
        read_advertising(spark, paths.advertising)
        .withColumn("day", F.to_date("impression_at"))
        .where(F.col("day").isin(days))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("advertising_rows"))
    )
    traffic = (
        updates.where(F.col("day").isin(texts))
        .groupBy(F.to_date("day").alias("day"))
        .agg(F.count(F.lit(1)).alias("traffic_rows"))
    )
    wh = warehouse.groupBy("day").agg(
        F.sum("loaded").alias("warehouse_loaded"), F.sum("set_aside").alias("warehouse_set_aside")
    )
    grid = spark.createDataFrame([(d,) for d in days], "day date")
    return (
        grid.join(adv, "day", "left")
        .join(traffic, "day", "left")
        .join(wh, "day", "left")
        .select(
            "day",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("advertising_rows", "traffic_rows", "warehouse_loaded", "warehouse_set_aside")],
        )
    )


def run_day(spark: SparkSession, paths: LakePaths, day: dt.date) -> DataFrame:
    """Run the daily batch for one day, as the schedule does each morning."""
    return run(spark, paths, [day])


def scheduled_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Land the captured tables, seed the serving table and run every scheduled day."""
    paths = LakePaths(run_folder(spark, "daily-run"))
    for kind in KINDS:
        land_raw(raw_rows(spark, tables, kind), paths, kind)
    seed_serving(read_table(spark, tables, "traffic_store"), paths.serving)
    return cut_lineage(run(spark, paths, schedule()))
