"""Repair of the warehouse: every table holds the rows of its source again, equally often.

Daily loads miss rows that arrive late or are filed under another month, and direct loads take a row at midnight twice.  A
repair compares each table with its source row by row and reloads only the load days that differ, through the table's own
load: rows that break its constraints are set aside, and a second repair finds nothing to do.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.ids import pack_texts
from adlake.operators.constraints import WAREHOUSE_RULES, violation
from adlake.plans.advertising import impression_months, rebuild_month
from adlake.plans.lake_jobs import LakePaths, build_lake
from adlake.plans.serving_load import schedule
from adlake.plans.warehouse_load import ALL_TABLES, STAGED, load_all, load_table, read_loaded_days, source_rows
from adlake.session import cut_lineage
from adlake.sources.warehouse import LOAD_DAY


def _to_millisecond(df: DataFrame) -> DataFrame:
    return df.select(*[F.date_trunc("millisecond", c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes])


def _minutes(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per minute: rows on either side, whether they are the same ones, and whether each stands under its own load day.

    Either side's rows are told by the sum of their 64-bit hashes, kept in two halves that can't overflow.
    """
    digest = F.xxhash64(*columns)
    halves = {"_low": digest.bitwiseAND(F.lit(0xFFFFFFFF)), "_high": F.shiftrightunsigned(digest, 32)}
    surplus = [F.sum(F.when(F.col("_wanted"), half).otherwise(-half)).alias(name) for name, half in halves.items()]
    return rows.groupBy("day", "_minute").agg(
        F.count_if(~F.col("_wanted")).alias("rows_before"), F.count_if("_wanted").alias("rows_after"),
        F.bool_and("_own").alias("_in_place"), *surplus,
    ).select("day", "_minute", "rows_before", "rows_after",
             (F.col("_in_place") & (F.col("rows_before") == F.col("rows_after")) & (F.col("_low") == 0) & (F.col("_high") == 0)).alias("_same"))


def compare_days(stored: DataFrame, wanted: DataFrame, time: str) -> DataFrame:
    """Per ``day``: ``rows_before``, copies ``added`` and ``removed`` to reach ``wanted``, ``rows_after``, and ``differs``.

    Both frames hold the table's columns, the event's ``day`` and the ``load_day`` it is stored under.  ``differs`` tells
    whether the load day of that date lacks rows or has too many; a row under another load day is no part of it.
    Rows are first compared minute by minute of ``time``, without moving them; only those of minutes that differ are
    compared one by one.
    """
    columns = [c for c in stored.columns if c not in (LOAD_DAY, "day")]
    sides = [_to_millisecond(df).withColumn("_wanted", F.lit(side)) for df, side in ((stored, False), (wanted, True))]
    rows = sides[0].unionByName(sides[1]).select(
        "*", F.date_trunc("minute", time).alias("_minute"), F.coalesce(F.col(LOAD_DAY) == F.col("day"), F.lit(False)).alias("_own"))
    minutes = cut_lineage(_minutes(rows, columns))
    other = minutes.where(~F.col("_same")).select(F.col("_minute").alias("_other"))
    unlike = pack_texts(rows.join(other, F.col("_minute").eqNullSafe(F.col("_other")), "left_semi"))
    copies = unlike.groupBy("day", *columns).agg(
        F.count_if(~F.col("_wanted")).alias("_before"), F.count_if("_wanted").alias("_after"),
        F.count_if(~F.col("_wanted") & F.col("_own")).alias("_in_place"))
    surplus = F.col("_after") - F.col("_before")
    changes = copies.groupBy("day").agg(
        F.sum(F.greatest(surplus, F.lit(0))).alias("added"), F.sum(F.greatest(-surplus, F.lit(0))).alias("removed"),
        F.bool_or(F.col("_in_place") != F.col("_after")).alias("differs"))
    totals = minutes.groupBy("day").agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    return totals.join(changes.withColumnRenamed("day", "_day"), F.col("day").eqNullSafe(F.col("_day")), "left").select(
        "day", "rows_before", F.coalesce("added", F.lit(0)).alias("added"), F.coalesce("removed", F.lit(0)).alias("removed"),
        "rows_after", F.coalesce("differs", F.lit(False)).alias("differs"))


def repair_table(spark: SparkSession, paths: LakePaths, name: str) -> DataFrame:
    """Correct one warehouse table; returns ``(table_name, day, rows_before, added, removed, rows_after)``."""
    columns = WAREHOUSE_RULES[name].columns
    source, time = source_rows(spark, paths, name)
    timed = source.where(F.col(time).isNotNull()).select(*columns, F.to_date(time).alias(LOAD_DAY))
    stored = read_loaded_days(spark, paths, name).withColumn("day", F.to_date(time))
    wanted = timed.where(violation(WAREHOUSE_RULES[name]).isNull()).withColumn("day", F.col(LOAD_DAY))
    report = cut_lineage(compare_days(stored, wanted, time))
    misplaced = stored.where(F.col(LOAD_DAY) != F.col("day")).select(LOAD_DAY)
    days: list[dt.date] = sorted(row[0] for row in report.where("differs").select("day").union(misplaced).distinct().collect())
    if days:
        load_table(spark, paths, name, timed.where(F.col(LOAD_DAY).isin(days)), days=days, staged=name in STAGED, on_violation="set_aside")
    return report.drop("differs").select(F.lit(name).alias("table_name"), "*").select(
        "table_name", "day", "rows_before", "added", "removed", "rows_after")


def repair_warehouse(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Correct all eight warehouse tables; one row per table and day that has rows before or after."""
    return reduce(DataFrame.unionByName, [repair_table(spark, paths, name) for name in ALL_TABLES])


def repaired_warehouse_days(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily warehouse loads of every scheduled day, then repair the warehouse and report what changed."""
    paths = build_lake(spark, tables, "repair-warehouse")
    for year, month in impression_months(spark, paths):
        rebuild_month(spark, paths, year, month)
    load_all(spark, paths, schedule())
    return repair_warehouse(spark, paths)
