"""The advertising lake table: attributed rows partitioned by impression year and month.

A month rebuild reads the month's impressions from that month's arrival
partition, the one before (clocks that run ahead) and every later one (late
arrivals), pairs them with all lake
clicks, and replaces only that month's partition (dynamic partition
overwrite), so a rerun gives the same table.  The all-history append, which
stamps everything with the run's month and duplicates rows on every run, is
kept as a separate job to show that duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.times import month_start
from adlake.operators.attribution import attribute_clicks
from adlake.plans.lake_jobs import LakePaths, build_lake
from adlake.sources.lake import read_advertising, read_lake


def month_rows(spark: SparkSession, paths: LakePaths, months: list[tuple[int, int]]) -> DataFrame:
    """Advertising rows whose impression falls in one of the UTC ``months``, stamped with it."""
    numbers = sorted({year * 12 + month for year, month in months})
    first_year, first_month = divmod(numbers[0] - 2, 12)
    arrived_since = (F.col("year") > first_year) | ((F.col("year") == first_year) & (F.col("month") >= first_month + 1))
    shown = F.year("occurred_at") * 12 + F.month("occurred_at")
    imp = read_lake(spark, paths.lake("impressions"), "impressions").where(
        arrived_since & (F.col("occurred_at") >= month_start(*min(months))) & (F.col("occurred_at") < month_start(max(months)[0], max(months)[1] + 1))
        & shown.isin(numbers) & (F.col("year") * 12 + F.col("month") >= shown - 1)
    )
    clk = read_lake(spark, paths.lake("clicks"), "clicks")
    return attribute_clicks(imp, clk).select(
        "ad_id", "impression_at", "click_at", F.year("impression_at").alias("year"), F.month("impression_at").alias("month")
    )


def rebuild_months(spark: SparkSession, paths: LakePaths, months: list[tuple[int, int]]) -> None:
    """Replace the advertising partitions of ``months``; other months stay.  All lake clicks are shuffled once for all of them."""
    if months:
        (
            month_rows(spark, paths, months)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .orc(paths.advertising)
        )


def rebuild_month(spark: SparkSession, paths: LakePaths, year: int, month: int) -> None:
    """Replace the advertising partition of one month; other months stay."""
    rebuild_months(spark, paths, [(year, month)])


def append_all_history(spark: SparkSession, paths: LakePaths, year: int, month: int) -> None:
    """Append every attributed row stamped with the run's year and month, without any filter."""
    rows = attribute_clicks(
        read_lake(spark, paths.lake("impressions"), "impressions"), read_lake(spark, paths.lake("clicks"), "clicks")
    )
    rows.select("*", F.lit(year).alias("year"), F.lit(month).alias("month")).write.mode("append").partitionBy(
        "year", "month"
    ).orc(paths.advertising)


def impression_months(spark: SparkSession, paths: LakePaths) -> list[tuple[int, int]]:
    """The (year, month) pairs holding an impression time; bounded by the calendar span."""
    rows = (
        read_lake(spark, paths.lake("impressions"), "impressions")
        .where(F.col("occurred_at").isNotNull())
        .select(F.year("occurred_at").alias("y"), F.month("occurred_at").alias("m"))
        .distinct()
        .collect()
    )
    return sorted((r.y, r.m) for r in rows)


def rebuilt_advertising(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild every impression month, then the first month again, and read the table."""
    paths = build_lake(spark, tables, "build-advertising")
    months = impression_months(spark, paths)
    for y, m in months + months[:1]:
        rebuild_month(spark, paths, y, m)
    return read_advertising(spark, paths.advertising)


def appended_advertising(
    spark: SparkSession, tables: str, months: tuple[tuple[int, int], ...] = ((2026, 6), (2026, 7))
) -> DataFrame:
    """Run the all-history append once for each run month and read the duplicated table."""
    paths = build_lake(spark, tables, "advertising-all-history")
    for y, m in months:
        append_all_history(spark, paths, y, m)
    return read_advertising(spark, paths.advertising)
