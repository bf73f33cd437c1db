"""Attribution and traffic reports over the whole captured history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.selection import rows_where
from adlake.operators.attribution import attribute_clicks, unattributed_clicks
from adlake.operators.traffic import ad_traffic_from_lake, daily_ctr, monthly_report
from adlake.plans.inputs import lake_rows


def attributed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Advertising rows: every lake impression paired with each of its lake clicks."""
    return attribute_clicks(lake_rows(spark, tables, "impressions"), lake_rows(spark, tables, "clicks"))


def traffic_both_sides(spark: SparkSession, tables: str) -> DataFrame:
    """Daily traffic per ad over all days, keeping ad-days with both unclicked impressions and clicks."""
    return ad_traffic_from_lake(lake_rows(spark, tables, "impressions"), lake_rows(spark, tables, "clicks"))


def traffic_one_sided(spark: SparkSession, tables: str) -> DataFrame:
    """Daily traffic per ad over all days, with zero for a missing side."""
    return ad_traffic_from_lake(
        lake_rows(spark, tables, "impressions"), lake_rows(spark, tables, "clicks"), keep_one_sided=True
    )


def clickthrough_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Clickthrough rate per ad and day, in [0, 1]."""
    return daily_ctr(traffic_one_sided(spark, tables))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Lake impressions filed under another month than their event month.

    Any day slice that pairs a partition with a time range misses them.
    """
    lake = lake_rows(spark, tables, "impressions")
    misfiled = F.col("occurred_at").isNotNull() & (
        (F.col("year") != F.year("occurred_at")) | (F.col("month") != F.month("occurred_at"))
    )
    row = F.struct(
        "impression_id", "ad_id", "occurred_at", "year", "month",
        F.year("occurred_at").alias("event_year"), F.month("occurred_at").alias("event_month"),
    )
    # Selected through a generator so the time reading is not repeated in a pushed-down filter.
    return lake.select(F.inline(rows_where(misfiled, row)))


def ads_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """The customers' report: per ad and month, impressions served and clicked, true clickthrough rate, usual time to click."""
    return monthly_report(lake_rows(spark, tables, "impressions"), lake_rows(spark, tables, "clicks"))


def clicks_without_impression(spark: SparkSession, tables: str) -> DataFrame:
    """Every click that no impression was credited with, and why."""
    return unattributed_clicks(lake_rows(spark, tables, "impressions"), lake_rows(spark, tables, "clicks"))
