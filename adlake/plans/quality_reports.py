"""Data quality reports: constraint violations, raw-versus-lake reconciliation, lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.constraints import WAREHOUSE_RULES, constraint_report
from adlake.operators.reconcile import raw_lake_by_arrival_day
from adlake.operators.serving import traffic_pages
from adlake.plans.serving_load import schedule
from adlake.plans.inputs import lake_rows, raw_rows
from adlake.plans.lake_jobs import build_lake
from adlake.plans import traffic_reports
from adlake.plans.traffic_reports import attributed_rows
from adlake.schemas import KINDS
from adlake.session import use_utc
from adlake.sources.lake import read_lake_arrivals
from adlake.sources.tables import read_table


def lake_constraint_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Warehouse constraint violations in lake impressions, lake clicks and the advertising table."""
    advertising = attributed_rows(spark, tables).where(F.col("impression_at").isNotNull())
    parts = [
        constraint_report(lake_rows(spark, tables, "impressions"), "impressions", WAREHOUSE_RULES["impressions"]),
        constraint_report(lake_rows(spark, tables, "clicks"), "clicks", WAREHOUSE_RULES["clicks"]),
        constraint_report(advertising, "advertising", WAREHOUSE_RULES["advertising"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def raw_versus_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Load the lake and count rows per kind and arrival day in raw storage and in the stored lake, with unreadable times."""
    paths = build_lake(spark, tables, "raw-versus-lake")
    return raw_lake_by_arrival_day(
        {k: raw_rows(spark, tables, k) for k in KINDS}, {k: read_lake_arrivals(spark, paths.lake(k), k) for k in KINDS}
    )


def traffic_lookups(spark: SparkSession, tables: str) -> DataFrame:
    """Every traffic lookup request answered against the serving table."""
    use_utc(spark)
    return traffic_pages(read_table(spark, tables, "traffic_store"), read_table(spark, tables, "lookup_requests"))


def with_clickthrough(answers: DataFrame) -> DataFrame:
    """Lookup answers whose days also carry ``clickthrough_rate = clicks / (impressions + clicks)``; null if both are 0."""
    rated = lambda day: F.struct(
        day["day"].alias("day"), day["impressions"].alias("impressions"), day["clicks"].alias("clicks"),
        F.try_divide(day["clicks"].cast("double"), (day["impressions"] + day["clicks"]).cast("double")).alias("clickthrough_rate"))
    return answers.withColumn("days", F.transform("days", rated))


def traffic_lookups_with_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Every traffic lookup request answered with a clickthrough rate for each day."""
    return with_clickthrough(traffic_lookups(spark, tables))


def serving_versus_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Stored serving rows against daily traffic recomputed from the lake, for the scheduled days.

    One row per ``(ad_id, day)`` whose stored and recomputed counts differ,
    including keys present on one side only (the other side's counts null).
    Both sides hold one row per key, so the full join is between keyed tables.
    """
    days = [d.isoformat() for d in schedule()]
    stored = (
        read_table(spark, tables, "traffic_store")
        .where(F.col("day").isin(days))
        .dropDuplicates(["ad_id", "day"])
        .select("ad_id", "day", F.col("impressions").alias("stored_impressions"), F.col("clicks").alias("stored_clicks"))
    )
    computed = traffic_reports.traffic_both_sides(spark, tables).where(F.col("day").isin(days)).select(
        "ad_id", "day", F.col("impressions").alias("lake_impressions"), F.col("clicks").alias("lake_clicks")
    )
    both = stored.join(computed, ["ad_id", "day"], "full")
    same = F.col("stored_impressions").eqNullSafe(F.col("lake_impressions")) & F.col("stored_clicks").eqNullSafe(
        F.col("lake_clicks")
    )
    return both.where(~same).select(
        "ad_id", "day", "stored_impressions", "stored_clicks", "lake_impressions", "lake_clicks"
    )
