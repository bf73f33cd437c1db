"""Daily serving load: traffic per ad for each run day, upserted by ``(ad_id, day)``.

The serving table is Parquet partitioned by ``day``.  A load computes the
run days' traffic from the advertising partitions of their months, merges it
with the stored rows of those days (an update replaces the row with its key,
other rows stay), writes the merged days to a staging folder, and then
replaces only those day partitions.  Several run days are loaded in one pass;
the result equals loading them one after another.  One writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.serving import traffic_pages, upsert_by_key
from adlake.operators.traffic import ad_traffic, day_slice
from adlake.plans.advertising import rebuild_months
from adlake.plans.lake_jobs import LakePaths, build_lake
from adlake.schemas import AD_TRAFFIC
from adlake.session import cut_lineage
from adlake.sources.lake import read_advertising
from adlake.sources.tables import read_table

# Days the scheduled daily batch covers.
SCHEDULE_START = dt.date(2026, 6, 25)
SCHEDULE_END = dt.date(2026, 7, 4)


def schedule(start: dt.date = SCHEDULE_START, end: dt.date = SCHEDULE_END) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def read_serving(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(AD_TRAFFIC).parquet(root).select(*AD_TRAFFIC.fieldNames())


def seed_serving(store: DataFrame, root: str) -> None:
    """Write the current serving rows, one per key, partitioned by day."""
    store.dropDuplicates(["ad_id", "day"]).write.mode("overwrite").partitionBy("day").parquet(root)


def day_updates(spark: SparkSession, paths: LakePaths, days: list[dt.date]) -> DataFrame:
    """Traffic rows of the run days from the advertising partitions of their months."""
    adv = read_advertising(spark, paths.advertising)
    sliced = day_slice(adv, "impression_at", min(days), max(days) + dt.timedelta(days=1))
    texts = [d.isoformat() for d in days]
    return ad_traffic(sliced).where(F.col("day").isin(texts))


def upsert_days(spark: SparkSession, paths: LakePaths, days: list[dt.date]) -> DataFrame:
    """Upsert the run days' traffic into the serving table; returns the updates."""
    updates = cut_lineage(day_updates(spark, paths, days))
    texts = [d.isoformat() for d in days]
    current = read_serving(spark, paths.serving).where(F.col("day").isin(texts))
    merged = upsert_by_key(current, updates, ["ad_id", "day"])
    staging = paths.staging(f"serving-{uuid.uuid4().hex[:8]}")
    merged.write.mode("overwrite").partitionBy("day").parquet(staging)
    (
        read_serving(spark, staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(paths.serving)
    )
    return updates


def rebuild_months_of(spark: SparkSession, paths: LakePaths, days: list[dt.date]) -> None:
    rebuild_months(spark, paths, sorted({(d.year, d.month) for d in days}))


def lookups_after_load(spark: SparkSession, tables: str) -> DataFrame:
    """Every traffic lookup request answered against the serving table as the daily load leaves it."""
    return traffic_pages(loaded_serving_table(spark, tables), read_table(spark, tables, "lookup_requests"))


def loaded_serving_table(spark: SparkSession, tables: str) -> DataFrame:
    """Seed the serving table, load every scheduled day, load the first day again, read it."""
    paths = build_lake(spark, tables, "load-ad-traffic")
    days = schedule()
    rebuild_months_of(spark, paths, days)
    seed_serving(read_table(spark, tables, "traffic_store"), paths.serving)
    upsert_days(spark, paths, days)
    upsert_days(spark, paths, days[:1])
    return read_serving(spark, paths.serving)
