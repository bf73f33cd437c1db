"""Reports over posted capture bodies."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators import capture
from adlake.session import cut_lineage, shared_root, use_utc
from adlake.sources.tables import read_table


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "capture_requests")


def batch_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Batch rules per posted body: one object, only the endpoint's key, 1 to 500 events."""
    return capture.validate_batches(_requests(spark, tables))


def event_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Every event of every valid batch, accepted or refused with a reason."""
    return capture.validate_events(_requests(spark, tables))


def batch_results(spark: SparkSession, tables: str) -> DataFrame:
    """The capture response per valid batch: events, accepted, refused count and positions."""
    return capture.capture_results(_requests(spark, tables))


def unpacked_events(spark: SparkSession, tables: str) -> DataFrame:
    """One record per submitted event with its position and field texts as sent."""
    return capture.unpack_batches(_requests(spark, tables))


def event_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Fields seen per event kind, their JSON kinds, nullability and frequency.

    Each inference is also merged into the known schema of ``tables``.
    """
    inferred = cut_lineage(capture.infer_event_schema(_requests(spark, tables)))
    path = _known_schema_path(spark, tables)
    inferred.limit(0).withColumn("version", F.lit(0).cast("bigint")).write.mode("append").parquet(path)  # the first time, there is no table
    version = spark.read.parquet(path).agg(F.max("version")).first()[0] or 0
    merged = capture.merge_known_fields(inferred, known_event_schema(spark, tables))
    merged.withColumn("version", F.lit(version + 1).cast("bigint")).write.mode("append").parquet(path)
    return inferred


def _known_schema_path(spark: SparkSession, tables: str) -> str:
    return f"{shared_root(spark)}/adlake/event-schema/{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:12]}"


def known_event_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Every field that any inference over ``tables`` has seen; those of the last one's events have a positive count.

    The table keeps a version for each inference; this is the latest.
    """
    versions = spark.read.parquet(_known_schema_path(spark, tables))
    latest = versions.agg(F.max("version")).first()[0] or 0
    return versions.where(F.col("version") == latest).drop("version")
