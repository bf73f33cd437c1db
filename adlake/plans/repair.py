"""Repairs that rewrite the lake: a new version is built beside the current one and takes over once it is complete.

Lake and raw folders belong to the commit logs of the streams that write and read them, so no file in them can be replaced.
A version has raw storage, lake, advertising table and load checkpoints of its own.  Which one counts is told by a log in the
deployment's folder, to which a switch appends one row.  Loads go on in the current version; earlier ones stay as they
are, and so does one that a stopped repair left unfinished.  One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from adlake.operators.reconcile import first_deliveries
from adlake.operators.traffic import ad_traffic
from adlake.plans.advertising import impression_months, rebuild_months
from adlake.plans.inputs import raw_rows
from adlake.plans.lake_jobs import LakePaths, etl_incremental, land_raw
from adlake.schemas import KINDS, RAW_PARTITIONS
from adlake.session import run_folder
from adlake.sources.lake import read_advertising
from adlake.sources.raw import read_raw

#: What tells repeated deliveries of an event from other events, and when each arrived.
DELIVERY = StructType([StructField("batch_id", LongType()), StructField("arrived_at", TimestampType())])


def _version_log(paths: LakePaths) -> str:
    return f"{paths.root}/versions/log"


def current_version(spark: SparkSession, paths: LakePaths) -> LakePaths:
    """``paths`` with the version that counts now."""
    try:
        last = spark.read.schema("position long, version string").json(_version_log(paths)).agg(F.max_by("version", "position")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return replace(paths, version=last or "")


def switch_version(spark: SparkSession, paths: LakePaths) -> None:
    """Make the version of ``paths`` the current one."""
    log = _version_log(paths)
    entry = spark.createDataFrame([(0, paths.version)], "position long, version string").coalesce(1)
    if current_version(spark, paths).version:
        position = spark.read.schema(entry.schema).json(log).agg(F.max("position")).first()[0]
        entry = entry.withColumn("position", F.lit(position + 1))
    entry.write.mode("append").json(log)


def rebuild_advertising(spark: SparkSession, paths: LakePaths) -> None:
    rebuild_months(spark, paths, impression_months(spark, paths))


def remove_repeated_deliveries(spark: SparkSession, paths: LakePaths) -> LakePaths:
    """Build a version in which each event stands once, at its first arrival, switch to it and return its paths.

    Raw lines must carry their ``batch_id`` and ``arrived_at``.
    """
    old = current_version(spark, paths)
    new = replace(old, version=uuid.uuid4().hex[:12])
    for kind in KINDS:
        kept = first_deliveries(read_raw(spark, old.raw(kind), kind, extra=DELIVERY).drop(*RAW_PARTITIONS))
        land_raw(kept, new, kind, extra=DELIVERY.names)
        etl_incremental(spark, kind, new)
    rebuild_advertising(spark, new)
    switch_version(spark, new)
    return new


def traffic_before_and_after_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Load the lake, remove repeated deliveries, and compare each ad's daily traffic before and after."""
    paths = LakePaths(run_folder(spark, "remove-repeats"))
    for kind in KINDS:
        land_raw(raw_rows(spark, tables, kind), paths, kind, extra=DELIVERY.names)
        etl_incremental(spark, kind, paths)
    rebuild_advertising(spark, paths)
    repaired = remove_repeated_deliveries(spark, paths)
    before, after = (ad_traffic(read_advertising(spark, p.advertising), keep_one_sided=True) for p in (paths, repaired))
    counts = ("impressions", "clicks")
    return before.withColumnsRenamed({c: f"{c}_before" for c in counts}).join(after, ["ad_id", "day"], "left").fillna(0, list(counts))
