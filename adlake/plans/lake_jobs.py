"""Raw landing, crawling, the incremental raw-to-lake load and catalog registration.

The raw-to-lake load is a file-source stream run with ``availableNow``: its
checkpoint records which raw files were committed, so a run handles only
files no earlier run committed, a rerun adds nothing, and a run stopped
midway resumes without losing or repeating a file.  The ORC file sink
commits each micro-batch through its own log, so readers of the lake folder
see only committed files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adlake.operators.lake_mapping import to_lake
from adlake.plans.inputs import raw_rows
from adlake.schemas import EVENT_FIELDS, KINDS, LAKE, RAW_EVENT_WITH_PARTITIONS, RAW_PARTITIONS
from adlake.session import ANY_AGE, cut_lineage, run_folder
from adlake.sources.catalog import register_external_table
from adlake.sources.lake import read_lake
from adlake.sources.raw import folder_day, infer_raw_schema, read_raw, write_raw

LAKE_DATABASE = "advertising"
RAW_TABLES = {"impressions": "raw_impressions", "clicks": "raw_clicks"}
MAX_FILES_PER_TRIGGER = 1_000


@dataclass(frozen=True)
class LakePaths:
    """Folders of one deployment (raw landing, lake tables, checkpoints) and the catalog database of its warehouse.

    Without a ``database`` the warehouse gets one named for ``root``, so deployments that share a catalog never
    touch each other's tables.  ``buckets`` is the number that a day of each new warehouse table is split into;
    0 lets it follow the size of the largest day in the table's first load.
    A ``version`` other than the first has its own raw storage, lake and load checkpoints; see ``plans.repair``.
    """

    root: str
    database: str = ""
    buckets: int = 0
    version: str = ""

    @property
    def stored(self) -> str:
        return f"{self.root}/versions/{self.version}" if self.version else self.root

    @property
    def warehouse_database(self) -> str:
        return self.database or f"warehouse_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"

    def raw(self, kind: str) -> str:
        return f"{self.stored}/raw/{kind}"

    def lake(self, kind: str) -> str:
        return f"{self.stored}/lake/{kind}"

    def checkpoint(self, name: str) -> str:
        return f"{self.stored}/checkpoints/{name}"

    @property
    def advertising(self) -> str:
        return f"{self.stored}/lake/advertising"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving/ad_traffic"

    @property
    def traffic_log(self) -> str:
        return f"{self.stored}/traffic_changes"

    def warehouse(self, table: str) -> str:
        return f"{self.root}/warehouse/{table}"

    def staging(self, name: str) -> str:
        return f"{self.root}/staging/{name}"


def land_raw(events: DataFrame, paths: LakePaths, kind: str, *, extra: list[str] | None = None) -> None:
    """Land captured rows of ``kind`` (fields as text, ``arrived_at``) in raw storage, with any ``extra`` columns."""
    write_raw(events, paths.raw(kind), EVENT_FIELDS[kind], extra=extra)


def start_etl(
    spark: SparkSession,
    kind: str,
    paths: LakePaths,
    *,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the raw-to-lake stream of ``kind``: ``availableNow`` unless a processing-time trigger is given."""
    stream = (
        spark.readStream.schema(RAW_EVENT_WITH_PARTITIONS[kind])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .json(paths.raw(kind))
    )
    writer = (
        to_lake(stream, kind, arrival_day=folder_day())
        .writeStream.format("orc")
        .partitionBy("year", "month")
        .option("checkpointLocation", paths.checkpoint(f"etl_{kind}"))
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(paths.lake(kind))


def etl_incremental(spark: SparkSession, kind: str, paths: LakePaths) -> None:
    """Load raw files no earlier run committed into the lake, then stop."""
    start_etl(spark, kind, paths).awaitTermination()


def crawl_raw(spark: SparkSession, paths: LakePaths, database: str = LAKE_DATABASE) -> None:
    """Register both raw folders as tables with inferred text columns and every arrival partition."""
    for kind, table in RAW_TABLES.items():
        known = None
        if spark.catalog.tableExists(f"{database}.{table}"):
            known = spark.table(f"{database}.{table}").schema
        cols = infer_raw_schema(spark, paths.raw(kind), known)
        partitions = [f for f in RAW_EVENT_WITH_PARTITIONS[kind].fields if f.name in RAW_PARTITIONS]
        full = StructType(list(cols.fields) + partitions)
        register_external_table(spark, database, table, full, "json", paths.raw(kind), RAW_PARTITIONS)


def register_lake(spark: SparkSession, paths: LakePaths, database: str = LAKE_DATABASE) -> None:
    """Expose the lake impressions and clicks as partitioned ORC tables, and raw data as views."""
    for kind in KINDS:
        register_external_table(spark, database, kind, LAKE[kind], "orc", paths.lake(kind), ["year", "month"])
        read_raw(spark, paths.raw(kind), kind).createOrReplaceTempView(f"{RAW_TABLES[kind]}_files")


def build_lake(spark: SparkSession, tables: str, label: str, kinds: Sequence[str] = KINDS) -> LakePaths:
    """Land the captured tables of ``kinds`` in raw storage of a fresh run folder and load the lake."""
    paths = LakePaths(run_folder(spark, label))
    for kind in kinds:
        land_raw(raw_rows(spark, tables, kind), paths, kind)
        etl_incremental(spark, kind, paths)
    return paths


# Whole-table jobs -------------------------------------------------------------------------


def landed_impressions(spark: SparkSession, tables: str) -> DataFrame:
    """Land captured impressions as gzip JSON lines by arrival hour and read them back."""
    paths = LakePaths(run_folder(spark, "write-raw"))
    land_raw(raw_rows(spark, tables, "impressions"), paths, "impressions")
    return read_raw(spark, paths.raw("impressions"), "impressions")


def crawled_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Crawl both raw folders twice and count rows per registered arrival partition."""
    paths = LakePaths(run_folder(spark, "crawl-raw"))
    for kind in KINDS:
        land_raw(raw_rows(spark, tables, kind), paths, kind)
    crawl_raw(spark, paths)
    crawl_raw(spark, paths)
    parts = [
        spark.table(f"{LAKE_DATABASE}.{table}")
        .groupBy(*RAW_PARTITIONS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), *RAW_PARTITIONS, "rows")
        for table in RAW_TABLES.values()
    ]
    return cut_lineage(parts[0].unionByName(parts[1]))


def _etl_twice(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    paths = LakePaths(run_folder(spark, f"etl-{kind}"))
    land_raw(raw_rows(spark, tables, kind), paths, kind)
    etl_incremental(spark, kind, paths)
    etl_incremental(spark, kind, paths)
    return read_lake(spark, paths.lake(kind), kind)


def lake_impressions(spark: SparkSession, tables: str) -> DataFrame:
    """Raw-to-lake load of impressions, run twice to show the rerun adds nothing."""
    return _etl_twice(spark, tables, "impressions")


def lake_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Raw-to-lake load of clicks, run twice to show the rerun adds nothing."""
    return _etl_twice(spark, tables, "clicks")


def registered_lake_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Load the lake, register it in the catalog and count rows per partition with SQL."""
    paths = build_lake(spark, tables, "register-lake")
    register_lake(spark, paths)
    return cut_lineage(spark.sql(
        f"""
        SELECT 'impressions' AS table_name, year, month, count(*) AS rows FROM {LAKE_DATABASE}.impressions GROUP BY year, month
        UNION ALL
        SELECT 'clicks' AS table_name, year, month, count(*) AS rows FROM {LAKE_DATABASE}.clicks GROUP BY year, month
        """
    ))
