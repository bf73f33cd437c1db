"""The captured tables every job starts from, in their lake form where a job needs that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.operators.lake_mapping import to_lake
from adlake.session import use_utc
from adlake.sources.tables import read_table

RAW_TABLE = {"impressions": "ad_impressions", "clicks": "ad_clicks"}


def raw_rows(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    """Landed raw rows of ``kind``: IDs and ``occurred_at`` as text, ``arrived_at``, ``batch_id``."""
    use_utc(spark)
    return read_table(spark, tables, RAW_TABLE[kind])


def lake_rows(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    """Lake rows of ``kind`` as the raw-to-lake load files them (arrival year and month)."""
    return to_lake(raw_rows(spark, tables, kind), kind)
