"""The ORC lake: impressions and clicks partitioned by arrival year and month,
and the advertising table partitioned by impression year and month.

Impression and click files also hold each row's UTC arrival day, which only reconciliation reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adlake.schemas import ADVERTISING, ARRIVAL_DAY, LAKE


def read_lake(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Lake rows of ``kind`` (``impressions`` or ``clicks``)."""
    return spark.read.schema(LAKE[kind]).orc(root).select(*LAKE[kind].fieldNames())


def read_lake_arrivals(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Lake rows of ``kind`` with their ``arrival_day``; null in files written without one."""
    return spark.read.schema(StructType([*LAKE[kind].fields, ARRIVAL_DAY])).orc(root)


def read_advertising(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ADVERTISING).orc(root).select(*ADVERTISING.fieldNames())
