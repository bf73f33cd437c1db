"""Warehouse tables: Parquet tables in the session catalog, partitioned by load day, bucketed and sorted on ``ad_id``,
and staged CSV files with an explicit null marker and millisecond times."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from adlake.sources.catalog import register_external_table

LOAD_DAY = "load_day"
#: Rows that one bucket of a day should hold at most: some hundred megabytes of Parquet.
ROWS_PER_BUCKET = 4_000_000
#: Rows that make a write task worth while: smaller loads use fewer tasks, which keeps their files few.
ROWS_PER_TASK = 250_000
NULL_MARK = "\\N"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# How a stage writes characters that a CSV line can't hold as they are; in this order, and read back in reverse.
_CODES = (("%", "%25"), ("\\", "%5C"), ("\n", "%0A"), ("\r", "%0D"))


def buckets_for(largest_day: int) -> int:
    """How many buckets suit a table whose largest load day has so many rows; small days stay one file."""
    return max(1, -(-largest_day // ROWS_PER_BUCKET))


def ensure_table(spark: SparkSession, database: str, name: str, schema: StructType, location: str, buckets: int) -> str:
    """Create ``database.name`` over ``location``, partitioned by load day and bucketed on ``ad_id``, unless it is there.

    Returns the table's full name.  An existing table keeps its number of buckets.

    A table of that name over another folder belongs to someone else and is never repointed.
    """
    full = f"{database}.{name}"
    if spark.catalog.tableExists(full):
        there = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
        if there.get("Location", "").split(":", 1)[-1].strip("/") != location.split(":", 1)[-1].strip("/"):
            raise RuntimeError(f"{full} exists over another folder than {location}")
        return full
    columns = StructType([*schema.fields, StructField(LOAD_DAY, DateType())])
    # The folder must be there for its partitions to be listed; appending no rows creates it or leaves it as it is.
    spark.createDataFrame([], columns).write.mode("append").partitionBy(LOAD_DAY).parquet(location)
    return register_external_table(spark, database, name, columns, "parquet", location, [LOAD_DAY],
                                   buckets=(buckets, "ad_id"), compression="zstd")


def replace_days(df: DataFrame, table: str, rows: int) -> None:
    """Write so many ``rows`` that end with their load day; a day loaded before is replaced, other days stay.

    Every task writes the rows it reads, one file for each day and bucket among them, so nothing is shuffled.  Lake and raw
    files hold the arrivals of a short time, so few of them have rows of one day.
    """
    spark, mode = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.coalesce(max(1, -(-rows // ROWS_PER_TASK))).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, old)


def stored_days(spark: SparkSession, table: str) -> set[dt.date]:
    """Load days that the table has a partition for."""
    return {dt.date.fromisoformat(row.partition.split("=", 1)[1]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def clear_days(spark: SparkSession, table: str, days: set[dt.date]) -> None:
    """Overwrite the partitions of these load days with nothing."""
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name != LOAD_DAY)
    for day in sorted(days):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({LOAD_DAY} = DATE'{day}') SELECT {nulls} WHERE false")


def _texts(df: DataFrame, change: Callable[[Column], Column], partition: str | None = None) -> DataFrame:
    return df.select(*[change(F.col(n)).alias(n) if t == "string" and n != partition else F.col(n) for n, t in df.dtypes])


def _one_line(text: Column) -> Column:
    for mark, code in _CODES:
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def _as_it_was(text: Column) -> Column:
    for mark, code in reversed(_CODES):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def write_staged_csv(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Overwrite a positional CSV stage (gzip, no header, ``\\N`` for null, millisecond times).

    Texts keep their outer white space.  Line breaks, backslashes and percent signs are written as ``%0A`` and
    the like, so a row fills one line and no text equals the null marker.
    """
    w = _texts(df, _one_line, partition).write.mode("overwrite").options(
        nullValue=NULL_MARK, timestampFormat=TIME_FORMAT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, compression="gzip")
    if partition:
        w = w.partitionBy(partition)
    w.csv(path)


def read_staged_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a CSV stage, their texts as they were before staging."""
    times = [f.name for f in schema.fields if isinstance(f.dataType, TimestampType)]
    as_text = StructType([StructField(f.name, StringType()) if f.name in times else f for f in schema.fields])
    staged = spark.read.schema(as_text).options(
        nullValue=NULL_MARK, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE").csv(path)
    # A cast reads a time several times faster than the CSV reader does with a format.
    return _texts(staged.withColumns({name: F.col(name).try_cast("timestamp") for name in times}), _as_it_was)
