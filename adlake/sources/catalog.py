"""Registering folders as catalog tables so that SQL can query them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    fmt: str,
    location: str,
    partition_columns: list[str] | None = None,
    *,
    buckets: tuple[int, str] | None = None,
    compression: str | None = None,
) -> str:
    """(Re)register ``database.table`` over ``location`` and discover its partitions.

    Only the table definition is replaced; the files under ``location`` stay.
    A managed table of the same name is never dropped.  ``buckets`` are a number and the column that rows are dealt and
    sorted by.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    full = f"{_quoted(database)}.{_quoted(table)}"
    if spark.catalog.tableExists(f"{database}.{table}"):
        kind = spark.catalog.getTable(f"{database}.{table}").tableType
        if kind != "EXTERNAL":
            raise RuntimeError(f"{database}.{table} exists as a {kind} table")
        spark.sql(f"DROP TABLE {full}")
    cols = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(map(_quoted, partition_columns))})" if partition_columns else ""
    bucket = f" CLUSTERED BY ({_quoted(buckets[1])}) SORTED BY ({_quoted(buckets[1])}) INTO {buckets[0]} BUCKETS" if buckets else ""
    packing = f" OPTIONS (compression '{compression}')" if compression else ""
    spark.sql(f"CREATE TABLE {full} ({cols}) USING {fmt}{packing}{parts}{bucket} LOCATION '{location}'")
    tracked = any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{table}"))
    if partition_columns and tracked:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    # A folder written by a streaming file sink lists its partitions in the sink's own
    # commit log, which every scan of the table reads; there is nothing to recover.
    return f"{database}.{table}"
