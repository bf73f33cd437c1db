"""Reconciliation: do two stores hold the same rows?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.ids import pack_texts, unpacked


def multiset_counts(sides: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Per distinct row of ``columns``: its count on every side, keeping rows whose counts differ.

    The sides are unioned and counted by one aggregation over packed texts, so
    every row is shuffled once and duplicates show as unequal counts.
    """
    rows = reduce(DataFrame.unionByName, [pack_texts(df.select(*columns)).withColumn("_side", F.lit(name)) for name, df in sides.items()])
    counts = rows.groupBy(*columns).agg(*[F.count_if(F.col("_side") == n).alias(f"{n}_count") for n in sides])
    names = [f"{n}_count" for n in sides]
    differs = reduce(lambda a, b: a | b, [F.col(names[0]) != F.col(n) for n in names[1:]])
    texts = {n for n, t in next(iter(sides.values())).select(*columns).dtypes if t == "string"}
    return counts.where(differs).select(*[unpacked(c).alias(c) if c in texts else F.col(c) for c in columns], *names)


def first_deliveries(rows: DataFrame, arrived_at: str = "arrived_at") -> DataFrame:
    """One of the rows that are equal in every column except ``arrived_at``, the earliest; null equals null."""
    return rows.groupBy(*[c for c in rows.columns if c != arrived_at]).agg(F.min(arrived_at).alias(arrived_at))


def raw_lake_by_arrival_day(raw_by_kind: dict[str, DataFrame], lake_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Per kind and UTC arrival day with raw rows: raw rows, lake rows, unreadable times, distinct raw rows.

    Each side is counted from its own rows, so rows that a load lost or
    repeated show as unequal counts; lake rows carry their ``arrival_day``.
    Distinct rows are counted in two levels: per distinct full row, then per day.
    """
    none, parts = F.lit(0).cast("bigint"), []
    for kind, raw in raw_by_kind.items():
        cols = raw.columns
        parts.append(
            raw.groupBy(F.to_date("arrived_at").alias("arrival_day"), *cols)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("arrival_day")
            .agg(F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_raw_rows"))
            .select(F.lit(kind).alias("kind"), "*", none.alias("lake_rows"), none.alias("lake_null_times"))
        )
        parts.append(
            lake_by_kind[kind].groupBy("arrival_day")
            .agg(F.count(F.lit(1)).alias("lake_rows"), F.count_if(F.col("occurred_at").isNull()).alias("lake_null_times"))
            .select(F.lit(kind).alias("kind"), "*", none.alias("raw_rows"), none.alias("distinct_raw_rows"))
        )
    counts = ["raw_rows", "lake_rows", "lake_null_times", "distinct_raw_rows"]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("kind", "arrival_day")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
        .where(F.col("raw_rows") > 0)
    )


def reconcile(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose count differs between two stores: ``(side, *columns, count)``.

    ``side`` is ``left`` or ``right`` and ``count`` how many more copies that
    side holds, so duplicates show as well as missing rows.  Equal to
    ``exceptAll`` in both directions, computed with one aggregation.
    """
    diff = multiset_counts({"left": left, "right": right}, columns)
    surplus = F.col("left_count") - F.col("right_count")
    return diff.select(
        F.when(surplus > 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        *columns,
        F.abs(surplus).alias("count"),
    )
