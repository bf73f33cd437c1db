"""Raw-to-lake mapping: select, rename and cast raw event rows to the lake schema.

Raw rows keep every field as text.  The lake keeps IDs unchanged, reads
``occurred_at`` as a UTC time (null when unreadable; the row stays) and files
the row under the year and month of its *arrival*, not of its event time.
Nothing is filtered or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from adlake.functions.times import lake_time
from adlake.schemas import ARRIVAL_DAY, EVENT_FIELDS, LAKE


def apply_mapping(df: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Keep only the listed fields: ``(source, target, spark type)``, cast with ``try_cast``."""
    return df.select(*[F.col(src).try_cast(t).alias(dst) for src, dst, t in mapping])


def conform(df: DataFrame, kind: str, extra: list[StructField] | None = None) -> DataFrame:
    """Give ``df`` exactly the lake table's columns (and any ``extra``) and types; a missing field becomes a typed null."""
    cols: list[Column] = []
    for f in [*LAKE[kind].fields, *(extra or [])]:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def to_lake(
    raw: DataFrame, kind: str, *, year: Column | None = None, month: Column | None = None, arrival_day: Column | None = None
) -> DataFrame:
    """Lake rows of ``kind`` from raw rows.

    ``year`` and ``month`` default to the raw arrival folder levels
    ``partition_0`` and ``partition_1``; a table of landed rows that carries
    ``arrived_at`` instead gets the UTC year and month of that instant.
    ``arrival_day``, if given, is kept as a further column.
    """
    if year is None:
        if "partition_0" in raw.columns:
            year, month = F.col("partition_0").try_cast("int"), F.col("partition_1").try_cast("int")
        else:
            year, month = F.year("arrived_at"), F.month("arrived_at")
    typed = raw.select(*[c for c in EVENT_FIELDS[kind] if c != "occurred_at"], lake_time("occurred_at").alias("occurred_at"),
                       year.alias("year"), month.alias("month"),
                       *([] if arrival_day is None else [arrival_day.alias(ARRIVAL_DAY.name)]))
    extra = [] if arrival_day is None else [ARRIVAL_DAY]
    mapping = [(f.name, f.name, f.dataType.simpleString()) for f in [*LAKE[kind].fields, *extra] if f.name in typed.columns]
    return conform(apply_mapping(typed, mapping), kind, extra)
