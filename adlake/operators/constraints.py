"""Warehouse table constraints: required columns and text length limits.

The warehouse declares some columns ``NOT NULL`` and every text column as
``VARCHAR(n)`` (n UTF-8 bytes).  Spark tables enforce neither, so loads check
them before writing: by default a load fails when a row breaks them, or it
sets such rows aside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.ids import utf8_length


@dataclass(frozen=True)
class TableRules:
    """Column order, required columns, text columns and their byte limit."""

    columns: tuple[str, ...]
    required: tuple[str, ...]
    texts: tuple[str, ...]
    max_bytes: int


# The eight warehouse tables: staged tables hold VARCHAR(64) IDs, spectrum tables VARCHAR(255).
WAREHOUSE_RULES = {
    "impressions": TableRules(
        ("impression_id", "ad_id", "occurred_at"), ("impression_id", "ad_id", "occurred_at"),
        ("impression_id", "ad_id"), 64,
    ),
    "clicks": TableRules(
        ("click_id", "impression_id", "ad_id", "occurred_at"), ("click_id", "impression_id", "ad_id"),
        ("click_id", "impression_id", "ad_id"), 64,
    ),
    "advertising": TableRules(("ad_id", "impression_at", "click_at"), ("ad_id", "impression_at"), ("ad_id",), 64),
    "impressions_spectrum": TableRules(
        ("impression_id", "ad_id", "occurred_at"), ("impression_id", "ad_id"), ("impression_id", "ad_id"), 255,
    ),
    "clicks_spectrum": TableRules(
        ("click_id", "impression_id", "ad_id", "occurred_at"), ("click_id", "impression_id", "ad_id"),
        ("click_id", "impression_id", "ad_id"), 255,
    ),
    "advertising_spectrum": TableRules(
        ("ad_id", "impression_at", "click_at"), ("ad_id", "impression_at"), ("ad_id",), 255,
    ),
    "raw_impressions_spectrum": TableRules(
        ("impression_id", "ad_id", "occurred_at"), ("impression_id", "ad_id"), ("impression_id", "ad_id"), 255,
    ),
    "raw_clicks_spectrum": TableRules(
        ("click_id", "impression_id", "ad_id", "occurred_at"), ("click_id", "impression_id", "ad_id"),
        ("click_id", "impression_id", "ad_id"), 255,
    ),
}


class ConstraintViolation(Exception):
    """A load met rows that break the target table's constraints."""


def violation(rules: TableRules) -> Column:
    """Why a row breaks the rules (``null:<column>`` or ``too_long:<column>``), or null."""
    out = F.lit(None).cast("string")
    checks: list[tuple[Column, str]] = [(F.col(c).isNull(), f"null:{c}") for c in rules.required]
    checks += [(utf8_length(c) > rules.max_bytes, f"too_long:{c}") for c in rules.texts]
    for cond, reason in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def constraint_report(df: DataFrame, table_name: str, rules: TableRules) -> DataFrame:
    """``(table_name, column_name, violation, rows)`` with at least one offending row.

    One aggregate counts every check at once, combined map-side.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in rules.required]
    aggs += [F.count_if(utf8_length(c) > rules.max_bytes).alias(f"too_long:{c}") for c in rules.texts]
    counts = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(n.split(":")[1]).alias("column_name"), F.lit(n.split(":")[0]).alias("violation"),
                     F.col(f"`{n}`").alias("rows"))
            for n in counts.columns
        ]
    )
    return (
        counts.select(F.explode(entries).alias("_e"))
        .select(F.lit(table_name).alias("table_name"), "_e.column_name", "_e.violation", F.col("_e.rows").cast("bigint").alias("rows"))
        .where(F.col("rows") > 0)
    )
