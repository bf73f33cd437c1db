"""The serving table of daily traffic: keyed upserts and paged lookups.

The serving table holds one row per ``(ad_id, day)``.  A load replaces the
rows whose key it brings and keeps every other row.  A lookup names one ad,
a day range (both ends inclusive, each defaulting to the request's UTC
"today"), an optional cursor day and an optional page size, and receives the
days after the cursor in ascending order, at most ``limit`` of them, with the
cursor for the next page when more remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.ids import canonical_lookup_id
from adlake.functions.times import DAY_PATTERN

LIMIT_PATTERN = r"^[+-]?[0-9]+\z"


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with every row whose key appears in ``updates`` replaced by the update."""
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def _day(text: Column) -> Column:
    return F.when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def parse_lookups(requests: DataFrame) -> DataFrame:
    """Requests with their parsed parameters and a ``valid`` flag.

    An ad ID may be hyphenated, braced, a ``urn:uuid:`` or 32 bare hex digits;
    dates must be ``yyyy-MM-dd`` naming a real day; the limit is an optional
    sign and decimal digits fitting 64 bits, where zero or less means no limit.
    An empty parameter counts as present and invalid.  ``start > end`` is
    invalid.
    """
    today = F.to_date("requested_at")
    start = F.when(F.col("start").isNull(), today).otherwise(_day(F.col("start")))
    end = F.when(F.col("end").isNull(), today).otherwise(_day(F.col("end")))
    page = _day(F.col("page"))
    lim = F.when(F.col("limit").rlike(LIMIT_PATTERN), F.col("limit").try_cast("bigint"))
    parsed = requests.select(
        "request_id",
        canonical_lookup_id("ad_id").alias("_ad"),
        start.alias("_start_day"),
        end.alias("_end_day"),
        (F.col("page").isNull() | page.isNotNull()).alias("_page_ok"),
        (F.col("limit").isNull() | lim.isNotNull()).alias("_limit_ok"),
        F.date_format(page, "yyyy-MM-dd").alias("_after"),
        F.when(lim > 0, lim).alias("_limit"),
    )
    valid = (
        F.col("_ad").isNotNull()
        & F.col("_start_day").isNotNull()
        & F.col("_end_day").isNotNull()
        & F.col("_page_ok")
        & F.col("_limit_ok")
        & (F.col("_start_day") <= F.col("_end_day"))
    )
    return parsed.select(
        "request_id",
        "_ad",
        F.date_format("_start_day", "yyyy-MM-dd").alias("_start"),
        F.date_format("_end_day", "yyyy-MM-dd").alias("_end"),
        "_after",
        "_limit",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
    )


def days_per_ad(traffic: DataFrame) -> DataFrame:
    """One row per ad with all its stored days, ascending.

    The list per ad is bounded by the number of calendar days stored, not by
    traffic volume, because the table holds one row per ad and day.
    """
    return traffic.groupBy("ad_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "impressions", "clicks"))).alias("_days")
    )


def traffic_pages(traffic: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every lookup request: ``(request_id, status, count, next, days)``.

    Valid requests get status 200 and a page; invalid ones 400 with null
    ``count``, ``next`` and ``days``.  Only the days of ads that are asked for
    are grouped, once per ad, and each request filters its ad's list, so no
    aggregation follows the join.
    """
    parsed = parse_lookups(requests)
    asked = parsed.where("_valid").select(F.col("_ad").alias("ad_id")).distinct()
    per_ad = days_per_ad(traffic.join(asked, "ad_id", "left_semi")).withColumnRenamed("ad_id", "_ad")
    # Invalid requests need no stored days; keeping them out of the join keeps their null keys
    # out of a single shuffle partition.
    joined = (
        parsed.where("_valid")
        .join(per_ad, "_ad", "left")
        .unionByName(parsed.where("NOT _valid"), allowMissingColumns=True)
    )
    in_range = F.filter(
        F.coalesce(F.col("_days"), F.array().cast("array<struct<day:string,impressions:bigint,clicks:bigint>>")),
        lambda d: (d["day"] >= F.col("_start"))
        & (d["day"] <= F.col("_end"))
        & (F.col("_after").isNull() | (d["day"] > F.col("_after"))),
    )
    sel = joined.select("request_id", "_valid", "_limit", in_range.alias("_all"))
    n_all = F.array_size("_all")
    take = F.when(F.col("_limit").isNull(), n_all).otherwise(F.least(F.col("_limit"), n_all.cast("bigint")))
    page = F.slice("_all", F.lit(1), take.cast("int"))
    paged = sel.withColumn("_page", page)
    count = F.array_size("_page").cast("bigint")
    nxt = F.when(n_all > F.array_size("_page"), F.element_at("_page", -1)["day"]).otherwise(F.lit(""))
    return paged.select(
        "request_id",
        F.when(F.col("_valid"), F.lit(200)).otherwise(F.lit(400)).alias("status"),
        F.when(F.col("_valid"), count).alias("count"),
        F.when(F.col("_valid"), nxt).alias("next"),
        F.when(F.col("_valid"), F.col("_page")).alias("days"),
    )


def traffic_range(traffic: DataFrame, ad_id: str, start: str, end: str) -> DataFrame:
    """One ad's stored days with ``start <= day <= end`` (``yyyy-MM-dd`` texts)."""
    return traffic.where((F.col("ad_id") == ad_id) & F.col("day").between(start, end))


def traffic_page(
    traffic: DataFrame, ad_id: str, start: str, end: str, after: str | None = None, limit: int | None = None
) -> DataFrame:
    """One keyset page for one ad: days after the cursor ``after``, ascending, at most ``limit``.

    A limit of zero or less, or none, returns every remaining day.  With a
    limit the planner takes the first rows per task and merges them
    (top-k), instead of sorting the whole range.
    """
    rows = traffic_range(traffic, ad_id, start, end)
    if after is not None:
        rows = rows.where(F.col("day") > after)
    rows = rows.orderBy("day")
    return rows.limit(limit) if limit is not None and limit > 0 else rows
