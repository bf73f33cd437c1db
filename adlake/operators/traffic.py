"""Daily traffic per ad, clickthrough rate and day slices.

Over the advertising rows (attributed impressions), per ``(ad_id, day)`` with
``day`` the UTC day of the impression:

* ``impressions`` counts rows **without** a click: only unclicked impressions.
  An impression with two clicks contributes two clicks and no impression.
* ``clicks`` counts rows with a click, on the impression's day even when the
  click fell later.

By default only ad-days with both counts positive are kept (the serving
table's rule); ``keep_one_sided=True`` keeps the others with a zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.selection import rows_where
from adlake.functions.times import day_text
from adlake.operators.attribution import click_tallies, keyed_impressions
from adlake.operators.metrics import exact_percentile


def day_slice(
    df: DataFrame,
    ts: str,
    start: dt.date | None,
    end: dt.date | None,
    *,
    closed: bool = False,
    partitioned: bool = True,
) -> DataFrame:
    """Rows of the day range ``[start, end)``; ``closed`` includes the instant ``end`` itself.

    With ``partitioned``, the ``(year, month)`` partitions of the range's
    months are selected too, so the scan prunes them: a row filed under
    another month is missed, as a partition-plus-time slice misses it.
    ``None`` leaves a side unbounded.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(dt.datetime.combine(start, dt.time(), dt.UTC)))
    if end is not None:
        bound = F.lit(dt.datetime.combine(end, dt.time(), dt.UTC))
        cond = cond & ((F.col(ts) <= bound) if closed else (F.col(ts) < bound))
    if partitioned and start is not None and end is not None:
        months = _months(start, max(start, end - dt.timedelta(days=1)))
        cond = cond & F.struct("year", "month").isin(*[F.struct(F.lit(y), F.lit(m)) for y, m in months])
    return df.where(cond)


def _months(start: dt.date, end: dt.date) -> list[tuple[int, int]]:
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def flag_clicked(advertising: DataFrame) -> DataFrame:
    """``(ad_id, day, clicked)`` per advertising row."""
    return advertising.select("ad_id", day_text("impression_at").alias("day"), F.col("click_at").isNotNull().alias("clicked"))


def _finish(counts: DataFrame, keep_one_sided: bool) -> DataFrame:
    if not keep_one_sided:
        counts = counts.where((F.col("impressions") > 0) & (F.col("clicks") > 0))
    return counts.select("ad_id", "day", "impressions", "clicks")


def ad_traffic(advertising: DataFrame, *, keep_one_sided: bool = False) -> DataFrame:
    """Traffic per ad and day from materialized advertising rows, in one aggregate."""
    flagged = flag_clicked(advertising.where(F.col("impression_at").isNotNull()))
    counts = flagged.groupBy("ad_id", "day").agg(
        F.count_if(~F.col("clicked")).alias("impressions"),
        F.count_if(F.col("clicked")).alias("clicks"),
    )
    return _finish(counts, keep_one_sided)


def ad_traffic_from_lake(impressions: DataFrame, clicks: DataFrame, *, keep_one_sided: bool = False) -> DataFrame:
    """Traffic per ad and day straight from lake impressions and clicks.

    Equal to ``ad_traffic(attribute_clicks(impressions, clicks))`` without
    materializing the n-to-m pairs: clicks are first tallied per impression
    key, so an impression row with ``t`` timed and ``u`` untimed clicks gives
    ``t`` clicks and ``u`` (or 1 when it has no click at all) unclicked rows.
    """
    # Rows are selected through a generator so the time reading is not repeated in a pushed-down filter.
    timed = impressions.select(
        F.inline(rows_where(F.col("occurred_at").isNotNull(), F.struct("impression_id", "ad_id", "occurred_at")))
    )
    imp = keyed_impressions(timed).select("ad_id", "_key", "_keyed", day_text("occurred_at").alias("day"))
    joined = imp.join(click_tallies(clicks), ["ad_id", "_key", "_keyed"], "left")
    timed = F.coalesce(F.col("timed"), F.lit(0))
    untimed = F.coalesce(F.col("untimed"), F.lit(0))
    unclicked = F.when(timed + untimed == 0, F.lit(1)).otherwise(untimed)
    counts = joined.groupBy("ad_id", "day").agg(
        F.sum(unclicked).cast("bigint").alias("impressions"),
        F.sum(timed).cast("bigint").alias("clicks"),
    )
    return _finish(counts, keep_one_sided)


def daily_ctr(traffic: DataFrame) -> DataFrame:
    """Adds ``clickthrough_rate = clicks / (impressions + clicks)``, within [0, 1].

    ``impressions`` counts only unclicked rows, so the rate divides by their sum.
    """
    rate: Column = F.try_divide(F.col("clicks").cast("double"), (F.col("impressions") + F.col("clicks")).cast("double"))
    return traffic.withColumn("clickthrough_rate", rate)


def monthly_report(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per ad and month: impressions, how many were clicked, their rate and the median time to the first click.

    Rows with one ``(ad_id, impression_id)`` are one impression, at their earliest time, so repeated deliveries change
    nothing.  A row without an ``impression_id`` counts by itself; it can't be clicked and skips the join.
    """
    keys = ["ad_id", "impression_id"]
    timed = impressions.where(F.col("occurred_at").isNotNull())
    shown = timed.where(F.col("impression_id").isNotNull()).groupBy(*keys).agg(F.min("occurred_at").alias("_at"))
    first = clicks.where(F.col("impression_id").isNotNull()).groupBy(*keys).agg(
        F.min("occurred_at").alias("_click_at"), F.lit(True).alias("_clicked"))
    seconds = (F.unix_micros("_click_at") - F.unix_micros("_at")) / F.lit(1e6)
    month = lambda at: F.date_format(at, "yyyy-MM").alias("month")
    single = shown.join(first, keys, "left").select("ad_id", month("_at"), "_clicked", seconds.alias("median_seconds_to_click"))
    unnamed = timed.where(F.col("impression_id").isNull()).select("ad_id", month("occurred_at"))
    counts = single.unionByName(unnamed, allowMissingColumns=True).groupBy("ad_id", "month").agg(
        F.count(F.lit(1)).alias("impressions"), F.count("_clicked").alias("clicked"))
    medians = exact_percentile(single, ["ad_id", "month"], "median_seconds_to_click", 0.5)
    return counts.join(medians, ["ad_id", "month"], "left").select(
        "ad_id", "month", "impressions", "clicked", (F.col("clicked") / F.col("impressions")).alias("clickthrough_rate"), "median_seconds_to_click")
