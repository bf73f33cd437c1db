"""How the events that arrive on one day change the daily traffic counts.

Counts follow ``operators.traffic``: an impression row with t timed and u untimed clicks gives t clicks and u unclicked
impressions, or one without any click.  A late click therefore turns an unclicked impression into a clicked one, maybe of
a day long past.  The changes of several arrival days come from one pass: the rows and clicks of each
``(ad_id, impression_id)`` are summed up day by day, and what they give is compared with the day before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.ids import packed, unpacked

_KEY = ["ad_id", "impression_id"]
_TALLIES = ["_shown", "_timed", "_untimed"]


def _gives(shown: Column, timed: Column, untimed: Column) -> tuple[Column, Column]:
    """Unclicked impressions and clicks that so many equal impression rows and clicks on them give."""
    return shown * F.when(timed + untimed == 0, 1).otherwise(untimed), shown * timed


def traffic_changes(impressions: DataFrame, clicks: DataFrame, run_day: dt.date, since: dt.date | None = None) -> DataFrame:
    """``(run_day, ad_id, day, impressions, clicks)``: by how much the arrivals of ``run_day`` change each ad-day's counts.

    With ``since``, the same for every arrival day from then to ``run_day``.  Both frames are lake rows with their
    ``arrival_day``; later arrivals are left out, and rows without an arrival day count as known before.  Ad-days that keep
    both counts give no row.
    """
    before = (since or run_day) - dt.timedelta(days=1)
    arrived = F.greatest(F.coalesce("arrival_day", F.lit(before)), F.lit(before)).alias("run_day")
    known = F.coalesce(F.col("arrival_day") <= F.lit(run_day), F.lit(True))
    one, timed, named = F.lit(1).cast("bigint"), F.col("occurred_at").isNotNull(), F.col("impression_id").isNotNull()
    keys = [packed(k).alias(k) for k in _KEY]
    seen = impressions.where(known & timed)
    shown = seen.where(named).select(*keys, F.to_date("occurred_at").alias("day"), arrived, one.alias("_shown"))
    clicked = clicks.where(known & named).select(*keys, arrived, timed.cast("bigint").alias("_timed"), (~timed).cast("bigint").alias("_untimed"))
    # Every later step works within one key, so this is the only shuffle of rows.
    rows = shown.unionByName(clicked, allowMissingColumns=True).na.fill(0, _TALLIES).repartition(*_KEY)
    sums_of = [F.sum(c).alias(c) for c in _TALLIES]
    tallied = rows.groupBy(*_KEY, "day", "run_day").agg(*sums_of)
    # Clicks have no day yet: they count on every day that shows their impression.
    days = F.when(F.col("day").isNull(), F.collect_set("day").over(Window.partitionBy(*_KEY))).otherwise(F.array("day"))
    steps = tallied.withColumn("_days", days).select(*_KEY, F.explode("_days").alias("day"), "run_day", *_TALLIES).groupBy(
        *_KEY, "day", "run_day").agg(*sums_of)
    so_far = Window.partitionBy(*_KEY, "day").orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.select("*", *[F.sum(c).over(so_far).alias(f"{c}_now") for c in _TALLIES])
    now = _gives(*[F.col(f"{c}_now") for c in _TALLIES])
    earlier = _gives(*[F.col(f"{c}_now") - F.col(c) for c in _TALLIES])
    changed = sums.select("run_day", "ad_id", "day", *[(n - e).alias(c) for n, e, c in zip(now, earlier, ("impressions", "clicks"))])
    unnamed = seen.where(~named).select(
        arrived, keys[0], F.to_date("occurred_at").alias("day"), one.alias("impressions"), F.lit(0).cast("bigint").alias("clicks"))
    total = changed.unionByName(unnamed).where(F.col("run_day") > F.lit(before)).groupBy("run_day", "ad_id", "day").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    return total.where((F.col("impressions") != 0) | (F.col("clicks") != 0)).select(
        "run_day", unpacked("ad_id").alias("ad_id"), F.date_format("day", "yyyy-MM-dd").alias("day"), "impressions", "clicks")
