"""Click attribution: pair each impression with the clicks on it.

The pairing is a left outer equi-join on ``ad_id`` and ``impression_id``
compared as exact text, with no time bound: an impression with n clicks
gives n rows, an unclicked impression gives one row with a null
``click_at``, clicks on unknown impressions vanish, and a null
``impression_id`` never matches.

An impression without an ``impression_id`` cannot match anything.  Joined
on a plain null key, all of them would hash to one shuffle partition, so
such rows get a surrogate key spread by a hash of the row, and the join
also requires ``_keyed`` to be equal: every click is keyed, so a surrogate
never matches a click.  Hot ``(ad_id, impression_id)`` keys are left to
adaptive skew-join splitting; the key includes the near-unique impression
ID, so a popular ad alone does not skew the join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.ids import packed, unpacked


def keyed_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions with a join key ``_key`` and ``_keyed`` (false for a null ``impression_id``)."""
    surrogate = F.xxhash64(*[F.col(c) for c in impressions.columns]).cast("string")
    return impressions.withColumn("_keyed", F.col("impression_id").isNotNull()).withColumn(
        "_key", F.coalesce(F.col("impression_id"), surrogate)
    )


def keyed_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with a join key; a click without an ``impression_id`` can never match."""
    return clicks.where(F.col("impression_id").isNotNull()).withColumn("_keyed", F.lit(True)).withColumn(
        "_key", F.col("impression_id")
    )


def attribute_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Advertising rows ``(ad_id, impression_at, click_at)`` from lake impressions and clicks."""
    keys = [packed("ad_id").alias("ad_id"), packed("_key").alias("_key"), "_keyed"]
    imp = keyed_impressions(impressions).select(*keys, F.col("occurred_at").alias("impression_at"))
    clk = keyed_clicks(clicks).select(*keys, F.col("occurred_at").alias("click_at"))
    return imp.join(clk, ["ad_id", "_key", "_keyed"], "left").select(unpacked("ad_id").alias("ad_id"), "impression_at", "click_at")


def click_tallies(clicks: DataFrame) -> DataFrame:
    """Clicks per join key: with a readable time (``timed``) and without (``untimed``).

    Partial aggregation collapses repeated clicks before the shuffle, so the
    traffic aggregate joins impressions against one row per key instead of
    multiplying repeated rows.
    """
    return (
        keyed_clicks(clicks)
        .groupBy("ad_id", "_key", "_keyed")
        .agg(
            F.count("occurred_at").alias("timed"),
            F.count_if(F.col("occurred_at").isNull()).alias("untimed"),
        )
    )


def _folded(text: str) -> Column:
    """Text with the letters A to Z in lower case and everything else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unattributed_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks that are paired with no impression, each with the first ``reason`` that holds.

    ``case``: an impression differs in upper and lower case only; ``other_ad``: an impression of another ad has this ID;
    ``unknown``: no impression has it.  The impressions are looked through a second time for the few clicks that are left
    over, whose IDs select the rows before anything is shuffled or grouped.
    """
    keys = ["ad_id", "impression_id"]
    lost = clicks.join(impressions.select(*keys), keys, "left_anti").withColumns({f"_{k}": _folded(k) for k in keys})
    known = impressions.select(*[_folded(k).alias(f"_{k}") for k in keys]).join(
        lost.select("_impression_id").distinct(), "_impression_id", "left_semi").distinct()
    same_ad = known.withColumn("_same_ad", F.lit(True))
    same_id = known.select("_impression_id").distinct().withColumn("_same_id", F.lit(True))
    reason = F.when(F.col("_same_ad"), "case").when(F.col("_same_id"), "other_ad").otherwise("unknown")
    return lost.join(same_ad, ["_ad_id", "_impression_id"], "left").join(same_id, "_impression_id", "left").select(
        "impression_id", "click_id", "ad_id", "occurred_at", reason.alias("reason"))
