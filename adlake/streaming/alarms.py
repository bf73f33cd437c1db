"""Live threshold alarms over a stream of metric points.

Two chained event-time aggregations, both in append mode:

1. per rule and period, the statistic (average) and whether it breaches,
   emitted when the period closes;
2. per rule, a sliding window of ``evaluation_periods`` periods advancing by
   one period over the closed periods, counting breaches; the window whose
   last period holds a point gives that period's row.

Only the open periods and the last few windows per rule are kept as state.
Heartbeat points that match no rule advance the watermark and close the
last periods of a finite replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.session import bounded_broadcast, shuffle_partitions
from adlake.streaming.counters import LATENESS

MAX_BROADCAST_RULES = 100_000


def live_alarms(
    points: DataFrame, rules: DataFrame, period_seconds: int = 60, evaluation_periods: int = 5, lateness: str = LATENESS
) -> DataFrame:
    """Streaming ``(rule_id, at, value, breaches, alarm)``, one row per rule and period with points.

    ``rules`` is a static table; all rules must use ``period_seconds`` and
    ``evaluation_periods`` and the ``Average`` statistic with a
    ``GreaterThanThreshold`` comparison.  A period closes once the stream is ``lateness`` past it.
    """
    settings = rules.select("statistic", "comparison", "period_seconds", "evaluation_periods").distinct().collect()
    expected = ("Average", "GreaterThanThreshold", period_seconds, evaluation_periods)
    others = [tuple(s) for s in settings if tuple(s) != expected]
    if others:
        raise ValueError(f"live alarms evaluate {expected}; rules also ask for {others}")
    r = bounded_broadcast(
        rules.select(
            "rule_id",
            F.col("namespace").alias("_ns"),
            F.col("name").alias("_nm"),
            F.array(F.struct(F.col("dimension_name").alias("name"), F.col("dimension_value").alias("value"))).alias("_dims"),
            "threshold",
            "datapoints_to_alarm",
        ),
        MAX_BROADCAST_RULES,
    )
    watermarked = points.withWatermark("at", lateness)
    matched = watermarked.join(
        r,
        (watermarked["namespace"] == r["_ns"]) & (watermarked["name"] == r["_nm"]) & (watermarked["dimensions"] == r["_dims"]),
    )
    period = f"{period_seconds} seconds"
    per_period = matched.groupBy("rule_id", "threshold", "datapoints_to_alarm", F.window("at", period).alias("p")).agg(
        F.avg("value").alias("value")
    )
    flagged = per_period.select(
        "rule_id",
        "datapoints_to_alarm",
        F.window_time("p").alias("t"),
        F.col("p.start").alias("period_start"),
        "value",
        (F.col("value") > F.col("threshold")).alias("breach"),
    )
    span = f"{period_seconds * evaluation_periods} seconds"
    windows = flagged.groupBy("rule_id", "datapoints_to_alarm", F.window("t", span, period).alias("s")).agg(
        F.count_if("breach").alias("breaches"),
        F.max("period_start").alias("last_period"),
        F.max_by("value", "period_start").alias("value"),
    )
    last_slot = F.col("s.end") - F.expr(f"INTERVAL {period_seconds} SECONDS")
    return windows.where(F.col("last_period") == last_slot).select(
        "rule_id",
        F.col("last_period").alias("at"),
        "value",
        F.col("breaches").cast("int").alias("breaches"),
        (F.col("breaches") >= F.col("datapoints_to_alarm")).alias("alarm"),
    )


def start_live_alarms(
    points: DataFrame,
    rules: DataFrame,
    out: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start evaluating ``rules`` over a stream of points, appending each closed period's row to ``out``."""
    writer = (
        live_alarms(points, rules)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    with shuffle_partitions(points.sparkSession, state_partitions):
        return writer.start(out)
