"""Threshold alarms: M of the last N periods breaching.

For each rule, the series is the points with the rule's namespace and name
whose dimensions are exactly the one pair ``(dimension_name,
dimension_value)``.  Per period with points, the rule's statistic (the
average for the ingest alarms) is compared with the threshold; ``breaches``
counts breaching periods among this one and the ``evaluation_periods - 1``
before it, and the alarm is on when ``breaches >= datapoints_to_alarm``.
A period without points does not breach.

The look-back is computed without a per-rule window: each breaching period
is spread to the periods it counts for, and the counts are aggregated per
``(rule_id, at)``.  That is a shuffle on a key with many values, so a long
history of one rule is not sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.session import bounded_broadcast

# Rules are a configuration table; above this many rows they are joined by shuffle.
MAX_BROADCAST_RULES = 100_000


def _breach(comparison: Column, value: Column, threshold: Column) -> Column:
    return (
        F.when(comparison == "GreaterThanThreshold", value > threshold)
        .when(comparison == "GreaterThanOrEqualToThreshold", value >= threshold)
        .when(comparison == "LessThanThreshold", value < threshold)
        .when(comparison == "LessThanOrEqualToThreshold", value <= threshold)
    )


def rule_periods(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule and period with points: the statistic ``value`` and ``breach``."""
    r = bounded_broadcast(
        rules.select(
            "rule_id",
            F.col("namespace").alias("_ns"),
            F.col("name").alias("_nm"),
            F.array(F.struct(F.col("dimension_name").alias("name"), F.col("dimension_value").alias("value"))).alias(
                "_dims"
            ),
            "statistic",
            "comparison",
            "threshold",
            "period_seconds",
            "evaluation_periods",
            "datapoints_to_alarm",
        ),
        MAX_BROADCAST_RULES,
    )
    matched = points.join(
        r,
        (points["namespace"] == r["_ns"]) & (points["name"] == r["_nm"]) & (points["dimensions"] == r["_dims"]),
    )
    # Periods are aligned to the epoch; computed per row because each rule names its own period.
    epoch = F.unix_micros("at")
    step = F.col("period_seconds").cast("long") * F.lit(1_000_000)
    with_period = matched.withColumn("_period", F.timestamp_micros(epoch - F.pmod(epoch, step)))
    keys = ["rule_id", "_period", "statistic", "comparison", "threshold", "period_seconds",
            "evaluation_periods", "datapoints_to_alarm"]
    per = with_period.groupBy(*keys).agg(
        F.avg("value").alias("_avg"), F.sum("value").alias("_sum"), F.max("value").alias("_max"),
        F.min("value").alias("_min"), F.count("value").alias("_cnt"),
    )
    stat = F.col("statistic")
    value = (
        F.when(stat == "Average", F.col("_avg"))
        .when(stat == "Sum", F.col("_sum"))
        .when(stat == "Maximum", F.col("_max"))
        .when(stat == "Minimum", F.col("_min"))
        .when(stat == "SampleCount", F.col("_cnt").cast("double"))
    )
    return per.select(
        "rule_id",
        F.col("_period").alias("at"),
        value.alias("value"),
        F.coalesce(_breach(F.col("comparison"), value, F.col("threshold")), F.lit(False)).alias("breach"),
        "period_seconds",
        "evaluation_periods",
        "datapoints_to_alarm",
    )


def threshold_alarms(points: DataFrame, rules: DataFrame) -> DataFrame:
    """``(rule_id, at, value, breaches, alarm)`` per rule and period with points."""
    periods = rule_periods(points, rules)
    spread = periods.where("breach").select(
        "rule_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("evaluation_periods") - 1),
                lambda k: F.timestamp_micros(
                    F.unix_micros("at") + k.cast("long") * F.col("period_seconds").cast("long") * F.lit(1_000_000)
                ),
            )
        ).alias("at"),
    )
    counts = spread.groupBy("rule_id", "at").agg(F.count(F.lit(1)).alias("_breaches"))
    joined = periods.join(counts, ["rule_id", "at"], "left")
    breaches = F.coalesce(F.col("_breaches"), F.lit(0)).cast("int")
    return joined.select(
        "rule_id",
        "at",
        "value",
        breaches.alias("breaches"),
        (breaches >= F.col("datapoints_to_alarm")).alias("alarm"),
    )


def points_of(metrics: DataFrame) -> DataFrame:
    """Metric rows in point form ``(namespace, name, dimensions, at, value)``."""
    return metrics.select("namespace", "name", "dimensions", "at", "value")

