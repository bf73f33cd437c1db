"""Service levels: requests, error rate and 95th-percentile latency per service and period.

A service is a namespace with its whole ordered list of dimensions; a null list equals only null.  Metric points are
summarised once per UTC day.  A summary holds two sums and a quantile sketch, whose size doesn't grow with the points, and
summaries of days merge into those of longer periods, so months can be reported when their points have expired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_SERIES = ("Count", "Invocations")
ERROR_SERIES = ("4XXError", "5XXError", "Errors")
LATENCY_SERIES = ("Latency", "Duration")

SERVICE = ["namespace", "dimensions"]
#: Size parameter of the latency sketch: its rank error is about 0.2 % of the values, also after merging.
SKETCH_SIZE = 2_000


def _total(names: tuple[str, ...]) -> Column:
    return F.coalesce(F.sum(F.when(F.col("name").isin(*names), F.col("value"))), F.lit(0.0))


def daily_summaries(points: DataFrame) -> DataFrame:
    """One row per service and UTC ``day`` with any request, error or latency point: ``requests``, ``errors``, ``latency``.

    ``latency`` is a sketch of the day's latencies and durations.  Repeated points count each time.
    """
    counted = points.where(F.col("name").isin(*REQUEST_SERIES, *ERROR_SERIES, *LATENCY_SERIES))
    latency = F.when(F.col("name").isin(*LATENCY_SERIES), F.col("value").cast("double"))
    return counted.groupBy(*SERVICE, F.to_date("at").alias("day")).agg(
        _total(REQUEST_SERIES).alias("requests"),
        _total(ERROR_SERIES).alias("errors"),
        F.kll_sketch_agg_double(latency, SKETCH_SIZE).alias("latency"),
    )


def service_levels(summaries: DataFrame) -> DataFrame:
    """Service levels of every day (``yyyy-MM-dd``) and month (``yyyy-MM``) in ``summaries``.

    ``error_rate`` is errors by requests, not clamped, and null without requests.  ``p95`` is one of the period's
    latencies, with a rank within the sketch's error of 95 %, and null without any.
    """
    periods = F.array(F.date_format("day", "yyyy-MM-dd"), F.date_format("day", "yyyy-MM"))
    merged = summaries.withColumn("period", F.explode(periods)).groupBy(*SERVICE, "period").agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.kll_merge_agg_double("latency", SKETCH_SIZE).alias("_latency"),
    )
    timed = F.kll_sketch_get_n_double("_latency") > 0
    return merged.select(
        *SERVICE, "period", "requests", "errors",
        F.try_divide("errors", "requests").alias("error_rate"),
        F.when(timed, F.kll_sketch_get_quantile_double("_latency", F.lit(0.95))).alias("p95"),
    )
